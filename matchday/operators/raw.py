"""Raw stores of the four feeds, built from checked calls with the load modes.

* fixtures: upsert on ``fixture.id``, latest ``(poll_id, seq)`` wins;
* standings: per (league, season), the documents of the latest non-empty call;
* squads: upsert of ``response[0]`` on the requested team, latest ``poll_id`` wins;
* players: append of every document, each call once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators import merge
from matchday.operators.unwrap import documents, first_documents


def _stored_or_empty(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """The stored rows, or an empty frame of ``new``'s layout when nothing is stored."""
    return stored if stored is not None else new.limit(0)


def fixture_rows(checked: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Documents in the layout of the store; rejected calls, if kept, are rows without a document."""
    return documents(checked, keep_rejected).select(
        F.col("id").cast("int").alias("fixture_id"), "poll_id", "seq", "fetched_at", F.col("doc").alias("data"),
        *(["feed", "reason"] if keep_rejected else []),
    )


def standing_rows(checked: DataFrame) -> DataFrame:
    return documents(checked).select("league", "season", "poll_id", "seq", "fetched_at", F.col("doc").alias("data"))


def latest_standing_rows(checked: DataFrame, group: list[str]) -> DataFrame:
    """Documents of the latest non-empty valid call per ``group``, picked before unwrapping.

    The choice is an aggregate over whole calls, so every task keeps one
    candidate call per group and only those cross the shuffle; bodies of
    superseded calls are never shuffled. A call's documents stay together, as
    they came in one response.
    """
    nonempty = checked.filter(F.col("reason").isNull() & (F.size("docs") > 0))
    best = nonempty.groupBy(*group).agg(
        F.max_by(F.struct("league", "season", "poll_id", "fetched_at", "docs"), F.col("poll_id")).alias("c")
    )
    return best.select(
        F.col("c.league").alias("league"),
        F.col("c.season").alias("season"),
        F.col("c.poll_id").alias("poll_id"),
        F.col("c.fetched_at").alias("fetched_at"),
        F.posexplode("c.docs").alias("seq", "_d"),
    ).select("league", "season", "poll_id", "seq", "fetched_at", F.col("_d.doc").alias("data"))


def squad_rows(checked: DataFrame) -> DataFrame:
    return first_documents(checked).select("team_id", "poll_id", "fetched_at", F.col("doc").alias("data"))


def player_rows(checked: DataFrame) -> DataFrame:
    return documents(checked).select(
        "team_id",
        F.col("id").cast("int").alias("player_id"),
        "poll_id",
        "seq",
        "fetched_at",
        F.col("doc").alias("data"),
    )


def load_fixtures(checked: DataFrame, stored: DataFrame | None = None, keep_rejected: bool = False) -> DataFrame:
    """The latest document of every fixture.

    With ``keep_rejected``, for calls that are not merged with ``stored`` yet, every rejected call follows once, as a row
    with its ``reason``; that takes both from one pass over the bodies.
    """
    new, key = fixture_rows(checked, keep_rejected), ["fixture_id"]
    if keep_rejected:  # such a call has no fixture, so its poll stands for it
        new = new.withColumn("rejected_poll", F.when(F.col("reason").isNotNull(), F.col("poll_id")))
        key.append("rejected_poll")
    return merge.upsert(_stored_or_empty(stored, new), new, key).drop("rejected_poll")


def load_standings(checked: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    new = latest_standing_rows(checked, ["league", "season"])
    return merge.snapshot_replace(_stored_or_empty(stored, new), new, ["league", "season"])


def load_standings_whole_table(checked: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The whole table becomes the latest non-empty standings call, whatever its league."""
    columns = ["poll_id", "seq", "league", "season", "fetched_at", "data"]
    new = latest_standing_rows(checked, [])
    return merge.snapshot_replace(_stored_or_empty(stored, new), new, []).select(*columns)


def load_squads(checked: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    new = squad_rows(checked)
    return merge.upsert(_stored_or_empty(stored, new), new, ["team_id"], order=("poll_id",))


def load_players(checked: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    new = player_rows(checked)
    return merge.append_new(_stored_or_empty(stored, new), new, ["poll_id", "seq"])


def players_upsert(checked: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One current document per (requested team, player id)."""
    new = player_rows(checked)
    return merge.upsert(_stored_or_empty(stored, new), new, ["team_id", "player_id"])


def players_insert_absent(checked: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One document per (requested team, player id): the first one ever loaded."""
    new = player_rows(checked)
    return merge.insert_absent(_stored_or_empty(stored, new), new, ["team_id", "player_id"])
