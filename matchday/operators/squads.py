"""Membership of squads over time, from all squad documents that were ever polled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions.plan import compute_once
from matchday.operators.history import changes_by_key

# One task numbers or compares the calls of one key within a range of so many poll ids, however often the key is polled.
SLICE = 100_000


def squad_lists(squad_docs: DataFrame) -> DataFrame:
    """Player ids of every squad document that names one, repeated calls once: ``team_id``, ``poll_id``, ``fetched_at``, ``ids``."""
    players = F.from_json(F.from_json("data", schemas.SQUAD_DOC)["players"], schemas.SQUAD_PLAYERS)
    ids = F.array_distinct(F.filter(players["id"], lambda i: i.isNotNull()))
    lists = compute_once(squad_docs.select("team_id", "poll_id", "fetched_at", ids.alias("ids")))
    return lists.filter(F.size("ids") > 0).dropDuplicates(["poll_id"])


def numbered_calls(calls: DataFrame) -> DataFrame:
    """Adds ``n``, the place of each call among those of its team from 1, and ``slice``.

    Calls are numbered within their slice, after the calls of the team's earlier slices.
    """
    sliced = calls.withColumn("slice", F.expr(f"poll_id div {SLICE}"))
    earlier = Window.partitionBy("team_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy("team_id", "slice").count().select(
        "team_id", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("team_id", "slice").orderBy("poll_id"))
    return sliced.join(before, ["team_id", "slice"]).withColumn("n", F.col("before") + place).drop("before")


def _runs(listed: DataFrame) -> DataFrame:
    """Unbroken runs of a team's calls that list a player.

    Runs are found within slices first; the few that touch across slices are then joined.
    """
    member = ["team_id", "player_id"]
    in_slice = Window.partitionBy(*member, "slice").orderBy("n")
    pieces = listed.withColumn("run", F.col("n") - F.row_number().over(in_slice)).groupBy(*member, "slice", "run").agg(
        F.min("n").alias("first_n"), F.max("n").alias("last_n"), F.min("poll_id").alias("first_poll_id"),
        F.min_by("fetched_at", "n").alias("first_seen_at"), F.max_by("fetched_at", "n").alias("last_seen_at"),
    )
    along = Window.partitionBy(*member).orderBy("first_n")
    begins = F.coalesce(F.lag("last_n").over(along) + 1 != F.col("first_n"), F.lit(True)).cast("int")
    joined = pieces.withColumn("begins", begins).withColumn("run", F.sum("begins").over(along))
    return joined.groupBy(*member, "run").agg(
        F.min("first_poll_id").alias("first_poll_id"), F.min_by("first_seen_at", "first_n").alias("first_seen_at"),
        F.max_by("last_seen_at", "last_n").alias("last_seen_at"), F.max("last_n").alias("last_n"),
        F.sum(F.col("last_n") - F.col("first_n") + 1).alias("polls"),
    )


def squad_history(squad_docs: DataFrame) -> DataFrame:
    """Who belonged to which squad and when, and the team that listed the player last before.

    One row per unbroken run of a team's calls that list a player. Calls that list nobody say nothing, and entries
    without a player id are ignored. ``missing_since`` is the time of the team's first call after the run.
    ``came_from_team_id`` is the other team whose call listed the player most recently before the run.
    """
    calls = numbered_calls(squad_lists(squad_docs))
    listed = calls.select("team_id", "poll_id", "fetched_at", "slice", "n", F.explode("ids").alias("player_id"))
    following = calls.select("team_id", (F.col("n") - 1).alias("last_n"), F.col("fetched_at").alias("missing_since"))
    runs = _runs(listed).join(following, ["team_id", "last_n"], "left")

    # Where a player's listings pass from one team to another; the team before is where a run that begins from there on came from.
    passed = changes_by_key(
        listed.select("player_id", "poll_id", "team_id"), key="player_id", values=["team_id"],
        bucket=F.expr(f"poll_id div {SLICE}"), order=["poll_id"],
    ).select("player_id", "poll_id", F.struct(F.col("_prev.team_id").alias("team_id")).alias("origin"), F.lit(None).alias("run"))
    starts = runs.select(
        "player_id", F.col("first_poll_id").alias("poll_id"), F.lit(None).alias("origin"), F.struct(*runs.columns).alias("run")
    )
    until = Window.partitionBy("player_id").orderBy("poll_id", F.col("run").isNotNull())
    origin = F.last("origin", ignorenulls=True).over(until.rowsBetween(Window.unboundedPreceding, 0))
    found = passed.unionByName(starts).select("run", origin["team_id"].alias("came_from_team_id")).filter(F.col("run").isNotNull())
    return found.select("run.*", "came_from_team_id").select(
        "team_id", "player_id", "first_poll_id", "first_seen_at", "last_seen_at", "polls", "missing_since", "came_from_team_id"
    )
