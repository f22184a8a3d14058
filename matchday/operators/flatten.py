"""Flattening raw documents into the four entity tables.

Each document is parsed once with a declared schema. Text columns keep the JSON
text of numbers and the exact characters of strings; integer columns take JSON
integers only, so a quoted number is NULL in that field alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions.plan import compute_once


def flatten_fixtures(raw_fixtures: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Seven text columns per stored fixture, then the store columns named in ``keep``."""
    keep = keep or []
    d = F.col("d")
    flat = raw_fixtures.select(F.from_json("data", schemas.FIXTURE_DOC).alias("d"), *keep).select(
        d["fixture"]["id"].alias("fixture_id"),
        d["fixture"]["date"].alias("date"),
        d["teams"]["home"]["name"].alias("home_team"),
        d["teams"]["away"]["name"].alias("away_team"),
        d["goals"]["home"].alias("home_goals"),
        d["goals"]["away"].alias("away_goals"),
        d["fixture"]["status"]["short"].alias("status"),
        *keep,
    )
    return compute_once(flat)


def flatten_players(raw_players: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Player fields, and team, goals and rating of the first statistics entry.

    Store columns named in ``keep`` follow the seven text columns.
    """
    keep = keep or []
    d = F.col("d")
    first = F.get(d["statistics"], 0)
    flat = raw_players.select(F.from_json("data", schemas.PLAYER_DOC).alias("d"), *keep).select(
        d["player"]["id"].alias("player_id"),
        d["player"]["name"].alias("name"),
        d["player"]["nationality"].alias("nationality"),
        d["player"]["age"].alias("age"),
        first["team"]["name"].alias("team"),
        first["goals"]["total"].alias("goals"),
        first["games"]["rating"].alias("rating"),
        *keep,
    )
    return compute_once(flat)


def standing_entries(raw_standings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per team entry of every group array, as column ``e``.

    A NULL or empty group, or a document without ``league.standings``, gives no
    rows; a NULL entry gives a NULL ``e``.
    """
    keep = keep or []
    groups = raw_standings.select(
        *keep, F.explode(F.from_json("data", schemas.STANDINGS_DOC)["league"]["standings"]).alias("g")
    )
    return groups.select(*keep, F.explode("g").alias("e"))


def flatten_standings(raw_standings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per team entry; store columns named in ``keep`` come first."""
    keep = keep or []
    e = F.col("e")
    return standing_entries(raw_standings, keep).select(
        *keep,
        e["rank"].alias("rank"),
        e["team"]["name"].alias("team_name"),
        e["group"].alias("group_name"),
        e["points"].alias("points"),
        e["goalsDiff"].alias("goals_diff"),
        e["all"]["win"].alias("wins"),
        e["all"]["draw"].alias("draws"),
        e["all"]["lose"].alias("losses"),
        e["all"]["played"].alias("played"),
    )


def flatten_squads(raw_squads: DataFrame) -> DataFrame:
    """One row per listed player; a single object in place of the array is one player."""
    d = F.col("d")
    players = F.from_json(d["players"], schemas.SQUAD_PLAYERS)
    p = F.col("p")
    return (
        raw_squads.select(F.from_json("data", schemas.SQUAD_DOC).alias("d"))
        .select(
            d["team"]["id"].alias("team_id"),
            d["team"]["name"].alias("team_name"),
            F.explode(players).alias("p"),
        )
        .select(
            "team_id",
            "team_name",
            p["id"].alias("player_id"),
            p["name"].alias("player_name"),
            p["age"].alias("age"),
            p["number"].alias("number"),
            p["position"].alias("position"),
        )
    )
