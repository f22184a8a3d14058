"""Staging tables: the flat entity tables renamed, filtered and cast for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.casts import strict_int, strict_rating


def clean_fixtures(fixtures: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename ``date`` to ``match_date`` (text, not parsed) and cast the scores; no filter."""
    return fixtures.select(
        *(keep or []),
        "fixture_id",
        F.col("date").alias("match_date"),
        "home_team",
        "away_team",
        strict_int(F.col("home_goals"), "home_goals").alias("home_goals"),
        strict_int(F.col("away_goals"), "away_goals").alias("away_goals"),
        "status",
    )


def clean_players(players: DataFrame) -> DataFrame:
    """Drop players without a name; cast age and goals to int and rating to decimal(4,2)."""
    return players.filter(F.col("name").isNotNull()).select(
        "player_id",
        "name",
        "nationality",
        strict_int(F.col("age"), "age").alias("age"),
        "team",
        strict_int(F.col("goals"), "goals").alias("goals"),
        strict_rating(F.col("rating")).alias("rating"),
    )


def clean_squads(squads: DataFrame) -> DataFrame:
    """Drop listed players without a name; the other columns pass through."""
    return squads.filter(F.col("player_name").isNotNull()).select(
        "team_id", "team_name", "player_id", "player_name", "age", "number", "position"
    )


def clean_standings(standings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return standings.select(
        *(keep or []),
        "rank",
        "team_name",
        "group_name",
        "points",
        F.col("goals_diff").alias("goals_difference"),
        "wins",
        "draws",
        "losses",
        "played",
    )
