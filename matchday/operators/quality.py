"""Data-quality checks on the staging tables and on the staging casts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.casts import RATING_TYPE, converts

# (staging table name, checked entity key column) of the checks.
CHECKED_KEYS = [
    ("stg_fixtures", "fixture_id"),
    ("stg_players", "player_id"),
    ("stg_squads", "player_id"),
    ("stg_standings", "team_name"),
]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_unique(staging: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL key value held by more than one row, with its count."""
    parts = []
    for table, column in CHECKED_KEYS:
        counts = (
            staging[table].select(F.col(column).cast("string").alias("value"))
            .filter(F.col("value").isNotNull())
            .groupBy("value")
            .count()
            .filter(F.col("count") > 1)
        )
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                F.col("count").alias("occurrences"),
            )
        )
    return _union(parts)


def check_not_null(staging: dict[str, DataFrame]) -> DataFrame:
    """Per checked key: all rows of the table and the rows where the key is NULL."""
    parts = []
    for table, column in CHECKED_KEYS:
        parts.append(
            staging[table].agg(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(column).isNull()).alias("null_rows"),
            )
        )
    return _union(parts)


def quality_report(not_null: DataFrame, unique: DataFrame) -> DataFrame:
    """One pass or fail line per checked key."""
    repeated = unique.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("repeated_values"))
    joined = not_null.join(repeated, ["table_name", "column_name"], "left")
    repeated_values = F.coalesce(F.col("repeated_values"), F.lit(0)).cast("bigint")
    return joined.select(
        "table_name",
        "column_name",
        "rows",
        "null_rows",
        repeated_values.alias("repeated_values"),
        ((F.col("null_rows") == 0) & (repeated_values == 0)).alias("passed"),
    )


def _failures(rows: DataFrame, table: str, entity: str, checks: Sequence[tuple[str, str]]) -> DataFrame:
    checked = F.array(
        *[
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
                converts(F.col(column), to).alias("ok"),
            )
            for column, to in checks
        ]
    )
    cells = rows.select(F.col(entity).alias("entity_id"), F.explode(checked).alias("c"))
    bad = cells.filter(~F.col("c.ok")).select(
        F.lit(table).alias("table_name"),
        "entity_id",
        F.col("c.column_name").alias("column_name"),
        F.col("c.value").alias("value"),
    )
    return bad.groupBy("table_name", "entity_id", "column_name", "value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def cast_failures(fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """Flattened values that the staging casts would reject, so they can be quarantined first."""
    fixture_bad = _failures(fixtures, "fixtures", "fixture_id", [("home_goals", "int"), ("away_goals", "int")])
    named = players.filter(F.col("name").isNotNull())
    player_bad = _failures(named, "players", "player_id", [("age", "int"), ("goals", "int"), ("rating", RATING_TYPE)])
    return fixture_bad.unionByName(player_bad)
