"""Approximate distinct counts for very large stores (HyperLogLog sketches)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches of 2**12 buckets have a standard error of 1.6%, well inside a 5% error budget.
BUCKET_BITS = 12


def _distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, BUCKET_BITS))


def team_stats_approx(stg_squads: DataFrame) -> DataFrame:
    """team_stats with the distinct position count estimated by a sketch."""
    return (
        stg_squads.groupBy("team_name")
        .agg(
            F.count("player_id").alias("total_players"),
            _distinct("position").alias("positions_estimate"),
        )
        .orderBy(F.col("team_name").asc_nulls_last())
    )


def distinct_players_approx(raw_players: DataFrame) -> DataFrame:
    """Per requested team: documents (exact) and an estimate of distinct player ids."""
    return raw_players.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("documents"),
        _distinct("player_id").alias("players_estimate"),
    )
