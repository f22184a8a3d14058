"""Audits of the landing tables: repeated deliveries, freshness, daily outcomes, load counts.

All of them work on one small row per landing row (``call_stats``) and
deduplicate those, so repeated deliveries never cost a shuffle of bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_calls(calls_by_feed: dict[str, DataFrame]) -> DataFrame:
    """(feed, poll_id) delivered more than once, with the number of copies. Reads only poll_id."""
    parts = [
        calls.groupBy("poll_id").agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit(feed).alias("feed"), "poll_id", "copies")
        for feed, calls in calls_by_feed.items()
    ]
    return _union(parts)


def per_call(stats: DataFrame) -> DataFrame:
    """One row per call (copies of a call carry equal stats)."""
    return stats.dropDuplicates(["feed", "poll_id"])


def feed_freshness(stats_by_feed: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for feed, stats in stats_by_feed.items():
        key = "league" if feed in ("fixtures", "standings") else "team_id"
        calls = per_call(stats)
        parts.append(
            calls.groupBy(F.col(key).alias("key_id")).agg(
                F.count(F.lit(1)).alias("calls"),
                F.count_if("valid").alias("valid_calls"),
                F.count_if("nonempty").alias("nonempty_calls"),
                F.max("fetched_at").alias("last_fetched_at"),
                F.max(F.when(F.col("nonempty"), F.col("fetched_at"))).alias("last_nonempty_at"),
            ).select(F.lit(feed).alias("feed"), "*")
        )
    return _union(parts)


def poll_outcomes(stats_by_feed: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for feed, stats in stats_by_feed.items():
        calls = per_call(stats)
        parts.append(
            calls.groupBy(F.to_date("fetched_at").alias("day")).agg(
                F.count(F.lit(1)).alias("calls"),
                F.count_if(~F.col("valid")).alias("rejected"),
                F.count_if(F.col("valid") & ~F.col("nonempty")).alias("empty"),
                F.count_if("nonempty").alias("nonempty"),
                F.sum("documents").alias("documents"),
            ).select(F.lit(feed).alias("feed"), "*")
        )
    return _union(parts)


def load_counts(stats_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Documents received per feed, and per requested team for players, counted per call once."""
    parts = []
    for feed, stats in stats_by_feed.items():
        calls = per_call(stats.filter("valid"))
        parts.append(
            calls.agg(F.coalesce(F.sum("documents"), F.lit(0)).cast("bigint").alias("documents")).select(
                F.lit(feed).alias("feed"), F.lit(None).cast("int").alias("team_id"), "documents"
            )
        )
        if feed == "players":
            parts.append(
                calls.groupBy("team_id").agg(F.sum("documents").cast("bigint").alias("documents"))
                .select(F.lit(feed).alias("feed"), "team_id", "documents")
            )
    return _union(parts)


def tracked_team_coverage(tracked: DataFrame, squad_stats: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Usable squad and player calls per tracked (competition, season, team), zero kept."""
    teams = tracked.select("league_id", "season", "team_id").distinct()
    squads = (
        per_call(squad_stats.filter("nonempty"))
        .groupBy("team_id")
        .agg(F.count(F.lit(1)).alias("squad_calls"), F.max("fetched_at").alias("last_squad_at"))
    )
    players = (
        per_call(player_stats.filter("nonempty"))
        .groupBy("team_id", "season")
        .agg(F.count(F.lit(1)).alias("player_calls"))
    )
    return (
        teams.join(squads, "team_id", "left")
        .join(players, ["team_id", "season"], "left")
        .select(
            "league_id",
            "season",
            "team_id",
            F.coalesce("squad_calls", F.lit(0)).cast("bigint").alias("squad_calls"),
            F.coalesce("player_calls", F.lit(0)).cast("bigint").alias("player_calls"),
            "last_squad_at",
        )
    )
