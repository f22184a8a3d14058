"""Selecting the calls of one competition and season, as a per-tournament poll requests them.

Fixtures and standings calls are selected by league and season; squads and
players calls by the competition's tracked teams (players also by season,
squads by team alone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.session import bounded_broadcast

# A competition tracks a few dozen teams; the team list is broadcast only while
# it provably stays below this many rows.
MAX_BROADCAST_TEAMS = 100_000


def tracked_team_ids(tracked: DataFrame, league: int, season: int) -> DataFrame:
    teams = (
        tracked.filter((F.col("league_id") == league) & (F.col("season") == season))
        .select("team_id")
        .distinct()
    )
    return bounded_broadcast(teams, MAX_BROADCAST_TEAMS)


def scope_calls(calls: DataFrame, feed: str, league: int, season: int, teams: DataFrame | None) -> DataFrame:
    """Landing rows of ``feed`` that belong to the competition and season."""
    if feed in ("fixtures", "standings"):
        return calls.filter((F.col("league") == league) & (F.col("season") == season))
    if teams is None:
        raise ValueError(f"{feed} calls are scoped by the tracked team list")
    if feed == "players":
        calls = calls.filter(F.col("season") == season)
    return calls.join(teams, "team_id", "left_semi")


def competition_scope(
    calls_by_feed: dict[str, DataFrame], tracked: DataFrame, league: int, season: int
) -> DataFrame:
    """One row per selected call (copies once), valid or not: feed, poll_id, fetched_at."""
    teams = tracked_team_ids(tracked, league, season)
    parts = []
    for feed, calls in calls_by_feed.items():
        scoped = scope_calls(calls.select(*[c for c in calls.columns if c != "body"]), feed, league, season, teams)
        parts.append(
            scoped.select(F.lit(feed).alias("feed"), "poll_id", "fetched_at").dropDuplicates(["poll_id"])
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
