"""Histories kept over successive polls: fixture state changes and team ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators.unwrap import documents

ORDER = ("poll_id", "seq")

# Status codes of a match being played.
LIVE_STATUSES = ("1H", "HT", "2H", "ET", "P")

# The part of a fixture document the change log compares, read as text like the flat fixtures.
FIXTURE_STATE = "fixture struct<status: struct<short: string>>, goals struct<home: string, away: string>"

# The part of a player document that goal totals come from; counts may be quoted.
PLAYER_GOALS = "statistics array<struct<league: struct<id: int, season: int>, goals: struct<total: string>>>"


def _same(a: Column, b: Column, fields: Sequence[str]) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & a[f].eqNullSafe(b[f])
    return cond


def changes_by_key(
    rows: DataFrame,
    key: str,
    values: Sequence[str],
    bucket: Column,
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """Rows whose ``values`` differ from the previous row of the same ``key``.

    The first row of every key is always kept; NULL equals NULL. Exact copies
    of a row (same ``order`` and values) count once. Output columns: ``rows``'
    columns plus ``_prev`` (struct of the previous row's ``values``, NULL for
    the first row of a key).

    A key may hold a large share of all rows (a match polled every few minutes
    for weeks), so the comparison is not one window over the whole key. Rows
    are shuffled once, by key and ``bucket`` (e.g. the hour of the poll, which
    must not decrease along ``order``), and compared within their slice. Only
    the first row of each slice needs the previous slice: those rows, one per
    slice and carrying their slice's last state, are compared along the key in
    a second, small window. Both branches read the same shuffle.
    """
    cols = rows.columns
    state = F.struct(*values)
    in_slice = Window.partitionBy(key, "_bucket").orderBy(*order)
    whole_slice = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = rows.withColumn("_bucket", bucket).select(
        *cols,
        "_bucket",
        F.row_number().over(in_slice).alias("_n"),
        F.lag(state).over(in_slice).alias("_prev"),
        F.last(state).over(whole_slice).alias("_slice_last"),
    )
    inside = marked.filter((F.col("_n") > 1) & ~_same(state, F.col("_prev"), values)).select(*cols, "_prev")
    firsts = marked.filter(F.col("_n") == 1).withColumn(
        "_prev", F.lag("_slice_last").over(Window.partitionBy(key).orderBy("_bucket"))
    )
    opening = firsts.filter(F.col("_prev").isNull() | ~_same(state, F.col("_prev"), values)).select(*cols, "_prev")
    return inside.unionByName(opening)


def fixture_state_changes(checked_fixtures: DataFrame) -> DataFrame:
    """Every fixture document whose status or score differs from that fixture's previous one."""
    d = F.from_json("doc", FIXTURE_STATE)
    states = documents(checked_fixtures).select(
        F.col("id").cast("int").alias("fixture_id"),
        "poll_id",
        "seq",
        "fetched_at",
        d.alias("d"),
    ).select(
        "fixture_id",
        "poll_id",
        "seq",
        "fetched_at",
        F.col("d.fixture.status.short").alias("status"),
        F.col("d.goals.home").alias("home_goals"),
        F.col("d.goals.away").alias("away_goals"),
    )
    changed = changes_by_key(
        states,
        key="fixture_id",
        values=["status", "home_goals", "away_goals"],
        bucket=F.date_trunc("hour", F.col("fetched_at")),
    )
    return changed.select(
        "fixture_id", "poll_id", "seq", "fetched_at", "status", "home_goals", "away_goals",
        F.col("_prev.status").alias("previous_status"),
    )


def fixture_status_durations(changes: DataFrame) -> DataFrame:
    """Time each fixture spent in each live status, from its change log.

    A change lasts until the fixture's next one; the last has no end and adds
    nothing. ``seconds`` is NULL where no change to that status has an end. A
    status entered again is added to the same row. The log holds a fixture's
    few changes, not its polls, so one window per fixture stays small.
    """
    along = Window.partitionBy("fixture_id").orderBy(*ORDER)
    end = F.lead("fetched_at").over(along)
    lasting = changes.select(
        "fixture_id", "status", "fetched_at", F.struct(*ORDER).alias("at"),
        (end - F.col("fetched_at")).cast("interval second").cast("decimal(18,6)").alias("lasted"),
        F.lead("poll_id").over(along).isNull().alias("is_last"),
    )
    return lasting.filter(F.col("status").isin(*LIVE_STATUSES)).groupBy("fixture_id", "status").agg(
        F.min_by("fetched_at", "at").alias("first_seen_at"),
        F.sum("lasted").cast("double").alias("seconds"),
        F.max("is_last").alias("is_current"),
    )


def player_goal_deltas(player_docs: DataFrame) -> DataFrame:
    """Goals added between successive polls, per requested team, player, competition and season.

    A document's total is the sum of its whole-number goal counts for that
    competition; without any it says nothing. Totals start at 0, and a
    correction gives a negative number, so summing up to any poll gives the
    total last stated. Repeated deliveries are dropped on flat rows.
    """
    series = ("team_id", "player_id", "league_id", "season")
    entries = player_docs.select(
        "team_id", "player_id", *ORDER, "fetched_at",
        F.posexplode(F.from_json("data", PLAYER_GOALS)["statistics"]).alias("ei", "e"),
    ).select(
        "team_id", "player_id", *ORDER, "fetched_at", "ei",
        F.col("e.league.id").alias("league_id"),
        F.col("e.league.season").alias("season"),
        F.col("e.goals.total").try_cast("bigint").alias("goals"),
    ).dropDuplicates([*ORDER, "ei"])
    totals = entries.filter(F.col("goals").isNotNull()).groupBy(*series, *ORDER, "fetched_at").agg(
        F.sum("goals").alias("goals_total")
    )
    changed = changes_by_key(
        totals.withColumn("series", F.struct(*series)),
        key="series",
        values=["goals_total"],
        bucket=F.date_trunc("day", F.col("fetched_at")),
    )
    added = F.col("goals_total") - F.coalesce("_prev.goals_total", F.lit(0))
    return changed.select(*series, *ORDER, "fetched_at", "goals_total", added.alias("goals_added")).filter("goals_added != 0")


def team_rank_history(checked_standings: DataFrame) -> DataFrame:
    """Every team entry of every valid standings document, with the poll it came from.

    Repeated deliveries are collapsed on the entry's position (poll, document,
    group, entry), so only small entry rows are shuffled, never bodies.
    """
    groups = documents(checked_standings).select(
        "league", "season", "poll_id", "seq", "fetched_at",
        F.posexplode(F.from_json("doc", schemas.STANDINGS_DOC)["league"]["standings"]).alias("gi", "g"),
    )
    entries = groups.select(
        "league", "season", "poll_id", "seq", "fetched_at", "gi", F.posexplode("g").alias("ei", "e")
    )
    e = F.col("e")
    return entries.select(
        "league", "season", "poll_id", "seq", "gi", "ei", "fetched_at",
        e["team"]["id"].alias("team_id"),
        e["group"].alias("group_name"),
        e["team"]["name"].alias("team_name"),
        e["rank"].alias("rank"),
        e["points"].alias("points"),
    ).dropDuplicates(["poll_id", "seq", "gi", "ei"]).select(
        "league", "season", "poll_id", "fetched_at", "team_id", "group_name", "team_name", "rank", "points"
    )
