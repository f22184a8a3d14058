"""Streaming jobs run over a folder of landing tables until every landed call is processed.

Each function starts the stream with ``availableNow``, waits for it to end and
returns the table it keeps current. In production the same jobs run with a
processing-time trigger (see ``matchday.streaming.jobs``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.config import FEED_TABLES, FEEDS
from matchday.operators.goals import goal_timeline
from matchday.plans import jobs
from matchday.plans.jobs import raw_store
from matchday.session import run_dir
from matchday.sources.landing import read_calls, table_path
from matchday.sources.store import VersionedTable
from matchday.streaming import jobs as S

AVAILABLE_NOW = {"availableNow": True}


def _source(tables_dir: str, feed: str) -> str:
    return table_path(tables_dir, FEED_TABLES[feed])


def _store_stream(spark: SparkSession, tables_dir: str, feed: str, out_dir: str | None):
    out_dir = out_dir or run_dir(spark, f"{feed}_stream")
    S.run_to_end(S.store_stream(spark, feed, _source(tables_dir, feed), out_dir, AVAILABLE_NOW))
    return raw_store(out_dir, feed).read(spark)


def fixtures_upsert_stream(spark, tables_dir, out_dir=None):
    return _store_stream(spark, tables_dir, "fixtures", out_dir)


def standings_replace_stream(spark, tables_dir, out_dir=None):
    return _store_stream(spark, tables_dir, "standings", out_dir)


def squads_upsert_stream(spark, tables_dir, out_dir=None):
    return _store_stream(spark, tables_dir, "squads", out_dir)


def players_append_stream(spark, tables_dir, out_dir=None):
    return _store_stream(spark, tables_dir, "players", out_dir)


def top_scorers_stream(spark, tables_dir, out_dir=None):
    out_dir = out_dir or run_dir(spark, "top_scorers_stream")
    S.run_to_end(S.top_scorers_stream(spark, _source(tables_dir, "players"), out_dir, AVAILABLE_NOW))
    return S.scorers_from_totals(VersionedTable(f"{out_dir}/scorer_totals", S.TOTALS_SCHEMA).read(spark))


def live_scoreboard_stream(spark, tables_dir, out_dir=None):
    out_dir = out_dir or run_dir(spark, "live_scoreboard_stream")
    S.run_to_end(S.live_scoreboard_stream(spark, _source(tables_dir, "fixtures"), out_dir, AVAILABLE_NOW))
    return VersionedTable(f"{out_dir}/live_scoreboard", S.SCOREBOARD_SCHEMA).read(spark)


def load_counts_stream(spark, tables_dir, out_dir=None):
    out_dir = out_dir or run_dir(spark, "load_counts_stream")
    sources = {feed: _source(tables_dir, feed) for feed in FEEDS}
    S.run_to_end(S.load_counts_stream(spark, sources, out_dir, AVAILABLE_NOW))
    return VersionedTable(f"{out_dir}/load_counts", S.COUNTS_SCHEMA).read(spark)


def live_refresh(spark, tables_dir, out_dir=None):
    out_dir = out_dir or run_dir(spark, "live_refresh")
    S.run_to_end(
        S.live_refresh(spark, _source(tables_dir, "fixtures"), _source(tables_dir, "standings"), out_dir, AVAILABLE_NOW)
    )
    return raw_store(out_dir, "fixtures").read(spark)


def goal_timeline_stream(spark, tables_dir, out_dir=None):
    out_dir = out_dir or run_dir(spark, "goal_timeline_stream")
    S.run_to_end(S.goal_timeline_stream(spark, table_path(tables_dir, "live_calls"), out_dir, AVAILABLE_NOW))
    return goal_timeline(S.goal_marks(out_dir).read(spark))


def shared_warehouse_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, split: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    """The daily job and the live job take turns on one warehouse; returns which call each stored document is from.

    The daily job loads all calls before ``split``. The live job then streams the live fixtures calls and the standings
    calls from ``split`` on, and the daily job the other calls from then on. Each run adds its own calls to what is
    stored, so the warehouse ends up as if one job had loaded them all, and its five reports are built from that.
    """
    out_dir = out_dir or run_dir(spark, "shared_warehouse_refresh")
    calls = {feed: read_calls(spark, tables_dir, feed) for feed in FEEDS}
    later = F.col("fetched_at") >= F.lit(split).cast("timestamp_ntz")
    jobs.refresh(spark, {feed: c.filter(~later) for feed, c in calls.items()}, out_dir)
    live = table_path(tables_dir, "live_calls")
    S.run_to_end(S.live_refresh(spark, live, _source(tables_dir, "standings"), out_dir, AVAILABLE_NOW, standings_since=split))
    jobs.refresh(spark, {feed: calls[feed].filter(later) for feed in ("fixtures", "squads", "players")}, out_dir)
    return stored_documents(spark, out_dir)


def stored_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """``table_name``, ``poll_id``, ``seq`` and ``fetched_at`` of every document in the raw stores of a warehouse."""
    found = None
    for feed in FEEDS:
        rows = raw_store(out_dir, feed).read(spark)
        seq = F.col("seq") if "seq" in rows.columns else F.lit(0).alias("seq")
        rows = rows.select(F.lit(f"raw_{feed}").alias("table_name"), "poll_id", seq, "fetched_at")
        found = rows if found is None else found.unionByName(rows)
    return found
