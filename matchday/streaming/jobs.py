"""Streaming refresh jobs over landing files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchday.config import FEEDS, IN_PLAY_STATUSES
from matchday.operators import flatten, goals, raw, reports, staging
from matchday.operators.validate import call_stats, check_calls
from matchday.plans.jobs import load_feed, quarantine_table, raw_store
from matchday.sources.landing import read_calls_stream, with_feed
from matchday.sources.store import MergedTable, PartedTable, VersionedTable

# Trigger interval of the live refresh: live fixtures and standings are polled every five minutes.
LIVE_INTERVAL = "5 minutes"

COUNTS_SCHEMA = "feed string, team_id int, documents bigint"
CALLS_SEEN_SCHEMA = "feed string, poll_id bigint, team_id int, documents bigint"
TOTALS_SCHEMA = "name string, nationality string, team string, goals_sum bigint, goal_values bigint"
SCOREBOARD_SCHEMA = (
    "fixture_id string, date string, home_team string, away_team string, home_goals string, "
    "away_goals string, status string, fetched_at timestamp_ntz"
)


def _start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None,
    name: str | None = None,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"processingTime": LIVE_INTERVAL})).start()


def store_stream(
    spark: SparkSession,
    feed: str,
    source: str,
    out_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    after_batch: Callable[[SparkSession], None] | None = None,
) -> StreamingQuery:
    """Keep the raw store of ``feed`` under ``out_dir`` current from calls landing at ``source``.

    Fixtures and squads are upserted, standings snapshots replaced, players
    appended exactly once per (poll_id, seq); rejected calls go to quarantine. A
    micro-batch adds to what is stored and writes only its own documents, so the
    daily job may share ``out_dir``, and a batch that comes again, or a whole
    stream after its checkpoint is lost, changes nothing.
    """
    store = raw_store(out_dir, feed)
    quarantine = quarantine_table(out_dir, feed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_feed(batch.sparkSession, batch, feed, store, quarantine, fold=False)
        if after_batch is not None:
            after_batch(batch.sparkSession)

    stream = read_calls_stream(spark, source, feed, max_files_per_trigger)
    return _start(stream, handle, f"{out_dir}/_checkpoints/{feed}", trigger)


def top_scorers_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append player documents and keep goal totals and the top scorers report current.

    Totals hold, per (name, nationality, team), the sum of goals and the number
    of non-NULL goal values. Their version is the number of the last part of the
    player table they include, so each batch adds exactly the parts since then,
    also those that other jobs have appended.
    """
    players = raw_store(out_dir, "players")
    totals = VersionedTable(f"{out_dir}/scorer_totals", TOTALS_SCHEMA)
    report = VersionedTable(f"{out_dir}/top_scorers", "name string, nationality string, team string, total_goals bigint")

    def after(spark_: SparkSession) -> None:
        done, last = totals.latest(spark_), players.parts(spark_)[-1]
        fresh = players.read(spark_, after=done)
        cleaned = staging.clean_players(flatten.flatten_players(fresh))
        batch_totals = cleaned.groupBy(*reports.SCORER_KEY).agg(
            F.sum("goals").cast("bigint").alias("goals_sum"), F.count("goals").alias("goal_values")
        )
        merged = (
            totals.read(spark_)
            .unionByName(batch_totals)
            .groupBy(*reports.SCORER_KEY)
            .agg(F.sum("goals_sum").alias("goals_sum"), F.sum("goal_values").alias("goal_values"))
        )
        totals.commit(merged, last)
        report.commit(scorers_from_totals(totals.read(spark_)))

    return store_stream(spark, "players", source, out_dir, trigger, max_files_per_trigger, after)


def scorers_from_totals(totals: DataFrame) -> DataFrame:
    return (
        totals.filter((F.col("goal_values") > 0) & (F.col("goals_sum") > 0))
        .select(*reports.SCORER_KEY, F.col("goals_sum").alias("total_goals"))
        .orderBy(*reports.scorer_order())
    )


def live_scoreboard_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the fixture store current and rewrite the in-play scoreboard after each micro-batch."""
    board = VersionedTable(f"{out_dir}/live_scoreboard", SCOREBOARD_SCHEMA)
    fixtures = raw_store(out_dir, "fixtures")

    def after(spark_: SparkSession) -> None:
        board.commit(in_play(fixtures.read(spark_)))

    return store_stream(spark, "fixtures", source, out_dir, trigger, max_files_per_trigger, after)


def in_play(raw_fixtures: DataFrame) -> DataFrame:
    flat = flatten.flatten_fixtures(raw_fixtures, keep=["fetched_at"])
    return flat.filter(F.col("status").isin(list(IN_PLAY_STATUSES)))


def goal_marks(out_dir: str) -> MergedTable:
    """What the polls have shown of every score so far; ``goals.goal_timeline`` reads the goals from it."""
    return MergedTable(f"{out_dir}/goal_marks", goals.MARKS_SCHEMA, goals.merge_marks)


def goal_timeline_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep current when each goal fell, from fixtures calls that land at ``source`` in any order.

    A micro-batch writes only the marks of the matches it holds. A late call, a
    repeated batch or a stream that starts over changes a mark only where it
    shows a score earlier, or the score last, than all calls before.
    """
    marks = goal_marks(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks.add(goals.score_marks(raw.fixture_rows(check_calls(batch, "fixtures"))))

    stream = read_calls_stream(spark, source, "fixtures", max_files_per_trigger)
    return _start(stream, handle, f"{out_dir}/_checkpoints/goal_timeline", trigger)


def live_refresh(
    spark: SparkSession,
    fixtures_source: str,
    standings_source: str,
    out_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    standings_since: datetime | None = None,
) -> StreamingQuery:
    """Every interval: upsert fixtures, then replace standings, then rewrite the reports they feed.

    Both landing tables share one layout, so they are read as one stream tagged
    by feed; each micro-batch loads its fixtures calls first, then its
    standings calls, then rewrites match_results, knockout_results and
    group_standings from the new stores. The daily job and this one may take
    turns on one ``out_dir``; with ``standings_since`` this job leaves older
    standings calls to the daily one.
    """
    stores = {feed: raw_store(out_dir, feed) for feed in ("fixtures", "standings")}
    quarantines = {feed: quarantine_table(out_dir, feed) for feed in ("fixtures", "standings")}
    tables = {
        name: VersionedTable(f"{out_dir}/{name}", schema)
        for name, schema in (
            ("match_results", RESULTS_SCHEMA),
            ("knockout_results", RESULTS_SCHEMA),
            ("group_standings", STANDINGS_SCHEMA),
        )
    }

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        for feed in ("fixtures", "standings"):
            calls = batch.filter(F.col("feed") == feed).drop("feed")
            load_feed(spark_, calls, feed, stores[feed], quarantines[feed], fold=False)
        results = reports.match_results(staging.clean_fixtures(flatten.flatten_fixtures(stores["fixtures"].read(spark_))))
        tables["match_results"].commit(results)
        tables["knockout_results"].commit(reports.knockout_results(results))
        standings = staging.clean_standings(flatten.flatten_standings(stores["standings"].read(spark_)))
        tables["group_standings"].commit(reports.group_standings(standings))

    standings_calls = read_calls_stream(spark, standings_source, "standings", max_files_per_trigger)
    if standings_since is not None:
        standings_calls = standings_calls.filter(F.col("fetched_at") >= F.lit(standings_since).cast("timestamp_ntz"))
    fixtures_calls = read_calls_stream(spark, fixtures_source, "fixtures", max_files_per_trigger)
    stream = with_feed(fixtures_calls, "fixtures").unionByName(with_feed(standings_calls, "standings"))
    return _start(stream, handle, f"{out_dir}/_checkpoints/live_refresh", trigger)


RESULTS_SCHEMA = (
    "fixture_id string, match_date string, home_team string, away_team string, "
    "home_goals int, away_goals int, result string"
)
STANDINGS_SCHEMA = (
    "group_name string, rank int, team_name string, played int, wins int, draws int, "
    "losses int, points int, goals_difference int"
)


def load_counts_stream(
    spark: SparkSession,
    sources: dict[str, str],
    out_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running document counts per feed and per requested players team, each call counted once.

    Every micro-batch reduces its calls to one small row per call, drops the
    calls already counted (kept as a per-call table), and adds the rest to the
    stored counts, whose version is the last part of that table they include.
    """
    seen = PartedTable(f"{out_dir}/counted_calls", CALLS_SEEN_SCHEMA)
    counts = VersionedTable(f"{out_dir}/load_counts", COUNTS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        per_call = None
        for feed in FEEDS:
            calls = batch.filter(F.col("feed") == feed)
            stats = call_stats(check_calls(calls.select(*LANDING_COLUMNS[feed]), feed), feed)
            stats = stats.filter("valid").select(
                "feed", "poll_id",
                (F.col("team_id") if feed == "players" else F.lit(None).cast("int")).alias("team_id"),
                "documents",
            )
            per_call = stats if per_call is None else per_call.unionByName(stats)
        fresh = per_call.dropDuplicates(["feed", "poll_id"]).join(
            seen.read(spark_).select("feed", "poll_id"), ["feed", "poll_id"], "left_anti"
        )
        last = seen.append(fresh)
        done = counts.latest(spark_)
        added = seen.read(spark_, after=done)
        feed_totals = added.groupBy("feed").agg(F.sum("documents").alias("documents")).select(
            "feed", F.lit(None).cast("int").alias("team_id"), "documents"
        )
        team_totals = added.filter(F.col("feed") == "players").groupBy("feed", "team_id").agg(
            F.sum("documents").alias("documents")
        )
        base = counts.read(spark_) if done else spark_.createDataFrame([(feed, None, 0) for feed in FEEDS], COUNTS_SCHEMA)
        merged = (
            base.unionByName(feed_totals)
            .unionByName(team_totals.select("feed", "team_id", "documents"))
            .groupBy("feed", "team_id")
            .agg(F.sum("documents").cast("bigint").alias("documents"))
        )
        counts.commit(merged, last)

    stream = None
    for feed in FEEDS:
        s = read_calls_stream(spark, sources[feed], feed, max_files_per_trigger)
        s = s.select(*[F.col(c) if c in s.columns else F.lit(None).cast(t).alias(c) for c, t in UNION_COLUMNS])
        s = with_feed(s, feed)
        stream = s if stream is None else stream.unionByName(s)
    return _start(stream, handle, f"{out_dir}/_checkpoints/load_counts", trigger)


# Common layout of the four landing tables when read as one stream.
UNION_COLUMNS = [
    ("poll_id", "bigint"),
    ("league", "int"),
    ("season", "int"),
    ("team_id", "int"),
    ("page", "int"),
    ("fetched_at", "timestamp_ntz"),
    ("body", "string"),
]
LANDING_COLUMNS = {
    "fixtures": ["poll_id", "league", "season", "fetched_at", "body"],
    "standings": ["poll_id", "league", "season", "fetched_at", "body"],
    "squads": ["poll_id", "team_id", "fetched_at", "body"],
    "players": ["poll_id", "team_id", "season", "page", "fetched_at", "body"],
}


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a stream started with ``availableNow`` to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
