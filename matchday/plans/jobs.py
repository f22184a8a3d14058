"""Jobs that write: quarantine, raw stores, flat tables, reports, exports.

Every job takes an output folder. Tables are versioned (``VersionedTable``) so a
rewrite is never read half written and a job never overwrites what it reads;
row counts are read back from the committed data.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.config import FEEDS
from matchday.operators import flatten, merge, raw, reports, staging
from matchday.operators.validate import REJECTED_COLUMNS, check_calls, rejected_calls
from matchday.sources.landing import read_calls
from matchday.sources.store import MergedTable, PartedTable, VersionedTable

REJECTED_SCHEMA = "feed string, poll_id bigint, fetched_at timestamp_ntz, reason string"

RAW_SCHEMAS = {
    "fixtures": schemas.RAW_FIXTURES,
    "standings": schemas.RAW_STANDINGS,
    "squads": schemas.RAW_SQUADS,
    "players": schemas.RAW_PLAYERS,
}

# The documents that a set of calls brings to its raw store, and how they change what is stored.
LOADERS: dict[str, Callable[..., DataFrame]] = {
    "fixtures": raw.load_fixtures,
    "standings": raw.load_standings,
    "squads": raw.load_squads,
}
MERGES: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "fixtures": partial(merge.upsert, key=["fixture_id"]),
    "standings": partial(merge.snapshot_replace, group=["league", "season"]),
    "squads": partial(merge.upsert, key=["team_id"], order=("poll_id",)),
}

FLAT_SCHEMAS = {
    "fixtures": "fixture_id string, date string, home_team string, away_team string, "
    "home_goals string, away_goals string, status string",
    "standings": "rank int, team_name string, group_name string, points int, goals_diff int, "
    "wins int, draws int, losses int, played int",
    "squads": "team_id string, team_name string, player_id int, player_name string, age int, "
    "number int, position string",
    "players": "player_id string, name string, nationality string, age string, team string, "
    "goals string, rating string",
}
FLATTENERS = {
    "fixtures": flatten.flatten_fixtures,
    "standings": flatten.flatten_standings,
    "squads": flatten.flatten_squads,
    "players": flatten.flatten_players,
}
CLEANERS = {
    "stg_fixtures": ("fixtures", staging.clean_fixtures),
    "stg_players": ("players", staging.clean_players),
    "stg_squads": ("squads", staging.clean_squads),
    "stg_standings": ("standings", staging.clean_standings),
}
REPORT_NAMES = ["match_results", "knockout_results", "group_standings", "top_scorers", "team_stats"]


def build_reports(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    results = reports.match_results(stg["stg_fixtures"])
    return {
        "match_results": results,
        "knockout_results": reports.knockout_results(results),
        "group_standings": reports.group_standings(stg["stg_standings"]),
        "top_scorers": reports.top_scorers(stg["stg_players"]),
        "team_stats": reports.team_stats(stg["stg_squads"]),
    }


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def quarantine_table(out_dir: str, feed: str) -> PartedTable:
    return PartedTable(f"{out_dir}/quarantine/{feed}", REJECTED_SCHEMA)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected calls of every feed, each call once."""
    parts = [quarantine_table(out_dir, feed).read(spark) for feed in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["feed", "poll_id"])


def raw_store(out_dir: str, feed: str) -> MergedTable | PartedTable:
    """The raw store of ``feed`` below ``out_dir``; players are an append-only table."""
    path, schema = f"{out_dir}/raw_{feed}", RAW_SCHEMAS[feed]
    return PartedTable(path, schema) if feed == "players" else MergedTable(path, schema, MERGES[feed])


def load_feed(
    spark: SparkSession,
    calls: DataFrame,
    feed: str,
    store: MergedTable | PartedTable,
    quarantine: PartedTable | None = None,
    fold: bool = True,
) -> DataFrame:
    """Check ``calls``, quarantine the rejected ones and take the valid ones into ``store``.

    Loading the same calls again changes nothing: upserts and snapshots are
    idempotent, and appends skip documents whose (poll_id, seq) is stored. With
    ``fold=False``, as for polls every few minutes, only the documents of these
    calls are written, not the whole store. Returns the store as committed.

    Fixtures calls hold most of the text, so their bodies are parsed once for both tables: what both take from them,
    one document per fixture and the rejected calls, waits on disk between the two writes.
    """
    checked = check_calls(calls, feed)
    if feed == "fixtures" and quarantine is not None:
        found = LOADERS[feed](checked, keep_rejected=True).persist(StorageLevel.DISK_ONLY)
        try:
            quarantine.append(rejected_calls(found).select(*REJECTED_COLUMNS))
            store.add(found.filter(F.col("reason").isNull()).drop("feed", "reason"), fold)
        finally:
            found.unpersist()
        return store.read(spark)
    if quarantine is not None:
        quarantine.append(rejected_calls(checked).select(*REJECTED_COLUMNS))
    if isinstance(store, PartedTable):
        store.append(merge.unseen(store.read(spark), raw.player_rows(checked)))
    else:
        store.add(LOADERS[feed](checked), fold)
    return store.read(spark)


def load_all(spark: SparkSession, calls_by_feed: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Load the given feeds into their raw stores under ``out_dir``; returns the stores of all four feeds."""
    stores = {feed: raw_store(out_dir, feed) for feed in FEEDS}
    for feed, calls in calls_by_feed.items():
        load_feed(spark, calls, feed, stores[feed], quarantine_table(out_dir, feed))
    return {feed: store.read(spark) for feed, store in stores.items()}


def write_flat(spark: SparkSession, raw_by_feed: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    flat = {}
    for feed in FEEDS:
        table = VersionedTable(f"{out_dir}/{feed}", FLAT_SCHEMAS[feed])
        table.commit(FLATTENERS[feed](raw_by_feed[feed]))
        flat[feed] = table.read(spark)
    return flat


def publish(spark: SparkSession, flat: dict[str, DataFrame], out_dir: str) -> tuple[list[tuple], dict[str, DataFrame]]:
    """Register the staging views and write the five report tables; (name, kind, rows) per object."""
    published = []
    stg = {}
    for view, (feed, clean) in CLEANERS.items():
        stg[view] = clean(flat[feed])
        stg[view].createOrReplaceTempView(view)
        published.append((view, "view", stg[view].count()))
    written = {}
    for name, report in build_reports(stg).items():
        table = VersionedTable(f"{out_dir}/{name}", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in report.schema))
        table.commit(report)
        written[name] = table.read(spark)
        published.append((name, "table", written[name].count()))
    return published, written


def process_raw(spark: SparkSession, raw_by_feed: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the four flat tables from the raw stores; one row per table with its row count."""
    flat = write_flat(spark, raw_by_feed, out_dir)
    return _counts(spark, [(feed, flat[feed].count()) for feed in FEEDS], "table_name string, rows bigint")


def publish_reports(spark: SparkSession, flat: dict[str, DataFrame], out_dir: str) -> DataFrame:
    published, _ = publish(spark, flat, out_dir)
    return _counts(spark, published, "name string, kind string, rows bigint")


def refresh(spark: SparkSession, calls_by_feed: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Validate, load, flatten, clean and publish in one run; one row per written table.

    Every load is idempotent (appended players are keyed by poll and
    position), so a rerun over the same folder gives identical tables and never
    doubles goal totals.
    """
    stores = load_all(spark, calls_by_feed, out_dir)
    counts = [(f"raw_{feed}", stores[feed].count()) for feed in FEEDS]
    flat = write_flat(spark, stores, out_dir)
    counts += [(feed, flat[feed].count()) for feed in FEEDS]
    published, written = publish(spark, flat, out_dir)
    counts += [(name, rows) for name, kind, rows in published if kind == "table"]
    return _counts(spark, counts, "table_name string, rows bigint")


def landing_calls(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {feed: read_calls(spark, tables_dir, feed) for feed in FEEDS}
