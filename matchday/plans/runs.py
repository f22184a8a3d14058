"""Writing jobs over a folder of landing tables, as run end to end.

Each takes ``(spark, tables_dir, out_dir=None)``; without ``out_dir`` it writes
to a new folder below the session's shared folder (``spark.checkpoint.dir``).
The returned DataFrame reads back what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.config import DEFAULT_LEAGUE, DEFAULT_SEASON
from matchday.operators.validate import REJECTED_COLUMNS
from matchday.plans import batch, jobs, scoped
from matchday.session import run_dir
from matchday.sources import sinks
from matchday.sources.landing import read_calls
from matchday.sources.store import VersionedTable

CAST_FAILURES_SCHEMA = "table_name string, entity_id string, column_name string, value string, occurrences bigint"
QUALITY_SCHEMA = (
    "table_name string, column_name string, rows bigint, null_rows bigint, repeated_values bigint, passed boolean"
)


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or run_dir(spark, label)


def validate_calls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every landed call, write the rejected ones to quarantine and return them."""
    out_dir = _out(spark, out_dir, "validate_calls")
    for feed in jobs.FEEDS:
        checked = batch.checked(spark, tables_dir, feed)
        rejected = checked.filter(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)
        jobs.quarantine_table(out_dir, feed).append(rejected.dropDuplicates(["feed", "poll_id"]))
    return jobs.read_quarantine(spark, out_dir)


def _load(spark: SparkSession, tables_dir: str, feed: str, out_dir: str | None) -> DataFrame:
    out_dir = _out(spark, out_dir, f"load_{feed}")
    return jobs.load_feed(
        spark, read_calls(spark, tables_dir, feed), feed, jobs.raw_store(out_dir, feed), jobs.quarantine_table(out_dir, feed)
    )


def load_fixtures(spark, tables_dir, out_dir=None):
    """Upsert every landed fixtures call into the raw fixture store."""
    return _load(spark, tables_dir, "fixtures", out_dir)


def load_standings(spark, tables_dir, out_dir=None):
    """Replace each competition's standings snapshot with its latest non-empty call."""
    return _load(spark, tables_dir, "standings", out_dir)


def load_squads(spark, tables_dir, out_dir=None):
    """Upsert the first squad document of every landed squads call."""
    return _load(spark, tables_dir, "squads", out_dir)


def load_players(spark, tables_dir, out_dir=None):
    """Append every player document of every landed players call, each call once."""
    return _load(spark, tables_dir, "players", out_dir)


def cast_failures(spark, tables_dir, out_dir=None):
    """Write the values the staging casts would reject to a quarantine table and return them."""
    out_dir = _out(spark, out_dir, "cast_failures")
    table = VersionedTable(f"{out_dir}/cast_failures", CAST_FAILURES_SCHEMA)
    table.commit(batch.cast_failures(spark, tables_dir))
    return table.read(spark)


def quality_report(spark, tables_dir, out_dir=None):
    """Write the pass or fail line of every checked entity key as a table and return it."""
    out_dir = _out(spark, out_dir, "quality_report")
    table = VersionedTable(f"{out_dir}/quality_report", QUALITY_SCHEMA)
    table.commit(batch.quality_report(spark, tables_dir))
    return table.read(spark)


def process_raw(spark, tables_dir, out_dir=None):
    """Load the raw stores, then write the four flat entity tables; rows per table."""
    out_dir = _out(spark, out_dir, "process_raw")
    stores = jobs.load_all(spark, jobs.landing_calls(spark, tables_dir), out_dir)
    return jobs.process_raw(spark, stores, out_dir)


def publish_reports(spark, tables_dir, out_dir=None):
    """Load, flatten, register the four staging views and write the five report tables."""
    out_dir = _out(spark, out_dir, "publish_reports")
    stores = jobs.load_all(spark, jobs.landing_calls(spark, tables_dir), out_dir)
    flat = jobs.write_flat(spark, stores, out_dir)
    return jobs.publish_reports(spark, flat, out_dir)


def full_refresh(spark, tables_dir, out_dir=None):
    """Daily batch over every landed call: validate, load, flatten, clean and publish."""
    out_dir = _out(spark, out_dir, "full_refresh")
    return jobs.refresh(spark, jobs.landing_calls(spark, tables_dir), out_dir)


def competition_refresh(spark, tables_dir, out_dir=None, league: int = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON):
    out_dir = _out(spark, out_dir, "competition_refresh")
    return scoped.competition_refresh(spark, tables_dir, out_dir, league, season)


def json_export(spark, tables_dir, out_dir=None, report: str = "group_standings"):
    """Write one of the five reports as a JSON-lines folder; returns the lines in report order."""
    out_dir = _out(spark, out_dir, "json_export")
    builders = {
        "match_results": batch.match_results,
        "knockout_results": batch.knockout_results,
        "group_standings": batch.group_standings,
        "top_scorers": batch.top_scorers,
        "team_stats": batch.team_stats,
    }
    return sinks.write_json_lines(builders[report](spark, tables_dir), f"{out_dir}/{report}")


def jdbc_overwrite(
    spark,
    tables_dir,
    url: str,
    properties: dict[str, str],
    table: str = "GROUP_STANDINGS",
    truncate: bool = False,
    batchsize: int = 1000,
):
    """Replace a database table with the group standings report and read it back."""
    report = batch.group_standings(spark, tables_dir)
    sinks.jdbc_overwrite(report, url, table, properties, truncate=truncate, batchsize=batchsize)
    return sinks.jdbc_scan(spark, url, table, properties)


def jdbc_scan(spark, url: str, properties: dict[str, str], table: str, column: str, num_partitions: int = 4):
    """Read a whole database table in parallel, split on a numeric column between its bounds."""
    return sinks.jdbc_scan_split(spark, url, table, properties, column, num_partitions)
