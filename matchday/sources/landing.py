"""Landing tables: one row per API call, read with declared schemas.

A folder of landing tables holds ``fixture_calls``, ``standing_calls``,
``squad_calls``, ``player_calls``, ``live_calls`` and the reference tables ``tracked_teams`` and
``competitions``, each as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.config import FEED_TABLES


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_calls(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Landing rows of one feed, as stored (repeated copies included)."""
    return spark.read.schema(schemas.LANDING[feed]).parquet(table_path(tables_dir, FEED_TABLES[feed]))


def read_live_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixture calls of the five-minute poller, each with one match day of a competition."""
    return spark.read.schema(schemas.LANDING["fixtures"]).parquet(table_path(tables_dir, "live_calls"))


def read_all_calls(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {feed: read_calls(spark, tables_dir, feed) for feed in FEED_TABLES}


def read_tracked_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TRACKED_TEAMS).parquet(table_path(tables_dir, "tracked_teams"))


def read_competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.COMPETITIONS).parquet(table_path(tables_dir, "competitions"))


def one_row_per_call(calls: DataFrame) -> DataFrame:
    """Collapse repeated deliveries of a call (rows sharing a poll_id are copies).

    This shuffles whole bodies, so jobs whose result does not change under
    repeated calls (upserts, snapshot replacement, per-call statistics) skip it
    and deduplicate small per-call or per-document rows instead.
    """
    return calls.dropDuplicates(["poll_id"])


def stream_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source needs a folder or a glob. A single Parquet file is turned
    into a glob that matches exactly that file.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_calls_stream(spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing rows of one feed read as a stream from a file or folder of Parquet files.

    Files are picked up at any depth below the folder, so landing folders may be
    organised by day or by delivery.
    """
    reader = spark.readStream.schema(schemas.LANDING[feed]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def with_feed(calls: DataFrame, feed: str) -> DataFrame:
    return calls.withColumn("feed", F.lit(feed))
