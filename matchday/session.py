"""Session-level helpers: where jobs write, and when a join side may be broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write stores, quarantine tables or stream checkpoints put them
    below this folder unless the caller names another one. It is read from the
    session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "or pass an explicit output folder"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/matchday/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned as is and the join falls back to a shuffle (or to adaptive
    execution's own runtime choice).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
