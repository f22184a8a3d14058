import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from matchday import schemas
from matchday.config import FEED_TABLES


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("matchday-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchday-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def body(*docs, **extra):
    """A call body with ``docs`` as its response (made up for the tests)."""
    envelope = {"errors": [], "paging": {"current": 1, "total": 1}, "response": list(docs)}
    envelope.update(extra)
    return json.dumps(envelope)


class Landing:
    """A landing folder written by a test, one Parquet table per feed."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = str(root)

    def write(self, feed, rows):
        table = FEED_TABLES[feed]
        df = self.spark.createDataFrame(rows, schemas.LANDING[feed])
        df.write.mode("overwrite").parquet(f"{self.root}/{table}.parquet")
        return self

    def write_tracked(self, rows):
        df = self.spark.createDataFrame(rows, schemas.TRACKED_TEAMS)
        df.write.mode("overwrite").parquet(f"{self.root}/tracked_teams.parquet")
        return self


@pytest.fixture
def landing(spark, tmp_path):
    land = Landing(spark, tmp_path / "landing")
    # every feed starts empty
    for feed in FEED_TABLES:
        land.write(feed, [])
    land.write_tracked([])
    return land
