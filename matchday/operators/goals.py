"""When each goal fell, read from polls that show only the running score.

A mark says when a side's score was first and last seen at one value. Marks of any two sets of polls merge by their
earliest and latest poll, so they can be kept current in any order of arrival, and a poll counted twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions.casts import strict_int
from matchday.functions.plan import compute_once

MARKS_SCHEMA = (
    "fixture_id int, side string, score int, "
    "first struct<poll_id: bigint, seq: int, fetched_at: timestamp_ntz, minute: int>, last struct<poll_id: bigint, seq: int>"
)


def _merged(marks: DataFrame) -> DataFrame:
    return marks.groupBy("fixture_id", "side", "score").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def merge_marks(stored: DataFrame, new: DataFrame) -> DataFrame:
    return _merged(stored.unionByName(new))


def score_marks(fixture_rows: DataFrame) -> DataFrame:
    """The marks of fixture documents; a side without a score gives none."""
    d = F.col("d")
    parsed = fixture_rows.select("fixture_id", "poll_id", "seq", "fetched_at", F.from_json("data", schemas.SCORE_DOC).alias("d"))
    side = lambda name: F.struct(F.lit(name).alias("side"), strict_int(d["goals"][name], f"{name}_goals").alias("score"))
    scores = compute_once(parsed.select(
        "fixture_id", "poll_id", "seq",
        F.struct("poll_id", "seq", "fetched_at", d["fixture"]["status"]["elapsed"].alias("minute")).alias("first"),
        F.array(side("home"), side("away")).alias("sides"),
    ))
    rows = scores.select("fixture_id", "first", F.struct("poll_id", "seq").alias("last"), F.inline("sides"))
    return _merged(rows.filter(F.col("score").isNotNull()))


def goal_timeline(marks: DataFrame) -> DataFrame:
    """One row per goal that stands, with the first poll that showed it.

    Goals up to the score that a side was last seen with stand. The first poll with at least that many goals dates
    each, so goals taken back for good have no row, and two goals first seen together have the same poll.
    """
    sides = marks.groupBy("fixture_id", "side").agg(
        F.max_by("score", "last").alias("final"), F.collect_list(F.struct("score", "first")).alias("marks")  # one per score
    )
    numbered = sides.filter(F.col("final") > 0).select(
        "fixture_id", "side", "marks", F.explode(F.sequence(F.lit(1), F.col("final"))).alias("goal_number")
    )
    shown = F.filter("marks", lambda m: m["score"] >= F.col("goal_number"))
    return numbered.select("fixture_id", "side", "goal_number", F.array_min(F.transform(shown, lambda m: m["first"])).alias("f")).select(
        "fixture_id", "side", "goal_number", "f.*"
    )
