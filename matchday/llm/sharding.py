"""Shards of a table by jump consistent hashing: a document's key and the number of shards decide where it goes.

No table of the ring is kept. Each key jumps through ever higher shard numbers by its own series of hashes, and stays at
the last one below the number of shards. One more shard only adds a place to jump to, so documents move nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.session import run_dir

#: A size in bytes counts this much more than the text, for the record around it.
RECORD_BYTES = 8


def jump_shards(key: Column, shards: int) -> Column:
    """A struct of the key's ``shard`` among ``shards``, and its ``grown`` shard if there is one more.

    From shard ``s`` a draw ``u`` in (0, 1] jumps to ``floor((s + 1) / u)``. The last jump, which leaves the shards, says
    where the key would go with more of them. Keys that are NULL share one shard.
    """
    draw = lambda step: (F.pmod(F.xxhash64(key, step), F.lit(1 << 31)) + 1) / F.lit(float(1 << 31))
    jump = lambda state, step: F.when(
        state["next"] < shards,
        F.struct(state["next"].alias("shard"), F.floor((state["next"] + 1) / draw(step)).cast("long").alias("next")),
    ).otherwise(state)
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    found = lambda state: F.struct(
        state["shard"].cast("int").alias("shard"),
        F.when(state["next"] == shards, state["next"]).otherwise(state["shard"]).cast("int").alias("grown"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, found)  # every jump goes up by one at least


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` of every row of ``docs``.

    ``size`` is that of the text in UTF-8 (0 for NULL) and of the record around it. Slots number the rows of a shard from
    0 without gaps. Rows never move for that: every task sorts its own rows by shard, and starts from the rows that
    earlier tasks have for the shard, so a shard may be of any size. Rows that repeat have slots of their own. The rows,
    without their texts, are first stored in the shared folder, as the numbering reads them twice.
    """
    content = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = docs.select(
        key, (F.octet_length(content) + RECORD_BYTES).cast("long").alias("size"), F.crc32(content).alias("text_crc32"), jump_shards(F.col(key), shards).alias("to")
    )
    sorted_rows = sized.select(key, "size", "text_crc32", "to.shard", F.col("to.grown").alias("grown_shard")).sortWithinPartitions("shard")
    path = run_dir(docs.sparkSession, "shards")
    sorted_rows.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path).withColumn("task", F.shiftright("place", 33))

    parts = rows.groupBy("shard", "task").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("shard", "task", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(starts, ["shard", "task"]).select(key, "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, shards: int, path: str, key: str = "doc_id") -> None:
    """Write the rows of ``docs`` as Parquet, one folder ``shard=<n>`` per shard; a large shard has many files."""
    docs.withColumn("shard", jump_shards(F.col(key), shards)["shard"]).write.partitionBy("shard").parquet(path)
