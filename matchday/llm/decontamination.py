"""Benchmark decontamination with spaced seeds.

A seed hashes some words of a short window and ignores the others, by a fixed mask, so that a copy with
replaced words still shares seeds with its benchmark item. Every window of every document is looked up among
the seeds of all windows of all items; at each hit the item is laid over the document and words are compared in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.session import bounded_broadcast

#: Word positions that each mask keeps; the others may differ.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 5, 7))
SPAN = 8
#: Places over which a part of an item is judged by itself, so 13 words quoted in a row count however long the item is.
PASSAGE = 26
#: Up to so many seeds are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_SEEDS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; null and empty texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _windows(words: Column) -> Column:
    """First positions of the windows, none for texts shorter than a window."""
    last = F.size(words) - SPAN
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0))))


def _seeds(words: Column, at: Column) -> Column:
    """One hash per mask of the window that starts at ``at``."""
    return F.array(*[F.xxhash64(F.lit(i), *[F.get(words, at + k) for k in mask]) for i, mask in enumerate(MASKS)])


def _most_in_passage(same: Column) -> Column:
    """The largest number of true values among ``PASSAGE`` consecutive ones."""
    one = lambda i: F.coalesce(F.get(same, i), F.lit(False)).cast("int")

    def step(seen: Column, i: Column) -> Column:
        now = seen["now"] + one(i) - one(i - PASSAGE)
        return F.struct(now.alias("now"), F.greatest(seen["most"], now).alias("most"))

    places = F.sequence(F.lit(0), F.greatest(F.size(same) - 1, F.lit(0)))
    return F.aggregate(places, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), step, lambda seen: seen["most"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Benchmark items that a document repeats: ``doc_id``, ``item_id``, ``n_equal``, ``n_words``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are ignored.
    An item counts as repeated where at least ``min_share`` of its words, or of any 26 places in a row, stand at the same
    place of the document, and no fewer than 6. ``n_equal`` counts them over the whole item, where most do. Items or documents
    shorter than a window of 8 words, null and empty ones give no row: so few words repeat by chance. Repeated rows give one row.
    """
    items = benchmark.select(F.col("item_id").alias("item"), words_of(F.col("text")).alias("item_words")).where(F.size("item_words") >= SPAN)
    places = items.select("item", "item_words", F.explode(_windows(F.col("item_words"))).alias("item_at"))
    before = F.when(F.col("item_at") > 0, _seeds(F.col("item_words"), F.col("item_at") - 1)).alias("before")
    seeds = places.select(F.col("item").alias("item_id"), F.size("item_words").alias("n_words"), "item_at", before, F.explode(_seeds(F.col("item_words"), F.col("item_at"))).alias("seed"))
    small = bounded_broadcast(seeds, MAX_BROADCAST_SEEDS)

    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    windows = texts.select("doc_id", "words", F.explode(_windows(F.col("words"))).alias("at"))
    keyed = windows.select("doc_id", "words", "at", F.explode(_seeds(F.col("words"), F.col("at"))).alias("seed"))
    start = (F.col("at") - F.col("item_at")).alias("start")
    if small is seeds:  # the words of a document must not travel with each of its windows
        laid = keyed.join(seeds, "seed").select("doc_id", "item_id", "n_words", start).distinct().join(texts, "doc_id")
    else:  # of hits in a row, the first lays the item over the same place as the others
        follows = F.coalesce(F.arrays_overlap(_seeds(F.col("words"), F.col("at") - 1), F.col("before")), F.lit(False))
        laid = keyed.join(small, "seed").where(~follows).select("doc_id", "item_id", "n_words", start, "words")
        items = F.broadcast(items)

    passage = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.col("n_words") + F.least("start", F.lit(0)))
    faced = laid.select("doc_id", "item_id", "n_words", "start", passage.alias("passage")).join(items, F.col("item_id").eqNullSafe(F.col("item")))
    facing = F.slice("item_words", F.greatest(-F.col("start"), F.lit(0)) + 1, F.size("item_words"))
    same = F.zip_with("passage", facing, lambda a, b: F.coalesce(a == b, F.lit(False)))
    checked = faced.select("doc_id", "item_id", "n_words", same.alias("same"))
    checked = checked.select("doc_id", "item_id", "n_words", F.size(F.filter("same", lambda x: x)).alias("n_equal"), _most_in_passage(F.col("same")).alias("most"))
    enough = (F.col("n_equal") >= min_share * F.col("n_words")) | (F.col("most") >= min_share * PASSAGE)
    counted = F.when(enough & (F.col("n_equal") >= SPAN - 2), F.col("n_equal"))
    return checked.groupBy("doc_id", "item_id").agg(F.max(counted).alias("n_equal"), F.max("n_words").alias("n_words")).where("n_equal is not null")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns.

    A document goes for its own text alone, so rows without an id, or with one that a leak has too, are judged right.
    """
    key = F.xxhash64("text")
    leaks = benchmark_overlaps(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, key == F.col("_leak"), "left_anti")
