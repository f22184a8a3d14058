"""Exact ranked search for the terms of many queries, short posting lists first.

Every task turns its documents into blocks: posting lists of the query terms and the length of each document. With the
document counts of all terms known, each block answers all queries. For a query, the short lists are added up into one
list of partial scores (term at a time). That list and the long ones are then read together, document by document: lists
whose best scores together cannot reach the k-th best score so far offer no candidates of their own, and the candidates
of the others are sought in them by skipping, as long as they can still reach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.text import RangeHash, as_bytes, lower_ascii, pieces
from matchday.session import run_dir

#: Queries answered in one pass over the index; more are split by a hash of their id.
QUERIES_AT_ONCE = 5_000
#: About how many bytes of text one block of the index covers.
BLOCK = 1 << 24
#: A list is long if it holds more than this share of a block's documents.
LONG_SHARE = 1 / 16
#: Stands for a missing document id inside the index, so that it sorts last on ties.
NO_ID = (1 << 63) - 1

BLOCK_SCHEMA = "docs array<long>, lengths array<long>, terms array<int>, starts array<int>, holders array<int>, times array<int>"
HIT = "query int, doc_id long, score long"


def term_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every term: a run of ASCII letters, ASCII digits and all characters beyond ASCII."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    inside = (data >= 128) | ((data >= 48) & (data <= 57)) | ((data >= 65) & (data <= 90)) | ((data >= 97) & (data <= 122))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term of all texts, A-Z in lower case, and the text it stands in."""
    data, offsets = as_bytes(texts)
    data = lower_ascii(data)
    starts, ends, text = term_bounds(data, offsets)
    return RangeHash(data)(starts, ends), text


def build_index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Blocks of the index over whole texts, for terms whose hashes are in the sorted ``vocabulary``."""

    def postings(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Document ids and lengths, and per posting its term, the place of its document, and the occurrences."""
        hashes, text = term_hashes(part.column("text"))
        at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        found, times = np.unique(at[known] * part.num_rows + text[known], return_counts=True)
        ids = pc.fill_null(part.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False)
        return ids, np.bincount(text, minlength=part.num_rows), found // part.num_rows, found % part.num_rows, times

    def block(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        before = np.cumsum([0, *[len(p[0]) for p in parts]])
        docs_, lengths, term, times = (np.concatenate([p[i] for p in parts]) for i in (0, 1, 2, 4))
        holders = np.concatenate([p[3] + n for p, n in zip(parts, before, strict=False)])
        order = np.argsort(term, kind="stable")  # within a term, documents keep their order
        terms, starts = np.unique(term[order], return_index=True)
        values = {"docs": docs_, "lengths": lengths, "terms": terms, "starts": np.append(starts, len(term)), "holders": holders[order], "times": times[order]}
        wide = {"docs": pa.int64(), "lengths": pa.int64()}
        lists = [pa.ListArray.from_arrays(np.array([0, len(v)], np.int32), pa.array(v).cast(wide.get(name, pa.int32()))) for name, v in values.items()]
        return pa.RecordBatch.from_arrays(lists, list(values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in pieces(batch):
                waiting.append(postings(part))
                size += part.nbytes
                if size >= BLOCK:
                    yield block(waiting)
                    waiting, size = [], 0
        if waiting:
            yield block(waiting)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, BLOCK_SCHEMA)


class Ranker:
    """Answers all queries on one block after another and keeps the best ``k`` of each."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, k: int):
        self.queries, self.weights, self.documents, self.terms, self.k = queries, weights, documents, terms, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)  # scores and document ids
        self.skipped = 0  # postings of long lists that no candidate needed

    def add(self, block: dict[str, np.ndarray]) -> None:
        docs, lengths, starts, holders = (block[c] for c in ("docs", "lengths", "starts", "holders"))
        spread = 10 + (90 * lengths * self.documents) // max(self.terms, 1)
        times = block["times"].astype(np.int64)
        sizes = np.diff(starts)
        scores = np.repeat(self.weights[block["terms"]], sizes) * ((1_000_000_000 * times) // (1000 * times + 8 * spread[holders]))
        tops = np.maximum.reduceat(scores, starts[:-1]) if len(sizes) else scores
        for number, query in enumerate(self.queries):
            lists = np.searchsorted(block["terms"], query)
            query, lists = query[lists < len(sizes)], lists[lists < len(sizes)]
            lists = lists[block["terms"][lists] == query]  # terms that the block holds
            if len(lists):
                self._answer(number, lists, sizes, starts, holders, scores, tops, docs)

    def _answer(self, number, lists, sizes, starts, holders, scores, tops, docs) -> None:
        k = self.k
        known = self.best[number][0]
        floor = int(known[-1]) if len(known) == k else 1
        long = sizes[lists] > LONG_SHARE * len(docs)
        short, long = lists[~long], lists[long]

        # term at a time: the sums of all short lists, as one list by document
        if len(short):
            spans = [slice(starts[t], starts[t + 1]) for t in short.tolist()]
            found, order = np.unique(np.concatenate([holders[s] for s in spans]), return_inverse=True)
            sums = np.zeros(len(found), np.int64)
            np.add.at(sums, order, np.concatenate([scores[s] for s in spans]))
            if len(sums) >= k:
                floor = max(floor, int(np.partition(sums, -k)[-k]))
        else:
            found, sums = np.zeros(0, holders.dtype), np.zeros(0, np.int64)

        # document at a time: the lists that can lift a document over the floor only together with others are not read for candidates
        long = long[np.argsort(tops[long], kind="stable")]
        reach = np.cumsum(tops[long])
        passive = int(np.searchsorted(reach, floor))  # these lists together stay below the floor
        for t in long[passive:].tolist():
            span = slice(starts[t], starts[t + 1])
            merged = np.union1d(found, holders[span])
            total = np.zeros(len(merged), np.int64)
            total[np.searchsorted(merged, found)] = sums
            total[np.searchsorted(merged, holders[span])] += scores[span]
            found, sums = merged, total
        for i in range(passive - 1, -1, -1):
            can = sums + reach[i] >= floor
            found, sums = found[can], sums[can]
            span = slice(starts[long[i]], starts[long[i] + 1])
            there = holders[span]
            at = np.minimum(np.searchsorted(there, found), len(there) - 1)
            hit = there[at] == found
            self.skipped += len(there) - int(hit.sum())
            sums = sums + np.where(hit, scores[span][at], 0)

        can = sums >= floor
        scored, ids = np.concatenate([known, sums[can]]), np.concatenate([self.best[number][1], docs[found[can]]])
        order = np.lexsort((ids, -scored))[:k]
        self.best[number] = (scored[order], ids[order])

    def hits(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self.best)), [len(s) for s, _ in self.best])
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *[b[i] for b in self.best]]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])


def best_documents(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of each query over all blocks; each task passes on no more than ``k`` per query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker = Ranker(queries, weights, documents, terms, k)
        for batch in batches:
            for row in range(batch.num_rows):
                ranker.add({name: batch.column(name)[row].values.to_numpy(zero_copy_only=False) for name in batch.schema.names})
        yield ranker.hits()

    hits = index.mapInArrow(run, HIT).withColumn("task", F.spark_partition_id() % 256)
    place = lambda *key: F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "doc_id"))
    some = hits.withColumn("rank", place("query", "task")).where(F.col("rank") <= k)  # so that no task gets the hits of all others
    return some.withColumn("rank", place("query")).where(F.col("rank") <= k).drop("task")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` best documents of each query with a score above 0.

    A term's weight falls with the number of documents that hold it, and its share of a document's score rises with its
    occurrences and falls with the document's length. Scores are integers; on a tie the smaller id comes first. Rows of
    ``queries`` with the same ``item_id`` are one query with the terms of all. Texts without terms match nothing, and rows
    of ``docs`` that repeat, or have no id, are documents of their own. Nothing is approximate.
    """
    spark = docs.sparkSession
    found = None
    passes = -(-queries.count() // QUERIES_AT_ONCE)
    for number in range(passes):
        some = queries.select("item_id", "text").where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        hashes, row = term_hashes(some["text"].combine_chunks())
        items = some["item_id"].to_pylist()
        ids = list(dict.fromkeys(items))
        place = {item: i for i, item in enumerate(ids)}
        vocabulary, term = np.unique(hashes, return_inverse=True)
        of_query = np.array([place[item] for item in items], np.int64)[row]
        pairs = np.unique(of_query * max(len(vocabulary), 1) + term)
        wanted = np.split(pairs % max(len(vocabulary), 1), np.searchsorted(pairs, np.arange(1, len(ids)) * max(len(vocabulary), 1)))

        path = run_dir(spark, "lexical_index")
        build_index(docs, vocabulary).write.parquet(path)
        index = spark.read.parquet(path)
        documents, terms = index.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        sizes = F.zip_with(F.slice("starts", 2, F.size("terms")), F.slice("starts", 1, F.size("terms")), lambda end, start: end - start)
        held = index.select(F.explode(F.arrays_zip("terms", sizes.alias("size"))).alias("t")).groupBy("t.terms").agg(F.sum("t.size"))
        weights = np.zeros(len(vocabulary), np.int64)
        for t, df in held.toPandas().itertuples(index=False):
            weights[t] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = best_documents(index, wanted, weights, documents, terms, k).join(F.broadcast(names), "query")
        best = best.select("item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
        found = best if found is None else found.unionByName(best)
    return found if found is not None else spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
