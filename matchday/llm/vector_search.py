"""Exact top-k search by integer inner product, with block-at-a-time pruning.

Vectors are packed into blocks of neighbouring ids, each with its largest and smallest value per dimension.
For one query, the sum of the larger products with either extreme bounds every score in a block. Blocks are
scored from the highest bound down, and the rest is skipped once a bound falls below the k-th score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ids that one block, one row of packed candidates and one row of packed queries span.
BLOCK, CANDIDATES, QUERIES = 512, 8192, 1 << 17


def quantized(vector: Column, scale: int = 256) -> Column:
    """Each component as ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _packed(vectors: DataFrame, span: int, name: str) -> DataFrame:
    """One row per dimension count and id range, with the ids and the matrix as bytes."""
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        matrix = np.array(rows["vector"].tolist(), dtype=np.int64)
        return pd.DataFrame({"size": [key[0]], name: [key[1]], f"{name}_ids": [rows["id"].to_numpy().tobytes()], f"{name}_rows": [matrix.tobytes()]})

    keyed = vectors.select("id", "vector", F.size("vector").alias("size"), F.floor(F.col("id") / span).alias(name))
    return keyed.groupBy("size", name).applyInPandas(pack, f"size int, {name} long, {name}_ids binary, {name}_rows binary")


def best_of_blocks(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (score, position in ``rows``) of each query; position -1 where there are fewer.

    Ties go to the smaller position. Scores are exact: products are taken in floating point only while every
    sum stays below 2**53, else in 64-bit integers.
    """
    limit = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    if limit < 2**53:
        queries, rows = queries.astype(np.float64), rows.astype(np.float64)
    starts = np.arange(0, len(rows), BLOCK)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    least = np.iinfo(np.int64).min
    scores, places = np.full((len(queries), k), least), np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        blocks = order[active, step]
        open_ = (bounds[active, blocks] >= scores[active, -1]) | (places[active, -1] < 0)
        active, blocks = active[open_], blocks[open_]
        for block in np.unique(blocks):
            mine, start = active[blocks == block], starts[block]
            found = (queries[mine] @ rows[start:start + BLOCK].T).astype(np.int64)
            where = np.broadcast_to(np.arange(start, start + found.shape[1]), found.shape)
            own = ids[where] == query_ids[mine, None]
            found, where = np.where(own, least, found), np.where(own, -1, where)
            found, where = np.hstack([scores[mine], found]), np.hstack([places[mine], where])
            best = np.lexsort((np.where(where < 0, len(rows), where), -found.astype(np.float64) if limit < 2**53 else ~found), axis=1)[:, :k]
            scores[mine], places[mine] = np.take_along_axis(found, best, 1), np.take_along_axis(where, best, 1)
    return scores, places


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the largest inner product of each query: ``query_id``, ``rank``, ``id``, ``score``.

    Both inputs have ``id`` (long, at most a few rows per id) and ``vector`` (array of long, see ``quantized`` and
    ``usable``). A row with the query's own id is no candidate. Vectors of different length are not compared.
    Ties go to the smaller id. A query with fewer candidates returns all of them, one without any returns no
    row, and so does an empty table. Scores must fit into a long.
    """
    packed = _packed(queries, QUERIES, "query")
    groups = packed.groupBy("size").agg(F.collect_set("query").alias("query"))
    work = _packed(candidates, CANDIDATES, "part").join(groups, "size").withColumn("query", F.explode("query")).join(packed, ["size", "query"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                query_ids, ids, wanted, rows = (np.frombuffer(x, dtype=np.int64) for x in (r.query_ids, r.part_ids, r.query_rows, r.part_rows))
                scores, places = best_of_blocks(wanted.reshape(len(query_ids), -1), query_ids, rows.reshape(len(ids), -1), ids, k)
                i, j = np.nonzero(places >= 0)
                yield pd.DataFrame({"query_id": query_ids[i], "id": ids[places[i, j]], "score": scores[i, j]})

    found = work.mapInPandas(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
