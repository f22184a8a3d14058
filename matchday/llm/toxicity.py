"""Toxicity by maximum-scoring segments of word log-odds.

Words that mark toxic documents are learnt from labels as word beginnings, so inflected and compound forms count too.
Each occurrence adds its log-odds, every other word takes a little away, and a linear scan finds all passages whose
sum cannot be raised by making them longer or shorter. The best passage is judged against what chance gives in a
text of that length, by the extreme-value law of such sums, and a logistic curve turns this into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.text import RangeHash, as_bytes, lower_ascii, pieces, word_bounds

#: Lengths in bytes of the word beginnings that are learnt.
STEMS = range(3, 13)
#: The Dirichlet prior: this many documents of either label are taken to hold each stem already.
PRIOR = 0.5
#: Stems are kept from this log-odds ratio on, if it exceeds its standard error so many times.
LEAST_ODDS, LEAST_Z = 2.0, 3.2


class Model(NamedTuple):
    stems: np.ndarray  # sorted hashes
    odds: np.ndarray
    drift: float  # what a word without a known stem adds; below 0
    curve: np.ndarray  # weights of 1, the best sum and the logarithm of the number of words


def _stem_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, which words are long enough and the hashes of their beginnings."""
    hashed = RangeHash(data)
    for length in STEMS:
        word = np.flatnonzero(ends - starts >= length)
        yield word, hashed(starts[word], starts[word] + length)


def _stem_counts(docs: DataFrame) -> DataFrame:
    """In how many toxic and other documents each stem occurs: ``stem``, ``toxic``, ``clean``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                data, offsets = as_bytes(part.column("text"))
                data = lower_ascii(data)
                starts, ends, first = word_bounds(data, offsets)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                toxic = part.column("toxic").to_numpy()
                found = [np.stack([h, text[word].astype(np.uint64)]) for word, h in _stem_hashes(data, starts, ends)]
                stem, doc = np.unique(np.concatenate(found, axis=1), axis=1)
                stem, at = np.unique(stem, return_inverse=True)
                label = toxic[doc.astype(np.int64)] == 1
                yield pa.RecordBatch.from_pydict({"stem": stem.view(np.int64), "toxic": np.bincount(at[label], minlength=len(stem)), "clean": np.bincount(at[~label], minlength=len(stem))})

    counts = docs.select("text", "toxic").mapInArrow(count, "stem long, toxic long, clean long")
    return counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def segments(at: list[int], odds: list[float], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as first word, end and sum, for words ``at`` with ``odds`` amid others that add ``drift``."""
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, last one with a smaller sum before
    total, last = 0.0, 0
    for word, value in zip(at, odds, strict=True):
        before = total + drift * (word - last)
        total, last = before + value, word + 1
        first, low = word, before
        while True:
            other = len(found) - 1
            while other >= 0 and found[other][2] >= low:
                other = found[other][4]
            if other < 0 or found[other][3] >= total:
                found.append((first, word + 1, low, total, other))
                break
            first, low = found[other][0], found[other][2]
            del found[other:]
    return [(first, end, high - low) for first, end, low, high, _ in found]


def _passages(texts: pa.Array, model: Model) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and the passages of each text."""
    data, offsets = as_bytes(texts)
    data = lower_ascii(data)
    starts, ends, first = word_bounds(data, offsets)
    odds = np.zeros(len(starts))
    if len(model.stems) and len(starts):
        for word, stem in _stem_hashes(data, starts, ends):
            place = np.minimum(np.searchsorted(model.stems, stem), len(model.stems) - 1)
            known = model.stems[place] == stem
            odds[word[known]] = np.maximum(odds[word[known]], model.odds[place[known]])
    hits = np.flatnonzero(odds)
    cuts = np.searchsorted(hits, first)
    for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
        yield int(first[i + 1] - first[i]), segments((hits[a:b] - first[i]).tolist(), odds[hits[a:b]].tolist(), model.drift) if b > a else []


def _evidence(words: np.ndarray, best: np.ndarray) -> np.ndarray:
    """What the calibration curve weighs: by chance, the best sum grows with the logarithm of the text's length."""
    return np.stack([np.ones(len(words)), np.minimum(best, 30.0), np.where(best > 0, np.log1p(words), 0.0)], axis=1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> Model:
    """Learns from the ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, matched by ``doc_id``.

    At most ``max_labels`` labelled documents are used, picked by a hash of their id; this bounds the model and what
    reaches the driver. Null labels are left out, and equal texts count once. Without any toxic label, no
    document is found toxic.
    """
    picked = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text is not null")
    known = known.groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).select("text", "toxic").checkpoint()
    size = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    side = lambda name, total: (F.col(name) + PRIOR) / (total + 2 * PRIOR)
    odds = F.log(side("toxic", toxic) / side("clean", clean))
    error = F.sqrt(1 / (F.col("toxic") + PRIOR) + 1 / (F.col("clean") + PRIOR))
    kept = _stem_counts(known).select("stem", odds.alias("odds"), error.alias("error")).where((F.col("odds") >= LEAST_ODDS) & (F.col("odds") >= LEAST_Z * F.col("error"))).toPandas()
    stems = kept["stem"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(stems)
    model = Model(stems[order], kept["odds"].to_numpy(float)[order], -0.02, np.array([-5.0, 1.0, 0.0]))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                rows = [(n, max((s for _, _, s in found), default=0.0)) for n, found in _passages(part.column("text"), model)]
                yield pa.RecordBatch.from_pydict({"words": [r[0] for r in rows], "best": [r[1] for r in rows], "toxic": part.column("toxic").cast(pa.int64())})

    sample = known.mapInArrow(best, "words long, best double, toxic long").toPandas()
    x, y = _evidence(sample["words"].to_numpy(), sample["best"].to_numpy()), sample["toxic"].to_numpy(float)
    curve = np.zeros(3)
    for _ in range(30 if len(y) else 0):  # Newton's method, held back by a small penalty
        p = 1 / (1 + np.exp(-x @ curve))
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * curve)
    return model._replace(curve=curve) if toxic else model


def score_toxicity(docs: DataFrame, model: Model, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``toxicity`` from 0 to 1, and ``passages``: an array of first word, end and sum, for every row.

    Columns of the input that have one of the added names are replaced. Only ``text`` is judged. Null and empty texts have no passage and a low score, like any text without a known stem.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                rows = list(_passages(part.column("text"), model))
                best = np.array([max((s for _, _, s in found), default=0.0) for _, found in rows])
                p = 1 / (1 + np.exp(-_evidence(np.array([n for n, _ in rows]), best) @ model.curve))
                passages = pa.array([[{"first": a, "end": b, "sum": s} for a, b, s in found] for _, found in rows], pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32(), "sum": pa.float64()})))
                yield pa.RecordBatch.from_arrays([*map(part.column, keep), pa.array(p), passages], [*keep, "toxicity", "passages"])

    keep = [c for c in keep if c not in ("toxicity", "passages")]
    kind = docs.select(keep).schema
    added = T.StructType.fromDDL("toxicity double, passages array<struct<first:int,end:int,sum:double>>")
    return docs.select(*{*keep, "text"}).mapInArrow(score, T.StructType([*kind, *added]))
