"""Ranked search against a plain version that scores every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from matchday.llm import lexical_search
from matchday.llm.queries import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain(docs, queries, k=10):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    total, documents = sum(sizes), sum(s > 0 for s in sizes)
    held = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in wanted.items():
        scored = []
        for (i, c), n in zip(counts, sizes, strict=True):
            found = [t for t in words if t in c]
            m = 10 + 90 * n * documents // total if found else 0
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in found)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        rows += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=repr)


def found(spark, folder):
    return sorted(map(tuple, ranked_documents(spark, str(folder)).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_of_whole_tables(spark, data_dir, folder):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/{name}.parquet").select(*columns).collect()]
    assert found(spark, f"{data_dir}/{folder}") == plain(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))


@pytest.mark.parametrize("at_once", [5_000, 2])
def test_odd_texts_in_small_blocks(spark, tmp_path, monkeypatch, at_once):
    """Made-up rows: ties, repeated and missing ids, null and empty texts, one very long text, letters beyond ASCII."""
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    docs = [(i, f"common {'rare' * (i % 7 == 0)} w{i % 11} É{i % 3}_x") for i in range(120)]
    docs += [(5, "common rare"), (None, "common rare"), (None, None), (200, ""), (201, "--"), (202, "common " * 200_000 + "İ9")]
    queries = [(1, "COMMON Rare w3"), (2, "é1 É1"), (3, None), (4, "unseen"), (5, "common"), (5, "w4"), (None, "İ9 x")]
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(queries, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert found(spark, tmp_path) == plain(docs, queries)


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert found(spark, tmp_path) == []
    spark.createDataFrame([(1, "a")], "item_id long, text string").write.mode("overwrite").parquet(f"{tmp_path}/benchmark.parquet")
    assert found(spark, tmp_path) == []


def test_long_lists_are_skipped_without_changing_the_result():
    rng = np.random.default_rng(3)
    documents, k = 4_000, 5
    holders = [np.flatnonzero(rng.random(documents) < share) for share in (0.9, 0.5, 0.3, 0.01, 0.002)]
    block = {"docs": np.arange(documents), "lengths": np.full(documents, 20), "terms": np.arange(5), "starts": np.cumsum([0, *map(len, holders)]),
             "holders": np.concatenate(holders), "times": rng.integers(1, 4, sum(map(len, holders)))}
    weights = np.array([10, 60, 120, 4000, 6000])
    ranker = lexical_search.Ranker([np.arange(5), np.array([0, 2])], weights, documents, 20 * documents, k)
    ranker.add(block)
    score = np.zeros((2, documents), np.int64)
    for t, h in enumerate(holders):
        times = block["times"][block["starts"][t]:block["starts"][t + 1]]
        value = weights[t] * (10**9 * times // (1000 * times + 800))
        score[0, h] += value
        score[1, h] += value * (t in (0, 2))
    for found_, all_ in zip(ranker.best, score, strict=True):
        order = np.lexsort((np.arange(documents), -all_))[:k]
        assert found_[1].tolist() == order.tolist() and found_[0].tolist() == all_[order].tolist()
    assert ranker.skipped > 1_000
