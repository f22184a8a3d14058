"""Shards stay put when one is added, fill evenly, and number their rows without gaps."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from matchday.llm.queries import document_shards
from matchday.llm.sharding import jump_shards, write_shards


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    grown = keys.select("id", *[jump_shards(F.col("id"), n).alias(f"n{n}") for n in (1, 2, 3, 4, 24, 25)]).collect()
    for n in (1, 2, 3, 24):
        for r in grown:
            now, later = r[f"n{n}"], r[f"n{n + 1}"].shard if f"n{n + 1}" in r else None
            assert now.grown in (now.shard, n) and (later is None or later == now.grown)
    for n in (2, 4, 24):
        sizes = Counter(r[f"n{n}"].shard for r in grown)
        assert sorted(sizes) == list(range(n)) and max(abs(s - 20_000 / n) for s in sizes.values()) < 5 * (20_000 / n) ** 0.5


def check(found, texts):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found if r.doc_id is not None) == sorted((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts if i is not None)
    slots, shard_of = defaultdict(list), {}
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.law == "key" and 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24)
        assert shard_of.setdefault(r.doc_id, r.shard) == r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows_keep_their_own_slots(spark, tmp_path):
    """Made-up rows: null and repeated ids, null and empty texts, one very long text, and a third of all rows alike."""
    texts = [(1, "a"), (1, "b"), (None, "c"), (None, None), (-5, ""), (2**62, "é🙂" * 100_000), *[(7, "same")] * 50, *((i, str(i)) for i in range(100, 200))]
    docs = spark.createDataFrame([("x", *t) for t in texts], "shard string, doc_id long, text string").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_shards(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    check(found, texts)
    write_shards(docs.drop("shard"), 24, f"{tmp_path}/shards")
    assert Counter((r.doc_id, r.shard) for r in spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "shard").collect()) == Counter((r.doc_id, r.shard) for r in found)


def test_shards_of_all_documents_and_of_none(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    check(document_shards(spark, f"{data_dir}/sf0.01").collect(), [tuple(r) for r in docs.collect()])
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_shards(spark, str(tmp_path)).collect() == []
