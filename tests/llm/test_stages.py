"""Stages of the corpus pipeline on documents made up for the tests."""

from matchday.llm import stages


def test_near_duplicates_keep_documents_without_or_with_repeated_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("c")), (7, text("d")), (9, text("e")), (8, text("e") + " more"), (None, text("e")), (None, None), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in stages.drop_near_duplicates(spark, docs, "").collect()]
    expected = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (8, text("e") + " more"), (None, None), (None, None), (3, "")]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_leaks_go_by_their_own_text(spark, tmp_path):
    """A leak without an id, and a leak and a clean document with one id; all texts are made up."""
    item = " ".join(f"question{i}" for i in range(30))
    clean = " ".join(f"answer{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, item), (None, clean), (5, f"so {item} it is"), (5, clean), (6, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in stages.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=repr) == sorted([(None, clean), (5, clean), (6, None), (6, "")], key=repr)
