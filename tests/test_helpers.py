import contextlib
import io

from pyspark.sql import functions as F

from matchday.functions.plan import compute_once
from matchday.session import bounded_broadcast


def explain(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_compute_once_keeps_rows_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, "x")], "a int, b string")
    assert sorted(map(tuple, compute_once(df).collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert compute_once(df).schema == df.schema


def test_compute_once_keeps_filters_above_the_parse(spark):
    df = spark.createDataFrame([('{"a": 1}',), ('{"a": 2}',)], "j string")
    parsed = df.select(F.from_json("j", "a int").alias("p"))
    plain = explain(parsed.filter(F.col("p.a") > 1).select("p.a"))
    fenced = explain(compute_once(parsed).filter(F.col("p.a") > 1).select("p.a"))
    assert plain.count("from_json") > fenced.count("from_json") == 1


def test_bounded_broadcast_only_within_bound(spark):
    small = spark.range(5)
    big = spark.range(50)
    probe = spark.range(100).withColumnRenamed("id", "k")
    hinted = explain(probe.join(bounded_broadcast(small, 10), probe.k == F.col("id")))
    assert "BroadcastHashJoin" in hinted
    assert bounded_broadcast(big, 10) is big
