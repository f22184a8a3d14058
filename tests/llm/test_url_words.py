"""Words of host names, known from pages made up for the test."""

from pyspark.sql import functions as F

from matchday.llm import queries, url_filter


def test_words_of_page_bodies_keep_host_words_whole(spark):
    html = "<title>News as in May</title><p>A <b>cas</b>ino with cheap&nbsp;pills</p><script>var o, c</script>"
    pages = spark.createDataFrame([(html,), (None,)], "html string")
    counts = url_filter.word_counts(url_filter.page_texts(pages), "text").cache()
    assert {r.word for r in counts.collect()} == set("news as in may a casino with cheap pills".split())
    hosts = spark.createDataFrame([("cheapcasino.example",)], "host string")
    assert {r.label: r.words for r in url_filter.segmented_labels(hosts, counts).collect()}["cheapcasino"] == ["cheap", "casino"]


def test_the_classifier_agrees_with_rules_it_did_not_learn_from(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")
    counts = url_filter.word_counts(url_filter.page_texts(pages), "text").cache()
    judged = url_filter.filter_urls(pages.select("page_id", "url"), counts, queries.URL_RULES, learn_from=F.col("page_id") % 3 != 0)
    held_out = judged.where("page_id % 3 = 0 AND rule IS NOT NULL")
    right = {r.verdict: r.share for r in held_out.groupBy("verdict").agg(F.avg(((F.col("block_score") > 0) == (F.col("verdict") == "block")).cast("int")).alias("share")).collect()}
    assert right["allow"] > 0.95 and right["block"] > 0.95


def test_addresses_without_a_rule_follow_the_only_known_verdict(spark):
    pages = spark.createDataFrame([("http://a.com/x",), ("http://b.org/x",), (None,)], "url string")
    counts = spark.createDataFrame([("a", 1)], "word string, n long")
    verdicts = lambda rules: {r.verdict for r in url_filter.filter_urls(pages, counts, rules).collect()}
    assert verdicts({"com/": "block"}) == {"block"}
    assert verdicts({"com/": "allow"}) == verdicts({}) == {"allow"}
