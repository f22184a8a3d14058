"""URL filter: exact host and path rules first, a word model for every other address.

Names such as ``cheappills`` hide their words, so host labels are split into words by the most likely
path under a unigram model (Viterbi). The words of host and path then go into a multinomial naive Bayes
classifier, which learns from the addresses that the rules decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.html_extraction import Page

#: Longest word that segmentation considers.
MAX_WORD = 24
#: Tokens are hashed into this many buckets, so the classifier has a fixed size.
BUCKETS = 1 << 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none fits.

    A rule ``example.com/en/`` fits ``example.com`` and its subdomains where the path starts with ``/en/``.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def page_texts(pages: DataFrame) -> DataFrame:
    """The whole visible text of every page, and its title: ``text``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [" ".join(Page(source or "").text) for source in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])

    titles = pages.select(F.regexp_extract("html", "(?is)<title[^>]*>(.*?)</title", 1).alias("text"))
    return pages.select("html").mapInArrow(read, "text string").unionByName(titles)


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """How often each lower-case word of letters occurs in a text column: ``word``, ``n``."""
    words = F.explode(F.split(F.lower(F.col(column)), r"[^\p{L}]+")).alias("word")
    return texts.select(words).where(F.length("word").between(1, MAX_WORD)).groupBy("word").agg(F.count("*").alias("n"))


def best_split(label: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely sequence of words; a letter outside every known word costs far more than a known word."""
    unknown = math.log(total + 1.0) + 8
    cost, back = [0.0], [0]
    for end in range(1, len(label) + 1):
        best, at = cost[end - 1] + unknown, end - 1
        for start in range(max(0, end - MAX_WORD), end):
            n = counts.get(label[start:end])
            if n and (c := cost[start] + math.log((total + 1.0) / n)) < best:
                best, at = c, start
        cost.append(best)
        back.append(at)
    words, end = [], len(label)
    while end:
        words.append(label[back[end]:end])
        end = back[end]
    return words[::-1]


def segmented_labels(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """Words of each distinct host label: ``label``, ``words``.

    Every label gets only the part of the vocabulary that occurs in it, by a join on its substrings, so the
    vocabulary may be of any size and is never sent to the tasks as a whole.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    labels = hosts.select(F.explode(F.split("host", "[.-]")).alias("label")).where("label != ''").distinct()
    starts = labels.select("label", F.explode(F.sequence(F.lit(1), F.length("label"))).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(MAX_WORD), F.length("label") - F.col("start") + 1))
    parts = starts.select("label", "start", F.explode(sizes).alias("size")).select(
        "label", F.substring("label", F.col("start"), F.col("size")).alias("word")
    ).distinct()
    known = parts.join(counts, "word").groupBy("label").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split(labels: pd.Series, known: pd.Series) -> pd.Series:
        rows = [[] if k is None else k for k in known]
        return pd.Series([best_split(x, {r["word"]: r["n"] for r in k}, total) for x, k in zip(labels, rows, strict=True)])

    return labels.join(known, "label", "left").select("label", split("label", "known").alias("words"))


def host_words(hosts: DataFrame, labels: DataFrame) -> DataFrame:
    """All words of each distinct host, in any order: ``host``, ``host_words``."""
    split = hosts.select("host").distinct().select("host", F.explode(F.split("host", "[.-]")).alias("label"))
    return split.join(labels, "label").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))


def url_tokens(host_words: Column, path: Column) -> Column:
    """Tokens with the part they come from; all numbers count as one token."""
    parts = F.filter(F.split(F.regexp_replace(F.lower(path), "[0-9]+", "0"), r"[^\p{L}0]+"), lambda x: x != "")
    host = F.coalesce(host_words, F.array().cast("array<string>"))
    return F.concat(F.transform(host, lambda x: F.concat(F.lit("h:"), x)), F.transform(parts, lambda x: F.concat(F.lit("p:"), x)))


def fit_naive_bayes(tokens: DataFrame, label: str = "blocked") -> tuple[float, np.ndarray]:
    """Prior log-odds and one log-odds per bucket, with add-one smoothing, from ``buckets`` and a boolean label.

    Both classes count the same, however many addresses the rules decide either way, and buckets without a labelled
    token say nothing. If all labels agree, the prior alone decides for them. All labelled rows are counted; the driver
    receives at most two counts per bucket.
    """
    known = tokens.where(F.col(label).isNotNull())
    buckets = known.select(label, F.explode("buckets").alias("bucket")).groupBy(label, "bucket").count()
    counts = np.zeros((2, BUCKETS))
    for r in buckets.collect():
        counts[int(r[label]), r["bucket"]] = r["count"]
    allowed, blocked = counts.any(axis=1).tolist()
    if not (allowed and blocked):
        return float(blocked - allowed), np.zeros(BUCKETS)
    seen = counts.any(axis=0)
    share = np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + seen.sum()))
    return 0.0, np.where(seen, share[1] - share[0], 0.0)


def filter_urls(pages: DataFrame, counts: DataFrame, rules: dict[str, str], url: str = "url", learn_from: Column | None = None) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``block_score`` to every row.

    ``counts`` has ``word`` and ``n``. A rule's verdict stands; other addresses are blocked where the classifier
    finds blocking likelier. It learns from the addresses that rules decide, or from those of them where the condition
    ``learn_from`` holds, so that the others can test it. Null and malformed addresses have an empty host and path and
    get the classifier's prior; on a tie, and where no rule decided any address, the verdict is ``allow``. Columns of the
    input with one of the added names are replaced.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    plain = pages.select("*", host.alias("_host"), path.alias("_path"))
    hosts = plain.select(F.col("_host").alias("host"))
    words = host_words(hosts, segmented_labels(hosts, counts)).select(F.col("host").alias("_host"), F.col("host_words").alias("_words"))
    rule, verdict = matching_rule(F.col("_host"), F.col("_path"), rules)
    ruled = plain.join(words, "_host", "left").withColumns({
        "_rule": rule, "_verdict": verdict,
        "_buckets": F.transform(url_tokens(F.col("_words"), F.col("_path")), lambda x: F.pmod(F.xxhash64(x), F.lit(BUCKETS)).cast("int")),
    })
    taught = ruled if learn_from is None else ruled.where(learn_from)
    prior, odds = fit_naive_bayes(taught.select(F.col("_buckets").alias("buckets"), (F.col("_verdict") == "block").alias("blocked")))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for buckets in batches:
            yield pd.Series([prior + odds[np.asarray(b, dtype=int)].sum() for b in buckets], dtype=float)

    scored = ruled.withColumn("_score", score("_buckets"))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "block_score")]
    return scored.select(
        *own, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"),
        F.coalesce("_verdict", F.when(F.col("_score") > 0, "block").otherwise("allow")).alias("verdict"),
        F.col("_score").alias("block_score"),
    )
