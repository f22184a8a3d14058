"""Secret scan: fixed patterns for known kinds, character Markov models for any other random string.

Two first-order models of characters, one of random strings and one of ordinary identifiers, are trained from
labelled samples. A long unbroken token counts as a secret where the random model explains it clearly better.
Everything is built from column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns of the known kinds, in reporting order: pattern, group that holds the secret, its least length.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Tokens that the Markov models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Mean log-likelihood ratio per character pair from which a token is reported.
THRESHOLD = 0.7


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression over a value that is computed once per row, however often a function inside reads it."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into about as many blocks as each has items, so that work on one block never touches the whole."""
    def cut(all_: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(all_))).cast("int"), F.lit(1))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), size), lambda at: F.slice(all_, at, size))

    return _once(items, cut)


def _ratio(token: Column, odds: Column) -> Column:
    """Mean log-likelihood ratio of the pairs of neighbouring characters, for texts of characters in ``ALPHABET``."""
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    step = lambda acc, code: F.struct(
        code.alias("last"),
        F.when(acc["last"] < 0, acc["total"]).otherwise(acc["total"] + F.get(odds, acc["last"] * len(ALPHABET) + code)).alias("total"),
    )
    return F.aggregate(codes, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total")), step, lambda acc: acc["total"]) / (F.length(token) - 1)


def fit_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair from ``text`` and ``is_random``.

    Rare pairs lean on how often their second character occurs at all, so digits count even after a letter that
    no identifier of the sample has before a digit.
    The driver receives two counts per pair of characters at most, however many samples there are.
    """
    size = len(ALPHABET)
    counts = {True: [0.0] * size**2, False: [0.0] * size**2}
    starts = samples.select("is_random", "text", F.explode(F.sequence(F.lit(1), F.greatest(F.length("text") - 1, F.lit(1)))).alias("i"))
    pairs = starts.select("is_random", F.substring("text", F.col("i"), F.lit(2)).alias("pair")).where(F.col("pair").rlike(f"^[{ALPHABET}]{{2}}$"))
    for r in pairs.groupBy("is_random", "pair").count().collect():
        counts[r["is_random"]][ALPHABET.index(r["pair"][0]) * size + ALPHABET.index(r["pair"][1])] += r["count"]
    share = {}
    for kind, n in counts.items():
        second = [(sum(n[i::size]) + 0.5) / (sum(n) + 0.5 * size) for i in range(size)]
        first = [sum(n[i:i + size]) for i in range(0, size**2, size)]
        share[kind] = [math.log((x + 20 * second[i % size]) / (first[i // size] + 20)) for i, x in enumerate(n)]
    return [a - b for a, b in zip(share[True], share[False], strict=True)]


def labelled_samples(spark: SparkSession, docs: DataFrame, max_docs: int = 300, random_strings: int = 5_000) -> DataFrame:
    """Samples for ``fit_markov``: digests in base 16 and 64 as random strings, words and joined words as identifiers.

    The words come from the ``max_docs`` documents with the smallest ids, which bounds the sample. Words with
    digits are left out, as they may be secrets themselves.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = spark.range(random_strings).select(F.when(F.col("id") % 4 == 0, digest).otherwise(F.base64(F.unhex(digest))).alias("text"), F.lit(True).alias("is_random"))
    last = docs.select("doc_id").orderBy("doc_id").limit(max_docs).agg(F.max("doc_id")).first()[0]
    split = F.filter(F.split(F.coalesce("text", F.lit("")), r"[^A-Za-z0-9]+"), lambda w: F.length(w).between(3, 40) & ~w.rlike("[0-9]"))
    words = docs.where(F.col("doc_id") <= F.lit(last)).select(F.posexplode(split).alias("i", "w"))
    joined = F.when(F.col("i") % 3 == 0, F.concat_ws("_", "w", "w")).when(F.col("i") % 3 == 1, F.upper("w")).otherwise(F.concat(F.initcap("w"), F.lit("Id")))
    plain = words.select(F.explode(F.array("w", joined)).alias("text"), F.lit(False).alias("is_random"))
    return made.unionByName(plain)


def _spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern as structs in text order, leftmost and without overlap, in code points.

    The text between matches comes from ``split``, so every start is a sum of lengths.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    held = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    rows = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), F.arrays_zip(found.alias("a"), held.alias("b")), lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["a"]).alias("size"), F.length(m["b"]).alias("held"), m["a"].alias("value")))
    empty = F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string,value:string>>")
    step = lambda acc, m: F.struct(
        (acc["at"] + m["gap"] + m["size"]).alias("at"),
        F.when(m["held"] < least, acc["spans"]).otherwise(F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + m["gap"]).alias("start"), F.lit(order).alias("kind_order"), (acc["at"] + m["gap"] + m["size"]).alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"),
        )))).alias("spans"),
    )
    per_block = lambda acc, block: _once(
        F.aggregate(block, F.struct(acc["at"].alias("at"), empty.alias("spans")), step),
        lambda new: F.struct(new["at"].alias("at"), F.concat(acc["blocks"], F.array(new["spans"])).alias("blocks")),
    )
    start = F.struct(F.lit(0).alias("at"), F.slice(F.array(empty), 1, 0).alias("blocks"))
    spans = F.aggregate(_blocks(rows), start, per_block, lambda acc: F.flatten(acc["blocks"]))
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def scan_secrets(docs: DataFrame, odds: list[float]) -> DataFrame:
    """Adds ``secrets`` to every row: an array of start, kind_order, end, kind and value, by start, then kind.

    Positions are code points from 0, ends exclusive. Matches of the known kinds always stay; the Markov models,
    given as ``odds`` from ``fit_markov``, add ``random`` spans where no known kind overlaps. Null and
    empty texts have an empty array. A column of that name in the input is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*[_spans(text, kind, i, *rule) for i, (kind, rule) in enumerate(KINDS.items())])
    tokens = _spans(text, "random", len(KINDS), TOKEN, 0, 20)
    reach = lambda block: F.struct(block.alias("spans"), F.array_min(block["start"]).alias("start"), F.array_max(block["end"]).alias("end"))
    meets = lambda t: lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])
    apart = lambda t, blocks: ~F.exists(blocks, lambda b: meets(t)(b) & F.exists(b["spans"], meets(t)))
    added = _once(
        F.transform(_blocks(F.sort_array("_base")), reach),
        lambda blocks: F.filter("_tokens", lambda t: F.when(F.size("_base") == 0, True).otherwise(apart(t, blocks)) & (_ratio(t["value"], F.lit(odds)) >= THRESHOLD)),
    )
    return docs.drop("secrets").withColumns({"_base": base, "_tokens": tokens}).withColumn("secrets", F.sort_array(F.concat("_base", added))).drop("_base", "_tokens")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by a mark; texts without spans stay as they are.

    The spans are in order of their start. Each block of them reads and writes its own part of the text.
    """
    def replace(part: Column, first: Column, block: Column) -> Column:
        def step(acc: Column, s: Column) -> Column:
            gap = F.substring(part, acc["at"] - first + 1, s["start"] - acc["at"])
            out = F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"])
            return F.struct(out.alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))

        return F.aggregate(block, F.struct(F.lit("").alias("out"), first.alias("at")), step)

    def per_block(acc: Column, block: Column) -> Column:
        part = F.substring(text, acc["at"] + 1, F.greatest(F.array_max(block["end"]) - acc["at"], F.lit(0)))
        new = _once(part, lambda p: replace(p, acc["at"], block))
        return _once(new, lambda n: F.struct(F.concat(acc["out"], n["out"]).alias("out"), n["at"].alias("at")))

    done = F.aggregate(_blocks(spans), F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), per_block, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
