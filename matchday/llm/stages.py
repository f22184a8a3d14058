"""Stages of the corpus pipeline: each takes the documents that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.decontamination import without_benchmark
from matchday.llm.near_duplicates import near_duplicate_groups
from matchday.llm.piece_encoding import default_model, encode, load_pieces
from matchday.llm.secret_scan import fit_markov, labelled_samples, redacted, scan_secrets
from matchday.llm.toxicity import fit_toxicity, score_toxicity
from matchday.session import run_dir

#: Documents from this toxicity on are dropped.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity limit; the labels of the folder teach what is toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model, keep=docs.columns).where(F.col("toxicity") < TOXIC).select(docs.columns)


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` has it."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Every row is a document of its own: rows without an id, or with the same one, are dropped only where their text
    repeats another. A document with an id is kept before one without. A hash of id and text names each row, so the
    documents are neither numbered nor stored again; of rows that are equal in both, one stays. Documents without words
    repeat nothing and all stay.
    """
    row = _new_name(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id", "n_shingles").distinct()
    named = rows.groupBy(row).agg(F.min("doc_id").alias("id"), F.count("*").alias("times")).join(groups, row)
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", row)).alias("first"))
    keep = (F.col("first")[row] == F.col(row)).alias("keep")
    times = F.when(F.col("n_shingles") > 0, F.col("times")).otherwise(1).alias("times")
    path = run_dir(spark, "near_duplicates")
    named.join(first, "component_id").select(row, keep, times).where("not keep or times > 1").write.parquet(path)
    marked = rows.join(spark.read.parquet(path).withColumnsRenamed({"keep": f"{row}_keep", "times": f"{row}_times"}), row, "left")
    alone = marked.where(F.col(f"{row}_keep").isNull())
    repeated = marked.where(F.col(f"{row}_keep")).dropDuplicates(["doc_id", "text"])
    return alone.select(docs.columns).unionByName(repeated.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no item of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the new text."""
    found = scan_secrets(docs, fit_markov(labelled_samples(spark, docs)))
    clean = found.withColumn("text", redacted(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document."""
    return encode(docs, load_pieces(default_model()))
