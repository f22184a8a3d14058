"""The queries over a folder of Parquet tables: ``documents``, ``pages``, ``benchmark``, ``embeddings``, ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import decontamination, lexical_search, secret_scan, sharding, token_alignment, url_filter, vector_search
from matchday.llm.html_extraction import extract_main_text, fit_trees
from matchday.llm.license_scan import find_notices
from matchday.llm.near_duplicates import near_duplicate_groups
from matchday.llm.piece_encoding import decode, default_model, encode, load_pieces
from matchday.llm.repeated_text import without_repeats
from matchday.llm.toxicity import fit_toxicity, score_toxicity
from matchday.session import run_dir

#: Verdicts by host and path; the longest that fits wins.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address. The word counts come from the whole text of all pages."""
    pages = table(spark, folder, "pages")
    counts = url_filter.word_counts(url_filter.page_texts(pages), "text").checkpoint()  # pages are parsed once
    judged = url_filter.filter_urls(pages.select("page_id", "url"), counts, URL_RULES)
    return judged.drop("url")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed with their positions."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, secret_scan.fit_markov(secret_scan.labelled_samples(spark, docs)))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind_order"] < len(secret_scan.KINDS))
    return found.select("doc_id", *map(of, secret_scan.KINDS), F.sha2(secret_scan.as_text(base), 256).alias("base_sha256"), secret_scan.as_text(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents repeat, replaced words included."""
    return decontamination.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by exact integer inner product."""
    vectors = table(spark, folder, "embeddings").where(vector_search.usable(F.col("embedding")))
    vectors = vectors.select(F.col("vec_id").alias("id"), vector_search.quantized(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors.where("id % 50 = 0"), vectors).withColumnRenamed("id", "vec_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents repeat, and a digest of what is left."""
    kept = without_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A third of the ids, by checksum, is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The piece ids of every document, a digest of the text they decode to, and whether it is the document's. The model file is by default the one in the folder TOKENIZER_DIR."""
    pieces = load_pieces(model or default_model())
    docs = table(spark, folder, "documents").withColumn("original_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))  # smaller to carry along than the text
    decoded = decode(encode(docs, pieces, keep=("original_sha256",)), pieces, keep=("pieces", "original_sha256"))
    digest = F.sha2("text", 256)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), digest.alias("decoded_sha256"), (digest == F.col("original_sha256")).alias("decodes_to_text"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with the words in which they differ from the usual wording."""
    return find_notices(table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, by trees that learn from pages of the same table."""
    pages = table(spark, folder, "pages")
    return extract_main_text(pages, fit_trees(pages)).withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer align on every document, with a digest of the aligned groups."""
    aligned = token_alignment.align_tokens(table(spark, folder, "documents"), *token_alignment.default_vocabularies())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    path = run_dir(spark, "aligned_tokens")
    aligned.select("*", digest).drop("groups").write.parquet(path)
    counted = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    scored = token_alignment.score_links(spark.read.parquet(path), [*counted, "groups_sha256"])
    return scored.select(*counted, "n_best", "count_sum", "groups_sha256")


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    assigned = sharding.assign_shards(table(spark, folder, "documents"), shards)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its terms."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
