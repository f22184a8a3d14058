"""A document table made ready for training, in stages that each read what the one before has written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchday.llm import stages
from matchday.session import run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.drop_near_duplicates),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("secrets", stages.redact_secrets),
    ("piece encoding", stages.encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Takes ``documents`` of the folder through all stages; each result is written below the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
