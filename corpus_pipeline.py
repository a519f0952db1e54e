"""Prepares a text corpus for training: the stages run in order, each on what the one before kept.

Every stage but the last returns the columns of its input. ``run`` stores each stage as Parquet in the
session's shared work folder, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.language_id import keep_known_languages
from tillroll.llm.mixing import mixed_passes
from tillroll.llm.simhash_dedup import keep_one_per_group
from tillroll.llm.suffix_dedup import drop_repeated_passages
from tillroll.sources.workspace import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language the trained model rejects."""
    return keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave passages that repeat across documents only where they first occur."""
    return drop_repeated_passages(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix: each document once per pass that takes it, with its place in the mix."""
    return mixed_passes(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_documents),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result is the training mix, to be read in order of ``mix_slot``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
