"""Prepare ``documents`` for training: filter, deduplicate, decontaminate, mask secrets, mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; between stages the result is
written as Parquet and read again, so a lost executor never costs an earlier stage. All stages but
the last return the columns of ``documents``; the last adds ``repeats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestrec.llm import decontaminate, mixing, ngram_quality, queries, secret_scan, simhash
from nestrec.llm.storage import stored
from nestrec.tables import load


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language and hold no toxic wording."""
    return ngram_quality.keep_good(docs, queries.trusted_ids(spark, data_dir), toxic=queries.toxic_ids(spark, data_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaking(docs, load(spark, data_dir, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their secrets masked and ``n_chars`` brought up to date."""
    scanned = secret_scan.scan(docs).withColumn("text", secret_scan.masked(F.col("text"), F.col("secrets")))
    length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return scanned.withColumn("n_chars", length).select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the training mixture, each with the number of times it is used."""
    return mixing.mix(docs, queries.MIXTURE_LEVELS, queries.MIXTURE_WEIGHTS, mixing.words("text"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mixture."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
