"""From raw documents to packed training sequences, one stage after the other.

Every stage takes all documents that the stage before it kept, and its result is stored
before the next one reads it. All but the last return documents with their columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.llm import contamination, neardup, packing, queries, substrings, toxicity
from demandlake.session import run_scoped_path


def _resized(documents: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Texts that are cut get their new length; a document goes if the cut leaves nothing of it, not if it was empty before."""
    done = cut(documents.withColumn("_filled", F.coalesce(F.length("text") > 0, F.lit(False))))
    return done.withColumn("n_chars", F.length("text").cast("long")).where("text <> '' or not _filled").drop("_filled")


def drop_toxic(spark: SparkSession, documents: DataFrame, data_root: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.score(documents, queries.toxicity_model(spark, data_root), name="_toxicity")
    return scored.where(F.col("_toxicity") < queries.TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_root: str) -> DataFrame:
    """One document of each group that shares 80% of its runs of five words."""
    return neardup.keep_one_of_each(documents, shingle=5, percent=80)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, data_root: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere too."""
    return _resized(documents, lambda rows: substrings.cut_repetitions(rows, length=35))


def cut_benchmark_passages(spark: SparkSession, documents: DataFrame, data_root: str) -> DataFrame:
    """Documents without the passages of 10 words or more that benchmark items hold."""
    benchmark = spark.read.parquet(f"{data_root}/benchmark.parquet")
    return _resized(documents, lambda rows: contamination.decontaminate(rows, benchmark, window=10))


def pack_sequences(spark: SparkSession, documents: DataFrame, data_root: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return packing.pack(packing.checksums(packing.tokenize(documents, capacity=1024)), capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    result, folder = spark.read.parquet(f"{data_root}/documents.parquet"), run_scoped_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, result, data_root).write.parquet(f"{folder}/{number}")
        result = spark.read.parquet(f"{folder}/{number}")
    return result
