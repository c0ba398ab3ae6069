"""From raw documents to training input, one stage after the other.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps
or changes, with the columns of ``documents``; the last adds the vocabulary ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.decontamination import without_benchmark
from adlens.llm.jaccard_join import without_near_duplicates
from adlens.llm.personal_data import masked
from adlens.llm.piece_codec import encode_texts
from adlens.llm.quality_rules import good_documents
from adlens.session import scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    columns = docs.columns
    docs = docs.withColumn("text", masked(spark, F.col("text")))
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with the vocabulary ids of their texts."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage."""
    docs, path = spark.read.parquet(f"{base_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
