"""Turns raw documents into training tokens, one stage after the other.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables. All but the last return documents with the same
columns. ``run`` writes what a stage returns and reads it again for the next,
so a lost executor never sends the work back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.llm import mixing, near_duplicates, quality, secrets, tokens
from pitchside.session import scratch_path
from pitchside.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of poor quality, as learned from the labelled documents."""
    return quality.drop_poor_documents(docs, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    return secrets.mask_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources to their target weights."""
    return mixing.mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return tokens.encode_documents(docs, tokens.read_ranks())


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("secret masking", documents_without_secrets),
    ("source mixing", mixed_documents),
    ("byte-level BPE", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
