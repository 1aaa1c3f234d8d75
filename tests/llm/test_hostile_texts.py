"""Texts made up to overflow patterns, stacks and buffers pass through every operator and pipeline stage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchside.llm import (edit_fingerprints, extraction, filter_audit, language, near_duplicates, quality, secrets, spelling,
                           surrogates, tokens, url_filter)
from pitchside.sources.tables import read_table
from tests.conftest import data_root

N = 200_000
HOSTILE = ["a" + " " * 5 * N + "b", "\n" * N, "x" * N, "x@" + "a." * N, "x@" + "a.b-" * N + "com", "Mr " * N, "Mr Dr Prof. " * N, "Mr A. " * N,
           "Mr O'A" + "'A" * N, "Mr A" + "-A" * N, "1 " * N, "+1" + " 22" * N, "1." * N, "4111 " * N, "password=" + "a" * N, "AKIA" * N,
           "0123456789abcdef" * N, "'s" * N, "é　" * N, "\x00\x1c" * N, "<div>" * 20_000, "&amp;" * N, "http://" + "a." * N + "/" * N]
RUNS = {
    "languages": lambda docs: language.identify(docs, *language.fit(docs)),
    "near duplicates": near_duplicates.near_duplicate_groups,
    "main text": lambda docs: extraction.extract_main_text(docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"),
                                                                       F.col("text").alias("html"))),
    "secrets": secrets.find_secrets,
    "surrogates": lambda docs: surrogates.replace_personal_data(docs, "key"),
    "tokens": lambda docs: tokens.encode_documents(docs, tokens.read_ranks(), decode=True),
    "edits": lambda docs: edit_fingerprints.compare_edits(docs.selectExpr("doc_id", "text", "text as edited_text", "doc_id as next_id")),
    "quality": lambda docs: docs.select(quality.quality_score(docs.sparkSession, quality.fit(docs, docs.selectExpr(
        "doc_id", "cast(doc_id % 2 as int) as quality")))),
    "filters": lambda docs: docs.select(filter_audit.failed_filters(F.col("text"))),
    "spelling": lambda docs: spelling.variant_groups(spelling.word_counts(docs, 5, 1)),
    "urls": lambda docs: url_filter.judge_urls(docs.withColumnRenamed("text", "url"), docs.sparkSession.createDataFrame(
        url_filter.RULES, "host string, path string, verdict string")),
}


@pytest.fixture(scope="module")
def hostile(spark, tmp_path_factory):
    rows = [(i, text, "en", f"src{i % 2}", len(text)) for i, text in enumerate(HOSTILE)]
    path = str(tmp_path_factory.mktemp("hostile") / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(8).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", RUNS)
def test_operators_take_hostile_texts(hostile, name):
    got = RUNS[name](hostile)
    got.write.format("noop").mode("overwrite").save()
    if name != "spelling":
        assert got.count() == len(HOSTILE)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_pipeline_stages_take_hostile_texts(spark, hostile, name, stage):
    base = os.path.join(data_root(), "sf0.001")
    docs = hostile.unionByName(read_table(spark, base, "documents").limit(20).select(*hostile.columns))
    stage(spark, docs, base).write.format("noop").mode("overwrite").save()
