"""The corpus pipeline from raw documents to tokens, on small tables and on odd ones."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from pitchside.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pipeline(spark, tables):
    base = os.path.join(data_root(), tables)
    got = corpus_pipeline.run(spark, base)
    assert got.columns == ["doc_id", "n_tokens", "ids"]
    assert 0 < got.select("doc_id").distinct().count() < read_table(spark, base, "documents").count()
    assert got.where("n_tokens <= 0 or length(ids) <> 4 * n_tokens").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, name, stage):
    base = os.path.join(data_root(), "sf0.001")
    docs = read_table(spark, base, "documents").limit(0)
    got = stage(spark, docs, base)
    assert got.count() == 0
    assert stage is corpus_pipeline.STAGES[-1][1] or got.columns == docs.columns
