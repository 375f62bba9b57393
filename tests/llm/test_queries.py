"""Held-out accuracy of the learned operators, and the pipeline from documents to sequences."""

from __future__ import annotations

import os

import corpus_pipeline
from ledgerlens.llm import queries


def test_held_out_languages(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = queries.languages(spark, sf001).where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_held_out_toxicity(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    bad, good = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    above = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert above >= 0.95 * len(bad) * len(good)


def test_pipeline_stages(spark, tiny, tmp_path):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, size = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tiny)
        if name != "packing":
            assert out.columns == columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert 0.5 * size <= docs.count() <= size
            size = docs.count()
    assert docs.select("doc_id").distinct().count() == size
