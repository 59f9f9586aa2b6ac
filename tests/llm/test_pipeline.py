"""The whole preparation of a small made-up corpus, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(21)
    # Made-up insults mark the toxic texts.
    rows = [(5000 + i, prose(rng, 60) + (f" grobbel{i % 4}." if i % 10 == 0 else ""), "en", "web", None, None, None) for i in range(800)]
    odd_docs.unionByName(spark.createDataFrame(rows, odd_docs.schema)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(5000 + i, int(i % 10 == 0)) for i in range(800)] + [(None, None), (3, 0)], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test")
        kept[name] = docs.select("doc_id", "text").collect()
        assert docs.columns[:len(columns)] == columns
    assert docs.columns[len(columns):] == ["length", "bucket_length", "batch_id"]
    toxic = {5000 + i for i in range(0, 800, 10)}
    clean = {r.doc_id for r in kept["toxicity"]}
    assert not clean & toxic and len(clean) >= 800 - 80 + 40
    ids = {r.doc_id for r in kept["near-dedup"]}
    assert {0, None} <= ids and 1 not in ids
    assert len(kept["packing"]) == len(kept["mixing"]) and {r.doc_id for r in kept["mixing"]} <= ids


def test_empty_tables_pass_through(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
