"""The corpus pipeline: every stage's decisions take effect, and odd tables pass through."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from changeflow.llm.shared_files import stored


def test_stages_drop_what_they_find(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), f"{scratch}/{name}")
        if name != "packing":
            assert docs.columns == columns
            counts.append(docs.count())
            left = docs
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    texts = [r.text for r in left.collect()]
    assert all(texts) and len({"".join(t.split()) for t in texts}) == len(texts)
    assert docs.select("doc_id").distinct().count() == left.select("doc_id").distinct().count()


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates])
def test_one_of_each_stays_when_the_table_is_split_anew(spark, stored_documents, resplit, stage):
    docs = stored_documents([(i, f"text {i // 2} of several words") for i in range(40)])
    assert sorted(r.doc_id for r in stage(spark, docs, "").collect()) == list(range(0, 40, 2))


def test_pipeline_of_no_documents(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
