from __future__ import annotations

import os

import pytest

import corpus_pipeline
from changeflow.llm import block_names, near_duplicates, warc
from changeflow.llm.shared_files import stored

# Columns that a table may have besides its id and text, named like ones that operators use inside.
CLASHING = ["row", "name", "place", "kept", "same", "hash", "component"]


@pytest.fixture()
def documents(spark):
    """Makes a table of (id, text) rows with further columns of unlucky names."""
    def make(rows, partitions=3):
        schema = ", ".join(["doc_id bigint", "text string", *(f"{c} string" for c in CLASHING)])
        full = [(*r, *["x"] * len(CLASHING)) for r in rows]
        return spark.createDataFrame(full, schema).repartition(partitions, "doc_id") if rows else \
            spark.createDataFrame([], schema)
    return make


@pytest.fixture()
def stored_documents(documents, spark, scratch):
    """The same as a Parquet table, which gives its rows in the same order each time."""
    def make(rows):
        documents(rows).write.mode("overwrite").parquet(f"{scratch}/input")
        return spark.read.parquet(f"{scratch}/input")
    return make


@pytest.fixture()
def resplit(spark, monkeypatch):
    """Makes Spark split tables anew once a first one is stored, as it does when an executor is lost or joins."""
    setting = "spark.sql.leafNodeDefaultParallelism"

    def store(rows, folder):
        table = stored(rows, folder)
        spark.conf.set(setting, "1")
        return table

    for module in (block_names, corpus_pipeline, near_duplicates, warc):
        monkeypatch.setattr(module, "stored", store)
    spark.conf.set(setting, "4")
    yield
    spark.conf.unset(setting)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
