"""From raw documents to training sequences, in stages.

Each stage takes the documents that the one before it kept.  ``run`` stores
every stage's result as a Parquet table and reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import storage
from changeflow.llm import block_names, jobs, language, near_duplicates, quality
from changeflow.llm.shared_files import stored

LEAST_LANGUAGE_SCORE = 0.4


def keep_one_of_each(docs: DataFrame, find: Callable[..., DataFrame], folder: str) -> DataFrame:
    """The documents that ``find`` keeps.

    They are numbered once and stored, as Spark can number the rows of a table
    differently when it reads them again.
    """
    numbered = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                      f"{folder}/numbered")
    found = find(numbered.select("row", "doc.doc_id", "doc.text"), folder, row_col="row")
    return numbered.join(found.where("kept").select("row"), "row").select("doc.*")


def recognise_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that look like none of the languages."""
    return language.keep_recognised(docs, jobs.learned_languages(docs), LEAST_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as of poor quality."""
    return quality.keep_good(docs, jobs.learned_quality(spark, docs, tables_dir), jobs.GOOD_SCORE)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents that differ in white space only."""
    return keep_one_of_each(docs, block_names.exact_duplicates, storage.new_run_dir(spark, "exact-duplicates"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of documents linked by 80 percent of shared five-word runs."""
    return keep_one_of_each(docs, near_duplicates.near_duplicates, storage.new_run_dir(spark, "near-duplicates"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Fill training sequences with the documents that are left."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("language", recognise_language),
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the pieces of the packed sequences."""
    docs, folder = jobs.table(spark, tables_dir, "documents"), storage.new_run_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
