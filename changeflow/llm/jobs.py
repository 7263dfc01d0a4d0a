"""Each operator applied to a folder of tables, with digests of what it made.

Every function takes ``(spark, tables_dir)``.  Tokenizer files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import storage
from changeflow.llm import (block_names, byte_pairs, compression, language, near_duplicates, packing,
                            periodic_runs, perspectives, quality, token_records, vectors, warc, whitening)
from changeflow.llm.batches import held_out

END_ID = 2
GOOD_SCORE = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, and of the bytes that they decode to."""
    coded = byte_pairs.encode_and_decode(table(spark, tables_dir, "documents"),
                                         tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def write_training_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as binary records, read them back, and digest each record."""
    folder = storage.new_run_dir(spark, "token-records")
    token_records.write_token_records(table(spark, tables_dir, "documents"), folder,
                                      tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_records.read_token_records(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 4,096; one row per piece."""
    return packed_pieces(table(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are equal apart from white space, and which of each group stays."""
    found = block_names.exact_duplicates(table(spark, tables_dir, "documents"),
                                         storage.new_run_dir(spark, "exact-duplicates"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.col("sha256").alias("text_sha256"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    return language.predict_languages(docs, learned_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def learned_languages(docs: DataFrame) -> language.ByteNetwork:
    """A network fitted to the documents outside the held-out fifth that state their language."""
    return language.learn_languages(docs.where(~held_out(docs["doc_id"])))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, by trees that never saw the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    scores = quality.score_quality(docs, learned_quality(spark, docs, tables_dir))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def learned_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.Forest:
    """Trees fitted to the labelled documents outside the held-out fifth."""
    labels = table(spark, tables_dir, "labels")
    return quality.learn_quality(docs, labels.where(~held_out(labels["doc_id"])))


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as training text, once from the view of each participant."""
    return perspectives.rotate_perspectives(table(spark, tables_dir, "conversations"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC records, repeated payloads once, and list the archives' records.

    Length and digest of a response are those of the payload read back; a revisit
    has none, so its headers tell them.
    """
    folder = storage.new_run_dir(spark, "archives")
    warc.write_archives(table(spark, tables_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, "record_id", "record_type", "payload_digest",
                                 "refers_to", "http_headers", "payload").withColumn("sha1", F.sha1("payload"))
    response = F.col("record_type") == "response"
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]*):", 1).try_cast("bigint")
    return records.select(page("record_id").alias("page_id"),
                          F.when(response, F.octet_length("payload").cast("bigint"))
                          .otherwise(F.col("http_headers")["content-length"].cast("bigint")).alias("payload_bytes"),
                          F.when(response, warc.base32("sha1"))
                          .otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
                          "record_type", page("refers_to").alias("refers_to"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label that are nearly the same, with the groups that they form."""
    return vectors.near_duplicate_vectors(table(spark, tables_dir, "embeddings"),
                                          storage.new_run_dir(spark, "near-vectors"))


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share at least 85 percent of their five-word runs, with the groups they form."""
    found = near_duplicates.near_duplicates(table(spark, tables_dir, "documents"),
                                            storage.new_run_dir(spark, "near-duplicates"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def compression_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold enough words, don't repeat themselves and compress like prose."""
    return compression.compression_rules(table(spark, tables_dir, "documents"))


def longest_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run, and digests of all its runs and of the text without repeats."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    found = periodic_runs.collapse_runs(docs).withColumn("longest", F.array_max(F.transform(
        "runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                   (-r["period"]).alias("period")))))
    length, period = F.col("longest.length"), -F.col("longest.period")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                        length.alias("length"), period.alias("period"),
                        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading principal axes, scaled to variance 1."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"), storage.new_run_dir(spark, "whitened"))
