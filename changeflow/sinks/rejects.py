"""Reject files: Avro records of invalid messages, one folder per window.

Each batch has its own folders, one per window, so late rejects of an already
written window are never lost.  :func:`compact_reject_files` later merges the
files of closed windows, one file for each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import times
from changeflow.schemas import REJECT_FIELDS
from changeflow.sinks.files import BATCH, latest_versions, read_batches, read_folders, write_batch

# The Avro data source is built in; its short name is not registered here,
# so it is addressed by class name.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
WINDOW = "window"
COMPACTED = "compacted"
ROWS_PER_FILE = 500_000
STORED = T.StructType([T.StructField(c, T.StringType()) for c in [*REJECT_FIELDS, WINDOW]])
# Which batches a merged copy holds, and up to which end of window.
MERGED_FOLDER = "merged"
MERGED = T.StructType([T.StructField("folder", T.StringType()), T.StructField("closed_by", T.LongType())])


def window_label(start: Column, end: Column) -> Column:
    """Folder label of a window, e.g. ``20250303T111300Z_20250303T111400Z``."""
    return F.concat(times.compact_utc_label(start), F.lit("_"), times.compact_utc_label(end))


def _label_instant(text: Column) -> Column:
    return times.parse_compact_utc_label(text)


def write_reject_files(windowed_rejects: DataFrame, path: str, batch_id: str,
                       rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a batch's rejects (with window_start and window_end) as Avro.

    Each window gets one file per batch, or as many as it takes to hold
    ``rows_per_file`` each: the rejects are counted per window first, so no task
    gets the whole of a burst.  Readers see one window either way.
    """
    if not path:
        raise ValueError("a reject path is required")
    df = windowed_rejects.withColumn(WINDOW, window_label(F.col("window_start"), F.col("window_end")))
    # Equal bodies differ in their ids and times, so they spread too.
    marks = [f.name for f in df.schema if isinstance(f.dataType, (T.LongType, T.IntegerType, T.TimestampType))]
    df = df.select(*REJECT_FIELDS, WINDOW, F.xxhash64(*REJECT_FIELDS, *marks).alias("spread"))
    parts = df.groupBy(WINDOW).agg(F.ceil(F.count("*") / rows_per_file).alias("parts"))
    df = df.join(parts, WINDOW).withColumn("part", F.pmod(F.col("spread"), F.col("parts")))
    # An explicit partition count: adaptive execution would otherwise merge
    # the small reject shuffle into a few tasks that create every window's
    # file one after another.
    tasks = df.sparkSession.sparkContext.defaultParallelism * 2
    write_batch(df.repartition(tasks, WINDOW, "part").select(*REJECT_FIELDS, WINDOW), path, AVRO, batch_id, (WINDOW,))


def read_reject_files(spark: SparkSession, path: str) -> DataFrame:
    """The reject records with the window of the folder each one is in, and their batch."""
    return _windowed(read_batches(spark, path, AVRO, STORED))


def _windowed(stored: DataFrame) -> DataFrame:
    label = F.col(WINDOW)
    return stored.select(
        _label_instant(F.substring_index(label, "_", 1)).alias("window_start"),
        _label_instant(F.substring_index(label, "_", -1)).alias("window_end"),
        *REJECT_FIELDS, BATCH)


def compact_reject_files(spark: SparkSession, source: str, target: str,
                         closed_by: str | None = None) -> None:
    """Merge the files of each closed window into a single Avro file.

    Windows that end after the time ``closed_by`` are left out; by default all
    are merged.  The merged copy is a new version in ``target``: readers see the
    previous version until it is complete.  The source files stay as they are.
    :func:`read_rejects` reads both together.
    """
    versions = list(latest_versions(spark, source).values())
    closed = None if closed_by is None else int(times.parse_instant(closed_by).timestamp() * 1_000_000)
    run = uuid.uuid4().hex
    write_batch(spark.createDataFrame([(v, closed) for v in versions], MERGED), f"{target}/{MERGED_FOLDER}",
                "parquet", run)
    df = _windowed(read_folders(spark, source, AVRO, STORED, versions))
    if closed is not None:
        df = df.where(F.unix_micros("window_end") <= closed)
    merged = df.withColumn(WINDOW, window_label(F.col("window_start"), F.col("window_end")))
    tasks = spark.sparkContext.defaultParallelism * 2
    write_batch(merged.repartition(tasks, WINDOW).select(*REJECT_FIELDS, WINDOW), target, AVRO,
                COMPACTED, (WINDOW,), tag=run)


def read_rejects(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Every reject once: closed windows from the merged copy, all others from the batches' own files.

    Rejects that came after the last merge are in the source only, also those of
    closed windows.  If a merged batch has run again since, its copy is
    outdated, and everything is read from the source.
    """
    versions = set(latest_versions(spark, source).values())
    copy = latest_versions(spark, target, COMPACTED).get(COMPACTED)
    merged = read_batches(spark, f"{target}/{MERGED_FOLDER}", "parquet", MERGED,
                          copy.rsplit("-", 1)[-1]).collect() if copy else []
    folders = {r["folder"] for r in merged}
    if not folders or not folders <= versions:
        return read_reject_files(spark, source).drop(BATCH)
    closed = merged[0]["closed_by"]
    rows = _windowed(read_folders(spark, source, AVRO, STORED, sorted(versions - folders))).drop(BATCH) \
        .unionByName(read_compacted_rejects(spark, target))
    if closed is None:
        return rows
    still_open = _windowed(read_folders(spark, source, AVRO, STORED, sorted(folders)))
    return rows.unionByName(still_open.where(F.unix_micros("window_end") > closed).drop(BATCH))


def read_compacted_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Compacted reject files with the window of their folder."""
    return read_reject_files(spark, path).drop(BATCH)
