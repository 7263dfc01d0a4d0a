"""Batch-scoped writes that never touch what is already there.

Each write puts its files into a new folder, ``batch=<id>/version=<time>``, which
Spark marks as complete when all of them are in place.  Readers take the latest
complete version of each batch.  So a batch that is written again replaces all
of its earlier output, also where the new output is empty or falls into other
partitions, and a reader sees either the old or the new version as a whole.
Older versions stay until someone removes them.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Callable, Iterator
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH = "batch"
VERSION = "version"
_LISTING = Lock()


def batch_id_of(run_name: str, number: int) -> str:
    """The id of a run's batch: stable when the batch is repeated, and apart from other runs'."""
    return f"{run_name}-{number:010d}"


def run_concurrently(tasks: list[Callable[[], object]], workers: int = 8) -> list[object]:
    """Run independent writes as concurrent Spark jobs; re-raise the first failure.

    Spark schedules jobs submitted from several threads side by side, so
    small writes share the cluster instead of queueing behind each other.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def write_batch(df: DataFrame, path: str, fmt: str, batch_id: str, by: tuple[str, ...] = (),
                tag: str = "") -> str:
    """Write ``df`` as the new version of a batch, partitioned by ``by``; returns its folder.

    ``tag`` ends the version's name and tells readers how it was written.
    """
    # Readers know a complete version by the file that this setting writes.
    marks = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    if not df.sparkSession._jsparkSession.sessionState().newHadoopConf().getBoolean(marks, True):
        raise RuntimeError(f"set {marks} to true")
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + (f"-{tag}" if tag else "")
    folder = f"{path.rstrip('/')}/{BATCH}={quote(batch_id, safe='')}/{VERSION}={version}"
    df.write.format(fmt).partitionBy(*by).save(folder)
    return folder


def complete_versions(spark: SparkSession, path: str, batch_id: str | None = None) -> list[tuple[str, str]]:
    """Batch and folder of every complete version (or of one batch's), each batch's in the order of writing."""
    jvm = spark.sparkContext._jvm
    one = "*" if batch_id is None else quote(batch_id, safe="")
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{BATCH}={one}/{VERSION}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = sorted(str(f.getPath().getParent()) for f in found or [])
    return [(unquote(f.split(f"/{BATCH}=")[-1].split("/")[0]), f) for f in folders]


def latest_versions(spark: SparkSession, path: str, batch_id: str | None = None) -> dict[str, str]:
    """The folder of the latest complete version of each batch (or of one batch)."""
    return dict(complete_versions(spark, path, batch_id))


def staged_values(spark: SparkSession, path: str, batch_id: str, by: str) -> list[str]:
    """The values of partition column ``by`` in any version of a batch, from one look at its folders."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(
        f"{path.rstrip('/')}/{BATCH}={quote(batch_id, safe='')}/{VERSION}=*/{by}=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    texts = {unquote(f.getPath().getName().removeprefix(f"{by}=")) for f in found or []}
    return sorted(texts - {"__HIVE_DEFAULT_PARTITION__"})


def read_batches(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                 batch_id: str | None = None) -> DataFrame:
    """The rows of each batch's latest version (or of one batch), with their ``batch``.

    ``schema`` lists the columns, those the batches are partitioned by included.
    """
    return read_folders(spark, path, fmt, schema, list(latest_versions(spark, path, batch_id).values()))


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let a few tasks list many folders each: Spark starts one for every folder, which takes longer than its work."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _LISTING:
        before = spark.conf.get(key)
        spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism * 4)))
        try:
            yield
        finally:
            spark.conf.set(key, before)


def read_folders(spark: SparkSession, path: str, fmt: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    """The rows of some versions below ``path``, with their ``batch``."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])
    if not folders:
        return spark.createDataFrame([], full)
    with _few_listing_tasks(spark):
        return spark.read.format(fmt).schema(full).option("basePath", path).load(folders).select(*full.names)
