"""Table-level jobs that run the ingestion as a stream.

The input tables are batches; a subscription or a broker delivers them over
time.  These functions land a table in slices, in the order its rows arrived,
run the stream after each slice as far as it gets, and return its results.  So
every stream stops several times and goes on from its checkpoint.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import config as C
from changeflow import storage
from changeflow.plans import ingest as IG
from changeflow.plans import jobs
from changeflow.sinks import dead_letters as DL
from changeflow.sinks import publish as PB
from changeflow.sinks import rejects as RJ
from changeflow.sinks import tables as TB
from changeflow.sources import messages as M
from changeflow.sources import registry as G
from changeflow.streaming import ingest as SI

SLICES = 4
BROKER_IDS = ["record_topic", "partition", "offset"]


def slices_of(spark: SparkSession, tables_dir: str, folder: str, slices: int = SLICES) -> list[DataFrame]:
    """The messages table cut into ``slices`` parts in arrival order, each written by many tasks."""
    width = spark.sparkContext.defaultParallelism
    parts = jobs.messages_table(spark, tables_dir).repartitionByRange(slices * width, "received_at")
    return _stored_slices(parts.withColumn("slice", F.floor(F.spark_partition_id() / width)), folder, slices)


def broker_slices_of(records: DataFrame, folder: str, slices: int = SLICES) -> list[DataFrame]:
    """Broker records cut into ``slices`` parts; each continues every partition where the last one ended."""
    partition = ["topic", "partition"]
    cuts = records.groupBy(*partition).agg(
        F.percentile_approx("offset", [k / slices for k in range(1, slices)]).alias("cuts"))
    passed = F.size(F.filter("cuts", lambda cut: cut < F.col("offset")))
    return _stored_slices(records.join(cuts, partition).withColumn("slice", passed).select(*records.columns, "slice"),
                          folder, slices)


def _stored_slices(sliced: DataFrame, folder: str, slices: int) -> list[DataFrame]:
    sliced.write.partitionBy("slice").parquet(folder)
    stored = sliced.sparkSession.read.schema(sliced.schema).parquet(folder)
    return [stored.where(F.col("slice") == k).drop("slice") for k in range(slices)]


def _drain_slices(parts: list[DataFrame], root: str, drain: Callable[[], None], restart: bool = False) -> None:
    for part in parts:
        part.write.mode("append").parquet(f"{root}/landing")
        try:
            drain()
        except StreamingQueryException:
            if not restart:
                raise
            drain()  # goes on from the checkpoint


def _stream_run(spark, tables_dir, label, on_sink=None, registry=None, id_cols=None):
    root = storage.new_run_dir(spark, label)
    reg = registry or jobs.registry(spark, tables_dir)
    targets = IG.IngestTargets.under(root)

    def drain():
        source = M.stream_subscription(spark, f"{root}/landing")
        SI.start_ingest_stream(spark, source, reg, targets, f"{root}/checkpoint", "stream",
                               on_sink=on_sink, id_cols=id_cols).awaitTermination()

    _drain_slices(slices_of(spark, tables_dir, f"{root}/slices"), root, drain, restart=on_sink is not None)
    return reg, targets


def run_ingest_live_registry(spark: SparkSession, tables_dir: str, destinations: DataFrame) -> DataFrame:
    """The whole job as a stream in which tables are registered while it runs.

    ``destinations`` is a registry table, read again before every batch.  Each
    message is checked against what was registered when it was received, so the
    outcome depends neither on the batch it falls into nor on when that runs.
    """
    ids = ["message_id", "received_at"]
    _, targets = _stream_run(spark, tables_dir, "live-registry", id_cols=ids,
                             registry=lambda: G.load_timed_registry(destinations))
    return IG.read_outcomes(spark, targets, ids)


def run_ingest_broker_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job as a stream over landed broker records; the outcome of every record."""
    root, reg = storage.new_run_dir(spark, "broker-stream"), jobs.registry(spark, tables_dir)
    targets = IG.IngestTargets.under(root)

    def drain():
        # The record's topic is an id column; the envelope has a topic of its own.
        source = M.broker_records_to_messages(M.stream_broker_records(spark, f"{root}/landing")) \
            .withColumnRenamed("topic", "record_topic")
        SI.start_ingest_stream(spark, source, reg, targets, f"{root}/checkpoint", "broker", clock=None,
                               id_cols=BROKER_IDS).awaitTermination()

    records = M.read_broker_records(spark, storage.table_path(tables_dir, "broker_records"))
    _drain_slices(broker_slices_of(records, f"{root}/slices"), root, drain)
    return IG.read_outcomes(spark, targets, BROKER_IDS).withColumnRenamed("record_topic", "topic")


def run_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job as a stream over the landed messages; outcome of every message."""
    _, targets = _stream_run(spark, tables_dir, "stream")
    return IG.read_outcomes(spark, targets)


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the stream inside a batch, restart it from its checkpoint; rows per sink."""
    state = {"crashed": False}

    def crash_in_second_batch(batch_id: str, sink: str) -> None:
        if batch_id.endswith("0000000001") and sink == "published" and not state["crashed"]:
            state["crashed"] = True
            raise RuntimeError("stopped inside a batch")

    reg, targets = _stream_run(spark, tables_dir, "resume", crash_in_second_batch)
    appended = sum(TB.read_table(spark, reg, targets.warehouse, d).count() for d in reg.registered())
    rows = [
        ("rejects", RJ.read_reject_files(spark, targets.rejects).count()),
        ("published", PB.read_published(spark, targets.output).count()),
        ("appended", appended),
        ("dead_letters", DL.read_dead_letters(spark, targets.dead_letters).count()),
    ]
    return spark.createDataFrame(rows, "sink string, rows bigint")


def stage_counts_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running stage counts of the stream, as published after its last batch."""
    _, targets = _stream_run(spark, tables_dir, "live-counts")
    return SI.latest_totals(spark, targets, "stage_counts")


def failures_by_topic_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running refused-insert counters of the stream, as published after its last batch."""
    _, targets = _stream_run(spark, tables_dir, "live-failures")
    return SI.latest_totals(spark, targets, "failures_by_topic")


def close_reject_windows(spark: SparkSession, tables_dir: str,
                         minutes: int = C.DEFAULT_WINDOW_MINUTES, delay_minutes: int = 0) -> DataFrame:
    """Reject windows released by the event-time closing stream, read back."""
    root = storage.new_run_dir(spark, "close-windows")
    for part in [*slices_of(spark, tables_dir, f"{root}/slices"), None]:
        # The last run has no new messages; it only closes the windows that have ended.
        if part is not None:
            part.write.mode("append").parquet(f"{root}/landing")
        source = M.stream_subscription(spark, f"{root}/landing")
        SI.start_reject_window_stream(source, f"{root}/released", f"{root}/checkpoint",
                                      minutes, delay_minutes).awaitTermination()
    return spark.read.parquet(f"{root}/released")
