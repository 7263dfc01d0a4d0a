"""The whole ingestion job for one batch of messages.

1. :func:`~changeflow.plans.process.process_messages` derives every column in
   one narrow pass (validation, envelope, destination check).
2. The result is written once to a staging folder of its own, partitioned by
   accepted destination.  This cuts the lineage (a lost executor recomputes
   from the staged files, not from the source) and lets every sink read only
   the columns and partitions it needs.
3. Four sinks read the staged batch: reject files, published envelopes,
   destination tables and dead-letter tables; two metric tables record the
   stage counts and refused-insert counters of the batch.

Every write is a new version of its batch, which readers see in place of the
earlier one, so a replayed batch, or one run again with other input, leaves
each sink as after one run.  The same function serves batch
backfills and each micro-batch of the stream.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import config as C
from changeflow.functions import strict_json as J
from changeflow.operators import failures as FL
from changeflow.operators import reports as RP
from changeflow.operators import rows as R
from changeflow.plans.process import outcomes, process_messages
from changeflow.sinks import dead_letters as DL
from changeflow.sinks import publish as PB
from changeflow.sinks import rejects as RJ
from changeflow.sinks import tables as TB
from changeflow.sinks.files import latest_versions, read_batches, run_concurrently, staged_values, write_batch
from changeflow.sources.registry import REGISTRATION, Registry

ROUTE = "route"
# The envelope text holds the data, so no other column repeats it.
_STAGED = [
    "publish_time", "valid", "serialized", "outcome", "reason", "destination", "event", "topic", "value",
    "accepted", "check_reason", "location", "jsonPayload", "errorMessage", "errorStackTrace",
]
_COUNTS = T.StructType([T.StructField(c, T.LongType()) for c in (
    "parsed", "parse_failed", "enveloped", "serialized", "serialization_failed")])
_FAILURES = T.StructType([T.StructField("counter", T.StringType()), T.StructField("failures", T.LongType())])
_CLOCK = T.StructType([T.StructField("clock", T.StringType())])


@dataclass(frozen=True)
class IngestTargets:
    """Where one run writes; all folders must be visible to every executor."""

    output: str          # published envelopes (the output topic's file form)
    rejects: str         # Avro reject files, one folder per window
    warehouse: str       # root of the destination tables' folders
    dead_letters: str    # the dead-letter store
    staging: str         # staged batches
    metrics: str         # per-batch stage counts and failure counters
    brokers: str = ""    # publish to this broker too: bootstrap servers
    topic: str = ""      # and this topic

    @staticmethod
    def under(root: str) -> "IngestTargets":
        root = root.rstrip("/")
        return IngestTargets(f"{root}/published", f"{root}/rejects", f"{root}/warehouse",
                             f"{root}/dead_letters", f"{root}/staging", f"{root}/metrics")

    def check(self) -> None:
        if not self.output:
            raise ValueError("an output target is required")
        if not self.rejects:
            raise ValueError("a reject path is required")


def batch_clock(spark: SparkSession, targets: IngestTargets, batch_id: str) -> str:
    """The processing clock of a batch: recorded on first use, reused on replay.

    A replayed batch thus renders the same envelopes, stamps included.
    """
    path = f"{targets.metrics}/clocks"
    recorded = read_batches(spark, path, "parquet", _CLOCK, batch_id).first()
    if recorded:
        return recorded["clock"]
    now = datetime.now(timezone.utc)
    clock = now.strftime("%Y-%m-%dT%H:%M:%S.") + "%03dZ" % (now.microsecond // 1000)
    write_batch(spark.range(1).select(F.lit(clock).alias("clock")), path, "parquet", batch_id)
    return clock


def stage_batch(spark: SparkSession, processed: DataFrame, staging: str, batch_id: str,
                id_cols: list[str]) -> DataFrame:
    """Write a processed batch to a staging folder of its own and read it back."""
    route = F.when(F.col("accepted"), F.col(REGISTRATION))
    staged = processed.select(*id_cols, *_STAGED, route.alias(ROUTE))
    # Few files per destination; adaptive execution splits one with a large share of the rows.
    folder = write_batch(staged.hint("rebalance", ROUTE), staging, "parquet", batch_id, (ROUTE,))
    return spark.read.schema(staged.schema).parquet(folder)


def _rooted(accepted: DataFrame) -> DataFrame:
    """Staged rows with the envelope parsed back to VARIANT for typing."""
    return accepted.withColumn(R.ROOT, J.parse(F.col("value")))


def dead_letters_of(staged: DataFrame) -> DataFrame:
    """Dead-letter rows of the refused envelopes of a staged batch."""
    refused = staged.where(F.col("outcome") == F.lit(C.OUTCOME_DEAD_LETTERED)) \
        .withColumn("reason", F.col("check_reason"))
    return FL.build_dead_letters(FL.wrap_insert_errors(refused))


def run_ingest_batch(spark: SparkSession, messages: DataFrame, registry: Registry,
                     targets: IngestTargets, batch_id: str, clock: str = C.DEFAULT_CLOCK,
                     window_minutes: int = C.DEFAULT_WINDOW_MINUTES,
                     id_cols: list[str] | None = None,
                     on_sink: Callable[[str, str], None] | None = None) -> DataFrame:
    """Run the job on one batch and return its outcomes (read from the staged batch).

    ``on_sink(batch_id, sink)`` is called after each sink's write, e.g. to
    report progress.
    """
    targets.check()
    ids = id_cols or ["message_id"]
    processed = process_messages(messages, clock, registry)
    staged = stage_batch(spark, processed, targets.staging, batch_id, ids)
    notify = on_sink or (lambda b, s: None)
    notify(batch_id, "staged")

    def rejects() -> None:
        rows = RP.windowed(staged.where(F.col("outcome") == F.lit(C.OUTCOME_REJECTED)),
                           window_minutes)
        RJ.write_reject_files(rows, targets.rejects, batch_id)
        notify(batch_id, "rejects")

    def publish() -> None:
        envelopes = staged.where(F.col("valid") & F.col("serialized"))
        PB.publish_envelopes(envelopes, targets.output, batch_id)
        if targets.brokers:
            PB.send_once(envelopes, f"{targets.metrics}/sent", batch_id,
                         lambda rows: PB.publish_to_kafka(rows, targets.brokers, targets.topic))
        notify(batch_id, "published")

    def tables() -> None:
        accepted = staged.where(F.col("outcome") == F.lit(C.OUTCOME_APPENDED))
        TB.write_routed_tables(_rooted(accepted), registry, targets.warehouse, batch_id,
                               staged_values(spark, targets.staging, batch_id, ROUTE), ROUTE)
        notify(batch_id, "appended")

    def dead_letters() -> None:
        DL.write_dead_letters(dead_letters_of(staged), targets.dead_letters, batch_id)
        notify(batch_id, "dead_letters")

    # The sinks only read the staged batch, so they run side by side.
    run_concurrently([rejects, publish, tables, dead_letters])

    published = staged.where(F.col("serialized"))
    write_batch(RP.stage_counts(staged), f"{targets.metrics}/stage_counts", "parquet", batch_id)
    write_batch(RP.failures_by_topic(published), f"{targets.metrics}/failures_by_topic", "parquet", batch_id)
    notify(batch_id, "metrics")
    return outcomes(staged, ids)


def read_outcomes(spark: SparkSession, targets: IngestTargets,
                  id_cols: list[str] | None = None) -> DataFrame:
    """Outcomes of every batch staged under the targets, each as last run."""
    folders = list(latest_versions(spark, targets.staging).values())
    return outcomes(spark.read.option("basePath", targets.staging).parquet(*folders),
                    id_cols or ["message_id"])


def sum_counts(counts: DataFrame) -> DataFrame:
    """Stage counts of several batches in one row."""
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _COUNTS.names])


def sum_failures(failures: DataFrame) -> DataFrame:
    """Refused-insert counters of several batches."""
    return failures.groupBy("counter").agg(F.sum("failures").cast("long").alias("failures"))


METRICS = {"stage_counts": (_COUNTS, sum_counts), "failures_by_topic": (_FAILURES, sum_failures)}


def metric_totals(spark: SparkSession, targets: IngestTargets, name: str) -> DataFrame:
    """One of the two metrics summed over all batches written so far."""
    schema, total = METRICS[name]
    return total(read_batches(spark, f"{targets.metrics}/{name}", "parquet", schema))
