"""The ingestion job as a Structured Streaming query.

Each micro-batch runs :func:`changeflow.plans.ingest.run_ingest_batch` inside
``foreachBatch`` with a batch id made of the run name and the epoch id.
``foreachBatch`` is at-least-once: after a failure Spark replays the epoch
with the same input, and because every sink shows the latest version of a
batch, the replay leaves each sink as one clean run would.  The
checkpoint records processed input, so a restart resumes the backlog.

After every batch its stage counts and refused-insert counters are added to the
totals of the batch before it and written as running totals.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow import config as C
from changeflow.operators import validate as V
from changeflow.plans import ingest as IG
from changeflow.sinks.files import BATCH, batch_id_of, latest_versions, read_batches, write_batch
from changeflow.sources.registry import Registry


def start_ingest_stream(spark: SparkSession, messages: DataFrame,
                        registry: Registry | Callable[[], Registry],
                        targets: IG.IngestTargets, checkpoint: str, run_name: str,
                        clock: str | None = C.DEFAULT_CLOCK,
                        window_minutes: int = C.DEFAULT_WINDOW_MINUTES,
                        available_now: bool = True, processing_time: str | None = None,
                        on_sink: Callable[[str, str], None] | None = None,
                        id_cols: list[str] | None = None) -> StreamingQuery:
    """Start the ingestion stream over a streaming DataFrame of messages.

    ``run_name`` scopes batch ids to this checkpoint: a new checkpoint must
    use a new run name, or its epoch ids would replace an older run's batches.
    With ``clock`` None each batch is stamped with the wall-clock time it
    first ran, recorded so that a replay stamps the same time.  ``registry`` may
    be a function, which is then asked before every batch, so that rows of tables
    registered while the stream runs are appended from then on.
    """
    targets.check()

    def process(batch: DataFrame, epoch_id: int) -> None:
        bid = batch_id_of(run_name, epoch_id)
        stamp = clock if clock is not None else IG.batch_clock(batch.sparkSession, targets, bid)
        known = registry() if callable(registry) else registry
        IG.run_ingest_batch(batch.sparkSession, batch, known, targets, bid, stamp,
                            window_minutes, id_cols=id_cols, on_sink=on_sink)
        publish_running_totals(batch.sparkSession, targets, bid, batch_id_of(run_name, epoch_id - 1))

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish_running_totals(spark: SparkSession, targets: IG.IngestTargets, batch_id: str,
                           previous: str) -> None:
    """Write the totals up to a batch: those of the batch before it plus its own."""
    for name, (schema, total) in IG.METRICS.items():
        read = lambda folder, batch: read_batches(spark, f"{targets.metrics}/{folder}", "parquet", schema, batch)
        both = read(f"{name}_totals", previous).unionByName(read(name, batch_id))
        write_batch(total(both).coalesce(1), f"{targets.metrics}/{name}_totals", "parquet", batch_id)


def latest_totals(spark: SparkSession, targets: IG.IngestTargets, name: str) -> DataFrame:
    """The running totals of a metric published after the most recent batch."""
    folder = f"{targets.metrics}/{name}_totals"
    versions = latest_versions(spark, folder)
    last = max(versions, key=lambda batch: versions[batch].rsplit("/", 1)[-1], default="")
    return read_batches(spark, folder, "parquet", IG.METRICS[name][0], last).drop(BATCH)


def start_reject_window_stream(messages: DataFrame, output: str, checkpoint: str,
                               minutes: int = C.DEFAULT_WINDOW_MINUTES, delay_minutes: int = 0,
                               available_now: bool = True) -> StreamingQuery:
    """Release each reject window once, after event time passes its end.

    The watermark is put on every message, not only on rejects, so event
    time advances even while no rejects arrive.  Each reject is a state row of its
    own, so a burst in one window spreads over all tasks; it is emitted and its
    state dropped when the watermark passes the window's end.  Rejects arriving
    for a closed window are dropped, as a closing writer would.
    """
    watermarked = messages.withWatermark("publish_time", f"{int(delay_minutes)} minutes")
    tagged = V.build_rejects(V.tag_validity(watermarked))
    # The condition names the event time, or Spark would filter before it sets the watermark.
    rejects = tagged.where(F.when(F.col("publish_time").isNotNull(), ~F.col("valid")))
    columns = ["message_id", "jsonPayload", "errorMessage", "errorStackTrace"]
    held = rejects.groupBy(F.window("publish_time", f"{int(minutes)} minutes").alias("w"), *columns).count()
    released = held.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           *columns, F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
    writer = (released.drop("copy").writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
