"""The ingestion stream over broker records resumes where it stopped."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from changeflow.plans import ingest as IG
from changeflow.plans import jobs
from changeflow.sources import messages as M
from changeflow.streaming.ingest import start_ingest_stream

IDS = ["record_topic", "partition", "offset"]


def mapped(df):
    return M.broker_records_to_messages(df).withColumnRenamed("topic", "record_topic")


def run_stream(spark, reg, targets, landing, checkpoint):
    source = mapped(M.stream_broker_records(spark, landing, max_files_per_trigger=1))
    start_ingest_stream(spark, source, reg, targets, checkpoint, "broker", id_cols=IDS).awaitTermination()


def test_broker_stream_resumes_after_restart(spark, small, scratch):
    reg = jobs.registry(spark, small)
    records = M.read_broker_records(spark, os.path.join(small, "broker_records.parquet"))
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    targets = IG.IngestTargets.under(f"{scratch}/out")
    records.where(F.col("partition") < 6).coalesce(1).write.parquet(landing)
    run_stream(spark, reg, targets, landing, checkpoint)
    records.where(F.col("partition") >= 6).coalesce(1).write.mode("append").parquet(landing)
    run_stream(spark, reg, targets, landing, checkpoint)

    streamed = sorted(map(tuple, IG.read_outcomes(spark, targets, IDS).collect()))
    batch_targets = IG.IngestTargets.under(f"{scratch}/batch")
    batch = IG.run_ingest_batch(spark, mapped(records), reg, batch_targets, "all", id_cols=IDS)
    assert streamed == sorted(map(tuple, batch.collect()))
    assert len(streamed) == records.count()
    batches = {r[0] for r in spark.read.parquet(targets.staging).select("batch").distinct().collect()}
    assert len(batches) == 2


def test_batch_clock_is_recorded_once(spark, scratch):
    targets = IG.IngestTargets.under(scratch)
    first = IG.batch_clock(spark, targets, "live-0000000003")
    assert IG.batch_clock(spark, targets, "live-0000000003") == first
    assert first.endswith("Z") and len(first) == len("2025-04-01T00:00:00.000Z")


def test_closed_windows_drop_late_rejects(spark, scratch):
    from changeflow.schemas import LANDED_MESSAGE_SCHEMA
    from changeflow.streaming.ingest import start_reject_window_stream
    from helpers import utc

    def t(m, s, us=0):
        return utc(2025, 3, 3, 0, m, s, us)

    batches = [
        [(1, b"a", t(0, 10)), (2, b"b", t(0, 59, 999000))],
        [(3, b"c", t(1, 0)), (4, b"{}", t(3, 0))],
        [(5, b"{}", t(4, 0))],
        [(6, b"d", t(0, 30)), (7, b"{}", t(5, 0))],
    ]
    landing = f"{scratch}/landing"
    for rows in batches:
        df = spark.createDataFrame([(i, bytearray(p), {}, ts, ts) for i, p, ts in rows],
                                   LANDED_MESSAGE_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):
        source = M.stream_subscription(spark, landing, max_files_per_trigger=1)
        start_reject_window_stream(source, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    got = sorted((r["window_start"].minute, r["message_id"])
                 for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(0, 1), (0, 2), (1, 3)]
