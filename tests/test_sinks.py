"""Sinks write what they are given, replay safely and read back equal."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from changeflow import config as C
from changeflow.plans import ingest as IG
from changeflow.plans import jobs
from changeflow.sinks import dead_letters as DL
from changeflow.sinks import publish as PB
from changeflow.sinks import rejects as RJ
from changeflow.sinks import tables as TB
from changeflow.sinks.files import latest_versions

from helpers import utc


def sink_counts(spark, reg, targets):
    appended = 0
    for d in reg.registered():
        appended += TB.read_table(spark, reg, targets.warehouse, d).count()
    return {
        "rejects": RJ.read_reject_files(spark, targets.rejects).count(),
        "published": PB.read_published(spark, targets.output).count(),
        "appended": appended,
        "dead_letters": DL.read_dead_letters(spark, targets.dead_letters).count(),
    }


def test_whole_job_replays_without_duplicates(spark, small, scratch):
    reg = jobs.registry(spark, small)
    targets = IG.IngestTargets.under(scratch)
    msgs = jobs.messages_table(spark, small)
    out = IG.run_ingest_batch(spark, msgs, reg, targets, "b1")
    outcome = {r["outcome"]: r["count"] for r in out.groupBy("outcome").count().collect()}
    assert out.count() == msgs.count()
    first = sink_counts(spark, reg, targets)
    IG.run_ingest_batch(spark, msgs, reg, targets, "b1")
    assert sink_counts(spark, reg, targets) == first
    assert first["rejects"] == outcome[C.OUTCOME_REJECTED]
    assert first["appended"] == outcome[C.OUTCOME_APPENDED]
    assert first["dead_letters"] == outcome[C.OUTCOME_DEAD_LETTERED]
    assert first["published"] == outcome[C.OUTCOME_APPENDED] + outcome[C.OUTCOME_DEAD_LETTERED]
    totals = IG.metric_totals(spark, targets, "stage_counts").first()
    assert totals["parse_failed"] == outcome[C.OUTCOME_REJECTED]


def test_job_refuses_to_start_without_targets(spark, small):
    reg = jobs.registry(spark, small)
    with pytest.raises(ValueError):
        IG.run_ingest_batch(spark, jobs.messages_table(spark, small), reg,
                            IG.IngestTargets("", "r", "w", "d", "s", "m"), "b")
    with pytest.raises(ValueError):
        IG.run_ingest_batch(spark, jobs.messages_table(spark, small), reg,
                            IG.IngestTargets("o", "", "w", "d", "s", "m"), "b")


def rejects_df(spark):
    rows = [(utc(2025, 3, 3, 0, 0), utc(2025, 3, 3, 0, 1), f"body {i}", C.INVALID_JSON_MESSAGE,
             C.MALFORMED_JSON) for i in range(5)]
    rows += [(utc(2025, 3, 3, 0, 1), utc(2025, 3, 3, 0, 2), "late", C.INVALID_JSON_MESSAGE,
              C.TRAILING_TOKENS)]
    return spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, "
                                       "jsonPayload string, errorMessage string, errorStackTrace string")


def test_reject_files_round_trip_and_compact(spark, scratch):
    path, compacted = f"{scratch}/rejects", f"{scratch}/compacted"
    df = rejects_df(spark)
    RJ.write_reject_files(df.where("jsonPayload <> 'late'"), path, "b0")
    RJ.write_reject_files(df.where("jsonPayload = 'late' or jsonPayload = 'body 0'"), path, "b1")
    RJ.write_reject_files(df.where("jsonPayload = 'late' or jsonPayload = 'body 0'"), path, "b1")
    back = RJ.read_reject_files(spark, path)
    cols = ["window_start", "window_end", "jsonPayload", "errorMessage", "errorStackTrace"]
    assert back.count() == 7
    windows = glob.glob(f"{path}/batch=*/version=*/window=*")
    assert len({os.path.basename(w) for w in windows}) == 2
    assert all(len(glob.glob(f"{w}/*.avro")) == 1 for w in windows)
    RJ.compact_reject_files(spark, path, compacted)
    RJ.compact_reject_files(spark, path, compacted)
    merged = RJ.read_compacted_rejects(spark, compacted)
    assert sorted(map(tuple, merged.select(cols).collect())) == \
        sorted(map(tuple, back.select(cols).collect()))
    [latest] = latest_versions(spark, compacted).values()
    for w in glob.glob(f"{latest.removeprefix('file:')}/window=*"):
        assert len(glob.glob(f"{w}/*.avro")) == 1
    fields = spark.read.format(RJ.AVRO).load(latest).drop("window").columns
    assert fields == ["jsonPayload", "errorMessage", "errorStackTrace"]


def test_error_table_names_are_only_partition_values(spark, scratch):
    # Made-up destination texts that would be unsafe as raw paths.
    names = ["../../etc:x.y_error_records", "a/b:c.d_error_records", "p:d.t _error_records",
             "null:null.null_error_records"]
    rows = [(n, utc(2025, 3, 3), "{}", bytearray(b"{}"), [], "e", None) for n in names]
    df = spark.createDataFrame(rows, "error_table string, timestamp timestamp, payloadString string, "
                                     "payloadBytes binary, attributes array<struct<key:string,value:string>>, "
                                     "errorMessage string, stacktrace string")
    store = f"{scratch}/dl"
    DL.write_dead_letters(df, store, "b")
    DL.write_dead_letters(df, store, "b")
    back = DL.read_dead_letters(spark, store)
    assert sorted(r["error_table"] for r in back.collect()) == sorted(names)
    assert all(os.path.realpath(p).startswith(os.path.realpath(store))
               for p in glob.glob(f"{scratch}/**/*.parquet", recursive=True))
    assert back.where(F.size("attributes") == 0).count() == len(names)


def test_a_burst_of_equal_rejects_is_split(spark, scratch):
    burst = spark.range(1000).selectExpr(
        "id as message_id", "timestamp'2025-03-03 00:00:00Z' as window_start",
        "timestamp'2025-03-03 00:01:00Z' as window_end", "'same' as jsonPayload", "'m' as errorMessage",
        "'r' as errorStackTrace", "map('a', 'b') as attributes",
        "parse_json('[1]') as parsed")
    RJ.write_reject_files(burst, scratch, "b", rows_per_file=200)
    files = glob.glob(f"{scratch}/batch=b/version=*/window=*/*.avro")
    assert 2 <= len(files) <= 5 and len({os.path.dirname(f) for f in files}) == 1
    assert max(spark.read.format(RJ.AVRO).load(f).count() for f in files) < 600
    assert RJ.read_reject_files(spark, scratch).groupBy("window_start").count().collect()[0]["count"] == 1000


def test_one_reader_covers_open_and_closed_windows(spark, scratch):
    source, target = f"{scratch}/rejects", f"{scratch}/compacted"
    df = rejects_df(spark)
    read = lambda: sorted(r["jsonPayload"] for r in RJ.read_rejects(spark, source, target).collect())
    first = [f"body {i}" for i in range(5)]
    RJ.write_reject_files(df, source, "b0")
    assert read() == [*first, "late"]
    RJ.compact_reject_files(spark, source, target, closed_by="2025-03-03T00:01:00Z")
    assert RJ.read_compacted_rejects(spark, target).count() == 5 and read() == [*first, "late"]
    # More rejects of a closed and of an open window, then a batch that runs again with fewer.
    RJ.write_reject_files(df.where("jsonPayload in ('body 0', 'late')"), source, "b1")
    assert read() == ["body 0", *first, "late", "late"]
    RJ.write_reject_files(df.where("jsonPayload = 'body 1'"), source, "b0")
    assert read() == ["body 0", "body 1", "late"]
    RJ.compact_reject_files(spark, source, target)
    assert read() == ["body 0", "body 1", "late"] and RJ.read_compacted_rejects(spark, target).count() == 3


@pytest.mark.parametrize("job", [jobs.reject_file_history, jobs.compact_reject_files])
def test_rejects_written_several_times_are_found_once(spark, small, monkeypatch, job):
    plans = []
    write = RJ.write_reject_files
    monkeypatch.setattr(RJ, "write_reject_files", lambda rejects, *rest: (
        plans.append(rejects._jdf.queryExecution().optimizedPlan().toString()), write(rejects, *rest)))
    job(spark, small)
    assert len(plans) > 2 and not [plan for plan in plans if "from_json" in plan]
