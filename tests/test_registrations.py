"""Registrations that begin or change while messages come in."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import config as C
from changeflow.plans import ingest as IG
from changeflow.sinks import tables as TB
from changeflow.sources import messages as M
from changeflow.sources import registry as G
from changeflow.streaming.ingest import start_ingest_stream

from helpers import messages, utc
from test_checks import DEST, ROUTE, SCHEMA


def schema(**types):
    """The usual schema with other types for some fields of the data member."""
    fields = json.loads(json.dumps(SCHEMA))
    data = fields[-1]["fields"][1]["fields"]
    for f in data:
        f["type"] = types.pop(f["name"], f["type"])
    return json.dumps(fields[:-1] + [{**fields[-1], "fields": [fields[-1]["fields"][0], {
        **fields[-1]["fields"][1], "fields": data + [{"name": n, "type": t} for n, t in types.items()]}]}])


REGISTERED = "destination string, schema_json string, location string, registered_at timestamp"
OTHER = "demo:cdc.others"
STEPS = [(DEST, schema(), "events", utc(2025, 3, 3, 1)),
         (OTHER, schema(), "others", utc(2025, 3, 3, 2)),
         (DEST, schema(user_id="FLOAT", extra="STRING"), "events", utc(2025, 3, 3, 3))]
# Minute of arrival, destination table, data, and what must become of the row.
ROWS = [(30, "events", {"user_id": 1}, C.UNKNOWN_DESTINATION), (60, "events", {"user_id": 2}, None),
        (61, "events", {"user_id": 2.5}, C.TYPE_MISMATCH), (100, "others", {}, C.UNKNOWN_DESTINATION),
        (120, "others", {}, None), (179, "events", {"extra": "a"}, C.UNKNOWN_FIELD),
        (180, "events", {"user_id": 3.5, "extra": "b"}, None), (181, "others", {"user_id": 4.5}, C.TYPE_MISMATCH),
        (200, "never", {}, C.UNKNOWN_DESTINATION)]


def arrivals(spark, rows):
    return messages(spark, [
        (i, json.dumps({"data": {"event_id": i, **data}}), {**ROUTE, "bigQueryTableName": table}, utc(2025, 1, 1),
         utc(2025, 3, 3, minute // 60, minute % 60)) for i, (minute, table, data, _) in rows])


@pytest.mark.parametrize("cuts", [[0, 9], [0, 2, 6, 7, 9]])
def test_tables_registered_while_the_stream_runs(spark, scratch, cuts):
    """However the rows fall into batches, and also where a batch runs again after later registrations."""
    targets, landing = IG.IngestTargets.under(f"{scratch}/out"), f"{scratch}/landing"
    known = lambda: G.load_timed_registry(spark.read.schema(REGISTERED).parquet(f"{scratch}/registry"))
    numbered = list(enumerate(ROWS))
    for start, end in zip(cuts, cuts[1:]):
        part = numbered[start:end]
        arrivals(spark, part).coalesce(1).write.mode("append").parquet(landing)
        # Only what was registered by the last arrival is there when the batch runs.
        last = utc(2025, 3, 3, part[-1][1][0] // 60, part[-1][1][0] % 60)
        spark.createDataFrame([s for s in STEPS if s[-1] <= last], REGISTERED) \
            .write.mode("overwrite").parquet(f"{scratch}/registry")
        start_ingest_stream(spark, M.stream_subscription(spark, landing), known, targets,
                            f"{scratch}/checkpoint", "live").awaitTermination()
    expected = [(i, reason) for i, (_, _, _, reason) in numbered]
    outcome = lambda: sorted((r.message_id, r.reason) for r in IG.read_outcomes(spark, targets).collect())
    assert outcome() == expected
    IG.run_ingest_batch(spark, arrivals(spark, numbered[:cuts[1]]), known(), targets, "live-0000000000")
    assert outcome() == expected

    events = TB.read_table(spark, known(), targets.warehouse, DEST).select("content.data.*")
    assert sorted((r.event_id, r.user_id, r.extra, r.tags) for r in events.collect()) == [
        (1, 2.0, None, []), (6, 3.5, "b", [])]
    assert TB.read_table(spark, known(), targets.warehouse, OTHER).count() == 1
    counts = TB.count_values(events, known().schema_of(known().latest()[DEST])[-1].children[1].children)
    found = {r.path: (r.type, r.values, r.total) for r in counts.collect()}
    assert found["content.data.user_id"] == ("FLOAT", 2, 5.5) and found["content.data.extra"] == ("STRING", 1, None)
    assert found["content.data.lines.qty"] == ("INTEGER", 0, None)


def test_stored_values_under_another_type(spark):
    stored = "a bigint, b struct<x: bigint, y: string, gone: int>, c array<struct<n: int>>, d string, e array<int>"
    declared = "a double, b struct<y: bigint, x: string, new: array<string>>, c array<struct<n: double>>, d array<string>, e int"
    types = [T._parse_datatype_string(t) for t in (stored, declared)]
    df = spark.createDataFrame([(1, (2, "3", 0), [(4,), None], "s", [5]), (None, (None, "x", 1), None, None, None)],
                               stored)
    columns = [TB.as_declared(F.col(f.name), types[0][f.name].dataType, f.dataType).alias(f.name) for f in types[1]]
    rows = df.select(*columns)
    assert rows.schema.simpleString() == types[1].simpleString()
    assert [r.asDict(recursive=True) for r in rows.collect()] == [
        {"a": 1.0, "b": {"y": 3, "x": "2", "new": []}, "c": [{"n": 4.0}, None], "d": ["s"], "e": None},
        {"a": None, "b": {"y": None, "x": None, "new": []}, "c": None, "d": [], "e": None}]
