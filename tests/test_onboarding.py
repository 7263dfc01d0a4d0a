"""Tables for unregistered destinations, versions that tables store, and envelopes sent to a broker once."""

from __future__ import annotations

import json

import pytest

from changeflow.plans import ingest, onboard, retry
from changeflow.sinks import publish
from changeflow.sinks import tables as TB
from changeflow.sources import registry as G

from helpers import messages, utc
from test_checks import DEST, ROUTE, registry_df

NEW = dict(ROUTE, bigQueryTableName="visits")
PLACE = "demo:cdc.visits"


def visit(i, data, attrs=NEW):
    return i, json.dumps({"data": data}), attrs, utc(2025, 3, 3)


def test_schema_of_odd_fields():
    fields = [("a", None, "NULLABLE"), ("a.b", "STRING", "NULLABLE"), ("r", "RECORD", "REPEATED"), ("r.x", "FLOAT", "NULLABLE"),
              ("no.parent", "INTEGER", "NULLABLE"), ("empty", "RECORD", "NULLABLE")]
    leaf = lambda name, kind, mode="NULLABLE": {"name": name, "type": kind, "mode": mode}
    assert sorted(json.loads(onboard.schema_text(fields)), key=lambda f: f["name"]) == [
        leaf("a", "STRING"), {**leaf("empty", "RECORD"), "fields": [leaf(onboard.UNUSED, "STRING")]},
        leaf("no.parent", "INTEGER"), {**leaf("r", "RECORD", "REPEATED"), "fields": [leaf("x", "FLOAT")]}]


def test_waiting_rows_are_appended_once(spark, scratch, monkeypatch):
    rows = [visit(1, {"id": 1, "seen": {"on": True}}), visit(2, {"id": 2}), visit(3, {"id": 3}), visit(3, {"id": 3}),
            visit(4, {"id": "x"}), visit(5, {"event_id": 1}, ROUTE), visit(6, None, dict(NEW, eventType="DELETION")),
            visit(7, {"id": 7}, {k: v for k, v in NEW.items() if k != "bigQueryDatasetId"}),
            visit(8, None, dict(NEW, bigQueryTableName="empty"))]

    def run(sent=rows):
        found = onboard.onboard_destinations(spark, messages(spark, sent), registry_df(spark), scratch)
        return {r["destination"]: tuple(r)[1:] for r in found.collect()}

    def held():
        known = G.load_registry(ingest.read_batches(
            spark, f"{scratch}/registry", "parquet", spark.createDataFrame([], "destination string, schema_json string, location string").schema))
        return TB.read_table(spark, known, f"{scratch}/warehouse", PLACE).count()

    write = retry.write_batch
    with monkeypatch.context() as stopped:
        # Stopped after the rows were appended and before that was recorded.
        stopped.setattr(retry, "write_batch", lambda df, path, *more: 1 / 0 if "ledger" in path else write(df, path, *more))
        with pytest.raises(ZeroDivisionError):
            run()
    expected = {PLACE: (3, 6, 5, 1), "demo:cdc.empty": (0, 1, 1, 0)}
    assert run() == expected and held() == 5
    assert run() == expected and held() == 5
    # A field that comes up later is unknown to the table, as registrations don't change.
    assert run([*rows, visit(9, {"id": 9}), visit(10, {"late": 1})])[PLACE] == (3, 8, 6, 2) and held() == 6


def test_replaced_versions_are_listed(spark, scratch):
    reg = G.load_registry(registry_df(spark))
    targets = ingest.IngestTargets.under(scratch)
    for batch, count in (("a", 1), ("a", 3), ("b", 2), ("b", 0)):
        sent = [visit(i, {"event_id": i}, ROUTE if i < count else NEW) for i in range(4)]
        ingest.run_ingest_batch(spark, messages(spark, sent), reg, targets, batch)
    found = TB.stored_versions(spark, reg, targets.warehouse).collect()
    assert {(r["batch"], r["version"], r["rows"], r["current"]) for r in found} == {
        ("a", 1, 1, False), ("a", 2, 3, True), ("b", 1, 2, False)}
    assert all(r["destination"] == DEST and r["bytes"] > 0 for r in found)


def test_a_broker_gets_a_batch_once(spark, scratch, monkeypatch):
    reg, sent = G.load_registry(registry_df(spark)), []
    targets = ingest.IngestTargets(**{**vars(ingest.IngestTargets.under(scratch)), "brokers": "none:1", "topic": "changes"})
    run = lambda *ids: ingest.run_ingest_batch(
        spark, messages(spark, [visit(i, {"event_id": i}, ROUTE) for i in ids]), reg, targets, "a")
    with monkeypatch.context() as down:
        down.setattr(publish, "publish_to_kafka", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(1, 2)
    # Stands in for the broker, which is not available here.
    monkeypatch.setattr(publish, "publish_to_kafka", lambda rows, brokers, topic: sent.append(rows.count()))
    for ids in ((1, 2), (1, 2), (1, 3), (1, 3)):
        run(*ids)
    assert sent == [2, 2]
