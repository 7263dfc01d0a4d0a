"""Destination checks, typed rows and the registry."""

from __future__ import annotations

import json

import pytest

from changeflow import config as C
from changeflow.operators import reports
from changeflow.plans import jobs
from changeflow.plans.process import process_messages
from changeflow.sinks import tables as TB
from changeflow.sources import registry as G

from helpers import messages, utc

DEST = "demo:cdc.events"


def LEAF(n, t, m="NULLABLE"):
    return {"name": n, "type": t, "mode": m}


SCHEMA = [
    LEAF("topic", "STRING"), LEAF("key", "STRING", "REQUIRED"), LEAF("event", "STRING", "REQUIRED"),
    LEAF("publishTime", "TIMESTAMP"), LEAF("timestamp", "INTEGER"),
    {"name": "content", "type": "RECORD", "fields": [
        {"name": "metadata", "type": "RECORD", "fields": [
            LEAF(n, "STRING") for n in ("key", "processDate", "ingestPubsub", "processId", "status")]},
        {"name": "data", "type": "RECORD", "fields": [
            LEAF("event_id", "INTEGER", "REQUIRED"), LEAF("user_id", "INTEGER"),
            LEAF("ratio", "FLOAT"), {"name": "ok", "type": "BOOLEAN"}, LEAF("at", "TIMESTAMP"),
            {"name": "lines", "type": "RECORD", "mode": "REPEATED", "fields": [
                LEAF("sku", "STRING", "REQUIRED"), LEAF("qty", "INTEGER")]},
            LEAF("tags", "STRING", "REPEATED")]}]},
]


def registry_df(spark, extra=()):
    rows = [(DEST, "demo", "cdc", "events", json.dumps(SCHEMA, indent=2), "warehouse/cdc/events")]
    rows += list(extra)
    return spark.createDataFrame(
        rows, "destination string, project_id string, dataset_id string, table_name string, "
              "schema_json string, location string")


ROUTE = {"bigQueryProjectId": "demo", "bigQueryDatasetId": "cdc", "bigQueryTableName": "events",
         "eventType": "MUTATION", "key": "k", "topic": "t"}

CASES = {
    1: ({"event_id": 1, "user_id": 2}, ROUTE, None, None),
    2: ({"event_id": 1, "user_id": "n/a"}, ROUTE, C.TYPE_MISMATCH, "content.data.user_id"),
    3: ({"event_id": 1, "user_id": 1.7}, ROUTE, C.TYPE_MISMATCH, "content.data.user_id"),
    4: ({"event_id": 1, "user_id": True}, ROUTE, C.TYPE_MISMATCH, "content.data.user_id"),
    5: ({"event_id": 1, "user_id": "12"}, ROUTE, None, None),
    6: ({"event_id": 1, "extra": 1}, ROUTE, C.UNKNOWN_FIELD, "content.data.extra"),
    7: ({"event_id": 1}, {k: v for k, v in ROUTE.items() if k != "key"}, C.MISSING_REQUIRED, "key"),
    8: ({"user_id": 1}, ROUTE, C.MISSING_REQUIRED, "content.data.event_id"),
    9: ({"event_id": 1}, dict(ROUTE, bigQueryTableName="Events"), C.UNKNOWN_DESTINATION, None),
    10: ({"event_id": "x"}, dict(ROUTE, eventType="DELETION"), None, None),
    11: (None, ROUTE, None, None),
    12: ({"event_id": 1, "lines": [{"sku": "a", "qty": "x"}]}, ROUTE, C.TYPE_MISMATCH,
         "content.data.lines.qty"),
    13: ({"event_id": 1, "lines": [{"sku": "a"}, {"qty": 1}]}, ROUTE, C.MISSING_REQUIRED,
         "content.data.lines.sku"),
    14: ({"event_id": 1, "lines": [{"sku": "a", "bad": 1}]}, ROUTE, C.UNKNOWN_FIELD,
         "content.data.lines.bad"),
    15: ({"event_id": 1, "lines": "a,b"}, ROUTE, C.TYPE_MISMATCH, "content.data.lines"),
    16: ({"event_id": 1, "tags": [1]}, ROUTE, C.TYPE_MISMATCH, "content.data.tags"),
    17: ({"event_id": 1, "at": "2025-03-04T23:10:40.057Z", "ratio": "1.5", "ok": False,
          "tags": None, "lines": None}, ROUTE, None, None),
    18: ({"event_id": 1, "at": "yesterday"}, ROUTE, C.TYPE_MISMATCH, "content.data.at"),
    19: ({"event_id": 1, "user_id": "x", "zzz": 1}, ROUTE, C.UNKNOWN_FIELD, "content.data.zzz"),
    20: ({"event_id": 9223372036854775808}, ROUTE, C.TYPE_MISMATCH, "content.data.event_id"),
    21: ({"event_id": "9223372036854775807"}, ROUTE, None, None),
    22: ({"event_id": 1, "ratio": "x"}, ROUTE, C.TYPE_MISMATCH, "content.data.ratio"),
    23: ({"event_id": 2.0}, ROUTE, C.TYPE_MISMATCH, "content.data.event_id"),
    24: ({"event_id": -0, "user_id": " 12"}, ROUTE, C.TYPE_MISMATCH, "content.data.user_id"),
    25: ([1, 2], ROUTE, C.TYPE_MISMATCH, "content.data"),
    26: ({"event_id": 1, "ok": "true"}, ROUTE, C.TYPE_MISMATCH, "content.data.ok"),
}


@pytest.fixture(scope="module")
def checked(spark):
    reg = G.load_registry(registry_df(spark))
    rows = []
    for i, (data, attrs, _, _) in CASES.items():
        body = "{}" if data is None and i != 11 else json.dumps({"data": data})
        rows.append((i, body, attrs, utc(2025, 3, 3, 12)))
    df = process_messages(messages(spark, rows), registry=reg)
    return reg, df


def test_reasons_and_locations(checked):
    _, df = checked
    got = {r["message_id"]: (r["check_reason"], r["location"], r["accepted"])
           for r in df.collect()}
    for i, (_, _, reason, location) in CASES.items():
        assert got[i] == (reason, location, reason is None), i


def test_typed_rows_follow_the_schema(spark, checked, scratch):
    reg, df = checked
    accepted = df.where("accepted")
    TB.write_routed_tables(accepted, reg, scratch, "b1")
    TB.write_routed_tables(accepted, reg, scratch, "b1")  # a replayed batch adds nothing
    table = TB.read_table(spark, reg, scratch, DEST)
    rows = {r["content"]["data"]["event_id"] if r["content"] and r["content"]["data"] else None: r
            for r in table.collect()}
    assert table.count() == accepted.count()
    assert rows[1]["publishTime"] is not None and rows[1]["timestamp"] == 1743465600000
    five = [r for r in table.collect() if r["content"] and r["content"]["data"]
            and r["content"]["data"]["user_id"] == 12]
    assert len(five) == 1
    tomb = [r for r in table.collect() if r["event"] == C.DELETED]
    assert len(tomb) == 1 and tomb[0]["content"] is None


def test_flatten_lists_every_field(spark):
    bad = [("x:y.z", "x", "y", "z", '{"name":"a","type":"STRING"}', "w/x"),
           ("x:y.w", "x", "y", "w", '[{"name":"a","type":"NUMBER"}]', "w/w")]
    fields, invalid = G.flatten_destination_schemas(registry_df(spark, bad))
    got = {(r["destination"], r["path"]): (r["type"], r["mode"], r["depth"]) for r in fields.collect()}
    assert got[(DEST, "key")] == ("STRING", "REQUIRED", 1)
    assert got[(DEST, "content.data.lines.qty")] == ("INTEGER", "NULLABLE", 4)
    assert got[(DEST, "content.data.ok")] == ("BOOLEAN", "NULLABLE", 3)
    assert {d for d, _ in got} == {DEST}
    assert {r["destination"] for r in invalid.collect()} == {"x:y.z", "x:y.w"}
    reg = G.load_registry(registry_df(spark, bad))
    assert reg.registered() == [DEST] and set(reg.invalid) == {"x:y.z", "x:y.w"}


def test_locations_must_be_relative():
    with pytest.raises(ValueError):
        TB.table_folder("/w", "../escape")
    with pytest.raises(ValueError):
        TB.table_folder("/w", "/abs")
    assert TB.table_folder("/w/", "warehouse/cdc/x") == "/w/warehouse/cdc/x"


def _fast_and_full(spark, reg, df):
    from pyspark.sql import functions as F

    from changeflow.functions import schema_check as S
    from changeflow.operators import rows as R
    from changeflow.operators.envelope import DATA_VARIANT
    schemas = [(d, reg.schemas[k]) for k, d in reg.destinations.items()]
    fast = F.when(F.col("content").isNull(), True).otherwise(
        F.expr(S.registry_fast_fit_sql(schemas, "`destination`", f"`{DATA_VARIANT}`")))
    full = R.check_expression(reg, root=R.ROOT)
    return (df.withColumn(R.ROOT, R.envelope_root())
            .select(fast.alias("fast"), full.alias("full")).collect())


def test_signature_fast_path_only_passes_fitting_rows(spark, checked, odd):
    reg, df = checked
    rows = _fast_and_full(spark, reg, process_messages(df.select(
        "message_id", "payload", "attributes", "publish_time")))
    def outside_data(r):
        loc = r["full"]["location"]
        return r["full"]["reason"] is None or loc is None or not loc.startswith("content.data")

    assert any(r["fast"] for r in rows)
    assert all(outside_data(r) for r in rows if r["fast"])
    big = _fast_and_full(spark, jobs.registry(spark, odd),
                         process_messages(jobs.messages_table(spark, odd)).where("valid"))
    assert sum(r["fast"] for r in big) > len(big) // 2
    assert all(outside_data(r) for r in big if r["fast"])


@pytest.mark.parametrize("member, text", [("user_id", "12\n"), ("ratio", "1.5\n"), ("at", "2025-03-03T00:00:00Z\n")])
def test_a_final_line_break_makes_a_value_unfit(spark, member, text):
    reg = G.load_registry(registry_df(spark))
    for value, reason in ((text.strip(), None), (text, C.TYPE_MISMATCH)):
        body = json.dumps({"data": {"event_id": 1, member: value}})
        row = process_messages(messages(spark, [(1, body, ROUTE, utc(2025, 3, 3))]), registry=reg).first()
        assert row["check_reason"] == reason


def nested(depth):
    field = LEAF("leaf", "STRING")
    for level in range(depth - 1):
        field = {"name": f"level{level}", "type": "RECORD", "fields": [field]}
    return [field]


def test_registrations_of_any_depth_and_layout(spark):
    extra = [("p:d.deep", "p", "d", "deep", json.dumps(nested(60)), "deep"),
             ("p:d.spaced", "p", "d", "spaced", "\n\t " + json.dumps([LEAF("a", "STRING")]), "spaced"),
             ("p:d.typeless", "p", "d", "typeless", '[{"name":"a"}]', "typeless"),
             ("p:d.text", "p", "d", "text", "no json", "text")]
    df = registry_df(spark, extra)
    fields, invalid = G.flatten_destination_schemas(df)
    assert fields.where("destination = 'p:d.deep'").count() == 60
    assert fields.where("destination = 'p:d.spaced'").count() == 1
    assert {r["destination"]: r["problem"] for r in invalid.collect()} == {
        "p:d.typeless": "field without a type", "p:d.text": "schema_json is not a JSON array of fields"}
    reg = G.load_registry(df)
    assert reg.registered() == [DEST, "p:d.deep", "p:d.spaced"]
    route = dict(ROUTE, bigQueryProjectId="p", bigQueryDatasetId="d", bigQueryTableName="typeless")
    rows = [(1, '{"data":{"event_id":1}}', ROUTE, utc(2025, 3, 3)), (2, "{}", route, utc(2025, 3, 3))]
    got = {r["message_id"]: r for r in process_messages(messages(spark, rows), registry=reg).collect()}
    assert got[1]["accepted"] and got[2]["registered"] and not got[2]["accepted"]


def test_counting_refusals_renders_no_data(spark, small):
    checked = process_messages(jobs.messages_table(spark, small), registry=jobs.registry(spark, small))
    renders = lambda df: "[0-9.]{38}" in df._jdf.queryExecution().optimizedPlan().toString()
    assert renders(checked.select("value")) and not renders(reports.failures_by_topic(checked))


def test_checked_rows_carry_no_copy_of_themselves(checked):
    from changeflow.operators import rows as R
    assert R.ROOT not in checked[1].columns
