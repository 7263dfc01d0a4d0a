"""Conversion, refusals and dead-letter rows, with expected rows written out."""

from __future__ import annotations

import json

from changeflow import config as C
from changeflow.operators import failures as FL
from changeflow.operators import rows as R
from changeflow.plans.process import process_messages
from changeflow.sources import messages as M
from changeflow.sources import registry as G

from helpers import messages, utc
from test_checks import DEST, ROUTE, registry_df

TIME = utc(2025, 3, 3, 1, 2, 3, 456789)


def test_text_converts_if_it_is_one_object(spark):
    cases = {'{"a":1}': (True, None), '\ufeff{"a":1}': (True, None), " {} ": (True, None),
             "[1]": (False, C.MALFORMED_JSON), "": (False, C.MALFORMED_JSON), "null": (False, C.MALFORMED_JSON),
             '{"a":1} x': (False, C.TRAILING_TOKENS), '{"a":1,"a":2}': (False, C.MALFORMED_JSON),
             "{": (False, C.MALFORMED_JSON), None: (False, C.MALFORMED_JSON)}
    df = spark.createDataFrame([(t,) for t in cases], "value string")
    assert {r["value"]: (r["converted"], r["reason"]) for r in R.json_to_rows(df).collect()} == cases


def test_original_text_and_destination_are_carried(spark):
    row = R.keep_original(spark.createDataFrame([("p:d.t", "{}")], "destination string, value string")).first()
    assert row.asDict() == {"destination": "p:d.t", "value": "{}", "original_destination": "p:d.t",
                            "original_value": "{}", "current": "{}", "error_message": None, "stacktrace": None}


def test_failures_become_dead_letters(spark):
    reg = G.load_registry(registry_df(spark))
    rows = [(1, '{"data":{"event_id":"x"}}', ROUTE, TIME), (2, "{}", dict(ROUTE, bigQueryTableName="other"), TIME),
            (3, '{"data":{"event_id":1}}', ROUTE, TIME)]
    checked = process_messages(messages(spark, rows), registry=reg)
    values = {r["message_id"]: r["value"] for r in checked.collect()}
    found = {r["message_id"]: r for r in FL.build_dead_letters(FL.failures_of(R.json_to_rows(checked))).collect()}
    expected = {1: (DEST, {"reason": C.TYPE_MISMATCH, "location": "content.data.event_id"}),
                2: ("demo:cdc.other", {"reason": C.UNKNOWN_DESTINATION, "location": None})}
    assert set(found) == set(expected)
    for i, (destination, error) in expected.items():
        r = found[i]
        assert (r["kind"], r["error_table"]) == ("insert", destination + "_error_records")
        assert json.loads(r["errorMessage"]) == error and r["stacktrace"] is None and r["attributes"] == []
        assert r["payloadString"] == values[i] and bytes(r["payloadBytes"]) == values[i].encode()
        assert r["timestamp"].microsecond == 456000


def test_text_that_does_not_convert_is_one_failure(spark):
    df = spark.createDataFrame([("p:d.t", "{", True, None, None, TIME)],
                               "destination string, value string, accepted boolean, check_reason string, "
                               "location string, publish_time timestamp")
    row = FL.build_dead_letters(FL.failures_of(R.json_to_rows(df))).first()
    assert (row["kind"], row["errorMessage"], row["stacktrace"]) == \
        ("conversion", C.MALFORMED_JSON, C.MALFORMED_JSON)


def test_headers_become_attributes(spark):
    # Made-up headers: a repeated name, null parts and bytes that are not UTF-8.
    headers = [("a", b"1"), ("b", b"\xff!"), ("a", b"2"), (None, b"x"), ("c", None), ("a", None)]
    schema = "headers array<struct<key:string,value:binary>>"
    df = spark.createDataFrame([([(k, v and bytearray(v)) for k, v in headers],), (None,), ([],)], schema)
    got = [r[0] for r in df.select(M.headers_to_attributes(df["headers"])).collect()]
    assert got == [{"a": "2", "b": "\ufffd!"}, {}, {}]
