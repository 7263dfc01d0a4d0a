"""Classification, stamping, routing and envelope text."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow import config as C
from changeflow.operators import envelope
from changeflow.operators.reports import stage_counts
from changeflow.plans.process import process_messages

from helpers import messages, utc

CLOCK = "2024-02-01T00:00:00.000Z"
# A made-up parcel scan.  Members beside "data" must not reach the envelope.
BODY = ('{"scanner": "gate-7", "key": "not this one", "data": {"parcel": {"id": 9001, "grams": 1250.5},'
        ' "route": ["HUB 2", "DOOR"], "fragile": false, "note": null}}')
ATTRS = {"key": "parcel-9001", "processId": "run 7", "processDate": "31.12.2023 09:00", "lane": "blue"}
PUBLISHED = utc(2024, 1, 1, 0, 0, 0, 123456)


def processed(spark, rows):
    return {r["message_id"]: r for r in process_messages(messages(spark, rows), CLOCK).collect()}


def test_valid_message_is_stamped_and_becomes_a_delete(spark):
    got = processed(spark, [(1, BODY, dict(ATTRS), PUBLISHED)])[1]
    assert got["valid"]
    assert got["attributes"] == {**ATTRS, "ingestPubsub": "2024-01-01T00:00:00.123Z"}
    assert got["event"] == C.DELETED and got["destination"] == "null:null.null"
    assert json.loads(got["value"]) == {
        "key": "parcel-9001", "event": "DELETED", "publishTime": CLOCK, "timestamp": 1706745600000}


def test_mutation_envelope_carries_metadata_and_data(spark):
    attrs = dict(ATTRS, eventType="MUTATION", topic="parcels")
    got = processed(spark, [(1, BODY, attrs, PUBLISHED)])[1]
    assert json.loads(got["value"]) == {
        "topic": "parcels", "key": "parcel-9001", "event": "INTEGRATED", "publishTime": CLOCK,
        "timestamp": 1706745600000,
        "content": {"metadata": {"key": "parcel-9001", "processDate": "31.12.2023 09:00",
                                 "ingestPubsub": "2024-01-01T00:00:00.123Z", "processId": "run 7",
                                 "status": "INTEGRATED"},
                    "data": json.loads(BODY)["data"]}}
    assert got["value"].count(" ") == sum(x.count(" ") for x in ("31.12.2023 09:00", "run 7", "HUB 2"))


def test_classification_and_routing(spark):
    base = {"bigQueryProjectId": "demo", "bigQueryDatasetId": "cdc", "bigQueryTableName": "people"}
    cases = {
        1: (dict(base, eventType="MUTATION"), C.INTEGRATED, "demo:cdc.people"),
        2: (dict(base, eventType="mutation"), C.INTEGRATED, "demo:cdc.people"),
        3: (dict(base, eventType="DELETION"), C.DELETED, "demo:cdc.people"),
        4: (dict(base, eventType="UPDATE"), C.DELETED, "demo:cdc.people"),
        5: (dict(base, eventType=""), C.DELETED, "demo:cdc.people"),
        6: (dict(base, eventType=" MUTATION"), C.DELETED, "demo:cdc.people"),
        7: ({"bigQueryProjectId": "demo", "bigQueryDatasetId": "cdc"}, C.DELETED, "demo:cdc.null"),
        8: (None, C.DELETED, "null:null.null"),
        # Dotless i upper-cases to I outside ASCII; only ASCII case is ignored.
        9: (dict(base, eventType="mutatıon"), C.DELETED, "demo:cdc.people"),
        10: (dict(base, eventType="MUTATION", ingestPubsub="stale"), C.INTEGRATED, "demo:cdc.people"),
    }
    got = processed(spark, [(i, '{"data":1}', a, PUBLISHED) for i, (a, _, _) in cases.items()])
    for i, (_, event, dest) in cases.items():
        assert (got[i]["event"], got[i]["destination"]) == (event, dest), i
    assert got[10]["attributes"]["ingestPubsub"] == "2024-01-01T00:00:00.123Z"
    assert got[8]["attributes"] == {"ingestPubsub": "2024-01-01T00:00:00.123Z"}
    assert got[8]["content"] is None and "content" not in json.loads(got[8]["value"])


def test_data_member_kinds(spark):
    attrs = {"eventType": "MUTATION", "key": "k"}
    bodies = {1: '{"data":{"z":1.50,"a":1e3,"n":null,"f":2.0}}', 2: '{"data":[1, null]}',
              3: '{"data":"x"}', 4: '{"data":null}', 5: '{"data":"null"}', 6: "{}",
              7: '{"Data":1}', 8: '[{"data":1}]', 9: "42", 10: "", 11: None}
    got = processed(spark, [(i, b, attrs, PUBLISHED) for i, b in bodies.items()])
    expect = {1: {"z": 1.5, "a": 1000.0, "n": None, "f": 2.0}, 2: [1, None], 3: "x",
              4: None, 5: "null"}
    for i in bodies:
        row = got[i]
        content = json.loads(row["value"])["content"]
        if i in expect:
            assert row["has_data"] and json.loads(row["data"]) == expect[i], i
            assert content["data"] == expect[i], i
        else:
            assert not row["has_data"] and row["data"] is None, i
            assert "data" not in content, i


def test_one_clock_for_both_stamps(spark):
    got = processed(spark, [(1, "{}", {"eventType": "MUTATION"}, PUBLISHED)])[1]
    assert got["publishTime"] == CLOCK and got["timestamp"] == 1706745600000


def test_stamps_do_not_depend_on_the_session_zone(spark):
    rows = [(1, "{}", {}, utc(2025, 3, 9, 2, 10, 27, 480123)), (2, "{}", {}, utc(2025, 11, 2, 8, 30))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        stamps = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            stamps.append(sorted((r["message_id"], r["attributes"]["ingestPubsub"])
                                 for r in process_messages(messages(spark, rows)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert stamps[0] == stamps[1] == stamps[2] == [
        (1, "2025-03-09T02:10:27.480Z"), (2, "2025-11-02T08:30:00.000Z")]


LONG, DEEP = "7" * 43, 1100
# Data members that a parser with limited numbers, strings or nesting would change.
UNUSUAL = [
    '{"n":%s}' % LONG, LONG, "-0.%s1" % ("0" * 60), "8" * 1001, '{"n":1e400}', "[-1E+400,1.5e-3,2.50,7]",
    '"Infinity"', '{"s":"Inf\\u0069nity","t":"Infinity","n":1e999}',
    '"a\\ud800b"', '{"s":"a\\ud800b","t":"\\ud83d\\ude00","\\udc00k":"\\uDBFF"}',
    '"\\\\ud800 \\\\\\ud800 \\u0001D800 \\u0002 \\\\u0001 \\\"\\\\u00021\\" 1e5 \\ud800"',
    '{"-1e5":"-1e5, 2e6","\\"3e7":[4e8,"\\u0002",{"x":[]}]}',
    "[" * DEEP + LONG + ',"\\udfff"' + "]" * DEEP, '"%s\\ud800"' % ("long text 1e5 " * 20_000),
    "[%s]" % ",".join(["1e5", '"\\udc00"'] * 20_000),
]


@pytest.mark.parametrize("wrap", ['{"data":%s}', '{"note":"Infinity","n":1e400, "d\\u0061ta" : %s ,"z":"\\ud800"}'])
def test_data_keeps_every_value(spark, wrap):
    rows = [(i, wrap % data, {"eventType": "MUTATION"}, PUBLISHED) for i, data in enumerate(UNUSUAL)]
    found = processed(spark, rows)
    exactly = lambda text: nested(json.loads(text, parse_int=Decimal, parse_float=Decimal))
    for i, data in enumerate(UNUSUAL):
        assert exactly(found[i]["data"]) == exactly(data), data[:80]
        assert found[i]["serialized"] and found[i]["value"].endswith(',"data":' + found[i]["data"] + "}}")


def nested(value):
    """The value and how many lists of one or two items hold it, as comparing deep lists recurses."""
    depth = 0
    while isinstance(value, list) and value and isinstance(value[0], list):
        value, depth = value[0] + value[1:], depth + 1
    return depth, value


@settings(max_examples=15, deadline=None)
@given(st.lists(st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(), st.floats(allow_nan=False, allow_infinity=False),
              st.text(st.characters(), max_size=8),
              st.text('\\u01e5D8"-', max_size=12)),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(st.characters(), max_size=5), inner, max_size=4),
    max_leaves=12), min_size=30, max_size=60))
def test_any_value_comes_through(spark, values):
    rows = [(i, '{"data":%s}' % json.dumps(v), {"eventType": "MUTATION"}, PUBLISHED) for i, v in enumerate(values)]
    for i, r in processed(spark, rows).items():
        assert r["valid"] and json.loads(r["data"]) == values[i]


def test_envelopes_that_cannot_be_rendered_are_rejected_once(spark, monkeypatch):
    """No known body has this effect, so the test makes one fail."""
    whole = envelope.data_text
    monkeypatch.setattr(envelope, "data_text", lambda data, body: F.when(body != BODY, whole(data, body)))
    rows = [(1, BODY, {"eventType": "MUTATION"}, PUBLISHED), (2, BODY, {"eventType": "DELETE"}, PUBLISHED)]
    df = process_messages(messages(spark, rows), CLOCK)
    got = {r["message_id"]: r for r in df.collect()}
    assert got[1]["valid"] and not got[1]["serialized"] and got[1]["value"] is None
    assert got[1]["jsonPayload"] == BODY and got[1]["errorStackTrace"] == C.SERIALIZATION_FAILED
    assert got[2]["serialized"]
    assert tuple(stage_counts(df).first()) == (2, 0, 2, 1, 1)
