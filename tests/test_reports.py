"""Reports on the odd tables (nulls, repeats, repeated keys) against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from changeflow import config as C
from changeflow.plans import jobs
from changeflow.plans.process import process_messages

from helpers import messages, utc


@pytest.fixture(scope="module")
def rows(spark, odd):
    p = process_messages(jobs.messages_table(spark, odd))
    return [r.asDict() for r in p.select(
        "message_id", "valid", "reject_reason", "destination", "event", "event_type",
        "attributes", "publish_time").collect()]


def _key(r):
    return (r["attributes"] or {}).get("key")


def test_stage_counts_laws(spark, odd, rows):
    got = jobs.stage_counts(spark, odd).first()
    valid = sum(r["valid"] for r in rows)
    assert got["parsed"] == valid == got["enveloped"] == got["serialized"]
    assert got["parse_failed"] == len(rows) - valid and got["serialization_failed"] == 0


def test_destination_event_counts(spark, odd, rows):
    want = Counter((r["destination"], r["event"]) for r in rows if r["valid"])
    got = {(r["destination"], r["event"]): r["messages"]
           for r in jobs.destination_event_counts(spark, odd).collect()}
    assert got == dict(want)


def test_reject_reasons_and_topics(spark, odd, rows):
    want = Counter(r["reject_reason"] for r in rows if not r["valid"])
    got = {r["reason"]: r["rejects"] for r in jobs.reject_reason_counts(spark, odd).collect()}
    assert got == dict(want)
    by_topic = defaultdict(lambda: [0, 0])
    for r in rows:
        t = (r["attributes"] or {}).get("topic")
        by_topic[t][0] += 1
        by_topic[t][1] += not r["valid"]
    got = {r["topic"]: [r["messages"], r["rejects"]] for r in jobs.rejects_by_topic(spark, odd).collect()}
    assert got == dict(by_topic)


def test_event_type_audit_and_missing_keys(spark, odd, rows):
    valid = [r for r in rows if r["valid"]]
    audit = {r["event_type"]: (r["event"], r["messages"])
             for r in jobs.event_type_audit(spark, odd).collect()}
    assert audit == {t: (C.INTEGRATED if t is not None and t.upper() == C.MUTATION else C.DELETED, n)
                     for t, n in Counter((r["attributes"] or {}).get(C.ATTR_EVENT_TYPE)
                                         for r in valid).items()}
    missing = {r["destination"]: (r["messages"], r["without_key"])
               for r in jobs.missing_key_messages(spark, odd).collect()}
    want = defaultdict(lambda: [0, 0])
    for r in valid:
        want[r["destination"]][0] += 1
        want[r["destination"]][1] += "key" not in (r["attributes"] or {})
    assert missing == {d: tuple(v) for d, v in want.items()}


def test_hot_keys_match_a_full_sort(spark, odd, rows):
    counts = defaultdict(Counter)
    for r in rows:
        if r["valid"] and _key(r) is not None:
            counts[r["destination"]][_key(r)] += 1
    want = set()
    for d, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        want |= {(d, i + 1, k, n) for i, (k, n) in enumerate(ranked)}
    got = {(r["destination"], r["rank"], r["key"], r["messages"])
           for r in jobs.hot_keys_by_destination(spark, odd).collect()}
    assert got == want


def test_approximate_keys_within_five_percent(spark, odd, rows):
    exact = defaultdict(set)
    for r in rows:
        if r["valid"] and _key(r) is not None:
            exact[r["destination"]].add(_key(r))
    got = {r["destination"]: r["approx_keys"]
           for r in jobs.approx_distinct_keys_by_destination(spark, odd).collect()}
    assert set(got) == set(exact)
    for d, keys in exact.items():
        assert abs(got[d] - len(keys)) <= 0.05 * len(keys) + 1e-9, d


def test_unknown_destinations(spark, odd, rows):
    names = {r["destination"] for r in jobs.registry_table(spark, odd).collect()}
    want = defaultdict(lambda: [0, set()])
    for r in rows:
        if r["valid"] and r["destination"] not in names:
            want[r["destination"]][0] += 1
            if _key(r) is not None:
                want[r["destination"]][1].add(_key(r))
    got = {r["destination"]: (r["messages"], r["keys"])
           for r in jobs.unknown_destination_counts(spark, odd).collect()}
    assert got == {d: (n, len(k)) for d, (n, k) in want.items()}


def test_reject_windows_are_epoch_aligned(spark):
    rows = [(1, "x", {}, utc(2025, 3, 3, 11, 13, 57)), (2, "{}", {}, utc(2025, 3, 3, 11, 14)),
            (3, "y", {}, utc(2025, 3, 3, 11, 20, 59, 999999))]
    from changeflow.operators.reports import reject_counts_by_window, windowed
    p = process_messages(messages(spark, rows))
    got = {(r["window_start"].minute, r["window_end"].minute): (r["messages"], r["rejects"])
           for r in reject_counts_by_window(p, 7).collect()}
    assert got == {(13, 20): (2, 1), (20, 27): (1, 1)}
    w = windowed(p.where("not valid"), 1).collect()
    assert sorted((r["window_start"].minute, r["window_end"].minute) for r in w) == [(13, 14), (20, 21)]
