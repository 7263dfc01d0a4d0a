"""Dead-letter history analyses and late rejects against brute force."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from changeflow.plans import jobs
from changeflow.plans.process import process_messages

from test_validation import classify


def strict_object(text):
    if text is None:
        return None
    valid, _ = classify(text.encode("utf-8"))
    if not valid or not text.strip(" \t\r\n"):
        return None
    value = json.loads(text)
    return value if isinstance(value, dict) else None


def test_history_reasons(spark, odd):
    rows = jobs._error_records(spark, odd).collect()
    want = Counter()
    for r in rows:
        obj = strict_object(r["errorMessage"])
        errors = obj.get("errors") if obj is not None else None
        if isinstance(errors, list):
            for e in errors:
                if isinstance(e, dict):
                    reason = e.get("reason") if isinstance(e.get("reason"), str) else None
                    loc = e.get("location") if isinstance(e.get("location"), str) else None
                    want[(r["error_table"], reason, loc)] += 1
        else:
            want[(r["error_table"], None, None)] += 1
    got = {(r["error_table"], r["reason"], r["location"]): r["rows"]
           for r in jobs.dead_letter_history_reasons(spark, odd).collect()}
    assert got == dict(want)


def test_history_failures_by_topic(spark, odd):
    want = Counter()
    for r in jobs._error_records(spark, odd).collect():
        if r["stacktrace"] is None:
            obj = strict_object(r["payloadString"])
            topic = obj.get("topic") if obj is not None else None
            want["failsRecord_" + (topic if isinstance(topic, str) else "null")] += 1
    got = {r["counter"]: r["failures"]
           for r in jobs.dead_letter_history_failures_by_topic(spark, odd).collect()}
    assert got == dict(want)


def test_late_rejects_end_to_end(spark, small):
    p = process_messages(jobs.messages_table(spark, small)).select(
        "valid", "publish_time", "received_at").collect()
    want = Counter()
    late = Counter()
    for r in p:
        if r["valid"]:
            continue
        start = r["publish_time"].replace(second=0, microsecond=0)
        end = start + dt.timedelta(minutes=1)
        earlier = [q["publish_time"] for q in p if q["received_at"] < r["received_at"]]
        want[start] += 1
        late[start] += bool(earlier) and end <= max(earlier)
    got = {r["window_start"]: (r["rejects"], r["late"])
           for r in jobs.late_rejects_by_window(spark, small).collect()}
    assert got == {w: (n, late[w]) for w, n in want.items()}


def test_append_to_history_keeps_earlier_rows(spark, odd):
    got = jobs.append_dead_letters_to_history(spark, odd).collect()
    before = Counter(r["error_table"] for r in jobs._error_records(spark, odd).collect())
    added = Counter(r["error_table"] for r in jobs.build_dead_letters(spark, odd).collect())
    assert {r["error_table"]: (r["rows_before"], r["rows_added"], r["rows_after"]) for r in got} == {
        t: (before[t], added[t], before[t] + added[t]) for t in set(before) | set(added)}
