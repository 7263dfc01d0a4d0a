"""Changed fields and waits of dead letters against plain Python."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from statistics import median

import pytest

from changeflow import config as C
from changeflow.functions.json_fields import fields_of
from changeflow.operators import history as H
from changeflow.operators import state as ST
from changeflow.plans import jobs

from helpers import utc

CHANGES = ("destination string, key string, message_id bigint, publish_time timestamp, received_at timestamp, "
           "event string, data string")


def test_fields_of_a_text():
    text = '{"a/b":{"~":1.0,"e":{}},"n":null,"l":[1e2,{"z":1,"a":"\\ud800"}],"i":100000000000000000000000000000000000000001}'
    assert fields_of(text) == {"/a~1b/~0": "1", "/a~1b/e": "{}", "/n": "null", "/l": '[100,{"a":"\\ud800","z":1}]',
                               "/i": "100000000000000000000000000000000000000001"}
    assert fields_of(None) == fields_of("null") == fields_of("{}") == {}


def test_changed_fields_equal_a_walk_over_all_versions(spark):
    draw, rows = random.Random(5), []
    for i in range(400):
        # Made-up data of entities; copies, ties in time and spellings of one number are on purpose.
        data = draw.choice([None, "null", '{"a":1}', '{"a":1.0}', '{"a":{"b":2},"c":[1,2]}', '{"a":{"b":3},"c":[2,1]}'])
        at = utc(2025, 3, 3, draw.randrange(6), draw.randrange(3))
        row = ("p:d.t", draw.choice("xyz"), i, at, at, draw.choice([C.INTEGRATED] * 4 + [C.DELETED]), data)
        rows += [row] * draw.choice([1, 1, 2])
    rows.append(("p:d.t", None, 1, utc(2025, 3, 3), utc(2025, 3, 3), C.INTEGRATED, '{"a":1}'))
    versions, expected = defaultdict(list), set()
    for _, key, i, at, _, event, data in sorted(set(rows[:-1]), key=lambda r: (r[3], r[2])):
        versions[key].append((i, event, fields_of(data)))
    for key, found in versions.items():
        for (_, event, old), (i, then, new) in zip(found, found[1:]):
            if event == then == C.INTEGRATED:
                expected |= {(key, i, p, old.get(p), new.get(p)) for p in {*old, *new} if old.get(p) != new.get(p)}
    df = spark.createDataFrame(rows, CHANGES)
    got = [(r["key"], r["message_id"], r["path"], r["old_value"], r["new_value"]) for r in ST.changed_fields(df).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100
    assert ST.changed_fields(df.limit(0)).count() == 0


def test_waits_have_exact_medians(spark):
    draw, rows, waits = random.Random(9), [], defaultdict(list)
    texts = {None: [None], "": [None], '{"errors":[]}': [None], '{"errors":[{"reason":"a"},{"reason":"a"},{}]}': ["a"],
             '{"errors":[{"reason":"a"},{"reason":""}]}': ["a", ""]}
    for i in range(500):
        at, text = utc(2025, 3, 3 + draw.randrange(3), draw.randrange(4), draw.randrange(60)), draw.choice(list(texts))
        table = draw.choice(["t", "t", "u", None])
        rows.append((table, at, text))
        for reason in texts[text]:
            waits[table, reason].append((utc(2025, 3, 4) - at).total_seconds())
    rows.append(("one", utc(2025, 3, 3), None))
    waits["one", None] = [86400.0]
    df = spark.createDataFrame(rows, "error_table string, timestamp timestamp, errorMessage string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in H.waits_by_reason(df, "2025-03-04T00:00:00Z").collect()}
    assert got == {k: (len(v), min(v), median(v), max(v)) for k, v in waits.items()}


@pytest.mark.parametrize("history", [jobs.field_changes, jobs.change_history_per_key])
def test_histories_check_messages_once(spark, small, history):
    # Their plans start at the kept changes, not at the messages.
    assert not [f for f in history(spark, small).inputFiles() if "messages.parquet" in f]
