"""Proposed schemas and version histories against plain Python."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from changeflow import config as C
from changeflow.operators import state as ST

from helpers import utc

# Made-up data of a sensor and the kinds of its values.
DATA = [
    {"id": 1, "at": "2025-03-03T10:00:00Z", "size": 1.5, "tags": ["a", ["b", 2]], "place": {"lat": 1, "on": True}},
    {"id": "7", "at": "2025-02-30T10:00:00Z", "size": 2, "tags": [], "place": {"lat": 1.5, "on": None}},
    {"id": 2**63, "at": "2025-03-03T10:00:00.123456789+01:00", "size": None, "tags": "a", "place": None},
    {"id": 12345678901234567, "at": "2025-03-03", "odd.name": [{"x": 1}, {"x": "y"}]},
]
EXPECTED = {
    "id": ("INTEGER", "NULLABLE", 4, 2), "at": ("STRING", "NULLABLE", 4, 2), "size": ("FLOAT", "NULLABLE", 2, 1),
    "tags": ("STRING", "REPEATED", 4, 1), "place": ("RECORD", "NULLABLE", 2, 0),
    "place.lat": ("FLOAT", "NULLABLE", 2, 1), "place.on": ("BOOLEAN", "NULLABLE", 1, 0),
    "odd.name": ("RECORD", "REPEATED", 2, 0), "odd.name.x": ("STRING", "NULLABLE", 2, 1),
}


def test_versions_last_until_the_next_change(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        at = utc(2025, 3, 3, rng.randrange(5), rng.randrange(3))
        rows.append(("a:b.c", rng.choice(["hot", "hot", "x", "y"]), i, at, at,
                     rng.choice([C.INTEGRATED, C.INTEGRATED, C.DELETED]), str(i)))
    df = spark.createDataFrame(rows + rows[:30], "destination string, key string, message_id bigint, "
                               "publish_time timestamp, received_at timestamp, event string, data string")
    by_key, expected = defaultdict(list), Counter()
    for r in rows:
        by_key[r[1]].append((r[3], r[2], r[5]))
    for key, changes in by_key.items():
        changes.sort()
        for change, after in zip(changes, [*changes[1:], (None,)]):
            if change[2] == C.INTEGRATED:
                expected[key, change[1], after[0] and after[0].replace(tzinfo=None)] += 1
    assert Counter((r["key"], r["message_id"], r["valid_to"]) for r in ST.change_history(df).collect()) == expected
