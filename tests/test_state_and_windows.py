"""Current-state merge and arrival-order horizons against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from changeflow import config as C
from changeflow.operators import state as ST
from changeflow.operators import windows as W

from helpers import utc


def changes(spark, rows):
    return spark.createDataFrame(rows, "destination string, key string, message_id bigint, "
                                       "publish_time timestamp, event string, data string") \
        .withColumn("received_at", F.col("publish_time"))


def brute_state(rows):
    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or (r[3], r[2]) > (best[k][3], best[k][2]):
            best[k] = r
    return {k: (r[2], r[5]) for k, r in best.items() if r[4] == C.INTEGRATED}


def test_merge_matches_brute_force_and_is_order_free(spark):
    rng = random.Random(7)
    base = utc(2025, 3, 3)
    rows = []
    for i in range(400):
        key = "hot" if rng.random() < 0.3 else f"k{rng.randint(0, 30)}"
        t = base + dt.timedelta(seconds=rng.randint(0, 50))
        ev = C.INTEGRATED if rng.random() < 0.7 else C.DELETED
        rows.append((rng.choice(["a:b.c", "a:b.d"]), key, i, t, ev, f'{{"v":{i}}}'))
    rows += rows[:20]  # repeated deliveries are one change
    want = brute_state(rows)
    once = ST.current(ST.merge_changes(None, changes(spark, rows)))
    got = {(r["destination"], r["key"]): (r["message_id"], r["data"]) for r in once.collect()}
    assert got == want
    first = ST.merge_changes(None, changes(spark, rows[200:]))
    twice = ST.current(ST.merge_changes(first, changes(spark, rows[:200])))
    assert {(r["destination"], r["key"]): (r["message_id"], r["data"])
            for r in twice.collect()} == want


def test_horizon_is_max_of_strictly_earlier_arrivals(spark):
    rng = random.Random(3)
    base = utc(2025, 3, 3)
    rows = []
    for i in range(600):
        rec = base + dt.timedelta(seconds=rng.randint(0, 300))  # many equal arrival times
        pub = rec - dt.timedelta(seconds=rng.randint(0, 600))
        rows.append((rec, pub))
    df = spark.createDataFrame(rows, "received_at timestamp, publish_time timestamp")
    got = {r["received_at"].replace(tzinfo=dt.timezone.utc): r["horizon"]
           for r in W.max_received_before(df).collect()}
    for rec in {r[0] for r in rows}:
        earlier = [p for (q, p) in rows if q < rec]
        want = max(earlier) if earlier else None
        h = got[rec]
        assert (h.replace(tzinfo=dt.timezone.utc) if h else None) == want


def test_stored_state_takes_batches_in_any_order(spark, scratch):
    t = lambda s: utc(2025, 3, 3, 0, 0, s)
    rows = [("a:b.c", "x", 1, t(1), C.INTEGRATED, "1"), ("a:b.c", "x", 2, t(5), C.DELETED, None),
            ("a:b.c", "y", 3, t(2), C.INTEGRATED, "2"), ("a:b.d", "x", 4, t(3), C.INTEGRATED, "3")]
    for order in ([0, 1, 2, 3], [3, 1, 2, 0], [1, 0, 0, 2, 3]):
        store = f"{scratch}/{''.join(map(str, order))}"
        for i in order:
            state = ST.merge_into_store(spark, store, changes(spark, [rows[i]]))
        assert sorted((r["destination"], r["key"], r["message_id"], r["event"]) for r in state.collect()) == [
            ("a:b.c", "x", 2, C.DELETED), ("a:b.c", "y", 3, C.INTEGRATED), ("a:b.d", "x", 4, C.INTEGRATED)]
