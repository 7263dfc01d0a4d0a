"""Row checks by declared fields held as a table, against the checks generated per schema."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changeflow.functions import declared_fields as D
from changeflow.operators import rows as R
from changeflow.plans import jobs
from changeflow.plans.process import process_messages
from changeflow.sources import registry as G

from helpers import messages, utc
from test_checks import CASES, DEST, LEAF, ROUTE, nested, registry_df


def both(spark, msgs, known, depth):
    """Reason and location of every row by both checks."""
    valid = process_messages(msgs, registry=G.load_registry(known)).where("valid")
    kept = valid.select("message_id", "destination", F.struct("check_reason", "location").alias("generated"),
                        R.envelope_root().alias("row"))
    return D.check_by_declared_fields(kept, D.declared_by_destination(known), depth, F.col("row")).collect()


def test_every_case_is_judged_alike(spark):
    extra = [("p:d.none", "p", "d", "none", "[]", "none"), ("p:d.bad", "p", "d", "bad", "no json", "bad"),
             ("p:d.dots", "p", "d", "dots", json.dumps([
                 *(LEAF(n, "STRING") for n in ("topic", "key", "event", "publishTime")), LEAF("timestamp", "INTEGER"),
                 {"name": "content", "type": "RECORD", "fields": [
                     {"name": "metadata", "type": "RECORD", "fields": [LEAF("key", "STRING")]},
                     {"name": "data", "type": "RECORD", "fields": [LEAF("a", "STRING")]}]}]), "dots")]
    rows = [(i, json.dumps({"data": data}), attrs, utc(2025, 3, 3)) for i, (data, attrs, _, _) in CASES.items()]
    for i, name in enumerate(["none", "bad", "dots", "other"], 100):
        to = dict(ROUTE, bigQueryProjectId="p", bigQueryDatasetId="d", bigQueryTableName=name)
        rows += [(i, '{"data":{"a":"x"}}', to, utc(2025, 3, 3)),
                 (i, '{}', {k: v for k, v in to.items() if k != "eventType"}, utc(2025, 3, 3))]
    # A name with a dot is not the member of a record.
    rows.append((200, '{"data":{"event_id":1,"lines.sku":"a"}}', ROUTE, utc(2025, 3, 3)))
    got = both(spark, messages(spark, rows), registry_df(spark, extra), 4)
    assert len(got) == len(rows)
    for r in got:
        assert (r["reason"], r["accepted"]) == (r["generated"][0], r["generated"][0] is None), r
        if r["message_id"] in CASES:
            assert r["location"] == CASES[r["message_id"]][3], r


def test_tables_are_judged_alike(spark, odd):
    known = jobs.registry_table(spark, odd)
    got = both(spark, jobs.messages_table(spark, odd), known, 5)
    assert {r["reason"] for r in got} > {None} and all(r["reason"] == r["generated"][0] for r in got)


def test_the_plan_does_not_grow_with_the_registry(spark):
    def plan(tables):
        extra = [(f"p:d.t{i}", "p", "d", f"t{i}", json.dumps([LEAF(f"f{i}", "STRING"), *nested(3)]), f"t{i}")
                 for i in range(tables)]
        known = registry_df(spark).unionByName(spark.createDataFrame(extra, registry_df(spark).schema))
        rows = spark.createDataFrame([(DEST, "{}")], "destination string, text string")
        checked = D.check_by_declared_fields(rows, D.declared_by_destination(known), 4, F.parse_json("text"))
        return len(checked._jdf.queryExecution().analyzed().toString())

    assert plan(500) < plan(1) * 1.01
