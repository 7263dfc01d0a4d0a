"""A batch that runs again with other input leaves every sink as one clean run would."""

from __future__ import annotations

import json

from changeflow.plans import ingest as IG
from changeflow.sinks import dead_letters as DL
from changeflow.sinks import publish as PB
from changeflow.sinks import rejects as RJ
from changeflow.sinks import tables as TB
from changeflow.sources import registry as G

from helpers import messages, rows_of, utc
from test_checks import DEST, ROUTE, registry_df

GOOD, REFUSED, INVALID = '{"data":{"event_id":1}}', '{"data":{"event_id":"x"}}', '{"data"'


def run(spark, root, reg, bodies, minute=0):
    rows = [(i, b, ROUTE, utc(2025, 3, 3, 0, minute)) for i, b in enumerate(bodies)]
    IG.run_ingest_batch(spark, messages(spark, rows), reg, IG.IngestTargets.under(root), "b")


def sinks(spark, root, reg):
    t = IG.IngestTargets.under(root)
    frames = [PB.read_published(spark, t.output), RJ.read_reject_files(spark, t.rejects),
              DL.read_dead_letters(spark, t.dead_letters), IG.read_outcomes(spark, t),
              IG.metric_totals(spark, t, "stage_counts"), IG.metric_totals(spark, t, "failures_by_topic")]
    if DEST in reg.locations:
        frames.append(TB.read_table(spark, reg, t.warehouse, DEST))
    return [rows_of(f) for f in frames]


def test_corrected_input_replaces_the_batch(spark, scratch):
    reg = G.load_registry(registry_df(spark))
    first, second = [GOOD, REFUSED, INVALID, GOOD], [GOOD, GOOD, GOOD]
    run(spark, f"{scratch}/again", reg, first)
    run(spark, f"{scratch}/again", reg, second, minute=5)
    run(spark, f"{scratch}/clean", reg, second, minute=5)
    assert sinks(spark, f"{scratch}/again", reg) == sinks(spark, f"{scratch}/clean", reg)
    run(spark, f"{scratch}/again", reg, [INVALID], minute=7)
    run(spark, f"{scratch}/other", reg, [INVALID], minute=7)
    assert sinks(spark, f"{scratch}/again", reg) == sinks(spark, f"{scratch}/other", reg)


def test_a_corrected_registry_replaces_the_batch(spark, scratch):
    reg = G.load_registry(registry_df(spark))
    none = G.load_registry(registry_df(spark).limit(0))
    run(spark, f"{scratch}/again", none, [GOOD])
    run(spark, f"{scratch}/again", reg, [GOOD])
    run(spark, f"{scratch}/clean", reg, [GOOD])
    assert sinks(spark, f"{scratch}/again", reg) == sinks(spark, f"{scratch}/clean", reg)


def test_table_names_of_any_length_are_stored(spark, scratch):
    reg = G.load_registry(registry_df(spark))
    name = "x/" * 2500
    rows = [(1, GOOD, dict(ROUTE, bigQueryTableName=name), utc(2025, 3, 3))]
    targets = IG.IngestTargets.under(scratch)
    IG.run_ingest_batch(spark, messages(spark, rows), reg, targets, "b")
    table = f"demo:cdc.{name}_error_records"
    [row] = DL.read_dead_letters(spark, targets.dead_letters, table).collect()
    assert row["error_table"] == table and json.loads(row["payloadString"])["content"]["data"] == {"event_id": 1}


def test_staged_batches_are_read_by_destination(spark, scratch):
    reg = G.load_registry(registry_df(spark))
    run(spark, scratch, reg, [GOOD, REFUSED])
    [folder] = IG.latest_versions(spark, f"{scratch}/staging").values()
    plan = spark.read.parquet(folder).where(f"route = '{DEST}'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(route" in plan
