"""The audit counts what the sinks hold, not what the job meant to write."""

from __future__ import annotations

import json

from changeflow.plans.audit import audit_published
from changeflow.plans import ingest as IG
from changeflow.sinks import dead_letters as DL
from changeflow.sinks import publish as PB
from changeflow.sinks import tables as TB
from changeflow.sinks.files import latest_versions, write_batch
from changeflow.sources import registry as G

from helpers import messages, utc
from test_checks import DEST, ROUTE, registry_df

OTHER = "demo:cdc.unknown"


def batch(spark, data):
    """Rows for the registered table, and one for another; two of the rows are deletes with equal envelopes."""
    body = lambda d: json.dumps({"data": d})
    rows = [(i, body(d), ROUTE, utc(2025, 3, 3)) for i, d in enumerate(data)]
    delete = {**ROUTE, "eventType": "DELETE"}
    rows += [(50, "{}", delete, utc(2025, 3, 3)), (51, "{}", delete, utc(2025, 3, 3)),
             (52, "{}", {**delete, "bigQueryTableName": "unknown"}, utc(2025, 3, 3)), (53, "{", ROUTE, utc(2025, 3, 3))]
    return messages(spark, rows)


def test_rows_that_a_sink_lost_are_missing(spark, scratch):
    reg, targets = G.load_registry(registry_df(spark)), IG.IngestTargets.under(scratch)
    # The second and third row fit, the last two are refused; one of them differs by an unknown field only.
    data = [{"event_id": 1}, {"event_id": 1}, {"event_id": "2", "ratio": 1.50, "lines": [{"sku": "a"}]},
            {"event_id": 1, "more": 1}, {"event_id": "x"}]
    for name in ("one", "two"):
        IG.run_ingest_batch(spark, batch(spark, data), reg, targets, name)

    def found():
        return {(r["batch"], r["destination"]): tuple(r)[2:] for r in audit_published(spark, reg, targets).collect()}

    whole = {(b, d): n for b in ("one", "two") for d, n in ((DEST, (7, 5, 2, 0)), (OTHER, (1, 0, 1, 0)))}
    assert found() == whole

    # A later version of each sink's batch lacks a row, as after a damaged or interrupted write.
    table = TB.read_table(spark, reg, targets.warehouse, DEST).where("batch = 'one'").drop("batch")
    write_batch(table.where("content.data.event_id is null or content.data.event_id != 2"),
                TB.table_folder(targets.warehouse, reg.locations[DEST]), "parquet", "one",
                tag=TB.schema_tag(table.schema))
    assert found() == {**whole, ("one", DEST): (7, 4, 2, 1)}
    letters = DL.read_dead_letters(spark, targets.dead_letters).where("batch = 'two'")
    DL.write_dead_letters(letters.where(f"error_table != '{OTHER}_error_records'"), targets.dead_letters, "two")
    assert found() == {**whole, ("one", DEST): (7, 4, 2, 1), ("two", OTHER): (1, 0, 0, 1)}
    folder = latest_versions(spark, targets.output)["two"]
    PB.publish_envelopes(spark.read.text(folder).where("value not like '%more%'"), targets.output, "two")
    assert found()["two", DEST] == (6, 5, 1, 0)
