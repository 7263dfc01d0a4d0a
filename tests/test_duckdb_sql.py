"""The jobs stated in SQL for DuckDB agree with it on the given tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from changeflow.operators import history, reports
from changeflow.plans import jobs
from changeflow.sources import messages, registry

from helpers import norm

TABLES = ["messages", "broker_records", "destinations", "error_records"]

PAIRS = {
    "attribute_profile": (jobs.attribute_profile, reports.ATTRIBUTE_PROFILE_SQL),
    "redelivery_report": (jobs.redelivery_report, reports.REDELIVERY_REPORT_SQL),
    "dead_letter_history_by_day": (jobs.dead_letter_history_by_day, history.HISTORY_BY_DAY_SQL),
    "read_subscription": (jobs.read_subscription, messages.READ_SUBSCRIPTION_SQL),
    "read_topic": (jobs.read_topic, messages.READ_TOPIC_SQL),
    "broker_header_audit": (jobs.broker_header_audit, messages.BROKER_HEADER_AUDIT_SQL),
    "flatten_destination_schemas": (jobs.flatten_destination_schemas, registry.FLATTEN_SCHEMAS_SQL),
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb_sql(spark, data_root, folder, name):
    job, sql = PAIRS[name]
    tables = os.path.join(data_root, folder)
    got = sorted((tuple(norm(v) for v in r) for r in job(spark, tables).collect()), key=repr)
    assert got == duck(tables, sql)
