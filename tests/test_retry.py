"""Dead letters are retried once each, whatever happens between retries."""

from __future__ import annotations

import json

import pytest

from changeflow.plans import retry
from changeflow.sinks import tables as TB
from changeflow.sources import registry as G

from helpers import utc
from test_checks import DEST, registry_df

ERRORS = "error_table string, timestamp timestamp, payloadString string, errorMessage string, stacktrace string"


def letter(event_id, at=0):
    payload = {"key": "k", "event": "INTEGRATED", "content": {"data": {"event_id": event_id}}}
    return f"{DEST}_error_records", utc(2025, 3, 3, at), json.dumps(payload), "e", None


def test_later_retries_take_up_only_new_rows(spark, scratch, monkeypatch):
    known, none = G.load_registry(registry_df(spark)), G.load_registry(registry_df(spark).limit(0))
    rows = [letter(1), letter(1), letter(2), letter("x"), (f"{DEST}_error_records", utc(2025, 3, 3), None, None, None)]

    def marks(registry, stored=rows):
        found = retry.retry_dead_letters(spark, spark.createDataFrame(stored, ERRORS), registry, scratch).collect()
        assert len(found) == len(stored)
        return sum(r["retried"] for r in found)

    def held():
        table = TB.read_table(spark, known, f"{scratch}/warehouse", DEST)
        return sorted(r[0] for r in table.select("content.data.event_id").collect())

    assert marks(none) == 0
    # Stopped after the rows were appended and before that was recorded.
    write = retry.write_batch
    with monkeypatch.context() as stopped:
        stopped.setattr(retry, "write_batch", lambda df, path, *more: 1 / 0 if "ledger" in path else write(df, path, *more))
        with pytest.raises(ZeroDivisionError):
            marks(known)
    assert marks(known) == 3 and held() == [1, 1, 2]
    assert marks(known) == 3 and held() == [1, 1, 2]
    # A registry without the table takes nothing back; new rows and new copies follow.
    assert marks(none) == 3 and held() == [1, 1, 2]
    assert marks(known, [*rows, letter(2), letter(3, at=5)]) == 5 and held() == [1, 1, 2, 2, 3]
