"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

MESSAGE_DDL = ("message_id bigint, payload binary, attributes map<string,string>, "
               "publish_time timestamp, received_at timestamp")


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def messages(spark, rows):
    """A messages DataFrame from (id, body, attributes, publish_time[, received_at]) tuples.

    A body given as str is encoded as UTF-8; bytes are used as they are.
    """
    out = []
    for r in rows:
        mid, body, attrs, pub = r[:4]
        rec = r[4] if len(r) > 4 else pub
        payload = body.encode("utf-8") if isinstance(body, str) else body
        out.append((mid, bytearray(payload) if payload is not None else None, attrs, pub, rec))
    return spark.createDataFrame(out, MESSAGE_DDL)


def norm(value):
    """A hashable, order-free form of a value, for comparing result rows."""
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=True))
    return value


def rows_of(df):
    """A sorted list of normalized result rows."""
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def json_equal(a: str, b: str) -> bool:
    return json.loads(a) == json.loads(b)
