"""The fields of a JSON object, and how two objects differ in them."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, InvalidOperation

import pyarrow as pa
from pyspark.sql import DataFrame

_EXACT = Context(prec=MAX_PREC, Emax=MAX_EMAX, Emin=MIN_EMIN)


class Number(str):
    """A JSON number as text, spelt the same for equal values."""


def number(text: str) -> Number:
    """The number with zeros left out that don't change its value; of any length."""
    try:
        value = _EXACT.create_decimal(text).normalize(_EXACT)
    except InvalidOperation:
        return Number(text)
    if not value:
        return Number("0")
    return Number(format(value, "f") if 0 < value.as_tuple().exponent < 20 else str(value))


def json_text(value: object) -> str:
    """JSON text that is the same for equal values: members in order of their names, no spaces."""
    if isinstance(value, Number):
        return value
    if isinstance(value, list):
        return "[" + ",".join([json_text(v) for v in value]) + "]"
    if isinstance(value, dict):
        return "{" + ",".join([f"{json_text(name)}:{json_text(value[name])}" for name in sorted(value)]) + "}"
    text = json.dumps(value, ensure_ascii=False)
    # Half of a surrogate pair can only be stored as an escape.
    return text if text.isascii() or text.encode(errors="ignore").decode() == text else json.dumps(value)


def fields_of(text: str | None) -> dict[str, str]:
    """JSON Pointer and text of every value below an object that is no object with members itself."""
    root = json.loads(text, parse_int=number, parse_float=number) if text else None
    found: dict[str, str] = {}
    waiting = [("", root)] if isinstance(root, dict) else []
    while waiting:
        above, record = waiting.pop()
        for name, value in record.items():
            path = f"{above}/{name.replace('~', '~0').replace('/', '~1')}"
            if isinstance(value, dict) and value:
                waiting.append((path, value))
            else:
                found[path] = json_text(value)
    return found


def with_differences(pairs: DataFrame) -> DataFrame:
    """One row per field that differs between the JSON texts ``old`` and ``new``, the last two columns.

    The other columns are kept; ``path``, ``old_value`` and ``new_value`` follow them.
    """
    kept = pairs.schema[:-2]
    texts = ["path", "old_value", "new_value"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, texts_of in enumerate(zip(*map(pa.Array.to_pylist, batch.columns[-2:]))):
                old, new = map(fields_of, texts_of)
                for path in sorted({*old, *new}):
                    if old.get(path) != new.get(path):
                        rows.append(row)
                        found.append((path.encode(errors="replace").decode(), old.get(path), new.get(path)))
            columns = [c.take(pa.array(rows, pa.int64())) for c in batch.columns[:-2]]
            columns += [pa.array([f[i] for f in found], pa.string()) for i in range(3)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-2], *texts])

    kinds = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{t} string" for t in texts])
    return pairs.mapInArrow(compare, kinds)
