"""The destination registry: which tables exist and what rows they accept.

Each registry row names a destination ``project:dataset.table``, the folder
of its table and its schema as a JSON array of fields ``{name, type, mode,
fields}``.  The schemas are flattened with Spark, and the fields are read to the
driver to build the column expressions that check and type rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import strict_json as J

FIELD_TYPES = ("STRING", "INTEGER", "FLOAT", "BOOLEAN", "TIMESTAMP", "RECORD")
REGISTRATION = "registration"
_SINCE = re.compile("@[0-9]{20}$")
FIELD_MODES = ("NULLABLE", "REQUIRED", "REPEATED")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry table from parquet."""
    return spark.read.parquet(path)


FIELD_ROW = ("destination string, path string, name string, type string, mode string, depth int, pos int, "
             "problem string")


def field_rows(registry: DataFrame) -> DataFrame:
    """Every declared field with its path, plus a ``problem`` column.

    Rows with a problem mark their destination's schema as unreadable; a
    destination whose schema text is not a field array gets one row with a
    null path and its problem.  Each schema is walked once, however deep its
    fields nest.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([(c.split()[0], pa.int32() if c.endswith("int") else pa.string())
                          for c in FIELD_ROW.split(", ")])
        for batch in batches:
            rows = [(destination, *row) for destination, text in zip(*map(pa.Array.to_pylist, batch.columns))
                    for row in declared_fields(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, f.type) for column, f in zip(zip(*rows) if rows else [[]] * len(kind), kind)],
                schema=kind)

    text = J.described(F.col("schema_json").cast("binary"))["payload_text"]
    return registry.select("destination", text.alias("text")).mapInArrow(walk, FIELD_ROW)


def declared_fields(text: str | None) -> Iterator[tuple]:
    """Path, name, type, mode, depth, position and problem of every field that a valid JSON text declares."""
    top = json.loads(text, parse_int=float) if text and text.strip(" \t\r\n") else None
    if not isinstance(top, list):
        yield None, None, None, None, None, None, "schema_json is not a JSON array of fields"
        return
    waiting = [("", 1, top)]
    while waiting:
        above, depth, fields = waiting.pop()
        for pos, field_ in enumerate(fields):
            declared = field_ if isinstance(field_, dict) else {}
            name, kind, mode = (v if isinstance(v := declared.get(k), str) else None for k in ("name", "type", "mode"))
            kind, mode = kind and kind.upper(), (mode or "NULLABLE").upper()
            below = declared.get("fields")
            problem = ("field is not an object" if declared is not field_ else
                       "field without a name" if not name else
                       "field without a type" if kind is None else
                       "unknown field type" if kind not in FIELD_TYPES else
                       "unknown field mode" if mode not in FIELD_MODES else
                       "record without fields" if kind == "RECORD" and not (isinstance(below, list) and below) else
                       None)
            path = above + (name or "")
            yield path, name, kind, mode, depth, pos, problem
            if kind == "RECORD" and isinstance(below, list):
                waiting.append((path + ".", depth + 1, below))


def flatten_destination_schemas(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every declared field, at any depth, and the registry rows that are unreadable.

    Returns ``(fields, invalid)``: ``fields`` has destination, path (names
    joined by '.'), name, type, mode (NULLABLE when missing), depth (1 at the
    top) and pos (order among siblings), only for readable schemas;
    ``invalid`` has destination and problem.
    """
    rows = field_rows(registry)
    dup = rows.where(F.col("path").isNotNull()).groupBy("destination", "path").count() \
        .where("count > 1").select("destination", F.lit("repeated field name").alias("problem"))
    invalid = rows.where(F.col("problem").isNotNull()).select("destination", "problem") \
        .unionByName(dup).groupBy("destination").agg(F.min("problem").alias("problem"))
    fields = rows.where(F.col("path").isNotNull()).join(
        invalid.select("destination"), "destination", "left_anti")
    return fields.select("destination", "path", "name", "type", "mode", "depth", "pos"), invalid


@dataclass
class Field:
    """One declared field of a destination schema."""

    name: str
    type: str
    mode: str
    path: str
    pos: int = 0
    children: list["Field"] = field(default_factory=list)

    def key(self) -> tuple:
        return (self.name, self.type, self.mode, tuple(c.key() for c in self.children))


@dataclass
class Registry:
    """Destinations grouped by schema, with their table folders."""

    schemas: dict[tuple, list[Field]]          # schema key -> top-level fields
    destinations: dict[tuple, list[str]]       # schema key -> destinations using it
    locations: dict[str, str]                  # destination -> relative folder
    invalid: dict[str, str]                    # destination -> problem
    timeline: DataFrame | None = None          # destination -> its registrations, where rows go by their time

    def registered(self) -> list[str]:
        """Destinations whose schema can be read, and so have a table to write to."""
        return sorted(self.locations)

    def names(self) -> list[str]:
        """Every registered destination, also those whose schema cannot be read."""
        return sorted({*self.locations, *self.invalid})

    def since(self, name: str) -> str:
        """The part of a registration's name that tells its time, empty without times."""
        found = _SINCE.search(name) if self.timeline is not None else None
        return found.group() if found else ""

    def latest(self) -> dict[str, str]:
        """Every destination with a readable registration, and the latest of them."""
        return {n.removesuffix(self.since(n)): n for n in self.registered()}

    def schema_of(self, destination: str) -> list[Field]:
        for key, dests in self.destinations.items():
            if destination in dests:
                return self.schemas[key]
        raise KeyError(destination)


def load_registry(registry: DataFrame) -> Registry:
    """Flatten the registry and read the bounded field list to the driver.

    Destinations whose schema cannot be read are reported in ``invalid``; rows
    sent to them are refused.
    """
    rows = field_rows(registry).collect()
    bad: dict[str, str] = {}
    seen: set[tuple[str, str]] = set()
    for r in rows:
        d = r["destination"]
        if r["problem"] is not None:
            bad[d] = min(bad.get(d, r["problem"]), r["problem"])
        elif (d, r["path"]) in seen:
            bad[d] = "repeated field name"
        seen.add((d, r["path"]))
    loc_rows = registry.select("destination", "location").collect()
    locations = {r["destination"]: r["location"] for r in loc_rows
                 if r["destination"] is not None and r["destination"] not in bad}

    trees: dict[str, list[Field]] = {}
    by_path: dict[tuple[str, str], Field] = {}
    good = [r for r in rows if r["destination"] in locations and r["path"] is not None]
    # Parents come before children because depth increases downwards.
    for r in sorted(good, key=lambda r: (r["destination"], r["depth"])):
        d, path, name = r["destination"], r["path"], r["name"]
        node = Field(name=name, type=r["type"], mode=r["mode"], path=path, pos=r["pos"])
        if r["depth"] == 1:
            trees.setdefault(d, []).append(node)
        else:
            by_path[(d, path[: len(path) - len(name) - 1])].children.append(node)
        by_path[(d, path)] = node
    for top in trees.values():
        _sort_fields(top)
    schemas: dict[tuple, list[Field]] = {}
    destinations: dict[tuple, list[str]] = {}
    for d in sorted(locations):
        top = trees.get(d, [])
        key = tuple(f.key() for f in top)
        schemas.setdefault(key, top)
        destinations.setdefault(key, []).append(d)
    return Registry(schemas, destinations, locations, bad)


def load_timed_registry(registry: DataFrame) -> Registry:
    """A registry in which each row finds the registration that was valid when it arrived.

    A destination may be registered again with another schema; ``registered_at``
    tells since when each registration counts.  In place of destinations the
    result names registrations: the destination, ``@`` and the time in microseconds.
    """
    since = F.col("registered_at")
    named = registry.withColumn("name", F.format_string("%s@%020d", "destination", F.unix_micros(since)))
    loaded = load_registry(named.drop("destination").withColumnRenamed("name", "destination"))
    loaded.timeline = named.groupBy("destination").agg(
        F.sort_array(F.collect_set(F.struct(since.alias("since"), "name"))).alias("registrations"))
    return loaded


def as_of(rows: DataFrame, registry: Registry, at: str) -> DataFrame:
    """Add ``registration``: what the row's destination was registered as at the time in column ``at``.

    Null for a destination that was not registered yet.  Without times it is the destination.
    """
    if registry.timeline is None:
        return rows.withColumn(REGISTRATION, F.col("destination"))
    valid = F.filter("registrations", lambda r: r["since"] <= F.col(at))
    return (rows.join(registry.timeline, "destination", "left")
            .withColumn(REGISTRATION, F.try_element_at(valid, F.lit(-1))["name"]).drop("registrations"))


def _sort_fields(fields: list[Field]) -> None:
    fields.sort(key=lambda f: f.pos)
    for f in fields:
        _sort_fields(f.children)


# Every declared field of every registry row, stated in SQL for DuckDB as a check.
FLATTEN_SCHEMAS_SQL = """
WITH RECURSIVE fields(destination, parent, depth, elem) AS (
  SELECT destination, NULL::VARCHAR, 1, unnest(CAST(json(schema_json) AS JSON[]))
  FROM destinations
  UNION ALL
  SELECT destination, coalesce(parent || '.', '') || (elem ->> 'name'), depth + 1,
         unnest(CAST(json_extract(elem, '$.fields') AS JSON[]))
  FROM fields
  WHERE upper(elem ->> 'type') = 'RECORD' AND json_extract(elem, '$.fields') IS NOT NULL
)
SELECT destination, coalesce(parent || '.', '') || (elem ->> 'name') AS path,
       upper(elem ->> 'type') AS type, upper(coalesce(elem ->> 'mode', 'NULLABLE')) AS mode,
       depth::INTEGER AS depth
FROM fields
"""
