"""Appending accepted rows to their registered destination tables.

A destination's folder comes from the registry, never from message text, and
only registered destinations are written: no table is created for a name a
producer invents.  Rows are typed by the table's declared schema.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import schema_check as S
from changeflow.operators import rows as R
from changeflow.sinks.files import BATCH, VERSION, complete_versions, latest_versions, read_folders, run_concurrently, write_batch
from changeflow.sources.registry import Field, Registry


def table_folder(warehouse: str, location: str) -> str:
    """The folder of a registered table under the warehouse root."""
    parts = location.strip("/").split("/")
    if not location or location.startswith("/") or any(p in ("", ".", "..") for p in parts):
        raise ValueError(f"registry location {location!r} is not a relative folder")
    return f"{warehouse.rstrip('/')}/{'/'.join(parts)}"


def schema_tag(schema: T.StructType) -> str:
    """A short name of a schema, kept in the folders written with it."""
    return hashlib.sha256(schema.json().encode()).hexdigest()[:16]


def write_routed_tables(accepted: DataFrame, registry: Registry, warehouse: str, batch_id: str,
                        destinations: list[str] | None = None,
                        route: str = "destination") -> dict[str, str]:
    """Append each registered destination's accepted rows to its table.

    ``accepted`` holds accepted envelope rows, the column ``route`` with the
    registration that accepted them, and the envelope root (see
    :func:`changeflow.operators.rows.envelope_root`).  One distributed write runs
    per registration that has rows or had rows of this batch before;
    ``destinations`` lists them when the caller already knows, and saves a look
    into every table's folder.  If ``accepted`` is partitioned by ``route``, each
    write reads only its own files.  Returns the folders written.
    """
    folders = {d: table_folder(warehouse, location) for d, location in registry.locations.items()}
    if destinations is None:
        found = accepted.where(F.col(route).isin(*folders)).select(route).distinct().collect() if folders else []
        present = {r[route] for r in found}
        destinations = [d for d, folder in folders.items() if d in present
                        or latest_versions(accepted.sparkSession, folder, batch_id + registry.since(d))]
    written = {d: folders[d] for d in sorted(destinations) if d in folders}

    def write(d: str) -> None:
        rows = R.typed_rows(accepted.where(F.col(route) == F.lit(d)), registry, d)
        write_batch(rows, written[d], "parquet", batch_id + registry.since(d),
                    tag=schema_tag(S.table_schema(registry.schema_of(d))))

    run_concurrently([lambda d=d: write(d) for d in written])
    return written


def absent(declared: T.DataType) -> Column:
    """The value of a field that a row has no value for."""
    return (F.array() if isinstance(declared, T.ArrayType) else F.lit(None)).cast(declared)


def as_declared(value: Column, stored: T.DataType, declared: T.DataType) -> Column:
    """A stored value under the type declared now; null where that type has no such value.

    Members are matched by name.  A single value becomes an array of one where
    the field is repeated now; an array doesn't fit a field that no longer is.
    """
    if stored == declared:
        return value
    if isinstance(declared, T.ArrayType):
        if isinstance(stored, T.ArrayType):
            return F.transform(value, lambda v: as_declared(v, stored.elementType, declared.elementType))
        one = F.array(as_declared(value, stored, declared.elementType))
        return F.when(value.isNotNull(), one).otherwise(absent(declared))
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        members = [as_declared(value.getField(f.name), stored[f.name].dataType, f.dataType)
                   if f.name in stored.names else absent(f.dataType) for f in declared]
        return F.when(value.isNotNull(), F.struct(*[m.alias(f.name) for m, f in zip(members, declared)]))
    if isinstance(declared, T.StructType) or isinstance(stored, (T.StructType, T.ArrayType)):
        return absent(declared)
    return value.try_cast(declared)


def read_table(spark: SparkSession, registry: Registry, warehouse: str, destination: str) -> DataFrame:
    """A destination table with the schema declared last (plus the batch column).

    Rows written under earlier schemas are read as they were written and then
    given the declared types.
    """
    name = registry.latest()[destination]
    folder, declared = table_folder(warehouse, registry.locations[name]), S.table_schema(registry.schema_of(name))
    by_schema: dict[str, list[str]] = {schema_tag(declared): []}
    for version in latest_versions(spark, folder).values():
        by_schema.setdefault(version.rsplit("-", 1)[-1], []).append(version)
    parts = []
    for tag, versions in by_schema.items():
        stored = declared if tag == schema_tag(declared) else spark.read.parquet(versions[0]).schema
        rows = read_folders(spark, folder, "parquet", stored, versions)
        parts.append(rows.select(
            *[(as_declared(F.col(S.ident(f.name)), stored[f.name].dataType, f.dataType) if f.name in stored.names
               else absent(f.dataType)).alias(f.name) for f in declared],
            F.regexp_replace(BATCH, "@[0-9]{20}$", "").alias(BATCH) if registry.timeline is not None else BATCH))
    return reduce(DataFrame.unionByName, parts)


def stored_versions(spark: SparkSession, registry: Registry, warehouse: str) -> DataFrame:
    """Every version that the tables store and that holds rows, with its ``rows`` and ``bytes``.

    ``version`` numbers a batch's versions from 1; readers see the ``current`` one.
    Rows and sizes come from the files themselves.
    """
    places = "folder string, destination string, batch string, version int, current boolean"
    found, counts = [], []
    for destination, name in registry.latest().items():
        folder = table_folder(warehouse, registry.locations[name])
        versions, seen = complete_versions(spark, folder), Counter()
        latest = dict(versions)
        for batch, version in versions:
            seen[batch] += 1
            found.append((version.rsplit("/", 1)[-1], destination, batch, seen[batch], latest[batch] == version))
        if versions:
            files = spark.read.schema(f"{VERSION} string").option("basePath", folder).parquet(*[v for _, v in versions])
            counts.append(files.groupBy(F.concat(F.lit(f"{VERSION}="), VERSION).alias("folder"), "_metadata.file_path")
                          .agg(F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes"))
                          .groupBy("folder").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")))
    versions = spark.createDataFrame(found, places)
    none = versions.select("folder", F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("bytes")).limit(0)
    return versions.join(reduce(DataFrame.unionByName, counts, none), "folder").select(
        "destination", "batch", "version", "rows", "bytes", "current")


def count_values(table: DataFrame, fields: list[Field]) -> DataFrame:
    """Per declared field that is no record: ``path``, ``type``, ``values`` and ``total``.

    ``values`` counts the non-null values, items of arrays singly; ``total`` is
    their sum for numbers, null for other types and without values.
    """
    leaves: list[tuple[Field, Column]] = []
    waiting = [(f, F.array(F.col(S.ident(f.name)))) for f in fields]
    members = lambda values, name: F.transform(values, lambda v: v.getField(name))
    while waiting:
        f, values = waiting.pop()
        values = F.flatten(F.filter(values, lambda v: v.isNotNull())) if f.mode == "REPEATED" else values
        if f.type == "RECORD":
            waiting += [(c, members(values, c.name)) for c in f.children]
        else:
            leaves.append((f, F.filter(values, lambda v: v.isNotNull())))
    number = lambda f: f.type in ("INTEGER", "FLOAT")
    add = lambda values: F.when(F.size(values) > 0, F.aggregate(
        values, F.lit(0.0), lambda total, v: total + v.cast("double")))
    columns = [F.struct(F.lit(f.path).alias("path"), F.lit(f.type).alias("type"),
                        F.coalesce(F.sum(F.size(values)), F.lit(0)).alias("values"),
                        (F.sum(add(values)) if number(f) else F.lit(None).cast("double")).alias("total"))
               for f, values in leaves]
    return table.agg(F.array(*columns).alias("fields")).select(F.inline("fields"))
