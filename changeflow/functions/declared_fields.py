"""Row checks against declared fields that are held as a table.

A registry of thousands of tables would outgrow one generated expression with
a branch per schema.  Here a row meets the declared fields of its destination in
a join, and its members are looked up in them level by level.  The plan depends
on how deep schemas nest, and on nothing else in the registry.  Results are those
of :mod:`changeflow.functions.schema_check`, whose rules for single values it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow import config as C
from changeflow.functions.binding import bind
from changeflow.functions.schema_check import Ref, fits_leaf
from changeflow.sources.registry import FIELD_TYPES, flatten_destination_schemas

SCHEMA = "_schema"
_LEVEL = ["_objects", "_members", "_values"]


def _place(record: str, name: str) -> str:
    """SQL naming a member of a record; the length keeps names that hold dots apart from nested ones."""
    return f"concat(length({record}), '.', {record}, '.', {name})"


def declared_by_destination(registry: DataFrame) -> DataFrame:
    """One row per destination with a readable schema: its ``fields`` by place and the ``required`` ones."""
    fields, invalid = flatten_destination_schemas(registry)
    record = F.expr("CASE WHEN depth = 1 THEN '' ELSE left(path, length(path) - length(name) - 1) END")
    described = F.struct("path", "type", (F.col("mode") == "REPEATED").alias("repeated"))
    by_destination = fields.withColumn("record", record).groupBy("destination").agg(
        F.map_from_entries(F.collect_list(F.struct(F.expr(_place("record", "name")), described))).alias("fields"),
        F.collect_list(F.when(F.col("mode") == "REQUIRED", F.struct("record", "name", "path"))).alias("required"))
    return (registry.select("destination").distinct().join(invalid, "destination", "left_anti")
            .join(by_destination, "destination", "left")
            .select("destination", F.struct(
                F.coalesce("fields", F.expr(
                    "CAST(map() AS MAP<STRING, STRUCT<path: STRING, type: STRING, repeated: BOOLEAN>>)")).alias("fields"),
                F.coalesce("required", F.expr(
                    "CAST(array() AS ARRAY<STRUCT<record: STRING, name: STRING, path: STRING>>)")).alias("required"),
            ).alias(SCHEMA)))


def _null(value: str) -> str:
    return f"({value} IS NULL OR is_variant_null({value}))"


def _is_object(value: str) -> str:
    return f"try_variant_get({value}, '$', 'struct<>') IS NOT NULL"


_AS_MAP = "try_variant_get(o.value, '$', 'map<string,variant>')"
_MEMBERS = f"""flatten(transform(_objects, o -> transform(map_entries({_AS_MAP}), m -> named_struct(
    'path', concat(o.path, CASE WHEN o.path = '' THEN '' ELSE '.' END, m.key), 'value', m.value,
    'field', try_element_at({SCHEMA}.fields, {_place('o.path', 'm.key')})))))"""
# Values to check: a repeated field's items singly; what should be an array and isn't has no type that fits.
_VALUES = f"""flatten(transform(filter(_members, m -> m.field IS NOT NULL AND NOT {_null('m.value')}), m ->
    CASE WHEN NOT m.field.repeated
         THEN array(named_struct('path', m.field.path, 'type', m.field.type, 'value', m.value))
         ELSE coalesce(transform(filter(try_variant_get(m.value, '$', 'array<variant>'), i -> NOT {_null('i')}),
                                 i -> named_struct('path', m.field.path, 'type', m.field.type, 'value', i)),
                       array(named_struct('path', m.field.path, 'type', 'ARRAY', 'value', m.value))) END))"""
_FITS = "CASE v.type WHEN 'RECORD' THEN " + _is_object("v.value") + "".join(
    f" WHEN '{kind}' THEN {fits_leaf(Ref('v.value'), kind)}" for kind in FIELD_TYPES if kind != "RECORD"
) + " ELSE false END"
_OFFENDERS = {
    C.UNKNOWN_FIELD: "get(filter(_members, m -> m.field IS NULL), 0).path",
    C.TYPE_MISMATCH: f"get(filter(_values, v -> NOT coalesce({_FITS}, false)), 0).path",
    C.MISSING_REQUIRED: f"""get(flatten(transform(_objects, o -> filter({SCHEMA}.required, r ->
        r.record = o.path AND {_null(f'try_element_at({_AS_MAP}, r.name)')}))), 0).path""",
}
_BELOW = f"""transform(filter(_values, v -> v.type = 'RECORD' AND {_is_object('v.value')}),
    v -> named_struct('path', v.path, 'value', v.value))"""


def check_by_declared_fields(rows: DataFrame, declared: DataFrame, depth: int, root: Column) -> DataFrame:
    """Add ``accepted``, ``reason`` and ``location`` of each row's check against its destination's schema.

    ``declared`` comes from :func:`declared_by_destination`, ``depth`` is the
    number of levels that its schemas nest, ``root`` the row as VARIANT.
    """
    top = F.struct(F.lit("").alias("path"), root.alias("value"))
    checked = bind(rows.join(declared, "destination", "left"), {"_objects": F.array(top)})
    checked = checked.withColumn("_objects", F.expr(f"filter(_objects, o -> {_is_object('o.value')})"))
    found: dict[str, list[str]] = {reason: [] for reason in _OFFENDERS}
    for level in range(depth):
        checked = bind(checked, {"_members": F.expr(_MEMBERS)})
        checked = bind(checked, {"_values": F.expr(_VALUES)})
        places = {f"_{reason}_{level}": F.expr(sql) for reason, sql in _OFFENDERS.items()}
        checked = bind(checked, {**places, "_objects": F.expr(_BELOW)})
        for reason in found:
            found[reason].append(f"_{reason}_{level}")
    first = {reason: F.coalesce(*columns, F.lit(None)) for reason, columns in found.items()}
    reason = F.when(F.col(SCHEMA).isNull(), F.lit(C.UNKNOWN_DESTINATION))
    for name, place in first.items():
        reason = reason.when(place.isNotNull(), F.lit(name))
    location = F.when(F.col(SCHEMA).isNotNull(), F.coalesce(*first.values()))
    return bind(checked, {"reason": reason, "location": location}).withColumn("accepted", F.col("reason").isNull()) \
        .drop(SCHEMA, *_LEVEL, *sum(found.values(), []))
