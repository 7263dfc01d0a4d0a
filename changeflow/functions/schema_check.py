"""Row checks and typed projections generated from a destination schema.

A row (the envelope as VARIANT) is checked in this order, and the first
failure found is reported with the dotted path of the offending field:

* UNKNOWN_FIELD: an object member not declared at that place, at any depth;
* TYPE_MISMATCH: a non-null value unfit for its field;
* MISSING_REQUIRED: a REQUIRED field absent or null while its parent exists.

Fitness: INTEGER takes integral JSON numbers within 64 bits and strings of
an optional sign and digits; FLOAT any number and decimal strings; BOOLEAN
true or false; STRING strings; TIMESTAMP ISO-8601 date-time strings; RECORD
objects; REPEATED arrays whose items fit, null meaning empty.

The checks are generated once on the driver, from the schema, as the text
of one SQL ``CASE`` expression, and handed to Spark in a single call; they
run inside the JVM, arrays through the higher-order functions ``exists``,
``filter`` and ``transform``.  Every value is addressed by one JSON path
from a plain column (the row root or an array element), so the expression
grows linearly with the schema however deep fields nest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import config as C
from changeflow.functions.strict_json import json_path
from changeflow.sources.registry import Field

# ``\\z`` is the very end; ``$`` would let a final line break through.
_INTEGER_TEXT = "^[+-]?[0-9]+\\z"
_DECIMAL_TEXT = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"
_ISO_DATETIME = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
    "(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\\z"
)
_HAS_ZONE = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)\\z"
_NULL_TEXT = "CAST(NULL AS STRING)"


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Ref:
    """A value addressed by a JSON path from a base VARIANT column (SQL text)."""

    base: str
    path: str = "$"
    depth: int = 0  # nesting of array lambdas, for unique variable names

    def child(self, name: str) -> "Ref":
        return Ref(self.base, self.path + json_path(name), self.depth)

    def get(self, target: str) -> str:
        return f"try_variant_get({self.base}, {lit(self.path)}, {lit(target)})"

    def element(self) -> tuple[str, "Ref"]:
        var = f"x{self.depth + 1}"
        return var, Ref(var, "$", self.depth + 1)


def _is_obj(v: Ref) -> str:
    # Casting to an empty struct succeeds exactly for objects and copies nothing.
    return f"({v.get('struct<>')} IS NOT NULL)"


def _present(v: Ref) -> str:
    val = v.get("variant")
    return f"({val} IS NOT NULL AND NOT coalesce(is_variant_null({val}), true))"


def timestamp_sql(text: str) -> str:
    """ISO-8601 date-time text to TIMESTAMP; text without a zone is read as UTC."""
    return (f"try_to_timestamp(CASE WHEN {text} RLIKE {lit(_HAS_ZONE)} THEN {text} "
            f"ELSE concat({text}, 'Z') END)")


def fits_leaf(v: Ref, ftype: str) -> str:
    """SQL telling whether a present value fits a field type other than RECORD."""
    # One evaluation of the value's kind per leaf: a simple CASE on its first
    # letters (BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT, ...).
    kind = f"substr(schema_of_variant({v.get('variant')}), 1, 3)"
    text = v.get("string")
    if ftype == "INTEGER":
        return (f"CASE {kind} WHEN 'BIG' THEN true WHEN 'STR' THEN "
                f"({text} RLIKE {lit(_INTEGER_TEXT)} AND try_cast({text} AS BIGINT) IS NOT NULL) "
                f"ELSE false END")
    if ftype == "FLOAT":
        return (f"CASE {kind} WHEN 'BIG' THEN true WHEN 'DEC' THEN true WHEN 'DOU' THEN true "
                f"WHEN 'FLO' THEN true WHEN 'STR' THEN {text} RLIKE {lit(_DECIMAL_TEXT)} "
                f"ELSE false END")
    if ftype == "BOOLEAN":
        return f"({kind} = 'BOO')"
    if ftype == "STRING":
        return f"({kind} = 'STR')"
    if ftype == "TIMESTAMP":
        return (f"CASE {kind} WHEN 'STR' THEN ({text} RLIKE {lit(_ISO_DATETIME)} "
                f"AND {timestamp_sql(text)} IS NOT NULL) ELSE false END")
    raise ValueError(f"unsupported field type {ftype}")


@dataclass
class Checks:
    """Failure conditions by kind (SQL text), each with the location it reports."""

    unknown: list[tuple[str, str]] = field(default_factory=list)
    mismatch: list[tuple[str, str]] = field(default_factory=list)
    missing: list[tuple[str, str]] = field(default_factory=list)

    def extend(self, other: "Checks") -> None:
        self.unknown += other.unknown
        self.mismatch += other.mismatch
        self.missing += other.missing


# Members of an envelope built by the job and the kinds their values always
# have: ``None`` means the member may hold anything and is checked per row.
ENVELOPE_SHAPE = {
    "topic": ("STRING", None), "key": ("STRING", None), "event": ("STRING", None),
    "publishTime": ("TIMESTAMP", None), "timestamp": ("INTEGER", None),
    "content": ("RECORD", {
        "metadata": ("RECORD", {n: ("STRING", None) for n in (
            "key", "processDate", "ingestPubsub", "processId", "status")}),
        "data": ("GUARDED", None),
    }),
}
# Column holding, per row, whether the data member's type signature alone
# shows that it fits (see :func:`fast_fit_sql`); the member's own checks run
# only where it does not.
FAST_FIT = "_fast_fit"
# Declared types a value of a known kind always fits.
_FITS_KIND = {"STRING": {"STRING"}, "TIMESTAMP": {"TIMESTAMP", "STRING"},
              "INTEGER": {"INTEGER", "FLOAT"}, "RECORD": {"RECORD"}}


def object_checks(obj: Ref, fields: list[Field], prefix: str, shape: dict | None = None) -> Checks:
    """Checks of an object value against its declared fields.

    ``shape`` describes an object whose members and their kinds are known in
    advance (the job's own envelope); checks that can never fail for it are
    left out, and only the rest run per row.
    """
    out = Checks()
    if shape is None or not set(shape) <= {f.name for f in fields}:
        as_map = obj.get("map<string,variant>")
        names = ", ".join(lit(f.name) for f in fields)
        declared = f"array({names})" if fields else "CAST(array() AS ARRAY<STRING>)"
        extra = f"array_except(map_keys({as_map}), {declared})"
        out.unknown.append((f"({_is_obj(obj)} AND size({extra}) > 0)",
                            f"concat({lit(prefix)}, element_at({extra}, 1))"))
    for f in fields:
        v = obj.child(f.name)
        if f.mode == "REQUIRED":
            out.missing.append((f"({_is_obj(obj)} AND NOT {_present(v)})", lit(f.path)))
        kind, child_shape = shape.get(f.name, (None, None)) if shape is not None else (None, None)
        if kind == "GUARDED":
            guarded = value_checks(v, f) if f.mode != "REPEATED" else None
            if guarded is not None:
                guard = f"NOT coalesce({ident(FAST_FIT)}, false)"
                for name in ("unknown", "mismatch", "missing"):
                    getattr(out, name).extend(
                        (f"({guard} AND {c})", l) for c, l in getattr(guarded, name))
                continue
            kind = None
        if kind is not None and f.mode != "REPEATED" and f.type in _FITS_KIND[kind]:
            if f.type == "RECORD":
                out.extend(object_checks(v, f.children, f.path + ".", child_shape))
            continue
        if shape is not None and f.name not in shape:
            # The envelope never carries this member: only its presence matters.
            continue
        if f.mode == "REPEATED":
            items = v.get("array<variant>")
            out.mismatch.append((f"({_present(v)} AND {items} IS NULL)", lit(f.path)))
            var, item = v.element()
            inner = value_checks(item, f)
            for kind in ("unknown", "mismatch", "missing"):
                for cond, loc in getattr(inner, kind):
                    c = f"coalesce(exists({items}, {var} -> coalesce({cond}, false)), false)"
                    l = (f"element_at(filter(transform({items}, {var} -> CASE WHEN "
                         f"coalesce({cond}, false) THEN {loc} END), y{item.depth} -> "
                         f"y{item.depth} IS NOT NULL), 1)")
                    getattr(out, kind).append((c, l))
        else:
            out.extend(value_checks(v, f))
    return out


def value_checks(v: Ref, f: Field) -> Checks:
    """Checks of one (non-repeated) value of field ``f``."""
    out = Checks()
    if f.type == "RECORD":
        out.mismatch.append((f"({_present(v)} AND NOT {_is_obj(v)})", lit(f.path)))
        out.extend(object_checks(v, f.children, f.path + "."))
    else:
        out.mismatch.append((f"({_present(v)} AND NOT coalesce({fits_leaf(v, f.type)}, false))",
                             lit(f.path)))
    return out


def fits_when_complete(fields: list[Field], shape: dict | None = None) -> bool:
    """Whether an envelope without null members always fits a schema, apart from its data.

    It does if the schema declares each of the envelope's members with a fitting type and
    requires no others.  Content may not be required, as deletes have none.
    """
    shape = ENVELOPE_SHAPE if shape is None else shape
    declared = {f.name: f for f in fields}
    if not set(shape) <= set(declared) or any(f.mode == "REQUIRED" and f.name not in shape for f in fields):
        return False
    for name, (kind, members) in shape.items():
        f = declared[name]
        if f.mode == "REPEATED" or (kind != "GUARDED" and f.type not in _FITS_KIND[kind]):
            return False
        if kind == "RECORD" and (f.mode == "REQUIRED" and name == "content"
                                 or members is not None and not fits_when_complete(f.children, members)):
            return False
    return True


_SIMPLE_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
_SIGNATURE = {"STRING": "STRING", "TIMESTAMP": "STRING", "BOOLEAN": "BOOLEAN", "INTEGER": "BIGINT",
              "FLOAT": r"(?:BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))"}


def _inside_repeated_ok(f: Field) -> bool:
    # Element types of an array are merged in its signature, so a missing
    # required member or a timestamp text inside it cannot be seen there.
    if f.mode == "REQUIRED" or f.type == "TIMESTAMP":
        return False
    return all(_inside_repeated_ok(c) for c in f.children)


def _signature_pattern(f: Field) -> str | None:
    """Regex matching every type signature of a value that surely fits ``f``."""
    if f.type == "RECORD":
        base = _object_pattern(f.children)
        if base is None:
            return None
    else:
        base = _SIGNATURE[f.type]
    if f.mode == "REPEATED":
        if not all(_inside_repeated_ok(c) for c in f.children) or f.type == "TIMESTAMP":
            return None
        return f"(?>ARRAY<(?:{base}|VOID)>|VOID)"
    return base if f.mode == "REQUIRED" else f"(?>{base}|VOID)"


def _object_pattern(fields: list[Field]) -> str | None:
    entries = []
    for f in sorted(fields, key=lambda x: x.name):
        if not _SIMPLE_NAME.fullmatch(f.name):
            return None
        pattern = _signature_pattern(f)
        if pattern is None:
            return None
        # Atomic: member names are distinct literals, so a matched entry is
        # never the wrong one, and failing rows do not backtrack through it.
        entry = f"(?>(?:, )?{re.escape(f.name)}: {pattern})"
        entries.append(entry if f.mode == "REQUIRED" else entry + "?")
    return "OBJECT<" + "".join(entries) + ">"


def _timestamp_leaves(fields: list[Field], path: str) -> list[str]:
    out = []
    for f in fields:
        if f.mode == "REPEATED":
            continue
        p = path + json_path(f.name)
        if f.type == "TIMESTAMP":
            out.append(p)
        elif f.type == "RECORD":
            out += _timestamp_leaves(f.children, p)
    return out


def fast_fit_sql(fields: list[Field], data: str) -> str:
    """SQL telling from one type signature that an envelope's data member fits.

    True means the member surely passes every check (no unknown member, every
    value of a fitting kind, required members present, timestamp texts
    valid); false means "not known", and the member's own checks decide.
    ``data`` is the member as VARIANT.
    """
    content = next((f for f in fields if f.name == "content" and f.type == "RECORD"
                    and f.mode != "REPEATED"), None)
    member = next((f for f in (content.children if content else [])
                   if f.name == "data" and f.type == "RECORD" and f.mode != "REPEATED"), None)
    if member is None:
        return "false"
    pattern = _signature_pattern(member)
    if pattern is None:
        return "false"
    stamps = []
    for p in _timestamp_leaves(member.children, "$"):
        v = Ref(data, p)
        text = v.get("string")
        stamps.append(f"(NOT {_present(v)} OR ({text} RLIKE {lit(_ISO_DATETIME)} "
                      f"AND {timestamp_sql(text)} IS NOT NULL))")
    absent = "false" if member.mode == "REQUIRED" else "true"
    checks = " AND ".join([f"schema_of_variant({data}) RLIKE {lit('^' + pattern + chr(92) + 'z')}"] + stamps)
    return f"CASE WHEN {data} IS NULL THEN {absent} ELSE ({checks}) END"


def registry_fast_fit_sql(schemas: list[tuple[list[str], list[Field]]], destination: str,
                          data: str) -> str:
    """:func:`fast_fit_sql` for the schema of each row's destination."""
    if not schemas:
        return "false"
    whens = " ".join(
        f"WHEN {destination} IN ({', '.join(lit(d) for d in dests)}) THEN {fast_fit_sql(fields, data)}"
        for dests, fields in schemas)
    return f"CASE {whens} ELSE false END"


def _result(reason: str, location: str) -> str:
    return f"named_struct('reason', {reason}, 'location', CAST({location} AS STRING))"


def check_sql(root: str, fields: list[Field], shape: dict | None = None) -> str:
    """SQL for ``struct(reason, location)`` of a row; reason is null when it fits."""
    checks = object_checks(Ref(root), fields, "", shape)
    branches = [(c, C.UNKNOWN_FIELD, l) for c, l in checks.unknown] \
        + [(c, C.TYPE_MISMATCH, l) for c, l in checks.mismatch] \
        + [(c, C.MISSING_REQUIRED, l) for c, l in checks.missing]
    whens = " ".join(f"WHEN coalesce({c}, false) THEN {_result(lit(r), l)}" for c, r, l in branches)
    ok = _result(_NULL_TEXT, _NULL_TEXT)
    return f"CASE {whens} ELSE {ok} END" if branches else ok


def registry_check_sql(schemas: list[tuple[list[str], list[Field]]], destination: str,
                       root: str, shape: dict | None = None) -> str:
    """SQL checking a row against the schema of its destination.

    ``schemas`` pairs each distinct schema with the destinations using it;
    a destination not listed gives UNKNOWN_DESTINATION.
    """
    unknown = _result(lit(C.UNKNOWN_DESTINATION), _NULL_TEXT)
    if not schemas:
        return unknown
    whens = " ".join(
        f"WHEN {destination} IN ({', '.join(lit(d) for d in dests)}) "
        f"THEN {check_sql(root, fields, shape)}"
        for dests, fields in schemas)
    return f"CASE {whens} ELSE {unknown} END"


def spark_type(f: Field) -> T.DataType:
    """The Spark type a table column of field ``f`` is written with."""
    base = {
        "STRING": T.StringType(), "INTEGER": T.LongType(), "FLOAT": T.DoubleType(),
        "BOOLEAN": T.BooleanType(), "TIMESTAMP": T.TimestampType(),
    }.get(f.type)
    if f.type == "RECORD":
        base = T.StructType([T.StructField(c.name, spark_type(c)) for c in f.children])
    return T.ArrayType(base) if f.mode == "REPEATED" else base


def table_schema(fields: list[Field]) -> T.StructType:
    """The Spark schema of a destination table."""
    return T.StructType([T.StructField(f.name, spark_type(f)) for f in fields])


def _typed_value(v: Ref, f: Field) -> str:
    if f.type == "RECORD":
        members = ", ".join(f"{lit(c.name)}, {_typed_field(v.child(c.name), c)}" for c in f.children)
        return f"CASE WHEN {_is_obj(v)} THEN named_struct({members}) END"
    if f.type == "INTEGER":
        return (f"CASE WHEN schema_of_variant({v.get('variant')}) = 'STRING' "
                f"THEN try_cast({v.get('string')} AS BIGINT) ELSE {v.get('bigint')} END")
    if f.type == "FLOAT":
        return v.get("double")
    if f.type == "BOOLEAN":
        return v.get("boolean")
    if f.type == "STRING":
        return v.get("string")
    if f.type == "TIMESTAMP":
        return timestamp_sql(v.get("string"))
    raise ValueError(f.type)


def _typed_field(v: Ref, f: Field) -> str:
    sql_type = spark_type(f).simpleString()
    if f.mode == "REPEATED":
        var, item = v.element()
        items = f"coalesce({v.get('array<variant>')}, CAST(array() AS ARRAY<VARIANT>))"
        return f"CAST(transform({items}, {var} -> {_typed_value(item, f)}) AS {sql_type})"
    return f"CAST({_typed_value(v, f)} AS {sql_type})"


def typed_row(root: str, fields: list[Field]) -> list[Column]:
    """Columns of a table row built from the envelope VARIANT, one per field."""
    return [F.expr(_typed_field(Ref(root).child(f.name), f)).alias(f.name) for f in fields]
