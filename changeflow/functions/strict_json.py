"""Strict JSON validation as Spark column expressions.

A text is valid when it is exactly one JSON value (RFC 8259) of any type,
with optional surrounding whitespace, and no object repeats a member name.

Spark's JSON parser, with its lenient options off, rejects repeated names, NaN,
leading zeros, single quotes, trailing commas and raw control characters.
Putting the text into an array before a mark makes sure that it holds nothing else: the mark is the
second of two elements only when the text is one complete value, because a top-level comma moves it
and a closing bracket leaves it out.  A text that holds the mark itself is also parsed inside
``{"v":`` and ``}``, which such a bracket breaks.  Everything stays inside the JVM and
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow import config as C

# Strict syntax, and no limit on nesting, numbers or strings.
OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
           **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1))}
BOM = "﻿"
# Follows the text in its array; parsed texts rarely hold it.
END = "end of the text \u241c"
_JSON_WS = "[ \\t\\r\\n]"
# A root-level number or literal at the start of the text.  Text that opens
# with one of these and is not valid carries trailing tokens, even where the
# parser refuses the scalar for the character that follows it.
_SCALAR_PREFIX = (
    "^" + _JSON_WS + "*(-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?|true|false|null)"
    + _JSON_WS + "*[^ \\t\\r\\n]"
)


def decoded_text(payload: Column) -> Column:
    """Body bytes as a UTF-8 string; ill-formed bytes stay as they are."""
    return payload.cast("string")


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 2_147_483_647)).otherwise(text)


def is_blank(text: Column) -> Column:
    """Null, empty or only JSON whitespace (space, tab, CR, LF)."""
    return text.isNull() | (F.ltrim(text, F.lit(" \t\r\n")) == "")


def parse(text: Column) -> Column:
    """The text as VARIANT; null when it is not JSON."""
    return F.from_json(text, "variant", OPTIONS)


def wrapped_array(text: Column) -> Column:
    """The text parsed inside ``[ ]``, before the mark; the first element is the value itself."""
    return parse(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))


def _wrapped_object_ok(text: Column) -> Column:
    return parse(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()


def _strict_from_array(text: Column, arr: Column) -> Column:
    """Exactly one value, given its :func:`wrapped_array`."""
    one = F.coalesce(F.try_variant_get(arr, "$[1]", "string") == END, F.lit(False)) \
        & F.try_variant_get(arr, "$[2]", "variant").isNull()
    return (F.when(arr.isNull() | ~one, F.lit(False))
            .when(F.instr(text, END) == 0, F.lit(True))
            .otherwise(_wrapped_object_ok(text)))


def readable_array(raw: Column) -> Column:
    """The :func:`wrapped_array` of a body text; null where it is blank, not UTF-8 or not JSON."""
    text = strip_bom(raw)
    return F.when(F.is_valid_utf8(raw) & ~is_blank(text), wrapped_array(text))


def is_valid(raw: Column, arr: Column) -> Column:
    """Whether a body text is valid, given its :func:`readable_array`."""
    text = strip_bom(raw)
    return F.when(raw.isNull(), F.lit(True)) \
        .when(arr.isNotNull(), _strict_from_array(text, arr)) \
        .otherwise(F.is_valid_utf8(raw) & is_blank(text))


def validity(raw: Column, arr: Column, valid: Column) -> dict[str, Column]:
    """Columns describing a body's validity, given :func:`readable_array` and :func:`is_valid`.

    Returns ``valid`` (boolean), ``reason`` (null when valid), ``payload_text``
    (decoded text without the byte-order mark, null for null bodies and
    invalid rows) and ``parsed`` (the body as the first element of a VARIANT
    array, null for blank or invalid bodies) for reuse by later stages.
    Where ``arr`` and ``valid`` are columns of the table, a body is parsed once for all of them.
    """
    text = strip_bom(raw)
    trailing = F.try_parse_json(text).isNotNull() | text.rlike(_SCALAR_PREFIX)
    reason = F.when(valid, F.lit(None).cast("string")) \
        .when(~F.is_valid_utf8(raw), F.lit(C.INVALID_UTF8)) \
        .when(trailing, F.lit(C.TRAILING_TOKENS)) \
        .otherwise(F.lit(C.MALFORMED_JSON))
    return {"valid": valid, "reason": reason, "payload_text": F.when(valid, text), "parsed": F.when(valid, arr)}


def is_strict_object(text: Column, arr: Column | None = None) -> Column:
    """True when the text is one strict JSON value whose root is an object.

    ``arr`` is its :func:`wrapped_array`, if a column holds that already.
    """
    arr = wrapped_array(text) if arr is None else arr
    return F.coalesce(
        F.is_valid_utf8(text)
        & _strict_from_array(text, arr)
        & F.try_variant_get(arr, "$[0]", "struct<>").isNotNull(),
        F.lit(False),
    )


def described(payload: Column) -> dict[str, Column]:
    """:func:`validity` of a body in single expressions, for tables with few rows to look at."""
    raw = decoded_text(payload)
    arr = readable_array(raw)
    return validity(raw, arr, is_valid(raw, arr))


def invalid_reason(text: Column) -> Column:
    """Reason code for a text that is not strict JSON (null when it is)."""
    return described(text.cast("binary"))["reason"]


def member(parsed: Column, name: str) -> Column:
    """A root object's member as VARIANT (SQL null when absent or not an object).

    ``parsed`` is the VARIANT array produced by :func:`validity`.
    """
    return F.try_variant_get(parsed, "$[0]" + json_path(name), "variant")


def json_path(name: str) -> str:
    """A JSON path step selecting the member ``name``."""
    if name.isidentifier():
        return "." + name
    return "['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"
