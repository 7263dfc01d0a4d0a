"""Access to a message's attribute map; a null map behaves as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow import config as C


def attr(attributes: Column, name: str) -> Column:
    """The attribute's text, null when absent or when the map is null."""
    return attributes.getItem(name)


def has_attr(attributes: Column, name: str) -> Column:
    """True when the map holds the name (a null map holds nothing)."""
    return F.coalesce(F.array_contains(F.map_keys(attributes), F.lit(name)), F.lit(False))


def set_attr(attributes: Column, name: str, value: Column) -> Column:
    """The map with ``name`` set to ``value``, replacing any earlier entry."""
    kept = F.map_filter(
        F.coalesce(attributes, F.create_map().cast("map<string,string>")),
        lambda k, v: k != F.lit(name),
    )
    return F.map_concat(kept, F.create_map(F.lit(name), value))


def destination(attributes: Column) -> Column:
    """``project:dataset.table`` from three attributes; absent parts print as null."""
    project, dataset, table = (F.coalesce(attr(attributes, name), F.lit("null"))
                               for name in (C.ATTR_PROJECT, C.ATTR_DATASET, C.ATTR_TABLE))
    return F.concat(project, F.lit(":"), dataset, F.lit("."), table)


def classify(event_type: Column) -> Column:
    """INTEGRATED when the text equals MUTATION ignoring ASCII case, else DELETED."""
    ascii_upper = F.translate(event_type, _LOWER, _UPPER)
    return F.when(
        F.coalesce(ascii_upper == F.lit(C.MUTATION), F.lit(False)), F.lit(C.INTEGRATED)
    ).otherwise(F.lit(C.DELETED))


# ASCII letters only: Unicode case mapping would also equate look-alikes
# such as a dotless i with I.
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
