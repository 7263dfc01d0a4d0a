"""Computing derived columns once per row.

Catalyst pushes a filter on a derived column below the projection that
defines it, substituting the definition.  For cheap columns that is ideal;
for a strict JSON parse or a schema check it means computing the expression
again in the filter, and a check that refers to the row many times grows the
plan with every reference.  Binding the columns through a one-element
``inline`` generator gives them a single definition that filters sit on top
of instead of duplicating.

Spark interprets a generator's input, expression by expression, and repeats what
the expressions share.  So a projection below the generator, which becomes compiled
code, computes the columns, and the generator only hands them on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """``df`` with ``exprs`` added (or replaced), each evaluated once per row."""
    computed = df.withColumns({f"_bound_{name}": c for name, c in exprs.items()})
    packed = F.struct(*[F.col(f"`_bound_{name}`").alias(name) for name in exprs])
    keep = [F.col(f"`{c}`") for c in df.columns if c not in exprs]
    return computed.select(*keep, F.inline(F.array(packed)))
