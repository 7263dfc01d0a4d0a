"""Lateness of rejects relative to event time.

A row's horizon is the largest publish time among all rows received strictly
before it, minus the allowed delay; a reject whose window ends at or before
its horizon may be dropped by a stream that closes windows on event time.

The horizon is a running maximum over the whole arrival order.  A global
ordered window would move every row into one task, so it is computed as a
distributed prefix scan over slots of arrival time instead: within a slot a
window ordered by arrival gives the running maximum of earlier rows, and a table
with one row per slot supplies the maximum of all earlier slots.  That table
grows with the time span, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.reports import windowed


def max_received_before(rows: DataFrame, order_col: str = "received_at",
                        value_col: str = "publish_time", slot: str = "minute") -> DataFrame:
    """Per distinct ``order_col`` value, the max ``value_col`` of rows strictly before it.

    Returns columns ``order_col`` and ``horizon`` (null for the earliest rows).
    """
    per_time = (rows.groupBy(order_col).agg(F.max(value_col).alias("_m"))
                .withColumn("_slot", F.date_trunc(slot, order_col)))
    earlier = lambda w, order: w.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = per_time.withColumn("_local", F.max("_m").over(earlier(Window.partitionBy("_slot"), order_col)))
    before = per_time.groupBy("_slot").agg(F.max("_m").alias("_last")).select(
        "_slot", F.max("_last").over(earlier(Window.partitionBy(), "_slot")).alias("_before"))
    return local.join(before, "_slot").select(order_col, F.greatest("_before", "_local").alias("horizon"))


def late_rejects_by_window(processed: DataFrame, minutes: int, delay_minutes: int = 0,
                           order_col: str = "received_at",
                           arrivals: DataFrame | None = None) -> DataFrame:
    """Per reject window: rejects, and those whose window ended by their horizon.

    ``arrivals`` (all messages with their arrival and publish times) defaults
    to ``processed``; passing the unparsed messages spares the horizon scan
    the body validation.
    """
    source = processed if arrivals is None else arrivals
    horizon = max_received_before(source.select(order_col, "publish_time"), order_col)
    rejects = windowed(processed.where(~F.col("valid")), minutes).select(
        order_col, "window_start", "window_end")
    delay = F.make_interval(mins=F.lit(int(delay_minutes)))
    joined = rejects.join(horizon, order_col, "left")
    late = F.coalesce(F.col("window_end") <= F.col("horizon") - delay, F.lit(False))
    return joined.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("rejects"), F.count_if(late).alias("late"))
