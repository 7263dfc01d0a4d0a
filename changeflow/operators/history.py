"""Analyses of the dead-letter rows earlier runs left behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow import config as C
from changeflow.functions import strict_json as J
from changeflow.functions import times
from changeflow.functions.binding import bind
from changeflow.operators import reports as RP
from changeflow.operators import rows as R
from changeflow.sources.registry import Registry


def history_by_day(error_records: DataFrame) -> DataFrame:
    """Rows per error table and UTC day: refused inserts (no stack trace) and conversion failures."""
    return error_records.groupBy("error_table", times.utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("stacktrace").isNull()).alias("refused_inserts"),
        F.count_if(F.col("stacktrace").isNotNull()).alias("conversion_failures"))


def _string_member(v: Column, name: str) -> Column:
    member = F.try_variant_get(v, "$" + J.json_path(name), "variant")
    return F.when(F.schema_of_variant(member) == F.lit("STRING"), F.try_variant_get(member, "$", "string"))


def _root_object(text: Column) -> Column:
    """The text's root as VARIANT when it is one strict JSON object, else null."""
    return F.when(J.is_strict_object(text), F.try_variant_get(J.wrapped_array(text), "$[0]", "variant"))


def error_entries(message: Column) -> Column:
    """Reason and field location of every error that a stored error text lists.

    An error text that is a JSON object with an ``errors`` array gives one
    entry per object element; any other text gives one entry with nulls.
    """
    root = _root_object(message)
    errors = F.try_variant_get(root, "$.errors", "array<variant>")
    entry = "struct<reason:string,location:string>"
    objects = F.filter(errors, lambda e: F.try_variant_get(e, "$", "struct<>").isNotNull())
    return F.when(errors.isNotNull(), F.transform(objects, lambda e: F.struct(
        _string_member(e, "reason").alias("reason"), _string_member(e, "location").alias("location")))
    ).otherwise(F.array(F.lit(None).cast(entry)))


def history_reasons(error_records: DataFrame) -> DataFrame:
    """Entries per error table, warehouse reason and field location."""
    exploded = error_records.select("error_table", F.explode(error_entries(F.col("errorMessage"))).alias("e"))
    return exploded.groupBy("error_table", F.col("e.reason").alias("reason"),
                            F.col("e.location").alias("location")).agg(F.count(F.lit(1)).alias("rows"))


def waits_by_reason(error_records: DataFrame, clock: str) -> DataFrame:
    """Per error table and reason, how many rows wait and for how long at the time ``clock``, in seconds.

    A row counts once under each different reason that it has, or under null if
    it has none.  The median is exact: times are counted per hour first, and only
    the hours that hold the middle of a group are put in order.
    """
    group, hour = ["error_table", "reason"], F.floor(F.col("at") / F.lit(3_600_000_000))
    reasons = F.filter(F.transform(error_entries(F.col("errorMessage")), lambda e: e["reason"]), lambda r: r.isNotNull())
    times_of = (error_records.select("error_table", F.unix_micros("timestamp").alias("at"),
                                     F.explode_outer(F.array_distinct(reasons)).alias("reason"))
                .groupBy(*group, "at").agg(F.count(F.lit(1)).alias("n")).withColumn("hour", hour))
    whole = Window.partitionBy(*group)
    upto = lambda w, order: F.sum("n").over(w.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    low, high = F.floor((F.col("rows") - 1) / 2), F.floor(F.col("rows") / 2)
    in_middle = lambda through: (through > low) & (through - F.col("n") <= high)
    hours = (times_of.groupBy(*group, "hour").agg(F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
             .select("*", upto(whole, "hour").alias("through"), F.sum("n").over(whole).alias("rows"),
                     F.min("first").over(whole).alias("earliest"), F.max("last").over(whole).alias("latest"))
             .where(in_middle(F.col("through")))
             .select(*[F.col(c).alias(f"_{c}") for c in (*group, "hour")], "rows", "earliest", "latest",
                     (F.col("through") - F.col("n")).alias("before")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*group, "hour")]
    middle = (times_of.join(hours, same)
              .withColumn("through", F.col("before") + upto(Window.partitionBy(*group, "hour"), "at"))
              .where(in_middle(F.col("through"))))
    wait = lambda at: (F.lit(times.millis_of(clock) * 1000) - at) / 1_000_000
    return middle.groupBy(*group).agg(
        F.max("rows").alias("rows"), wait(F.max("latest")).alias("shortest_wait"),
        wait((F.min("at") + F.max("at")) / 2).alias("median_wait"), wait(F.min("earliest")).alias("longest_wait"))


def history_failures_by_topic(error_records: DataFrame) -> DataFrame:
    """Refused-insert counters per envelope topic over stored rows."""
    refused = error_records.where(F.col("stacktrace").isNull())
    topic = _string_member(_root_object(F.col("payloadString")), "topic")
    return refused.groupBy(RP.failure_counter(topic).alias("counter")).agg(
        F.count(F.lit(1)).alias("failures"))


def destination_of_error_table(error_table: Column) -> Column:
    """The destination an error table belongs to: the name without its suffix."""
    n = len(C.ERROR_TABLE_SUFFIX)
    return F.when(error_table.endswith(C.ERROR_TABLE_SUFFIX),
                  F.substring(error_table, F.lit(1), F.length(error_table) - n)
                  ).otherwise(error_table)


def recheck_dead_letters(error_records: DataFrame, registry: Registry, *extra: str) -> DataFrame:
    """Stored payloads re-checked against the current registry.

    converted and reason follow the conversion of the payload text; converted
    rows are then checked against their destination's schema.  ``extra`` names
    further columns to keep.
    """
    df = error_records.withColumn("destination", destination_of_error_table(F.col("error_table")))
    df = R.json_to_rows(df, text="payloadString")
    df = df.withColumns({
        "converted": F.coalesce(F.col("converted"), F.lit(False)),
        "conversion_reason": F.coalesce(F.col("reason"), F.lit(C.MALFORMED_JSON)),
    })
    df = bind(df, {"_check": F.when(F.col("converted"), R.check_expression(registry))})
    return df.select(
        "error_table", "timestamp", "destination", "converted", *extra,
        F.coalesce(F.col("converted") & F.col("_check.reason").isNull(), F.lit(False)).alias("accepted"),
        F.when(F.col("converted"), F.col("_check.reason")).otherwise(F.col("conversion_reason"))
        .alias("reason"),
        F.when(F.col("converted"), F.col("_check.location")).alias("location"))


# The daily dead-letter volume stated in SQL for DuckDB, as a check of the job.
HISTORY_BY_DAY_SQL = """
SELECT error_table, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE stacktrace IS NULL) AS refused_inserts,
       count(*) FILTER (WHERE stacktrace IS NOT NULL) AS conversion_failures
FROM error_records
GROUP BY ALL
"""
