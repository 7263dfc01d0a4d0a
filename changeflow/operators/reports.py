"""Counts and audits over processed messages.

All are aggregations that Spark combines map-side before the shuffle, so a
hot destination or key (one may hold a large share of all rows) reaches the
reducer as one partial row per task, not as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow import config as C
from changeflow.functions import attributes as A
from changeflow.functions import times


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def stage_counts(processed: DataFrame) -> DataFrame:
    """parsed, parse_failed, enveloped, serialized, serialization_failed (one row)."""
    return processed.agg(
        _count_if(F.col("valid")).alias("parsed"),
        _count_if(~F.col("valid")).alias("parse_failed"),
        _count_if(F.col("valid")).alias("enveloped"),
        _count_if(F.col("serialized")).alias("serialized"),
        _count_if(F.col("valid") & ~F.col("serialized")).alias("serialization_failed"),
    )


def destination_event_counts(valid: DataFrame) -> DataFrame:
    """Upserts and deletes per destination, registered or not."""
    return valid.groupBy("destination", "event").agg(F.count(F.lit(1)).alias("messages"))


def reject_reason_counts(processed: DataFrame) -> DataFrame:
    """Invalid bodies per reason code."""
    return (processed.where(~F.col("valid"))
            .groupBy(F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rejects")))


def event_type_audit(valid: DataFrame) -> DataFrame:
    """How each raw eventType text was classified."""
    return valid.groupBy("event_type", "event").agg(F.count(F.lit(1)).alias("messages"))


def rejects_by_topic(processed: DataFrame) -> DataFrame:
    """Messages and invalid bodies per producer topic attribute."""
    return (processed.groupBy(A.attr(F.col("attributes"), C.ATTR_TOPIC).alias("topic"))
            .agg(F.count(F.lit(1)).alias("messages"), _count_if(~F.col("valid")).alias("rejects")))


def attribute_profile(messages: DataFrame) -> DataFrame:
    """Per attribute name: messages carrying it and distinct values.

    One extra row with a null name counts messages with a null or empty map.
    """
    pairs = messages.select(F.explode("attributes").alias("name", "value"))
    named = pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("value").alias("distinct_values"))
    empty = messages.agg(
        _count_if(F.coalesce(F.size("attributes") <= 0, F.lit(True))).alias("messages")
    ).select(F.lit(None).cast("string").alias("name"), "messages",
             F.lit(0).cast("long").alias("distinct_values"))
    return named.unionByName(empty)


def missing_key_messages(valid: DataFrame) -> DataFrame:
    """Per destination, valid messages and those without a key attribute."""
    return valid.groupBy("destination").agg(
        F.count(F.lit(1)).alias("messages"),
        _count_if(~A.has_attr(F.col("attributes"), C.ATTR_KEY)).alias("without_key"))


def redelivery_report(processed: DataFrame) -> DataFrame:
    """Per destination: rows, distinct ids, ids seen twice or more, extra rows."""
    per_id = processed.groupBy("destination", "message_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("destination").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
    ).withColumn("extra_rows", F.col("rows") - F.col("ids"))


def hot_keys_by_destination(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most valid messages per destination.

    Ties are broken by key in code-point order.  The rank filter lets Spark
    keep only the top ``k`` per destination in each task before the shuffle.
    """
    keyed = valid.withColumn("key", A.attr(F.col("attributes"), C.ATTR_KEY)).where(
        F.col("key").isNotNull())
    counts = keyed.groupBy("destination", "key").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("destination").orderBy(F.desc("messages"), F.asc("key"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("destination", F.col("rank").cast("int"), "key", "messages"))


def approx_distinct_keys_by_destination(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct keys per destination."""
    key = A.attr(F.col("attributes"), C.ATTR_KEY)
    return (valid.where(key.isNotNull()).groupBy("destination")
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_keys")))


def unknown_destination_counts(valid: DataFrame) -> DataFrame:
    """Destinations named by producers but not registered, with key counts."""
    key = A.attr(F.col("attributes"), C.ATTR_KEY)
    return (valid.where(~F.col("registered")).groupBy("destination")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct(key).alias("keys")))


def windowed(df: DataFrame, minutes: int, time_col: str = "publish_time") -> DataFrame:
    """Add ``window_start`` and ``window_end``; rows without a time are dropped."""
    w = times.tumbling_window(F.col(time_col), minutes)
    return (df.where(F.col(time_col).isNotNull())
            .withColumn("_w", w)
            .withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end")})
            .drop("_w"))


def reject_counts_by_window(processed: DataFrame, minutes: int) -> DataFrame:
    """Messages and rejects per tumbling window of publish time."""
    return (windowed(processed, minutes).groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("messages"), _count_if(~F.col("valid")).alias("rejects")))


def failure_counter(topic: Column) -> Column:
    """``failsRecord_<topic>``, or ``failsRecord_null`` without a topic."""
    return F.concat(F.lit(C.FAILURE_COUNTER_PREFIX), F.coalesce(topic, F.lit("null")))


def failures_by_topic(checked: DataFrame) -> DataFrame:
    """Refused rows per envelope topic as ``failsRecord_<topic>`` counters."""
    return (checked.where(~F.col("accepted"))
            .groupBy(failure_counter(F.col("topic")).alias("counter"))
            .agg(F.count(F.lit(1)).alias("failures")))


def dead_letter_counts_by_reason(checked: DataFrame) -> DataFrame:
    """Refused rows per error table and reason."""
    return (checked.where(~F.col("accepted"))
            .groupBy(F.concat(F.col("destination"), F.lit(C.ERROR_TABLE_SUFFIX)).alias("error_table"),
                     F.col("check_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows")))


def refusals_by_field(checked: DataFrame) -> DataFrame:
    """Refused rows of registered tables per destination, reason and field."""
    return (checked.where(~F.col("accepted")
                          & (F.col("check_reason") != F.lit(C.UNKNOWN_DESTINATION)))
            .groupBy("destination", F.col("check_reason").alias("reason"), "location")
            .agg(F.count(F.lit(1)).alias("rows")))


def publish_append_reconciliation(checked: DataFrame) -> DataFrame:
    """Per destination: envelopes published, rows appended and dead-lettered."""
    return checked.groupBy("destination").agg(
        F.max("registered").alias("registered"),
        F.count(F.lit(1)).alias("published"),
        _count_if(F.col("accepted")).alias("appended"),
        _count_if(~F.col("accepted")).alias("dead_lettered"))


# The reports that do not depend on strict JSON validation, stated in SQL for
# DuckDB over the tables as views; the tests compare the Spark jobs with it.

ATTRIBUTE_PROFILE_SQL = """
SELECT e.key AS name, count(*) AS messages, count(DISTINCT e.value) AS distinct_values
FROM (SELECT unnest(map_entries(attributes)) AS e FROM messages)
GROUP BY e.key
UNION ALL
SELECT NULL AS name,
       count(*) FILTER (WHERE attributes IS NULL OR cardinality(attributes) = 0) AS messages,
       0 AS distinct_values
FROM messages
"""

REDELIVERY_REPORT_SQL = """
WITH routed AS (
  SELECT coalesce(attributes['bigQueryProjectId'], 'null') || ':'
         || coalesce(attributes['bigQueryDatasetId'], 'null') || '.'
         || coalesce(attributes['bigQueryTableName'], 'null') AS destination,
         message_id
  FROM messages
), per_id AS (
  SELECT destination, message_id, count(*) AS n FROM routed GROUP BY destination, message_id
)
SELECT destination, sum(n)::BIGINT AS rows, count(*) AS ids,
       count(*) FILTER (WHERE n > 1) AS repeated_ids, (sum(n) - count(*))::BIGINT AS extra_rows
FROM per_id GROUP BY destination
"""
