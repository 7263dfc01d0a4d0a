"""Failure stage: refused inserts and conversion failures to dead-letter rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import config as C
from changeflow.functions import times
from changeflow.schemas import KEY_VALUE_TYPE


def _null_text():
    return F.lit(None).cast("string")


def wrap_insert_errors(refused: DataFrame) -> DataFrame:
    """Failure carrier of refused rows: destination, compact row JSON and error JSON.

    ``error_message`` is the object ``{"reason", "location"}`` (location null
    when there is none); there is no stack trace.
    """
    error = F.to_json(F.struct(F.col("reason"), F.col("location")),
                      {"ignoreNullFields": "false"})
    return refused.withColumns({
        "payload": F.col("value"),
        "error_message": error,
        "stacktrace": _null_text(),
    })


def failures_of(checked: DataFrame) -> DataFrame:
    """Both failure kinds of converted and checked envelopes, in one pass.

    ``checked`` has the conversion columns (``converted`` and its ``reason``)
    and the check columns (``accepted``, ``check_reason``, ``location``).  An
    envelope that did not convert is a conversion failure; one that converted
    and was refused is an insert failure; no envelope is both.
    """
    kind = F.when(~F.col("converted"), F.lit("conversion")) \
        .when(~F.col("accepted"), F.lit("insert"))
    insert_error = F.to_json(F.struct(F.col("check_reason").alias("reason"), F.col("location")),
                             {"ignoreNullFields": "false"})
    return checked.withColumn("kind", kind).where(F.col("kind").isNotNull()).withColumns({
        "payload": F.col("value"),
        "error_message": F.when(F.col("kind") == "conversion", F.col("reason"))
        .otherwise(insert_error),
        "stacktrace": F.when(F.col("kind") == "conversion", F.col("reason")),
    })


def build_dead_letters(failures: DataFrame, time_col: str = "publish_time") -> DataFrame:
    """Dead-letter rows for ``<destination>_error_records``, stamped with element time."""
    return failures.withColumns({
        "error_table": F.concat(F.col("destination"), F.lit(C.ERROR_TABLE_SUFFIX)),
        "timestamp": times.truncate_millis(F.col(time_col)),
        "payloadString": F.col("payload"),
        "payloadBytes": F.encode(F.col("payload"), "UTF-8"),
        "attributes": F.array().cast(T.ArrayType(KEY_VALUE_TYPE)),
        "errorMessage": F.col("error_message"),
    })
