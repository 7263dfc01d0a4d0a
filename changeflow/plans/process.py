"""The per-message plan shared by the batch job, the stream and the reports.

:func:`process_messages` derives, for every message, its validity, reject
record, envelope, destination and table check as columns of one narrow
projection: no shuffle, no Python.  Queries select what they need and
Catalyst prunes the rest, so a report on destinations never serializes an
envelope and a reject count never checks a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow import config as C
from changeflow.functions import attributes as A
from changeflow.functions import times
from changeflow.operators import envelope as E
from changeflow.operators import rows as R
from changeflow.operators import validate as V
from changeflow.sources.registry import Registry


def process_messages(messages: DataFrame, clock: str = C.DEFAULT_CLOCK,
                     registry: Registry | None = None,
                     time_col: str = "publish_time") -> DataFrame:
    """Every stage's columns for every message, one row per input row.

    Columns added: valid, reject_reason, payload_text, jsonPayload,
    errorMessage, errorStackTrace (validation); attributes stamped for valid
    rows; event_type, event, has_data, data, destination, topic, key,
    publishTime, timestamp, content, value (envelope; destination is computed
    for every row, the rest only for valid rows); serialized; and with a
    registry, registered, accepted, check_reason, location, outcome and
    reason.
    """
    df = V.tag_validity(messages).withColumnRenamed("reason", "reject_reason")
    # Classify before stamping: the stamp never touches eventType, and reports
    # on classification then need no element time.
    df = E.classify_changes(df)
    df = df.withColumns({
        "jsonPayload": F.when(~F.col("valid"), F.make_valid_utf8(F.col("payload").cast("string"))),
        "errorMessage": F.when(~F.col("valid"), F.lit(C.INVALID_JSON_MESSAGE)),
        "errorStackTrace": F.col("reject_reason"),
        "destination": A.destination(F.col("attributes")),
        E.STAMP: F.when(F.col("valid"), times.utc_iso_millis(F.col(time_col)))
        .otherwise(A.attr(F.col("attributes"), C.ATTR_INGEST)),
    })
    df = E.extract_data(df)
    df = E.build_envelopes(df, clock)
    df = E.serialize_envelopes(df)
    # A valid message whose envelope cannot be rendered is rejected.
    unrendered = F.col("valid") & F.col("value").isNull()
    df = df.withColumns({
        "serialized": F.col("valid") & F.col("value").isNotNull(),
        "jsonPayload": F.when(unrendered, F.col("payload_text")).otherwise(F.col("jsonPayload")),
        "errorMessage": F.when(unrendered, F.lit(C.UNRENDERED_MESSAGE)).otherwise(F.col("errorMessage")),
        "errorStackTrace": F.when(unrendered, F.lit(C.SERIALIZATION_FAILED))
        .otherwise(F.col("errorStackTrace")),
    })
    if registry is not None:
        df = R.check_rows(df, registry).withColumnRenamed("reason", "check_reason")
        rejected = ~F.col("valid") | F.col("value").isNull()
        df = df.withColumns({
            "outcome": F.when(rejected, F.lit(C.OUTCOME_REJECTED))
            .when(F.col("accepted"), F.lit(C.OUTCOME_APPENDED))
            .otherwise(F.lit(C.OUTCOME_DEAD_LETTERED)),
            "reason": F.when(~F.col("valid"), F.col("reject_reason"))
            .when(F.col("value").isNull(), F.lit(C.SERIALIZATION_FAILED))
            .otherwise(F.col("check_reason")),
        })
    # Last, as everything above takes the stamp from its own column.
    return df.withColumn("attributes", F.when(F.col("valid"), A.set_attr(
        F.col("attributes"), C.ATTR_INGEST, F.col(E.STAMP))).otherwise(F.col("attributes")))


def outcomes(processed: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per message: outcome, reason, and destination and event when valid."""
    ids = id_cols or ["message_id"]
    rejected = F.col("outcome") == F.lit(C.OUTCOME_REJECTED)
    return processed.select(
        *ids, "outcome", "reason",
        F.when(~rejected, F.col("destination")).alias("destination"),
        F.when(~rejected, F.col("event")).alias("event"))
