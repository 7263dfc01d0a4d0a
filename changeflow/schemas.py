"""Fixed record schemas of the ingestion job."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("publish_time", T.TimestampType()),
])

# Landed messages also carry the time the subscriber received each copy.
LANDED_MESSAGE_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [
    T.StructField("received_at", T.TimestampType()),
])

BROKER_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

# Fields of a reject record, as written to the reject files.
REJECT_FIELDS = ["jsonPayload", "errorMessage", "errorStackTrace"]

KEY_VALUE_TYPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("payloadString", T.StringType()),
    T.StructField("payloadBytes", T.BinaryType()),
    T.StructField("attributes", T.ArrayType(KEY_VALUE_TYPE)),
    T.StructField("errorMessage", T.StringType()),
    T.StructField("stacktrace", T.StringType()),
])
DEAD_LETTER_FIELDS = [f.name for f in DEAD_LETTER_SCHEMA.fields]
