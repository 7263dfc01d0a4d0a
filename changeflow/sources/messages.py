"""Message sources: landed subscription messages, topic readers, broker records.

All readers declare the message schema instead of inferring it, so a stream
can start on an empty folder and a batch never scans files to guess types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import times
from changeflow.functions.binding import bind
from changeflow.schemas import BROKER_RECORD_SCHEMA, LANDED_MESSAGE_SCHEMA, MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_subscription(spark: SparkSession, path: str, landed: bool = True) -> DataFrame:
    """Landed subscription messages as a batch, with the fixed message schema.

    With ``landed`` the subscriber's ``received_at`` column is kept too.
    """
    schema = LANDED_MESSAGE_SCHEMA if landed else MESSAGE_SCHEMA
    return spark.read.schema(schema).parquet(path)


def stream_subscription(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                        landed: bool = True) -> DataFrame:
    """Landed subscription messages as a stream over a folder of parquet files.

    The query's checkpoint records which files were processed, so a restart
    with the same checkpoint resumes the backlog after the last processed file.
    """
    schema = LANDED_MESSAGE_SCHEMA if landed else MESSAGE_SCHEMA
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def from_topic_start(messages: DataFrame, start: str) -> DataFrame:
    """Messages a topic reader started at ``start`` sees: published at or after it.

    The filter is on the publish time, so it reaches the parquet scan.
    """
    return messages.where(F.col("publish_time") >= times.instant_literal(start))


def in_publish_range(messages: DataFrame, start: str, end: str) -> DataFrame:
    """Messages published in the half-open range ``[start, end)``."""
    return messages.where((F.col("publish_time") >= times.instant_literal(start))
                          & (F.col("publish_time") < times.instant_literal(end)))


def read_broker_records(spark: SparkSession, path: str) -> DataFrame:
    """Broker records as a batch, with the broker record schema."""
    return spark.read.schema(BROKER_RECORD_SCHEMA).parquet(path)


def stream_broker_records(spark: SparkSession, folder: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records landed as parquet files, as a stream with the broker record schema."""
    reader = spark.readStream.schema(BROKER_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_broker_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                        starting_offsets: str = "earliest") -> DataFrame:
    """Records of a Kafka topic as a stream, with the broker record columns.

    Needs Spark's Kafka connector on the classpath.  ``starting_offsets``
    "latest" reads only records published after the query starts, as a
    topic reader does; the query's checkpoint keeps the position across
    restarts.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .option("includeHeaders", "true")
            .load()
            .select(*[f.name for f in BROKER_RECORD_SCHEMA.fields]))


def headers_to_attributes(headers: Column) -> Column:
    """Headers as an attribute map.

    Header values are decoded as UTF-8 with ill-formed bytes replaced by
    U+FFFD; headers with a null name or value are skipped; when a name
    repeats, its last remaining occurrence wins; null headers give an empty map.
    """
    kept = F.filter(F.coalesce(headers, F.array().cast(BROKER_RECORD_SCHEMA["headers"].dataType)),
                    lambda h: h["key"].isNotNull() & h["value"].isNotNull())
    # Keep an entry only when no later entry has the same name; ``slice``
    # takes the entries after position i (1-based start i + 2).
    last = F.filter(kept, lambda h, i: ~F.exists(
        F.slice(kept, i + 2, F.greatest(F.size(kept) - i - 1, F.lit(1))),
        lambda o: o["key"] == h["key"]))
    entries = F.transform(last, lambda h: F.struct(
        h["key"].alias("key"), F.make_valid_utf8(h["value"].cast("string")).alias("value")))
    return F.map_from_entries(entries)


def broker_records_to_messages(records: DataFrame) -> DataFrame:
    """Broker records as messages: value as body, headers as attributes, record time as element time.

    ``topic``, ``partition`` and ``offset`` identify each record; its key is not used.
    """
    # The map is read by many later columns; bind it so it is built once.
    mapped = bind(records, {"attributes": headers_to_attributes(F.col("headers"))})
    return mapped.select(
        "topic", "partition", "offset",
        F.col("value").alias("payload"),
        "attributes",
        F.col("timestamp").alias("publish_time"))


def broker_header_audit(records: DataFrame) -> DataFrame:
    """Per topic, records whose headers would lose or change information as a map."""
    h = F.col("headers")
    names = F.transform(h, lambda x: x["key"])
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(h.isNull()).alias("null_headers"),
        F.count_if(F.coalesce(F.size(F.array_distinct(names)) < F.size(names), F.lit(False)))
        .alias("repeated_names"),
        F.count_if(F.coalesce(F.exists(h, lambda x: x["value"].isNull()), F.lit(False)))
        .alias("null_values"),
        F.count_if(F.coalesce(F.exists(h, lambda x: ~F.is_valid_utf8(x["value"].cast("string"))),
                              F.lit(False))).alias("bad_utf8"))


# The readers and the header audit stated in SQL for DuckDB, as checks of the jobs.

READ_SUBSCRIPTION_SQL = """
SELECT message_id, payload, attributes, publish_time FROM messages
"""

READ_TOPIC_SQL = """
SELECT message_id, payload, attributes, publish_time FROM messages
WHERE publish_time >= TIMESTAMPTZ '2025-03-10 00:00:00+00'
"""

BROKER_HEADER_AUDIT_SQL = """
SELECT topic, count(*) AS records,
       count(*) FILTER (WHERE headers IS NULL) AS null_headers,
       count(*) FILTER (WHERE len(list_distinct(list_transform(headers, lambda h: h.key)))
                              < len(headers)) AS repeated_names,
       count(*) FILTER (WHERE list_bool_or(list_transform(headers, lambda h: h.value IS NULL)))
         AS null_values,
       count(*) FILTER (WHERE list_bool_or(list_transform(headers,
                              lambda h: h.value IS NOT NULL AND try(decode(h.value)) IS NULL)))
         AS bad_utf8
FROM broker_records GROUP BY topic
"""
