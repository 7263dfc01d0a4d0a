"""Envelope stage: classify, extract data, build content, route, serialize.

Input rows are valid, stamped messages (see :mod:`changeflow.operators.validate`).
The body is never consulted except for its ``data`` member; key, topic and
lineage fields come from the attributes only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow import config as C
from changeflow.functions import attributes as A
from changeflow.functions import exact_json as X
from changeflow.functions import strict_json as J
from changeflow.functions import times
from changeflow.operators.validate import PARSED

# Working column holding the data member as VARIANT.
DATA_VARIANT = "_data_v"
# Working column holding the ingest stamp, where the attribute map doesn't have it yet: building
# a map for each message takes longer than the rest of its metadata.
STAMP = "_stamp"
_NO_NULLS = {"ignoreNullFields": "true"}


def classify_changes(valid: DataFrame) -> DataFrame:
    """Add ``event_type`` (raw text) and ``event`` (INTEGRATED or DELETED)."""
    event_type = A.attr(F.col("attributes"), C.ATTR_EVENT_TYPE)
    return valid.withColumns({"event_type": event_type, "event": A.classify(event_type)})


def extract_data(valid: DataFrame) -> DataFrame:
    """Add ``has_data`` and ``data``: the body's ``data`` member as JSON text.

    JSON null gives the text ``null``; a missing member, a non-object root or
    a blank body give SQL null with ``has_data`` false.
    """
    data_v = J.member(F.col(PARSED), "data")
    return (valid.withColumn(DATA_VARIANT, data_v)
            .withColumns({"has_data": F.col(DATA_VARIANT).isNotNull(),
                          "data": data_text(F.col(DATA_VARIANT), F.col("payload_text"))}))


def data_text(data: Column, body: Column) -> Column:
    """The data member as JSON text, with the body's own spelling where VARIANT would change a value."""
    exact = X.restored(F.to_json(F.try_variant_get(J.parse(X.marked(body)), "$.data", "variant")))
    return F.when(data.isNotNull() & X.changes_as_variant(body), exact).otherwise(F.to_json(data))


def route_by_attributes(valid: DataFrame) -> DataFrame:
    """Add ``destination``: ``project:dataset.table`` from three attributes."""
    return valid.withColumn("destination", A.destination(F.col("attributes")))


def ingest_stamp(messages: DataFrame) -> Column:
    """The ingest stamp of each message: from its own column, or else from the attributes."""
    return F.col(STAMP) if STAMP in messages.columns else A.attr(F.col("attributes"), C.ATTR_INGEST)


def metadata(attributes: Column, status: Column, ingest: Column) -> Column:
    """Lineage metadata copied unchanged from the attributes, with the ingest stamp."""
    return F.struct(
        A.attr(attributes, C.ATTR_KEY).alias("key"),
        A.attr(attributes, C.ATTR_PROCESS_DATE).alias("processDate"),
        ingest.alias("ingestPubsub"),
        A.attr(attributes, C.ATTR_PROCESS_ID).alias("processId"),
        status.alias("status"),
    )


def build_content(valid: DataFrame) -> DataFrame:
    """Add ``content``: metadata and data for upserts, null for deletes."""
    df = valid if "event" in valid.columns else classify_changes(valid)
    df = df if "has_data" in df.columns else extract_data(df)
    content = F.when(
        F.col("event") == F.lit(C.INTEGRATED),
        F.struct(metadata(F.col("attributes"), F.col("event"), ingest_stamp(df)).alias("metadata"),
                 F.col("data").alias("data")))
    return df.withColumn("content", content)


def build_envelopes(valid: DataFrame, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Add the envelope fields: topic, key, event, publishTime, timestamp, content.

    Both processing stamps come from the one ``clock`` value, so a replayed
    batch produces equal envelopes.
    """
    df = build_content(valid)
    if "destination" not in df.columns:
        df = route_by_attributes(df)
    return df.withColumns({
        "topic": A.attr(F.col("attributes"), C.ATTR_TOPIC),
        "key": A.attr(F.col("attributes"), C.ATTR_KEY),
        "publishTime": F.lit(times.iso_millis_text(clock)),
        "timestamp": F.lit(times.millis_of(clock)).cast("long"),
    })


def envelope_json() -> Column:
    """Compact envelope JSON with null members left out.

    Everything but the data is rendered by one ``to_json``; the data text is
    spliced in behind the metadata as is, and appears (possibly as ``null``) exactly when the
    body had a data member.
    """
    upsert = F.col("content").isNotNull()
    metadata_only = F.when(upsert, F.struct(F.col("content.metadata").alias("metadata")))
    text = F.to_json(F.struct("topic", "key", "event", "publishTime", "timestamp",
                              metadata_only.alias("content")), _NO_NULLS)
    # The text of an upsert ends with the braces of its content and of the envelope.
    return F.when(upsert & F.col("has_data"), F.concat(
        F.substring(text, F.lit(1), F.length(text) - 2), F.lit(',"data":'), F.col("data"), F.lit("}}"))).otherwise(text)


def serialize_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``value``: the envelope as compact JSON text."""
    return envelopes.withColumn("value", envelope_json())


def process_changes(valid: DataFrame, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Valid, stamped messages to routed envelope JSON: ``destination`` and ``value``."""
    return serialize_envelopes(build_envelopes(route_by_attributes(valid), clock))
