"""Publishing envelopes to the output folder (the file form of the output topic).

Only the envelope text is published: no destination, attributes or id.  A
broker target would use ``format("kafka")`` with the same ``value`` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.sinks.files import read_batches, write_batch

# How many envelopes of a batch were sent to a broker, and the sum of their hashes.
_SENT = T.StructType([T.StructField("envelopes", T.LongType()), T.StructField("hashes", T.StringType())])


def publish_envelopes(envelopes: DataFrame, target: str, batch_id: str) -> None:
    """Write every envelope's ``value`` as one text record of the batch."""
    if not target:
        raise ValueError("an output target is required")
    write_batch(envelopes.select("value"), target, "text", batch_id)


def publish_to_kafka(envelopes: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish every envelope's ``value`` to a Kafka topic (at least once).

    Needs Spark's Kafka connector on the classpath.  A broker cannot replace
    records, see :func:`send_once`.
    """
    (envelopes.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def send_once(envelopes: DataFrame, ledger: str, batch_id: str, send: Callable[[DataFrame], None]) -> bool:
    """Hand a batch's envelopes to ``send``, unless the ledger shows that these very ones were sent; tells if it did.

    A batch is entered once all of it is sent.  So a replay after that sends
    nothing, one that was interrupted before sends everything again, and so
    does a batch whose envelopes have changed.
    """
    spark = envelopes.sparkSession
    contents = envelopes.agg(F.count("*").alias("envelopes"), F.coalesce(
        F.sum(F.xxhash64("value").cast("decimal(38,0)")), F.lit(0)).cast("string").alias("hashes")).first()
    if contents in read_batches(spark, ledger, "parquet", _SENT, batch_id).select(*_SENT.names).collect():
        return False
    send(envelopes)
    write_batch(spark.createDataFrame([contents], _SENT), ledger, "parquet", batch_id)
    return True


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The published records, one ``value`` per record."""
    return read_batches(spark, target, "text", T.StructType([T.StructField("value", T.StringType())])) \
        .select("value")
