"""Retrying dead letters: rows that a table refused once and would accept now.

Stored dead letters have no id, and some are exact copies.  A ledger keeps how
many rows of each content were retried, so a later retry takes up only what is
new, whatever the registry says by then, and never takes a row back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import strict_json as J
from changeflow.operators import history as H
from changeflow.operators import rows as R
from changeflow.sinks import tables as TB
from changeflow.sinks.files import batch_id_of, latest_versions, read_batches, write_batch
from changeflow.sources.registry import Registry

CONTENT = ["error_table", "timestamp", "payloadString", "errorMessage", "stacktrace"]
LEDGER = T.StructType([T.StructField("content", T.StringType()), T.StructField("copies", T.LongType())])


def content_id() -> Column:
    """128 bits that name a stored row's content."""
    return F.md5(F.to_json(F.struct(*CONTENT), {"ignoreNullFields": "false"}).cast("binary"))


def retry_dead_letters(spark: SparkSession, error_records: DataFrame, registry: Registry, root: str) -> DataFrame:
    """Append stored dead letters that the registry accepts now to their tables, each once; returns all with ``retried``.

    ``root`` is kept between retries: it holds the tables (``warehouse``) and the
    ledger.  Rows are appended first and entered in the ledger last.  A retry that
    was interrupted in between runs again under the same name, and so replaces
    the rows that it had appended.
    """
    ledger = f"{root}/ledger"
    batch = batch_id_of("retry", len(latest_versions(spark, ledger)))
    known = read_batches(spark, ledger, "parquet", LEDGER).groupBy("content").agg(F.sum("copies").alias("done"))
    contents = (error_records.withColumn("content", content_id()).groupBy("content", *CONTENT)
                .agg(F.count("*").alias("stored")).join(known, "content", "left")
                .withColumn("copies", F.col("stored") - F.coalesce("done", F.lit(0))).where("copies > 0"))
    due = H.recheck_dead_letters(contents, registry, "payloadString", "content", "copies").where("accepted")
    columns = ["destination", "payloadString", "content", "copies"]
    due = spark.read.schema(due.select(*columns).schema).parquet(
        write_batch(due.select(*columns), f"{root}/due", "parquet", batch))
    each = due.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    TB.write_routed_tables(each.withColumn(R.ROOT, J.parse(J.strip_bom(F.col("payloadString")))), registry,
                           f"{root}/warehouse", batch)
    write_batch(due.select(*LEDGER.names), ledger, "parquet", batch)
    retried = read_batches(spark, ledger, "parquet", LEDGER).select("content", F.lit(True).alias("retried")).distinct()
    return (error_records.withColumn("content", content_id()).join(retried, "content", "left")
            .select("error_table", "timestamp", "payloadString",
                    H.destination_of_error_table(F.col("error_table")).alias("destination"),
                    F.coalesce("retried", F.lit(False)).alias("retried")))
