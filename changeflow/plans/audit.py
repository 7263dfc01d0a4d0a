"""Proof that what was published is stored: three sinks compared as multisets.

Publishing does not wait for the tables, so an interrupted run can leave them
apart.  Records have no id in common; they are compared by a fingerprint of
what a table keeps of an envelope, and by how often each one occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import schema_check as S
from changeflow.functions import strict_json as J
from changeflow.operators.history import destination_of_error_table
from changeflow.operators.rows import ROOT
from changeflow.plans.ingest import IngestTargets
from changeflow.sinks import dead_letters as DL
from changeflow.sinks import tables as TB
from changeflow.sinks.files import BATCH, latest_versions, read_batches
from changeflow.sources.registry import Registry

PLACE = [BATCH, "destination", "row"]


def fingerprint(columns: list[Column]) -> Column:
    """128 bits that tell rows apart."""
    return F.md5(F.to_json(F.struct(*columns)).cast("binary"))


def with_row(envelopes: DataFrame, registry: Registry) -> DataFrame:
    """Add ``row``: the fingerprint of the table row that the envelope in ``value`` makes, as its table types it.

    Envelopes for tables that don't exist have the fingerprint of their text.
    """
    row = F.md5(F.col("value").cast("binary"))
    for key, destinations in registry.destinations.items():
        row = F.when(F.col("destination").isin(*destinations),
                     fingerprint(S.typed_row(ROOT, registry.schemas[key]))).otherwise(row)
    return envelopes.withColumn(ROOT, J.parse(F.col("value"))).withColumn("row", row).drop(ROOT)


def published_rows(spark: SparkSession, registry: Registry, targets: IngestTargets) -> DataFrame:
    """How many published envelopes there are per batch, destination and table row.

    Published records don't name their destination, so each staged envelope is
    looked up among its batch's records.  Where destinations share an envelope
    and some records are lacking, the first ones by name count as published.
    """
    folders = latest_versions(spark, targets.staging).values()
    staged = spark.read.option("basePath", targets.staging).parquet(*folders).where("valid and value is not null")
    text = F.md5(F.col("value").cast("binary")).alias("text")
    expected = (with_row(staged.select(F.col(BATCH).cast("string"), "destination", "value"), registry)
                .groupBy(*PLACE, text).agg(F.count("*").alias("n")))
    records = read_batches(spark, targets.output, "text", T.StructType([T.StructField("value", T.StringType())]))
    found = records.groupBy(BATCH, text).agg(F.count("*").alias("found"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy(BATCH, "text").orderBy("destination", "row")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.coalesce("found", F.lit(0)) - earlier
    return (expected.join(found, [BATCH, "text"], "left")
            .withColumn("published", F.greatest(F.lit(0), F.least("n", left)))
            .groupBy(*PLACE).agg(F.sum("published").alias("published")))


def audit_published(spark: SparkSession, registry: Registry, targets: IngestTargets) -> DataFrame:
    """Per batch and destination: published envelopes, and those that table, error table or neither hold.

    All counts come from the sinks as they are now.  A row in two places counts
    as in the table.
    """
    stored = []
    for d in registry.registered():
        table = TB.read_table(spark, registry, targets.warehouse, d)
        row = fingerprint([F.col(S.ident(f.name)) for f in registry.schema_of(d)])
        stored.append(table.select(BATCH, F.lit(d).alias("destination"), row.alias("row"), F.lit(1).alias("in_table")))
    refused = with_row(DL.read_dead_letters(spark, targets.dead_letters).select(
        BATCH, destination_of_error_table(F.col(DL.ERROR_TABLE)).alias("destination"),
        F.col("payloadString").alias("value")), registry)
    counts = published_rows(spark, registry, targets)
    for part in [*stored, refused.select(*PLACE, F.lit(1).alias("refused"))]:
        counts = counts.unionByName(part, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    held = F.least("published", "in_table")
    also = F.least(F.col("published") - held, "refused")
    return (counts.groupBy(*PLACE).agg(*map(total, ("published", "in_table", "refused")))
            .select(BATCH, "destination", "published", held.alias("in_table"), also.alias("refused"),
                    (F.col("published") - held - also).alias("missing"))
            .groupBy(BATCH, "destination").agg(*map(total, ("published", "in_table", "refused", "missing"))))
