"""Work that Spark would do far more often, or far more slowly, than the rows need."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changeflow.functions import exact_json as X
from changeflow.functions import schema_check as S
from changeflow.plans.process import process_messages
from changeflow.sinks import rejects as RJ
from changeflow.sources import registry as G

from helpers import messages, utc
from test_checks import SCHEMA


def longest_methods(spark, df):
    """The bytes of the longest method that Spark compiles for each part of a plan."""
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    parts = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return [parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())]


def test_checked_messages_compile_into_methods_that_the_jvm_optimizes(spark):
    registered = spark.createDataFrame(
        [(f"demo:cdc.t{i}", json.dumps([*SCHEMA, {"name": f"more{i}", "type": "STRING", "mode": "NULLABLE"}]))
         for i in range(8)], "destination string, schema_json string") \
        .withColumns({"location": F.concat(F.lit("t/"), F.md5("destination"))})
    df = process_messages(messages(spark, [(1, "{}", {}, utc(2025, 3, 3))]), registry=G.load_registry(registered))
    sizes = longest_methods(spark, df.select("message_id", "valid", "serialized", "value", "outcome", "reason", "location"))
    # The JVM only interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) <= 8000


def test_many_folders_are_listed_by_few_tasks(spark, scratch):
    windows = spark.range(60).select(
        F.timestamp_seconds(F.col("id") * 60).alias("window_start"), F.timestamp_seconds(F.col("id") * 60 + 60).alias("window_end"),
        F.col("id").cast("string").alias("jsonPayload"), F.lit("m").alias("errorMessage"), F.lit("r").alias("errorStackTrace"))
    RJ.write_reject_files(windows, scratch, "b")
    spark.sparkContext.setJobGroup("listing", "listing")
    back = RJ.read_reject_files(spark, scratch)
    spark.sparkContext.setJobGroup("reading", "reading")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks < 60 for s in stages)
    assert back.count() == 60


def test_schemas_that_complete_envelopes_always_fit(spark):
    def fits(change):
        schema = json.loads(json.dumps(SCHEMA))
        change(schema)
        registered = spark.createDataFrame([("demo:cdc.t", "t", json.dumps(schema))],
                                           "destination string, location string, schema_json string")
        return S.fits_when_complete(G.load_registry(registered).schema_of("demo:cdc.t"))

    assert fits(lambda s: None)
    assert not fits(lambda s: s.pop(0))
    assert not fits(lambda s: s[0].update(type="INTEGER"))
    assert not fits(lambda s: s[5].update(mode="REQUIRED"))
    assert not fits(lambda s: s.append({"name": "other", "type": "STRING", "mode": "REQUIRED"}))


def test_only_texts_with_rare_values_are_marked(spark):
    # Made-up texts; the second member tells whether VARIANT changes a value that looks like this.
    texts = [("1.5", False), ("1e5", True), ("1.e5", False), ("9" * 38, False), ("9" * 39, True), ('"\\u00f1"', False),
             ('"\\ud83d\\ude00"', False), ('"\\ud83d"', True), ('"\\ude00"', True), ('"\\ud83dx\\ude00"', True), ("", False)]
    df = spark.createDataFrame(texts, "text string, rare boolean").select("text", "rare", X.changes_as_variant(F.col("text")).alias("found"))
    assert [r["text"] for r in df.collect() if r["rare"] != r["found"]] == []
