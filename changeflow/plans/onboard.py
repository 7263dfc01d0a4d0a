"""Tables for destinations that producers name but nobody registered.

Rows sent there are dead-lettered.  Once a table with a fitting schema is
registered, they can be retried like any other dead letter.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import config as C
from changeflow.functions import attributes as A
from changeflow.operators import failures as FL
from changeflow.operators import proposals as PR
from changeflow.plans.process import process_messages
from changeflow.plans.retry import retry_dead_letters
from changeflow.sinks.files import batch_id_of, latest_versions, read_batches, write_batch
from changeflow.sources.registry import flatten_destination_schemas, load_registry

DATA = "content.data"
# A table cannot store a record without fields, so such a record gets this one, which no row fills.
UNUSED = "_unused"
REGISTRATION_COLUMNS = ["destination", "schema_json", "location"]
ROUTING = [C.ATTR_PROJECT, C.ATTR_DATASET, C.ATTR_TABLE]


def schema_text(declared: list[tuple[str, str | None, str]]) -> str:
    """A table's schema as JSON, from its fields' paths, types and modes.

    A field without a type is a STRING.  Fields below one that is no record are left out.
    """
    top: dict = {"type": "RECORD", "fields": []}
    known: dict[str, dict | None] = {"": top}
    for path, kind, mode in sorted(declared, key=lambda f: f[0]):
        above = path.rpartition(".")[0]
        while above not in known:
            above = above.rpartition(".")[0]
        name, record = path[len(above) + 1:] if above else path, known[above]
        if record is None or record["type"] != "RECORD" or not name:
            known[path] = None
            continue
        known[path] = {"name": name, "type": kind or "STRING", "mode": mode}
        if kind == "RECORD":
            known[path]["fields"] = []
        record["fields"].append(known[path])
    for field in filter(None, known.values()):
        if field["type"] == "RECORD" and not field["fields"]:
            field["fields"].append({"name": UNUSED, "type": "STRING", "mode": "NULLABLE"})
    return json.dumps(top["fields"])


def shared_envelope(destinations: DataFrame) -> list[tuple[str, str, str]]:
    """Path, type and mode of the fields outside the data that every readable schema declares."""
    fields, _ = flatten_destination_schemas(destinations)
    counts = fields.where(~F.col("path").startswith(f"{DATA}.")).groupBy("path", "type", "mode").count()
    total = fields.select("destination").distinct().count()
    return [(r["path"], r["type"], r["mode"]) for r in counts.where(F.col("count") == total).collect()]


def register_new(spark: SparkSession, upserts: DataFrame, named: DataFrame, destinations: DataFrame,
                 folder: str) -> DataFrame:
    """Register a table for each destination in ``named`` that ``folder`` has none for; returns all that it holds.

    The data fields are those that the ``upserts`` sent there suggest.
    """
    kind = T.StructType([T.StructField(c, T.StringType()) for c in REGISTRATION_COLUMNS])
    envelope = shared_envelope(destinations)
    text = F.udf(lambda fields: schema_text(envelope + [(f"{DATA}.{f.path}", f.type, f.mode) for f in fields or []]))
    proposed = PR.propose_schemas(upserts).groupBy("destination").agg(
        F.collect_list(F.struct("path", "type", "mode")).alias("fields"))
    known = read_batches(spark, folder, "parquet", kind)
    new = named.join(known, "destination", "left_anti").join(proposed, "destination", "left").select(
        "destination", text("fields").alias("schema_json"),
        F.concat(F.lit("onboarded/"), F.substring(F.sha2("destination", 256), 1, 32)).alias("location"))
    write_batch(new, folder, "parquet", batch_id_of("registered", len(latest_versions(spark, folder))))
    return read_batches(spark, folder, "parquet", kind).select(*REGISTRATION_COLUMNS)


def onboard_destinations(spark: SparkSession, messages: DataFrame, destinations: DataFrame, root: str,
                         clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Register a table for every unregistered destination and append the rows that waited for it.

    Rows that lack a routing attribute name no destination and don't count.
    ``root`` is kept between runs: registrations stay as they are, and the ledger of
    retried dead letters keeps a repeated or interrupted run from appending a row twice.
    Returns, per table, its data fields and how many rows waited, were appended and refused.
    """
    unknown = (messages.withColumn("destination", A.destination(F.col("attributes")))
               .join(destinations.select("destination"), "destination", "left_anti").drop("destination"))
    valid = process_messages(unknown, clock).where("serialized")
    routed = valid.where(F.forall(F.array(*map(F.lit, ROUTING)), lambda name: F.col("attributes")[name].isNotNull()))
    registered = register_new(spark, valid.where(F.col("event") == F.lit(C.INTEGRATED)),
                              routed.select("destination").distinct(), destinations, f"{root}/registry")
    refused = routed.withColumns({"reason": F.lit(C.UNKNOWN_DESTINATION), "location": F.lit(None).cast("string")})
    letters = FL.build_dead_letters(FL.wrap_insert_errors(refused))
    rows = retry_dead_letters(spark, letters, load_registry(registered), root).groupBy("destination").agg(
        F.count("*").alias("waiting"), F.count_if("retried").alias("appended"), F.count_if(~F.col("retried")).alias("refused"))
    fields, _ = flatten_destination_schemas(registered)
    below = F.col("path").startswith(f"{DATA}.") & (F.col("name") != UNUSED)
    return (rows.join(fields.groupBy("destination").agg(F.count_if(below).alias("fields")), "destination")
            .select("destination", "fields", "waiting", "appended", "refused"))
