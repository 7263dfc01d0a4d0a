"""Current state per entity from accepted changes.

Per (destination, key) the change with the greatest publish time wins, ties
going to the greater message id, then to the copy received last; an upsert's data becomes the state and a
delete removes the entity.  The winner is found with a ``max`` over a struct,
an aggregate Spark combines map-side, so a key with a large share of all
changes costs one partial row per task.  The result does not depend on the
order changes arrive in, so merging batch by batch equals merging all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import config as C
from changeflow.functions.json_fields import with_differences
from changeflow.sinks.files import read_batches, write_batch

STATE_COLUMNS = ["destination", "key", "message_id", "publish_time", "data"]
# The state keeps the winning change per entity, deletes included: a delete
# must stay as a marker so that an older upsert arriving later cannot bring
# the entity back.
STORED_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("destination", T.StringType()),
])
STORED_COLUMNS = STORED_SCHEMA.names
STATE = "state"
ENTITY = ["destination", "key"]


def winning_changes(changes: DataFrame) -> DataFrame:
    """The latest change per (destination, key), deletes included."""
    best = F.max(F.struct("publish_time", "message_id", "received_at", "event", "data")).alias("w")
    return changes.groupBy("destination", "key").agg(best).select("destination", "key", "w.*")


def merge_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Apply changes to a stored state: the latest change per entity wins.

    ``state`` has :data:`STORED_COLUMNS`; ``changes`` has those columns too.
    The result is the new stored state; :func:`current` gives the entities
    that exist.
    """
    merged = changes.select(*STORED_COLUMNS)
    if state is not None:
        merged = state.select(*STORED_COLUMNS).unionByName(merged)
    return winning_changes(merged).select(*STORED_COLUMNS)


def merge_into_store(spark: SparkSession, store: str, changes: DataFrame) -> DataFrame:
    """Merge changes into the state kept in a folder, one partition per destination; returns the state.

    The merged state is a new version beside the one it was made from, so an
    interrupted merge leaves the earlier state in place.
    """
    before = read_batches(spark, store, "parquet", STORED_SCHEMA, STATE)
    after = merge_changes(before, changes.where(F.col("key").isNotNull()))
    write_batch(after.hint("rebalance", "destination"), store, "parquet", STATE, ("destination",))
    return read_batches(spark, store, "parquet", STORED_SCHEMA, STATE)


def current(state: DataFrame) -> DataFrame:
    """Entities whose latest change is an upsert, with that change's data."""
    return state.where(F.col("event") == F.lit(C.INTEGRATED)).select(*STATE_COLUMNS)


def _each_change(changes: DataFrame, slot: str) -> DataFrame:
    """Every change of an entity once, its copy received last, with its time slot."""
    last = F.max(F.struct("received_at", "event", "data")).alias("last")
    return (changes.where(F.col("key").isNotNull()).groupBy(*ENTITY, "message_id", "publish_time").agg(last)
            .withColumn("slot", F.date_trunc(slot, "publish_time")))


def change_history(changes: DataFrame, slot: str = "hour") -> DataFrame:
    """Every version of every entity: its data, ``valid_from`` and ``valid_to`` (null while current).

    A version lasts until the entity's next change; a delete ends one and starts
    none.  Copies of a change count once, as received last.  Changes are ordered
    within time slots, and each slot learns when the next one starts, so an
    entity with a large share of all changes is spread over its slots.
    """
    entity, once = ENTITY, _each_change(changes, slot)
    within = Window.partitionBy(*entity, "slot").orderBy("publish_time", "message_id")
    starts = once.groupBy(*entity, "slot").agg(F.min("publish_time").alias("start"))
    after = starts.select(*entity, "slot", F.lead("start").over(
        Window.partitionBy(*entity).orderBy("slot")).alias("after"))
    return (once.withColumn("next", F.lead("publish_time").over(within)).join(after, [*entity, "slot"])
            .where(F.col("last.event") == F.lit(C.INTEGRATED))
            .select(*entity, "message_id", F.col("publish_time").alias("valid_from"),
                    F.coalesce("next", "after").alias("valid_to"), "last.data"))


def changed_fields(changes: DataFrame, slot: str = "hour") -> DataFrame:
    """Every field that differs between an upsert and the upsert right before it.

    ``path`` is the field's JSON Pointer within the data; ``old_value`` and
    ``new_value`` are JSON texts, null where there was no such field.  First versions and
    versions after a delete give no rows.  As in :func:`change_history`, each
    slot is ordered by itself and takes over the last change of the one before.
    """
    once, order = _each_change(changes, slot), ["publish_time", "message_id"]
    ends = once.groupBy(*ENTITY, "slot").agg(F.max(F.struct(*order, "last")).alias("end"))
    before = ends.select(*ENTITY, "slot", F.lag("end.last").over(
        Window.partitionBy(*ENTITY).orderBy("slot")).alias("before"))
    previous = F.lag("last").over(Window.partitionBy(*ENTITY, "slot").orderBy(*order))
    pairs = once.withColumn("previous", previous).join(before, [*ENTITY, "slot"]) \
        .withColumn("previous", F.coalesce("previous", "before"))
    upserts = (F.col("last.event") == F.lit(C.INTEGRATED)) & (F.col("previous.event") == F.lit(C.INTEGRATED))
    differ = pairs.where(upserts & ~F.col("last.data").eqNullSafe(F.col("previous.data")))
    return with_differences(differ.select(*ENTITY, "message_id", F.col("publish_time").alias("changed_at"),
                                          F.col("previous.data").alias("old"), F.col("last.data").alias("new")))
