"""Table-level jobs: each reads the input tables from a folder and returns a DataFrame.

Every function takes the Spark session and the folder holding the input
tables (``messages``, ``broker_records``, ``destinations``,
``error_records``, one parquet each), plus keyword parameters with the
job's defaults.  Jobs that write (sinks, the whole ingestion) create a fresh
run folder under the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import config as C
from changeflow import storage
from changeflow.functions import attributes as A
from changeflow.functions import strict_json as J
from changeflow.functions import times
from changeflow.operators import failures as FL
from changeflow.operators import proposals as PR
from changeflow.operators import reports as RP
from changeflow.operators import rows as R
from changeflow.operators import state as ST
from changeflow.operators import history as H
from changeflow.operators import windows as W
from changeflow.plans import audit as AU
from changeflow.plans import ingest as IG
from changeflow.plans import onboard as OB
from changeflow.plans import retry as RT
from changeflow.plans.process import outcomes, process_messages
from changeflow.sinks import dead_letters as DL
from changeflow.sinks import publish as PB
from changeflow.sinks import rejects as RJ
from changeflow.sinks import tables as TB
from changeflow.sinks.files import batch_id_of, run_concurrently
from changeflow.sources import messages as M
from changeflow.sources import registry as G


# ---------------------------------------------------------------- inputs

def messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.read_subscription(spark, storage.table_path(tables_dir, "messages"))


def registry_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.read_registry(spark, storage.table_path(tables_dir, "destinations"))


_REGISTRIES: dict[tuple, G.Registry] = {}


def registry(spark: SparkSession, tables_dir: str) -> G.Registry:
    """The loaded registry, reused while the registry file stays the same."""
    path = storage.table_path(tables_dir, "destinations")
    key = (id(spark.sparkContext), path) + storage.file_version(spark, path)
    if key not in _REGISTRIES:
        _REGISTRIES[key] = G.load_registry(registry_table(spark, tables_dir))
    return _REGISTRIES[key]


def _processed(spark, tables_dir, clock=C.DEFAULT_CLOCK, checked=False):
    reg = registry(spark, tables_dir) if checked else None
    return process_messages(messages_table(spark, tables_dir), clock, reg)


def _valid(spark, tables_dir, clock=C.DEFAULT_CLOCK, checked=False):
    return _processed(spark, tables_dir, clock, checked).where(F.col("valid"))


def _with_registered(spark, tables_dir, df):
    known = registry_table(spark, tables_dir).select("destination", F.lit(True).alias("registered")).distinct()
    return df.join(known, "destination", "left").withColumn("registered", F.coalesce("registered", F.lit(False)))


# ---------------------------------------------------------------- validation

def split_valid_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict JSON validity of every message body, with a reason code when invalid."""
    p = _processed(spark, tables_dir)
    return p.select("message_id", "valid", F.col("reject_reason").alias("reason"), "payload_text")


def stamp_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes of valid messages with ingestPubsub set to the publish time."""
    return _valid(spark, tables_dir).select("message_id", "attributes")


def build_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject records of invalid messages."""
    p = _processed(spark, tables_dir).where(~F.col("valid"))
    return p.select("message_id", "publish_time", "jsonPayload", "errorMessage", "errorStackTrace")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason code."""
    return RP.reject_reason_counts(_processed(spark, tables_dir))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stage counts of a run over all messages."""
    return RP.stage_counts(_processed(spark, tables_dir))


def rejects_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and rejects per producer topic attribute."""
    return RP.rejects_by_topic(_processed(spark, tables_dir))


def attribute_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute names, how many messages carry each, and distinct values."""
    return RP.attribute_profile(messages_table(spark, tables_dir))


# ---------------------------------------------------------------- envelopes

def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert or delete per valid message, from its raw eventType."""
    return _valid(spark, tables_dir).select("message_id", "event_type", "event")


def extract_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data member of each valid body, as JSON text."""
    return _valid(spark, tables_dir).select("message_id", "has_data", "data")


def build_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage metadata and data carried by upserts."""
    return _valid(spark, tables_dir).select("message_id", "event", "content")


def build_envelopes(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """The change envelope of every valid message with its destination."""
    return _valid(spark, tables_dir, clock).select(
        "message_id", "destination", "topic", "key", "event", "publishTime", "timestamp", "content")


def route_by_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination text of each valid message and whether it is registered."""
    v = _with_registered(spark, tables_dir, _valid(spark, tables_dir))
    return v.select("message_id", "destination", "registered")


def serialize_envelopes(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Compact envelope JSON of every valid message."""
    return _valid(spark, tables_dir, clock).select("message_id", "destination", "value")


def process_changes(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Routed envelope JSON of every valid message, in one step."""
    return _valid(spark, tables_dir, clock).select("message_id", "destination", "value")


def destination_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts and deletes per destination table, registered or not."""
    return RP.destination_event_counts(_valid(spark, tables_dir))


def event_type_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each raw eventType text was classified."""
    return RP.event_type_audit(_valid(spark, tables_dir))


def missing_key_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages without a key attribute, per destination."""
    return RP.missing_key_messages(_valid(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once, per destination."""
    # Only the attributes are needed: no body is parsed.
    msgs = messages_table(spark, tables_dir)
    return RP.redelivery_report(msgs.withColumn("destination", A.destination(F.col("attributes"))))


def hot_keys_by_destination(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k keys with most valid messages in each destination."""
    return RP.hot_keys_by_destination(_valid(spark, tables_dir), k)


def approx_distinct_keys_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct entity keys per destination."""
    return RP.approx_distinct_keys_by_destination(_valid(spark, tables_dir))


def unknown_destination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations producers name that the registry lacks."""
    v = _with_registered(spark, tables_dir, _valid(spark, tables_dir))
    return RP.unknown_destination_counts(v)


def propose_destination_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table schema for every destination that producers name, from the data they send."""
    upserts = _valid(spark, tables_dir).where(F.col("event") == F.lit(C.INTEGRATED))
    return PR.propose_schemas(upserts)


# ---------------------------------------------------------------- windows

def _kept_rejects(spark, tables_dir, minutes, folder):
    """The rejects in their windows, kept in a folder: several writes would parse every message again for each."""
    rejects = RP.windowed(_processed(spark, tables_dir).where(~F.col("valid")), minutes).select(
        "message_id", "publish_time", "received_at", "window_start", "window_end",
        "jsonPayload", "errorMessage", "errorStackTrace")
    rejects.write.parquet(folder)
    return spark.read.schema(rejects.schema).parquet(folder)


def window_rejects(spark: SparkSession, tables_dir: str,
                   minutes: int = C.DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """Rejects in tumbling event-time windows."""
    rejects = _processed(spark, tables_dir).where(~F.col("valid"))
    return RP.windowed(rejects, minutes).select(
        "window_start", "window_end", "message_id", "jsonPayload", "errorMessage", "errorStackTrace")


def reject_counts_by_window(spark: SparkSession, tables_dir: str,
                            minutes: int = C.DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """Messages and rejects per tumbling window of publish time."""
    return RP.reject_counts_by_window(_processed(spark, tables_dir), minutes)


def late_rejects_by_window(spark: SparkSession, tables_dir: str,
                           minutes: int = C.DEFAULT_WINDOW_MINUTES, delay_minutes: int = 0) -> DataFrame:
    """Rejects per window and those arriving after event time passed the window's end."""
    msgs = messages_table(spark, tables_dir)
    return W.late_rejects_by_window(process_messages(msgs), minutes, delay_minutes, arrivals=msgs)


# ---------------------------------------------------------------- rows and failures

def flatten_destination_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared field of every registered table, with path, type, mode, depth."""
    fields, _ = G.flatten_destination_schemas(registry_table(spark, tables_dir))
    return fields.select("destination", "path", "type", "mode", "depth")


def invalid_destination_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows whose schema cannot be read, with the problem found."""
    _, invalid = G.flatten_destination_schemas(registry_table(spark, tables_dir))
    return invalid


def keep_original(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Routed envelopes with their original destination and text carried along."""
    v = R.keep_original(_valid(spark, tables_dir, clock))
    return v.select("message_id", "original_destination", "original_value", "current",
                    "error_message", "stacktrace")


def json_to_rows(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Whether each routed envelope text converts to a table row."""
    v = R.json_to_rows(_valid(spark, tables_dir, clock).select("message_id", "destination", "value"))
    return v.select("message_id", "destination", "converted", "reason")


def check_rows(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Rows their destination table accepts or refuses, with reason and field."""
    v = _valid(spark, tables_dir, clock, checked=True)
    return v.select("message_id", "destination", "accepted",
                    F.col("check_reason").alias("reason"), "location")


def check_rows_of_many_tables(messages: DataFrame, destinations: DataFrame, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """The rows that tables accept or refuse, where ``destinations`` may register thousands of schemas."""
    valid = process_messages(messages, clock).where("valid")
    return R.check_rows_of_many_tables(valid, destinations).select(
        "message_id", "destination", "accepted", "reason", "location")


def _refused(spark, tables_dir, clock):
    v = _valid(spark, tables_dir, clock, checked=True).where(~F.col("accepted"))
    return FL.wrap_insert_errors(v.withColumn("reason", F.col("check_reason")))


def wrap_insert_errors(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Refused rows in the failure-carrier shape."""
    return _refused(spark, tables_dir, clock).select(
        "message_id", "destination", "payload", "error_message", "stacktrace")


def _failures(spark, tables_dir, clock):
    # One pass: each envelope is converted from its text and checked, and is
    # at most one kind of failure.
    checked = R.json_to_rows(_valid(spark, tables_dir, clock, checked=True))
    return FL.failures_of(checked).select(
        "message_id", "publish_time", "kind", "destination", "payload", "error_message", "stacktrace")


def union_failures(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Conversion failures and refused inserts in one collection."""
    return _failures(spark, tables_dir, clock).select(
        "message_id", "kind", "destination", "payload", "error_message")


def build_dead_letters(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Dead-letter rows for the error table of each failure's destination."""
    d = FL.build_dead_letters(_failures(spark, tables_dir, clock))
    return d.select("message_id", "error_table", "timestamp", "payloadString", "payloadBytes",
                    "attributes", "errorMessage", "stacktrace")


def failures_by_topic(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Refused inserts per envelope topic as failsRecord_<topic> counters."""
    return RP.failures_by_topic(_valid(spark, tables_dir, clock, checked=True))


def dead_letter_counts_by_reason(spark: SparkSession, tables_dir: str,
                                 clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Dead-lettered rows per error table and reason."""
    return RP.dead_letter_counts_by_reason(_valid(spark, tables_dir, clock, checked=True))


def refusals_by_field(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Refused rows per destination, reason and offending field."""
    return RP.refusals_by_field(_valid(spark, tables_dir, clock, checked=True))


def publish_append_reconciliation(spark: SparkSession, tables_dir: str,
                                  clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Published envelopes against appended and dead-lettered rows, per destination."""
    return RP.publish_append_reconciliation(_valid(spark, tables_dir, clock, checked=True))


def latest_change_per_key(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK,
                          store: str | None = None) -> DataFrame:
    """Current state per destination and key after merging all accepted changes.

    With a ``store`` kept between runs, the changes are merged into its state.
    """
    changes = _valid(spark, tables_dir, clock, checked=True).where(F.col("accepted"))
    store = store or storage.new_run_dir(spark, "state")
    return ST.current(ST.merge_into_store(spark, store, changes))


def current_state_snapshot(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK,
                           store: str | None = None) -> DataFrame:
    """The stored state, delete markers included, after merging each day's arrivals in turn."""
    store = store or storage.new_run_dir(spark, "snapshot")
    accepted = _valid(spark, tables_dir, clock, checked=True).where(F.col("accepted"))
    accepted.select(*ST.STORED_COLUMNS, times.utc_date(F.col("received_at")).cast("string").alias("day")) \
        .write.partitionBy("day").parquet(f"{store}/changes")
    changes = spark.read.parquet(f"{store}/changes")
    state = None
    for day in sorted(str(r["day"]) for r in changes.select("day").distinct().collect()):
        state = ST.merge_into_store(spark, f"{store}/state", changes.where(F.col("day") == day))
    state = state if state is not None else changes
    deleted = F.col("event") == F.lit(C.DELETED)
    return state.select("destination", "key", "message_id", "publish_time", deleted.alias("deleted"),
                        F.when(~deleted, F.col("data")).alias("data"))


def _kept_changes(spark, tables_dir, clock, label):
    """The accepted changes, kept in a folder: a history looks at them several times and would check every row again."""
    changes = _valid(spark, tables_dir, clock, checked=True).where(F.col("accepted")).select(*ST.STORED_COLUMNS)
    folder = storage.new_run_dir(spark, label)
    changes.write.parquet(folder)
    return spark.read.schema(changes.schema).parquet(folder)


def change_history_per_key(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """What each entity's data was, from when until when, from all accepted changes."""
    return ST.change_history(_kept_changes(spark, tables_dir, clock, "change-history"))


def field_changes(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Which data fields each new version of an entity changed, from which value to which."""
    return ST.changed_fields(_kept_changes(spark, tables_dir, clock, "field-changes"))


def onboard_destinations(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK,
                         target: str | None = None) -> DataFrame:
    """Ingest all messages, then give every unregistered destination a table and append the rows that waited.

    With a ``target`` folder kept between runs, a later run appends only what is new.
    """
    # Producers may send fields whose names differ in case only.
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    target = target or storage.new_run_dir(spark, "onboard")
    _staged_run(session, tables_dir, "onboard", clock, root=target)
    return OB.onboard_destinations(session, messages_table(session, tables_dir),
                                   registry_table(session, tables_dir), target, clock)


# ---------------------------------------------------------------- dead-letter history

def _error_records(spark, tables_dir):
    return spark.read.parquet(storage.table_path(tables_dir, "error_records"))


def dead_letter_history_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dead-letter volume per error table, refused inserts against conversion failures."""
    return H.history_by_day(_error_records(spark, tables_dir))


def dead_letter_history_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dead-letter rows per warehouse error reason and field location."""
    return H.history_reasons(_error_records(spark, tables_dir))


def dead_letter_history_failures_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused-insert counters per topic over the stored dead-letter rows."""
    return H.history_failures_by_topic(_error_records(spark, tables_dir))


def dead_letter_age(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """How long stored dead letters have waited, per error table and reason."""
    return H.waits_by_reason(_error_records(spark, tables_dir), clock)


def recheck_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dead-letter payloads checked against the current registry."""
    return H.recheck_dead_letters(_error_records(spark, tables_dir), registry(spark, tables_dir))


def dead_letter_retry(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append stored dead letters that the registry now accepts to their tables, and mark them.

    With a ``target`` folder kept between runs, a later retry takes up only rows
    that were not retried before.
    """
    return RT.retry_dead_letters(spark, _error_records(spark, tables_dir), registry(spark, tables_dir),
                                 target or storage.new_run_dir(spark, "retry"))


# ---------------------------------------------------------------- sources

def read_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed subscription messages with the fixed message schema."""
    return messages_table(spark, tables_dir).select(*M.MESSAGE_COLUMNS)


def read_topic(spark: SparkSession, tables_dir: str, start: str = C.DEFAULT_TOPIC_START) -> DataFrame:
    """Messages a topic reader started at ``start`` would see."""
    return M.from_topic_start(messages_table(spark, tables_dir), start).select(*M.MESSAGE_COLUMNS)


def _broker(spark, tables_dir):
    return M.read_broker_records(spark, storage.table_path(tables_dir, "broker_records"))


def read_broker_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records turned into messages."""
    return M.broker_records_to_messages(_broker(spark, tables_dir))


def broker_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records whose headers would lose information as an attribute map."""
    return M.broker_header_audit(_broker(spark, tables_dir))


# ---------------------------------------------------------------- sinks

def publish_envelopes(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK,
                      target: str | None = None) -> DataFrame:
    """Publish every envelope to a folder and read the records back."""
    target = target or storage.new_run_dir(spark, "publish") + "/published"
    PB.publish_envelopes(_valid(spark, tables_dir, clock), target, "run")
    return PB.read_published(spark, target)


def _staged_run(spark, tables_dir, label, clock, minutes=C.DEFAULT_WINDOW_MINUTES, messages=None,
                batch_id="run", root=None, reg=None):
    reg = reg or registry(spark, tables_dir)
    targets = IG.IngestTargets.under(root or storage.new_run_dir(spark, label))
    msgs = messages if messages is not None else messages_table(spark, tables_dir)
    out = IG.run_ingest_batch(spark, msgs, reg, targets, batch_id, clock, minutes)
    return reg, targets, out


def write_routed_tables(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Append accepted rows to their tables; per destination, the rows the table gained."""
    reg, targets, _ = _staged_run(spark, tables_dir, "tables", clock)
    counts = None
    for d in reg.registered():
        part = (TB.read_table(spark, reg, targets.warehouse, d)
                .agg(F.count(F.lit(1)).alias("appended"),
                     F.count_if(F.col("event") == C.INTEGRATED).alias("integrated"),
                     F.count_if(F.col("event") == C.DELETED).alias("deleted"))
                .select(F.lit(d).alias("destination"), "*"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def table_row_versions(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Append each day's arrivals twice, at noon and at its end, and list the versions that the tables store."""
    reg, root = registry(spark, tables_dir), storage.new_run_dir(spark, "versions")
    day, noon = times.utc_date(F.col("received_at")), F.lit(43_200_000_000)
    accepted = _valid(spark, tables_dir, clock, checked=True).where("accepted").select(
        "value", "destination", day.cast("string").alias("day"),
        (F.pmod(F.unix_micros("received_at"), F.lit(86_400_000_000)) < noon).alias("morning"))
    accepted.write.partitionBy("day", "destination").parquet(f"{root}/accepted")
    rows = spark.read.schema(accepted.schema).parquet(f"{root}/accepted").withColumn(R.ROOT, J.parse(F.col("value")))

    def append_twice(name: str) -> None:
        arrived = rows.where(F.col("day") == name)
        for part in (arrived.where("morning"), arrived):
            TB.write_routed_tables(part, reg, f"{root}/warehouse", name, reg.registered())

    days = sorted(r["day"] for r in rows.select("day").distinct().collect())
    run_concurrently([lambda name=name: append_twice(name) for name in days], workers=3)
    return TB.stored_versions(spark, reg, f"{root}/warehouse").withColumn("batch", F.col("batch").cast("date"))


def published_envelope_audit(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Ingest each day's arrivals as a batch, then compare what was published with what is stored."""
    reg, targets = registry(spark, tables_dir), IG.IngestTargets.under(storage.new_run_dir(spark, "audit"))
    msgs = messages_table(spark, tables_dir)
    days = [str(r[0]) for r in msgs.select(times.utc_date(F.col("received_at"))).distinct().collect()]
    start = lambda day: times.instant_literal(f"{day}T00:00:00Z")
    arrived = lambda day: msgs.where((F.col("received_at") >= start(day))
                                     & (F.col("received_at") < start(day) + F.expr("interval 24 hours")))
    run_concurrently([lambda day=day: IG.run_ingest_batch(spark, arrived(day), reg, targets, day, clock)
                      for day in sorted(days)], workers=4)
    return AU.audit_published(spark, reg, targets).withColumn("batch", F.col("batch").cast("date"))


def table_values(spark: SparkSession, tables_dir: str, destinations: DataFrame,
                 clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Fill the tables of a registry that may change in between, and count each field's values.

    ``destinations`` is a registry table that can hold a destination several
    times, with a ``registered_at`` each.  Every message is checked and written
    under the schema that held when it was received; the tables are then read
    whole under the latest one.
    """
    reg, targets, _ = _staged_run(spark, tables_dir, "table-values", clock, reg=G.load_timed_registry(destinations))
    parts = [TB.count_values(TB.read_table(spark, reg, targets.warehouse, d), reg.schema_of(name))
             .select(F.lit(d).alias("destination"), "*") for d, name in reg.latest().items()]
    return reduce(DataFrame.unionByName, parts)


def write_dead_letter_tables(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK) -> DataFrame:
    """Append dead-letter rows to their error tables and count them back."""
    _, targets, _ = _staged_run(spark, tables_dir, "dead-letters", clock)
    return DL.read_dead_letters(spark, targets.dead_letters).groupBy("error_table").agg(
        F.count(F.lit(1)).alias("rows"))


def write_reject_files(spark: SparkSession, tables_dir: str,
                       minutes: int = C.DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """Write rejects as Avro files per window and read them back."""
    root = storage.new_run_dir(spark, "rejects")
    path = f"{root}/rejects"
    RJ.write_reject_files(_kept_rejects(spark, tables_dir, minutes, f"{root}/found"), path, "run")
    return RJ.read_reject_files(spark, path).drop("batch")


def reject_file_history(spark: SparkSession, tables_dir: str, minutes: int = C.DEFAULT_WINDOW_MINUTES,
                        path: str | None = None, split: str = "2025-03-10T00:00:00Z") -> DataFrame:
    """Reject files of three runs under one path, read back with the name of the run.

    The runs take the messages received before ``split``, those since, and all
    of them; the first then runs again and replaces its own files only.
    """
    root = storage.new_run_dir(spark, "reject-history")
    path = path or f"{root}/rejects"
    rejects = _kept_rejects(spark, tables_dir, minutes, f"{root}/found")
    early = F.col("received_at") < times.instant_literal(split)
    for run, part in (("early", early), ("late", ~early), ("again", F.lit(True)), ("early", early)):
        RJ.write_reject_files(rejects.where(part), path, batch_id_of(run, 0))
    back = RJ.read_reject_files(spark, path)
    return back.select(F.regexp_replace("batch", "-[0-9]+$", "").alias("run"), "window_start", "window_end",
                       "jsonPayload", "errorMessage", "errorStackTrace")


def compact_reject_files(spark: SparkSession, tables_dir: str,
                         minutes: int = C.DEFAULT_WINDOW_MINUTES, batches: int = 3) -> DataFrame:
    """Reject files written in several batches, compacted to one file per window, read back."""
    root = storage.new_run_dir(spark, "compact")
    rejects = _kept_rejects(spark, tables_dir, minutes, f"{root}/found")
    # Split by message id into batches, as successive runs would write them.
    for b in range(batches):
        part = rejects.where(F.pmod(F.xxhash64("message_id"), F.lit(batches)) == b)
        RJ.write_reject_files(part, f"{root}/rejects", f"b{b}")
    RJ.compact_reject_files(spark, f"{root}/rejects", f"{root}/compacted")
    return RJ.read_rejects(spark, f"{root}/rejects", f"{root}/compacted")


def append_dead_letters_to_history(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK,
                                   store: str | None = None) -> DataFrame:
    """Append a run's dead-letter rows to the existing error tables; rows before, added, after.

    With a ``store`` kept between runs, the existing rows are imported once.
    """
    store = store or storage.new_run_dir(spark, "history") + "/dead_letters"
    history = _error_records(spark, tables_dir)
    DL.import_dead_letter_history(history, store)
    before = history.groupBy("error_table").agg(F.count(F.lit(1)).alias("rows_before"))
    added = FL.build_dead_letters(_failures(spark, tables_dir, clock))
    DL.write_dead_letters(added, store, "run")
    after = DL.read_dead_letters(spark, store).groupBy("error_table").agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(F.col("batch") == "run").alias("rows_added"))
    return (after.join(before, "error_table", "full_outer")
            .select("error_table", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                    F.coalesce("rows_added", F.lit(0)).alias("rows_added"),
                    F.coalesce("rows_after", F.lit(0)).alias("rows_after")))


# ---------------------------------------------------------------- whole job

def run_ingest(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK,
               minutes: int = C.DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """The whole ingestion job as a batch backfill; the outcome of every message."""
    return _staged_run(spark, tables_dir, "ingest", clock, minutes)[2]


def run_ingest_from_topic(spark: SparkSession, tables_dir: str, start: str = C.DEFAULT_TOPIC_START,
                          clock: str = C.DEFAULT_CLOCK,
                          minutes: int = C.DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """The whole job on the messages a topic reader started at ``start`` sees."""
    msgs = M.from_topic_start(messages_table(spark, tables_dir), start)
    return _staged_run(spark, tables_dir, "topic", clock, minutes, msgs)[2]


def run_ingest_backfill_range(spark: SparkSession, tables_dir: str,
                              start: str = C.DEFAULT_BACKFILL_FROM, end: str = C.DEFAULT_BACKFILL_TO,
                              clock: str = C.DEFAULT_CLOCK,
                              minutes: int = C.DEFAULT_WINDOW_MINUTES,
                              target: str | None = None) -> DataFrame:
    """The whole job over one publish-time range.

    With a ``target`` folder kept between runs, running the range again replaces
    its earlier outputs there.
    """
    msgs = M.in_publish_range(messages_table(spark, tables_dir), start, end)
    batch = "range-" + "".join(ch for ch in start + "-" + end if ch.isalnum() or ch == "-")
    return _staged_run(spark, tables_dir, "backfill", clock, minutes, msgs, batch, target)[2]


def run_ingest_from_broker(spark: SparkSession, tables_dir: str, clock: str = C.DEFAULT_CLOCK,
                           minutes: int = C.DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """The whole job fed by broker records; the outcome of every record."""
    reg = registry(spark, tables_dir)
    targets = IG.IngestTargets.under(storage.new_run_dir(spark, "broker"))
    # The record's topic is an id column; the envelope has a topic of its own.
    msgs = M.broker_records_to_messages(_broker(spark, tables_dir)) \
        .withColumnRenamed("topic", "record_topic")
    out = IG.run_ingest_batch(spark, msgs, reg, targets, "run", clock, minutes,
                              id_cols=["record_topic", "partition", "offset"])
    return out.withColumnRenamed("record_topic", "topic")
