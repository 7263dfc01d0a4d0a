"""Row stage: convert routed envelopes to table rows and check them.

The check is the table's insert check made explicit: a registered
destination's schema decides whether a row is accepted, and refused rows get
a reason and the dotted path of the offending field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow import config as C
from changeflow.functions import attributes as A
from changeflow.functions import schema_check as S
from changeflow.functions import strict_json as J
from changeflow.functions.binding import bind
from changeflow.functions.declared_fields import check_by_declared_fields, declared_by_destination
from changeflow.operators.envelope import DATA_VARIANT, ingest_stamp, metadata
from changeflow.sources.registry import REGISTRATION, Registry, as_of, flatten_destination_schemas

# Working column holding the envelope as VARIANT.
ROOT = "_root"
# Working column that tells where a row surely fits, so that nothing else looks at it.
_FITS = "_fits"


def keep_original(routed: DataFrame) -> DataFrame:
    """Carry the routed destination and text beside the working value."""
    return routed.withColumns({
        "original_destination": F.col("destination"),
        "original_value": F.col("value"),
        "current": F.col("value"),
        "error_message": F.lit(None).cast("string"),
        "stacktrace": F.lit(None).cast("string"),
    })


def json_to_rows(routed: DataFrame, text: str = "value") -> DataFrame:
    """Add ``converted``, ``reason`` and the parsed row for envelope text.

    Text that is not one strict JSON object is not converted; its reason is
    the validation reason, or MALFORMED_JSON for a valid non-object.
    """
    body = J.strip_bom(F.col(text))
    read = routed.withColumn("_read", J.wrapped_array(body))
    read = read.withColumn("_converted", J.is_strict_object(body, F.col("_read")))
    converted = F.col("_converted")
    reason = F.when(converted, F.lit(None).cast("string")).otherwise(
        F.coalesce(J.invalid_reason(F.col(text)), F.lit(C.MALFORMED_JSON)))
    return bind(read, {
        "converted": converted,
        "reason": reason,
        ROOT: F.when(converted, F.try_variant_get(F.col("_read"), "$[0]", "variant")),
    }).drop("_read", "_converted")


def _is_upsert() -> Column:
    return F.col("event") == F.lit(C.INTEGRATED)


def envelope_root(data: Column | None = None, ingest: Column | None = None) -> Column:
    """The envelope of a processed message as a VARIANT object.

    Built from the envelope's columns, it holds the same members as the
    serialized ``value`` (null members are present as JSON null, which every
    check treats like an absent member), so rows are checked without parsing
    the text again.  The metadata come from the attributes: a field of ``content``
    would render the data text too.  ``data`` can stand in for the data member, and
    ``ingest`` for the ingest stamp of the attributes.
    """
    ingest = A.attr(F.col("attributes"), C.ATTR_INGEST) if ingest is None else ingest
    data = F.col(DATA_VARIANT) if data is None else data
    content = F.when(_is_upsert(), F.struct(
        metadata(F.col("attributes"), F.col("event"), ingest).alias("metadata"), data.alias("data")))
    return F.to_variant_object(F.struct(
        F.col("topic"), F.col("key"), F.col("event"), F.col("publishTime"),
        F.col("timestamp"), content.alias("content")))


def check_expression(registry: Registry, destination: str = "destination",
                     root: str = ROOT, own_envelope: bool = False) -> Column:
    """``struct(reason, location)`` of a row against its destination's schema.

    ``destination`` and ``root`` name the columns holding the destination
    (or its registration) and the row as VARIANT.  With ``own_envelope`` the row is known to be
    an envelope this job built, so checks it always passes are left out.
    """
    schemas = [(dests, registry.schemas[key]) for key, dests in registry.destinations.items()]
    shape = S.ENVELOPE_SHAPE if own_envelope else None
    return F.expr(S.registry_check_sql(schemas, S.ident(destination), S.ident(root), shape))


def _complete_envelope(registry: Registry, ingest: Column) -> Column:
    """True where an envelope lacks no member, and its schema then only depends on the data."""
    names = [d for k, dests in registry.destinations.items() if S.fits_when_complete(registry.schemas[k]) for d in dests]
    members = [F.col("topic"), F.col("key"), ingest,
               *[A.attr(F.col("attributes"), name) for name in (C.ATTR_PROCESS_DATE, C.ATTR_PROCESS_ID)]]
    return reduce(Column.__and__, [m.isNotNull() for m in members], F.col(REGISTRATION).isin(*names)) if names else F.lit(False)


def registered(registry: Registry, destination: Column) -> Column:
    """True when the destination text is registered (exact, case-sensitive)."""
    names = registry.names()
    return F.coalesce(destination.isin(*names), F.lit(False)) if names else F.lit(False)


def check_rows(routed: DataFrame, registry: Registry, root: Column | None = None,
               known_at: str = "received_at") -> DataFrame:
    """Add ``registered``, ``registration``, ``accepted``, ``reason`` and ``location``.

    Where registrations have a time, a row is checked against the one valid at
    its time in column ``known_at``, whenever the check runs.
    ``root`` is the row as VARIANT; by default the envelope built from the
    envelope columns of :mod:`changeflow.operators.envelope`.
    """
    own = root is None
    routed = as_of(routed, registry, known_at)
    if own:
        # Rows whose data member fits by its type signature skip its checks, which then only need to
        # know that there is one: an empty object takes its place, as copying it costs more than they do.
        schemas = [(d, registry.schemas[k]) for k, d in registry.destinations.items()]
        # Binding starts a new compiled method; one with all steps before would be too long for the JVM to optimize.
        routed = bind(routed, {REGISTRATION: F.col(REGISTRATION)})
        routed = routed.withColumn(S.FAST_FIT, F.when(~_is_upsert(), F.lit(True)).otherwise(F.expr(
            S.registry_fast_fit_sql(schemas, S.ident(REGISTRATION), S.ident(DATA_VARIANT)))))
        data, ingest = F.col(DATA_VARIANT), ingest_stamp(routed)
        # If the envelope lacks nothing either, the row isn't even put together.
        routed = routed.withColumn(_FITS, F.coalesce(F.col(S.FAST_FIT) & _complete_envelope(registry, ingest), F.lit(False)))
        root = F.when(~F.col(_FITS), envelope_root(
            F.when(F.col(S.FAST_FIT) & data.isNotNull() & ~F.is_variant_null(data), F.parse_json(F.lit("{}")))
            .otherwise(data), ingest))
    routed = bind(routed, {ROOT: root})
    check = check_expression(registry, REGISTRATION, own_envelope=own)
    checked = bind(routed, {"_check": F.when(~F.col(_FITS), check) if own else check})
    return (checked
            .withColumns({
                "registered": registered(registry, F.col(REGISTRATION)),
                "accepted": F.col("_check.reason").isNull(),
                "reason": F.col("_check.reason"),
                "location": F.col("_check.location"),
            }).drop("_check", *([S.FAST_FIT, _FITS, ROOT] if own else [])))


def check_rows_of_many_tables(routed: DataFrame, destinations: DataFrame) -> DataFrame:
    """Add ``accepted``, ``reason`` and ``location``, for a registry table of any number of schemas.

    The results are those of :func:`check_rows`.  That one is faster while there
    are few schemas, as it judges most rows by one look at their data.
    """
    fields, _ = flatten_destination_schemas(destinations)
    depth = fields.agg(F.coalesce(F.max("depth"), F.lit(1))).first()[0]
    return check_by_declared_fields(bind(routed, {ROOT: envelope_root(ingest=ingest_stamp(routed))}), declared_by_destination(destinations),
                                    depth, F.col(ROOT)).drop(ROOT)


def typed_rows(accepted: DataFrame, registry: Registry, destination: str,
               root: Column | None = None) -> DataFrame:
    """Accepted rows of one destination, typed by its schema."""
    if root is not None:
        accepted = accepted.withColumn(ROOT, root)
    elif ROOT not in accepted.columns:
        accepted = accepted.withColumn(ROOT, envelope_root())
    return accepted.select(*S.typed_row(S.ident(ROOT), registry.schema_of(destination)))
