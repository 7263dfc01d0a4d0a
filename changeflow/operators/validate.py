"""Validation stage: strict JSON split, reject records and the ingest stamp.

Every function keeps the input's other columns, so callers can carry ids
and times through; one input row gives at most one output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow import config as C
from changeflow.functions import attributes as A
from changeflow.functions.binding import bind
from changeflow.functions import strict_json as J
from changeflow.functions import times

# Working column holding the parsed body (a one-element VARIANT array).
PARSED = "_parsed"


def tag_validity(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``valid``, ``reason``, ``payload_text`` and the parsed body.

    A null, empty or blank body is valid without a value; a leading
    byte-order mark is dropped; bytes that are not UTF-8 give INVALID_UTF8;
    text after a complete first value gives TRAILING_TOKENS; anything else
    that is not exactly one strict JSON value gives MALFORMED_JSON.
    """
    raw = J.decoded_text(F.col(payload))
    # Each step is a column of its own, so that later ones refer to it instead of parsing again.
    read = messages.withColumn("_read", J.readable_array(raw))
    read = read.withColumn("_valid", J.is_valid(raw, F.col("_read")))
    v = J.validity(raw, F.col("_read"), F.col("_valid"))
    return bind(read, {
        "valid": v["valid"], "reason": v["reason"],
        "payload_text": v["payload_text"], PARSED: v["parsed"],
    }).drop("_read", "_valid")


def split_valid_json(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid and the invalid messages, tagged by :func:`tag_validity`.

    Persist the input first when both sides are consumed, or the parse runs
    once per side.
    """
    tagged = messages if "valid" in messages.columns else tag_validity(messages)
    return tagged.where(F.col("valid")), tagged.where(~F.col("valid"))


def build_rejects(invalid: DataFrame, payload: str = "payload") -> DataFrame:
    """Reject records: raw text, the fixed message and the reason code.

    Ill-formed UTF-8 bytes become U+FFFD; a byte-order mark is kept.  The
    attribute map is dropped, as rejects carry none.
    """
    return invalid.withColumns({
        "jsonPayload": F.make_valid_utf8(F.col(payload).cast("string")),
        "errorMessage": F.lit(C.INVALID_JSON_MESSAGE),
        "errorStackTrace": F.col("reason"),
    })


def stamp_ingest_time(valid: DataFrame, time_col: str = "publish_time") -> DataFrame:
    """Set attribute ``ingestPubsub`` to the element time as ISO-8601 UTC text.

    A present value is replaced whatever it was; a null map counts as empty.
    """
    return valid.withColumn(
        "attributes",
        A.set_attr(F.col("attributes"), C.ATTR_INGEST, times.utc_iso_millis(F.col(time_col))),
    )
