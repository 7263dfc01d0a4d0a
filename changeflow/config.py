"""Names and constants shared by every stage of the ingestion job."""

from __future__ import annotations

# Attribute names read from (or written to) a message's attribute map.
ATTR_EVENT_TYPE = "eventType"
ATTR_KEY = "key"
ATTR_TOPIC = "topic"
ATTR_PROCESS_ID = "processId"
ATTR_PROCESS_DATE = "processDate"
ATTR_INGEST = "ingestPubsub"
ATTR_PROJECT = "bigQueryProjectId"
ATTR_DATASET = "bigQueryDatasetId"
ATTR_TABLE = "bigQueryTableName"

# Classification: the eventType text that means upsert, and the two outcomes.
MUTATION = "MUTATION"
INTEGRATED = "INTEGRATED"
DELETED = "DELETED"

# Fixed text stored with every reject record.
INVALID_JSON_MESSAGE = "[ConvertToInputOperation] Invalid Json message"

# Text stored with the reject record of a valid message whose envelope cannot be rendered.
UNRENDERED_MESSAGE = "The envelope cannot be rendered"

# Reason codes for bodies that are not strict JSON.
INVALID_UTF8 = "INVALID_UTF8"
TRAILING_TOKENS = "TRAILING_TOKENS"
MALFORMED_JSON = "MALFORMED_JSON"
SERIALIZATION_FAILED = "SERIALIZATION_FAILED"

# Reason codes for rows a destination table refuses, in the order they are tried.
UNKNOWN_DESTINATION = "UNKNOWN_DESTINATION"
UNKNOWN_FIELD = "UNKNOWN_FIELD"
TYPE_MISMATCH = "TYPE_MISMATCH"
MISSING_REQUIRED = "MISSING_REQUIRED"

# Dead-letter tables are named after the destination with this suffix.
ERROR_TABLE_SUFFIX = "_error_records"
# Counter names for refused inserts are this prefix plus the envelope topic.
FAILURE_COUNTER_PREFIX = "failsRecord_"

# Defaults of the job's parameters.
DEFAULT_CLOCK = "2025-04-01T00:00:00.000Z"
DEFAULT_WINDOW_MINUTES = 1
DEFAULT_TOPIC_START = "2025-03-10T00:00:00Z"
DEFAULT_BACKFILL_FROM = "2025-03-05T00:00:00Z"
DEFAULT_BACKFILL_TO = "2025-03-06T00:00:00Z"

# Outcomes of one message in a run.
OUTCOME_REJECTED = "rejected"
OUTCOME_APPENDED = "appended"
OUTCOME_DEAD_LETTERED = "dead_lettered"
