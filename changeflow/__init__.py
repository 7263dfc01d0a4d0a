"""changeflow: a Spark-native ingestion engine for JSON change events.

Messages (a body plus an attribute map) are validated strictly, turned into
upsert or delete envelopes with lineage metadata, published, appended to the
table their attributes name, and every failure is kept: malformed bodies as
windowed Avro reject files, refused rows as per-table dead-letter rows.

Every step is a ``DataFrame -> DataFrame`` function built from Spark column
expressions, so one implementation serves batch backfills and Structured
Streaming micro-batches alike.
"""

__version__ = "0.1.0"
