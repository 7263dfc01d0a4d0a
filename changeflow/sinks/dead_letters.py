"""The dead-letter store: one error table per destination, all with one schema.

Because every error table has the fixed dead-letter schema, they are kept as
partitions of one dataset.  An error table's name comes from message text of any
length, so it is stored as a column and only a short digest of it names the
partition.  An error table exists as soon as its first row is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.schemas import DEAD_LETTER_FIELDS, DEAD_LETTER_SCHEMA
from changeflow.sinks.files import BATCH, latest_versions, read_batches, write_batch

ERROR_TABLE = "error_table"
TABLE_ID = "table_id"
HISTORY = "history"


def table_id(error_table):
    """The short name of an error table's partition."""
    return F.substring(F.sha2(error_table, 256), 1, 32)


def write_dead_letters(dead_letters: DataFrame, store: str, batch_id: str) -> None:
    """Append a batch's dead-letter rows to their error tables."""
    rows = dead_letters.select(ERROR_TABLE, *[
        F.col(f.name).cast(f.dataType).alias(f.name) for f in DEAD_LETTER_SCHEMA.fields],
        table_id(F.col(ERROR_TABLE)).alias(TABLE_ID))
    # Group rows by error table so each table gets few files, letting adaptive
    # execution split a table that holds a large share of the rows.
    write_batch(rows.hint("rebalance", TABLE_ID), store, "parquet", batch_id, (TABLE_ID,))


def import_dead_letter_history(history: DataFrame, store: str, batch_id: str = HISTORY) -> None:
    """Load existing dead-letter rows (with an ``error_table`` column) into the store, once."""
    if batch_id not in latest_versions(history.sparkSession, store, batch_id):
        write_dead_letters(history, store, batch_id)


def read_dead_letters(spark: SparkSession, store: str, error_table: str | None = None) -> DataFrame:
    """All error tables, or one: ``error_table``, the dead-letter columns and the batch."""
    text = T.StringType()
    schema = T.StructType([T.StructField(ERROR_TABLE, text), *DEAD_LETTER_SCHEMA.fields,
                           T.StructField(TABLE_ID, text)])
    rows = read_batches(spark, store, "parquet", schema)
    if error_table is not None:
        rows = rows.where((F.col(TABLE_ID) == table_id(F.lit(error_table)))
                          & (F.col(ERROR_TABLE) == error_table))
    return rows.select(ERROR_TABLE, *DEAD_LETTER_FIELDS, BATCH)
