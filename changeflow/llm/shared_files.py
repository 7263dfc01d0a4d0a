"""Files that tasks write and read themselves, in a folder that every executor can reach."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or a URI (file, hdfs, s3, gs)."""
    return fs.FileSystem.from_uri(folder)


def new_file(folder: str, suffix: str) -> tuple[fs.FileSystem, str, str]:
    """File system, full path and name of a file that no other task attempt will use."""
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return files, f"{path}/{name}", name


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """The same rows from a Parquet table in ``folder``, cut off from how they were made."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
