"""Where a job writes: run folders under the cluster's shared checkpoint folder.

The shared folder is the session's ``spark.checkpoint.dir`` (or the folder set
with ``SparkContext.setCheckpointDir``).  Only a local-mode session without
one falls back to a fresh folder of its own; on a cluster the setting is
required, since machine-local folders are not visible to other executors.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="changeflow-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run's outputs."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/changeflow-runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(tables_dir: str, name: str) -> str:
    """The parquet file of one input table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def file_version(spark: SparkSession, path: str) -> tuple:
    """(size, modification time) of every file under a path, to tell versions apart."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
