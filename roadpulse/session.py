"""Session helpers: table paths and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, also used for DataFrame checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context); a setting given after the context started is applied to it.
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster session without one is an error, since a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="roadpulse-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/roadpulse/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The written table cuts the lineage: executors lost later cost no
    recomputation, and several readers share one computation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it has one."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def streamable(path: str) -> str:
    """A path a file stream source accepts.

    File streams watch folders; a single file is turned into a one-file
    glob so that it can be replayed as a stream as well.
    """
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        return path[:-1] + "[" + path[-1] + "]"
    return path

