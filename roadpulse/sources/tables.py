"""Keyed serving tables on plain Parquet: create, upsert and overwrite.

A serving table is a Parquet folder partitioned by one column.  An upsert
replaces the rows whose key is in the batch and keeps every other row; it
only rewrites the partitions the batch touches (dynamic partition
overwrite).  The merged partitions are first staged in a new folder next
to the table, because Spark must not overwrite files that the same plan is
reading.  One writer at a time is assumed; the swap is not atomic.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import path_exists


def create_table(df: DataFrame, path: str, partition_by: str) -> None:
    """Create the table from ``df`` if it does not exist yet."""
    spark = df.sparkSession
    if not path_exists(spark, path):
        df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)


def _staging_path(path: str) -> str:
    """A new folder beside the table for one merge."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def upsert_table(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: str,
    schema=None,
) -> None:
    """Upsert ``batch`` into the table at ``path`` by primary key ``keys``.

    The table is created when missing.  For the partitions the batch
    touches, the merged rows are: old rows whose key is not in the batch,
    plus every batch row.  Rows are replaced, never summed; other
    partitions are not read or written.  Applying the same batch twice
    gives the same table.
    """
    spark = batch.sparkSession
    schema = schema or batch.schema
    columns = [f.name for f in schema.fields]
    batch = batch.select(*columns)
    if not path_exists(spark, path):
        batch.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
        return
    old = spark.read.schema(schema).parquet(path)
    touched = batch.select(partition_by).distinct()
    old_touched = old.join(touched, partition_by, "left_semi")
    kept = old_touched.join(batch.select(*keys), list(keys), "left_anti")
    merged = kept.unionByName(batch)
    staging = _staging_path(path)
    merged.write.mode("errorifexists").partitionBy(partition_by).parquet(staging)
    staged = spark.read.schema(schema).parquet(staging)
    (
        staged.select(*columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    _remove_own(spark, staging)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace whole partitions of the table by ``df`` (no merge).

    Partitions absent from ``df`` stay; every row of a rewritten partition
    comes from ``df``, so groups that vanished from it leave no stale row.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
        return
    staging = _staging_path(path)
    df.write.mode("errorifexists").partitionBy(partition_by).parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging)
    (
        staged.select(*df.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    _remove_own(spark, staging)
