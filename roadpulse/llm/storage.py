"""Intermediate tables and plain files in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from roadpulse.session import stored

__all__ = ["open_folder", "small_batches", "stored"]


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand whole texts to Python tasks in batches of ``rows`` for jobs that run inside the block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI, for tasks that write or read byte ranges.

    Takes what ``pyarrow.fs`` knows: ``file:``, ``hdfs:``, ``s3:``, ``gs:`` and plain local paths.
    """
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(uri)
