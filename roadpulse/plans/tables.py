"""The input tables of a warehouse folder, read with explicit schemas.

A warehouse folder holds one Parquet table per name:
``snapshot_archive``, ``metro_areas``, ``alert_messages``,
``snapshot_lines`` and ``served_city_counts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.clean import clean_alerts
from roadpulse.schemas import CITY, MESSAGE
from roadpulse.session import read_table, run_dir, table_path
from roadpulse.sources.archive import read_alerts, read_snapshots

SERVED_COUNTS = "type string, date date, city string, count bigint"
LINES = "file_name string, line_no bigint, line string"


def archive_path(root: str) -> str:
    return table_path(root, "snapshot_archive")


def messages_path(root: str) -> str:
    return table_path(root, "alert_messages")


def archive(spark: SparkSession, root: str, cities=None, extra=()) -> DataFrame:
    return read_snapshots(spark, archive_path(root), cities, extra)


def cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metro_areas", CITY)


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_messages", MESSAGE)


def city_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_lines", LINES)


def served_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "served_city_counts", SERVED_COUNTS)


def store_rejects(rejects: DataFrame, name: str, folder: str | None = None) -> None:
    """Write the rows that a job sets aside, with their reasons, to ``folder`` or a new folder of its own."""
    rejects.write.mode("errorifexists").parquet(folder or run_dir(rejects.sparkSession, f"{name}-rejects"))


def clean(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """The clean alert table, read from ``clean_path`` if given, else computed from the archive."""
    if clean_path:
        return read_alerts(spark, clean_path)
    return clean_alerts(archive(spark, root), cities(spark, root))
