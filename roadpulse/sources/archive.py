"""The hourly snapshot archive and the clean alert table on disk."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.schemas import ARCHIVE, CLEAN, CLEAN_COLUMNS


def read_snapshots(spark: SparkSession, path: str, cities: Iterable[str] | None = None, extra: Iterable[str] = ()) -> DataFrame:
    """Scan archived snapshots with one explicit schema.

    ``cities`` (exact, case-sensitive names) restricts the scan; on an
    archive laid out in city folders the filter prunes folders, and on a
    flat table it is pushed into the Parquet reader.  Only the alert fields
    of the schema are decoded; ``extra`` names further text fields of the alerts.
    """
    alert = T.StructType([*ARCHIVE["alerts"].dataType.elementType.fields, *(T.StructField(name, T.StringType()) for name in extra)])
    schema = T.StructType([*(field for field in ARCHIVE if field.name != "alerts"), T.StructField("alerts", T.ArrayType(alert))])
    df = spark.read.schema(schema).parquet(path)
    if cities is not None:
        df = df.where(F.col("city").isin(list(cities)))
    return df


def archive_overview(snapshots: DataFrame) -> DataFrame:
    """One row per archived snapshot with the length of its alert list."""
    return snapshots.select("city", "dt", "hr", "time_stamp", F.size("alerts").alias("n_alerts")).withColumn(
        "n_alerts", F.when(F.col("n_alerts") >= 0, F.col("n_alerts"))
    )


def write_alerts(clean: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save clean alerts as Parquet, one folder per city.

    Rows are range-partitioned on (city, time_stamp) and sorted inside each
    task, so each city's files hold its rows in ascending time_stamp and a
    large city is split over many tasks rather than written by one.  The
    default mode fails when ``path`` exists and leaves it untouched.
    """
    ordered = clean.select(*CLEAN_COLUMNS).repartitionByRange("city", "time_stamp").sortWithinPartitions(
        "city", "time_stamp", "type", "lat", "lng"
    )
    ordered.write.mode(mode).partitionBy("city").parquet(path)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Load the clean alert table; city comes from the folder names.

    The explicit schema keeps the folder column a string whatever the
    folder names look like.
    """
    df = spark.read.schema(CLEAN).parquet(path)
    return df.select(*CLEAN_COLUMNS)
