"""Cleaning jobs over a warehouse folder: archive in, clean alerts out.

Each function takes a session and the warehouse folder and returns a
DataFrame; the ones that store tables write under a new folder of the
session's shared checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import (
    clock_text,
    clock_weekday,
    local_epoch as local_epoch_col,
    subtype_or_type as subtype_or_type_col,
    wall_clock_text,
    weekday_of_date,
    zone_wall_clock,
)
from roadpulse.operators import clean as ops
from roadpulse.operators.summaries import sort_by_time as sort_by_time_op
from roadpulse.operators.summaries import with_date_and_hour
from roadpulse.plans import tables
from roadpulse.session import run_dir
from roadpulse.sources.archive import archive_overview, read_alerts, write_alerts as write_alerts_op

# Cities read by the example archive scan.
EXAMPLE_CITIES = ("atlanta", "los_angeles")


def clean_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One clean alert per city, point and type, in standard local time."""
    return tables.clean(spark, root)


def explode_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row per archived alert with its snapshot's city and poll time."""
    return ops.explode_alerts(tables.archive(spark, root))


def normalize_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Archived alerts with typed coordinates and thumbs-up counts."""
    return ops.normalize_alerts(ops.explode_alerts(tables.archive(spark, root)))


def dedupe_alerts(spark: SparkSession, root: str) -> DataFrame:
    """First report per city, point and type by raw poll time."""
    return ops.dedupe_alerts(ops.normalize_alerts(ops.explode_alerts(tables.archive(spark, root))))


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots and alerts the cleaning sets aside, with reasons."""
    return ops.quarantine_rejects(tables.archive(spark, root), tables.cities(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily reject counts per city, archive day and reason."""
    return ops.reject_summary(quarantine_rejects(spark, root))


def with_city_zone(spark: SparkSession, root: str, rejects_dir: str | None = None) -> DataFrame:
    """Snapshots of known cities with their zone and standard offset; the others are stored as rejects."""
    snaps = tables.archive(spark, root).select("city", "dt", "hr", "time_stamp")
    split = ops.with_city_zone(snaps, tables.cities(spark, root))
    tables.store_rejects(split.rejects, "city-zone", rejects_dir)
    return split.rows.select(
        "city", "dt", "hr", "time_stamp", "zone", "utc_offset_s"
    )


def read_snapshots(spark: SparkSession, root: str, cities=EXAMPLE_CITIES) -> DataFrame:
    """Archived snapshots of chosen cities (all cities for ``None``)."""
    return tables.archive(spark, root, cities)


def union_cities(spark: SparkSession, root: str) -> DataFrame:
    """Every city's archived snapshots as one data set, with alert counts."""
    return archive_overview(tables.archive(spark, root))


def _known_polls(spark: SparkSession, root: str) -> DataFrame:
    snaps = tables.archive(spark, root).select("city", "time_stamp").where(F.col("time_stamp").isNotNull())
    return ops.with_city_zone(snaps, tables.cities(spark, root)).rows


def local_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Poll times shifted to standard local time, whole seconds."""
    rows = _known_polls(spark, root)
    return rows.select("city", "time_stamp", local_epoch_col("time_stamp", "utc_offset_s").alias("local_epoch"))


def local_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Standard local time of each poll as 'YYYY-MM-DD HH:MM'."""
    rows = _known_polls(spark, root)
    return rows.select("city", "time_stamp", clock_text(local_epoch_col("time_stamp", "utc_offset_s")).alias("datetime"))


def weekday_name(spark: SparkSession, root: str) -> DataFrame:
    """English weekday of each poll in standard local time."""
    rows = _known_polls(spark, root)
    return rows.select("city", "time_stamp", clock_weekday(local_epoch_col("time_stamp", "utc_offset_s")).alias("weekday"))


def local_datetime_dst(spark: SparkSession, root: str) -> DataFrame:
    """Daylight-aware local time and weekday of each poll."""
    snaps = tables.archive(spark, root).select("city", "time_stamp").where(F.col("time_stamp").isNotNull())
    dim = tables.cities(spark, root).select("city", "tz_name")
    rows = snaps.join(dim, "city", "inner")
    wall = zone_wall_clock("time_stamp", "tz_name")
    return rows.select(
        "city",
        "time_stamp",
        wall_clock_text(wall).alias("datetime"),
        weekday_of_date(wall.cast("date")).alias("weekday"),
    )


def date_and_hour(spark: SparkSession, root: str) -> DataFrame:
    """Clean alerts with their local date and hour."""
    return with_date_and_hour(tables.clean(spark, root)).select(
        "city", "lat", "lng", "type", "datetime", "date", "hour"
    )


def subtype_or_type(spark: SparkSession, root: str) -> DataFrame:
    """Archived alerts with the subtype defaulted to the type."""
    alerts = ops.explode_alerts(tables.archive(spark, root))
    return alerts.select(
        "city", "time_stamp", "pos", "type", "subType", subtype_or_type_col("subType", "type").alias("label")
    )


def sort_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Clean alerts numbered within each city by ascending local time."""
    return sort_by_time_op(tables.clean(spark, root))


def write_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean table (one folder per city) and read it back."""
    path = run_dir(spark, "clean-alerts")
    write_alerts_op(tables.clean(spark, root), path)
    return read_alerts(spark, path)


def read_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Load a stored clean table of all cities."""
    return write_alerts(spark, root)


def preprocess_archive(spark: SparkSession, root: str, out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The whole cleaning job.

    Reads the archive with the explicit schema, writes the clean table
    partitioned by city (each city's rows in ascending time_stamp) to
    ``out_dir/alerts`` and the rejects to ``out_dir/rejects``, and returns
    the clean table read back.  The default mode fails if the output
    exists; ``mode='overwrite'`` replaces it.
    """
    out_dir = out_dir or run_dir(spark, "preprocess")
    snaps = tables.archive(spark, root)
    city_table = tables.cities(spark, root)
    write_alerts_op(ops.clean_alerts(snaps, city_table), f"{out_dir}/alerts", mode=mode)
    rejects = ops.quarantine_rejects(snaps, city_table)
    rejects.write.mode(mode).partitionBy("reason").parquet(f"{out_dir}/rejects")
    return read_alerts(spark, f"{out_dir}/alerts")
