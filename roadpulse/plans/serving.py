"""Serving loads: summary tables written by key, and incremental cleaning.

Each serving table is a Parquet folder partitioned by one column and
written by primary key through ``sources.tables.upsert_table``:

* ``date_and_type``  -- daily counts, key (type, date, city), by date;
* ``date_and_city``  -- daily subtype counts, key (date, city, type,
  subtype), by date;
* ``hotspots``       -- hotspot points, key of seven columns, by city.

The clean table itself can be grown load by load with ``merge_clean``;
all-history de-duplication still holds because stored survivors compete
with the new candidates of their cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.operators.clean import CLEAN_KEY, alert_candidates, clean_alerts, stamp_local_clock
from roadpulse.operators.common import pick_per_key
from roadpulse.operators.hotspots import POINT_KEY, hotspot_points
from roadpulse.operators.summaries import daily_subtype_counts, daily_type_counts
from roadpulse.plans import tables
from roadpulse.schemas import CLEAN_COLUMNS
from roadpulse.session import path_exists, run_dir
from roadpulse.sources.archive import read_alerts, write_alerts
from roadpulse.sources.tables import overwrite_partitions, upsert_table

JOBS = ("date_and_type", "date_and_city", "hotspots")

DATE_AND_TYPE_KEY = ("type", "date", "city")
DATE_AND_CITY_KEY = ("date", "city", "type", "subtype")



def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


_S, _D, _L = T.StringType(), T.DateType(), T.LongType()
DATE_AND_TYPE = _struct(("type", _S), ("date", _D), ("city", _S), ("count", _L))
DATE_AND_CITY = _struct(("date", _D), ("city", _S), ("type", _S), ("subtype", _S), ("count", _L))
HOTSPOTS = _struct(
    ("city", _S),
    ("type", _S),
    ("weekday", _S),
    ("date", _D),
    ("hour", T.IntegerType()),
    ("lat", T.FloatType()),
    ("lng", T.FloatType()),
    ("subtype", _S),
)


def load_date_and_type_into(clean: DataFrame, path: str) -> DataFrame:
    """Upsert daily (type, date, city) counts into the table at ``path``."""
    spark = clean.sparkSession
    counts = daily_type_counts(clean).select("type", "date", "city", "count")
    upsert_table(counts, path, DATE_AND_TYPE_KEY, "date", DATE_AND_TYPE)
    return spark.read.schema(DATE_AND_TYPE).parquet(path).select("type", "date", "city", "count")


def load_date_and_city_into(clean: DataFrame, path: str) -> DataFrame:
    """Upsert daily subtype counts into the table at ``path``."""
    spark = clean.sparkSession
    counts = daily_subtype_counts(clean).select("date", "city", "type", "subtype", "count")
    upsert_table(counts, path, DATE_AND_CITY_KEY, "date", DATE_AND_CITY)
    return spark.read.schema(DATE_AND_CITY).parquet(path).select(*DATE_AND_CITY_KEY, "count")


def load_hotspots_into(clean: DataFrame, path: str) -> DataFrame:
    """Upsert hotspot points into the table at ``path``."""
    spark = clean.sparkSession
    points = hotspot_points(clean)
    upsert_table(points, path, POINT_KEY, "city", HOTSPOTS)
    return spark.read.schema(HOTSPOTS).parquet(path).select(*POINT_KEY, "subtype")


_LOADS = {
    "date_and_type": load_date_and_type_into,
    "date_and_city": load_date_and_city_into,
    "hotspots": load_hotspots_into,
}


def run_batch_job_into(spark: SparkSession, root: str, job: str, table_root: str) -> DataFrame:
    """Run one named summary load over the clean table.

    ``job`` is 'date_and_type', 'date_and_city' or 'hotspots' (exact); any
    other name is an error before anything is read or written.  The table
    is ``table_root/<job>``.
    """
    if job not in _LOADS:
        raise ValueError(f"unknown job {job!r}; expected one of {', '.join(JOBS)}")
    return _LOADS[job](tables.clean(spark, root), f"{table_root.rstrip('/')}/{job}")


def load_date_and_city(spark: SparkSession, root: str) -> DataFrame:
    """Daily subtype counts loaded into a new serving table."""
    return load_date_and_city_into(tables.clean(spark, root), f"{run_dir(spark, 'serving')}/date_and_city")


def load_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Hotspot points loaded into a new serving table."""
    return load_hotspots_into(tables.clean(spark, root), f"{run_dir(spark, 'serving')}/hotspots")


def build_clean(snapshots: DataFrame, cities: DataFrame, path: str) -> DataFrame:
    """First load: write the clean table of ``snapshots`` to ``path``."""
    write_alerts(clean_alerts(snapshots, cities), path)
    return read_alerts(snapshots.sparkSession, path)


def merge_clean(snapshots: DataFrame, cities: DataFrame, path: str) -> DataFrame:
    """Merge a later load into the stored clean table at ``path``.

    The stored rows of the cities the load touches compete with the new
    candidates as ordinary candidates, so a key already stored gets no
    second row and an older late-archived poll replaces the stored
    survivor.  Only the touched cities' folders are rewritten.  Returns
    the cities whose folders were rewritten.
    """
    spark = snapshots.sparkSession
    fresh = alert_candidates(snapshots, cities).select(*CLEAN_KEY, "time_stamp", "subtype", "numofthumbsup")
    touched = snapshots.select("city").join(cities.select("city"), "city", "left_semi").distinct()
    if not path_exists(spark, path):
        write_alerts(clean_alerts(snapshots, cities), path)
        return touched
    stored = read_alerts(spark, path).join(touched, "city", "left_semi")
    candidates = stored.select(*CLEAN_KEY, "time_stamp", "subtype", "numofthumbsup").unionByName(fresh)
    merged = stamp_local_clock(
        pick_per_key(candidates, CLEAN_KEY, ("time_stamp", "subtype", "numofthumbsup"))
    ).select(*CLEAN_COLUMNS)
    ordered = merged.repartitionByRange("city", "time_stamp").sortWithinPartitions("city", "time_stamp", "type", "lat", "lng")
    overwrite_partitions(ordered, path, "city")
    return touched


def refresh_city_counts(spark: SparkSession, clean_path: str, counts_path: str, cities: DataFrame) -> DataFrame:
    """Recompute and overwrite the daily type counts of ``cities``.

    The counts table is partitioned by city, so a touched city's counts are
    replaced as a whole and groups whose only survivor moved to another
    date leave no stale row.  Returns the stored counts.
    """
    clean = read_alerts(spark, clean_path).join(cities, "city", "left_semi")
    counts = daily_type_counts(clean).select("date", "city", "type", "count")
    overwrite_partitions(counts.select("date", "type", "count", "city"), counts_path, "city")
    return spark.read.parquet(counts_path).select("date", "city", "type", F.col("count").cast("long"))


def write_city_counts(spark: SparkSession, clean_path: str, counts_path: str) -> DataFrame:
    """Write the daily type counts of a stored clean table, by city."""
    counts = daily_type_counts(read_alerts(spark, clean_path)).select("date", "type", "count", "city")
    counts.write.mode("errorifexists").partitionBy("city").parquet(counts_path)
    return spark.read.parquet(counts_path).select("date", "city", "type", "count")
