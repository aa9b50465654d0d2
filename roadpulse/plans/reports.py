"""Historical reports over the clean alert table of a warehouse folder.

Parameters default to example slices (a type, a date, a city, a weekday);
pass others to answer other questions.  ``None`` for a slice parameter
computes every group in one job where the report allows it.

A report computes the clean table from the archive unless ``clean_path`` names
a stored one (see ``cleaning.preprocess_archive``), which it then reads instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import hour_label as hour_label_col
from roadpulse.functions import label_hour
from roadpulse.operators import hotspots as hot
from roadpulse.operators import incidents as inc
from roadpulse.operators import summaries as summ
from roadpulse.plans import tables


def daily_type_counts(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Clean alerts per local date, city and type."""
    return summ.daily_type_counts(tables.clean(spark, root, clean_path))


def daily_subtype_counts(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Clean alerts per local date, city, type and subtype label."""
    return summ.daily_subtype_counts(tables.clean(spark, root, clean_path))


def type_totals(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Subtype counts summed to their type."""
    return summ.type_totals(daily_subtype_counts(spark, root, clean_path))


def nest_subtypes(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Subtype counts nested under each date, city and type."""
    return summ.nest_subtypes(daily_subtype_counts(spark, root, clean_path))


def hourly_type_counts(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Clean alerts per type, local date, hour and city."""
    return summ.hourly_type_counts(summ.rollup_projection(tables.clean(spark, root, clean_path)))


def dimension_values(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Selectable cities, types, dates and weekdays found in the data."""
    return summ.dimension_values(tables.clean(spark, root, clean_path))


def rank_cities(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Cities ranked by daily count within every date and type."""
    return summ.rank_cities(daily_type_counts(spark, root, clean_path))


def rollup_projection(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Clean alerts reduced to the columns of the daily counts."""
    return summ.rollup_projection(tables.clean(spark, root, clean_path))


def hotspot_projection(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Clean alerts reduced to the columns of the hotspot maps."""
    return hot.hotspot_projection(tables.clean(spark, root, clean_path))


def filter_type_date(spark: SparkSession, root: str, type_: str = "Police", date: str = "2025-03-14", clean_path: str | None = None) -> DataFrame:
    """Daily type counts of one type and one local date."""
    return summ.filter_type_date(daily_type_counts(spark, root, clean_path), type_, date)


def filter_city_date(spark: SparkSession, root: str, city: str = "los_angeles", date: str = "2025-03-09", clean_path: str | None = None) -> DataFrame:
    """Daily subtype counts of one city and one local date."""
    return summ.filter_city_date(daily_subtype_counts(spark, root, clean_path), city, date)


def sort_by_key(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Daily subtype counts numbered in key order."""
    return summ.sort_by_key(daily_subtype_counts(spark, root, clean_path), ("date", "city", "type", "subtype"))


def events_across_cities(spark: SparkSession, root: str, type_: str = "accident", date: str = "2025-03-10", clean_path: str | None = None) -> DataFrame:
    """Cities ranked by clean alerts of one type on one local date."""
    return summ.events_across_cities(tables.clean(spark, root, clean_path), type_, date)


def city_drilldown(spark: SparkSession, root: str, city: str = "san_francisco", date: str = "2025-03-10", clean_path: str | None = None) -> DataFrame:
    """Type and subtype breakdown of one city on one local date."""
    return summ.drilldown(tables.clean(spark, root, clean_path), city, date)


def all_city_drilldowns(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Type and subtype breakdown of every city and local date."""
    return summ.drilldown(tables.clean(spark, root, clean_path))


def hotspot_points(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Hotspot points at 32-bit precision."""
    return hot.hotspot_points(tables.clean(spark, root, clean_path))


def filter_city_type_weekday(
    spark: SparkSession, root: str, city: str = "nyc", type_: str = "jam", weekday: str = "Friday", clean_path: str | None = None
) -> DataFrame:
    """Hotspot points of one city, type and weekday."""
    return hot.filter_city_type_weekday(hotspot_points(spark, root, clean_path), city, type_, weekday)


def filter_day_part(spark: SparkSession, root: str, label: str = "evening (6pm-12am)", clean_path: str | None = None) -> DataFrame:
    """Hotspot points in one part of the day."""
    return hot.filter_day_part(hotspot_points(spark, root, clean_path), label)


def filter_hour(spark: SparkSession, root: str, label: str = "12pm", clean_path: str | None = None) -> DataFrame:
    """Hotspot points of one clock hour."""
    return hot.filter_hour(hotspot_points(spark, root, clean_path), label)


def with_city_center(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Hotspot points with their city's map centre."""
    return hot.with_city_center(hotspot_points(spark, root, clean_path), tables.cities(spark, root))


def hour_label(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Hotspot points with their hour's clock label and its inverse."""
    points = hotspot_points(spark, root, clean_path)
    labelled = points.withColumn("label", hour_label_col("hour"))
    return labelled.select(*hot.POINT_KEY, "label", label_hour(F.col("label")).alias("back"))


def hotspots(
    spark: SparkSession,
    root: str,
    city: str = "san_francisco",
    type_: str = "accident",
    weekday: str = "Sunday",
    time_of_day: str = "all day",
    clean_path: str | None = None,
) -> DataFrame:
    """Points of one city, type and weekday, with the city centre."""
    return hot.hotspots(tables.clean(spark, root, clean_path), tables.cities(spark, root), city, type_, weekday, time_of_day)


def heat_density(spark: SparkSession, root: str, city: str = "los_angeles", type_: str = "JAM", clean_path: str | None = None) -> DataFrame:
    """Density grid of one city's and type's hotspot points."""
    points = hotspot_points(spark, root, clean_path).where(
        (F.col("city") == F.lit(city)) & (F.col("type") == F.lit(type_.upper()))
    )
    return hot.heat_density(points)


def weekday_heat_maps(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Density grids of every city, type, weekday and time of day."""
    return hot.weekday_heat_maps(hotspot_points(spark, root, clean_path))


def daily_type_trend(spark: SparkSession, root: str, days: int = 7, clean_path: str | None = None) -> DataFrame:
    """Daily type counts with a trailing average over ``days`` calendar days."""
    return summ.daily_type_trend(daily_type_counts(spark, root, clean_path), days)


def recurring_hotspots(spark: SparkSession, root: str, top: int = 10, clean_path: str | None = None) -> DataFrame:
    """The points of each city and type that recur in the most hour slots."""
    return hot.recurring_hotspots(hotspot_points(spark, root, clean_path), top)


def typical_week(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Average alerts per city, type, weekday and local hour."""
    return summ.typical_week(tables.clean(spark, root, clean_path))


def audit_served_counts(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Stored daily counts against counts recomputed from the archive, with a status for each."""
    return summ.audit_counts(tables.served_counts(spark, root), daily_type_counts(spark, root, clean_path))


def _incidents(spark: SparkSession, root: str) -> DataFrame:
    return inc.incidents(tables.archive(spark, root, extra=("uuid",)), tables.cities(spark, root))


def accident_jams(spark: SparkSession, root: str) -> DataFrame:
    """Traffic jams that begin around each accident within an hour of it."""
    return inc.followers(_incidents(spark, root), "ACCIDENT", "JAM").withColumnsRenamed({"effects": "jams", "first_effect": "first_jam"})


def merged_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Road events, each merged from the reports that several drivers made of it."""
    return inc.merge_reports(_incidents(spark, root))


def hotspot_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of the latest week's incidents that began in earlier hotspots, per city and type."""
    return inc.hotspot_hit_rate(_incidents(spark, root))


def worst_streets(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The streets of each city with the most alerts of each type."""
    return inc.worst_streets(tables.archive(spark, root, extra=("uuid", "street")), tables.cities(spark, root), top)
