"""Daily summaries of the clean alert table and the questions asked of them.

All counts are grouped aggregations with partial (map-side) aggregation,
so a hot city or type is reduced inside each task before the shuffle.
Nothing is collected to the driver: a filter of ``None`` computes every
group in one job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import date_of, hour_of, subtype_or_type, upper_param
from roadpulse.session import shared_dir


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def rollup_projection(clean: DataFrame) -> DataFrame:
    """Columns the daily counts need, subtype defaulted to the type."""
    return clean.select(
        "city",
        "type",
        subtype_or_type("subtype", "type").alias("subtype"),
        "weekday",
        date_of("datetime").alias("date"),
        hour_of("datetime").alias("hour"),
    )


def with_date_and_hour(clean: DataFrame) -> DataFrame:
    """Clean alerts with the date and hour split from the datetime text."""
    return clean.withColumn("date", date_of("datetime")).withColumn("hour", hour_of("datetime"))


def _count(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def daily_type_counts(clean: DataFrame) -> DataFrame:
    """Clean alerts per (local date, city, type); every type counts."""
    dated = clean.select(date_of("datetime").alias("date"), "city", "type")
    return _count(dated, ("date", "city", "type"))


def daily_subtype_counts(clean: DataFrame) -> DataFrame:
    """Clean alerts per (local date, city, type, subtype or type)."""
    return _count(rollup_projection(clean), ("date", "city", "type", "subtype"))


def hourly_type_counts(rollup: DataFrame) -> DataFrame:
    """Clean alerts per (type, local date, hour, city)."""
    return _count(rollup, ("type", "date", "hour", "city"))


def type_totals(subtype_counts: DataFrame) -> DataFrame:
    """Subtype counts summed up to their type."""
    return subtype_counts.groupBy("date", "city", "type").agg(F.sum("count").alias("total"))


def nest_subtypes(subtype_counts: DataFrame) -> DataFrame:
    """Each type's {subtype, count} pairs as one array, ascending subtype.

    The array holds one entry per distinct subtype label of a (date, city,
    type) group, so its size is bounded by the label vocabulary, not by the
    number of alerts.
    """
    pairs = F.struct(F.col("subtype"), F.col("count"))
    return subtype_counts.groupBy("date", "city", "type").agg(
        F.array_sort(F.collect_list(pairs)).alias("subtypes")
    )


def drilldown(clean: DataFrame, city: str | None = None, date=None) -> DataFrame:
    """Type totals with nested subtype counts per (date, city, type).

    ``city`` and ``date`` select one slice; ``None`` keeps every city or
    date.  The city filter reaches the scan; the date is derived from the
    surviving row, so it is applied above the de-duplication.
    """
    rows = rollup_projection(clean)
    if city is not None:
        rows = rows.where(F.col("city") == F.lit(city))
    if date is not None:
        rows = rows.where(F.col("date") == F.lit(_as_date(date)))
    counts = _count(rows, ("date", "city", "type", "subtype"))
    pairs = F.struct(F.col("subtype"), F.col("count"))
    return counts.groupBy("date", "city", "type").agg(
        F.sum("count").alias("total"),
        F.array_sort(F.collect_list(pairs)).alias("subtypes"),
    )


def rank_cities(type_counts: DataFrame) -> DataFrame:
    """Rank cities by descending count within each (date, type).

    Ties go to the alphabetically first city.  The window runs over the
    aggregated counts, one row per city, never over raw alerts.
    """
    w = Window.partitionBy("date", "type").orderBy(F.desc("count"), F.asc("city"))
    return type_counts.select(
        "date", "type", "city", "count", F.row_number().over(w).alias("rank")
    )


def filter_type_date(df: DataFrame, type_: str, date) -> DataFrame:
    """Rows of one type (parameter upper-cased) and one local date."""
    return df.where((F.col("type") == F.lit(upper_param(type_))) & (F.col("date") == F.lit(_as_date(date))))


def filter_city_date(df: DataFrame, city: str, date) -> DataFrame:
    """Rows of exactly one city and one local date."""
    return df.where((F.col("city") == F.lit(city)) & (F.col("date") == F.lit(_as_date(date))))


def events_across_cities(clean: DataFrame, type_: str, date) -> DataFrame:
    """Cities ranked by how many clean alerts of one type they had on one date."""
    counts = filter_type_date(daily_type_counts(clean), type_, date)
    return rank_cities(counts)


def dimension_values(clean: DataFrame) -> DataFrame:
    """Distinct selectable cities, types, local dates and weekdays.

    Each clean row contributes four (dimension, value) pairs; the distinct
    is a partial aggregation, so each task sends at most one row per value.
    """
    pairs = F.array(
        F.struct(F.lit("city").alias("dimension"), F.col("city").alias("value")),
        F.struct(F.lit("type").alias("dimension"), F.col("type").alias("value")),
        F.struct(F.lit("date").alias("dimension"), F.substring("datetime", 1, 10).alias("value")),
        F.struct(F.lit("weekday").alias("dimension"), F.col("weekday").alias("value")),
    )
    return (
        clean.select(F.explode(pairs).alias("p"))
        .select("p.dimension", "p.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


def sort_by_time(clean: DataFrame) -> DataFrame:
    """Clean alerts with ``seq``, the position in their city by local time.

    Ties are broken by type, lat and lng.  Rows are counted by day and by
    poll second; see ``number_rows``.
    """
    dated = clean.withColumn("_day", F.floor(F.col("time_stamp") / 86400))
    return number_rows(dated, within=("city",), levels=("_day", "time_stamp"), rest=("type", "lat", "lng")).drop("_day")


def sort_by_key(df: DataFrame, keys) -> DataFrame:
    """Rows with ``seq``, the 1-based position in ascending key order.

    The last key column is numbered inside groups of the leading ones, which
    are counted level by level, so the first should have few values.
    """
    keys = tuple(keys)
    return number_rows(df, within=(), levels=keys[:-1], rest=keys[-1:])


def number_rows(df: DataFrame, within: tuple, levels: tuple, rest: tuple) -> DataFrame:
    """Number rows 1..n by (levels, rest), a unique order, restarting per ``within``.

    Rows are counted per group of all levels, with partial aggregation.  From
    the first level down, a running sum over the values of one level inside
    the one above gives each group's offset, and ``row_number`` inside a group
    adds the position.  So one task orders the values of one level at most,
    such as the days of a city or the poll seconds of a day, never all groups
    or rows.  The result is deterministic: a recomputed task numbers its rows
    the same way.
    """
    groups = [*within, *levels]
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    offsets = None
    for depth, level in enumerate(levels):
        path = [*within, *levels[:depth]]
        before = Window.partitionBy(*path).orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
        totals = sizes.groupBy(*path, level).agg(F.sum("_n").alias("_n"))
        own = totals.select(*path, level, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
        if offsets is not None:
            own = own.join(offsets, path).withColumn("_before", F.col("_before") + F.col("_offset"))
        offsets = own.select(*path, level, F.col("_before").alias("_offset"))
    local = df.withColumn("_local", F.row_number().over(Window.partitionBy(*groups).orderBy(*rest)))
    seq = (F.col("_local") + F.col("_offset")).cast("long")
    return local.join(offsets, groups, "inner").select(*df.columns, seq.alias("seq"))


def daily_type_trend(type_counts: DataFrame, days: int = 7) -> DataFrame:
    """Daily type counts with their trailing ``days``-day average per city and type.

    The average is over calendar days (a day without alerts counts as 0):
    the sum of counts on the last ``days`` dates up to and including the
    row's date, divided by ``days``, or by the days since the city's first
    count while these are fewer.  The windows run over one row per day of a
    (city, type), never over raw alerts.
    """
    day = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("city", "type").orderBy(day).rangeBetween(-(days - 1), 0)
    covered = day - F.min(day).over(Window.partitionBy("city")) + 1
    return type_counts.select(
        "date",
        "city",
        "type",
        "count",
        (F.sum("count").over(w) / F.least(covered, F.lit(days))).alias(f"avg_{days}d"),
    )


def typical_week(clean: DataFrame) -> DataFrame:
    """Average number of clean alerts per city, type, weekday and hour.

    ``days`` counts the dates of that weekday on which the city has any clean
    alert, so a day with reports but none of the type counts as zero, and a day
    without reports doesn't count.  Both sides of the join are summaries.
    """
    dated = rollup_projection(clean).groupBy("city", "type", "weekday", "date", "hour").agg(F.count(F.lit(1)).alias("n"))
    days = dated.groupBy("city", "weekday").agg(F.countDistinct("date").alias("days"))
    alerts = dated.groupBy("city", "type", "weekday", "hour").agg(F.sum("n").alias("alerts"))
    week = alerts.join(days, ["city", "weekday"])
    return week.select("city", "type", "weekday", "hour", "alerts", "days", (F.col("alerts") / F.col("days")).alias("mean_alerts"))


def audit_counts(served: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare stored daily counts with recomputed ones, both with type, date, city and count.

    One row per (type, date, city) of either side.  ``status`` is 'outside' for
    dates beyond those recomputed, 'missing' or 'surplus' where only the
    recomputed or only the stored row exists, 'same', or 'stale' for different
    counts, a null count included.  The recomputed counts are checkpointed,
    since their range of dates and the comparison both need them.
    """
    shared_dir(actual.sparkSession)
    key = ["type", "date", "city"]
    actual = actual.select(*key, F.col("count").alias("actual_count")).checkpoint()
    first, last = actual.agg(F.min("date"), F.max("date")).first()
    stored = served.select(*key, F.col("count").alias("served_count"), F.lit(True).alias("_served"))
    covered = F.coalesce(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")), F.lit(False))
    status = (
        F.when(~covered, "outside")
        .when(F.col("_served").isNull(), "missing")
        .when(F.col("actual_count").isNull(), "surplus")
        .when(F.col("served_count") == F.col("actual_count"), "same")
        .otherwise("stale")
    )
    return stored.join(actual, key, "full_outer").select(*key, "served_count", "actual_count", status.alias("status"))
