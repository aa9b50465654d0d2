"""Hotspot points and density grids.

A hotspot point is a clean alert reduced to 32-bit coordinates per city,
type, weekday, date and hour; nearby alerts a few millionths of a degree
apart merge.  Density grids bin points into square Web Mercator cells and
smooth them over the 3 x 3 neighbourhood, as a heat map layer would.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import DAY_PARTS, PARTS_OF_DAY, date_of, hour_of, time_of_day_hours, upper_param
from roadpulse.functions.clock import day_part_hours, hour_of_label
from roadpulse.operators.common import pick_per_key

POINT_KEY = ("city", "type", "weekday", "date", "hour", "lat", "lng")
POINT_COLUMNS = POINT_KEY + ("subtype",)


def hotspot_projection(clean: DataFrame, keep_time: bool = False) -> DataFrame:
    """Columns hotspot maps need; the subtype is kept as reported."""
    cols = [
        "city",
        "type",
        "lat",
        "lng",
        "subtype",
        "weekday",
        date_of("datetime").alias("date"),
        hour_of("datetime").alias("hour"),
    ]
    if keep_time:
        cols.append("time_stamp")
    return clean.select(*cols)


def hotspot_points(clean: DataFrame) -> DataFrame:
    """One point per (city, type, weekday, date, hour, 32-bit lat, lng).

    The subtype is the one of the group's latest alert by time_stamp, ties
    by the greatest subtype, nulls lowest.
    """
    rows = hotspot_projection(clean, keep_time=True).select(
        "city",
        "type",
        "weekday",
        "date",
        "hour",
        F.col("lat").cast("float").alias("lat"),
        F.col("lng").cast("float").alias("lng"),
        "time_stamp",
        "subtype",
    )
    picked = pick_per_key(rows, POINT_KEY, ("time_stamp", "subtype"), latest=True)
    return picked.select(*POINT_COLUMNS)


def filter_city_type_weekday(points: DataFrame, city: str, type_: str, weekday: str) -> DataFrame:
    """Points of one city, type (parameter upper-cased) and weekday, all dates."""
    return points.where(
        (F.col("city") == F.lit(city))
        & (F.col("type") == F.lit(upper_param(type_)))
        & (F.col("weekday") == F.lit(weekday))
    )


def filter_day_part(points: DataFrame, label: str) -> DataFrame:
    """Points whose hour lies in a named part of the day."""
    lo, hi = day_part_hours(label)
    return points.where(F.col("hour").between(lo, hi))


def filter_hour(points: DataFrame, label: str) -> DataFrame:
    """Points of the one hour named by a clock label such as '5pm'."""
    return points.where(F.col("hour") == F.lit(hour_of_label(label)))


def with_city_center(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Attach center_lat, center_lng of each row's city (broadcast join)."""
    dim = cities.select("city", "center_lat", "center_lng")
    return df.join(dim, "city", "left")


def hotspots(
    clean: DataFrame,
    cities: DataFrame,
    city: str,
    type_: str,
    weekday: str,
    time_of_day: str = "all day",
) -> DataFrame:
    """Points of one city, type and weekday over all dates, with the centre.

    ``time_of_day`` is 'all day', a part of the day or a clock label; any
    other value is an error raised before any work.
    """
    lo, hi = time_of_day_hours(time_of_day)
    points = filter_city_type_weekday(hotspot_points(clean), city, type_, weekday)
    points = points.where(F.col("hour").between(lo, hi))
    centred = with_city_center(points, cities)
    return centred.select(
        "city",
        "type",
        "weekday",
        "date",
        "hour",
        F.col("lat").cast("double").alias("lat"),
        F.col("lng").cast("double").alias("lng"),
        "subtype",
        "center_lat",
        "center_lng",
    )


# Smoothing kernel over the 3 x 3 block of cells: (dx, dy, weight).
KERNEL = tuple(
    (dx, dy, 4 if dx == dy == 0 else (2 if dx == 0 or dy == 0 else 1))
    for dx in (-1, 0, 1)
    for dy in (-1, 0, 1)
)


def mercator_pixel(lat, lng, zoom: int = 13) -> tuple:
    """Columns (x, y): where a point lies on a Web Mercator map that is ``256 * 2**zoom`` pixels wide."""
    width = 256.0 * (2**zoom)
    phi = F.radians(F.col(lat).cast("double"))
    x = (F.col(lng).cast("double") + 180.0) / 360.0 * width
    y = (1.0 - F.log(F.tan(phi) + 1.0 / F.cos(phi)) / math.pi) / 2.0 * width
    return x, y


def mercator_cell(lat, lng, zoom: int = 13, radius_px: int = 25) -> tuple:
    """Columns (cx, cy): the Web Mercator cell of a point, ``radius_px`` pixels square."""
    x, y = mercator_pixel(lat, lng, zoom)
    return (
        F.floor(x / radius_px).cast("long").alias("cx"),
        F.floor(y / radius_px).cast("long").alias("cy"),
    )


def heat_density(points: DataFrame, zoom: int = 13, radius_px: int = 25, by: tuple[str, ...] = ()) -> DataFrame:
    """Smoothed density grid of unweighted points, per ``by`` slice.

    Two aggregations: points per cell (partial aggregation collapses hot
    spots inside each task), then each occupied cell spreads its count to
    its 3 x 3 neighbourhood with weights 4 (centre), 2 (edges) and 1
    (corners).  Only occupied cells are spread, so the second shuffle is at
    most nine rows per occupied cell.  Cells with density 0 are left out.
    """
    cx, cy = mercator_cell("lat", "lng", zoom, radius_px)
    cells = points.select(*by, cx, cy).groupBy(*by, "cx", "cy").agg(F.count(F.lit(1)).alias("n"))
    kernel = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(w).alias("w")) for dx, dy, w in KERNEL]
    )
    spread = cells.select(*by, "cx", "cy", "n", F.explode(kernel).alias("k")).select(
        *by,
        (F.col("cx") + F.col("k.dx")).alias("cx"),
        (F.col("cy") + F.col("k.dy")).alias("cy"),
        F.when((F.col("k.dx") == 0) & (F.col("k.dy") == 0), F.col("n")).otherwise(F.lit(0)).alias("p"),
        (F.col("n") * F.col("k.w")).alias("d"),
    )
    grid = spread.groupBy(*by, "cx", "cy").agg(
        F.sum("p").cast("long").alias("points"), F.sum("d").cast("long").alias("density")
    )
    return grid.where(F.col("density") > 0)


def weekday_heat_maps(points: DataFrame, zoom: int = 13, radius_px: int = 25) -> DataFrame:
    """Density grids for every (city, type, weekday) and time of day.

    Each point belongs to 'all day' and to exactly one of the four parts of
    the day, so it is emitted twice before the grid is computed per slice.
    """
    part = F.lit(None).cast("string")
    for label in PARTS_OF_DAY:
        lo, hi = DAY_PARTS[label]
        part = F.when(F.col("hour").between(lo, hi), F.lit(label)).otherwise(part)
    sliced = points.select(
        "city",
        "type",
        "weekday",
        "lat",
        "lng",
        F.explode(F.array(F.lit("all day"), part)).alias("time_of_day"),
    )
    grid = heat_density(sliced, zoom, radius_px, by=("city", "type", "weekday", "time_of_day"))
    return grid.select("city", "type", "weekday", "time_of_day", "cx", "cy", "points", "density")


def recurring_hotspots(points: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` points of each city and type that recur in most hour slots.

    slots = the number of (date, hour) slots a 32-bit point appears in;
    days = the number of distinct dates.  Points are ranked by slots, then
    days, descending, ties by ascending lat, lng.  Counting is a partial
    aggregation; the ranking keeps ``top`` rows per (city, type), which
    Spark plans as a per-task limit before the shuffle.
    """
    per_point = points.groupBy("city", "type", "lat", "lng").agg(
        F.count(F.lit(1)).alias("slots"), F.countDistinct("date").alias("days")
    )
    w = Window.partitionBy("city", "type").orderBy(F.desc("slots"), F.desc("days"), "lat", "lng")
    ranked = per_point.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("city", "type", "rank", "lat", "lng", "slots", "days")
