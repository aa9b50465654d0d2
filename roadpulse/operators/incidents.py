"""Incidents: what the feed reports under one id, and how they bring about each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.clock import SECONDS_PER_DAY
from roadpulse.operators.common import pick_per_key
from roadpulse.operators.components import connected
from roadpulse.operators.hotspots import mercator_cell, mercator_pixel
from roadpulse.operators.live import archive_live_rows
from roadpulse.session import stored

# Web Mercator has no place for the poles; farther points have no cell.
MAX_LATITUDE = 85.0


def incidents(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """The first report of each incident: (city, type, uuid) with event_time, lat and lng.

    ``snapshots`` must hold the alerts' ``uuid``; alerts without one are left
    out.  Of reports at the same moment the one with the smallest lat, then
    lng, counts.
    """
    rows = archive_live_rows(snapshots, cities, extra=("uuid",))
    placed = rows.where(F.col("uuid").isNotNull() & (F.abs("lat") <= MAX_LATITUDE))
    return pick_per_key(placed, ("city", "type", "uuid"), ("event_time", "lat", "lng"))


def followers(found: DataFrame, cause: str, effect: str, within_s: int = 3600) -> DataFrame:
    """Per incident of type ``cause``, the ``effect`` incidents that begin near it soon after.

    Near means the same city and the same or a neighbouring map cell (25
    pixels at zoom 13); soon means later by at most ``within_s`` seconds.
    ``effects`` is their number and ``first_effect`` the earliest one's time.
    Each cause is copied to the nine cells and two time buckets that can hold
    its effects, so both sides meet by city, cell and bucket, and only
    incidents that are close in place and time are compared.  A cell's effects
    at one moment are counted beforehand.
    """
    cx, cy = mercator_cell("lat", "lng")
    moment = F.unix_micros("event_time")
    bucket = F.floor(moment / F.lit(within_s * 1_000_000))
    located = found.where(F.col("type").isin(cause, effect)).select("*", cx, cy, moment.alias("_at"), bucket.alias("_bucket"))
    causes = located.where(F.col("type") == cause)
    around = [F.struct((F.col("cx") + x).alias("cx"), (F.col("cy") + y).alias("cy")) for x in (-1, 0, 1) for y in (-1, 0, 1)]
    places = causes.select("city", "uuid", "_at", F.explode(F.array(*around)).alias("_cell"), F.col("_bucket").alias("_own"))
    places = places.select("city", "uuid", F.col("_at").alias("_from"), "_cell.*", F.explode(F.array("_own", F.col("_own") + 1)).alias("_bucket"))
    where = ["city", "cx", "cy", "_bucket"]
    effects = located.where(F.col("type") == effect).groupBy(*where, "_at").agg(F.count(F.lit(1)).alias("_n"))
    after = F.col("_at") - F.col("_from")
    near = places.join(effects, where).where((after > 0) & (after <= within_s * 1_000_000))
    counted = near.groupBy("city", "uuid").agg(F.sum("_n").alias("effects"), F.timestamp_micros(F.min("_at")).alias("first_effect"))
    rows = causes.select("city", "uuid", "event_time", "lat", "lng").join(counted, ["city", "uuid"], "left")
    return rows.withColumn("effects", F.coalesce("effects", F.lit(0)).cast("long"))


def merge_reports(found: DataFrame, within_s: int = 300, within_px: float = 25.0) -> DataFrame:
    """Reports of one road event merged into one incident.

    Reports of the same city and type belong together if they began at most
    ``within_s`` seconds and ``within_px`` pixels (at zoom 13) apart, or if a
    chain of such reports joins them.  An incident has the uuid, time and place
    of its first report, the time of its last one and their number.

    Reports are first put into blocks of space and time so small that all
    reports in one belong together.  Only reports of neighbouring blocks are
    compared, and the blocks are what is chained, so a crowded place costs one
    node for each few minutes, however many drivers report it.  Blocks and
    links grow with the reports, so joins shuffle them and none is broadcast.
    """
    side, span = 0.7 * within_px, within_s * 1_000_000  # the diagonal of a block is a little shorter than within_px
    x, y = mercator_pixel("lat", "lng")
    placed = found.select("*", x.alias("_x"), y.alias("_y"), F.unix_micros("event_time").alias("_at"))
    block = F.struct("city", "type", *(F.floor(F.col(c) / size).alias(n) for n, c, size in (("t", "_at", span), ("x", "_x", side), ("y", "_y", side))))
    placed = stored(placed.withColumn("_block", block), "reports")

    points = placed.select("_block", "_x", "_y", "_at").distinct()
    steps = [(t, i, j) for t in (0, 1) for i in range(-2, 3) for j in range(-2, 3) if (t, i, j) > (0, 0, 0)]
    step = F.explode(F.array(*(F.struct(*map(F.lit, s)) for s in steps))).alias("_step")
    b, s = "_block", "_step"
    other = F.struct(f"{b}.city", f"{b}.type", *((F.col(f"{b}.{n}") + F.col(f"{s}.col{i}")).alias(n) for i, n in enumerate("txy", 1))).alias("_other")
    reach = points.select("*", step).select(F.col(b).alias("_from"), F.col("_x").alias("_px"), F.col("_y").alias("_py"), F.col("_at").alias("_pt"), other)
    # How far a point is from the nearest edge of the other block; blocks out of reach are left out before the shuffle.
    gaps = [F.greatest(F.col(f"_other.{n}") * side - F.col(p), F.col(p) - (F.col(f"_other.{n}") + 1) * side, F.lit(0.0)) for n, p in (("x", "_px"), ("y", "_py"))]
    reach = reach.where(gaps[0] * gaps[0] + gaps[1] * gaps[1] <= within_px**2 + 0.001)
    close = (F.pow(F.col("_x") - F.col("_px"), 2) + F.pow(F.col("_y") - F.col("_py"), 2) <= within_px**2) & (F.abs(F.col("_at") - F.col("_pt")) <= span)
    links = reach.join(points.hint("merge"), F.col("_other") == F.col(b)).where(close).select("_from", "_other").distinct()

    merged = placed.join(connected(links).hint("merge"), F.col(b) == F.col("node"), "left")
    first = F.min(F.struct("event_time", "uuid", "lat", "lng")).alias("_first")
    incident = merged.groupBy("city", "type", F.coalesce("component", b).alias("_incident")).agg(
        first, F.max("event_time").alias("last_report"), F.count(F.lit(1)).alias("reports")
    )
    return incident.select("city", "type", "_first.uuid", "_first.event_time", "_first.lat", "_first.lng", "last_report", "reports")


def hotspot_hit_rate(found: DataFrame, recent_days: int = 7, hot_cells: int = 10) -> DataFrame:
    """How many of the latest incidents began where earlier ones were most frequent.

    Per city and type, the ``hot_cells`` map cells with most incidents up to
    ``recent_days`` before the newest incident of all are hot (ties: smallest
    cx, then cy), and ``hits`` are the later incidents in them.  Groups without
    later incidents have no row.  Incidents are counted per cell before they
    are ranked, so the ranking sees no more rows than a city has cells.
    """
    found = stored(found, "incidents")
    at = F.unix_micros("event_time")
    split = (found.agg(F.max(at)).first()[0] or 0) - recent_days * SECONDS_PER_DAY * 1_000_000
    cells = found.groupBy("city", "type", *mercator_cell("lat", "lng")).agg(
        F.count_if(at <= split).alias("past"), F.count_if(at > split).alias("recent")
    )
    rank = F.row_number().over(Window.partitionBy("city", "type").orderBy(F.desc("past"), "cx", "cy"))
    hot = (F.col("_rank") <= hot_cells) & (F.col("past") > 0)
    hits = F.sum(F.when(hot, F.col("recent")).otherwise(0)).alias("hits")
    totals = cells.withColumn("_rank", rank).groupBy("city", "type").agg(F.sum("past").alias("past"), F.sum("recent").alias("recent"), hits)
    return totals.where(F.col("recent") > 0).withColumn("hit_rate", F.col("hits") / F.col("recent"))


def worst_streets(snapshots: DataFrame, cities: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` streets of each city and type by number of alerts, ties by name.

    An alert counts once, however many polls repeat it, for the street of its
    first report that names one.  ``snapshots`` must hold the alerts' ``uuid``
    and ``street``.
    """
    name = F.trim(F.col("street"), F.lit(" \t\n\r\f\v"))
    rows = archive_live_rows(snapshots, cities, extra=("uuid", "street")).where(F.col("uuid").isNotNull() & (name != ""))
    alerts = pick_per_key(rows, ("city", "type", "uuid"), ("event_time", "street"))
    counts = alerts.groupBy("city", "type", name.alias("street")).agg(F.count(F.lit(1)).alias("alerts"))
    rank = F.row_number().over(Window.partitionBy("city", "type").orderBy(F.desc("alerts"), "street"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select("city", "type", "rank", "street", "alerts")
