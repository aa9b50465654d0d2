"""Cleaning: archived snapshots to one clean alert per city, point and type.

Stages, all narrow except the final de-duplication:

1. drop snapshots without a poll time or alert list, and snapshots of
   cities missing from the city table (a broadcast join);
2. ``posexplode`` the alert list, one row per alert;
3. type the text fields (coordinates, thumbs-up count);
4. shift the poll time to standard local time;
5. keep the first report per (city, lat, lng, type) over all history.

Everything that the cleaning drops is accounted for by
``quarantine_rejects`` with a reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import clock_text, clock_weekday, decimal_or_null, integer_or_null, local_epoch
from roadpulse.operators.common import pick_per_key
from roadpulse.schemas import CLEAN_COLUMNS

CLEAN_KEY = ("city", "lat", "lng", "type")


class Split(NamedTuple):
    """Rows a step accepts, and the rows it sets aside with a ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def with_city_zone(snapshots: DataFrame, cities: DataFrame) -> Split:
    """Attach each snapshot's zone and standard offset by exact city name.

    Snapshots of cities missing from ``cities`` are set aside with reason
    'unknown_city'.  The city table is a broadcast dimension.
    """
    dim = cities.select("city", "zone", "utc_offset_s")
    rows = snapshots.join(dim, "city", "inner")
    rejects = snapshots.join(dim.select("city"), "city", "left_anti").withColumn(
        "reason", F.lit("unknown_city")
    )
    return Split(rows, rejects)


def explode_alerts(snapshots: DataFrame, keep: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per alert, carrying the snapshot's city and poll time.

    ``pos`` is the 0-based position in the list.  Empty or null lists give
    no row; copies of a snapshot give copies of its alerts.  ``keep`` names
    further snapshot columns to carry along, ``extra`` further alert fields.
    """
    exploded = snapshots.select(
        "city", "time_stamp", *keep, F.posexplode("alerts").alias("pos", "a")
    )
    return exploded.select(
        "city",
        "time_stamp",
        *keep,
        "pos",
        F.col("a.type").alias("type"),
        F.col("a.subType").alias("subType"),
        F.col("a.latitude").alias("latitude"),
        F.col("a.longitude").alias("longitude"),
        F.col("a.numOfThumbsUp").alias("numOfThumbsUp"),
        *[F.col(f"a.{name}").alias(name) for name in extra],
    )


def normalize_alerts(alerts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type alert fields; no row is dropped.

    lat, lng: trimmed text read as finite doubles, else null; subtype: the
    subType text unchanged; numofthumbsup: an integer, else null.
    """
    return alerts.select(
        "city",
        "time_stamp",
        *keep,
        "pos",
        "type",
        F.col("subType").alias("subtype"),
        decimal_or_null("latitude").alias("lat"),
        decimal_or_null("longitude").alias("lng"),
        integer_or_null("numOfThumbsUp").alias("numofthumbsup"),
    )


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """First report per (city, lat, lng, type) over all history.

    Input: normalized alerts.  Rows without a point, type or poll time are
    dropped.  The first row by ascending time_stamp, then subtype, then
    numofthumbsup (nulls last) is kept; later reports at the same point and
    type add nothing, whatever their date or subtype.
    """
    usable = alerts.where(
        F.col("lat").isNotNull()
        & F.col("lng").isNotNull()
        & F.col("type").isNotNull()
        & F.col("time_stamp").isNotNull()
    )
    picked = pick_per_key(usable, CLEAN_KEY, ("time_stamp", "subtype", "numofthumbsup"))
    return picked.select(*CLEAN_KEY, "subtype", "numofthumbsup", "time_stamp")


def alert_candidates(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Usable alerts of usable snapshots, with the local epoch as time_stamp."""
    usable = snapshots.where(F.col("time_stamp").isNotNull() & F.col("alerts").isNotNull())
    zoned = with_city_zone(usable.select("city", "time_stamp", "alerts"), cities).rows
    shifted = zoned.select(
        "city",
        local_epoch("time_stamp", "utc_offset_s").alias("time_stamp"),
        "alerts",
    )
    typed = normalize_alerts(explode_alerts(shifted))
    return typed.where(
        F.col("type").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )


def stamp_local_clock(df: DataFrame) -> DataFrame:
    """Add datetime ('YYYY-MM-DD HH:MM') and weekday of the local epoch."""
    return df.withColumn("datetime", clock_text("time_stamp")).withColumn(
        "weekday", clock_weekday("time_stamp")
    )


def clean_alerts(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """The clean alert table: one row per (city, lat, lng, type).

    The survivor is the first candidate by local time_stamp, subtype and
    thumbs-up count, nulls last; its clock text and weekday are computed
    after the de-duplication, on the surviving rows only.
    """
    candidates = alert_candidates(snapshots, cities)
    picked = pick_per_key(candidates, CLEAN_KEY, ("time_stamp", "subtype", "numofthumbsup"))
    return stamp_local_clock(picked).select(*CLEAN_COLUMNS)


def quarantine_rejects(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Archived snapshots and alerts the cleaning cannot use, with a reason.

    Per snapshot the first of 'no_time_stamp', 'no_alerts' and
    'unknown_city' gives one row with a null ``pos``.  Alerts of usable
    snapshots give a row for 'no_type' or, failing that, 'bad_coordinate'.
    Together with ``alert_candidates`` every alert is accounted for.
    """
    dim = cities.select("city").withColumn("_known", F.lit(True))
    snaps = snapshots.select("city", "dt", "hr", "time_stamp", "alerts").join(dim, "city", "left")
    reason = (
        F.when(F.col("time_stamp").isNull(), F.lit("no_time_stamp"))
        .when(F.col("alerts").isNull(), F.lit("no_alerts"))
        .when(F.col("_known").isNull(), F.lit("unknown_city"))
    )
    # One list per snapshot, so that the archive is read once: its alerts, or a single empty entry for the snapshot itself.
    entry = "struct<type: string, latitude: string, longitude: string>"
    alerts = F.arrays_zip("alerts.type", "alerts.latitude", "alerts.longitude").cast(f"array<{entry}>")
    itself = F.array(F.lit(None).cast(entry))
    entries = snaps.withColumn("_reason", reason).select(
        "city", "dt", "hr", "time_stamp", "_reason", F.posexplode(F.when(F.col("_reason").isNull(), alerts).otherwise(itself)).alias("_pos", "a")
    )
    alert_reason = F.when(F.col("a.type").isNull(), F.lit("no_type")).when(
        decimal_or_null("a.latitude").isNull() | decimal_or_null("a.longitude").isNull(), F.lit("bad_coordinate")
    )
    return entries.select(
        "city",
        "dt",
        "hr",
        "time_stamp",
        F.when(F.col("_reason").isNull(), F.col("_pos")).alias("pos"),
        F.coalesce("_reason", alert_reason).alias("reason"),
    ).where(F.col("reason").isNotNull())


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Reject counts per (city, archive day, reason)."""
    return rejects.groupBy("city", "dt", "reason").agg(F.count(F.lit(1)).alias("rejects"))
