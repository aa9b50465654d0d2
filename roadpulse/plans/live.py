"""Live-view reports over the stored broker messages of a warehouse folder.

The stored messages replay the stream: the live view at the newest event
time (or at a chosen moment) is computed in batch with the same
operators the streaming job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions import impact_scale as scale
from roadpulse.functions import marker_class as category
from roadpulse.functions import marker_title as title
from roadpulse.operators import live as ops
from roadpulse.plans import tables


def live_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every usable alert row of the messages, before any expiry."""
    return ops.live_projection(tables.messages(spark, root), tables.cities(spark, root))


def parse_snapshots(spark: SparkSession, root: str, rejects_dir: str | None = None) -> DataFrame:
    """Each message decoded, with a reason where it cannot be used; those messages are stored as rejects."""
    parsed = ops.parse_snapshots(tables.messages(spark, root).select("topic", "partition", "offset", "value"))
    tables.store_rejects(parsed.where("reason is not null").select("topic", "partition", "offset", "reason"), "message", rejects_dir)
    return parsed


def live_as_of(spark: SparkSession, root: str, as_of=None, ttl: float = ops.DEFAULT_TTL_S, city: str | None = None) -> DataFrame:
    """Unexpired live alerts at ``as_of`` (default: the newest event time), of all cities or one."""
    return _of_city(ops.live_as_of(live_projection(spark, root), as_of=as_of, ttl=ttl), city)


def _of_city(rows: DataFrame, city: str | None) -> DataFrame:
    return rows if city is None else ops.filter_live_city(rows, city)


def filter_live_city(spark: SparkSession, root: str, city: str = "los_angeles") -> DataFrame:
    """The live alerts of one city."""
    return ops.filter_live_city(live_as_of(spark, root), city)


def live_json(spark: SparkSession, root: str, city: str | None = None, as_of=None) -> DataFrame:
    """One {"alerts": [...]} document per known city."""
    return ops.live_json(live_as_of(spark, root, as_of, city=city), _of_city(tables.cities(spark, root), city))


def live_geojson(spark: SparkSession, root: str, city: str | None = None, as_of=None) -> DataFrame:
    """One GeoJSON FeatureCollection per known city."""
    return ops.live_geojson(live_as_of(spark, root, as_of, city=city), _of_city(tables.cities(spark, root), city))


def geojson_feature(spark: SparkSession, root: str) -> DataFrame:
    """One GeoJSON Point feature per live alert."""
    return ops.geojson_features(live_as_of(spark, root))


def live_markers(spark: SparkSession, root: str, city: str | None = None, as_of=None) -> DataFrame:
    """Live alerts with marker category, title and city centre."""
    return ops.live_markers(live_as_of(spark, root, as_of, city=city), _of_city(tables.cities(spark, root), city))


def live_impact(spark: SparkSession, root: str, city: str | None = None, as_of=None) -> DataFrame:
    """Live alerts with impact scale, title and city centre."""
    return ops.live_impact(live_as_of(spark, root, as_of, city=city), _of_city(tables.cities(spark, root), city))


def live_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live alerts and thumbs-up per city and type."""
    return ops.live_type_counts(live_as_of(spark, root))


def live_hotspots(spark: SparkSession, root: str, city: str = "los_angeles", type_: str = "JAM") -> DataFrame:
    """Density grid of one city's live alerts of one type."""
    return ops.live_hotspots(live_as_of(spark, root), city, type_)


def marker_title(spark: SparkSession, root: str) -> DataFrame:
    """Marker title of every alert row."""
    rows = live_projection(spark, root)
    return rows.select("city", "type", "subtype", "numofthumbsup", title("subtype", "type", "numofthumbsup").alias("title"))


def marker_class(spark: SparkSession, root: str) -> DataFrame:
    """Live-map category of every alert row."""
    rows = live_projection(spark, root)
    return rows.select("city", "type", "subtype", category("type", "subtype").alias("marker_class"))


def impact_scale(spark: SparkSession, root: str) -> DataFrame:
    """Impact circle size of every alert row."""
    rows = live_projection(spark, root)
    return rows.select("city", "type", "subtype", "numofthumbsup", scale("numofthumbsup").alias("scale"))


def live_from_archive(spark: SparkSession, root: str, as_of: str = "2025-03-10T17:00:00+00:00", ttl: float = ops.DEFAULT_TTL_S) -> DataFrame:
    """The live view at a past moment from the hourly archive."""
    return ops.live_from_archive(tables.archive(spark, root), tables.cities(spark, root), as_of, ttl)


def message_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Arrival lateness of usable messages per city and poll hour."""
    return ops.message_lateness(tables.messages(spark, root), tables.cities(spark, root))


def alert_episodes(spark: SparkSession, root: str, ttl_s: float = ops.DEFAULT_TTL_S) -> DataFrame:
    """Report episodes (lifetimes) of every live key over the hourly archive."""
    rows = ops.archive_live_rows(tables.archive(spark, root), tables.cities(spark, root))
    return ops.alert_episodes(rows, ttl_s)


def archive_expiries(spark: SparkSession, root: str, ttl_s: float = ops.DEFAULT_TTL_S) -> DataFrame:
    """Expiry events of city days that the stored messages don't cover, from the hourly archive."""
    archived = ops.archive_live_rows(tables.archive(spark, root), tables.cities(spark, root))
    return ops.missed_expiries(archived, live_projection(spark, root), ttl_s)
