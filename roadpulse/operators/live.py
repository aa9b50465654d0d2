"""The live view: latest report per alert key, kept for a time-to-live.

A live alert row is keyed by (city, type, subtype, lat, lng) at 32-bit
coordinates.  The live set at a moment ``as_of`` holds, per key, the row
with the greatest event_time not after ``as_of`` (then the greatest
thumbs-up count, nulls lowest), if that row is younger than ``ttl``
seconds.  Only rows inside the window (as_of - ttl, as_of] can be live, so
the window filter runs before the per-key aggregation.

The same functions serve broker messages (stream or replay) and the
hourly archive.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import (
    decimal_or_null,
    feature_struct,
    impact_scale,
    integer_or_null,
    is_json_object,
    marker_class,
    marker_title,
    numbers_as_text,
    to_json_keep_nulls,
    upper_param,
)
from roadpulse.functions.parsing import is_single
from roadpulse.operators.clean import Split, explode_alerts
from roadpulse.operators.common import pick_per_key
from roadpulse.operators.hotspots import heat_density, with_city_center
from roadpulse.schemas import LIVE_COLUMNS, LIVE_KEY, SNAPSHOT_JSON
from roadpulse.session import shared_dir, stored

DEFAULT_TTL_S = 300


_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def _alerts_field(extra: tuple[str, ...]) -> T.StructField:
    """The field ``alerts`` of a snapshot, with ``extra`` text fields in each alert."""
    alert = SNAPSHOT_JSON["alerts"].dataType.elementType
    return T.StructField("alerts", T.ArrayType(T.StructType([*alert.fields, *(T.StructField(name, T.StringType()) for name in extra)])))


def _alert_objects(json_text, alert: T.StructType) -> F.Column:
    """The elements of ``alerts`` that are objects, one by one, with the fields the jobs use."""
    values = F.from_json(json_text, "alerts array<variant>")["alerts"]
    objects = F.filter(values, lambda x: F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False)))
    return F.transform(objects, lambda x: F.from_json(F.to_json(x), alert))


def _decoded(messages: DataFrame, spelled: bool, extra: tuple[str, ...] = ()) -> DataFrame:
    """Messages with ``value`` replaced by the snapshot's fields and a reason; see ``parse_snapshots``.

    The decoding is the only column of a one-element list that is exploded.
    Otherwise Spark would copy its expressions into every later filter and
    column, and decode each message once for each copy.
    """
    text = F.trim(F.col("value"), F.lit(" \t\r\n"))
    keep = [c for c in messages.columns if c != "value"]
    field = _alerts_field(extra)
    snapshot = T.StructType([SNAPSHOT_JSON["time_stamp"], SNAPSHOT_JSON["city"], field, T.StructField("_corrupt", T.StringType())])
    plain = F.from_json("value", snapshot, _STRICT_JSON).alias("_j")
    content = numbers_as_text("value") if spelled else F.col("value")
    parsed = messages.select(*keep, "value", F.explode(F.array(plain)).alias("_j"))
    alerts = F.from_json(content, T.StructType([field]), _STRICT_JSON)["alerts"] if spelled else F.col("_j.alerts")
    whole = F.when(~F.exists(alerts, lambda x: x.isNull()), alerts)
    flagged = F.col("_j._corrupt").isNotNull() | F.col("_j").isNull()
    braces = F.coalesce(text.startswith("{") & text.endswith("}"), F.lit(False))
    bad = ~braces | ~is_single(text) | (flagged & ~is_json_object(text))
    found = F.struct(F.coalesce(whole, _alert_objects(content, field.dataType.elementType)).alias("alerts"), bad.alias("bad"))
    checked = parsed.select(*keep, "_j", F.explode(F.array(found)).alias("_found"))
    reason = (
        F.when(F.col("_found.bad"), F.lit("bad_json"))
        .when(F.col("_j.time_stamp").isNull(), F.lit("no_time_stamp"))
        .when(F.col("_found.alerts").isNull(), F.lit("no_alerts"))
    )
    good = reason.isNull()
    return checked.select(
        *keep,
        F.when(good, F.col("_j.time_stamp")).alias("time_stamp"),
        F.when(good, F.col("_j.city")).alias("city"),
        F.when(good, F.col("_found.alerts")).alias("alerts"),
        reason.alias("reason"),
    )


def parse_snapshots(messages: DataFrame) -> DataFrame:
    """Decode each message's JSON value into a snapshot, with a reason.

    reason: 'bad_json' (not one JSON object), else 'no_time_stamp' (missing
    or not a number), else 'no_alerts' (missing or not an array), else
    null.  Rows with a reason carry null time_stamp, city and alerts.

    Numbers among the alerts keep their spelling.  Elements of alerts that
    are not objects are left out, texts that look like objects included;
    arrays that hold any are decoded element by element.
    """
    return _decoded(messages, spelled=True)


def split_messages(messages: DataFrame, cities: DataFrame, keep: tuple[str, ...] = (), extra: tuple[str, ...] = (), store: bool = False) -> Split:
    """Decoded snapshots of known city topics, and rejected messages.

    Rejects carry topic, partition, offset and a reason: a decoding reason
    from ``parse_snapshots`` or 'unknown_city' for a topic that is not a
    known city.  Numbers among the alerts may be spelled differently than in
    the message, with the same value, which saves a third of the decoding.
    ``keep`` names further columns of ``messages`` that both parts carry along,
    and ``extra`` further text fields of the alerts.  With ``store``, decoded
    messages are written first, for callers that read the parts several times.
    """
    dim = cities.select(F.col("city").alias("topic")).withColumn("_known", F.lit(True))
    kept = [c for c in ("topic", "partition", "offset", "timestamp", "value", *keep) if c in messages.columns]
    parsed = _decoded(messages.select(*kept), spelled=False, extra=extra).join(dim, "topic", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("_known").isNull(), F.lit("unknown_city")))
    parsed = parsed.withColumn("reason", reason).drop("_known")
    if store:
        parsed = stored(parsed, "decoded-messages")
    rows = parsed.where(F.col("reason").isNull()).drop("reason")
    rejects = parsed.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", *keep, "reason")
    return Split(rows, rejects)


def live_alert_rows(snapshots: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Flatten decoded snapshots to live alert rows (no de-duplication).

    ``snapshots`` has city, time_stamp (epoch seconds) and alerts.  Alerts
    without a type or a numeric point are dropped; subtype null becomes '';
    coordinates are rounded to 32-bit floats; event_time is the poll
    instant with microseconds kept.  ``extra`` names further alert fields to keep.
    """
    alerts = explode_alerts(snapshots, extra=extra)
    lat = decimal_or_null("latitude")
    lng = decimal_or_null("longitude")
    rows = alerts.select(
        "city",
        "type",
        F.coalesce(F.col("subType"), F.lit("")).alias("subtype"),
        lat.cast("float").alias("lat"),
        lng.cast("float").alias("lng"),
        integer_or_null("numOfThumbsUp").alias("numofthumbsup"),
        F.timestamp_seconds("time_stamp").alias("event_time"),
        *extra,
        lat.isNotNull().alias("_lat_ok"),
        lng.isNotNull().alias("_lng_ok"),
    )
    return rows.where(F.col("type").isNotNull() & F.col("_lat_ok") & F.col("_lng_ok")).select(*LIVE_COLUMNS, *extra)


def live_projection(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Live alert rows of every usable message, city = topic."""
    snaps = split_messages(messages, cities).rows.select(F.col("topic").alias("city"), "time_stamp", "alerts")
    return live_alert_rows(snaps)


def _instant(value) -> F.Column:
    if isinstance(value, (int, float)):
        return F.timestamp_seconds(F.lit(float(value)))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.timestamp_seconds(F.lit(value.timestamp()))
    if isinstance(value, str):
        return _instant(_dt.datetime.fromisoformat(value.replace("Z", "+00:00")))
    return value


def latest_event_micros(rows: DataFrame) -> int | None:
    """The greatest event_time of ``rows`` as epoch microseconds.

    One distributed aggregate; the value travels as an integer, so no
    time zone of the Python process can shift it.
    """
    return rows.agg(F.max(F.unix_micros("event_time")).alias("m")).first()["m"]


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per live key, the row with the greatest (event_time, numofthumbsup)."""
    picked = pick_per_key(rows, LIVE_KEY, ("event_time", "numofthumbsup"), latest=True)
    return picked.select(*LIVE_COLUMNS)


def live_as_of(rows: DataFrame, as_of=None, ttl: float = DEFAULT_TTL_S) -> DataFrame:
    """The unexpired live alerts at ``as_of`` (default: the latest event_time).

    A key's latest row at or before ``as_of`` is live if it is less than
    ``ttl`` seconds old.  Rows outside (as_of - ttl, as_of] cannot be live, so
    they are filtered out before the per-key aggregation.

    Without ``as_of``, no row is newer than the moment asked for, so the
    latest row per key is taken from all rows.  That small table is
    checkpointed, and both the newest time and the live rows come from it, so
    ``rows`` are computed once.
    """
    lifetime = F.make_dt_interval(secs=F.lit(float(ttl)))
    if as_of is None:
        shared_dir(rows.sparkSession)
        latest = latest_per_key(rows).checkpoint()
        newest = F.timestamp_micros(F.lit(latest_event_micros(latest)).cast("long"))
        return latest.where(F.col("event_time") > newest - lifetime)
    end = _instant(as_of)
    return latest_per_key(rows.where((F.col("event_time") <= end) & (F.col("event_time") > end - lifetime)))


def filter_live_city(live: DataFrame, city: str) -> DataFrame:
    return live.where(F.col("city") == F.lit(city))


def _per_city_documents(live: DataFrame, cities: DataFrame, item, wrap) -> DataFrame:
    """One JSON document per known city, empty list for cities without rows.

    Items are sorted by type, subtype, lat, lng.  The list per city is the
    live set of one city, which the time-to-live keeps small.
    """
    order = F.struct("type", "subtype", "lat", "lng", "numofthumbsup", "city")
    grouped = live.groupBy("city").agg(F.sort_array(F.collect_list(order)).alias("_rows"))
    items = grouped.select("city", F.transform("_rows", item).alias("_items"))
    dim = cities.select("city")
    joined = dim.join(items, "city", "left")
    empty = F.array().cast(items.schema["_items"].dataType)
    return joined.select("city", to_json_keep_nulls(wrap(F.coalesce("_items", empty))).alias("doc"))


def live_json(live: DataFrame, cities: DataFrame) -> DataFrame:
    """{"alerts": [...]} per city with city, type, subtype, numofthumbsup, lat, lng."""

    def item(r):
        return F.struct(
            r["city"].alias("city"),
            r["type"].alias("type"),
            r["subtype"].alias("subtype"),
            r["numofthumbsup"].alias("numofthumbsup"),
            r["lat"].cast("double").alias("lat"),
            r["lng"].cast("double").alias("lng"),
        )

    return _per_city_documents(live, cities, item, lambda items: F.struct(items.alias("alerts")))


def live_geojson(live: DataFrame, cities: DataFrame) -> DataFrame:
    """A GeoJSON FeatureCollection of live alerts per city."""

    def item(r):
        return feature_struct(r["numofthumbsup"], r["type"], r["subtype"], r["lat"], r["lng"])

    def wrap(items):
        return F.struct(F.lit("FeatureCollection").alias("type"), items.alias("features"))

    return _per_city_documents(live, cities, item, wrap)


def geojson_features(live: DataFrame) -> DataFrame:
    """One GeoJSON Point feature per live row, for exports of any size."""
    return live.select(
        *LIVE_KEY,
        to_json_keep_nulls(feature_struct("numofthumbsup", "type", "subtype", "lat", "lng")).alias("feature"),
    )


def live_markers(live: DataFrame, cities: DataFrame) -> DataFrame:
    """Live alerts with marker category, title and city centre."""
    rows = with_city_center(live, cities)
    return rows.select(
        "city",
        "type",
        "subtype",
        F.col("lat").cast("double").alias("lat"),
        F.col("lng").cast("double").alias("lng"),
        "numofthumbsup",
        marker_title("subtype", "type", "numofthumbsup").alias("title"),
        "center_lat",
        "center_lng",
        marker_class("type", "subtype").alias("marker_class"),
    )


def live_impact(live: DataFrame, cities: DataFrame) -> DataFrame:
    """Live alerts with circle scale, title and city centre."""
    rows = with_city_center(live, cities)
    return rows.select(
        "city",
        "type",
        "subtype",
        F.col("lat").cast("double").alias("lat"),
        F.col("lng").cast("double").alias("lng"),
        "numofthumbsup",
        marker_title("subtype", "type", "numofthumbsup").alias("title"),
        "center_lat",
        "center_lng",
        impact_scale("numofthumbsup").alias("scale"),
    )


def live_type_counts(live: DataFrame) -> DataFrame:
    """Live alerts and their thumbs-up per (city, type)."""
    return live.groupBy("city", "type").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("numofthumbsup").cast("long").alias("thumbs")
    )


def live_hotspots(live: DataFrame, city: str, type_: str, zoom: int = 13, radius_px: int = 25) -> DataFrame:
    """Density grid of one city's live alerts of one type."""
    points = live.where((F.col("city") == F.lit(city)) & (F.col("type") == F.lit(upper_param(type_))))
    return heat_density(points, zoom, radius_px)


def archive_live_rows(snapshots: DataFrame, cities: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Live alert rows from archived snapshots of known cities."""
    usable = snapshots.where(F.col("time_stamp").isNotNull() & F.col("alerts").isNotNull())
    dim = cities.select("city")
    known = usable.select("city", "time_stamp", "alerts").join(dim, "city", "left_semi")
    return live_alert_rows(known, extra)


def _epoch_seconds(value) -> float:
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.timestamp()


def live_from_archive(snapshots: DataFrame, cities: DataFrame, as_of, ttl: float = DEFAULT_TTL_S) -> DataFrame:
    """The live view at a past moment, answered from the hourly archive.

    A slightly wider window on the raw poll time is applied first, so the
    filter reaches the Parquet scan and skips row groups outside it; the
    exact window is applied to event_time afterwards.
    """
    end = _epoch_seconds(as_of)
    near = snapshots.where((F.col("time_stamp") <= end + 1.0) & (F.col("time_stamp") > end - float(ttl) - 1.0))
    return live_as_of(archive_live_rows(near, cities), as_of=end, ttl=ttl)


def message_lateness(messages: DataFrame, cities: DataFrame, late_after_s: float = 120.0) -> DataFrame:
    """How late usable messages reach the broker, per city and UTC poll hour.

    lateness = arrival time minus poll time, in seconds.  Per (city, dt,
    hr) of the poll: the number of messages, their mean and greatest
    lateness, and how many came more than ``late_after_s`` seconds late.
    This is the measure that bounds the stream's watermark delay.
    """
    snaps = split_messages(messages, cities).rows.select(
        F.col("topic").alias("city"),
        "time_stamp",
        (F.unix_micros(F.col("timestamp")) / F.lit(1_000_000.0) - F.col("time_stamp")).alias("lateness_s"),
    )
    epoch = F.floor(F.col("time_stamp")).cast("long")
    day = F.floor(epoch / F.lit(86400)).cast("int")
    hour = F.floor(F.pmod(epoch, F.lit(86400)) / 3600).cast("int")
    dated = snaps.select(
        "city", F.date_from_unix_date(day).cast("string").alias("dt"), hour.alias("hr"), "lateness_s"
    )
    return dated.groupBy("city", "dt", "hr").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("lateness_s").alias("mean_lateness_s"),
        F.max("lateness_s").alias("max_lateness_s"),
        F.sum(F.when(F.col("lateness_s") > F.lit(float(late_after_s)), 1).otherwise(0)).cast("long").alias("late_messages"),
    )


def alert_episodes(rows: DataFrame, ttl_s: float = DEFAULT_TTL_S) -> DataFrame:
    """How long alerts stay reported: one row per episode of each live key.

    An episode is a run of reports of one key (city, type, subtype,
    32-bit point) in which each next report comes less than ``ttl_s``
    seconds after the previous one, the session-window rule of the live
    expiry.  Repeated reports at one moment (archive copies, repeated
    messages) are first collapsed into one, keeping the greatest thumbs-up
    count, so ``reports`` counts distinct poll moments.  Episodes still
    running at the end of the data are reported as they stand.
    """
    moments = rows.groupBy(*LIVE_KEY, "event_time").agg(
        F.max(F.struct(F.col("numofthumbsup").isNotNull().alias("f"), F.col("numofthumbsup").alias("n")))["n"].alias(
            "numofthumbsup"
        )
    )
    gap = f"{int(ttl_s * 1_000_000) - 1} microseconds"  # reports a whole ttl apart are two episodes
    last = F.max(
        F.struct(
            F.col("event_time").alias("t"),
            F.col("numofthumbsup").isNotNull().alias("f"),
            F.col("numofthumbsup").alias("n"),
        )
    )
    episodes = moments.groupBy(*LIVE_KEY, F.session_window("event_time", gap).alias("episode")).agg(
        last.alias("_last"), F.count(F.lit(1)).alias("reports")
    )
    return episodes.select(
        *LIVE_KEY,
        F.col("episode.start").alias("started_at"),
        F.col("_last.t").alias("last_seen"),
        "reports",
        ((F.unix_micros(F.col("_last.t")) - F.unix_micros(F.col("episode.start"))) / F.lit(1_000_000.0)).alias(
            "duration_s"
        ),
        F.col("_last.n").alias("numofthumbsup"),
    )


def missed_expiries(archived: DataFrame, streamed: DataFrame, ttl_s: float = DEFAULT_TTL_S, lateness_s: float = 7 * 3600) -> DataFrame:
    """Expiry events that the live stream could not report, from the archive.

    Both inputs hold live alert rows.  Episodes are formed over the whole
    archive, so one that crosses midnight stays whole.  An episode counts if it
    expired more than ``lateness_s`` before the archive's newest report, and if
    the stream has no row of its city on the UTC date of its last report.
    The episodes are checkpointed: the newest report is read from them as well.
    """
    shared_dir(archived.sparkSession)
    found = alert_episodes(archived, ttl_s).drop("reports", "duration_s").checkpoint()
    newest = latest_event_micros(found.select(F.col("last_seen").alias("event_time")))
    expiry = F.col("last_seen") + F.make_dt_interval(secs=F.lit(float(ttl_s)))
    due = found.withColumn("expires_at", expiry).where(
        F.unix_micros("expires_at") < F.lit(newest).cast("long") - int(lateness_s * 1_000_000)
    )
    day = F.floor(F.unix_micros("last_seen") / F.lit(86_400_000_000))
    covered = streamed.select("city", F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).alias("_day")).distinct()
    missed = due.withColumn("_day", day).join(covered, ["city", "_day"], "left_anti")
    return missed.select(*LIVE_KEY, "started_at", "last_seen", "expires_at", "numofthumbsup")


def city_feeds(rows: DataFrame, cities: DataFrame, as_of=None, ttl: float = DEFAULT_TTL_S) -> DataFrame:
    """Each city's live alerts, at a moment of its own: one row per city with ``as_of`` and ``alerts``.

    ``as_of`` is never before a city's newest report and defaults to it, so a
    city whose feed has stopped shows its last known state.  A city
    without reports has a null ``as_of`` and no alerts.  The list per city
    is the live set of one city, which ``ttl`` keeps small.
    """
    known = rows.join(cities.select("city"), "city", "left_semi")
    newest = known.groupBy("city").agg(F.max("event_time").alias("as_of"))
    if as_of is not None:
        newest = newest.withColumn("as_of", F.greatest("as_of", _instant(as_of)))
    alive = F.col("event_time") > F.col("as_of") - F.make_dt_interval(secs=F.lit(float(ttl)))
    live = latest_per_key(known.join(newest, "city").where(alive).select(*LIVE_COLUMNS))
    entry = F.struct("type", "subtype", F.col("lat").cast("double").alias("lat"), F.col("lng").cast("double").alias("lng"), "numofthumbsup")
    lists = live.groupBy("city").agg(F.sort_array(F.collect_list(entry)).alias("alerts"))
    feeds = cities.select("city").join(newest, "city", "left").join(lists, "city", "left")
    return feeds.select("city", "as_of", F.coalesce("alerts", F.array().cast(lists.schema["alerts"].dataType)).alias("alerts"))


def feed_rows(feeds: DataFrame) -> DataFrame:
    """The live alert rows that ``city_feeds`` lists, for the document functions."""
    rows = feeds.select("city", F.inline("alerts"))
    return rows.withColumn("lat", F.col("lat").cast("float")).withColumn("lng", F.col("lng").cast("float"))
