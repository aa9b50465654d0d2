"""Small hand-built inputs for tests.

All rows here are made up for the tests: invented polls at invented
points, shaped like the feed's snapshots and broker messages.
"""

from __future__ import annotations

import datetime as dt
import json

from roadpulse.schemas import ARCHIVE, CITY, MESSAGE

# A few cities with their zones; centres are rough, invented for tests.
CITIES = [
    ("atlanta", 33.75, -84.39, "eastern", 18000, "America/New_York"),
    ("nyc", 40.71, -74.0, "eastern", 18000, "America/New_York"),
    ("seattle", 47.6, -122.33, "pacific", 28800, "America/Los_Angeles"),
    ("denver", 39.74, -104.99, "mountain", 25200, "America/Denver"),
    ("phoenix", 33.45, -112.07, "mountain", 25200, "America/Phoenix"),
]

# Golden alerts: (snapshot, city, time_stamp, latitude, longitude, type, subType, thumbs).
GOLDEN = [
    (1, "atlanta", 1453728825, "33.741208", "-84.402613", "POLICE", "POLICE_VISIBLE", "1"),
    (1, "atlanta", 1453728825, "33.75", "-84.39", "ACCIDENT", "", "0"),
    (2, "atlanta", 1453729065, "33.741208", "-84.402613", "POLICE", "POLICE_VISIBLE", "3"),
    (2, "atlanta", 1453729065, "33.741208", "-84.402614", "POLICE", "", "0"),
    (2, "atlanta", 1453729065, "33.75", "-84.39", "JAM", "JAM_HEAVY_TRAFFIC", "2"),
    (3, "atlanta", 1453784399, "33.76", "-84.40", "ACCIDENT", "ACCIDENT_MAJOR", "5"),
    (4, "atlanta", 1453784400, "33.75", "-84.39", "ACCIDENT", "ACCIDENT_MAJOR", "4"),
    (4, "atlanta", 1453784400, "33.77", "-84.38", "HAZARD", "HAZARD_CONSTRUCTION", "0"),
    (5, "seattle", 1453728825, "47.60", "-122.33", "ACCIDENT", "", "0"),
    (6, "denver", 1453728825, "39.74", "-104.99", "ACCIDENT", "", "1"),
]


def cities(spark):
    return spark.createDataFrame(CITIES, CITY)


def alert(type_, sub, lat, lng, thumbs):
    return {"type": type_, "subType": sub, "latitude": lat, "longitude": lng, "numOfThumbsUp": thumbs}


def snapshots_of(rows):
    """Group golden-style alert rows into snapshots (city, time, alerts)."""
    grouped = {}
    for snap, city, ts, lat, lng, type_, sub, thumbs in rows:
        grouped.setdefault((snap, city, ts), []).append(alert(type_, sub, lat, lng, thumbs))
    return [(city, ts, alerts) for (snap, city, ts), alerts in sorted(grouped.items())]


def archive(spark, snapshots):
    """An archive DataFrame from (city, time_stamp, alerts) snapshots."""
    rows = []
    for city, ts, alerts in snapshots:
        hour = None if ts is None else dt.datetime.fromtimestamp(int(ts), dt.timezone.utc)
        rows.append(
            (
                city,
                hour.strftime("%Y-%m-%d") if hour else "2016-01-01",
                hour.hour if hour else 0,
                None if ts is None else float(ts),
                None if alerts is None else [tuple(a[f] for f in ARCHIVE["alerts"].dataType.elementType.names) for a in alerts],
            )
        )
    return spark.createDataFrame(rows, ARCHIVE)


def messages(spark, snapshots, arrival_delay_s=2):
    """Broker messages from snapshots; values are JSON texts."""
    rows = []
    for offset, (city, ts, alerts) in enumerate(snapshots):
        value = json.dumps({"time_stamp": ts, "city": city, "alerts": alerts})
        arrival = dt.datetime.fromtimestamp(ts + arrival_delay_s, dt.timezone.utc)
        rows.append((city, 0, offset, arrival, value))
    return spark.createDataFrame(rows, MESSAGE)
