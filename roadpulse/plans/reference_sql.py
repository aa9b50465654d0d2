"""Reference SQL for the jobs, as plain DuckDB queries.

Each constant states, in one self-contained query over views named after
the warehouse tables (``snapshot_archive``, ``metro_areas``,
``alert_messages``), what the job of the same name returns.  The tests run
them on DuckDB and compare them with the Spark jobs; the Spark jobs do not
use them.
"""

from __future__ import annotations

# A decimal number with optional sign and exponent, between optional white space.
DECIMAL_RE = r"'^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$'"
# An integer with optional sign, between optional white space.
INTEGER_RE = r"'^\s*([+-]?\d+)\s*$'"


def _decimal(expr: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, {DECIMAL_RE}, 1), '') AS DOUBLE)"


def _integer(expr: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, {INTEGER_RE}, 1), '') AS INTEGER)"


# Archived alerts, one row per list element, with the snapshot's city and time.
EXPLODED = """
exploded AS (
    SELECT city, dt, hr, time_stamp,
           unnest(generate_series(0, len(alerts) - 1)) AS pos,
           unnest(alerts) AS a
    FROM snapshot_archive
    WHERE alerts IS NOT NULL AND len(alerts) > 0
)"""

CLEAN_CTE = f"""
WITH {EXPLODED.strip()},
candidates AS (
    SELECT e.city,
           CAST(trunc(e.time_stamp) AS BIGINT) - m.utc_offset_s AS ts,
           e.a.type AS type,
           e.a.subType AS subtype,
           {_decimal("e.a.latitude")} AS lat,
           {_decimal("e.a.longitude")} AS lng,
           {_integer("e.a.numOfThumbsUp")} AS thumbs
    FROM exploded e JOIN metro_areas m ON e.city = m.city
    WHERE e.time_stamp IS NOT NULL
),
usable AS (
    SELECT * FROM candidates
    WHERE type IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL AND isfinite(lat) AND isfinite(lng)
),
firsts AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, lat, lng, type
        ORDER BY ts, subtype NULLS LAST, thumbs NULLS LAST) AS rn
    FROM usable
),
clean AS (
    SELECT city, lat, lng, type, subtype, thumbs AS numofthumbsup, ts AS time_stamp,
           strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:%M') AS datetime,
           dayname(make_timestamp(ts * 1000000)) AS weekday
    FROM firsts WHERE rn = 1
),
rollup AS (
    SELECT city, type,
           CASE WHEN subtype IS NULL OR subtype = '' THEN type ELSE subtype END AS subtype,
           weekday,
           CAST(substr(datetime, 1, 10) AS DATE) AS date,
           CAST(substr(datetime, 12, 2) AS INTEGER) AS hour
    FROM clean
),
type_counts AS (
    SELECT CAST(substr(datetime, 1, 10) AS DATE) AS date, city, type, count(*) AS count
    FROM clean GROUP BY ALL
),
subtype_counts AS (
    SELECT date, city, type, subtype, count(*) AS count FROM rollup GROUP BY ALL
),
latest_points AS (
    SELECT city, type, weekday,
           CAST(substr(datetime, 1, 10) AS DATE) AS date,
           CAST(substr(datetime, 12, 2) AS INTEGER) AS hour,
           CAST(lat AS FLOAT) AS lat, CAST(lng AS FLOAT) AS lng, subtype,
           row_number() OVER (
               PARTITION BY city, type, weekday, substr(datetime, 1, 13), CAST(lat AS FLOAT), CAST(lng AS FLOAT)
               ORDER BY time_stamp DESC, subtype DESC NULLS LAST) AS rn
    FROM clean
),
points AS (
    SELECT city, type, weekday, date, hour, lat, lng, subtype FROM latest_points WHERE rn = 1
)
"""


def _with_clean(body: str) -> str:
    return CLEAN_CTE + body


def _cells(source: str, by: str = "") -> str:
    """Density grid SQL over ``source`` (rows with lat, lng and ``by`` columns)."""
    keys = f"{by}, " if by else ""
    return f"""
cells AS (
    SELECT {keys}
           CAST(floor(((CAST(lng AS DOUBLE) + 180.0) / 360.0 * 2097152.0) / 25) AS BIGINT) AS cx,
           CAST(floor(((1.0 - ln(tan(radians(CAST(lat AS DOUBLE))) + 1.0 / cos(radians(CAST(lat AS DOUBLE)))) / pi()) / 2.0 * 2097152.0) / 25) AS BIGINT) AS cy,
           count(*) AS n
    FROM {source} GROUP BY ALL
),
kernel(dx, dy, w) AS (
    VALUES (-1, -1, 1), (-1, 0, 2), (-1, 1, 1), (0, -1, 2), (0, 0, 4), (0, 1, 2), (1, -1, 1), (1, 0, 2), (1, 1, 1)
),
spread AS (
    SELECT {keys} cx + dx AS cx, cy + dy AS cy,
           CASE WHEN dx = 0 AND dy = 0 THEN n ELSE 0 END AS p, n * w AS d
    FROM cells, kernel
),
grid AS (
    SELECT {keys} cx, cy, CAST(sum(p) AS BIGINT) AS points, CAST(sum(d) AS BIGINT) AS density
    FROM spread GROUP BY ALL HAVING sum(d) > 0
)"""


CLEAN_ALERTS = _with_clean("SELECT * FROM clean")

EXPLODE_ALERTS = f"""
WITH {EXPLODED.strip()}
SELECT city, time_stamp, CAST(pos AS INTEGER) AS pos, a.type AS type, a.subType AS subType,
       a.latitude AS latitude, a.longitude AS longitude, a.numOfThumbsUp AS numOfThumbsUp
FROM exploded
"""

NORMALIZE_ALERTS = f"""
WITH {EXPLODED.strip()}
SELECT city, time_stamp, CAST(pos AS INTEGER) AS pos, a.type AS type, a.subType AS subtype,
       CASE WHEN isfinite({_decimal("a.latitude")}) THEN {_decimal("a.latitude")} END AS lat,
       CASE WHEN isfinite({_decimal("a.longitude")}) THEN {_decimal("a.longitude")} END AS lng,
       {_integer("a.numOfThumbsUp")} AS numofthumbsup
FROM exploded
"""

DEDUPE_ALERTS = f"""
WITH normalized AS ({NORMALIZE_ALERTS}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, lat, lng, type
        ORDER BY time_stamp, subtype NULLS LAST, numofthumbsup NULLS LAST) AS rn
    FROM normalized
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND type IS NOT NULL AND time_stamp IS NOT NULL
)
SELECT city, lat, lng, type, subtype, numofthumbsup, time_stamp FROM ranked WHERE rn = 1
"""

QUARANTINE_REJECTS = f"""
WITH {EXPLODED.strip()},
snapshot_rejects AS (
    SELECT s.city, s.dt, s.hr, s.time_stamp, CAST(NULL AS INTEGER) AS pos,
           CASE WHEN s.time_stamp IS NULL THEN 'no_time_stamp'
                WHEN s.alerts IS NULL THEN 'no_alerts'
                WHEN m.city IS NULL THEN 'unknown_city' END AS reason
    FROM snapshot_archive s LEFT JOIN metro_areas m ON s.city = m.city
),
alert_rejects AS (
    SELECT e.city, e.dt, e.hr, e.time_stamp, CAST(e.pos AS INTEGER) AS pos,
           CASE WHEN e.a.type IS NULL THEN 'no_type'
                WHEN {_decimal("e.a.latitude")} IS NULL OR NOT isfinite({_decimal("e.a.latitude")})
                  OR {_decimal("e.a.longitude")} IS NULL OR NOT isfinite({_decimal("e.a.longitude")})
                THEN 'bad_coordinate' END AS reason
    FROM exploded e JOIN metro_areas m ON e.city = m.city
    WHERE e.time_stamp IS NOT NULL
)
SELECT * FROM snapshot_rejects WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM alert_rejects WHERE reason IS NOT NULL
"""

REJECT_SUMMARY = f"""
WITH rejects AS ({QUARANTINE_REJECTS})
SELECT city, dt, reason, count(*) AS rejects FROM rejects GROUP BY ALL
"""

WITH_CITY_ZONE = """
SELECT s.city, s.dt, s.hr, s.time_stamp, m.zone, m.utc_offset_s
FROM snapshot_archive s JOIN metro_areas m ON s.city = m.city
"""

UNION_CITIES = """
SELECT city, dt, hr, time_stamp, CAST(len(alerts) AS INTEGER) AS n_alerts FROM snapshot_archive
"""

_KNOWN_POLLS = """
SELECT s.city, s.time_stamp, CAST(trunc(s.time_stamp) AS BIGINT) - m.utc_offset_s AS local_epoch
FROM snapshot_archive s JOIN metro_areas m ON s.city = m.city
WHERE s.time_stamp IS NOT NULL
"""

LOCAL_EPOCH = _KNOWN_POLLS

LOCAL_DATETIME = f"""
SELECT city, time_stamp, strftime(make_timestamp(local_epoch * 1000000), '%Y-%m-%d %H:%M') AS datetime
FROM ({_KNOWN_POLLS})
"""

WEEKDAY_NAME = f"""
SELECT city, time_stamp, dayname(make_timestamp(local_epoch * 1000000)) AS weekday
FROM ({_KNOWN_POLLS})
"""

DATE_AND_HOUR = _with_clean("""
SELECT city, lat, lng, type, datetime,
       CAST(substr(datetime, 1, 10) AS DATE) AS date, CAST(substr(datetime, 12, 2) AS INTEGER) AS hour
FROM clean
""")

SUBTYPE_OR_TYPE = f"""
WITH {EXPLODED.strip()}
SELECT city, time_stamp, CAST(pos AS INTEGER) AS pos, a.type AS type, a.subType AS subType,
       CASE WHEN a.subType IS NULL OR a.subType = '' THEN a.type ELSE a.subType END AS label
FROM exploded
"""

SORT_BY_TIME = _with_clean("""
SELECT *, row_number() OVER (PARTITION BY city ORDER BY time_stamp, type, lat, lng) AS seq FROM clean
""")

DAILY_TYPE_COUNTS = _with_clean("SELECT * FROM type_counts")

DAILY_SUBTYPE_COUNTS = _with_clean("SELECT * FROM subtype_counts")

TYPE_TOTALS = _with_clean("SELECT date, city, type, sum(count) AS total FROM subtype_counts GROUP BY ALL")

NEST_SUBTYPES = _with_clean("""
SELECT date, city, type, list({'subtype': subtype, 'count': count} ORDER BY subtype) AS subtypes
FROM subtype_counts GROUP BY ALL
""")

HOURLY_TYPE_COUNTS = _with_clean("SELECT type, date, hour, city, count(*) AS count FROM rollup GROUP BY ALL")

DIMENSION_VALUES = _with_clean("""
SELECT DISTINCT 'city' AS dimension, city AS value FROM clean
UNION SELECT DISTINCT 'type', type FROM clean
UNION SELECT DISTINCT 'date', substr(datetime, 1, 10) FROM clean
UNION SELECT DISTINCT 'weekday', weekday FROM clean
""")

RANK_CITIES = _with_clean("""
SELECT date, type, city, count,
       CAST(row_number() OVER (PARTITION BY date, type ORDER BY count DESC, city) AS INTEGER) AS rank
FROM type_counts
""")

ROLLUP_PROJECTION = _with_clean("SELECT * FROM rollup")

HOTSPOT_PROJECTION = _with_clean("""
SELECT city, type, lat, lng, subtype, weekday,
       CAST(substr(datetime, 1, 10) AS DATE) AS date, CAST(substr(datetime, 12, 2) AS INTEGER) AS hour
FROM clean
""")

FILTER_TYPE_DATE = _with_clean("SELECT * FROM type_counts WHERE type = 'POLICE' AND date = DATE '2025-03-14'")

FILTER_CITY_DATE = _with_clean(
    "SELECT * FROM subtype_counts WHERE city = 'los_angeles' AND date = DATE '2025-03-09'"
)

SORT_BY_KEY = _with_clean("""
SELECT *, row_number() OVER (ORDER BY date, city, type, subtype) AS seq FROM subtype_counts
""")

EVENTS_ACROSS_CITIES = _with_clean("""
SELECT date, type, city, count,
       CAST(row_number() OVER (ORDER BY count DESC, city) AS INTEGER) AS rank
FROM type_counts WHERE type = 'ACCIDENT' AND date = DATE '2025-03-10'
""")

_DRILLDOWN = """
SELECT date, city, type, sum(count) AS total,
       list({'subtype': subtype, 'count': count} ORDER BY subtype) AS subtypes
FROM subtype_counts WHERE_CLAUSE GROUP BY ALL
"""

CITY_DRILLDOWN = _with_clean(_DRILLDOWN.replace("WHERE_CLAUSE", "WHERE city = 'san_francisco' AND date = DATE '2025-03-10'"))

ALL_CITY_DRILLDOWNS = _with_clean(_DRILLDOWN.replace("WHERE_CLAUSE", ""))

HOTSPOT_POINTS = _with_clean("SELECT * FROM points")

FILTER_CITY_TYPE_WEEKDAY = _with_clean(
    "SELECT * FROM points WHERE city = 'nyc' AND type = 'JAM' AND weekday = 'Friday'"
)

FILTER_DAY_PART = _with_clean("SELECT * FROM points WHERE hour BETWEEN 18 AND 23")

FILTER_HOUR = _with_clean("SELECT * FROM points WHERE hour = 12")

WITH_CITY_CENTER = _with_clean("""
SELECT p.*, m.center_lat, m.center_lng FROM points p JOIN metro_areas m ON p.city = m.city
""")

HOUR_LABEL = _with_clean("""
SELECT city, type, weekday, date, hour, lat, lng,
       CAST(CASE WHEN hour % 12 = 0 THEN 12 ELSE hour % 12 END AS VARCHAR) || CASE WHEN hour < 12 THEN 'am' ELSE 'pm' END AS label,
       hour AS back
FROM points
""")

HOTSPOTS = _with_clean("""
SELECT p.city, p.type, p.weekday, p.date, p.hour, CAST(p.lat AS DOUBLE) AS lat, CAST(p.lng AS DOUBLE) AS lng,
       p.subtype, m.center_lat, m.center_lng
FROM points p JOIN metro_areas m ON p.city = m.city
WHERE p.city = 'san_francisco' AND p.type = 'ACCIDENT' AND p.weekday = 'Sunday'
""")

HEAT_DENSITY = _with_clean(
    ", la_jams AS (SELECT lat, lng FROM points WHERE city = 'los_angeles' AND type = 'JAM'),"
    + _cells("la_jams").lstrip()
    + "\nSELECT cx, cy, points, density FROM grid"
)

WEEKDAY_HEAT_MAPS = _with_clean(
    """, sliced AS (
    SELECT city, type, weekday, 'all day' AS time_of_day, lat, lng FROM points
    UNION ALL
    SELECT city, type, weekday,
           CASE WHEN hour <= 5 THEN 'night (12am-6am)' WHEN hour <= 11 THEN 'morning (6am-12pm)'
                WHEN hour <= 17 THEN 'afternoon (12pm-6pm)' ELSE 'evening (6pm-12am)' END,
           lat, lng
    FROM points
),"""
    + _cells("sliced", by="city, type, weekday, time_of_day").lstrip()
    + "\nSELECT city, type, weekday, time_of_day, cx, cy, points, density FROM grid"
)

# Live alert rows of usable messages: a JSON object with a numeric
# time_stamp and an alerts array, from a topic that is a known city.
LIVE_ROWS_CTE = f"""
WITH usable AS (
    SELECT m.topic AS city, m.value,
           CAST(json_extract(m.value, '$.time_stamp') AS DOUBLE) AS time_stamp
    FROM alert_messages m JOIN metro_areas c ON m.topic = c.city
    WHERE json_valid(m.value) AND json_type(m.value) = 'OBJECT'
      AND json_type(m.value, '$.time_stamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND json_type(m.value, '$.alerts') = 'ARRAY'
),
items AS (
    SELECT city, time_stamp, unnest(CAST(json_extract(value, '$.alerts') AS JSON[])) AS a FROM usable
),
fields AS (
    SELECT city, time_stamp,
           json_extract_string(a, '$.type') AS type,
           coalesce(json_extract_string(a, '$.subType'), '') AS subtype,
           {_decimal("json_extract_string(a, '$.latitude')")} AS dlat,
           {_decimal("json_extract_string(a, '$.longitude')")} AS dlng,
           {_integer("json_extract_string(a, '$.numOfThumbsUp')")} AS numofthumbsup
    FROM items
),
live_rows AS (
    SELECT city, type, subtype, CAST(dlat AS FLOAT) AS lat, CAST(dlng AS FLOAT) AS lng, numofthumbsup,
           make_timestamp(CAST(trunc(time_stamp * 1000000) AS BIGINT)) AS event_time
    FROM fields
    WHERE type IS NOT NULL AND dlat IS NOT NULL AND dlng IS NOT NULL AND isfinite(dlat) AND isfinite(dlng)
),
bounds AS (SELECT max(event_time) AS as_of FROM live_rows),
latest AS (
    SELECT r.*, row_number() OVER (
        PARTITION BY city, type, subtype, lat, lng
        ORDER BY event_time DESC, numofthumbsup DESC NULLS LAST) AS rn
    FROM live_rows r, bounds b
    WHERE r.event_time <= b.as_of
),
live AS (
    SELECT l.city, l.type, l.subtype, l.lat, l.lng, l.numofthumbsup, l.event_time
    FROM latest l, bounds b
    WHERE l.rn = 1 AND b.as_of - l.event_time < INTERVAL 300 SECOND
)
"""


def _with_live(body: str) -> str:
    return LIVE_ROWS_CTE + body


_TITLE = "(CASE WHEN subtype = '' THEN type ELSE subtype END) || ' - thumbs up: ' || coalesce(CAST(numofthumbsup AS VARCHAR), 'null')"

_MARKER_CLASS = """CASE
    WHEN type = 'POLICE' THEN 'police'
    WHEN type = 'ACCIDENT' THEN 'accident'
    WHEN type = 'CHIT_CHAT' THEN 'chit_chat'
    WHEN type = 'MISC' THEN 'hazard'
    WHEN type = 'HAZARD' THEN CASE WHEN split_part(CASE WHEN subtype = '' THEN type ELSE subtype END, '_', -1) = 'CONSTRUCTION' THEN 'construction' ELSE 'hazard' END
    WHEN type = 'ROAD_CLOSED' THEN CASE WHEN split_part(CASE WHEN subtype = '' THEN type ELSE subtype END, '_', -1) = 'CONSTRUCTION' THEN 'construction' ELSE 'road_closed' END
    WHEN type = 'JAM' THEN CASE WHEN subtype = 'JAM_HEAVY_TRAFFIC' THEN 'jam_heavy' WHEN subtype = 'JAM_STAND_STILL_TRAFFIC' THEN 'jam_stand_still' ELSE 'jam_moderate' END
END"""

LIVE_PROJECTION = _with_live("SELECT * FROM live_rows")

LIVE_AS_OF = _with_live("SELECT * FROM live")

FILTER_LIVE_CITY = _with_live("SELECT * FROM live WHERE city = 'los_angeles'")

LIVE_TYPE_COUNTS = _with_live("""
SELECT city, type, count(*) AS alerts, CAST(sum(numofthumbsup) AS BIGINT) AS thumbs FROM live GROUP BY ALL
""")

MARKER_TITLE = _with_live(f"SELECT city, type, subtype, numofthumbsup, {_TITLE} AS title FROM live_rows")

MARKER_CLASS = _with_live(f"SELECT city, type, subtype, {_MARKER_CLASS} AS marker_class FROM live_rows")

IMPACT_SCALE = _with_live("SELECT city, type, subtype, numofthumbsup, numofthumbsup + 10 AS scale FROM live_rows")

LIVE_MARKERS = _with_live(f"""
SELECT l.city, l.type, l.subtype, CAST(l.lat AS DOUBLE) AS lat, CAST(l.lng AS DOUBLE) AS lng, l.numofthumbsup,
       l.title, m.center_lat, m.center_lng, l.marker_class
FROM (SELECT *, {_TITLE} AS title, {_MARKER_CLASS} AS marker_class FROM live) l
JOIN metro_areas m ON l.city = m.city
""")

LIVE_IMPACT = _with_live(f"""
SELECT l.city, l.type, l.subtype, CAST(l.lat AS DOUBLE) AS lat, CAST(l.lng AS DOUBLE) AS lng, l.numofthumbsup,
       l.title, m.center_lat, m.center_lng, l.numofthumbsup + 10 AS scale
FROM (SELECT *, {_TITLE} AS title FROM live) l
JOIN metro_areas m ON l.city = m.city
""")

LIVE_HOTSPOTS = _with_live(
    ", la_jams AS (SELECT lat, lng FROM live WHERE city = 'los_angeles' AND type = 'JAM'),"
    + _cells("la_jams").lstrip()
    + "\nSELECT cx, cy, points, density FROM grid"
)

UPSERT_LIVE = _with_live("""
SELECT city, type, subtype, lat, lng, numofthumbsup, event_time FROM (
    SELECT *, row_number() OVER (
        PARTITION BY city, type, subtype, lat, lng
        ORDER BY event_time DESC, numofthumbsup DESC NULLS LAST) AS rk
    FROM live_rows
) WHERE rk = 1
""")

EXPIRE_LIVE = _with_live("""
, ordered AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
        PARTITION BY city, type, subtype, lat, lng ORDER BY event_time, numofthumbsup NULLS FIRST) AS gap
    FROM live_rows
),
runs AS (
    SELECT *, sum(CASE WHEN gap IS NULL OR gap >= 300000000 THEN 1 ELSE 0 END) OVER (
        PARTITION BY city, type, subtype, lat, lng ORDER BY event_time, numofthumbsup NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM ordered
),
episodes AS (
    SELECT city, type, subtype, lat, lng, run, min(event_time) AS started_at, max(event_time) AS last_seen
    FROM runs GROUP BY city, type, subtype, lat, lng, run
),
lasts AS (
    SELECT city, type, subtype, lat, lng, run, numofthumbsup FROM (
        SELECT *, row_number() OVER (
            PARTITION BY city, type, subtype, lat, lng, run
            ORDER BY event_time DESC, numofthumbsup DESC NULLS LAST) AS r
        FROM runs
    ) WHERE r = 1
),
closed AS (
    SELECT e.*, l.numofthumbsup FROM episodes e JOIN lasts l USING (city, type, subtype, lat, lng, run)
)
SELECT city, type, subtype, lat, lng, started_at, last_seen, last_seen + INTERVAL 300 SECOND AS expires_at, numofthumbsup
FROM closed, bounds
WHERE last_seen + INTERVAL 300 SECOND < bounds.as_of - INTERVAL 7 HOUR
""")

READ_SNAPSHOT_STREAM = """
SELECT m.topic AS city, m.partition, m.offset, m.timestamp AS arrival, m.value
FROM alert_messages m JOIN metro_areas c ON m.topic = c.city
"""

LIVE_FROM_ARCHIVE = f"""
WITH {EXPLODED.strip()},
fields AS (
    SELECT e.city, e.time_stamp, e.a.type AS type, coalesce(e.a.subType, '') AS subtype,
           {_decimal("e.a.latitude")} AS dlat, {_decimal("e.a.longitude")} AS dlng,
           {_integer("e.a.numOfThumbsUp")} AS numofthumbsup
    FROM exploded e JOIN metro_areas m ON e.city = m.city
    WHERE e.time_stamp IS NOT NULL
),
live_rows AS (
    SELECT city, type, subtype, CAST(dlat AS FLOAT) AS lat, CAST(dlng AS FLOAT) AS lng, numofthumbsup,
           make_timestamp(CAST(trunc(time_stamp * 1000000) AS BIGINT)) AS event_time
    FROM fields
    WHERE type IS NOT NULL AND dlat IS NOT NULL AND dlng IS NOT NULL AND isfinite(dlat) AND isfinite(dlng)
),
latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, type, subtype, lat, lng
        ORDER BY event_time DESC, numofthumbsup DESC NULLS LAST) AS rn
    FROM live_rows WHERE event_time <= TIMESTAMP '2025-03-10 17:00:00'
)
SELECT city, type, subtype, lat, lng, numofthumbsup, event_time FROM latest
WHERE rn = 1 AND TIMESTAMP '2025-03-10 17:00:00' - event_time < INTERVAL 300 SECOND
"""

ARCHIVE_HOURLY = """
WITH polls AS (
    SELECT topic AS city, "partition", "offset", value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                     AND json_type(value, '$.time_stamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(floor(CAST(json_extract(value, '$.time_stamp') AS DOUBLE)) AS BIGINT)
                ELSE CAST(floor(epoch_us(timestamp) / 1000000.0) AS BIGINT) END AS epoch
    FROM alert_messages
)
SELECT city, "partition", "offset",
       strftime(make_timestamp(epoch * 1000000), '%Y-%m-%d') AS dt,
       CAST(hour(make_timestamp(epoch * 1000000)) AS INTEGER) AS hr,
       value
FROM polls
"""


DAILY_TYPE_TREND = _with_clean("""
SELECT date, city, type, count,
       sum(count) OVER (
           PARTITION BY city, type ORDER BY date
           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
           / least(7.0, CAST(date AS DATE) - min(CAST(date AS DATE)) OVER (PARTITION BY city) + 1) AS avg_7d
FROM type_counts
""")

MESSAGE_LATENESS = """
WITH usable AS (
    SELECT m.topic AS city, epoch_us(m.timestamp) / 1000000.0 AS arrival,
           CAST(json_extract(m.value, '$.time_stamp') AS DOUBLE) AS time_stamp
    FROM alert_messages m JOIN metro_areas c ON m.topic = c.city
    WHERE json_valid(m.value) AND json_type(m.value) = 'OBJECT'
      AND json_type(m.value, '$.time_stamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND json_type(m.value, '$.alerts') = 'ARRAY'
)
SELECT city,
       strftime(make_timestamp(CAST(floor(time_stamp) AS BIGINT) * 1000000), '%Y-%m-%d') AS dt,
       CAST(hour(make_timestamp(CAST(floor(time_stamp) AS BIGINT) * 1000000)) AS INTEGER) AS hr,
       count(*) AS messages,
       avg(arrival - time_stamp) AS mean_lateness_s,
       max(arrival - time_stamp) AS max_lateness_s,
       CAST(sum(CASE WHEN arrival - time_stamp > 120.0 THEN 1 ELSE 0 END) AS BIGINT) AS late_messages
FROM usable GROUP BY ALL
"""


ALERT_EPISODES = LIVE_FROM_ARCHIVE[: LIVE_FROM_ARCHIVE.index("latest AS (")] + """moments AS (
    SELECT city, type, subtype, lat, lng, event_time,
           bool_or(numofthumbsup IS NOT NULL) AS has_count,
           max(numofthumbsup) AS best
    FROM live_rows GROUP BY city, type, subtype, lat, lng, event_time
),
ordered AS (
    SELECT city, type, subtype, lat, lng, event_time, CASE WHEN has_count THEN best END AS numofthumbsup,
           epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
               PARTITION BY city, type, subtype, lat, lng ORDER BY event_time) AS gap
    FROM moments
),
runs AS (
    SELECT *, sum(CASE WHEN gap IS NULL OR gap >= 300000000 THEN 1 ELSE 0 END) OVER (
        PARTITION BY city, type, subtype, lat, lng ORDER BY event_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM ordered
),
episodes AS (
    SELECT city, type, subtype, lat, lng, run, min(event_time) AS started_at, max(event_time) AS last_seen,
           count(*) AS reports
    FROM runs GROUP BY city, type, subtype, lat, lng, run
),
lasts AS (
    SELECT city, type, subtype, lat, lng, run, numofthumbsup FROM (
        SELECT *, row_number() OVER (PARTITION BY city, type, subtype, lat, lng, run ORDER BY event_time DESC) AS r
        FROM runs
    ) WHERE r = 1
)
SELECT e.city, e.type, e.subtype, e.lat, e.lng, e.started_at, e.last_seen, e.reports,
       (epoch_us(e.last_seen) - epoch_us(e.started_at)) / 1000000.0 AS duration_s, l.numofthumbsup
FROM episodes e JOIN lasts l USING (city, type, subtype, lat, lng, run)
"""


RECURRING_HOTSPOTS = _with_clean("""
, per_point AS (
    SELECT city, type, lat, lng, count(*) AS slots, count(DISTINCT date) AS days FROM points GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY city, type ORDER BY slots DESC, days DESC, lat, lng) AS INTEGER) AS rank
    FROM per_point
)
SELECT city, type, rank, lat, lng, slots, days FROM ranked WHERE rank <= 10
""")

LOCAL_DATETIME_DST = """
WITH walls AS (
    SELECT s.city, s.time_stamp,
           timezone(m.tz_name, to_timestamp(CAST(trunc(s.time_stamp) AS BIGINT))) AS wall
    FROM snapshot_archive s JOIN metro_areas m ON s.city = m.city
    WHERE s.time_stamp IS NOT NULL
)
SELECT city, time_stamp, strftime(wall, '%Y-%m-%d %H:%M') AS datetime, dayname(wall) AS weekday FROM walls
"""

READ_SNAPSHOTS = """
SELECT city, dt, hr, time_stamp,
       list_transform(alerts, lambda a: {'type': a.type, 'subType': a.subType, 'latitude': a.latitude,
                                    'longitude': a.longitude, 'numOfThumbsUp': a.numOfThumbsUp}) AS alerts
FROM snapshot_archive WHERE city IN ('atlanta', 'los_angeles')
"""


TYPICAL_WEEK = _with_clean("""
, days AS (SELECT city, weekday, count(DISTINCT date) AS days FROM rollup GROUP BY ALL)
SELECT r.city, r.type, r.weekday, r.hour, count(*) AS alerts, any_value(d.days) AS days, count(*) / any_value(d.days) AS mean_alerts
FROM rollup r JOIN days d USING (city, weekday) GROUP BY r.city, r.type, r.weekday, r.hour
""")

AUDIT_SERVED_COUNTS = _with_clean("""
, covered AS (SELECT min(date) AS first, max(date) AS last FROM type_counts),
both_sides AS (
    SELECT type, date, city, s.count AS served_count, a.count AS actual_count, s.type IS NOT NULL AS served, a.type IS NOT NULL AS actual
    FROM served_city_counts s FULL JOIN type_counts a USING (type, date, city)
)
SELECT type, date, city, served_count, actual_count,
       CASE WHEN NOT coalesce(date BETWEEN first AND last, false) THEN 'outside' WHEN NOT served THEN 'missing' WHEN NOT actual THEN 'surplus'
            WHEN served_count = actual_count THEN 'same' ELSE 'stale' END AS status
FROM both_sides, covered
""")

DAILY_CITY_REPORT = _with_clean("""
, tops AS (SELECT date, city, type, subtype AS top_subtype FROM subtype_counts
           QUALIFY row_number() OVER (PARTITION BY date, city, type ORDER BY count DESC, subtype) = 1),
hours AS (SELECT date, city, type, hour, count(*) AS n FROM points GROUP BY ALL),
busy AS (SELECT date, city, type, hour AS busiest_hour, CAST(sum(n) OVER (PARTITION BY date, city, type) AS BIGINT) AS points FROM hours
         QUALIFY row_number() OVER (PARTITION BY date, city, type ORDER BY n DESC, hour) = 1)
SELECT date, city, type, count, CAST(row_number() OVER (PARTITION BY date, type ORDER BY count DESC, city) AS INTEGER) AS rank,
       top_subtype, points, busiest_hour
FROM type_counts LEFT JOIN tops USING (date, city, type) LEFT JOIN busy USING (date, city, type)
""")

# First report of each incident with an id, and its map cell.
_INCIDENTS = LIVE_FROM_ARCHIVE[: LIVE_FROM_ARCHIVE.index("latest AS (")].replace("AS type, coalesce", "AS type, e.a.uuid AS uuid, e.a.street AS street, coalesce").replace(
    "SELECT city, type, subtype, CAST", "SELECT city, type, uuid, street, subtype, CAST"
) + """firsts AS (
    SELECT city, type, uuid, event_time, lat, lng,
           floor((CAST(lng AS DOUBLE) + 180.0) / 360.0 * 2097152.0 / 25) AS cx,
           floor((1.0 - ln(tan(radians(CAST(lat AS DOUBLE))) + 1.0 / cos(radians(CAST(lat AS DOUBLE)))) / pi()) / 2.0 * 2097152.0 / 25) AS cy
    FROM live_rows WHERE uuid IS NOT NULL AND lat BETWEEN -85 AND 85
    QUALIFY row_number() OVER (PARTITION BY city, type, uuid ORDER BY event_time, lat, lng) = 1
)"""

ACCIDENT_JAMS = _INCIDENTS + """
SELECT a.city, a.uuid, a.event_time, a.lat, a.lng, count(j.uuid) AS jams, min(j.event_time) AS first_jam
FROM firsts a LEFT JOIN firsts j
  ON j.type = 'JAM' AND j.city = a.city AND abs(j.cx - a.cx) <= 1 AND abs(j.cy - a.cy) <= 1
 AND epoch_us(j.event_time) - epoch_us(a.event_time) BETWEEN 1 AND 3600000000
WHERE a.type = 'ACCIDENT' GROUP BY a.city, a.uuid, a.event_time, a.lat, a.lng
"""

# Reports at most 300 s and 25 pixels apart, and what chains of them reach.
MERGED_INCIDENTS = _INCIDENTS.replace("WITH ", "WITH RECURSIVE ", 1) + """,
pixels AS (
    SELECT *, (CAST(lng AS DOUBLE) + 180.0) / 360.0 * 2097152.0 AS x,
           (1.0 - ln(tan(radians(CAST(lat AS DOUBLE))) + 1.0 / cos(radians(CAST(lat AS DOUBLE)))) / pi()) / 2.0 * 2097152.0 AS y
    FROM firsts
),
links AS (
    SELECT a.city, a.type, a.uuid, b.uuid AS other FROM pixels a JOIN pixels b
      ON a.city = b.city AND a.type = b.type AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 300000000
     AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 625
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT r.city, r.type, r.uuid, l.other FROM reach r JOIN links l ON l.city = r.city AND l.type = r.type AND l.uuid = r.other
),
groups AS (
    SELECT r.city, r.type, r.uuid, min(struct_pack(t := f.event_time, u := f.uuid)).u AS head
    FROM reach r JOIN firsts f ON f.city = r.city AND f.type = r.type AND f.uuid = r.other GROUP BY ALL
),
sizes AS (
    SELECT g.city, g.type, g.head, max(f.event_time) AS last_report, count(*) AS reports
    FROM groups g JOIN firsts f USING (city, type, uuid) GROUP BY ALL
)
SELECT f.city, f.type, f.uuid, f.event_time, f.lat, f.lng, s.last_report, s.reports
FROM sizes s JOIN firsts f ON f.city = s.city AND f.type = s.type AND f.uuid = s.head
"""

HOTSPOT_HIT_RATE = _INCIDENTS + """,
split AS (SELECT max(event_time) - INTERVAL 7 DAY AS moment FROM firsts),
cells AS (
    SELECT city, type, cx, cy, count(*) FILTER (event_time <= moment) AS past, count(*) FILTER (event_time > moment) AS recent
    FROM firsts, split GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city, type ORDER BY past DESC, cx, cy) AS rank FROM cells)
SELECT city, type, CAST(sum(past) AS BIGINT) AS past, CAST(sum(recent) AS BIGINT) AS recent,
       CAST(coalesce(sum(recent) FILTER (rank <= 10 AND past > 0), 0) AS BIGINT) AS hits,
       coalesce(sum(recent) FILTER (rank <= 10 AND past > 0), 0) / sum(recent) AS hit_rate
FROM ranked GROUP BY city, type HAVING sum(recent) > 0
"""

WORST_STREETS = _INCIDENTS + """,
named AS (
    SELECT city, type, trim(street, E' \\t\\n\\r\\f\\x0B') AS street FROM live_rows
    WHERE uuid IS NOT NULL AND trim(street, E' \\t\\n\\r\\f\\x0B') <> ''
    QUALIFY row_number() OVER (PARTITION BY city, type, uuid ORDER BY event_time, live_rows.street) = 1
),
counts AS (SELECT city, type, street, count(*) AS alerts FROM named GROUP BY ALL)
SELECT city, type, CAST(row_number() OVER (PARTITION BY city, type ORDER BY alerts DESC, street) AS INTEGER) AS rank, street, alerts
FROM counts QUALIFY rank <= 10
"""

# New alerts in windows of 300 s that ended at least 7 hours before the newest event.
STREAM_NEW_ALERTS = LIVE_ROWS_CTE.replace(
    "coalesce(json_extract_string(a, '$.subType')", "json_extract_string(a, '$.uuid') AS uuid, coalesce(json_extract_string(a, '$.subType')"
).replace("SELECT city, type, subtype, CAST", "SELECT city, type, uuid, subtype, CAST") + """,
firsts AS (SELECT city, type, min(event_time) AS moment FROM live_rows WHERE uuid IS NOT NULL GROUP BY city, type, uuid)
SELECT city, type, make_timestamp(epoch_us(moment) // 300000000 * 300000000) AS window_start, count(*) AS new_alerts
FROM firsts, bounds WHERE (epoch_us(moment) // 300000000 + 1) * 300000000 <= epoch_us(as_of) - 7 * 3600000000
GROUP BY ALL
"""

REPAIR_ARCHIVE = LIVE_ROWS_CTE[: LIVE_ROWS_CTE.index("items AS (")] + """
polls AS (
    SELECT DISTINCT s.city, s.time_stamp AS gap_start FROM snapshot_archive s JOIN metro_areas USING (city)
    WHERE s.time_stamp IS NOT NULL AND s.alerts IS NOT NULL
),
gaps AS (
    SELECT city, gap_start, lead(gap_start) OVER (PARTITION BY city ORDER BY gap_start) AS gap_end FROM polls
    QUALIFY gap_end - gap_start > 300
),
restored AS (
    SELECT DISTINCT g.*, u.time_stamp AS moment, u.value FROM gaps g JOIN usable u ON u.city = g.city AND u.time_stamp > gap_start AND u.time_stamp < gap_end
),
times AS (
    SELECT city, gap_start, gap_end, moment, 1 AS n FROM restored
    UNION ALL SELECT *, gap_start, 0 FROM gaps
    UNION ALL SELECT *, gap_end, 0 FROM gaps
),
steps AS (SELECT *, lead(moment) OVER (PARTITION BY city, gap_start ORDER BY moment) - moment AS step FROM times)
SELECT city, make_timestamp(CAST(trunc(gap_start * 1000000) AS BIGINT)) AS gap_start, make_timestamp(CAST(trunc(gap_end * 1000000) AS BIGINT)) AS gap_end,
       CAST(sum(n) AS BIGINT) AS restored, max(step) AS longest_left
FROM steps GROUP BY ALL
"""

# Episodes of the archive that closed over 7 hours before its end, on city days without a live row from the messages.
ARCHIVE_EXPIRIES = f"""
WITH streamed AS (SELECT DISTINCT city, CAST(event_time AS DATE) AS day FROM ({LIVE_PROJECTION})),
episodes AS ({ALERT_EPISODES})
SELECT city, type, subtype, lat, lng, started_at, last_seen, last_seen + INTERVAL 300 SECOND AS expires_at, numofthumbsup
FROM episodes e
WHERE last_seen + INTERVAL 300 SECOND < (SELECT max(last_seen) FROM episodes) - INTERVAL 7 HOUR
  AND NOT EXISTS (SELECT 1 FROM streamed s WHERE s.city = e.city AND s.day = CAST(e.last_seen AS DATE))
"""


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL, for every job whose result SQL states exactly."""
    return {
        "clean_alerts": CLEAN_ALERTS,
        "write_alerts": CLEAN_ALERTS,
        "read_alerts": CLEAN_ALERTS,
        "preprocess_archive": CLEAN_ALERTS,
        "explode_alerts": EXPLODE_ALERTS,
        "normalize_alerts": NORMALIZE_ALERTS,
        "dedupe_alerts": DEDUPE_ALERTS,
        "quarantine_rejects": QUARANTINE_REJECTS,
        "reject_summary": REJECT_SUMMARY,
        "with_city_zone": WITH_CITY_ZONE,
        "union_cities": UNION_CITIES,
        "local_epoch": LOCAL_EPOCH,
        "local_datetime": LOCAL_DATETIME,
        "weekday_name": WEEKDAY_NAME,
        "date_and_hour": DATE_AND_HOUR,
        "subtype_or_type": SUBTYPE_OR_TYPE,
        "sort_by_time": SORT_BY_TIME,
        "daily_type_counts": DAILY_TYPE_COUNTS,
        "daily_subtype_counts": DAILY_SUBTYPE_COUNTS,
        "load_date_and_city": DAILY_SUBTYPE_COUNTS,
        "type_totals": TYPE_TOTALS,
        "nest_subtypes": NEST_SUBTYPES,
        "hourly_type_counts": HOURLY_TYPE_COUNTS,
        "dimension_values": DIMENSION_VALUES,
        "rank_cities": RANK_CITIES,
        "rollup_projection": ROLLUP_PROJECTION,
        "hotspot_projection": HOTSPOT_PROJECTION,
        "filter_type_date": FILTER_TYPE_DATE,
        "filter_city_date": FILTER_CITY_DATE,
        "sort_by_key": SORT_BY_KEY,
        "events_across_cities": EVENTS_ACROSS_CITIES,
        "city_drilldown": CITY_DRILLDOWN,
        "all_city_drilldowns": ALL_CITY_DRILLDOWNS,
        "hotspot_points": HOTSPOT_POINTS,
        "load_hotspots": HOTSPOT_POINTS,
        "filter_city_type_weekday": FILTER_CITY_TYPE_WEEKDAY,
        "filter_day_part": FILTER_DAY_PART,
        "filter_hour": FILTER_HOUR,
        "with_city_center": WITH_CITY_CENTER,
        "hour_label": HOUR_LABEL,
        "hotspots": HOTSPOTS,
        "heat_density": HEAT_DENSITY,
        "weekday_heat_maps": WEEKDAY_HEAT_MAPS,
        "live_projection": LIVE_PROJECTION,
        "stream_alerts": LIVE_PROJECTION,
        "live_as_of": LIVE_AS_OF,
        "stream_live_view": LIVE_AS_OF,
        "filter_live_city": FILTER_LIVE_CITY,
        "live_type_counts": LIVE_TYPE_COUNTS,
        "marker_title": MARKER_TITLE,
        "marker_class": MARKER_CLASS,
        "impact_scale": IMPACT_SCALE,
        "live_markers": LIVE_MARKERS,
        "live_impact": LIVE_IMPACT,
        "live_hotspots": LIVE_HOTSPOTS,
        "upsert_live": UPSERT_LIVE,
        "expire_live": EXPIRE_LIVE,
        "read_snapshot_stream": READ_SNAPSHOT_STREAM,
        "live_from_archive": LIVE_FROM_ARCHIVE,
        "archive_hourly": ARCHIVE_HOURLY,
        "daily_type_trend": DAILY_TYPE_TREND,
        "message_lateness": MESSAGE_LATENESS,
        "alert_episodes": ALERT_EPISODES,
        "read_snapshots": READ_SNAPSHOTS,
        "local_datetime_dst": LOCAL_DATETIME_DST,
        "recurring_hotspots": RECURRING_HOTSPOTS,
        "typical_week": TYPICAL_WEEK,
        "audit_served_counts": AUDIT_SERVED_COUNTS,
        "daily_city_report": DAILY_CITY_REPORT,
        "accident_jams": ACCIDENT_JAMS,
        "merged_incidents": MERGED_INCIDENTS,
        "hotspot_hit_rate": HOTSPOT_HIT_RATE,
        "worst_streets": WORST_STREETS,
        "stream_new_alerts": STREAM_NEW_ALERTS,
        "repair_archive": REPAIR_ARCHIVE,
        "archive_expiries": ARCHIVE_EXPIRIES,
    }
