"""Edge cases of parsing, local time, labels and rejects."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import builders
from roadpulse.functions import (
    HOUR_LABELS,
    clock_text,
    decimal_or_null,
    hour_of_label,
    integer_or_null,
    marker_class,
    wall_clock_text,
    zone_wall_clock,
)
from roadpulse.operators import clean as ops
from roadpulse.operators import live
from roadpulse.schemas import MESSAGE
from roadpulse.sources.city_files import ingest_city_files


def test_empty_alert_list_gives_no_row_and_no_reject(spark):
    snaps = builders.archive(spark, [("atlanta", 1453728945, [])])
    cities = builders.cities(spark)
    assert ops.clean_alerts(snaps, cities).count() == 0
    assert ops.quarantine_rejects(snaps, cities).count() == 0


def test_archive_rejects_have_one_reason_each(spark):
    a = builders.alert
    snaps = builders.archive(
        spark,
        [
            ("atlanta", None, [a("JAM", "", "33.7", "-84.3", "1")]),
            ("atlanta", 1453728945, None),
            ("cleveland", 1453728945, [a("JAM", "", "41.5", "-81.7", "1")]),
            ("atlanta", 1453728946, [a(None, "", "33.7", "-84.3", "1"), a("JAM", "", "n/a", "-84.3", "1"), a("JAM", "", " 33.5 ", "-84.3", "x")]),
        ],
    )
    rejects = ops.quarantine_rejects(snaps, builders.cities(spark))
    got = sorted((r.reason, r.pos) for r in rejects.collect())
    assert got == [
        ("bad_coordinate", 1),
        ("no_alerts", None),
        ("no_time_stamp", None),
        ("no_type", 0),
        ("unknown_city", None),
    ]
    clean = ops.clean_alerts(snaps, builders.cities(spark)).collect()
    # The padded coordinate is accepted; the non-integer thumbs-up becomes null.
    assert [(r.lat, r.numofthumbsup) for r in clean] == [(33.5, None)]


def test_fractional_poll_time_is_truncated(spark):
    snaps = builders.archive(spark, [("atlanta", 1453728945.9, [builders.alert("JAM", "", "33.5", "-84.3", "2")])])
    row = ops.clean_alerts(snaps, builders.cities(spark)).first()
    assert row.time_stamp == 1453728945 - 18000


def test_same_point_and_type_in_two_cities_are_both_kept(spark):
    a = builders.alert("JAM", "", "40.0", "-80.0", "1")
    snaps = builders.archive(spark, [("atlanta", 1453728945, [a]), ("nyc", 1453728945, [a])])
    assert ops.clean_alerts(snaps, builders.cities(spark)).count() == 2


def test_decimal_and_integer_parsing(spark):
    texts = ["33.5", " -84.1 ", "1e2", "n/a", "NaN", "", None, "1.5d", "Infinity", ".5", "7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decimal_or_null("t")).collect()]
    assert got == [33.5, -84.1, 100.0, None, None, None, None, None, None, 0.5, 7.0]
    ints = [r[0] for r in df.select(integer_or_null("t")).collect()]
    assert ints == [None, None, None, None, None, None, None, None, None, None, 7]


def test_clock_text_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1710037800,)], "e long")
        assert df.select(clock_text("e")).first()[0] == "2024-03-10 02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_daylight_aware_local_time(spark):
    df = spark.createDataFrame(
        [("nyc", 1467347400.0, "America/New_York"), ("denver", 1467347400.0, "America/Denver"), ("phoenix", 1467347400.0, "America/Phoenix")],
        "city string, ts double, tz string",
    )
    got = dict(df.select("city", wall_clock_text(zone_wall_clock("ts", "tz"))).collect())
    assert got == {"nyc": "2016-07-01 00:30", "denver": "2016-06-30 22:30", "phoenix": "2016-06-30 21:30"}
    standard = df.select(clock_text(F.col("ts").cast("long") - 18000)).first()[0]
    assert standard == "2016-06-30 23:30"


def test_hour_labels():
    assert HOUR_LABELS[0] == "12am" and HOUR_LABELS[12] == "12pm" and HOUR_LABELS[17] == "5pm"
    assert [hour_of_label(label) for label in HOUR_LABELS] == list(range(24))
    with pytest.raises(ValueError):
        hour_of_label("5PM")


def test_marker_class_table(spark):
    rows = [
        ("POLICE", "POLICE_HIDING", "police"),
        ("HAZARD", "HAZARD_ON_ROAD_CONSTRUCTION", "construction"),
        ("HAZARD", "", "hazard"),
        ("JAM", "JAM_HEAVY_TRAFFIC", "jam_heavy"),
        ("JAM", "JAM_STAND_STILL_TRAFFIC", "jam_stand_still"),
        ("JAM", "", "jam_moderate"),
        ("ACCIDENT", "ACCIDENT_MAJOR", "accident"),
        ("ROAD_CLOSED", "ROAD_CLOSED_CONSTRUCTION", "construction"),
        ("ROAD_CLOSED", "ROAD_CLOSED_EVENT", "road_closed"),
        ("CHIT_CHAT", "", "chit_chat"),
        ("MISC", "", "hazard"),
        ("SINKHOLE", "", None),
        ("hazard", "", None),
    ]
    df = spark.createDataFrame([(t, s) for t, s, _ in rows], "type string, subtype string")
    got = [r[0] for r in df.select(marker_class("type", "subtype")).collect()]
    assert got == [c for _, _, c in rows]


def test_message_rejects_have_reasons(spark):
    good = json.dumps({"time_stamp": 1453728945, "alerts": [builders.alert("JAM", None, 33.7, -84.3, 2)]})
    rows = [
        ("atlanta", 0, 0, None, good),
        ("atlanta", 0, 1, None, '{"time_stamp": 1453728945, "alerts": [{"type": "JA'),
        ("atlanta", 0, 2, None, '{"time_stamp": 1453728945}'),
        ("atlanta", 0, 3, None, '{"alerts": []}'),
        ("cleveland", 0, 4, None, good),
        ("atlanta", 0, 5, None, json.dumps({"time_stamp": 1453728945, "alerts": [builders.alert("JAM", "", "n/a", "-84.3", "1")]})),
    ]
    messages = spark.createDataFrame(rows, MESSAGE)
    split = live.split_messages(messages, builders.cities(spark))
    assert sorted((r.offset, r.reason) for r in split.rejects.collect()) == [
        (1, "bad_json"),
        (2, "no_alerts"),
        (3, "no_time_stamp"),
        (4, "unknown_city"),
    ]
    rows = live.live_projection(messages, builders.cities(spark)).collect()
    # A JSON number keeps its value; a null subtype becomes ''; a bad point is dropped.
    assert [(r.subtype, r.numofthumbsup, round(r.lat, 4)) for r in rows] == [("", 2, 33.7)]


def test_ingest_takes_city_from_file_name(spark):
    # Made-up lines of a city file, with blanks, a BOM and a wrong city.
    lines = spark.createDataFrame(
        [
            ("feed/atlanta.txt", 1, '﻿{"time_stamp": 1.0, "alerts": []}'),
            ("feed/atlanta.txt", 2, '  {"time_stamp": 2.5, "city": "Boston", "extra": {"k": [1, 2]}, "alerts": []}\r'),
            ("feed/atlanta.txt", 3, "   "),
            ("feed/atlanta.txt", 4, '{"time_stamp": 3'),
        ],
        "file_name string, line_no bigint, line string",
    )
    split = ingest_city_files(lines)
    rows = split.rows.collect()
    assert [r.line_no for r in rows] == [2]
    value = json.loads(rows[0].value)
    assert value == {"time_stamp": 2.5, "city": "atlanta", "extra": {"k": [1, 2]}, "alerts": []}
    assert sorted(r.line_no for r in split.rejects.collect()) == [1, 3, 4]
