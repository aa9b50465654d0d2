"""Merged reports, new alerts while the feed runs, and archive repair.  All rows are made up for the tests."""

from __future__ import annotations

import collections
import random

import builders
from roadpulse.operators.incidents import hotspot_hit_rate, merge_reports
from roadpulse.operators.live import live_alert_rows, split_messages
from roadpulse.plans import nightly
from roadpulse.sources.messages import message_stream
from roadpulse.streaming.new_alerts import count_new_alerts, read_new_alerts

NOON = 1742558400  # 2025-03-21 12:00 UTC, a multiple of 300
REPORT = "city string, type string, uuid string, t double, lat float, lng float"


def reports(spark, rows):
    return spark.createDataFrame(rows, REPORT).selectExpr("city", "type", "uuid", "timestamp_seconds(t) event_time", "lat", "lng")


def test_merged_reports_equal_comparing_all(spark):
    """On the equator a degree is 2^21 / 360 pixels both ways, so distances need no projection here."""
    rng = random.Random(3)
    pixel = 360 / 2**21
    step = 1.1 * pixel  # no two such points are exactly 25 pixels apart
    rows = [(rng.choice("ab"), rng.choice(["JAM", "HAZARD"]), f"{i:03}", NOON + rng.randrange(0, 6000, 20) * 1.0, rng.randrange(270) * step, rng.randrange(270) * step) for i in range(500)]
    rows += [("a", "JAM", f"x{i:03}", NOON + 9000.0, 0.0, 0.0) for i in range(200)]  # one crowded place
    rows.append(("a", "JAM", "y", NOON + 9300.0, 24.9 * pixel, 0.0))
    rows.append(("a", "JAM", "z", NOON + 9300.5, 0.0, 0.0))  # 300.5 s after the crowd, but near the report before it
    rows.append(("a", "JAM", "far", NOON + 9000.0, 0.0, -25.5 * pixel))

    group = {r[2]: r[2] for r in rows}

    def head(name):
        while group[name] != name:
            name = group[name]
        return name

    for i, p in enumerate(rows):
        for q in rows[:i]:
            if p[:2] == q[:2] and abs(p[3] - q[3]) <= 300 and (p[4] - q[4]) ** 2 + (p[5] - q[5]) ** 2 <= (25 * pixel) ** 2 * 1.000001:
                group[head(p[2])] = head(q[2])
    merged = collections.defaultdict(list)
    for r in rows:
        merged[head(r[2])].append((r[3], r[2]))
    expected = {(min(m)[1], max(m)[0], len(m)) for m in merged.values()}
    got = merge_reports(reports(spark, rows)).selectExpr("uuid", "unix_micros(last_report) / 1e6 last", "reports").collect()
    assert {(r.uuid, r.last, r.reports) for r in got} == expected and len(got) == len(expected)
    assert ("x000", NOON + 9300.5, 202) in expected


def test_incidents_of_no_rows(spark):
    nothing = reports(spark, [])
    assert merge_reports(nothing).count() == hotspot_hit_rate(nothing).count() == 0


def test_hits_in_hot_cells_only(spark):
    week = 7 * 86400.0
    old = [("a", "JAM", f"o{i}", NOON - week - i, 10.0 + i // 2, 10.0) for i in range(22)]  # eleven cells with two each
    new = [("a", "JAM", f"n{i}", NOON - i * 1.0, 10.0 + i, 10.0) for i in range(11)] + [("a", "POLICE", "p", NOON * 1.0, 10.0, 10.0)]
    rows = {r.type: tuple(r)[2:] for r in hotspot_hit_rate(reports(spark, old + new)).collect()}
    assert rows == {"JAM": (22, 11, 10, 10 / 11), "POLICE": (0, 1, 0, 0.0)}


def poll(city, t, *uuids):
    return city, t, [{**builders.alert("JAM", "", "33.7", "-84.4", "1"), "uuid": uuid} for uuid in uuids]


def test_new_alerts_count_once_over_restarts_and_late_polls(spark, scratch):
    """Each delivery is a run of its own that goes on from the checkpoint."""
    cities = builders.cities(spark)
    deliveries = [
        [poll("nyc", NOON + 310, "a", "b"), poll("nyc", NOON + 350, "a", "b", "c", None)],
        [poll("nyc", NOON + 299, "b"), poll("nyc", NOON + 310, "a", "b")],  # late: b began in the window before
        [poll("nyc", NOON + 600 + 7 * 3600 - 1, "a", "d")],  # the second window isn't final yet
        [poll("atlanta", NOON + 600 + 7 * 3600, None)],  # now it is
        [poll("nyc", NOON + 86400, "a", "b", "e")],
    ]
    after = []
    for number, snapshots in enumerate(deliveries):
        sent = builders.messages(spark, snapshots).selectExpr("topic", "partition", f"offset + {number * 10} AS offset", "timestamp", "value")
        sent.coalesce(1).write.mode("append").parquet(f"{scratch}/messages")
        split = split_messages(message_stream(spark, f"{scratch}/messages"), cities, extra=("uuid",))
        rows = live_alert_rows(split.rows.drop("city").withColumnRenamed("topic", "city"), extra=("uuid",))
        count_new_alerts(rows, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        found = read_new_alerts(spark, f"{scratch}/out").selectExpr("city", "unix_seconds(window_start)", "new_alerts").collect()
        after.append(sorted(map(tuple, found)))
    first, second = ("nyc", NOON, 1), ("nyc", NOON + 300, 2)
    assert after == [[], [], [first], [first, second], [first, second, ("nyc", NOON + 600 + 7 * 3600 - 300, 1)]]


def test_repair_fills_gaps_once(spark, scratch):
    jam = [builders.alert("JAM", "", "33.7", "-84.4", "1")]
    polls = [0, 60, 361, 90000, 90300]  # 301 s apart, then a day, then exactly 300 s
    archive = builders.archive(spark, [("nyc", NOON + t, jam) for t in polls] + [("nyc", NOON + 200, None), ("boise", NOON, jam), ("boise", NOON + 9999, jam)])
    held = [("nyc", NOON + t, jam) for t in (60, 361, 4000, 4000, 50000, 90100, 99999)] + [("atlanta", NOON + 5, jam), ("boise", NOON + 50, jam)]
    messages, cities, folder = builders.messages(spark, held), builders.cities(spark), f"{scratch}/restored"

    def report():
        rows = nightly.fill_gaps(archive, messages, cities, folder)
        return {tuple(r) for r in rows.selectExpr("city", f"unix_seconds(gap_start) - {NOON}", f"unix_seconds(gap_end) - {NOON}", "restored", "longest_left").collect()}

    assert report() == {("nyc", 60, 361, 0, 301.0), ("nyc", 361, 90000, 2, 46000.0)}
    whole = nightly.whole_archive(archive, folder)
    assert whole.count() == archive.count() + 2
    restored = whole.exceptAll(archive).selectExpr("city", "dt", "hr", "time_stamp", "alerts[0].type type").collect()
    assert {tuple(r) for r in restored} == {("nyc", "2025-03-21", 13, NOON + 4000.0, "JAM"), ("nyc", "2025-03-22", 1, NOON + 50000.0, "JAM")}
    assert {r[3] for r in report()} == {0}
    assert nightly.whole_archive(archive, folder).count() == archive.count() + 2
