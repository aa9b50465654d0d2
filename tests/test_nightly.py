"""The nightly batch, new cities, incidents and audits.  All rows are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

import numpy as np
import pytest

import builders
from roadpulse.operators.clean import clean_alerts
from roadpulse.operators.incidents import followers
from roadpulse.operators.live import missed_expiries
from roadpulse.operators.summaries import audit_counts, daily_subtype_counts, daily_type_counts
from roadpulse.operators.hotspots import hotspot_points
from roadpulse.plans import nightly
from roadpulse.schemas import LIVE_ROW
from roadpulse.sources.messages import message_stream

a = builders.alert
NIGHT = 1742515200  # 2025-03-21 00:00 UTC
OLD = [("atlanta", NIGHT, [a("JAM", "", "33.7", "-84.4", "1"), a("POLICE", "", "33.8", "-84.4", "x")]), ("boise", NIGHT, [a("JAM", "", "43.6", "-116.2", "1")])]
FIRST_NIGHT = [("atlanta", NIGHT - 86400, [a("JAM", "J", "33.7", "-84.4", "3")]), ("nyc", NIGHT, [a("HAZARD", "", "40.7", "-74", "0"), a("JAM", "", "n/a", "-74", "0")])]
SECOND_NIGHT = [("nyc", NIGHT + 9, [a("HAZARD", "", "40.7", "-74", "0"), a("ACCIDENT", "", "40.8", "-74", None)]), ("atlanta", NIGHT, OLD[0][2])]


def rows(df):
    return collections.Counter(map(tuple, df.collect()))


def deliver(spark, snapshots, landing, first_offset):
    sent = builders.messages(spark, snapshots).selectExpr("topic", "partition", f"offset + {first_offset} AS offset", "timestamp", "value")
    broken = spark.createDataFrame([("nyc", 0, first_offset + 90, dt.datetime(2025, 3, 21), '{"cut')], sent.schema)
    sent.unionByName(broken).coalesce(1).write.mode("append").parquet(landing)


def check_tables(spark, project, snapshots):
    clean = clean_alerts(builders.archive(spark, snapshots), builders.cities(spark))
    assert rows(nightly.read_project(spark, project, "clean")) == rows(clean)
    for name, summary in (("date_and_type", daily_type_counts), ("date_and_city", daily_subtype_counts), ("hotspots", hotspot_points)):
        stored = nightly.read_project(spark, project, name)
        assert rows(stored) == rows(summary(clean).select(*stored.columns))


def test_interrupted_nights_end_in_the_same_tables(spark, scratch, monkeypatch):
    """Each call of the night is stopped before the next table it would write, until one gets through."""
    cities, landing, project = builders.cities(spark), f"{scratch}/landing", f"{scratch}/project"
    nightly.start_project(builders.archive(spark, OLD), cities, project)
    write, stops = nightly.write_load, []

    def stop_before(df, path, name, covered):
        if (path, name) not in stops and name not in nightly.committed_loads(spark, path):
            stops.append((path, name))
            raise RuntimeError("stopped for the test")
        write(df, path, name, covered)

    deliver(spark, FIRST_NIGHT, landing, 0)
    monkeypatch.setattr(nightly, "write_load", stop_before)
    for _ in range(5):
        with pytest.raises(Exception, match="stopped for the test"):
            nightly.refresh(message_stream(spark, landing), cities, project)
    nightly.refresh(message_stream(spark, landing), cities, project)
    assert len(stops) == 5
    monkeypatch.undo()
    check_tables(spark, project, OLD + FIRST_NIGHT)  # atlanta's jam moved to the day before and left no row behind

    deliver(spark, SECOND_NIGHT, landing, 100)
    for _ in range(2):  # the second time there are no new messages
        nightly.refresh(message_stream(spark, landing), cities, project)
        check_tables(spark, project, OLD + FIRST_NIGHT + SECOND_NIGHT)
    reasons = collections.Counter((r.city, r.reason) for r in nightly.read_project(spark, project, "rejects").collect())
    assert reasons == {("boise", "unknown_city"): 1, ("nyc", "bad_json"): 2, ("nyc", "bad_coordinate"): 1}


def test_new_cities_join_a_running_project(spark, scratch):
    archive = builders.archive(spark, [*OLD, ("boise", NIGHT, [a("JAM", "", "", "1", "1")]), ("reno", NIGHT, [a("JAM", "", "39", "-119", "1")])])
    cities, project = builders.cities(spark), f"{scratch}/project"
    nightly.start_project(archive, cities, project)
    before = rows(nightly.read_project(spark, project, "clean"))
    for _ in range(2):
        nightly.add_cities(archive, {"boise": 25200, "nowhere": 0}, project)
        clean = nightly.read_project(spark, project, "clean")
        assert rows(clean.where("city <> 'boise'")) == before
        assert [(r.lat, r.time_stamp) for r in clean.where("city = 'boise'").collect()] == [(43.6, NIGHT - 25200)]
        reasons = {(r.city, r.reason) for r in nightly.read_project(spark, project, "rejects").collect()}
        assert reasons == {("boise", "bad_coordinate"), ("reno", "unknown_city")}
    # A night after it is not taken for a load that is there already.
    deliver(spark, SECOND_NIGHT, f"{scratch}/landing", 0)
    nightly.refresh(message_stream(spark, f"{scratch}/landing"), cities, project)
    assert nightly.read_project(spark, project, "clean").where("city = 'nyc'").count() == 2


def test_jams_after_accidents_equal_comparing_all(spark):
    rng = random.Random(1)
    found = [(rng.choice("ab"), rng.choice(["ACCIDENT", "JAM"]), str(i), NIGHT + rng.randrange(9000), 33 + rng.randrange(40) / 2000, -84 + rng.randrange(40) / 2000) for i in range(600)]
    table = spark.createDataFrame(found, "city string, type string, uuid string, t long, lat float, lng float").selectExpr("city", "type", "uuid", "timestamp_seconds(t) event_time", "lat", "lng")
    got = {r.uuid: (r.effects, r.first) for r in followers(table, "ACCIDENT", "JAM").selectExpr("uuid", "effects", "unix_seconds(first_effect) first").collect()}

    def cell(lat, lng):
        lat, lng = float(np.float32(lat)), float(np.float32(lng))
        y = (1 - math.log(math.tan(math.radians(lat)) + 1 / math.cos(math.radians(lat))) / math.pi) / 2
        return (lng + 180) / 360 * 2**21 // 25, y * 2**21 // 25

    cells = {x[2]: cell(*x[4:]) for x in found}
    for city, kind, uuid, t, *_ in found:
        if kind == "ACCIDENT":
            near = [u for c, k, i, u, *_ in found if k == "JAM" and c == city and 0 < u - t <= 3600 and max(abs(p - q) for p, q in zip(cells[i], cells[uuid])) <= 1]
            assert got.pop(uuid) == (len(near), min(near, default=None))
    assert not got


def test_expiries_of_missed_days_only(spark):
    """An episode over midnight belongs to the day of its last report, with its first report kept."""

    def live(city, *seconds):
        return [(city, "JAM", "", 1.0, 2.0, i, dt.datetime.fromtimestamp(NIGHT + s, dt.timezone.utc)) for i, s in enumerate(seconds)]

    archived = spark.createDataFrame(live("nyc", -400, -100, 100, 100000) + live("atlanta", -1000, 50), LIVE_ROW)
    streamed = spark.createDataFrame(live("nyc", -3600) + live("atlanta", 7), LIVE_ROW)
    got = missed_expiries(archived, streamed).selectExpr("city", "unix_seconds(started_at)", "unix_seconds(last_seen)", "unix_seconds(expires_at)", "numofthumbsup")
    assert rows(got) == {("nyc", NIGHT - 100, NIGHT + 100, NIGHT + 400, 2): 1, ("atlanta", NIGHT - 1000, NIGHT - 1000, NIGHT - 700, 0): 1}


def test_audit_names_each_difference(spark):
    day = [dt.date(2025, 3, d) for d in range(1, 8)]
    columns = "type string, date date, city string, count long"
    actual = spark.createDataFrame([("JAM", day[1], "nyc", 5), ("JAM", day[2], "nyc", 5), ("JAM", day[3], "nyc", 5), ("JAM", day[5], "nyc", 1)], columns)
    served = spark.createDataFrame([("JAM", day[0], "nyc", 1), ("JAM", day[1], "nyc", 5), ("JAM", day[2], "nyc", 4), ("JAM", day[3], "nyc", None), ("jam", day[3], "nyc", 5)], columns)
    got = {(r.type, r.date): r.status for r in audit_counts(served, actual).collect()}
    assert got == {("JAM", day[0]): "outside", ("JAM", day[1]): "same", ("JAM", day[2]): "stale", ("JAM", day[3]): "stale", ("jam", day[3]): "surplus", ("JAM", day[5]): "missing"}
    assert {r.status for r in audit_counts(served, actual.limit(0)).collect()} == {"outside"}
