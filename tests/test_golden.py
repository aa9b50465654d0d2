"""Golden cases on hand-built snapshots."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import builders
from roadpulse.operators import clean as ops
from roadpulse.operators import hotspots as hot
from roadpulse.operators import live
from roadpulse.operators import summaries as summ


@pytest.fixture()
def golden(spark):
    return builders.archive(spark, builders.snapshots_of(builders.GOLDEN)), builders.cities(spark)


def test_clean_alerts_keeps_first_report_in_standard_local_time(golden):
    snaps, cities = golden
    rows = {(r.city, r.lat, r.lng, r.type): r for r in ops.clean_alerts(snaps, cities).collect()}
    assert len(rows) == 8
    first = rows[("atlanta", 33.741208, -84.402613, "POLICE")]
    assert (first.time_stamp, first.datetime, first.weekday, first.numofthumbsup) == (
        1453710825,
        "2016-01-25 08:33",
        "Monday",
        1,
    )
    assert rows[("atlanta", 33.76, -84.40, "ACCIDENT")].datetime == "2016-01-25 23:59"
    midnight = rows[("atlanta", 33.77, -84.38, "HAZARD")]
    assert (midnight.datetime, midnight.weekday) == ("2016-01-26 00:00", "Tuesday")
    # The accident repeated at the same point a day later adds nothing.
    assert rows[("atlanta", 33.75, -84.39, "ACCIDENT")].subtype == ""


def test_events_across_cities_ranks_by_count_then_city(golden):
    snaps, cities = golden
    got = summ.events_across_cities(ops.clean_alerts(snaps, cities), "accident", "2016-01-25")
    assert [(r.city, r["count"], r["rank"]) for r in got.orderBy("rank").collect()] == [
        ("atlanta", 2, 1),
        ("denver", 1, 2),
        ("seattle", 1, 3),
    ]


def test_city_drilldown_nests_subtypes(golden):
    snaps, cities = golden
    got = summ.drilldown(ops.clean_alerts(snaps, cities), "atlanta", "2016-01-25").collect()
    shape = {r.type: (r.total, [(s.subtype, s["count"]) for s in r.subtypes]) for r in got}
    assert shape == {
        "ACCIDENT": (2, [("ACCIDENT", 1), ("ACCIDENT_MAJOR", 1)]),
        "JAM": (1, [("JAM_HEAVY_TRAFFIC", 1)]),
        "POLICE": (2, [("POLICE", 1), ("POLICE_VISIBLE", 1)]),
    }


def test_type_totals_equal_type_counts(golden):
    snaps, cities = golden
    clean = ops.clean_alerts(snaps, cities)
    totals = summ.type_totals(summ.daily_subtype_counts(clean)).withColumnRenamed("total", "count")
    counts = summ.daily_type_counts(clean)
    assert sorted(totals.collect()) == sorted(counts.select(*totals.columns).collect())
    assert counts.agg(F.sum("count")).first()[0] == clean.count()


def test_hotspot_points_merge_at_32_bit_precision(golden):
    snaps, cities = golden
    points = hot.hotspot_points(ops.clean_alerts(snaps, cities)).collect()
    assert len(points) == 7
    merged = [p for p in points if p.type == "POLICE"]
    assert len(merged) == 1
    assert (float(merged[0].lat), float(merged[0].lng), merged[0].subtype) == (
        pytest.approx(33.741207122802734, abs=1e-12),
        pytest.approx(-84.4026107788086, abs=1e-12),
        "",
    )


def test_day_parts_split_all_day(golden):
    snaps, cities = golden
    points = hot.hotspot_points(ops.clean_alerts(snaps, cities))
    total = hot.filter_day_part(points, "all day").count()
    parts = sum(hot.filter_day_part(points, p).count() for p in hot.PARTS_OF_DAY)
    assert total == parts == points.count()
    with pytest.raises(ValueError):
        hot.filter_day_part(points, "lunch")
    with pytest.raises(ValueError):
        hot.filter_hour(points, "5 pm")


@pytest.mark.parametrize(
    "as_of,expected",
    [(1453729065, 4), (1453729245, 3), (1453729365, 0)],
)
def test_live_view_expires_after_ttl(spark, as_of, expected):
    snaps = [s for s in builders.snapshots_of(builders.GOLDEN) if s[0] == "atlanta"]
    rows = live.live_projection(builders.messages(spark, snaps), builders.cities(spark))
    view = live.live_as_of(rows, as_of=as_of, ttl=300).collect()
    assert len(view) == expected
    if as_of == 1453729065:
        visible = [r for r in view if r.subtype == "POLICE_VISIBLE"]
        assert visible[0].numofthumbsup == 3
        # Collected timestamps are naive local times of this process.
        assert visible[0].event_time.timestamp() == 1453729065
