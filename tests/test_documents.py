"""Decoded messages and JSON documents equal a plain-Python construction."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from datadirs import data_dir
from roadpulse.plans import live

FIELDS = ("type", "subType", "latitude", "longitude", "numOfThumbsUp")


def _reason(value):
    if value is None:
        return "bad_json", None
    text = value.strip()
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    ts = obj.get("time_stamp")
    if isinstance(ts, bool) or not isinstance(ts, (int, float)):
        return "no_time_stamp", None
    if not isinstance(obj.get("alerts"), list):
        return "no_alerts", None
    return None, obj


def _same_text(ours, value):
    """A field read as text: string content, or a number's value."""
    if value is None:
        return ours is None
    if isinstance(value, str):
        return ours == value
    return ours is not None and math.isclose(float(ours), float(value), rel_tol=0, abs_tol=0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_snapshots_matches_python_json(spark, folder):
    root = data_dir(folder)
    raw = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in pq.read_table(f"{root}/alert_messages.parquet").to_pylist()}
    got = live.parse_snapshots(spark, root).collect()
    assert len(got) == len(raw)
    for r in got:
        reason, obj = _reason(raw[(r.topic, r.partition, r.offset)])
        assert r.reason == reason
        if reason is not None:
            assert (r.time_stamp, r.city, r.alerts) == (None, None, None)
            continue
        assert r.time_stamp == float(obj["time_stamp"])
        assert r.city == obj.get("city")
        assert len(r.alerts) == len(obj["alerts"])
        for ours, theirs in zip(r.alerts, obj["alerts"]):
            for f in FIELDS:
                assert _same_text(ours[f], theirs.get(f)), (f, ours[f], theirs.get(f))


def _live_rows(spark, root):
    return [r.asDict() for r in live.live_as_of(spark, root).collect()]


def _order(rows):
    return sorted(rows, key=lambda r: (r["type"], r["subtype"], r["lat"], r["lng"]))


def test_per_city_documents(spark):
    root = data_dir("sf0.01")
    rows = _live_rows(spark, root)
    cities = [r["city"] for r in pq.read_table(f"{root}/metro_areas.parquet").to_pylist()]
    docs = {r.city: json.loads(r.doc) for r in live.live_json(spark, root).collect()}
    geo = {r.city: json.loads(r.doc) for r in live.live_geojson(spark, root).collect()}
    assert sorted(docs) == sorted(geo) == sorted(cities)
    for city in cities:
        mine = _order([r for r in rows if r["city"] == city])
        assert docs[city] == {
            "alerts": [
                {
                    "city": r["city"],
                    "type": r["type"],
                    "subtype": r["subtype"],
                    "numofthumbsup": r["numofthumbsup"],
                    "lat": float(r["lat"]),
                    "lng": float(r["lng"]),
                }
                for r in mine
            ]
        }
        assert geo[city] == {
            "type": "FeatureCollection",
            "features": [
                {
                    "type": "Feature",
                    "properties": {"numofthumbsup": r["numofthumbsup"], "type": r["type"], "subtype": r["subtype"]},
                    "geometry": {"type": "Point", "coordinates": [float(r["lng"]), float(r["lat"])]},
                }
                for r in mine
            ],
        }
    assert any(not d["alerts"] for d in docs.values())


def test_geojson_feature_per_live_row(spark):
    root = data_dir("sf0.01")
    rows = {(r["city"], r["type"], r["subtype"], r["lat"], r["lng"]): r for r in _live_rows(spark, root)}
    got = live.geojson_feature(spark, root).collect()
    assert len(got) == len(rows)
    for f in got:
        r = rows[(f.city, f.type, f.subtype, f.lat, f.lng)]
        assert json.loads(f.feature) == {
            "type": "Feature",
            "properties": {"numofthumbsup": r["numofthumbsup"], "type": r["type"], "subtype": r["subtype"]},
            "geometry": {"type": "Point", "coordinates": [float(r["lng"]), float(r["lat"])]},
        }
