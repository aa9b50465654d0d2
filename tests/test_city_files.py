"""City-file ingestion, publishing and replay equal a plain-Python round trip."""

from __future__ import annotations

import collections
import datetime as dt
import json
import pathlib

import pyarrow.parquet as pq
import pytest

from datadirs import data_dir
from roadpulse.plans import streams
from roadpulse.sources.city_files import ingest_city_files, read_city_files


def _numbers_as_float(value):
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, list):
        return [_numbers_as_float(v) for v in value]
    return {k: _numbers_as_float(v) for k, v in value.items()}


def _canonical(obj) -> str:
    return json.dumps(_numbers_as_float(obj), sort_keys=True)


def _expected(root: str):
    """Accepted lines as (file_name, line_no, city, object), by plain Python."""
    table = pq.read_table(f"{root}/snapshot_lines.parquet").to_pylist()
    accepted = []
    for row in table:
        text = row["line"].strip(" \t\r\n")
        if not (text.startswith("{") and text.endswith("}")):
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        city = row["file_name"].rsplit("/", 1)[-1][: -len(".txt")]
        obj = {k: v for k, v in obj.items() if k != "city"}
        obj["city"] = city
        accepted.append((row["file_name"], row["line_no"], city, obj))
    return accepted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_and_publish_round_trip(spark, folder):
    root = data_dir(folder)
    expected = _expected(root)
    got = streams.ingest_city_files(spark, root).collect()
    assert collections.Counter((r.file_name, r.line_no, r.city, _canonical(json.loads(r.value))) for r in got) == (
        collections.Counter((f, n, c, _canonical(o)) for f, n, c, o in expected)
    )
    published = streams.publish_snapshots(spark, root).collect()
    assert collections.Counter((r.topic, _canonical(json.loads(r.value))) for r in published) == collections.Counter(
        (c, _canonical(o)) for _, _, c, o in expected
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_archives_by_poll_hour(spark, folder):
    root = data_dir(folder)
    want = collections.Counter()
    for _, _, city, obj in _expected(root):
        ts = obj.get("time_stamp")
        if isinstance(ts, bool) or not isinstance(ts, (int, float)):
            continue
        moment = dt.datetime.fromtimestamp(int(ts // 1), dt.timezone.utc)
        want[(city, moment.strftime("%Y-%m-%d"), moment.hour, _canonical(obj))] += 1
    got = streams.replay_city_files(spark, root).collect()
    assert collections.Counter((r.city, r.dt, r.hr, _canonical(json.loads(r.value))) for r in got) == want


def test_read_city_files_takes_city_from_the_path(spark, scratch):
    # Made-up feed files of two cities, one with a blank line and a wrong city field.
    folder = pathlib.Path(scratch) / "feed"
    folder.mkdir()
    (folder / "atlanta.txt").write_text('{"time_stamp": 1.0, "alerts": []}\n\n{"time_stamp": 2.0, "city": "Nyc", "alerts": []}\n')
    (folder / "nyc.txt").write_text('{"time_stamp": 3.0, "alerts": [], "x": 1}\n')
    lines = read_city_files(spark, str(folder))
    split = ingest_city_files(lines)
    got = sorted((r.city, json.loads(r.value)["time_stamp"], json.loads(r.value)["city"]) for r in split.rows.collect())
    assert got == [("atlanta", 1.0, "atlanta"), ("atlanta", 2.0, "atlanta"), ("nyc", 3.0, "nyc")]
    assert split.rejects.count() == 1
