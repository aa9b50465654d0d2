"""Daylight-aware local time equals Python's zoneinfo on every archived poll."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from datadirs import data_dir
from roadpulse.plans import cleaning


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_local_datetime_dst_matches_zoneinfo(spark, folder):
    root = data_dir(folder)
    zones = {r["city"]: r["tz_name"] for r in pq.read_table(f"{root}/metro_areas.parquet").to_pylist()}
    got = cleaning.local_datetime_dst(spark, root).collect()
    expected = []
    for r in pq.read_table(f"{root}/snapshot_archive.parquet", columns=["city", "time_stamp"]).to_pylist():
        if r["time_stamp"] is None or r["city"] not in zones:
            continue
        wall = dt.datetime.fromtimestamp(int(r["time_stamp"]), ZoneInfo(zones[r["city"]]))
        expected.append((r["city"], r["time_stamp"], wall.strftime("%Y-%m-%d %H:%M"), wall.strftime("%A")))
    assert sorted(tuple(x) for x in got) == sorted(expected)
