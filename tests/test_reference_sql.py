"""Every job with reference SQL returns exactly what the SQL states.

The SQL runs on DuckDB over the same Parquet tables; results are
compared as multisets of rows (floats to 9 significant digits, nested
values flattened).
"""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import pytest

from roadpulse.plans import cleaning, live, nightly, reports, serving, streams
from roadpulse.plans.reference_sql import reference_queries

from datadirs import data_dir

TABLES = ("snapshot_archive", "metro_areas", "alert_messages", "snapshot_lines", "served_city_counts")
MODULES = (cleaning, reports, live, serving, streams, nightly)
JOB_NAMES = {"read_alerts": "read_alerts_job"}
# Streaming jobs take longer; they are compared on the smallest tables only.
SLOW = {"expire_live", "stream_alerts", "stream_live_view", "upsert_live", "archive_hourly", "read_snapshot_stream"}


def job(name):
    attr = JOB_NAMES.get(name, name)
    for module in MODULES:
        if hasattr(module, attr):
            return getattr(module, attr)
    raise KeyError(name)


def spark_norm(v):
    """Collected timestamps are naive local times of this process; make them UTC."""
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(spark_norm(x) for x in v)
    return norm(v)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def duck(root: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def compare(spark, root, name, sql):
    got = job(name)(spark, root)
    expected = duck(root).sql(sql)
    assert list(got.columns) == list(expected.columns)
    ours = collections.Counter(tuple(spark_norm(x) for x in r) for r in got.collect())
    theirs = collections.Counter(tuple(norm(x) for x in r) for r in expected.fetchall())
    assert ours == theirs


CASES = sorted(reference_queries().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_reference_on_odd_rows(spark, name, sql):
    compare(spark, data_dir("odd"), name, sql)


@pytest.mark.parametrize(
    "name,sql", [c for c in CASES if c[0] not in SLOW], ids=[n for n, _ in CASES if n not in SLOW]
)
def test_matches_reference_at_small_scale(spark, name, sql):
    compare(spark, data_dir("sf0.001"), name, sql)
