"""Stored tables: write modes, upserts and incremental cleaning."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import builders
from datadirs import data_dir
from roadpulse.operators import clean as ops
from roadpulse.operators.summaries import daily_type_counts
from roadpulse.plans import serving, tables
from roadpulse.sources.archive import read_alerts, write_alerts
from roadpulse.sources.tables import upsert_table

COUNTS = serving.DATE_AND_TYPE


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_write_alerts_refuses_to_overwrite_by_default(spark, scratch):
    snaps = builders.archive(spark, builders.snapshots_of(builders.GOLDEN))
    clean = ops.clean_alerts(snaps, builders.cities(spark))
    path = f"{scratch}/alerts"
    write_alerts(clean, path)
    with pytest.raises(AnalysisException):
        write_alerts(clean, path)
    assert _rows(read_alerts(spark, path)) == _rows(clean)
    write_alerts(clean, path, mode="overwrite")
    assert _rows(read_alerts(spark, path)) == _rows(clean)


def test_upsert_replaces_keys_and_keeps_the_rest(spark, scratch):
    day = dt.date(2016, 1, 25)
    old = spark.createDataFrame(
        [("JAM", day, "atlanta", 5), ("POLICE", day, "atlanta", None), ("JAM", dt.date(2016, 1, 26), "nyc", 2)], COUNTS
    )
    path = f"{scratch}/date_and_type"
    upsert_table(old, path, serving.DATE_AND_TYPE_KEY, "date", COUNTS)
    batch = spark.createDataFrame([("JAM", day, "atlanta", 7), ("HAZARD", day, "atlanta", 1)], COUNTS)
    for _ in range(2):
        upsert_table(batch, path, serving.DATE_AND_TYPE_KEY, "date", COUNTS)
        stored = spark.read.schema(COUNTS).parquet(path).select(*COUNTS.names)
        assert sorted(stored.collect(), key=str) == sorted(
            [
                ("JAM", day, "atlanta", 7),
                ("HAZARD", day, "atlanta", 1),
                ("POLICE", day, "atlanta", None),
                ("JAM", dt.date(2016, 1, 26), "nyc", 2),
            ],
            key=str,
        )


def test_incremental_clean_equals_full_clean(spark, scratch):
    root = data_dir("sf0.01")
    snaps, cities = tables.archive(spark, root), tables.cities(spark, root)
    path = f"{scratch}/alerts"
    serving.build_clean(snaps.where(F.col("dt") < "2025-03-12"), cities, path)
    touched = serving.merge_clean(snaps.where(F.col("dt") >= "2025-03-12"), cities, path)
    assert _rows(read_alerts(spark, path)) == _rows(ops.clean_alerts(snaps, cities))
    counts = f"{scratch}/counts"
    assert touched.count() > 0
    serving.build_clean(snaps.where(F.col("dt") < "2025-03-12"), cities, f"{scratch}/first")
    serving.write_city_counts(spark, f"{scratch}/first", counts)
    moved = serving.merge_clean(snaps.where(F.col("dt") >= "2025-03-12"), cities, f"{scratch}/first")
    refreshed = serving.refresh_city_counts(spark, f"{scratch}/first", counts, moved)
    assert _rows(refreshed) == _rows(daily_type_counts(ops.clean_alerts(snaps, cities)).select("date", "city", "type", "count"))


def test_unknown_batch_job_fails_before_any_work(spark, scratch):
    with pytest.raises(ValueError):
        serving.run_batch_job_into(spark, "/nonexistent", "Date_And_Type", scratch)
