"""Invariants: session time zone, input order and repeated application."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from datadirs import data_dir
from roadpulse.operators import clean as ops
from roadpulse.operators import summaries as summ
from roadpulse.plans import cleaning, live, reports, tables


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _instants(df):
    """Timestamps as epoch microseconds, so rows compare as instants."""
    return df.select(*[F.unix_micros(c).alias(c) if c == "event_time" else c for c in df.columns])


def test_results_do_not_depend_on_session_time_zone(spark):
    root = data_dir("odd")
    jobs = (cleaning.clean_alerts, reports.hotspot_points, cleaning.local_datetime_dst)
    utc = [_rows(job(spark, root)) for job in jobs]
    live_utc = _rows(_instants(live.live_as_of(spark, root)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [_rows(job(spark, root)) for job in jobs] == utc
        assert _rows(_instants(live.live_as_of(spark, root))) == live_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_results_do_not_depend_on_input_order(spark):
    root = data_dir("odd")
    snaps, cities = tables.archive(spark, root), tables.cities(spark, root)
    shuffled = snaps.orderBy(F.rand(7)).repartition(5)
    assert _rows(ops.clean_alerts(shuffled, cities)) == _rows(ops.clean_alerts(snaps, cities))


def test_dedupe_is_idempotent_and_counts_add_up(spark):
    root = data_dir("odd")
    clean = cleaning.clean_alerts(spark, root)
    again = ops.dedupe_alerts(clean.withColumn("pos", F.lit(0)))
    assert again.count() == clean.count()
    counts = summ.daily_type_counts(clean)
    assert counts.agg(F.sum("count")).first()[0] == clean.count()
    hourly = summ.hourly_type_counts(summ.rollup_projection(clean)).groupBy("type", "date", "city").agg(
        F.sum("count").alias("count")
    )
    assert _rows(hourly.select("date", "city", "type", "count")) == _rows(counts)
