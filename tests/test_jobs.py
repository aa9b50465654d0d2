"""Jobs over stored tables: reports on a stored clean table, stored rejects, one city's live view."""

from __future__ import annotations

import pytest

from datadirs import data_dir
from roadpulse.plans import cleaning, live, reports, streams, tables
from test_plans import plan


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_reports_read_a_stored_clean_table(spark, root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("clean") / "out")
    cleaning.preprocess_archive(spark, root, out)
    for report in (reports.daily_type_counts, reports.filter_day_part, reports.sort_by_key):
        stored = report(spark, root, clean_path=f"{out}/alerts")
        assert "snapshot_archive" not in plan(stored), report.__name__
        assert rows(stored) == rows(report(spark, root)), report.__name__
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cleaning.preprocess_archive(spark, root, out)
    cleaning.preprocess_archive(spark, root, out, mode="overwrite")
    rejects = cleaning.quarantine_rejects(spark, root)
    assert spark.read.parquet(f"{out}/rejects").count() == rejects.count()
    assert plan(rejects).count("Location: ") == 2  # the archive and the cities


@pytest.mark.parametrize(
    "job,source",
    [
        (cleaning.with_city_zone, tables.archive),
        (streams.ingest_city_files, tables.city_lines),
        (streams.replay_city_files, tables.city_lines),
    ],
)
def test_accepted_and_rejected_rows_are_all_rows(spark, root, tmp_path, job, source):
    accepted = job(spark, root, rejects_dir=f"{tmp_path}/rejects").count()
    rejects = spark.read.parquet(f"{tmp_path}/rejects")
    assert rejects.where("reason is null").count() == 0
    assert accepted + rejects.count() == source(spark, root).count()


def test_rejected_messages_are_stored(spark, root, tmp_path):
    parsed = live.parse_snapshots(spark, root, rejects_dir=f"{tmp_path}/rejects")
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == parsed.where("reason is not null").count() > 0


def test_live_documents_of_one_city_and_moment(spark, root):
    everywhere = {r["city"]: r["doc"] for r in live.live_json(spark, root).collect()}
    (own,) = live.live_json(spark, root, city="los_angeles").collect()
    assert own["doc"] == everywhere["los_angeles"]
    (early,) = live.live_json(spark, root, city="los_angeles", as_of="2000-01-01T00:00:00Z").collect()
    assert early["doc"] == '{"alerts":[]}'
