"""Physical plans: no Python in batch jobs, filters and pruning reach the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

import builders
from datadirs import data_dir
from roadpulse.functions.parsing import object_members
from roadpulse.operators.components import _point_to_minimum
from roadpulse.operators.incidents import merge_reports
from roadpulse.operators.live import split_messages
from roadpulse.plans import cleaning, live, reports
from roadpulse.sources.archive import read_alerts, write_alerts


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        jvm = spark.sparkContext._jvm
        return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_batch_jobs_run_without_python(spark):
    root = data_dir("sf0.001")
    for job in (cleaning.clean_alerts, reports.all_city_drilldowns, reports.weekday_heat_maps, live.live_json):
        text = plan(job(spark, root))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_city_filter_and_columns_reach_the_archive_scan(spark):
    df = cleaning.read_snapshots(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "PushedFilters: [In(city" in text or "PushedFilters: [IsNotNull(city), In(city" in text
    assert "ReadSchema: struct<city:string,dt:string,hr:int,time_stamp:double,alerts:array<struct<type:string,subType:string" in text
    assert "reliability" not in text


def test_clean_alerts_prunes_alert_fields_and_broadcasts_cities(spark):
    text = plan(cleaning.clean_alerts(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "street" not in text and "reportDescription" not in text


def test_archive_live_view_pushes_the_time_window(spark):
    text = plan(live.live_from_archive(spark, data_dir("sf0.001")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "time_stamp" in line]
    assert pushed and "LessThanOrEqual(time_stamp" in pushed[0] and "GreaterThan(time_stamp" in pushed[0]


def test_stored_clean_table_prunes_city_folders(spark, scratch):
    path = f"{scratch}/alerts"
    write_alerts(cleaning.clean_alerts(spark, data_dir("sf0.001")), path)
    text = plan(read_alerts(spark, path).where(F.col("city") == "atlanta"))
    partition_filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and "atlanta" in partition_filters[0]


def test_report_city_filter_reaches_the_archive_scan(spark):
    text = plan(reports.hotspots(spark, data_dir("sf0.001"), city="nyc"))
    archive = [line for line in text.splitlines() if line.startswith("PushedFilters") and "time_stamp" in line]
    assert archive and "EqualTo(city,nyc)" in archive[0]


def test_cleaning_shuffles_alert_rows_once(spark):
    text = plan(cleaning.clean_alerts(spark, data_dir("sf0.001")))
    hashed = [line for line in text.splitlines() if "Exchange hashpartitioning" in line or line.startswith("Arguments: hashpartitioning")]
    assert len(hashed) == 1


def test_merging_reports_broadcasts_no_reports(spark):
    rows = [("atlanta", "JAM", f"u{i}", 1453728825 + 200 * i, 33.75, -84.39) for i in range(4)]  # made up for the test
    found = spark.createDataFrame(rows, "city string, type string, uuid string, t long, lat float, lng float")
    assert "BroadcastHashJoin" not in plan(merge_reports(found.withColumn("event_time", F.timestamp_seconds("t")).drop("t")))


def test_component_search_broadcasts_no_nodes(spark):
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    assert "BroadcastHashJoin" not in plan(_point_to_minimum(links, links))


def test_members_of_a_line_are_looked_for_once(spark):
    members = spark.createDataFrame([('{"a":1}',)], "line string").select(object_members("line"))
    assert members.columns[0].count("regexp_extract_all(") == 1


def test_stored_messages_are_not_decoded_again(spark):
    message = ("atlanta", 0, 0, '{"time_stamp":1,"alerts":[]}')  # made up for the test
    messages = spark.createDataFrame([message], "topic string, partition int, offset long, value string")
    split = split_messages(messages, builders.cities(spark), store=True)
    assert "from_json" not in plan(split.rows) + plan(split.rejects)
