"""Decoding keeps number spellings and takes only texts that hold one JSON object.  All rows are made up for the test."""

from __future__ import annotations

import json

from roadpulse.operators.live import live_projection, parse_snapshots
from roadpulse.sources.city_files import ingest_city_files


def test_city_lines_keep_their_text(spark):
    lines = {
        '{"a":1,"a":2}': '{"a":1,"a":2,"city":"x"}',
        '{"t":1742000000.0, "p":33.750,"n":123456789012345678901234567890123456789012}': '{"t":1742000000.0,"p":33.750,"n":123456789012345678901234567890123456789012,"city":"x"}',
        '{"city":"y","in":{"city":"z","l":[{"city":1}]},"City":"Y"}': '{"in":{"city":"z","l":[{"city":1}]},"City":"Y","city":"x"}',
        r'{"q":"a\"},{\"city\":1","e":[]}': r'{"q":"a\"},{\"city\":1","e":[],"city":"x"}',
        "{}": '{"city":"x"}',
    }
    lines['{"l":[{"a":"}{,","b":1}, {"a":[{}],"c":{"d":2}}],"m":{"n":"]"},"o":3}'] = '{"l":[{"a":"}{,","b":1}, {"a":[{}],"c":{"d":2}}],"m":{"n":"]"},"o":3,"city":"x"}'
    deep = '{"in":' + '[{"city":' * 100 + "1" + "}]" * 100
    lines[deep + ', "city" : {"a":[1,{"b":2}]},"z":[ ]}'] = deep + ',"z":[ ],"city":"x"}'
    refused = ['{"a":1} {"b":2}', '{"a":1},{"b":2}', "{'a':1}", "[1]", "", '{"a":', None]
    rows = [("feed/x", i, line) for i, line in enumerate([*lines, *refused])]
    split = ingest_city_files(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert [r.value for r in split.rows.orderBy("line_no").collect()] == list(lines.values())
    assert {r.city for r in split.rows.collect()} == {"x"}
    assert split.rejects.count() == len(refused)


def test_messages_keep_number_spellings_and_good_alerts(spark):
    alert = '{"type":"JAM 7","latitude":33.750,"longitude":-8.44E1,"numOfThumbsUp":"3"}'
    values = {
        f'{{"time_stamp":1.5,"alerts":[{alert}]}}': None,
        f'{{"time_stamp":1.5,"alerts":["x",{alert},7,null]}}': None,
        f'{{"time_stamp":1.5,"alerts":{alert}}}': "no_alerts",
        '{"time_stamp":"1.5","alerts":[]}': "no_time_stamp",
        '{"time_stamp":1,"alerts":[]} {}': "bad_json",
        "{'time_stamp':1,'alerts':[]}": "bad_json",
    }
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    got = parse_snapshots(rows).orderBy("offset").collect()
    assert [r.reason for r in got] == list(values.values())
    for row in got[:2]:
        assert [(a.type, a.latitude, a.longitude, a.numOfThumbsUp) for a in row.alerts] == [("JAM 7", "33.750", "-8.44E1", "3")]
    assert json.loads(list(values)[0])["time_stamp"] == got[0].time_stamp


def test_text_that_looks_like_an_alert_is_none(spark):
    alert = {"type": "JAM", "latitude": "33.75", "longitude": "-84.39", "numOfThumbsUp": 3}
    kept = '{"type":"HAZARD","latitude":33.750,"longitude":"-84.4","subType":null}'
    alerts = f"[{json.dumps(json.dumps(alert))},{kept},[{kept}]]"
    rows = spark.createDataFrame([("nyc", 0, 1, f'{{"time_stamp":1,"alerts":{alerts}}}')], "topic string, partition int, offset long, value string")
    cities = spark.createDataFrame([("nyc",)], "city string")
    assert [tuple(a) for a in parse_snapshots(rows).first()["alerts"]] == [("HAZARD", None, "33.750", "-84.4", None)]
    assert [(r.type, r.lat) for r in live_projection(rows, cities).collect()] == [("HAZARD", 33.75)]


def test_messages_are_decoded_once(spark):
    """The plan names each decoding expression once, however many columns and filters use its result."""
    rows = spark.createDataFrame([("nyc", 0, 1, "{}")], "topic string, partition int, offset long, value string")
    cities = spark.createDataFrame([("nyc",)], "city string")
    plan = live_projection(rows, cities)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(time_stamp") == 1
    assert plan.count("from_json(StructField(alerts") == 1  # for arrays with other elements than objects
