"""The live log folds itself, and cities are served from it.  All rows are made up for the tests."""

from __future__ import annotations

import collections
import glob
import json

import builders
from roadpulse.operators import live
from roadpulse.plans.streams import serve_live
from roadpulse.sources.messages import message_stream
from roadpulse.streaming import live as stream_live

START = 1742515200  # 2025-03-21 00:00 UTC


def _run(spark, scratch, snapshots, **options):
    """One message file and micro-batch for each snapshot."""
    for snapshot in snapshots:
        builders.messages(spark, [snapshot]).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    stream = message_stream(spark, f"{scratch}/landing", options={"maxFilesPerTrigger": "1"})
    query = stream_live.upsert_live(stream, builders.cities(spark), f"{scratch}/log", f"{scratch}/ckpt", trigger=None, **options)
    stream_live.run_until_drained(query)
    return f"{scratch}/log"


def _snapshots():
    """Polls of a feed that stopped (nyc), of one that goes on (atlanta) and of one that comes late."""
    a = builders.alert
    yield "nyc", START, [a("JAM", "", "40.7", "-74.0", "1"), a("HAZARD", "x", "40.8", "-74.0", None)]
    yield "nyc", START + 100, [a("JAM", "", "40.7", "-74.0", "5")]
    for i in range(9):
        yield "atlanta", START + 200 * i, [a("JAM", "", str(33 + i % 4), "-84.4", str(i)), a("POLICE", "", "33.5", "-84.4", "0")]
    yield "nyc", START + 50, [a("JAM", "", "40.7", "-74.0", "9")]


def test_log_folds_itself_and_reads_few_folders(spark, scratch, monkeypatch):
    snapshots = list(_snapshots())
    log = _run(spark, scratch, snapshots, compact_every=5)
    assert len(glob.glob(f"{log}/rows/batch=*")) == len(snapshots) == 12
    folded, later, _ = stream_live._open_log(spark, log)
    assert folded == 9 and sorted(later) == [10, 11]
    listed = []
    attempts = stream_live._attempts
    monkeypatch.setattr(stream_live, "_attempts", lambda s, f, batch: listed.append(batch) or attempts(s, f, batch))
    rows = live.live_projection(builders.messages(spark, snapshots), builders.cities(spark))
    for moment in (None, START + 1600, START + 1850, START + 3000):
        kept = collections.Counter(map(tuple, stream_live.live_view(spark, log, as_of=moment).collect()))
        assert kept == collections.Counter(map(tuple, live.live_as_of(rows, as_of=moment).collect()))
    assert set(listed) == {"10", "11", "12"}


def test_stopped_feed_shows_its_last_state(spark, scratch):
    log = _run(spark, scratch, _snapshots(), compact_every=4)
    served = serve_live(spark, log, builders.cities(spark), out_dir=f"{scratch}/served")
    found = {r["city"]: r for r in served.selectExpr("city", "unix_seconds(as_of) as_of", "alerts").collect()}
    assert found["nyc"]["as_of"] == START + 100
    assert [(a["type"], a["subtype"], a["numofthumbsup"]) for a in found["nyc"]["alerts"]] == [("HAZARD", "x", None), ("JAM", "", 5)]
    assert found["atlanta"]["as_of"] == START + 1600
    assert [(a["type"], a["lat"], a["numofthumbsup"]) for a in found["atlanta"]["alerts"]] == [("JAM", 33.0, 8), ("JAM", 36.0, 7), ("POLICE", 33.5, 0)]
    assert found["denver"]["as_of"] is None and found["denver"]["alerts"] == []
    feed = json.loads(spark.read.text(f"{scratch}/served/feed/city=nyc").first()["value"])
    assert [x["numofthumbsup"] for x in feed["alerts"]] == [None, 5]
    assert len(json.loads(spark.read.text(f"{scratch}/served/map/city=atlanta").first()["value"])["features"]) == 3


def test_serving_takes_a_later_moment_but_none_before_the_last_report(spark, scratch):
    log = _run(spark, scratch, _snapshots())
    nyc = builders.cities(spark).where("city = 'nyc'")
    counts = {moment: len(serve_live(spark, log, nyc, as_of=moment).first()["alerts"]) for moment in (START, START + 350, START + 400)}
    assert counts == {START: 2, START + 350: 1, START + 400: 0}
    plan = serve_live(spark, log, nyc)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan
