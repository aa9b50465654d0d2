"""Streaming jobs equal their batch definitions, also across restarts."""

from __future__ import annotations

import collections

import pandas as pd
from pyspark.sql import functions as F

import builders
from datadirs import data_dir
from roadpulse.operators import live
from roadpulse.operators.clean import alert_candidates
from roadpulse.operators.clean import clean_alerts as ops_clean
from roadpulse.schemas import CITY, MESSAGE
from roadpulse.sources.messages import message_stream, read_messages
from roadpulse.streaming import archive as arch
from roadpulse.streaming import live as stream_live
from roadpulse.streaming.expiry import expire_live


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _split_messages(spark, root, folder, parts=4):
    """Write the stored messages as several files, in a scrambled arrival order."""
    messages = read_messages(spark, f"{root}/alert_messages.parquet")
    ordered = messages.withColumn("_part", F.abs(F.hash("topic", "offset")) % parts)
    paths = []
    for p in range(parts):
        path = f"{folder}/part{p}"
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return messages, paths


def _split_by_arrival(spark, root, folder, parts=3):
    """Write the stored messages as files of consecutive arrival-time ranges.

    Delivery follows arrival order, so polls that arrived late (within the
    lateness bound) come in later files than newer polls.
    """
    messages = read_messages(spark, f"{root}/alert_messages.parquet")
    micros = F.unix_micros("timestamp")
    lo, hi = messages.agg(F.min(micros), F.max(micros)).first()
    width = (hi - lo) // parts + 1
    tagged = messages.withColumn("_part", ((micros - F.lit(lo)) / F.lit(width)).cast("int"))
    paths = []
    for p in range(parts):
        path = f"{folder}/part{p}"
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return messages, paths


def _stage(spark, paths, landing):
    """Move a set of message files into the folder the stream watches."""
    for p in paths:
        spark.read.schema(MESSAGE).parquet(p).coalesce(1).write.mode("append").parquet(landing)


def test_live_log_survives_restart_and_equals_batch(spark, scratch):
    root = data_dir("sf0.001")
    cities = spark.read.schema(CITY).parquet(f"{root}/metro_areas.parquet")
    messages, paths = _split_messages(spark, root, f"{scratch}/parts")
    landing, log, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"

    _stage(spark, paths[:2], landing)
    first = stream_live.upsert_live(
        message_stream(spark, landing, options={"maxFilesPerTrigger": "1"}), cities, log, ckpt, trigger=None
    )
    stream_live.run_until_drained(first)
    _stage(spark, paths[2:], landing)
    second = stream_live.upsert_live(
        message_stream(spark, landing, options={"maxFilesPerTrigger": "1"}), cities, log, ckpt, trigger=None
    )
    stream_live.run_until_drained(second)

    rows = live.live_projection(messages, cities)
    assert _rows(stream_live.live_view(spark, log)) == _rows(live.live_as_of(rows))
    assert _rows(live.latest_per_key(stream_live.read_live_log(spark, log))) == _rows(live.latest_per_key(rows))
    # Compaction keeps every later live view, also once the folded batches are removed.
    stream_live.compact_live_log(spark, log)
    assert _rows(stream_live.live_view(spark, log)) == _rows(live.live_as_of(rows))
    stream_live.compact_live_log(spark, log, remove_folded=True)
    assert _rows(stream_live.live_view(spark, log)) == _rows(live.live_as_of(rows))
    assert stream_live.read_batches(spark, f"{log}/rows", stream_live._LOGGED).count() == 0


def test_retried_micro_batch_writes_nothing_twice(spark, scratch):
    root = data_dir("sf0.001")
    cities = spark.read.schema(CITY).parquet(f"{root}/metro_areas.parquet")
    batch = read_messages(spark, f"{root}/alert_messages.parquet")
    handle = stream_live._alert_batches(f"{scratch}/out", cities, reduce_latest=False)
    handle(batch, 7)
    handle(batch, 7)
    assert _rows(stream_live.read_stream_rows(spark, f"{scratch}/out")) == _rows(live.live_projection(batch, cities))


def test_stream_alerts_restart_neither_loses_nor_repeats(spark, scratch):
    root = data_dir("sf0.001")
    cities = spark.read.schema(CITY).parquet(f"{root}/metro_areas.parquet")
    messages, paths = _split_messages(spark, root, f"{scratch}/parts")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for chunk in (paths[:1], paths[1:]):
        _stage(spark, chunk, landing)
        query = stream_live.stream_alerts(message_stream(spark, landing), cities, out, ckpt, trigger=None)
        stream_live.run_until_drained(query)
    assert _rows(stream_live.read_stream_rows(spark, out)) == _rows(live.live_projection(messages, cities))
    rejected = stream_live.read_rejects(spark, out)
    assert rejected.count() == live.split_messages(messages, cities).rejects.count()


def test_archive_copies_each_message_once_after_restart(spark, scratch):
    root = data_dir("sf0.001")
    messages, paths = _split_messages(spark, root, f"{scratch}/parts")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/ckpt"
    for chunk in (paths[:2], paths[2:]):
        _stage(spark, chunk, landing)
        arch.archive_hourly(message_stream(spark, landing), out, ckpt).awaitTermination()
    stored = arch.read_archive_json(spark, out)
    assert stored.count() == messages.count()
    assert stored.select("city", "partition", "offset").distinct().count() == messages.count()


def test_subscription_resumes_and_leaves_out_unknown_cities(spark, scratch):
    """Stopped after half of the messages, it goes on with the rest and stores none twice."""
    root = data_dir("sf0.001")
    messages, paths = _split_messages(spark, root, f"{scratch}/parts")
    cities = spark.read.schema(CITY).parquet(f"{root}/metro_areas.parquet")
    topics = sorted(r["topic"] for r in messages.select("topic").distinct().collect())
    known = cities.where(F.col("city").isin(topics[1:]))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/messages", f"{scratch}/ckpt"
    for chunk in (paths[:2], paths[2:]):
        _stage(spark, chunk, landing)
        arch.subscribe_to_files(message_stream(spark, landing, known), out, ckpt).awaitTermination()
    kept = {r["city"] for r in known.collect()}
    expected = messages.where(F.col("topic").isin(*kept)).select("topic", "partition", "offset", "timestamp", "value")
    assert kept and _rows(arch.read_subscription(spark, out)) == _rows(expected)


def _brute_force_expiries(rows: pd.DataFrame, ttl_s: float, lateness_s: float) -> collections.Counter:
    """Episodes per key by sorting all reports, the plain way."""
    watermark = rows["event_time"].max() - pd.Timedelta(seconds=lateness_s)
    ttl = pd.Timedelta(seconds=ttl_s)
    found = collections.Counter()
    for key, group in rows.groupby(["city", "type", "subtype", "lat", "lng"], dropna=False):
        group = group.assign(_t=group["numofthumbsup"].fillna(-(2**40))).sort_values(["event_time", "_t"])
        episode = []
        for rec in group.itertuples():
            if episode and rec.event_time - episode[-1].event_time >= ttl:
                found.update([_episode(key, episode, ttl)])
                episode = []
            episode.append(rec)
        if episode and episode[-1].event_time + ttl < watermark:
            found.update([_episode(key, episode, ttl)])
    return collections.Counter({k: v for k, v in found.items() if k[7] < watermark})


def _episode(key, episode, ttl):
    last = episode[-1]
    thumbs = None if pd.isna(last.numofthumbsup) else int(last.numofthumbsup)
    return (*key, episode[0].event_time, last.event_time, last.event_time + ttl, thumbs)


def test_expiry_equals_brute_force_with_late_arrivals(spark, scratch):
    root = data_dir("sf0.01")
    cities = spark.read.schema(CITY).parquet(f"{root}/metro_areas.parquet")
    messages, paths = _split_by_arrival(spark, root, f"{scratch}/parts", parts=3)
    landing = f"{scratch}/landing"
    _stage(spark, paths, landing)
    split = live.split_messages(message_stream(spark, landing, options={"maxFilesPerTrigger": "1"}), cities)
    stream_rows = live.live_alert_rows(split.rows.select(F.col("topic").alias("city"), "time_stamp", "alerts"))
    query = (
        expire_live(stream_rows, 300, "7 hours")
        .writeStream.format("parquet")
        .option("path", f"{scratch}/expiries")
        .option("checkpointLocation", f"{scratch}/ckpt")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    times = ("started_at", "last_seen", "expires_at")
    stored = spark.read.parquet(f"{scratch}/expiries")
    got = stored.select(*[F.unix_micros(c).alias(c) if c in times else c for c in stored.columns]).collect()

    batch_rows = live.live_projection(messages, cities).toPandas()
    expected = _brute_force_expiries(batch_rows, 300, 7 * 3600)

    def micros(v):
        # toPandas gives naive timestamps in the session time zone, UTC here.
        return pd.Timestamp(v).value // 1000

    ours = collections.Counter(
        (r.city, r.type, r.subtype, r.lat, r.lng, r.started_at, r.last_seen, r.expires_at, r.numofthumbsup) for r in got
    )
    theirs = collections.Counter(
        tuple(micros(x) if isinstance(x, pd.Timestamp) else x for x in k) for k in expected.elements()
    )
    assert sum(ours.values()) > 0
    assert ours == theirs


def test_hourly_archive_feeds_the_cleaning_job(spark, scratch):
    root = data_dir("sf0.001")
    cities = spark.read.schema(CITY).parquet(f"{root}/metro_areas.parquet")
    messages = read_messages(spark, f"{root}/alert_messages.parquet")
    arch.archive_hourly(message_stream(spark, f"{root}/alert_messages.parquet"), f"{scratch}/archive", f"{scratch}/ckpt").awaitTermination()
    snapshots = arch.read_archived_snapshots(spark, f"{scratch}/archive")
    assert snapshots.count() == messages.count()
    direct = messages.select(
        F.col("topic").alias("city"),
        F.from_json("value", "time_stamp double")["time_stamp"].alias("time_stamp"),
        F.from_json("value", "alerts array<struct<type:string,subType:string,latitude:string,longitude:string,numOfThumbsUp:string>>")["alerts"].alias("alerts"),
    )
    assert _rows(ops_clean(snapshots, cities)) == _rows(ops_clean(direct, cities))
    one = arch.read_archived_snapshots(spark, f"{scratch}/archive", cities=["atlanta"])
    assert one.select("city").distinct().collect() in ([], [("atlanta",)])
    assert alert_candidates(snapshots, cities).count() > 0


def test_live_count_is_replaced_and_late_older_polls_lose(spark, scratch):
    # Made-up polls of one alert: the newer poll (2 thumbs) arrives before the older one (9).
    a = builders.alert
    older = ("atlanta", 1453728945, [a("JAM", "JAM_HEAVY_TRAFFIC", "33.75", "-84.39", "9")])
    newer = ("atlanta", 1453729065, [a("JAM", "JAM_HEAVY_TRAFFIC", "33.75", "-84.39", "2")])
    landing, log, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"
    cities = builders.cities(spark)
    for snapshot in (newer, older):
        builders.messages(spark, [snapshot]).coalesce(1).write.mode("append").parquet(landing)
        query = stream_live.upsert_live(message_stream(spark, landing), cities, log, ckpt, trigger=None)
        stream_live.run_until_drained(query)
    view = stream_live.live_view(spark, log, as_of=1453729065, ttl=300).collect()
    assert [(r.numofthumbsup, r.subtype) for r in view] == [(2, "JAM_HEAVY_TRAFFIC")]


def test_attempt_without_marker_is_not_counted(spark, scratch):
    """A crash between an attempt's files and its marker neither doubles nor loses rows."""
    import glob
    import os

    from roadpulse.schemas import LIVE_ROW
    from roadpulse.streaming import live

    rows = spark.createDataFrame([], LIVE_ROW).unionByName(
        live.latest_per_key(spark.sql("select 'nyc' city, 'JAM' type, '' subtype, float(1) lat, float(2) lng, 3 numofthumbsup, timestamp '2025-03-21 00:00:00' event_time"))
    )
    live.write_batch(rows, f"{scratch}/rows", 0)
    os.remove(glob.glob(f"{scratch}/rows/batch=0/attempt=*/_SUCCESS")[0])
    live.write_batch(rows, f"{scratch}/rows", 0)
    live.write_batch(rows, f"{scratch}/rows", 0)
    assert live.read_live_log(spark, scratch).count() == 1
    os.makedirs(f"{scratch}/compacted/upto=0-half")  # a compaction that died before its marker
    assert live.compact_live_log(spark, scratch, remove_folded=True).count() == 1
    assert live.read_live_log(spark, scratch).count() == 1


def test_archive_files_follow_the_messages_not_the_tasks(spark, scratch, monkeypatch):
    """Made-up polls of one hour, delivered in eight files: one archive file for each ten offsets."""
    polls = [("nyc", 1453728825 + i, []) for i in range(40)]
    builders.messages(spark, polls).repartition(8).write.parquet(f"{scratch}/landing")
    monkeypatch.setattr(arch, "FILE_MESSAGES", 10)
    arch.archive_hourly(message_stream(spark, f"{scratch}/landing"), f"{scratch}/archive", f"{scratch}/ckpt").awaitTermination()
    files = arch.read_archive_json(spark, f"{scratch}/archive").selectExpr("_metadata.file_path", "offset div 10 AS block").distinct().collect()
    assert len({r.block for r in files}) == 4 and len({r.file_path for r in files}) <= 4
