"""Streaming jobs run over the stored messages of a warehouse folder.

The stored ``alert_messages`` table is replayed as a file stream (a
broker subscription uses the same code with ``fmt='kafka'``).  Each job
writes under a new folder of the session's shared checkpoint folder,
drains the stream and returns what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.live import DEFAULT_TTL_S, latest_per_key, live_alert_rows, split_messages
from roadpulse.operators import live as live_ops
from roadpulse.plans import tables
from roadpulse.session import run_dir, shared_dir, stored
from roadpulse.sources.city_files import ingest_city_files as ingest_op
from roadpulse.sources.city_files import publish_snapshots as publish_op
from roadpulse.sources.messages import message_stream
from roadpulse.streaming import archive as arch
from roadpulse.streaming import live as stream_live
from roadpulse.streaming import new_alerts
from roadpulse.streaming.expiry import EXPIRY_SCHEMA
from roadpulse.streaming.expiry import expire_live as expire_op


def _stream(spark: SparkSession, root: str, known_only: bool = False) -> DataFrame:
    cities = tables.cities(spark, root) if known_only else None
    return message_stream(spark, tables.messages_path(root), cities)


def read_snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    """Subscribe to every known city's topic and store each message once."""
    work = run_dir(spark, "subscription")
    query = arch.subscribe_to_files(_stream(spark, root, known_only=True), f"{work}/messages", f"{work}/checkpoint")
    stream_live.run_until_drained(query)
    return arch.read_subscription(spark, f"{work}/messages")


def stream_alerts(spark: SparkSession, root: str, trigger: str = stream_live.MICRO_BATCH) -> DataFrame:
    """Flatten the stream into live alert rows in two-second micro-batches."""
    work = run_dir(spark, "stream-alerts")
    query = stream_live.stream_alerts(
        _stream(spark, root), tables.cities(spark, root), f"{work}/out", f"{work}/checkpoint", trigger
    )
    stream_live.run_until_drained(query)
    return stream_live.read_stream_rows(spark, f"{work}/out")


def _live_log(spark: SparkSession, root: str, trigger: str, compact_every: int | None = None) -> str:
    work = run_dir(spark, "live")
    query = stream_live.upsert_live(
        _stream(spark, root), tables.cities(spark, root), f"{work}/log", f"{work}/checkpoint", trigger, compact_every
    )
    stream_live.run_until_drained(query)
    return f"{work}/log"


def upsert_live(spark: SparkSession, root: str, trigger: str = stream_live.MICRO_BATCH) -> DataFrame:
    """Latest row per live key over the whole stream, without expiry."""
    log = _live_log(spark, root, trigger)
    return latest_per_key(stream_live.read_live_log(spark, log))


def stream_live_view(spark: SparkSession, root: str, trigger: str = stream_live.MICRO_BATCH) -> DataFrame:
    """The live view after the whole stream, at its newest event time."""
    log = _live_log(spark, root, trigger)
    return stream_live.live_view(spark, log, ttl=DEFAULT_TTL_S)


def compact_live_log(spark: SparkSession, root: str, trigger: str = stream_live.MICRO_BATCH) -> DataFrame:
    """Run the live job, then fold its change log into one compaction.

    The log is written by this call, so the folded batch folders are
    removed once the compaction is stored.
    """
    log = _live_log(spark, root, trigger)
    return stream_live.compact_live_log(spark, log, ttl=DEFAULT_TTL_S, remove_folded=True)


def expire_live(spark: SparkSession, root: str, ttl_s: float = DEFAULT_TTL_S, lateness: str = "7 hours") -> DataFrame:
    """Expiry records of live keys, with event-time state and a lateness bound."""
    work = run_dir(spark, "expiry")
    split = split_messages(_stream(spark, root), tables.cities(spark, root))
    rows = live_alert_rows(split.rows.select(F.col("topic").alias("city"), "time_stamp", "alerts"))
    query = (
        expire_op(rows, ttl_s, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{work}/expiries")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(EXPIRY_SCHEMA).parquet(f"{work}/expiries")


def stream_new_alerts(spark: SparkSession, root: str, window_s: int = 300, lateness_s: int = 7 * 3600) -> DataFrame:
    """How many new alerts each city and type got in each window of time that is final."""
    work = run_dir(spark, "new-alerts")
    split = split_messages(_stream(spark, root), tables.cities(spark, root), extra=("uuid",))
    rows = live_alert_rows(split.rows.select(F.col("topic").alias("city"), "time_stamp", "alerts"), extra=("uuid",))
    new_alerts.count_new_alerts(rows, f"{work}/out", f"{work}/checkpoint", window_s, lateness_s).awaitTermination()
    return new_alerts.read_new_alerts(spark, f"{work}/out")


def archive_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Copy every message into city / poll-date / poll-hour folders."""
    work = run_dir(spark, "archive")
    query = arch.archive_hourly(_stream(spark, root), f"{work}/archive", f"{work}/checkpoint")
    query.awaitTermination()
    return arch.read_archive_json(spark, f"{work}/archive").select("city", "partition", "offset", "dt", "hr", "value")


def ingest_city_files(spark: SparkSession, root: str, rejects_dir: str | None = None) -> DataFrame:
    """Accepted city-file lines stamped with their file's city; the others are stored as rejects."""
    split = ingest_op(tables.city_lines(spark, root))
    tables.store_rejects(split.rejects, "city-line", rejects_dir)
    return split.rows


def publish_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Ingested snapshots written as keyless messages, one topic per city."""
    path = f"{run_dir(spark, 'publish')}/messages"
    publish_op(ingest_op(tables.city_lines(spark, root)).rows, path)
    return spark.read.schema("topic string, value string").parquet(path)


def replay_city_files(spark: SparkSession, root: str, rejects_dir: str | None = None) -> DataFrame:
    """City files to topics to the hourly archive, in one run.

    Lines without a numeric time_stamp are rejected as well, since they
    cannot be placed by poll hour; all rejects are stored with a reason.
    Published messages get partition 0 and unique offsets.
    """
    work = run_dir(spark, "replay")
    split = ingest_op(tables.city_lines(spark, root))
    accepted = stored(split.rows, "accepted-lines")  # read for rejects and messages, but taken apart once
    polled = F.from_json("value", "time_stamp double")["time_stamp"].isNotNull()
    untimed = accepted.where(~polled).drop("value").withColumn("reason", F.lit("no_time_stamp"))
    tables.store_rejects(split.rejects.unionByName(untimed), "replay", rejects_dir)
    messages = accepted.where(polled).select(
        F.col("city").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "value",
    )
    messages.write.mode("errorifexists").parquet(f"{work}/messages")
    stream = message_stream(spark, f"{work}/messages")
    query = arch.archive_hourly(stream, f"{work}/archive", f"{work}/checkpoint")
    query.awaitTermination()
    return arch.read_archive_json(spark, f"{work}/archive").select("city", "dt", "hr", "value")


def serve_live(
    spark: SparkSession, log_dir: str, cities: DataFrame, as_of=None, ttl: float = DEFAULT_TTL_S, out_dir: str | None = None
) -> DataFrame:
    """Answer what is live in ``cities`` from a stored live log, without decoding messages.

    With ``out_dir``, each city's JSON feed and GeoJSON map document are written there as text, one
    folder per city under ``feed`` and ``map``.
    """
    feeds = live_ops.city_feeds(stream_live.read_live_log(spark, log_dir), cities, as_of, ttl)
    if out_dir is not None:
        shared_dir(spark)
        feeds = feeds.checkpoint()  # a few rows per city, read three times
        rows = live_ops.feed_rows(feeds)
        for name, documents in (("feed", live_ops.live_json), ("map", live_ops.live_geojson)):
            documents(rows, cities).write.mode("errorifexists").partitionBy("city").text(f"{out_dir}/{name}")
    return feeds


def serve_live_city(spark: SparkSession, root: str, city: str | None = None, as_of=None, ttl: float = DEFAULT_TTL_S) -> DataFrame:
    """Fill the live log from the stream, then serve every city (or one) from it at its own newest moment or a later one."""
    log = _live_log(spark, root, stream_live.MICRO_BATCH, compact_every=100)
    cities = tables.cities(spark, root)
    wanted = cities if city is None else cities.where(F.col("city") == city)
    return serve_live(spark, log, wanted, as_of, ttl, out_dir=run_dir(spark, "served"))
