"""Copying broker messages to durable storage.

Both jobs use Spark's file sink, whose commit log under the output folder
records which files belong to each micro-batch; readers of the folder see
only committed files, so a job interrupted at any point and restarted
from its checkpoint holds every message exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import is_json_object
from roadpulse.functions.clock import SECONDS_PER_DAY
from roadpulse.schemas import SNAPSHOT_JSON
from roadpulse.sources.messages import snapshot_stream

ARCHIVED = "city string, partition int, offset bigint, value string, dt string, hr int"
FILE_MESSAGES = 10_000
SUBSCRIBED = "city string, partition int, offset bigint, arrival timestamp, value string"


def poll_hour_columns(value, fallback_time) -> tuple:
    """UTC date ('YYYY-MM-DD') and hour of the poll time in ``value``.

    The poll time is the payload's numeric time_stamp when ``value`` is one
    JSON object that has one; otherwise ``fallback_time`` (a timestamp,
    such as the broker's arrival time) is used.
    """
    numeric = F.when(is_json_object(value), F.from_json(value, "time_stamp double")["time_stamp"])
    fallback = F.unix_micros(fallback_time) / F.lit(1_000_000.0)
    epoch = F.floor(F.coalesce(numeric, fallback)).cast("long")
    day = F.floor(epoch / F.lit(SECONDS_PER_DAY)).cast("int")
    hour = F.floor(F.pmod(epoch, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
    return F.date_from_unix_date(day).cast("string").alias("dt"), hour.alias("hr")


def archive_rows(stream: DataFrame) -> DataFrame:
    dt, hr = poll_hour_columns(F.col("value"), F.col("timestamp"))
    return stream.select(F.col("topic").alias("city"), "partition", "offset", "value", dt, hr)


def archive_hourly(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Copy new messages into JSON-lines folders by city, poll date and hour.

    By default one catch-up run copies everything new and stops
    (``availableNow``); a processing-time ``trigger`` keeps it running.
    Every message is copied, valid or not.

    Messages are first gathered by folder and block of offsets, so that the
    number of files follows the number of messages and not that of the tasks
    that read them.  A busy hour of a large city is still written by many tasks.
    Opening files takes longer than filling them, so the number of writing tasks
    is Spark's number of shuffle partitions, however few bytes there are.
    """
    tasks = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.floor(F.col("offset") / FILE_MESSAGES)
    writer = (
        archive_rows(stream)
        .repartition(tasks, "city", "dt", "hr", block)
        .writeStream.format("json")
        .partitionBy("city", "dt", "hr")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_archive_json(spark: SparkSession, path: str) -> DataFrame:
    """The hourly archive written by ``archive_hourly`` (committed files only)."""
    return spark.read.schema(ARCHIVED).json(path)


def subscribe_to_files(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Persist the subscription as (city, partition, offset, arrival, value)."""
    writer = (
        snapshot_stream(stream)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_subscription(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUBSCRIBED).parquet(path)


def read_archived_snapshots(spark: SparkSession, path: str, cities=None) -> DataFrame:
    """Snapshots of the JSON-lines archive, in the archive table's schema.

    ``cities`` prunes the city folders before any file is opened.  Each
    value is decoded once; an undecodable value keeps its folder columns
    with null time_stamp and alerts, so the cleaning job's rejects account
    for it.  The result feeds ``operators.clean.clean_alerts`` directly.
    """
    stored = read_archive_json(spark, path)
    if cities is not None:
        stored = stored.where(F.col("city").isin(list(cities)))
    decoded = stored.select("city", "dt", "hr", "value").withColumn(
        "_j", F.from_json("value", SNAPSHOT_JSON)
    )
    return decoded.select(
        "city", "dt", "hr", F.col("_j.time_stamp").alias("time_stamp"), F.col("_j.alerts").alias("alerts")
    )
