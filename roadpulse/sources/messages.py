"""Broker messages: one topic per city, replayed from files or read from Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schemas import MESSAGE
from roadpulse.session import streamable


def city_topics(cities: DataFrame) -> list[str]:
    """The topic names of the known cities, as a broker subscription needs them."""
    return sorted(r["city"] for r in cities.select("city").distinct().collect())


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages stored as (topic, partition, offset, timestamp, value)."""
    return spark.read.schema(MESSAGE).parquet(path)


def message_stream(
    spark: SparkSession,
    source: str | None,
    cities: DataFrame | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """One stream over all city topics, with one explicit message schema.

    ``fmt='kafka'`` subscribes to the topics of ``cities`` on a broker
    (``options`` hold the bootstrap servers and limits such as
    ``maxOffsetsPerTrigger``).  Otherwise ``source`` is a folder (or a single
    file) of stored messages replayed as a file stream, and messages of other
    topics are left out by a semi join, which reads the city table anew for
    each micro-batch.  Either way the rows are (topic, partition, offset,
    timestamp, value).
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**opts)
        if cities is not None:
            reader = reader.option("subscribe", ",".join(city_topics(cities)))
        raw = reader.load()
        return raw.select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            F.col("value").cast("string").alias("value"),
        )
    stream = spark.readStream.schema(MESSAGE).options(**opts).format(fmt).load(streamable(source))
    if cities is not None:
        stream = stream.join(cities.select(F.col("city").alias("topic")), "topic", "left_semi")
    return stream


def snapshot_stream(stream: DataFrame) -> DataFrame:
    """The subscription as (city, partition, offset, arrival, value)."""
    return stream.select(
        F.col("topic").alias("city"),
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        "value",
    )
