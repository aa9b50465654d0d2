"""Per-city text files of JSON snapshots, and publishing them as messages.

Each ``<city>.txt`` line is one polled snapshot.  Ingestion trims the
line, stamps it with the city of its file name and passes every other
field through as it is written.
Publishing routes each snapshot to its city's topic without a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import is_json_object
from roadpulse.functions.parsing import object_members
from roadpulse.operators.clean import Split

# White space trimmed from both ends of a line: spaces, tabs, CR, LF.
_EDGE_SPACE = " \t\r\n"


def read_city_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of ``<city>.txt`` files as (file_name, line).

    ``path`` is a folder or glob of text files; the file comes from the
    hidden ``_metadata`` column.
    """
    df = spark.read.text(path)
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def city_of_file(file_name) -> F.Column:
    """The base name of a path without its '.txt' suffix."""
    return F.regexp_replace(F.regexp_extract(F.col(file_name), r"([^/\\]+)$", 1), r"\.txt$", "")


def ingest_city_files(lines: DataFrame) -> Split:
    """Accepted snapshots stamped with their file's city, and rejected lines.

    A line is trimmed; if it is then not one JSON object (blank, cut off,
    or starting with a byte-order mark) it is rejected with reason
    'bad_json'.  Otherwise ``value`` is the object with its ``city`` field
    set to the file's city, replacing any city already there.  All other
    fields keep their text, repeated names and number spellings included.
    """
    keep = [c for c in lines.columns if c not in ("line",)]
    trimmed = lines.withColumn("_t", F.trim("line", F.lit(_EDGE_SPACE))).withColumn(
        "city", city_of_file("file_name")
    )
    trimmed = trimmed.withColumn("_ok", is_json_object("_t"))
    others = F.filter(object_members("_t"), lambda member: ~member.rlike(r'^"city"\s*:'))
    city = F.regexp_extract(F.to_json(F.struct("city")), r"^\{(.*)\}$", 1)
    stamped = F.concat(F.lit("{"), F.array_join(F.array_append(others, city), ","), F.lit("}"))
    rows = trimmed.where(F.col("_ok")).select(*keep, "city", stamped.alias("value"))
    rejects = trimmed.where(~F.col("_ok")).select(*keep, "city", F.lit("bad_json").alias("reason"))
    return Split(rows, rejects)


def snapshot_messages(ingested: DataFrame, whole_topics: bool = False) -> DataFrame:
    """Messages for the broker: topic = city, value = the snapshot text, no key.

    When the rows carry file_name and line_no, they are range-partitioned
    and sorted on (topic, file_name, line_no), so every writing task holds
    a contiguous, ordered slice of a city's lines.  ``whole_topics`` gives
    each city to one task, for sinks that keep the order of arrival.
    """
    order = [c for c in ("file_name", "line_no") if c in ingested.columns]
    rows = ingested.select(F.col("city").alias("topic"), *order, "value")
    if order:
        rows = rows.repartition("topic") if whole_topics else rows.repartitionByRange("topic", *order)
        rows = rows.sortWithinPartitions("topic", *order)
    return rows.select("topic", "value")


def publish_snapshots(ingested: DataFrame, sink: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write each snapshot to its city's topic.

    ``fmt='kafka'`` sends to a broker (``options`` carry the servers);
    the message has no key, and one task sends each city's lines, so that its
    topic has them in file and line order.  Any other format writes files of
    (topic, value), which replay as a message source.
    """
    messages = snapshot_messages(ingested, whole_topics=fmt == "kafka")
    writer = messages.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("errorifexists").format(fmt).save(sink)
