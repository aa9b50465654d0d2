"""Gaps in the snapshot archive, and the broker's messages that can fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.live import DEFAULT_TTL_S, split_messages


def _neighbours(polls: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Each poll time ``at`` of a group with the ``next`` one.

    Times are ordered within the hour; only the first and last time of each
    hour are ordered over the whole group.
    """
    hours = polls.select(*by, "at", F.floor(F.col("at") / 3600).alias("_hour")).distinct()
    within = hours.select(*by, "at", F.lead("at").over(Window.partitionBy(*by, "_hour").orderBy("at")).alias("next"))
    edges = hours.groupBy(*by, "_hour").agg(F.min("at").alias("_first"), F.max("at").alias("at"))
    across = edges.select(*by, "at", F.lead("_first").over(Window.partitionBy(*by).orderBy("_hour")).alias("next"))
    return within.unionByName(across).where(F.col("next").isNotNull())


def archive_gaps(snapshots: DataFrame, cities: DataFrame, longest_s: float = DEFAULT_TTL_S) -> DataFrame:
    """Where a known city's usable snapshots are more than ``longest_s`` seconds apart.

    Columns: city, and the poll times gap_start and gap_end (epoch seconds) around the gap.
    """
    usable = snapshots.where(F.col("time_stamp").isNotNull() & F.col("alerts").isNotNull())
    polls = usable.join(cities.select("city"), "city", "left_semi").select("city", F.col("time_stamp").alias("at"))
    apart = _neighbours(polls, ("city",)).where(F.col("next") - F.col("at") > longest_s)
    return apart.select("city", F.col("at").alias("gap_start"), F.col("next").alias("gap_end"))


def gap_messages(gaps: DataFrame, messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Usable messages polled inside a gap of their city, equal ones once.

    Columns: those of ``gaps``, the poll time ``at``, and partition, offset and
    value of the message.  Gaps and messages meet by city and hour.
    """
    rows = split_messages(messages.withColumn("text", F.col("value")), cities, keep=("text",)).rows
    found = rows.select(F.col("topic").alias("city"), F.col("time_stamp").alias("at"), "partition", "offset", F.col("text").alias("value"))
    hours = F.sequence(F.floor(F.col("gap_start") / 3600), F.floor(F.col("gap_end") / 3600))
    near = found.withColumn("_hour", F.floor(F.col("at") / 3600)).join(gaps.withColumn("_hour", F.explode(hours)), ["city", "_hour"])
    inside = near.where((F.col("at") > F.col("gap_start")) & (F.col("at") < F.col("gap_end"))).drop("_hour")
    once = inside.groupBy("city", "gap_start", "gap_end", "at", "value").agg(F.min(F.struct("partition", "offset")).alias("_copy"))
    return once.select("city", "gap_start", "gap_end", "at", "_copy.partition", "_copy.offset", "value")


def gap_report(gaps: DataFrame, restored: DataFrame) -> DataFrame:
    """Per gap, how many snapshots were restored and the longest stretch without one that is left, in seconds."""
    gap = ("city", "gap_start", "gap_end")
    ends = gaps.select(*gap, F.explode(F.array("gap_start", "gap_end")).alias("at"))
    left = _neighbours(ends.unionByName(restored.select(*gap, "at")), gap).groupBy(*gap).agg(F.max(F.col("next") - F.col("at")).alias("longest_left"))
    counts = restored.groupBy(*gap).agg(F.count(F.lit(1)).alias("restored"))
    instants = [F.timestamp_seconds(name).alias(name) for name in gap[1:]]
    return left.join(counts, list(gap), "left").select("city", *instants, F.coalesce("restored", F.lit(0)).cast("long").alias("restored"), "longest_left")
