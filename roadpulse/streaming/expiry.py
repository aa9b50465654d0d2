"""Expiry events for live alert keys, with event-time state.

Per key (city, type, subtype, lat, lng) the event times form episodes:
maximal runs in which each next report comes less than ``ttl`` seconds
after the previous one.  An episode expires at its last report plus
``ttl``.  That is exactly a session window with a gap of ``ttl``: a
report opens [t, t + ttl), and reports closer than the gap merge into one
session whose end is the last report plus the gap.

In append mode with a watermark, Spark keeps each open session in its
state store and emits it once the watermark (the greatest event time seen
minus the allowed lateness) has passed its end; reports may arrive in any
order within the lateness bound.  Everything runs in the JVM with the
state checkpointed, so a restart resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.schemas import LIVE_KEY

EXPIRY_SCHEMA = (
    "city string, type string, subtype string, lat float, lng float, "
    "started_at timestamp, last_seen timestamp, expires_at timestamp, numofthumbsup int"
)


def expire_live(rows: DataFrame, ttl_s: float = 300, lateness: str = "7 hours") -> DataFrame:
    """Expiry records of live alert keys from (streaming) live alert rows.

    One row per episode: started_at (first report), last_seen (last
    report), expires_at (last report + ``ttl_s``) and the thumbs-up count
    of the last report (greatest on ties, nulls lowest).  Reports later
    than the watermark are dropped by it.
    """
    gap = f"{int(ttl_s * 1_000_000) - 1} microseconds"  # reports a whole ttl apart are two episodes
    last = F.max(
        F.struct(
            F.col("event_time").alias("t"),
            F.col("numofthumbsup").isNotNull().alias("f"),
            F.col("numofthumbsup").alias("n"),
        )
    )
    episodes = (
        rows.withWatermark("event_time", lateness)
        .groupBy(*LIVE_KEY, F.session_window("event_time", gap).alias("episode"))
        .agg(last.alias("_last"))
    )
    return episodes.select(
        *LIVE_KEY,
        F.col("episode.start").alias("started_at"),
        F.col("_last.t").alias("last_seen"),
        (F.col("_last.t") + F.make_dt_interval(secs=F.lit(float(ttl_s)))).alias("expires_at"),
        F.col("_last.n").alias("numofthumbsup"),
    )
