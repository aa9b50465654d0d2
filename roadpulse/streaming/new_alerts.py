"""New alerts per city, type and window of time, counted while the feed runs.

Each poll repeats the alerts of the polls before it.  A streaming aggregation
keeps the first and last event time of every alert in Spark's state store, so
an alert counts once, at its earliest report, even if that report arrives
late.  A window is final when the newest event time is ``lateness_s`` past its
end.  Alerts of windows that aren't final yet wait in a small table, which every
micro-batch replaces; alerts of final windows are counted and reported once.

The state holds one row per alert ever seen, which a count over the whole
stream needs; on a long-running feed let Spark keep it on disk
(``spark.sql.streaming.stateStore.providerClass``, RocksDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.streaming.live import committed_batch, read_batches, start_stream, write_batch

ALERT = ("city", "type", "uuid")
COUNTS = "city string, type string, window_start timestamp, new_alerts bigint, batch bigint, attempt string"
# Waiting alerts with their first event time; one row without a city has the newest event time of the stream.
_WAITING = "city string, type string, uuid string, at bigint"


def count_new_alerts(
    rows: DataFrame, out_dir: str, checkpoint: str, window_s: int = 300, lateness_s: int = 7 * 3600, trigger: str | None = None
) -> StreamingQuery:
    """Write the new alerts of each final window to ``out_dir``; see ``read_new_alerts``.

    ``rows`` is a stream with city, type, uuid and event_time.  Rows without a
    uuid are not counted, but their time also makes windows final.
    """
    at, window, late = F.unix_micros("event_time"), window_s * 1_000_000, lateness_s * 1_000_000
    seen = rows.groupBy(*ALERT).agg(F.min(at).alias("at"), F.max(at).alias("last"))
    ends = (F.floor(F.col("at") / window) + 1) * window

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            before = committed_batch(spark, f"{out_dir}/waiting", batch_id - 1)
            waiting = spark.read.schema(_WAITING).parquet(before) if before else spark.createDataFrame([], _WAITING)
            closed = waiting.where("city IS NULL").agg(F.max("at")).first()[0]
            latest = batch.agg(F.max("last")).first()[0]
            newest = max((t for t in (closed, latest) if t is not None), default=None)
            if newest is None:
                return write_batch(waiting, f"{out_dir}/waiting", batch_id)
            touched = batch.where(F.col("uuid").isNotNull()).select(*ALERT, "at")
            if closed is not None:  # alerts of windows reported earlier have been counted
                touched = touched.where(ends > closed - late)
            alerts = waiting.where("city IS NOT NULL").unionByName(touched).groupBy(*ALERT).agg(F.min("at").alias("at"))
            start = F.timestamp_micros(ends - window).alias("window_start")
            counts = alerts.where(ends <= newest - late).groupBy("city", "type", start).agg(F.count(F.lit(1)).alias("new_alerts"))
            write_batch(counts, f"{out_dir}/windows", batch_id)
            clock = spark.range(1).select(*(F.lit(None).cast("string").alias(c) for c in ALERT), F.lit(newest).alias("at"))
            write_batch(alerts.where(ends > newest - late).unionByName(clock), f"{out_dir}/waiting", batch_id)
        finally:
            batch.unpersist()

    return start_stream(seen.writeStream.outputMode("update").foreachBatch(handle), checkpoint, trigger)


def read_new_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The final windows so far: city, type, window_start, new_alerts."""
    return read_batches(spark, f"{out_dir}/windows", COUNTS).drop("batch", "attempt")
