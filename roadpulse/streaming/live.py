"""Structured Streaming jobs over the snapshot stream.

The live view is kept stateless: every micro-batch is reduced to its
latest row per alert key and written to its own folder of a change log
(``batch=<id>/attempt=<uuid>``).  A retried batch whose earlier attempt
committed is skipped.  Readers take one committed attempt of each batch, so
an attempt that crashed is never counted, wherever it stopped.  Expiry is
applied when the log is read (``live_view``), which stays right when
the stream goes idle.  The latest event time wins, not the latest
arrival, so late and repeated messages change nothing.

All queries checkpoint their offsets, so a restart resumes after the last
committed batch without loss or repeats.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.live import (
    DEFAULT_TTL_S,
    latest_event_micros,
    latest_per_key,
    live_alert_rows,
    live_as_of,
    split_messages,
)
from roadpulse.schemas import LIVE_ROW

MICRO_BATCH = "2 seconds"

# Live rows as stored in the change log, with the folder's batch id.
_LOGGED = T.StructType(
    LIVE_ROW.fields + [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]
)

REJECT_SCHEMA = "topic string, partition int, offset bigint, reason string"


def _trigger(writer, trigger):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_stream(writer, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start a stream that goes on from its checkpoint; without a ``trigger`` it stops when it has caught up."""
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def run_until_drained(query: StreamingQuery) -> None:
    """Process everything available, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _attempts(spark: SparkSession, folder: str, batch: str) -> dict[int, str]:
    """One finished attempt (with a _SUCCESS marker) of each micro-batch that ``batch`` (a number or ``*``) names."""
    jvm = spark.sparkContext._jvm
    markers = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch={batch}/attempt=*/_SUCCESS")
    fs = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    attempts = sorted((m.getPath().getParent() for m in fs.globStatus(markers) or []), key=lambda path: path.toString())
    return dict(sorted((int(path.getParent().getName()[len("batch=") :]), path.toString()) for path in reversed(attempts)))


def committed_batch(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    """Folder of the rows that one micro-batch wrote under ``folder``."""
    return _attempts(spark, folder, str(batch_id)).get(batch_id)


def _attempts_after(spark: SparkSession, folder: str, batch: int | None) -> dict[int, str]:
    """Finished attempts of the micro-batches after ``batch``, found one by one, so that older ones aren't listed."""
    if batch is None:
        return _attempts(spark, folder, "*")
    found: dict[int, str] = {}
    while later := _attempts(spark, folder, str(batch + len(found) + 1)):
        found |= later
    return found


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows once: skip it if an attempt committed.

    The marker is added where the cluster's settings leave it out, so that
    an attempt counts from this moment and not before.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch={batch_id}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.globStatus(jvm.org.apache.hadoop.fs.Path(target, "attempt=*/_SUCCESS")):
        return
    attempt = f"{folder}/batch={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(attempt)
    fs.create(jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS"), True).close()


def _alert_batches(out_dir: str, cities: DataFrame, reduce_latest: bool, compact_every: int | None = None, ttl: float = DEFAULT_TTL_S):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            split = split_messages(batch, cities)
            snaps = split.rows.select(F.col("topic").alias("city"), "time_stamp", "alerts")
            rows = live_alert_rows(snaps)
            if reduce_latest:
                rows = latest_per_key(rows)
            write_batch(rows, f"{out_dir}/rows", batch_id)
            write_batch(split.rejects, f"{out_dir}/rejects", batch_id)
        finally:
            batch.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_live_log(batch.sparkSession, out_dir, ttl)

    return handle


def stream_alerts(
    stream: DataFrame,
    cities: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: str | None = MICRO_BATCH,
) -> StreamingQuery:
    """Parse and flatten the stream into live alert rows per micro-batch.

    No de-duplication and no time-zone shift.  Rows go to
    ``out_dir/rows``, rejected messages with a reason to
    ``out_dir/rejects``.
    """
    writer = stream.writeStream.foreachBatch(_alert_batches(out_dir, cities, False)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, trigger).start()


def upsert_live(
    stream: DataFrame,
    cities: DataFrame,
    log_dir: str,
    checkpoint: str,
    trigger: str | None = MICRO_BATCH,
    compact_every: int | None = None,
    ttl: float = DEFAULT_TTL_S,
) -> StreamingQuery:
    """Maintain the live change log: latest row per key of each micro-batch.

    With ``compact_every``, the job folds its own log after every so many
    micro-batches, so readers open one compacted folder and fewer than that
    many later ones, however long the job has run.  Alerts that expired before
    a compaction are then gone from the log.
    """
    writer = stream.writeStream.foreachBatch(_alert_batches(log_dir, cities, True, compact_every, ttl)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, trigger).start()


def _read_attempts(spark: SparkSession, folder: str, attempts: dict[int, str], schema) -> DataFrame:
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*attempts.values())


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Rows of one committed attempt of each micro-batch under ``folder`` (empty if none yet)."""
    return _read_attempts(spark, folder, _attempts(spark, folder, "*"), schema)


def _open_log(spark: SparkSession, log_dir: str) -> tuple[int | None, dict[int, str], DataFrame]:
    """The last folded batch, the attempts after it, and all rows of the log."""
    base = _newest_compaction(spark, log_dir)
    folded = base[0] if base else None
    later = _attempts_after(spark, f"{log_dir}/rows", folded)
    rows = _read_attempts(spark, f"{log_dir}/rows", later, _LOGGED).drop("batch", "attempt")
    return folded, later, base[1].unionByName(rows) if base else rows


def read_live_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Rows of the live change log, starting from the newest compaction."""
    return _open_log(spark, log_dir)[2]


def live_view(spark: SparkSession, log_dir: str, as_of=None, ttl: float = DEFAULT_TTL_S) -> DataFrame:
    """The live set at ``as_of`` from the change log (expiry on read)."""
    rows = read_live_log(spark, log_dir)
    if as_of is None:
        as_of = F.timestamp_micros(F.lit(latest_event_micros(rows)).cast("long"))
    return live_as_of(rows, as_of=as_of, ttl=ttl)


def _compactions(spark: SparkSession, log_dir: str) -> list[tuple[int, str]]:
    """Committed compactions as (last folded batch, folder name)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{log_dir}/compacted")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(name[len("upto=") :].split("-")[0]), name))
    return sorted(found)


def _newest_compaction(spark: SparkSession, log_dir: str):
    found = _compactions(spark, log_dir)
    if not found:
        return None
    upto, name = found[-1]
    return upto, spark.read.schema(LIVE_ROW).parquet(f"{log_dir}/compacted/{name}")


def compact_live_log(
    spark: SparkSession, log_dir: str, ttl: float = DEFAULT_TTL_S, remove_folded: bool = False
) -> DataFrame:
    """Fold the change log into one compacted generation.

    Up to the last written batch B, only the latest row per key is kept,
    and rows at least ``ttl`` older than the newest report of their city are
    dropped: at any later moment they are expired, and a late row can only be
    older still.  So a city whose feed has stopped keeps its last state.
    Readers then start from the compaction and read only batches after B.
    ``remove_folded`` deletes the folded batches; pass it only for a log
    the caller wrote itself in the same run, otherwise leave them to the
    table's retention.
    """
    folded, later, rows = _open_log(spark, log_dir)
    if not later and folded is None:
        return spark.createDataFrame([], LIVE_ROW)
    upto = max(later, default=folded)
    if later:
        latest = latest_per_key(rows)
        newest = latest.groupBy("city").agg(F.max("event_time").alias("_newest"))
        recent = F.col("event_time") > F.col("_newest") - F.make_dt_interval(secs=F.lit(float(ttl)))
        keep = latest.join(newest, "city").where(recent).select(*latest.columns)
        keep.write.mode("errorifexists").parquet(f"{log_dir}/compacted/upto={upto}-{uuid.uuid4().hex[:12]}")
    committed = _newest_compaction(spark, log_dir)
    if committed is None or committed[0] < upto:
        raise RuntimeError("the compaction has no commit marker; nothing was removed")
    if remove_folded:
        _remove_batches(spark, f"{log_dir}/rows", upto)
    return committed[1]


def _remove_batches(spark: SparkSession, folder: str, upto: int) -> None:
    """Delete the batch folders up to ``upto`` of a log this run wrote."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and int(name[len("batch=") :]) <= upto:
            fs.delete(status.getPath(), True)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rejects", REJECT_SCHEMA + ", batch bigint, attempt string").drop(
        "batch", "attempt"
    )


def read_stream_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rows", _LOGGED).drop("batch", "attempt")
