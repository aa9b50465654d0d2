"""The nightly batch, and adding cities to a project that is already running.

A project folder holds ``archive`` (hourly copies of broker messages) and,
as tables that replace whole cities load by load, ``clean``, ``rejects`` and
the three serving tables that the pages read.  The first load is the archive
from before the project began; later ones come from new messages or cities.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.operators.clean import CLEAN_KEY, alert_candidates, quarantine_rejects, stamp_local_clock
from roadpulse.operators.common import pick_per_key
from roadpulse.operators.gaps import archive_gaps, gap_messages, gap_report
from roadpulse.operators.hotspots import hotspot_points
from roadpulse.operators.live import split_messages
from roadpulse.operators.summaries import daily_subtype_counts, daily_type_counts
from roadpulse.plans import serving, tables
from roadpulse.schemas import CLEAN, CLEAN_COLUMNS
from roadpulse.session import path_exists, run_dir, stored
from roadpulse.sources.loads import committed_loads, read_loads, write_load
from roadpulse.sources.messages import message_stream
from roadpulse.streaming.archive import ARCHIVED, archive_hourly, poll_hour_columns, read_archived_snapshots

REJECTS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("hr", T.IntegerType()),
        T.StructField("time_stamp", T.DoubleType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
SERVED = {
    "date_and_type": (serving.DATE_AND_TYPE, daily_type_counts),
    "date_and_city": (serving.DATE_AND_CITY, daily_subtype_counts),
    "hotspots": (serving.HOTSPOTS, hotspot_points),
}
_CHOICE = ("time_stamp", "subtype", "numofthumbsup")
_SNAPSHOT = ("city", "dt", "hr", "time_stamp", "alerts")


def add_snapshots(snapshots: DataFrame, cities: DataFrame, project: str, load: str, broken: DataFrame | None = None) -> None:
    """Merge snapshots into the project's tables as one load.

    Stored clean alerts of the cities concerned compete with the new ones, so
    an alert known already gets no second row, and an older poll that was
    archived late replaces it.  The cities' rows in the serving tables are then
    computed anew.  ``broken`` has rejects of messages that are no snapshots.
    Every table is written once per load, in this order, so a repeated call
    goes on where an interrupted one stopped.
    """
    spark = snapshots.sparkSession
    concerned = [r["city"] for r in snapshots.select("city").distinct().collect()]  # cities and topics, not rows
    known = [r["city"] for r in cities.where(F.col("city").isin(concerned)).collect()]

    def earlier(name: str, schema: T.StructType, covered: list[str]) -> DataFrame:
        return read_loads(spark, f"{project}/{name}", schema).where(F.col("city").isin(covered))

    if load not in committed_loads(spark, f"{project}/clean"):
        fresh = alert_candidates(snapshots, cities).select(*CLEAN_KEY, *_CHOICE)
        all_candidates = earlier("clean", CLEAN, known).select(*CLEAN_KEY, *_CHOICE).unionByName(fresh)
        merged = stamp_local_clock(pick_per_key(all_candidates, CLEAN_KEY, _CHOICE)).select(*CLEAN_COLUMNS)
        write_load(merged, f"{project}/clean", load, known)
    if load not in committed_loads(spark, f"{project}/rejects"):
        unusable = quarantine_rejects(snapshots, cities).select(*REJECTS.names)
        if broken is not None:
            unusable = unusable.unionByName(broken.select(*REJECTS.names))
            concerned = sorted({*concerned, *(r["city"] for r in broken.select("city").distinct().collect())})
        write_load(earlier("rejects", REJECTS, concerned).unionByName(unusable), f"{project}/rejects", load, concerned)
    for name, (schema, summary) in SERVED.items():
        if load not in committed_loads(spark, f"{project}/{name}"):
            write_load(summary(earlier("clean", CLEAN, known)).select(*schema.names), f"{project}/{name}", load, known)


def start_project(snapshots: DataFrame, cities: DataFrame, project: str) -> None:
    """Fill the project's tables from an archive that exists already."""
    add_snapshots(snapshots.select(*_SNAPSHOT), cities, project, load="start")


def refresh(messages: DataFrame, cities: DataFrame, project: str) -> None:
    """One night's work: copy new messages to the hourly archive, then merge the copies.

    ``messages`` is a stream.  Two checkpoints remember what was copied and
    which copies were merged, so an interrupted night is finished by the next
    call, and a call without new messages changes nothing.  A message may be
    delivered twice: the clean table holds one row per alert.
    """
    spark = cities.sparkSession
    archive_hourly(messages, f"{project}/archive", f"{project}/checkpoints/archive").awaitTermination()

    def merge(copies: DataFrame, batch: int) -> None:
        split = split_messages(copies.withColumnRenamed("city", "topic"), cities, keep=("dt", "hr"), store=True)
        nothing = {"time_stamp": F.lit(None).cast("double"), "pos": F.lit(None).cast("int")}
        broken = split.rejects.withColumnRenamed("topic", "city").withColumns(nothing)
        snapshots = split.rows.drop("city").withColumnRenamed("topic", "city").select(*_SNAPSHOT)
        add_snapshots(snapshots, cities, project, load=f"batch-{batch}", broken=broken)

    copied = spark.readStream.schema(ARCHIVED).json(f"{project}/archive")
    merging = copied.writeStream.foreachBatch(merge).option("checkpointLocation", f"{project}/checkpoints/merge")
    merging.trigger(availableNow=True).start().awaitTermination()


def read_project(spark: SparkSession, project: str, name: str) -> DataFrame:
    """One of a project's tables: 'clean', 'rejects', 'date_and_type', 'date_and_city' or 'hotspots'."""
    schema = {"clean": CLEAN, "rejects": REJECTS, **{k: v[0] for k, v in SERVED.items()}}[name]
    return read_loads(spark, f"{project}/{name}", schema)


def nightly_refresh(spark: SparkSession, root: str, project: str | None = None) -> DataFrame:
    """Archive the broker's messages, merge them into the clean table and return the refreshed daily counts.

    ``project`` is the folder of an earlier night to go on from; without one, a new project starts
    from the snapshot archive.
    """
    project = project or run_dir(spark, "project")
    cities = tables.cities(spark, root)
    start_project(tables.archive(spark, root), cities, project)
    refresh(message_stream(spark, tables.messages_path(root)), cities, project)
    return read_project(spark, project, "date_and_type").select("date", "city", "type", "count")


# Cities whose feeds were archived before the project knew them, with their standard seconds behind UTC.
NEW_CITIES = {"cleveland": 18000, "las_vegas": 28800}


def add_cities(snapshots: DataFrame, new_cities: dict[str, int], project: str) -> None:
    """Clean the archived snapshots of new cities and merge them into a running project.

    ``snapshots`` is the whole archive and ``new_cities`` maps names to
    standard seconds behind UTC.  Only the new cities' rows change: their
    alerts are added, and their rejects so far ('unknown_city') give way to
    those of their own unusable snapshots and alerts.  Doing it twice gives the
    same tables.
    """
    spark = snapshots.sparkSession
    dim = spark.createDataFrame([(name, "", offset) for name, offset in new_cities.items()], "city string, zone string, utc_offset_s int")
    own = snapshots.where(F.col("city").isin(list(new_cities))).select(*_SNAPSHOT)
    names = [r["city"] for r in own.select("city").distinct().collect()]
    load = f"cities-{uuid.uuid4().hex}"
    clean = stamp_local_clock(pick_per_key(alert_candidates(own, dim), CLEAN_KEY, _CHOICE)).select(*CLEAN_COLUMNS)
    write_load(clean, f"{project}/clean", load, names)
    write_load(quarantine_rejects(own, dim).select(*REJECTS.names), f"{project}/rejects", load, names)
    added = read_project(spark, project, "clean").where(F.col("city").isin(names))
    for name, (schema, summary) in SERVED.items():
        write_load(summary(added).select(*schema.names), f"{project}/{name}", load, names)


def onboard_cities(spark: SparkSession, root: str, new_cities: dict[str, int] = NEW_CITIES) -> DataFrame:
    """The clean table of a project after adding cities whose snapshots were rejected as unknown so far."""
    project = run_dir(spark, "project")
    archive = tables.archive(spark, root)
    start_project(archive, tables.cities(spark, root).where(~F.col("city").isin(list(new_cities))), project)
    add_cities(archive, new_cities, project)
    return read_project(spark, project, "clean")


def daily_city_report(spark: SparkSession, root: str, project: str | None = None) -> DataFrame:
    """Each city's day by alert type, from the serving tables alone.

    ``project`` names the folder of tables stored by an earlier run; without
    one they are stored first.  Columns: the day's count and the city's rank
    by it, its most frequent subtype, the number of hotspot points and the
    local hour with most of them.
    """
    if project is None:
        project = run_dir(spark, "project")
        start_project(tables.archive(spark, root), tables.cities(spark, root), project)
    group = ["date", "city", "type"]
    rank = F.row_number().over(Window.partitionBy("date", "type").orderBy(F.desc("count"), "city"))
    counts = read_project(spark, project, "date_and_type").withColumn("rank", rank)
    subtypes = read_project(spark, project, "date_and_city").groupBy(*group).agg(F.min(F.struct(-F.col("count"), "subtype"))["subtype"].alias("top_subtype"))
    hours = read_project(spark, project, "hotspots").groupBy(*group, "hour").agg(F.count(F.lit(1)).alias("n"))
    points = hours.groupBy(*group).agg(F.sum("n").alias("points"), F.min(F.struct(-F.col("n"), "hour"))["hour"].alias("busiest_hour"))
    report = counts.join(subtypes, group, "left").join(points, group, "left")
    return report.select(*group, "count", "rank", "top_subtype", "points", "busiest_hour")


def whole_archive(snapshots: DataFrame, restored_dir: str) -> DataFrame:
    """Archived snapshots together with those restored to ``restored_dir``, as one table."""
    snapshots = snapshots.select(*_SNAPSHOT)
    if not path_exists(snapshots.sparkSession, restored_dir):
        return snapshots
    return snapshots.unionByName(read_archived_snapshots(snapshots.sparkSession, restored_dir).select(*_SNAPSHOT))


def fill_gaps(snapshots: DataFrame, messages: DataFrame, cities: DataFrame, restored_dir: str) -> DataFrame:
    """Restore snapshots that the archive missed from the broker's messages, and report on every gap.

    They are added to ``restored_dir`` in the hourly archive's layout and as they
    were sent; archived snapshots stay as they are.  What was restored earlier
    counts as archived, so a second call restores nothing.
    """
    gaps = stored(archive_gaps(whole_archive(snapshots, restored_dir), cities), "gaps")
    restored = stored(gap_messages(gaps, messages, cities), "gap-messages")
    hour = poll_hour_columns(F.col("value"), F.timestamp_seconds("at"))
    copies = restored.select("city", "partition", "offset", "value", *hour)
    copies.repartition("city", "dt", "hr").write.mode("append").partitionBy("city", "dt", "hr").json(restored_dir)
    return gap_report(gaps, restored)


def repair_archive(spark: SparkSession, root: str, restored_dir: str | None = None) -> DataFrame:
    """Fill the gaps of each city's archive with snapshots that the broker still holds; one row per gap."""
    folder = restored_dir or f"{run_dir(spark, 'repair')}/archive"
    return fill_gaps(tables.archive(spark, root), tables.messages(spark, root), tables.cities(spark, root), folder)
