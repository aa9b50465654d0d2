"""Tables that grow load by load and replace whole cities, safe against a crash at any point.

A load writes a new folder and never touches an older one.  It names the
cities that it covers, and readers take each city from the newest load that
covers it.  So a city's rows change all at once, groups that vanished leave no
stale row, and a city may also end up without rows.  A load counts from the
moment its marker is written; repeating a load that counts does nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COVERS = "_cities"
_MARKER = "_SUCCESS"


def _files(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _attempt(path: str) -> str:
    return path.rsplit("attempt=", 1)[1].split("/")[0]


def committed_loads(spark: SparkSession, path: str) -> dict[str, str]:
    """Name and folder of each finished load, oldest first."""
    _, pattern, files = _files(spark, f"{path}/load=*/attempt=*/{_COVERS}/{_MARKER}")
    attempts = [x.getPath().getParent().getParent() for x in files.globStatus(pattern) or []]
    numbered = sorted((int(x.getParent().getName()[len("load=") :]), x.getName()[len("attempt=") :], x.toString()) for x in attempts)
    return {attempt.rsplit(".", 1)[0]: folder for _, attempt, folder in numbered}


def write_load(df: DataFrame, path: str, name: str, cities: Iterable[str]) -> None:
    """Replace the rows of ``cities`` by those of ``df``, as the newest load.

    Rows of other cities must not be in ``df``.  Nothing is written if a load
    of that ``name`` is there already.  One writer at a time is assumed.
    """
    spark = df.sparkSession
    loads = committed_loads(spark, path)
    if name in loads:
        return
    attempt = f"{path}/load={len(loads)}/attempt={name}.{uuid.uuid4().hex}"
    df.write.partitionBy("city").parquet(attempt)
    covered = spark.createDataFrame([(json.dumps(sorted(cities)),)], "value string")
    covered.coalesce(1).write.text(f"{attempt}/{_COVERS}")
    jvm, marker, files = _files(spark, f"{attempt}/{_COVERS}/{_MARKER}")
    if not files.exists(marker):  # some settings leave it out
        files.create(marker, True).close()


def read_loads(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table as of its newest loads, each city from one of them."""
    loads = committed_loads(spark, path)
    if not loads:
        return spark.createDataFrame([], schema)
    covers = spark.read.text([f"{folder}/{_COVERS}" for folder in loads.values()]).select("_metadata.file_path", "value").collect()
    cities_of = {_attempt(r["file_path"]): json.loads(r["value"]) for r in covers}
    newest = {city: folder for folder in loads.values() for city in cities_of[_attempt(folder)]}
    if not newest:
        return spark.createDataFrame([], schema)
    of_folder: dict[str, list[str]] = {}
    for city, folder in newest.items():
        of_folder.setdefault(folder, []).append(city)
    stored = T.StructType([*schema.fields, T.StructField("load", T.LongType()), T.StructField("attempt", T.StringType())])
    table = spark.read.schema(stored).option("basePath", path).parquet(*of_folder)
    kept = F.lit(False)
    for folder, cities in of_folder.items():
        kept = kept | ((F.col("attempt") == _attempt(folder)) & F.col("city").isin(cities))
    return table.where(kept).select(*schema.names)
