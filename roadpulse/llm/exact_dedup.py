"""Exact duplicates of an incoming batch, within itself and against an immutable snapshot."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import fuse_filter
from roadpulse.llm.storage import stored
from roadpulse.session import run_dir

DIGESTS_PER_FILTER = 200_000
FILTER_SCHEMA = "bucket int, seed int, segment int, segments int, slots binary"


def _keys(digests: pd.Series) -> np.ndarray:
    """The first 64 bits of hexadecimal digests."""
    return np.frombuffer(bytes.fromhex("".join(digests.str[:16])), dtype=">u8").astype(np.uint64)


def _bucket(digest: str, buckets: int):
    """Bucket of a digest, from other bits than those that the filters use."""
    return F.pmod(F.conv(F.substring(digest, 17, 8), 16, 10).cast("long"), F.lit(buckets)).cast("int")


def write_snapshot(digests: DataFrame, path: str) -> int:
    """Store a snapshot's distinct digests in buckets, with a filter for each bucket.

    ``digests`` has the columns ``digest`` and ``n``.  A snapshot is never
    changed afterwards; later batches get snapshots of their own.  Returns
    the number of buckets, which keeps each at ``DIGESTS_PER_FILTER``
    digests on average.
    """
    buckets = 1 + digests.count() // DIGESTS_PER_FILTER

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        seed, segment, segments, slots = fuse_filter.build(_keys(rows["digest"]))
        return pd.DataFrame([(rows["bucket"].iloc[0], seed, segment, segments, slots)], columns=list(names))

    names = ("bucket", "seed", "segment", "segments", "slots")
    digests.select(_bucket("digest", buckets).alias("bucket"), "digest", "n").write.parquet(f"{path}/digests")
    kept = digests.sparkSession.read.parquet(f"{path}/digests")
    kept.select("bucket", "digest").groupBy("bucket").applyInPandas(build, FILTER_SCHEMA).write.parquet(f"{path}/filters")
    return buckets


def _dealt(incoming: DataFrame, buckets: int) -> tuple[DataFrame, int]:
    """Incoming digests with their bucket and a salt, and the number of salts.

    The snapshot's size sets the buckets; the salts keep groups of a bucket
    and a salt at ``DIGESTS_PER_FILTER`` digests on average for any batch.
    """
    salts = 1 + incoming.count() // (buckets * DIGESTS_PER_FILTER)
    salt = F.pmod(F.conv(F.substring("digest", 25, 8), 16, 10).cast("long"), F.lit(salts)).cast("int")
    return incoming.select(_bucket("digest", buckets).alias("bucket"), salt.alias("salt"), "digest"), salts


def known_digests(spark: SparkSession, incoming: DataFrame, path: str, buckets: int) -> DataFrame:
    """Those of the distinct incoming digests that a snapshot holds.

    Each bucket's filter screens the digests of its bucket, with a copy for
    each salt if the batch is large; only those that pass, all the known ones and about 1 in 256 others, meet the snapshot's
    exact buckets.
    """

    def screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or filters.empty:
            return rows[:0]
        own = filters.iloc[0]
        return rows[fuse_filter.may_contain(_keys(rows["digest"]), own.seed, own.segment, own.segments, own.slots)]

    dealt, salts = _dealt(incoming, buckets)
    filters = spark.read.schema(FILTER_SCHEMA).parquet(f"{path}/filters").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    passed = dealt.groupBy("bucket", "salt").cogroup(filters.groupBy("bucket", "salt")).applyInPandas(screen, "bucket int, salt int, digest string")
    exact = spark.read.parquet(f"{path}/digests").select("bucket", "digest")
    return passed.join(exact, ["bucket", "digest"], "left_semi").select("digest")


def duplicate_groups(snapshot: DataFrame, batch: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts over a snapshot of documents and a newly arrived batch.

    The snapshot's digests are stored once with their filters.  The batch is
    grouped by itself, its digests are screened by the filters, and texts
    are moved and compared byte by byte only for digests that occur more
    than once.  The joins that move texts are sort-merge joins at every size:
    what they need grows with the input, and Spark splits large groups.  Null texts count as empty, and nothing else is normalised.

    Returns one row per input row: the id column, ``keep_id`` (the largest id
    of the group, which stays), ``group_size`` (rows of the group), ``kept``
    and ``text_sha256``.  Rows that repeat the largest id are one document
    and all stay.  Null ids stay only where a group has no other.
    """
    spark = batch.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))

    def digested(docs: DataFrame) -> DataFrame:
        return docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"), text.alias("text"))

    old, new = digested(snapshot), digested(batch)
    rows = stored(
        old.select("id", "digest", F.lit(False).alias("new")).unionByName(new.select("id", "digest", F.lit(True).alias("new"))),
        "digests",
    )
    counted = stored(rows.groupBy("new", "digest").agg(F.count("*").alias("n")), "digest-counts")
    path = run_dir(spark, "snapshot")
    buckets = write_snapshot(counted.where("not new").select("digest", "n"), path)
    known = known_digests(spark, counted.where("new").select("digest"), path, buckets)
    several = stored(counted.where("n > 1").select("digest").unionByName(known).distinct(), "repeated")

    copies = stored(old.unionByName(new).join(several.hint("merge"), "digest", "left_semi"), "copies")
    groups = copies.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = copies.join(stored(groups, "groups").hint("merge"), ["digest", "text"]).select("id", "digest", "keep_id", "group_size")
    single = rows.join(several, "digest", "left_anti").select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return grouped.unionByName(single).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )
