"""Near-duplicate groups by SimHash fingerprints and a byte-position index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored
from roadpulse.operators.components import connected

BYTES = 8
SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A
    text with fewer words than a shingle counts as one shingle, and a text
    without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, shingles, 1 << 16):
        end = min(shingles, start + (1 << 16))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(start, end)),
            dtype="<u8",
            count=end - start,
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > shingles, bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """Column of SimHash fingerprints (signed longs) of a text column."""

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((simhash(t.as_py(), shingle_words) for t in texts), type=pa.int64())

    of_batches.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of_batches, "long")(text)


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def _equal_bytes(one: str, two: str, up_to: Column | None = None) -> Column:
    """How many byte positions agree, of all or of those up to ``up_to``."""
    diff = F.col(one).bitwiseXOR(F.col(two))
    same = [_byte(diff, i) == 0 for i in range(BYTES)]
    if up_to is not None:
        same = [(F.lit(i) <= up_to) & x for i, x in enumerate(same)]
    return sum((x.cast("int") for x in same[1:]), same[0].cast("int"))


def link_fingerprints(prints: DataFrame, max_distance: int = 4, key_bytes: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has distinct fingerprints in its column ``fp``.  Two of them
    within the distance agree in at least ``8 - max_distance`` of their 8
    byte positions, so they agree in at least ``key_bytes`` of the first
    ``max_distance + key_bytes``.  The inverted index therefore has a
    posting for each choice of that many positions and their bytes; postings
    of single bytes would hold 1/256 of all fingerprints each.

    In each posting list, ordered by value, neighbours within the distance
    form runs, which are linked as chains.  Only members of different runs
    are compared: their equal positions are counted, those that reach the
    guaranteed minimum are verified bit by bit, and one link for each member
    and run is kept.  So a dense group gives about as many links as it has
    members, and no link between two groups is lost.  A pair is looked at
    only in the first posting list that it shares.
    """
    key_bytes = min(key_bytes, BYTES - max_distance)
    if max_distance < 0 or key_bytes < 1:
        raise ValueError("max_distance must be from 0 to 7")
    keys = [
        F.struct(
            (F.lit(n << (8 * key_bytes)) + sum((F.shiftleft(_byte(F.col("fp"), p), 8 * i) for i, p in enumerate(chosen)), F.lit(0))).alias("key"),
            F.lit(chosen[-1]).alias("last"),
        )
        for n, chosen in enumerate(combinations(range(max_distance + key_bytes), key_bytes))
    ]
    posting = Window.partitionBy("key")
    ordered = posting.orderBy("fp")
    starts = F.coalesce(F.bit_count(F.col("fp").bitwiseXOR(F.col("before"))) > max_distance, F.lit(True))
    postings = (
        prints.select("fp", F.explode(F.array(*keys)).alias("at"))
        .select("fp", "at.key", "at.last")
        .withColumn("before", F.lag("fp").over(ordered))
        .withColumn("starts", starts)
        .withColumn("run", F.sum(F.col("starts").cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("runs", F.sum(F.col("starts").cast("int")).over(posting))
        .where("runs > 1 or not starts")
    )
    postings = stored(postings, "postings")
    chains = postings.where("not starts").select(F.col("fp").alias("a"), F.col("before").alias("b"))
    several = postings.where("runs > 1")
    left = several.select("key", "last", F.col("fp").alias("a"), F.col("run").alias("run_a"))
    right = several.select("key", F.col("fp").alias("b"), F.col("run").alias("run_b"))
    across = (
        left.join(right, "key")
        .where("run_a < run_b")
        .where(_equal_bytes("a", "b", F.col("last")) == key_bytes)
        .where(_equal_bytes("a", "b") >= BYTES - max_distance)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .groupBy("key", "a", "run_b")
        .agg(F.min("b").alias("b"))
    )
    return chains.unionByName(across.select("a", "b"))


def near_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per input row with the id column, ``fingerprint`` (a
    signed long) and ``component_id``: the smallest id that can be reached
    over documents whose fingerprints differ in at most ``max_distance``
    bits, the document's own included.  Null and empty texts have
    fingerprint zero and are linked like any other.  Rows that repeat an id
    are kept; null ids never name a group unless all its ids are null.
    """
    prints = stored(
        docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("fp")), "fingerprints"
    )
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first"), F.count("*").alias("n")), "distinct")
    roots = connected(link_fingerprints(distinct.select("fp"), max_distance))
    roots = stored(roots.select(F.col("node").alias("fp"), "component"), "roots")
    rooted = distinct.join(roots, "fp", "left").select("fp", "first", "n", F.coalesce("component", "fp").alias("root"))
    linked = rooted.join(roots.select(F.col("component").alias("root")).distinct(), "root", "left_semi")
    firsts = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = linked.join(firsts, "root").select("fp", "component_id")
    alone = rooted.join(roots, "fp", "left_anti").where("n > 1").select("fp", F.col("first").alias("component_id"))
    groups = stored(groups.unionByName(alone), "groups")
    return prints.join(groups, "fp", "left").select(
        F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), F.coalesce("component_id", "id").alias("component_id")
    )
