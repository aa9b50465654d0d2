"""Choosing the documents of a large corpus that resemble a target text collection.

Every document is split into features, runs of consecutive words that are
hashed into a fixed number of buckets.  A bucket weighs more the more often
the target has it and the less often the corpus has it.  A document's score
is the sum of its features' weights plus seeded noise, so that the highest
scores are a sample without replacement in which a document's chance follows
its likeness to the target.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import small_batches, stored
from roadpulse.operators.summaries import number_rows

# UTF-8 bytes with A-Z in lower case, digits, a-z and all beyond ASCII as they are, and blanks for the rest.
WORD_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x > 127 else 32 for x in range(256))


def features(text: str | None, longest: int) -> tuple[int, list[int]]:
    """Number of words, and the checksum of every run of 1 to ``longest`` words joined by a space."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    runs = found = list(map(crc32, words))
    spaced = [b" " + word for word in words] if longest > 1 else []
    for more in range(1, longest):
        runs = list(map(crc32, spaced[more:], runs))
        found = found + runs
    return len(words), found


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all rows' ``text`` fall in each bucket.

    Tasks count their own rows first and send one row per bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            seen: Counter[int] = Counter()
            for text in batch["text"]:
                seen.update(features(text.as_py(), longest)[1])
            hashes = np.fromiter(seen, dtype=np.int64, count=len(seen))
            np.add.at(held, hashes % buckets, np.fromiter(seen.values(), dtype=np.int64, count=len(seen)))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    with small_batches(texts.sparkSession):
        for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
            counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in target and corpus, rounded down."""
    buckets = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + buckets, int(target.sum()) + buckets
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in pairs], dtype=np.int64)


def noise(key: Column, seed: int) -> Column:
    """A thousand times standard Gumbel noise, rounded down, from a hash of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(drawn)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``min_words`` words, by likeness to the ``text`` of ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of
    every row of ``docs``; ``rank`` counts the drawn documents from 1 by
    falling score, equal scores by ``doc_id``, and is null for all others.
    Null and empty texts have no features and weight 0.  Rows with the same id
    get the same noise and are ranked one by one; a null id counts as
    smallest.  An empty target leaves the weights to the corpus counts
    alone.  Each task holds one text's words at a time; what is collected is one
    number per bucket.
    """
    spark = docs.sparkSession
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words, found = features(text.as_py(), longest)
                rows.append((words, len(found), int(gain[np.fromiter(found, dtype=np.int64, count=len(found)) % buckets].sum())))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    with small_batches(spark):
        scored = stored(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "document-weights")
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = percent * eligible.count() // 100
    # Scores in blocks of a thousand, then single scores: no task orders more than the values of one block.
    falling = eligible.withColumn("_block", F.floor(-F.col("score") / 1000)).withColumn("_falling", -F.col("score"))
    ranked = number_rows(falling, within=(), levels=("_block", "_falling"), rest=("doc_id",)).withColumnRenamed("seq", "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    others = scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(others)
