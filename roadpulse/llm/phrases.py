"""Collocations: phrases whose words stand together more often than chance would have it.

Every word of a text starts one window of up to ``longest`` words that ends
with its piece of text.  Only these longest windows are counted, shorter ones
padded with nulls, and a ROLLUP over the windows' columns sums them up to the
counts of all shorter phrases.  Tasks exchange windows in packed rows and
combine equal ones of all texts first, so that the ROLLUP has each window once.

Two passes before it keep the windows few.  They count words and pairs, then
runs of three words, in tables of fixed size, several sharing an entry, so
that an entry below the minimum rules out all that share it.  Windows end
before such a run, which no frequent phrase can hold.  The tables save work
and never change a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.storage import small_batches, stored

NO_LANG = "und"
PIECE_END = b"\xff"  # a byte that no UTF-8 text has
# A-Z in lower case, tabs as spaces, and all that ends a piece as one byte.
TEXT_BYTES = bytes(
    x + 32 if 65 <= x <= 90 else 32 if x == 9 else 255 if x in b".,;:!?" or 10 <= x <= 13 else x for x in range(256)
)
TOGETHER = 2 << 20  # bytes of text that a task counts at once
CACHED_WORDS = 300_000
HELD_WINDOWS = 1_000_000
TABLE_BITS = 27  # 16 MB for each of two tables, which reach the driver and every executor
BLOCK_BITS = 1 << 15  # bits that Spark puts into one bitmap
LEAST_BUCKETS = 32


class Words(dict):
    """Numbers words in the order in which they come; 0 is the end of a piece."""

    def __init__(self):
        self[PIECE_END] = 0

    def trim(self) -> None:
        """Start anew once there are too many words."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self[PIECE_END] = 0

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, Words]]:
    """Word numbers of whole texts, about ``TOGETHER`` bytes of one language at a time; the caller trims the words."""
    words, held = Words(), {}

    def numbers(lang: str) -> tuple[str, np.ndarray, Words]:
        # Of white space only spaces are left, so that split() keeps all other characters of a word.
        found = PIECE_END.join(held.pop(lang)).replace(PIECE_END, b" \xff ").split()
        return lang, np.fromiter(map(words.__getitem__, [*found, PIECE_END]), dtype=np.int32, count=len(found) + 1), words

    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            raw = (text.as_py() or "").encode().translate(TEXT_BYTES)
            held.setdefault(lang, []).append(raw)
            sizes[lang] = sizes.get(lang, 0) + len(raw)
            if sizes[lang] >= TOGETHER:
                sizes.pop(lang)
                yield numbers(lang)
    for lang in list(held):
        yield numbers(lang)


def runs(lang: str, found: np.ndarray, words: Words, longest: int, tables: list[np.ndarray], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """For runs of 1 to ``longest`` words from each place: which can be frequent, and the table entries of these.

    A run needs both runs inside it that are a word shorter, and its own entry
    where there is a table for its length.  Lengths beyond the tables' next
    one come without entries.
    """
    salt = np.uint64(crc32(lang.encode()) << 32 | 1)
    checks = (np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words)) + salt) * np.uint64(0x9E3779B97F4A7C15)
    mixed = run = checks[found]
    alive = found > 0
    for size in range(1, longest + 1):
        entry = None
        if size > 1:
            alive = alive[:-1] & alive[1:]
        if size <= max(2, len(tables) + 1):
            if size > 1:
                run = (run[:-1] ^ run[:-1] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + mixed[size - 1 :]
            entry = (run[alive] * np.uint64(0x94D049BB133111EB) >> np.uint64(64 - bits)).astype(np.int64)
            if size <= len(tables):
                kept = tables[size - 1][entry >> 3] >> (entry & 7).astype(np.uint8) & 1 == 1
                alive[alive] = kept
                entry = entry[kept]
        yield alive, entry


def frequent_entries(texts: DataFrame, min_count: int, sizes: tuple[int, ...], tables: list[np.ndarray], bits: int) -> np.ndarray:
    """A table for runs of the given ``sizes``: one bit for each entry, set where its runs reach ``min_count`` together."""
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found, words in numbered(batches):
            seen = [entry for size, (_, entry) in enumerate(runs(lang, found, words, max(sizes), shared.value, bits), 1) if size in sizes]
            words.trim()
            entry, n = np.unique(np.concatenate(seen), return_counts=True)
            for start in range(0, len(entry), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(entry[start : start + (1 << 16)]), pa.array(n[start : start + (1 << 16)])], ["entry", "n"])

    counts = texts.mapInArrow(count, "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    position = F.col("entry").bitwiseAND(BLOCK_BITS - 1)
    blocks = counts.groupBy(F.floor(F.col("entry") / BLOCK_BITS).alias("block")).agg(F.bitmap_construct_agg(position).alias("bits"))
    table = np.zeros(((1 << bits) // BLOCK_BITS, BLOCK_BITS // 8), dtype=np.uint8)
    for row in blocks.collect():
        table[row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table.ravel()


def combined(windows: np.ndarray, n: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal windows (columns of word numbers below ``words``) as one, with the sum of their counts."""
    group = np.int64(0)
    for column in windows:
        _, group = np.unique(group * np.int64(words) + column, return_inverse=True)
    _, first = np.unique(group, return_index=True)
    return windows[:, first], np.bincount(group, weights=n).astype(np.int64)


def longest_windows(batches: Iterator[pa.RecordBatch], tables: list[np.ndarray], longest: int, bits: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Distinct windows of texts with their counts, one row for each language and bucket.

    A window is written with spaces between its words.  Windows are held as numbers until there are ``HELD_WINDOWS`` or too many
    words, so that a task sends a frequent one once or a few times.
    """
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def rows(words: Words) -> Iterator[pa.RecordBatch]:
        names = pa.array([b"", *islice(words, 1, None)], type=pa.binary()).cast(pa.string())
        checks = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
        for lang in list(held):
            parts = held.pop(lang)
            windows, n = combined(np.concatenate([x for x, _ in parts], axis=1), np.concatenate([x for _, x in parts]), len(words))
            mixed = np.uint64(0)
            for column in windows:
                mixed = (mixed ^ checks[column]) * np.uint64(0x9E3779B97F4A7C15)
            bucket = (mixed >> np.uint64(32)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            ends = pa.array(np.append(starts, len(order)), pa.int32())
            texts = pc.utf8_rtrim(pc.binary_join_element_wise(*(names.take(pa.array(column[order])) for column in windows), " "), " ")
            lists = [pa.ListArray.from_arrays(ends, values) for values in (texts, pa.array(n[order]))]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()), *lists], ["lang", "bucket", "windows", "times"])

    words = Words()
    for lang, found, words in numbered(batches):
        inside = found > 0
        # Lead columns: each word and the words after it, 0 from where its window ends.
        windows = np.zeros((longest, np.count_nonzero(inside)), dtype=found.dtype)
        for ahead, (alive, _) in enumerate(runs(lang, found, words, longest, tables, bits)):
            column = np.zeros(len(found), dtype=found.dtype)
            column[: len(alive)] = np.where(alive, found[ahead:], 0)
            windows[ahead] = column[inside]
        held.setdefault(lang, []).append(combined(windows, np.ones(windows.shape[1]), len(words)))
        if len(words) > CACHED_WORDS or sum(len(n) for parts in held.values() for _, n in parts) > HELD_WINDOWS:
            yield from rows(words)
            words.trim()
    yield from rows(words)


def add_up(parts: pa.Table) -> pa.Table:
    """Equal windows of a language's bucket as one, with the sum of their counts."""
    windows = pa.table({"window": pc.list_flatten(parts["windows"]), "n": pc.list_flatten(parts["times"])})
    sums = windows.group_by("window").aggregate([("n", "sum")])
    return pa.table({"lang": pa.repeat(parts["lang"][0], len(sums)), "window": sums["window"], "n": sums["n_sum"]})


def window_counts(texts: DataFrame, tables: list[np.ndarray], longest: int, bits: int) -> DataFrame:
    """Counts of the longest windows, as ``lang``, ``w1`` ... and ``n``, each window once."""
    shared = texts.sparkSession.sparkContext.broadcast(tables)
    buckets = max(LEAST_BUCKETS, texts.rdd.getNumPartitions())
    packed = texts.mapInArrow(
        lambda batches: longest_windows(batches, shared.value, longest, bits, buckets), "lang string, bucket int, windows array<string>, times array<long>"
    )
    counts = packed.groupBy("lang", "bucket").applyInArrow(add_up, "lang string, window string, n long")
    words = F.split(F.nullif("window", F.lit("")), " ")  # no words: one that no frequent phrase has
    return counts.select("lang", *(F.get(words, F.lit(i)).alias(f"w{i + 1}") for i in range(longest)), "n")


def phrase_counts(docs: DataFrame, min_count: int, longest: int, bits: int = TABLE_BITS) -> DataFrame:
    """Words and phrases that occur ``min_count`` times, as ``lang``, ``words`` and ``n``.

    The row without words has the number of all words of its language.
    """
    texts = docs.select(F.coalesce(F.col("lang"), F.lit(NO_LANG)).alias("lang"), "text")
    columns = [f"w{i}" for i in range(1, longest + 1)]
    with small_batches(docs.sparkSession):
        short = frequent_entries(texts, min_count, (1, 2), [], bits)
        triples = frequent_entries(texts, min_count, (3,), [short, short], bits)
        windows = window_counts(texts, [short, short, triples], longest, bits)
        sums = windows.rollup("lang", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("_rolled"))
        # A sum over windows with w1 ... wk alike counts the phrase of these k words, unless padding is among them.
        kept = longest - F.log2(F.col("_rolled") + 1).cast("int")
        words = F.slice(F.array(*columns), F.lit(1), kept)
        counts = sums.where(F.col("lang").isNotNull()).select("lang", words.alias("words"), "n")
        whole = ~F.exists("words", lambda word: word.isNull())
        return stored(counts.where(whole & ((F.col("n") >= min_count) | (F.size("words") == 0))), "phrase-counts")


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(
    docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, absorb_percent: int = 100, bits: int = TABLE_BITS
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language.

    Takes whole ``text`` values; a null text counts as empty and a null
    ``lang`` as 'und'.  Texts are lower-cased (A-Z) and cut into pieces at
    marks and line ends; ``n`` is the number of a language's words and
    counts are those of all occurrences within pieces, repeated rows included.
    A phrase with ``min_count`` occurrences is cut in two where 1000 * a * n /
    (l * r) is lowest, with ``a`` its own count and ``l`` and ``r`` those of its
    parts; that is its ``score``, rounded down.  A phrase is left out if a longer
    one around it has at least ``absorb_percent`` % of its count.  Equal scores
    rank by ``a``, then by phrase.  Empty tables give no rows.
    """
    counts = phrase_counts(docs, min_count, longest, bits)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    found = counts.where(F.size("words") > 0).select("lang", "words", _text(F.col("words")).alias("phrase"), "n")
    phrases = found.where(F.size("words") > 1)

    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", _text(F.slice("words", F.lit(1), F.col("cut")))).withColumn(
        "rest", _text(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")))
    )
    parts = cuts.join(found.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    parts = parts.join(found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    exact = {name: F.col(name).cast("decimal(17,0)") for name in ("a", "total", "l", "r")}
    top_part, bottom = F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["total"], exact["l"] * exact["r"]
    scored = parts.withColumn("score", F.call_function("div", top_part, bottom))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("best")
    scored = scored.groupBy("lang", "phrase", "a", "total").agg(lowest)

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: _text(F.slice("words", start, size))))))
    around = phrases.where(F.size("words") > 2).select("lang", "n", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorb_percent * F.col("a"), F.lit(True)))

    best_first = [F.desc("best.score"), F.desc("a"), F.asc("phrase")]
    # First the best of each slice of a language, so that no task orders all phrases of a large one.
    sliced = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best_first)
    few = left.withColumn("_place", F.row_number().over(sliced)).where(F.col("_place") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score")
