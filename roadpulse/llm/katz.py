"""Katz backoff language model over word pairs, learned and applied as Spark jobs.

Tasks exchange packed arrays of pairs, dealt out to buckets by their words.
The most frequent words have small numbers, which keeps the arrays short; any
other word goes by a hash of 63 bits.  Both kinds have counts of their own, and
nothing limits how many words there are.  Among a hundred million different
words, the chance that any two share a hash is one in two thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import shake_128

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import small_batches, stored

END = 0  # ends every text and comes before its first word
SYMBOLS = 1 << 16
OTHER = SYMBOLS - 1  # no word has this number
NUMBERED = 1 << 20
HASHED = np.int64(-1 << 63)  # set in the ids of words without a number, which are negative
LARGEST_DISCOUNTED = 5
BUCKET_TOKENS = 4_000_000
LEAST_BUCKETS = 32
BATCH_BYTES = 6 << 20
BLOCK_BYTES = 1 << 20
# A-Z in lower case and all white space as spaces.
PLAIN = bytes(x + 32 if 65 <= x <= 90 else 32 if 9 <= x <= 13 else x for x in range(256))
LETTERS = np.frombuffer(shake_128(b"letters").digest(256 * 8), "<u8")
BASE = 0x9E3779B97F4A7C15


@dataclass
class Model:
    """Counts and weights of all words and pairs.

    ``vocabulary`` has the hashes of the words that have numbers, in the order
    of these; every task knows their counts.  ``pairs`` is the stored table of
    all pairs, one row for each bucket, and has the counts of all other words.
    """

    pairs: DataFrame | None
    vocabulary: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    buckets: int
    discounts: np.ndarray | None = None
    given: np.ndarray | None = None
    backoff: np.ndarray | None = None

    def lower(self) -> np.ndarray:
        """Each number's probability without context: counts plus one, with ``OTHER`` for all words without a number."""
        share = np.where(self.counts > 0, self.counts + 1, 0) / self.total
        share[END] = (self.counts[END] + 1) / self.total
        share[OTHER] = max(1 - share.sum(), 0)
        return share

    @property
    def total(self) -> float:
        return float(self.tokens + self.distinct + 1)


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, with ``END`` before the first text and after each, and each text's number of tokens.

    A word's hash is a polynomial of its letters, taken from running sums over a block of text.
    """
    raw = b" ".join(texts).translate(PLAIN)
    found, places, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while start < len(raw):
        stop = raw.find(b" ", start + BLOCK_BYTES)
        stop = len(raw) if stop < 0 else stop
        data = np.frombuffer(b" " + raw[start:stop] + b" ", np.uint8)
        bits = len(data).bit_length()
        edges = np.flatnonzero(np.diff(data == 32))
        first, last = edges[::2], edges[1::2]
        sums = np.cumsum(LETTERS[data] * _powers(BASE, bits)[: len(data)])
        found.append((sums[last] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), bits)[first])
        places.append(start + first)
        start = stop
    hashes = np.concatenate(found)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    ends = np.cumsum([len(text) + 1 for text in texts])
    sizes = np.diff(np.searchsorted(np.concatenate(places), ends), prepend=0)
    tokens = np.full(len(hashes) + len(texts) + 1, END, dtype=np.uint64)
    tokens[np.arange(1, len(hashes) + 1) + np.repeat(np.arange(len(texts)), sizes)] = hashes ^ hashes >> np.uint64(29)
    return tokens, sizes + 1


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes and sizes of some texts at a time, and the texts' keys."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch["key"].to_pylist(), batch["text"]):
            keys.append(key)
            texts.append((text.as_py() or "").encode())
            size += len(texts[-1]) + 1
            if size > BATCH_BYTES:
                yield *_word_hashes(texts), np.array(keys, dtype="<i8")
                keys, texts, size = [], [], 0
    if keys:
        yield *_word_hashes(texts), np.array(keys, dtype="<i8")


@dataclass
class Numbers:
    """Numbers of the frequent words by their hashes, and what deals pairs out to buckets."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    tokens: int
    buckets: int

    def ids(self, tokens: np.ndarray) -> np.ndarray:
        distinct, at = np.unique(tokens, return_inverse=True)
        place = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        return np.where(self.hashes[place] == distinct, self.numbers[place], distinct.view(np.int64) | HASHED)[at]

    def bucket(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """A pair's bucket: that of a word without a number, the first of two, or else of its first word.

        Pairs of a very frequent first word are spread over several buckets.
        """
        first = np.maximum(before, 0)
        spread = 1 + 2 * self.counts[first] * self.buckets // max(self.tokens, 1)
        numbered = first * 40503 + word * 30011 % spread
        return np.where(before < 0, before, np.where(word < 0, word, numbered)) % self.buckets


def _code(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for a pair of numbered words; frequent words make small steps between sorted codes."""
    return word // SYMBOLS << 40 | before * SYMBOLS | word % SYMBOLS


def _words_of(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return code // SYMBOLS & 0xFFFFFF, (code >> 40) * SYMBOLS | code % SYMBOLS


def _packed(values: np.ndarray) -> dict:
    """Values compressed byte by byte: all lowest bytes first, then the next, as far as the largest needs."""
    values = values.astype("<i8")
    width = 8 if values.min(initial=0) < 0 else max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
    return {"n": len(values), "width": width, "data": pa.compress(planes.tobytes(), codec="zstd", asbytes=True)}


def _unpacked(packed: dict) -> np.ndarray:
    n, width = packed["n"], packed["width"]
    planes = np.frombuffer(pa.decompress(packed["data"], n * width, codec="zstd", asbytes=True), np.uint8)
    values = np.zeros((n, 8), dtype=np.uint8)
    values[:, :width] = planes.reshape(width, n).T
    return values.view("<i8").ravel()


def _all(parts: pd.Series) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(_unpacked, parts)])


PACKED = "struct<n: int, width: int, data: binary>"
PACKED_ARROW = pa.struct([("n", pa.int32()), ("width", pa.int32()), ("data", pa.binary())])
# Pairs of numbered words by code; for others both words, and the second word's count.
COUNTED = ["codes", "times", "before", "word", "n", "of_word"]
NONE = np.zeros(0, np.int64)


def _columns(names: list[str]) -> str:
    return ", ".join(f"{name} {PACKED}" for name in names)


def _by_bucket(bucket: np.ndarray, *order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Places of each bucket's pairs, in the given order."""
    rows = np.lexsort((*order, bucket))
    found, starts = np.unique(bucket[rows], return_index=True)
    if len(found):
        yield from zip(found.tolist(), np.split(rows, starts[1:]))


def _summed(before: np.ndarray, word: np.ndarray, n: np.ndarray, *more: np.ndarray) -> list[np.ndarray]:
    """Equal pairs as one, ordered by first and second word, with the sum of ``n``."""
    order = np.lexsort((word, before))
    before, word = before[order], word[order]
    starts = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (word[1:] != word[:-1])][: len(before)])
    n = np.add.reduceat(n[order], starts) if len(starts) else NONE
    return [before[starts], word[starts], n, *(x[order][starts] for x in more)]


def learn(docs: DataFrame, text_col: str = "text", numbered: int = NUMBERED) -> Model:
    """Count words and word pairs in all texts and fit discounts and backoff weights.

    Null texts count as empty.  Counts are added up in each task before they
    are shuffled.  The driver receives at most ``numbered`` words, the most
    frequent ones, and a few figures for each; all else stays in tables.
    """
    spark = docs.sparkSession
    texts = docs.select(F.lit(0).cast("long").alias("key"), F.col(text_col).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        held = []
        for tokens, _, _ in _token_batches(batches):
            held.append(tokens[1:])
            if sum(map(len, held)) > BUCKET_TOKENS:
                yield rows()
                held = []
        if held:
            yield rows()

    with small_batches(spark):
        words = stored(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
        model = _numbered(words, numbered)
        shared = _shared(docs, model)
        total = model.total

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Pairs whose second word has a number, and so a known count."""
            numbers = shared.value
            for tokens, _, _ in _token_batches(batches):
                ids = numbers.ids(tokens)
                before, word, n = _summed(*(x[ids[1:] >= 0] for x in (ids[:-1], ids[1:])), np.ones(np.count_nonzero(ids[1:] >= 0), np.int64))
                yield _counted(numbers.bucket(before, word), before, word, n, numbers.counts[np.maximum(word, 0)])

        def count_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Pairs whose second word has none, dealt out by that word."""
            numbers = shared.value
            for tokens, _, _ in _token_batches(batches):
                ids = numbers.ids(tokens)
                places = np.flatnonzero(ids[1:] < 0)
                before, word = ids[places], ids[places + 1]
                yield _counted(word % numbers.buckets, before, word, np.ones_like(word), np.zeros_like(word))

        def with_counts(parts: pd.DataFrame) -> pd.DataFrame:
            """Add the second word's count, and a row for the word alone.

            Every occurrence of a word stands in one pair as its second word.
            """
            word, before, n = _summed(_all(parts["word"]), _all(parts["before"]), _all(parts["n"]))
            alone, starts, at = np.unique(word, return_index=True, return_inverse=True)
            of_word = np.add.reduceat(n, starts)
            before, word = np.r_[before, alone], np.r_[word, np.full(len(alone), OTHER)]
            bucket = shared.value.bucket(before, word)
            return _counted(bucket, before, word, np.r_[n, of_word], np.r_[of_word[at], np.zeros_like(of_word)]).to_pandas()

        def add_up(parts: pd.DataFrame) -> pd.DataFrame:
            counts = shared.value.counts
            codes, at = np.unique(np.concatenate([NONE, *(np.cumsum(_unpacked(x)) for x in parts["codes"])]), return_inverse=True)
            times = np.bincount(at, weights=_all(parts["times"])).astype(np.int64)
            before, word, n, of_word = _summed(*(_all(parts[name]) for name in COUNTED[2:]))
            first, second = _words_of(codes)
            pair = word != OTHER
            firsts, at = np.unique(np.r_[first, np.where(before < 0, OTHER, before)[pair]], return_inverse=True)
            seen = np.r_[times, n[pair]]
            lower = np.r_[(counts[second] + 1) / total, np.where(before < 0, 0, (of_word + 1) / total)[pair]]
            small = [np.bincount(at[seen == r], minlength=len(firsts)) for r in range(1, LARGEST_DISCOUNTED + 2)]
            row = {name: [_packed(x)] for name, x in zip(COUNTED, (np.diff(codes, prepend=0), times, before, word, n, of_word))}
            figures = {"firsts": [[_packed(x) for x in (firsts, *small)]], "lower": [np.bincount(at, weights=lower, minlength=len(firsts)).tobytes()]}
            return pd.DataFrame({"bucket": parts["bucket"].iloc[:1].to_numpy()} | row | figures)

        schema = f"bucket int, {_columns(COUNTED)}"
        rare = texts.mapInArrow(count_rare, schema).groupBy("bucket").applyInPandas(with_counts, schema)
        parts = texts.mapInArrow(count_pairs, schema).unionByName(rare)
        model.pairs = stored(parts.groupBy("bucket").applyInPandas(add_up, f"{schema}, firsts array<{PACKED}>, lower binary"), "pairs")
    figures = np.zeros((LARGEST_DISCOUNTED + 2, len(model.counts)))
    for row in model.pairs.select("firsts", "lower").toLocalIterator():
        firsts, *small = (_unpacked(x.asDict()) for x in row["firsts"])
        figures[:, firsts] += [*small, np.frombuffer(row["lower"])]
    _weigh(model, figures)
    return model


def _numbered(words: DataFrame, most: int) -> Model:
    """Give numbers to the most frequent words, at most ``most``, so that words of equal counts all have one or none."""
    sizes = words.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    tokens, distinct = int((sizes["n"] * sizes["words"]).sum()), int(sizes["words"].sum())
    enough = sizes["n"][sizes["words"].cumsum() <= most]
    least = int(enough.min()) if len(enough) else tokens + 1
    frequent = words.where((F.col("n") >= least) | (F.col("word") == END)).toArrow()
    hashes, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.lexsort((hashes, -n))
    order = order[hashes[order] != END]
    ends = int(n[hashes == END].sum())
    vocabulary = np.r_[np.uint64(END), hashes[order]]
    counts = np.zeros(max(SYMBOLS, len(vocabulary) + 1), dtype=np.int64)
    counts[_places(len(vocabulary))] = np.r_[ends, n[order]]
    return Model(None, vocabulary, counts, tokens, distinct, max(LEAST_BUCKETS, 1 + tokens // BUCKET_TOKENS))


def _places(size: int) -> np.ndarray:
    """The first ``size`` numbers without ``OTHER``."""
    numbers = np.arange(size)
    return numbers + (numbers >= OTHER)


def _shared(docs: DataFrame, model: Model) -> Broadcast:
    order = np.argsort(model.vocabulary)
    numbers = _places(len(order))[order].astype(np.int32)
    return docs.sparkSession.sparkContext.broadcast(Numbers(model.vocabulary[order], numbers, model.counts, model.tokens, model.buckets))


def _counted(bucket: np.ndarray, before: np.ndarray, word: np.ndarray, n: np.ndarray, of_word: np.ndarray) -> pa.RecordBatch:
    """Counted pairs as one row for each bucket."""
    numbered = (before >= 0) & (word >= 0)
    code = np.where(numbered, _code(before, word), 0)
    rows = []
    for number, own in _by_bucket(bucket, code):
        by_code, others = own[numbered[own]], own[~numbered[own]]
        values = np.diff(code[by_code], prepend=0), n[by_code], before[others], word[others], n[others], of_word[others]
        rows.append({"bucket": number} | {name: _packed(x) for name, x in zip(COUNTED, values)})
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([("bucket", pa.int32()), *((name, PACKED_ARROW) for name in COUNTED)]))


def _weigh(model: Model, figures: np.ndarray) -> None:
    """Good-Turing discounts, and for each numbered first word the weight of what it leaves to unseen pairs.

    ``figures`` has for each first word the number of its pairs seen once,
    twice and so on, and the probability without context of all words seen
    after it; ``OTHER`` has the numbers of pairs whose first word has no
    number.  Where the corpus is too small for a Good-Turing ratio between
    0 and 1, half an occurrence is taken off.  A first word whose pairs are
    all too frequent to be discounted gives up one occurrence.
    """
    k = LARGEST_DISCOUNTED
    seen = figures[: k + 1].sum(axis=1)
    times = np.arange(1, k + 1)
    with np.errstate(all="ignore"):
        common = (k + 1) * seen[k] / seen[0]
        discounts = ((times + 1) * seen[1:] / (seen[:-1] * times) - common) / (1 - common)
    discounts = np.where((discounts > 0) & (discounts < 1), discounts, (times - 0.5) / times)
    counts = model.counts.astype(np.float64)
    lost = ((1 - discounts) * times) @ figures[:k]
    given = np.where(lost > 0, counts, counts + 1)
    unseen = 1 - figures[k + 1]
    full = unseen < 1e-12
    given = np.where(full, counts - lost, given)
    with np.errstate(all="ignore"):
        left = np.where(counts > 0, 1 - (counts - lost) / given, 1.0)
        model.backoff = np.where(full, 1.0, left / unseen)
    model.discounts, model.given = np.append(discounts, 1.0), np.maximum(given, 1e-300)


SENT = ["codes", "places", "before", "word", "other_places"]
SUMS = ["texts", "n_tokens", "n_known", "base_score", "score"]


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under the model, and under single words alone.

    A pair's probability is its discounted relative count; an unseen pair
    falls back to its second word's probability, times the first word's
    backoff weight.  Pairs go to the bucket of the stored table that has
    their counts, packed by the thousand, and come back as one row of sums for
    each text and bucket.

    Returns one row per input row: the id column, ``n_tokens`` (words and the
    end), ``n_known`` (tokens that the model has seen), ``base_score`` (every
    word by its count plus one) and ``score``.  Null texts count as empty,
    and rows that repeat an id have their own scores.
    """
    shared = _shared(docs, model)
    weights = docs.sparkSession.sparkContext.broadcast((np.log10(model.given), np.log10(np.maximum(model.backoff, 1e-300))))
    total, discounts = model.total, model.discounts
    key = F.xxhash64(id_col, text_col)
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))

    def send_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of some texts; a word without a number is also sent alone, for its count."""
        numbers = shared.value
        for tokens, sizes, keys in _token_batches(batches):
            ids, place = numbers.ids(tokens), np.repeat(np.arange(len(sizes)), sizes)
            alone = np.flatnonzero(ids[1:] < 0)
            before, word, place = np.r_[ids[:-1], ids[alone + 1]], np.r_[ids[1:], np.full(len(alone), OTHER)], np.r_[place, place[alone]]
            numbered = (before >= 0) & (word >= 0)
            code, rows = np.where(numbered, _code(before, word), 0), []
            for bucket, own in _by_bucket(numbers.bucket(before, word), code):
                present, at = np.unique(place[own], return_inverse=True)
                coded = numbered[own]
                others = own[~coded]
                values = np.diff(code[own[coded]], prepend=0), at[coded], before[others], word[others], at[~coded]
                rows.append({"bucket": bucket, "keys": keys[present].tobytes()} | {name: _packed(x) for name, x in zip(SENT, values)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), *((name, PACKED_ARROW) for name in SENT)]))

    def look_up(parts: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        counts, (given, backoff) = shared.value.counts, weights.value
        known, times, *others = (_all(table[name]) for name in COUNTED)
        known, times = np.r_[np.cumsum(known), -1 if not len(known) else known.sum() + 1], np.r_[times, 0]
        terms, steps, base = _steps(*others, discounts, given, backoff, total)
        results = []
        for part in parts.to_dict("records"):
            codes, places, before, word, other_places = (_unpacked(part[name]) for name in SENT)
            codes, keys = np.cumsum(codes), np.frombuffer(part["keys"], "<i8")
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            n = np.where(known[at] == codes, times[at], 0)
            first, second = _words_of(codes)
            lower = np.log10((counts[second] + 1) / total)
            found = np.log10(np.maximum(n, 1) * discounts[np.clip(n, 1, len(discounts)) - 1]) - given[first]
            # Other pairs start as unseen, with what is known without the table; their steps lead on from there.
            term = _term(before, word)
            at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            seen, alone = terms[at] == term, word == OTHER
            own_base = np.where(alone, np.where(seen, base[at], 0) - np.log10(total), np.where(word >= 0, np.log10((counts[np.maximum(word, 0)] + 1) / total), 0))
            own_score = own_base + np.where(seen, steps[at], 0) + np.where(before >= 0, backoff[np.maximum(before, 0)], 0)
            # A pair counts its second word if that has a number; other words count where they stand alone.
            token = alone | (word >= 0)
            place = np.r_[places, other_places]
            values = (
                np.r_[second == END, word == END],
                np.r_[np.ones(len(codes)), token],
                np.r_[counts[second] > 0, np.where(alone, seen, token)],
                np.r_[lower, own_base],
                np.r_[np.where(n > 0, found, backoff[first] + lower), own_score],
            )
            results.append(pd.DataFrame({"key": keys} | {name: np.bincount(place, weights=x, minlength=len(keys)) for name, x in zip(SUMS, values)}))
        return pd.concat(results) if results else pd.DataFrame({name: [] for name in ("key", *SUMS)})

    with small_batches(docs.sparkSession):
        sent = texts.mapInArrow(send_pairs, f"bucket int, keys binary, {_columns(SENT)}")
        table = model.pairs.select("bucket", *COUNTED)
        sums = sent.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInPandas(look_up, "key long, texts int, n_tokens int, n_known int, base_score double, score double")
        scores = stored(sums.groupBy("key").agg(*(F.sum(name).alias(name) for name in SUMS)), "scores").select(
            "key",
            *((F.col(name) / F.col("texts")).cast("long").alias(name) for name in SUMS[1:3]),
            *((F.col(name) / F.col("texts")).alias(name) for name in SUMS[3:]),
        )
    return docs.select(id_col, key.alias("key")).join(scores, "key").drop("key")


def _term(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for a pair that has a word without a number."""
    mixed = before.astype(np.uint64) * np.uint64(0x94D049BB133111EB) + word.astype(np.uint64)
    return (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)


def _steps(
    before: np.ndarray, word: np.ndarray, n: np.ndarray, of_word: np.ndarray, discounts: np.ndarray, given: np.ndarray, backoff: np.ndarray, total: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What words without a number, and pairs that have one, add to a score that took them for unseen, by sorted terms.

    A seen pair's step leads from the first word's backoff weight times the
    second word's probability to the pair's discounted relative count.  A word
    alone adds its count to both scores, and its own backoff weight, which
    the pair that it begins needs.
    """
    pair = word != OTHER
    kept = n * discounts[np.minimum(n, len(discounts)) - 1]
    lower = (of_word + 1) / total
    firsts, at = np.unique(before, return_inverse=True)
    count, all_kept, seen = (np.bincount(at, weights=np.where(pair, x, 0), minlength=len(firsts)) for x in (n, kept, lower))
    own_given = np.where(all_kept < count, count, count + 1)
    own_backoff = np.log10((1 - all_kept / own_given) / np.maximum(1 - seen, 1 / total))
    numbered = firsts >= 0
    own_given = np.where(numbered, given[np.maximum(firsts, 0)], np.log10(own_given))
    own_backoff = np.where(numbered, backoff[np.maximum(firsts, 0)], own_backoff)
    base = np.where(pair, 0, np.log10(n + 1))
    steps = np.where(pair, np.log10(kept) - own_given[at] - own_backoff[at] - np.log10(lower), own_backoff[at])
    terms = _term(before, word)
    order = np.argsort(terms)
    # An entry that no pair has keeps the arrays from being empty.
    return np.r_[terms[order], np.uint64(2**64 - 1)], np.r_[steps[order], 0], np.r_[base[order], 0]
