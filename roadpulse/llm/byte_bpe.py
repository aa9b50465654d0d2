"""Byte-level BPE encoding and decoding with a given rank file."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How texts are split before merging; white space is Unicode's White_Space property.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED = 200_000  # words and pieces that a task remembers between batches
TOGETHER = 64  # bytes up to which pieces are merged side by side
SIDE_BY_SIDE = 1 << 18  # bytes of the pieces that are merged at a time
NO_PAIR = 1 << 62


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of base64 text and a number."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece, joining the pair of lowest rank, leftmost first.

    The leaves of a segment tree are the byte positions.  A leaf holds the
    rank of the pair that starts there, together with its position, so that
    the root names the leftmost pair of lowest rank.  A merge changes three
    leaves at most: the pair's own, the neighbour before it, and the joined
    neighbour, which is no longer live.
    """
    n = len(piece)
    shift = n.bit_length()
    leaves = 1 << shift
    rank = ranks.get
    tree = [NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        if (found := rank(piece[i : i + 2])) is not None:
            tree[leaves + i] = found << shift | i
    for i in range(leaves - 1, 0, -1):
        one, two = tree[2 * i], tree[2 * i + 1]
        tree[i] = one if one < two else two
    after = list(range(1, n + 2))
    before = list(range(-1, n + 1))

    def put(position: int, value: int) -> None:
        at = leaves + position
        tree[at] = value
        while at > 1:
            other = tree[at ^ 1]
            if other < value:
                value = other
            at >>= 1
            if tree[at] == value:
                return
            tree[at] = value

    def pair(start: int) -> int:
        second = after[start]
        found = rank(piece[start : after[second]]) if second < n else None
        return NO_PAIR if found is None else found << shift | start

    while (best := tree[1]) != NO_PAIR:
        start = best & (leaves - 1)
        joined = after[start]
        after[start] = after[joined]
        before[after[joined]] = start
        put(joined, NO_PAIR)
        put(start, pair(start))
        if before[start] >= 0:
            put(before[start], pair(before[start]))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : after[start]]])
        start = after[start]
    return ids


class PairRanks:
    """The joined token of every pair of tokens, as sorted arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        find = ranks.get
        pairs = [
            (one << 32 | two, joined)
            for token, joined in ranks.items()
            for cut in range(1, len(token))
            if (one := find(token[:cut])) is not None and (two := find(token[cut:])) is not None
        ]
        found = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        found = found[np.argsort(found[:, 0])]
        self.pairs = np.append(found[:, 0], NO_PAIR)
        self.joined = np.append(found[:, 1], -1)
        self.single = np.array([find(bytes([i]), -1) for i in range(256)], dtype=np.int64)

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Joined tokens, or -1 where a pair is no token."""
        wanted = one << 32 | two
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.joined[at], -1)


def merge_together(pieces: list[bytes], leaves: int, joined: PairRanks) -> list[bytes]:
    """What ``merge`` does, for many pieces of up to ``leaves`` bytes at once.

    Each row holds one piece's segment tree.  In every round each piece that
    still has a pair to join takes one merge.
    """
    rows, width = len(pieces), leaves + 1
    raw = np.frombuffer(b"".join(x.ljust(leaves, b"\0") for x in pieces), dtype=np.uint8).reshape(rows, leaves)
    sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=rows)
    ids = np.full((rows, width), -1, dtype=np.int64)
    ids[:, :leaves] = np.where(np.arange(leaves) < sizes[:, None], joined.single[raw], -1)
    first = np.where(ids[:, 1:] >= 0, joined(ids[:, :-1], np.maximum(ids[:, 1:], 0)), -1)
    tree = np.full((rows, 2 * leaves), NO_PAIR, dtype=np.int64)
    tree[:, leaves:] = np.where(first >= 0, first * leaves + np.arange(leaves), NO_PAIR)
    level = leaves
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    tree, ids = tree.ravel(), ids.ravel()
    after = np.minimum(np.tile(np.arange(1, width + 1), rows), np.repeat(sizes, width))
    before = np.tile(np.arange(-1, width - 1), rows)

    def put(tops: np.ndarray, position: np.ndarray, value: np.ndarray) -> None:
        at = leaves + position
        tree[tops + at] = value
        while at[0] > 1:
            at >>= 1
            tree[tops + at] = np.minimum(tree[tops + 2 * at], tree[tops + 2 * at + 1])

    def pairs(lines: np.ndarray, start: np.ndarray) -> np.ndarray:
        second = ids[lines + after[lines + start]]
        found = np.where(second >= 0, joined(ids[lines + start], np.maximum(second, 0)), -1)
        return np.where(found >= 0, found * leaves + start, NO_PAIR)

    live = np.arange(rows)
    while len(live := live[tree[live * 2 * leaves + 1] != NO_PAIR]):
        tops, lines = live * 2 * leaves, live * width
        best = tree[tops + 1]
        start = best % leaves
        gone = after[lines + start]
        following = after[lines + gone]
        ids[lines + start] = best // leaves
        ids[lines + gone] = -1
        after[lines + start] = following
        before[lines + following] = start
        previous = before[lines + start]
        some = np.flatnonzero(previous >= 0)
        changed = np.concatenate([start, previous[some]])
        ranked = pairs(np.concatenate([lines, lines[some]]), changed)
        put(np.concatenate([tops, tops, tops[some]]), np.concatenate([gone, changed]), np.concatenate([np.full(len(live), NO_PAIR), ranked]))
    ids = ids.reshape(rows, width)
    kept = ids >= 0
    flat, ends = ids[kept].astype("<i4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
    return [flat[i:j] for i, j in zip([0, *ends], ends)]


class Encoder:
    """Encodes batches of whole texts, remembering the ids of words it has seen as packed 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.joined = ranks, PairRanks(ranks)
        exact = pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self.split = regex.compile(exact).findall
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.open: set[str] = set()

    def _learn_pieces(self, pieces: set[str]) -> None:
        by_size: dict[int, list[str]] = {}
        for piece in pieces.difference(self.pieces):
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                self.pieces[piece] = whole.to_bytes(4, "little")
            elif len(raw) > TOGETHER:
                self.pieces[piece] = np.array(merge(raw, self.ranks), dtype="<i4").tobytes()
            else:
                by_size.setdefault(max(4, 1 << (len(raw) - 1).bit_length()), []).append(piece)
        for leaves, group in by_size.items():
            rows = SIDE_BY_SIDE // leaves
            for start in range(0, len(group), rows):
                part = group[start : start + rows]
                self.pieces.update(zip(part, merge_together([x.encode() for x in part], leaves, self.joined)))

    def _learn_words(self, words: set[str]) -> None:
        """Words are kept without the space before them; those in ``open`` end in white space or are empty.

        The others are split as one text, in which a piece with a space before it starts the next word.
        """
        fresh = words.difference(self.words)
        ajar = [word for word in fresh if not word or word[-1].isspace()]
        self.open.update(ajar)
        whole = list(fresh.difference(ajar))
        pieces = self.split("".join(" " + word for word in whole))
        apart = [self.split(" " + word) for word in ajar]
        self._learn_pieces(set(pieces).union(*apart))
        ids = self.pieces.__getitem__
        bounds = [at for at, piece in enumerate(pieces) if piece[0] == " "] + [len(pieces)]
        found = list(map(ids, pieces))
        for word, start, end in zip(whole, bounds[:-1], bounds[1:], strict=True):
            self.words[word] = found[start] if end == start + 1 else b"".join(found[start:end])
        for word, parts in zip(ajar, apart):
            self.words[word] = b"".join(map(ids, parts))

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.

        The split pattern never joins a space to what stands before it, unless
        that is white space too.  So a text is cut before its spaces and its
        words are looked up; a text where white space stands before a space or
        at the end is split as a whole.
        """
        if len(self.words) > CACHED or len(self.pieces) > CACHED:
            self.words.clear()
            self.pieces.clear()
            self.open.clear()
        cut = [text.split(" ") for text in texts]
        self._learn_words({word for words in cut for word in words[1:]})
        found = []
        for text, (first, *words) in zip(texts, cut):
            if first and not first[-1].isspace() and self.open.isdisjoint(words):
                pieces, known = self.split(first), map(self.words.__getitem__, words)
            else:
                pieces, known = self.split(text), ()
            self._learn_pieces(set(pieces))
            found.append(np.frombuffer(b"".join(chain(map(self.pieces.__getitem__, pieces), known)), dtype="<i4"))
        return found


def slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[list[str]]:
    """The texts of a batch in lists of about ``size`` characters, nulls as empty texts."""
    part, held = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        held += len(part[-1])
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def encode(spark: SparkSession, text: str | Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Column of token ids (``array<int>``) of a text column; a null text counts as empty.

    ``rank_file`` is the content of a ``.tiktoken`` file.  Special tokens
    have no meaning in the text.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(read_ranks(shared.value), pattern)
        for texts in batches:
            ids = [x for part in slices(texts) for x in encoder.encode_batch(part)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.zeros(0, dtype=np.int32)])))

    of_batches.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of_batches, "array<int>")(text)


def decode(spark: SparkSession, ids: str | Column, rank_file: bytes) -> Column:
    """Column of the bytes that token ids stand for; a null list gives null, an unknown id fails the job."""
    shared = spark.sparkContext.broadcast(rank_file)

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: raw for raw, rank in read_ranks(shared.value).items()}
        table = pa.array([token.get(rank) for rank in range(max(token, default=-1) + 1)], type=pa.binary())
        for lists in batches:
            tokens = table.take(lists.flatten())
            if tokens.null_count:
                raise ValueError("a list holds an id that is no token")
            # The bytes of all tokens stand in a row already, so a text needs only its start and end.
            _, places, raw = tokens.buffers()
            starts = np.frombuffer(places, dtype=np.int32) if places else np.zeros(1, dtype=np.int32)
            counts = lists.value_lengths().fill_null(0).to_numpy()
            ends = starts[tokens.offset + np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
            texts = pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), raw])
            yield pc.if_else(lists.is_valid(), texts, None) if lists.null_count else texts

    of_batches.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of_batches, "binary")(ids)
