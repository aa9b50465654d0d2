"""SentencePiece BPE encoding and decoding with a given model file.

The model's own library reads the file and normalises texts; merging is done
here, for all new words of a batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadpulse.llm.byte_bpe import slices

SPACE = "▁"  # stands for a space in pieces
CACHED_WORDS = 200_000
NO_PAIR = np.iinfo(np.int64).max


class PieceModel:
    """A model's pieces, and the piece that each pair of symbols joins to, as arrays.

    A symbol is a piece's id, or for a character that isn't a piece its code
    point plus the number of pieces.  Ranks order pairs by falling score.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.pieces = {self.library.id_to_piece(i): i for i in range(size) if not special[i]}
        self.bytes = np.array([self.library.piece_to_id(f"<0x{i:02X}>") for i in range(256)], dtype=np.int32)
        if not all(self.library.is_byte(int(i)) for i in self.bytes) or any(map(self.library.is_unused, range(size))):
            raise ValueError("the model needs a piece for every byte and no unused pieces")
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces):
            raise ValueError("a piece goes on over a space, so words can't be encoded one by one")
        self.size = size
        self.symbols = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        order = {score: rank for rank, score in enumerate(sorted({-self.library.get_score(i) for i in self.pieces.values()}))}
        ranks = np.array([order.get(-self.library.get_score(i), 0) for i in range(size)], dtype=np.int64)
        pairs = []
        for piece, joined in self.pieces.items():
            for cut in range(1, len(piece)):
                one, two = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if one is not None and two is not None:
                    pairs.append((one << 32 | two, joined))
        table = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        table = table[np.argsort(table[:, 0])]
        self.pairs, self.joined = np.append(table[:, 0], NO_PAIR), np.append(table[:, 1], 0)
        self.ranks = np.append(ranks[table[:, 1]], NO_PAIR >> 32)
        # A piece is steady if all that it can join to ranks behind it, so that its merges don't get in each other's way.
        self.steady = np.ones(size, dtype=bool)
        for half in (table[:, 0] >> 32, table[:, 0] & 0xFFFFFFFF):
            early = (half < size) & (self.ranks[:-1] <= ranks[np.minimum(half, size - 1)])
            self.steady[half[early]] = False

    def _symbol(self, text: str) -> int | None:
        return self.pieces.get(text, self.size + ord(text) if len(text) == 1 else None)

    def find(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Places of pairs in the table; its last entry is for pairs that don't join."""
        wanted = one << 32 | two
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, at, len(self.pairs) - 1)


def merge_words(words: list[str], model: PieceModel) -> list[bytes]:
    """Piece ids of normalised, non-empty words as packed 32-bit integers.

    All words' symbols stand in one array.  In every round each word joins its
    pair of lowest rank, the leftmost first, and at once all equal pairs that
    don't overlap with it where the joined piece is steady.  The arrays are
    then compacted, and words without a pair leave them.
    """
    symbols = model.symbols[np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.full(len(symbols), len(model.pairs) - 1)
    inside = np.flatnonzero(word[:-1] == word[1:])
    place[inside] = model.find(symbols[inside], symbols[inside + 1])
    done_symbols, done_words = [], []
    while len(symbols):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        rank = model.ranks[place]
        lowest = np.minimum.reduceat(rank, first)
        of_word = np.cumsum(np.diff(word, prepend=word[0]) != 0)
        live = (lowest < model.ranks[-1])[of_word]
        if not live.all():
            done_symbols.append(symbols[~live])
            done_words.append(word[~live])
            symbols, word, place, rank, best = symbols[live], word[live], place[live], rank[live], lowest[of_word][live]
            if not len(symbols):
                break
        else:
            best = lowest[of_word]
        chosen = np.flatnonzero(rank == best)
        leftmost = np.diff(word[chosen], prepend=-1) != 0
        # In a run of overlapping pairs every second one joins, counted from the left.
        run = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
        odd = (np.arange(len(chosen)) - np.repeat(run, np.diff(run, append=len(chosen)))) % 2 == 1
        into = model.joined[place[chosen]]
        chosen = chosen[leftmost | (model.steady[into] & ~odd)]
        symbols[chosen] = model.joined[place[chosen]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[chosen + 1] = False
        moved = np.cumsum(keep)[chosen] - 1
        symbols, word, place = symbols[keep], word[keep], place[keep]
        beside = np.zeros(len(symbols) + 1, dtype=bool)
        beside[moved] = beside[moved - 1] = True  # the entry past the end takes what precedes the first symbol
        changed = np.flatnonzero(beside[:-1])
        place[changed] = len(model.pairs) - 1
        if changed[-1] == len(symbols) - 1:
            changed = changed[:-1]
        changed = changed[word[changed] == word[changed + 1]]
        place[changed] = model.find(symbols[changed], symbols[changed + 1])
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    symbols, word = symbols[order], word[order]
    other = np.flatnonzero(symbols >= model.size)
    if len(other):
        symbols, word = _as_bytes(symbols, word, other, model)
    ends = (4 * np.searchsorted(word, np.arange(len(words)), side="right")).tolist()
    raw = symbols.astype("<i4").tobytes()
    return [raw[i:j] for i, j in zip([0, *ends], ends)]


def _as_bytes(symbols: np.ndarray, word: np.ndarray, other: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that aren't pieces by the pieces of their UTF-8 bytes."""
    encoded = [chr(x).encode() for x in (symbols[other] - model.size).tolist()]
    times = np.ones(len(symbols), dtype=np.int64)
    times[other] = [len(x) for x in encoded]
    starts = np.repeat(np.cumsum(times)[other] - times[other], times[other])
    within = np.arange(len(starts)) - np.repeat(np.cumsum(times[other]) - times[other], times[other])
    found = np.repeat(symbols, times)
    found[starts + within] = model.bytes[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    return found, np.repeat(word, times)


class PieceEncoder:
    """Encodes batches of whole texts, remembering the ids of words it has seen."""

    # Texts are cut before spaces and, unless a piece joins them, between western letters and marks and around line ends.
    WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
    SHORT_WORD = re.compile(f"{SPACE}*[a-zA-ZÀ-ɏ]+(?=[.,;:!?\\n])|{SPACE}+[^{SPACE}\\n]*|[^{SPACE}\\n]+|\\n+")
    JOINED = re.compile(r"[a-zA-ZÀ-ɏ][.,;:!?]|\n")

    def __init__(self, model: bytes):
        self.model = PieceModel(model)
        self.split = (self.WORD if any(map(self.JOINED.search, self.model.pieces)) else self.SHORT_WORD).findall
        self.known: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = list(map(self.split, self.model.library.normalize(texts)))
        fresh = list(set().union(*words).difference(self.known))
        if fresh:
            self.known.update(zip(fresh, merge_words(fresh, self.model)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, x)), dtype="<i4") for x in words]


def encode(spark: SparkSession, text: str | Column, model_file: bytes) -> Column:
    """Column of piece ids (``array<int>``) of whole texts, without begin or end ids.

    Null and empty texts give no ids.  ``model_file`` is the content of a
    ``.model`` file of type BPE with a piece for every byte.
    """
    shared = spark.sparkContext.broadcast(model_file)

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(shared.value)
        for texts in batches:
            ids = [x for part in slices(texts) for x in encoder.encode_batch(part)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.zeros(0, dtype=np.int32)])))

    of_batches.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of_batches, "array<int>")(text)


class PieceDecoder:
    """Texts of id lists, by a table of each piece's bytes."""

    ODD_BYTE = re.compile("[\udc80-\udcff]")

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        self.begins_with_space = library.normalize("x").startswith(SPACE)
        size = range(library.get_piece_size())
        self.table = [self._content(library, i) for i in size]
        self.silent = set(filter(library.is_control, size))
        self.spaced = {i for i in size if library.id_to_piece(i).startswith(SPACE)}

    @staticmethod
    def _content(library: SentencePieceProcessor, i: int) -> bytes:
        if library.is_control(i):
            return b""
        if library.is_unknown(i):
            return library.decode([i]).encode()
        piece = library.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if library.is_byte(i) else piece.replace(SPACE, " ").encode()

    def decode(self, ids: list[int]) -> str:
        raw = b"".join(map(self.table.__getitem__, ids))
        if self.begins_with_space and next((i for i in ids if i not in self.silent), None) in self.spaced:
            raw = raw[1:]
        return self.ODD_BYTE.sub("�", raw.decode(errors="surrogateescape"))


def decode(spark: SparkSession, ids: str | Column, model_file: bytes) -> Column:
    """Column of the texts that piece ids stand for; a null list gives null, an unknown id fails the job."""
    shared = spark.sparkContext.broadcast(model_file)

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(shared.value)
        for lists in batches:
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts = (decoder.decode(ids[i:j].tolist()) for i, j in zip(ends[:-1], ends[1:]))
            yield pa.array((text if valid else None for text, valid in zip(texts, lists.is_valid().to_pylist())), type=pa.string())

    of_batches.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of_batches, "string")(ids)
