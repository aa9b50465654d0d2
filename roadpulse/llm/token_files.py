"""Token ids of a corpus in plain binary files, most frequent ids in the fewest bytes.

A file holds, little-endian: the mark ``RPTOKEN1``; the number of documents,
tokens and distinct ids (64-bit each); the distinct ids by falling frequency
in the file (32-bit); the documents' ids (64-bit) and token counts (64-bit);
one control byte for every four tokens; and the data bytes.  A token is
written as the place of its id in the frequency order, in one to four bytes,
and two bits of the control byte say how many.
"""

from __future__ import annotations

import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.storage import open_folder, small_batches, stored
from roadpulse.session import run_dir

MARK = b"RPTOKEN1"
FILE_TOKENS = 1_000_000
CACHED_WORDS = 300_000
PARTITION_BYTES = 32 << 20
NO_ID = np.iinfo(np.int64).min


def length_table() -> np.ndarray:
    """Byte lengths of the four values that each control byte describes."""
    return (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    longer = [values > most for most in (0xFF, 0xFFFF, 0xFFFFFF)]
    sizes = np.pad(sum(x.view(np.uint8) for x in longer), (0, -len(values) % 4))
    control = sizes[::4] | sizes[1::4] << 2 | sizes[2::4] << 4 | sizes[3::4] << 6
    used = [np.ones(len(values), dtype=bool), *(x for x in longer if x.any())]
    data = values.view(np.uint8).reshape(-1, 4)[:, : len(used)][np.stack(used, axis=1)]
    return control.tobytes(), data.tobytes()


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Values from their control and data bytes (``uint8`` arrays)."""
    sizes = length_table()[control].ravel()[:count]
    starts = np.cumsum(sizes) - sizes
    data = np.concatenate([data, np.zeros(4, dtype=np.uint8)])
    values = data[starts].astype(np.uint32)
    for more in (1, 2, 3):
        longer = np.flatnonzero(sizes > more)
        values[longer] |= data[starts[longer] + more].astype(np.uint32) << np.uint32(8 * more)
    return values


def to_file(doc_ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    """Content of one file."""
    counts = np.fromiter(map(len, tokens), dtype="<i8", count=len(tokens))
    flat = np.concatenate(tokens).astype(np.int64)
    frequency = np.bincount(flat)
    by_rank = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank = np.zeros(len(frequency), dtype=np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    ids = np.array([NO_ID if x is None else x for x in doc_ids], dtype="<i8")
    head = np.array([len(doc_ids), len(flat), len(by_rank)], dtype="<i8")
    return b"".join([MARK, head.tobytes(), by_rank.astype("<u4").tobytes(), ids.tobytes(), counts.tobytes(), *pack(rank[flat])])


def from_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, token counts and all token ids of a file."""
    if content[:8] != MARK:
        raise ValueError("not a token file")
    docs, tokens, distinct = np.frombuffer(content, "<i8", 3, 8).tolist()
    at = 32
    by_rank = np.frombuffer(content, "<u4", distinct, at)
    at += 4 * distinct
    ids, counts = np.frombuffer(content, "<i8", 2 * docs, at).reshape(2, docs)
    rest = np.frombuffer(content, np.uint8, offset=at + 16 * docs)
    controls = -(-tokens // 4)
    return ids, counts, by_rank[unpack(rest[:controls], rest[controls:], tokens)]


class WordTokenizer(dict):
    """A library tokenizer that is asked once for each distinct word.

    Maps what stands between two spaces, in UTF-8 and lower case, to its ids
    as bytes; entries are made when they are first looked up.

    Only for tokenizers that ignore case, drop white space between words and
    part letters from the punctuation after them, so that the pieces of a
    text don't influence each other.
    """

    # Western letters (in UTF-8) that no other character above ASCII follows, or all up to the next space.
    PIECE = re.compile(rb"(?:[a-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++(?![\x80-\xff])|\S+")
    WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+").fullmatch
    # Byte-level tokenizers write each byte as a character.  Second bytes of western letters stand for the small letter here;
    # three of those aren't written as the character of the same number.
    CHARACTERS = "".join({0x9F: "\u0141", 0xA0: "\u0142", 0xAD: "\u0143"}.get(x, chr(x)) for x in [*range(0x80), *range(0xA0, 0xBF), 0x9F, *range(0xA0, 0x100)])

    def __init__(self, definition: str):
        super().__init__()
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.plain = self.library.model.tokenize  # all that the library does with a single word in lower case, given as byte characters

    def __missing__(self, piece: bytes) -> bytes:
        if piece.isalpha() or self.WORD(piece):
            ids = [token.id for token in self.plain(charmap_decode(piece, "strict", self.CHARACTERS)[0])]
        elif len(parts := self.PIECE.findall(piece)) > 1:
            found = self[piece] = b"".join([self[part] for part in parts])
            return found
        else:
            ids = self.library.encode_batch_fast([piece.decode()], add_special_tokens=False)[0].ids
        found = self[piece] = array("I", ids).tobytes()
        return found

    def encode_batch(self, texts: list[str], end: int) -> list[np.ndarray]:
        if len(self) > CACHED_WORDS:
            self.clear()
        last = end.to_bytes(4, "little")
        return [np.frombuffer(b"".join([*map(self.__getitem__, text.encode().lower().split()), last]), dtype="<u4") for text in texts]


def write_tokens(docs: DataFrame, definition: str, end_id: int, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and write their ids to files in ascending order of document id.

    ``definition`` is the JSON of a library tokenizer.  Null and empty texts
    have only ``end_id``, which follows every document.  Null document ids
    come first, and rows that repeat an id all count.  Returns the list of
    files, ordered by ``part`` and ``number``: an attempt that failed may
    leave a file behind, but never one that is listed.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "token-files")
    shared = spark.sparkContext.broadcast(definition)
    files = "part int, number int, file string, docs long, tokens long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(shared.value)
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        part, number, ids, tokens, held = TaskContext.get().partitionId(), 0, [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"{part:06d}-{number:04d}-{uuid4().hex[:12]}.tokens"
            with system.open_output_stream(f"{path}/{name}") as out:
                out.write(to_file(ids, tokens))
            row = {"part": part, "number": number, "file": name, "docs": len(ids), "tokens": held}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("docs", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                tokens += tokenizer.encode_batch([x or "" for x in some["text"].to_pylist()], end_id)
                ids += some["id"].to_pylist()
                held = sum(map(len, tokens))
                if held >= FILE_TOKENS:
                    yield flush()
                    number, ids, tokens, held = number + 1, [], [], 0
        if ids:
            yield flush()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PARTITION_BYTES
    ordered = texts.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    with small_batches(spark):
        return stored(ordered.mapInArrow(write, files).withColumn("folder", F.lit(folder)), "token-index")


def read_tokens(files: DataFrame) -> DataFrame:
    """Documents of written files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before, and ``ids`` has the
    document's own as unsigned 32-bit integers in bytes.  One task reads one
    file at a time.
    """
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_folder(row["folder"])
                with system.open_input_stream(f"{path}/{row['file']}") as content:
                    ids, counts, tokens = from_file(content.read())
                ends = np.cumsum(counts)
                raw = tokens.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, mask=ids == NO_ID),
                        pa.array(ends - counts + row["first"]),
                        pa.array([raw[4 * (e - c) : 4 * e] for e, c in zip(ends.tolist(), counts.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")
