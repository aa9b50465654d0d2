"""Exact top-k search by inner product: a stored index of ball trees, searched by branch and bound."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import open_folder, stored
from roadpulse.session import run_dir

LEAF = 256
SHARD_ROWS = 16_384
BLOCK_ROWS = 2_048
PIVOTS = 64
SHARDS_AT_ONCE = 1_024
NOTHING = np.iinfo(np.int64).min
FOUND = pa.schema([("query_id", pa.int64()), ("rank", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
SHARD = pa.schema([("dim", pa.int32()), ("file", pa.string()), ("center", pa.list_(pa.float64())), ("radius", pa.float64())])


class BallTree(NamedTuple):
    """Balls around halves of the vectors, split along the widest dimension.

    Each node covers the vectors from ``start`` to ``stop``.  Its first half
    is the next node and its second half the node in ``second``, which is 0
    for leaves.
    """

    ids: np.ndarray
    vectors: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    second: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        order, nodes = np.arange(len(ids)), []

        def add(start: int, stop: int) -> int:
            own = vectors[order[start:stop]].astype(np.float64)
            center = own.mean(axis=0)
            at = len(nodes)
            nodes.append([center, np.sqrt(((own - center) ** 2).sum(axis=1).max()), start, stop, 0])
            if len(own) > LEAF and len(center):
                order[start:stop] = order[start:stop][np.argsort(own[:, np.argmax(own.var(axis=0))], kind="stable")]
                half = (start + stop) // 2
                add(start, half)
                nodes[at][4] = add(half, stop)
            return at

        add(0, len(ids))
        low, high = vectors.min(initial=0), vectors.max(initial=0)
        narrow = next(kind for kind in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max)
        return cls(ids[order], vectors[order].astype(narrow), *map(np.array, zip(*nodes)))

    def to_bytes(self) -> bytes:
        out = BytesIO()
        np.savez(out, **self._asdict())
        return out.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> BallTree:
        with np.load(BytesIO(content)) as arrays:
            return cls(**arrays)


class Best:
    """The ``k`` best vectors that each query of a block has met so far; missing places have the lowest score."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.floats = query_ids, queries, queries.astype(np.float64)
        self.lengths = np.sqrt((self.floats**2).sum(axis=1))
        self.scores = np.full((len(queries), k), NOTHING)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bounds(self, centers: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """What no product of a query with a vector in a ball exceeds: one row per query, one column per ball."""
        bound = self.floats @ centers.T + self.lengths[:, None] * radii
        return bound + 1e-6 + 1e-9 * np.abs(bound)

    def search(self, tree: BallTree) -> None:
        """Take in what a tree has to offer.

        Nodes wait in the order of their upper bound.  A node is opened only
        for queries whose kth score so far its bound still reaches.
        """
        bounds = self.bounds(tree.center, tree.radius)
        waiting = [(0.0, 0)]
        while waiting:
            _, node = heapq.heappop(waiting)
            asking = np.flatnonzero(bounds[:, node] >= self.scores[:, -1])
            if not len(asking):
                continue
            if tree.second[node]:
                for child in (node + 1, int(tree.second[node])):
                    heapq.heappush(waiting, (-float(bounds[asking, child].max()), child))
            else:
                self._compare(asking, tree.ids[tree.start[node] : tree.stop[node]], tree.vectors[tree.start[node] : tree.stop[node]])

    def _products(self, asking: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Exact integer products: by floating point where every partial sum stays below 2^53."""
        asked, others = self.floats[asking], vectors.astype(np.float64)
        if np.abs(asked).max(initial=0) * np.abs(others).max(initial=0) * asked.shape[1] < 2**53:
            return (asked @ others.T).astype(np.int64)
        return self.queries[asking] @ vectors.T.astype(np.int64)

    def _compare(self, asking: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        new = self._products(asking, vectors)
        new[ids == self.query_ids[asking, None]] = NOTHING
        some = np.flatnonzero(((new >= self.scores[asking, -1:]) & (new > NOTHING)).any(axis=1))
        at = asking[some]
        scores = np.concatenate([self.scores[at], new[some]], axis=1)
        found = np.concatenate([self.ids[at], np.broadcast_to(ids, (len(at), len(ids)))], axis=1)
        order = np.lexsort((found, ~scores), axis=1)[:, : self.scores.shape[1]]  # ~ turns the order around and can't overflow
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)

    def to_batch(self) -> pa.RecordBatch:
        hit = self.scores > NOTHING
        ranks = np.broadcast_to(np.arange(1, hit.shape[1] + 1, dtype=np.int32), hit.shape)
        return pa.RecordBatch.from_arrays([np.repeat(self.query_ids, hit.sum(axis=1)), ranks[hit], self.ids[hit], self.scores[hit]], schema=FOUND)


def _packs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of at most ``size`` neighbouring rows whose vectors have equal lengths."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        ids, lengths = batch["id"].to_numpy(), pc.list_value_length(batch["vector"]).to_numpy()
        flat = batch["vector"].flatten().to_numpy()
        for dim in np.unique(lengths).tolist():
            own = lengths == dim
            held.setdefault(dim, []).append((ids[own], flat[np.repeat(own, lengths)].reshape(own.sum(), dim)))
            if sum(len(x) for x, _ in held[dim]) >= size:
                all_ids, vectors = map(np.concatenate, zip(*held[dim]))
                full = len(all_ids) // size * size
                for start in range(0, full, size):
                    yield all_ids[start : start + size], vectors[start : start + size]
                held[dim] = [(all_ids[full:], vectors[full:])]
    for parts in held.values():
        all_ids, vectors = map(np.concatenate, zip(*parts))
        if len(all_ids):
            yield all_ids, vectors


def _nearest(pivots: list[np.ndarray]) -> Column:
    """Number of the pivot closest to ``vector``, 0 if none has its length."""

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        found, lengths = np.zeros(len(vectors), dtype=np.int32), vectors.map(len).to_numpy()
        for dim in {len(pivot) for pivot in pivots}.intersection(lengths.tolist()):
            numbers = np.array([i for i, pivot in enumerate(pivots) if len(pivot) == dim])
            own = np.stack([pivots[i] for i in numbers])
            distances = (own**2).sum(axis=1) - 2 * np.stack(vectors[lengths == dim]).astype(np.float64) @ own.T
            found[lengths == dim] = numbers[distances.argmin(axis=1)]
        return pd.Series(found)

    return nearest("vector")


def _together(rows: DataFrame, pivots: list[np.ndarray], parts: int) -> DataFrame:
    """Different rows, those near the same pivot next to each other, in parts of about equal size."""
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    placed = stored(rows.where(usable).select("id", "vector", _nearest(pivots).alias("near")), "placed")
    # The rows of a crowded pivot are spread by id; copies of a row still meet.
    return placed.repartitionByRange(parts, "near", "id").dropDuplicates(["near", "id", "vector"]).sortWithinPartitions("near", "id")


def write_index(vectors: DataFrame, folder: str | None = None) -> str:
    """Store ball trees over all vectors and return their folder.

    ``vectors`` has ``id`` (long) and ``vector`` (longs); null ids, null
    vectors and vectors with null components take no part, and copies of a row count once.
    Vectors near the same one of 64 pivots, a sample of the
    rows, share shards of 16,384, so that searches can skip whole shards.
    The pivots only sort: every vector is in a tree.  A tree is a file, and
    ``index`` in the folder is the table of their outermost balls.  An attempt
    that failed may leave a file behind, but never one that is listed.
    """
    folder = folder or run_dir(vectors.sparkSession, "ball-trees")
    sample = vectors.where(F.col("vector").isNotNull()).orderBy(F.xxhash64("id"), "id").limit(PIVOTS)
    pivots = [np.array(row["vector"], dtype=np.float64) for row in sample.collect() if None not in row["vector"]]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        for ids, own in _packs(batches, SHARD_ROWS):
            tree, name = BallTree.build(ids, own), f"{uuid4().hex}.tree"
            with system.open_output_stream(f"{path}/{name}") as out:
                out.write(tree.to_bytes())
            yield pa.RecordBatch.from_pylist([{"dim": own.shape[1], "file": name, "center": tree.center[0], "radius": tree.radius[0]}], schema=SHARD)

    parts = 1 + vectors.count() // (4 * SHARD_ROWS)
    shards = stored(_together(vectors, pivots, parts).select("id", "vector").mapInArrow(write, "dim int, file string, center array<double>, radius double"), "shards")
    shards.repartition(1 + shards.count() // SHARDS_AT_ONCE).write.parquet(f"{folder}/index")
    return folder


def search_index(folder: str, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` best vectors of a stored index by inner product, ties to the smaller id.

    ``queries`` has the columns of the indexed table, and the same rows take
    no part.  Queries meet only vectors of their own length and never find
    their own id.  Products must fit into 64 bits.  If an id has several
    different vectors, each counts: as a result it takes a rank of its own, and as a
    query it has results of its own.

    A task takes a block of similar queries through the shards, the most
    promising first, and carries their kth scores along.  A shard that can't
    reach them any more is not read.  Returns ``query_id, rank, vec_id,
    score``, and all rows a query can find where they are fewer than ``k``.
    """
    spark = queries.sparkSession
    first = spark.read.parquet(f"{folder}/index").orderBy("file").limit(PIVOTS).select("center").collect()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        index = ds.dataset(f"{path}/index", schema=SHARD, filesystem=system, format="parquet")
        for query_ids, own in _packs(batches, BLOCK_ROWS):
            best = Best(query_ids, own, k)
            for shards in index.to_batches(filter=ds.field("dim") == own.shape[1], batch_size=SHARDS_AT_ONCE):
                if not shards.num_rows:
                    continue
                centers = shards["center"].flatten().to_numpy().reshape(shards.num_rows, own.shape[1])
                bounds = best.bounds(centers, shards["radius"].to_numpy())
                for shard in np.argsort(-bounds.max(axis=0)).tolist():
                    if (bounds[:, shard] >= best.scores[:, -1]).any():
                        with system.open_input_stream(f"{path}/{shards['file'][shard]}") as content:
                            best.search(BallTree.from_bytes(content.read()))
            yield best.to_batch()

    count = queries.count()
    parts = max(1 + count // BLOCK_ROWS, min(spark.sparkContext.defaultParallelism, 1 + count // LEAF))
    blocks = _together(queries, [np.array(row["center"]) for row in first], parts)
    return blocks.select("id", "vector").mapInArrow(search, "query_id long, rank int, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Index ``vectors`` and search them for ``queries``; see ``write_index`` and ``search_index``."""
    return search_index(write_index(vectors), queries, k)
