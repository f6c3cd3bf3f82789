"""Exact search for the vectors of highest inner product.

Candidates lie in shards, each searched through a ball tree: a node's vectors
lie in a ball, and no inner product with a query can exceed that with the
centre by more than the query's length times the radius. Nodes are visited in
order of this bound and left out once it falls below the query's k-th score so
far. One shard is searched first, and its k-th scores go with the queries to
all other shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from alertlake.llm.batches import saved

LEAF = 512
#: Vectors in a shard, and queries in a block.
SHARD, BLOCK = 16_384, 2_048

LOWEST = -(2**62)

PACKED = "number bigint, width int, ids binary, vectors binary"
FOUND = "number bigint, least binary, query_id array<bigint>, vec_id array<bigint>, score array<bigint>"


FOUND_TYPES = [pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * 3]


class BallTree:
    """A tree over the rows of ``vectors``: nodes are (centre, radius, rows or
    None, children)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> tuple:
        own = self.vectors[rows].astype(np.float64)
        centre = own.mean(axis=0)
        radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
        if len(rows) <= LEAF or radius == 0:
            return centre, radius, rows, ()
        # Split along the line between two far points.
        far = own[((own - centre) ** 2).sum(axis=1).argmax()]
        other = own[((own - far) ** 2).sum(axis=1).argmax()]
        order = np.argsort(own @ (far - other), kind="stable")
        half = len(rows) // 2
        return centre, radius, None, (self._build(rows[order[:half]]), self._build(rows[order[half:]]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """For each query its ``k`` best vectors here that reach the score
        ``least``, as columns (query number, id, score), ties to smaller ids;
        and each query's k-th score, or else ``least``. Vectors with the
        query's own id take no part."""
        exact = queries.astype(np.float64) if self._fits(queries) else queries
        vectors = self.vectors.astype(exact.dtype)
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        least = least.copy()
        best = [np.empty(0, np.int64)] * 3

        def bounds(node: tuple, rows: np.ndarray) -> np.ndarray:
            centre, reach = queries[rows].astype(np.float64) @ node[0], lengths[rows] * node[1]
            return centre + reach + (np.abs(centre) + reach) * 1e-9 + 1e-3  # above any rounding

        def visit(node: tuple, rows: np.ndarray) -> None:
            nonlocal best
            if not len(rows):
                return
            if node[2] is None:
                ordered = sorted(((bounds(child, rows), child) for child in node[3]), key=lambda x: -x[0].sum())
                for bound, child in ordered:
                    visit(child, rows[bound >= least[rows]])
                return
            step = max(1, (1 << 22) // len(node[2]))
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                scores = (exact[part] @ vectors[node[2]].T).astype(np.int64)
                q, v = np.nonzero((scores >= least[part][:, None]) & (self.ids[node[2]] != query_ids[part][:, None]))
                found = part[q], self.ids[node[2]][v], scores[q, v]
                touched = np.isin(best[0], part)
                merged = [np.concatenate([b[touched], f]) for b, f in zip(best, found)]
                order = np.lexsort((merged[1], -merged[2], merged[0]))
                merged = [m[order] for m in merged]
                firsts = np.searchsorted(merged[0], merged[0])
                place = np.arange(len(firsts)) - firsts
                full = place == k - 1
                least[merged[0][full]] = merged[2][full]
                best = [np.concatenate([b[~touched], m[place < k]]) for b, m in zip(best, merged)]

        visit(self.root, np.arange(len(query_ids)))
        return best, least

    def _fits(self, queries: np.ndarray) -> bool:
        """Whether float64 holds all inner products exactly."""
        most = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (queries, self.vectors)]
        return most[0] * most[1] * queries.shape[1] < 2**53


def pack_vectors(rows: DataFrame, size: int) -> DataFrame:
    """Vectors of equal length in matrices of up to ``size`` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list] = {}
        made = 0

        def matrix(width: int) -> pa.RecordBatch:
            nonlocal made
            ids, vectors = zip(*kept.pop(width))
            made += 1
            values = [[(TaskContext.get().partitionId() << 32) + made], [width], [np.concatenate(ids).tobytes()], [np.concatenate(vectors).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], ["number", "width", "ids", "vectors"])

        for batch in batches:
            lists, ids = batch.column("vector"), batch.column("vec_id").to_numpy()
            starts, widths = lists.offsets.to_numpy()[:-1], np.diff(lists.offsets.to_numpy())
            flat = lists.values.to_numpy(zero_copy_only=False)
            for width in np.unique(widths).tolist():
                own = np.flatnonzero(widths == width)
                vectors = flat[starts[own][:, None] + np.arange(width)].astype(np.int64)
                for at in range(0, len(own), size):
                    kept.setdefault(width, []).append((ids[own[at : at + size]], vectors[at : at + size]))
                    if sum(len(x[0]) for x in kept[width]) >= size:
                        yield matrix(width)
        for width in list(kept):
            yield matrix(width)

    return saved(rows.select("vec_id", "vector").mapInArrow(pack, PACKED), "vectors")


def search_vectors(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates of highest inner product for every query.

    Both tables have ``vec_id`` (not NULL) and ``vector``, an array of bigint.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``, a query's own id takes no part, and vectors of
    another length than the query's don't either. Rows whose vector is NULL or
    holds NULL take no part.
    """
    whole = "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    shards = pack_vectors(candidates.where(whole), SHARD).withColumnsRenamed({"number": "shard"})
    blocks = pack_vectors(queries.where(whole), BLOCK).withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tree = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if known != row["shard"]:
                    ids = np.frombuffer(row["ids"], np.int64)
                    known, tree = row["shard"], BallTree(ids, np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1))
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                least = np.frombuffer(row["least"], np.int64) if row["least"] else np.full(len(query_ids), LOWEST)
                vectors = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)
                (number, ids, scores), least = tree.search(query_ids, vectors, k, least)
                values = [row["number"]], [least.tobytes()], [query_ids[number]], [ids], [scores]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, FOUND_TYPES)], ["number", "least", "query_id", "vec_id", "score"])

    first = shards.groupBy("width").agg(F.min("shard").alias("first"))
    shards = shards.join(first, "width")
    begun = shards.where("shard = first").join(blocks.withColumn("least", F.lit(None).cast("binary")), "width")
    begun = saved(begun.mapInArrow(search, FOUND), "vectors")

    # Every block goes to every other shard; slots spread the shards over tasks.
    slots = max(1, shards.count())
    others = shards.where("shard != first").withColumn("slot", F.pmod(F.xxhash64("shard"), F.lit(slots)))
    dealt = blocks.join(begun.select("number", "least"), "number").withColumn("slot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slots - 1).cast("bigint"))))
    rest = others.join(dealt, ["width", "slot"]).mapInArrow(search, FOUND)

    found = begun.unionByName(rest).select(F.explode(F.arrays_zip("query_id", "vec_id", "score")).alias("found")).select("found.*")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
