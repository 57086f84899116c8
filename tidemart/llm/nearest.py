"""Nearest vectors by counting collisions in sorted projections.

The rows of a block of vectors are projected onto a few orthogonal directions,
and each direction keeps its values as one sorted array. A search opens a window
around the query's own value in every array. Vectors that lie in enough of the
windows at once are compared exactly, and the windows widen, as if the vectors
had been hashed anew with wider buckets, until they match the distance of the
worst neighbour found. No vector is ever filed under fixed buckets, so none is
lost at a bucket's edge.

Largest inner products are sought, so vectors are first lifted onto a sphere by
one more component; there the nearest vector has the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb, erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.components import stored
from tidemart.llm.vectors import matrix, usable

DIRECTIONS = 64
WIDTH = 2.2  # of half a window, in standard deviations of a neighbour's offset
MISSED = 0.1  # chance that a vector at the searched distance is not compared
BLOCK_ROWS = 8192
QUERY_BYTES = 32 << 20
SMALLEST, GROWTH = 1.1, 2.0  # distances on the unit sphere


def directions(length: int, seed: int = 5) -> np.ndarray:
    """Orthogonal unit vectors for lifted vectors, as columns."""
    full = np.linalg.qr(np.random.default_rng(seed).standard_normal((length + 1, length + 1)))[0]
    return full[:, :DIRECTIONS]


def collisions_needed(count: int) -> int:
    """Windows out of ``count`` in which a neighbour lies but for the accepted chance."""
    inside = erf(WIDTH / 2 ** 0.5)
    chance = 0.0
    for hits in range(count + 1):
        chance += comb(count, hits) * inside ** hits * (1 - inside) ** (count - hits)
        if chance > MISSED:
            return max(1, hits)
    return count


@dataclass
class Queries:
    """Vectors to search for, with their norms and their places in every direction."""

    keys: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> Queries:
        norms = np.sqrt((vectors ** 2).sum(1))
        return cls(keys, vectors, norms, vectors / norms[:, None] @ axes[:-1])


class SortedProjections:
    """A block of vectors behind its sorted arrays."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> None:
        norms = np.sqrt((vectors ** 2).sum(1))
        self.keys, self.vectors, self.radius = keys, vectors, norms.max()
        height = np.sqrt(np.maximum(self.radius ** 2 - norms ** 2, 0))
        values = (np.column_stack((vectors, height)) / self.radius @ axes).T
        self.order = values.argsort(1)
        self.values = np.take_along_axis(values, self.order, 1)
        self.spare = len(values) - collisions_needed(len(values))
        self.unit = WIDTH / len(axes) ** 0.5

    def colliding(self, low: list[int], high: list[int]) -> np.ndarray:
        """Rows that lie in enough of the windows, given as places in the sorted arrays."""
        rows = len(self.keys)
        if sum(high) - sum(low) > rows * len(low) / 2:  # fewer marks to set outside the windows
            parts = [o[:a] for o, a in zip(self.order, low, strict=True)] + [
                o[b:] for o, b in zip(self.order, high, strict=True)]
            return np.flatnonzero(np.bincount(np.concatenate(parts), minlength=rows) <= self.spare)
        parts = [o[a:b] for o, a, b in zip(self.order, low, high, strict=True)]
        return np.flatnonzero(np.bincount(np.concatenate(parts), minlength=rows) >= len(low) - self.spare)

    def search(self, queries: Queries, best: list[tuple[np.ndarray, np.ndarray]], k: int) -> None:
        """Merge this block's neighbours into ``best``, each query's (keys, scores) so far, best first."""
        before = list(best)
        scale = queries.norms * self.radius

        def distance(i: int) -> float:
            """Distance of the worst neighbour kept, the greatest there is while some are wanting."""
            worst = best[i][1][k - 1:]
            return np.sqrt(max(0.0, 2 - 2 * worst[0] / scale[i])) if len(worst) else 2.0
        reach = np.array([distance(i) for i in range(len(best))])
        reach[reach == 2] = SMALLEST
        active = np.arange(len(best))
        while len(active):
            half = reach[active] * self.unit * (1 + 1e-9) + 1e-12
            at = queries.places[active].T
            low = np.array([v.searchsorted(x - half) for v, x in zip(self.values, at, strict=True)]).T.tolist()
            high = np.array([v.searchsorted(x + half, "right") for v, x in zip(self.values, at, strict=True)]).T.tolist()
            wider = []
            for i, a, b in zip(active.tolist(), low, high, strict=True):
                near = self.colliding(a, b) if reach[i] < 2 else np.arange(len(self.keys))
                best[i] = self.merged(before[i], near, queries.keys[i], queries.vectors[i], scale[i], k)
                if reach[i] < distance(i):
                    wider.append(i)
            active = np.array(wider, int)
            reach[active] = np.minimum(2, reach[active] * GROWTH)

    def merged(self, best: tuple[np.ndarray, np.ndarray], near: np.ndarray, own: int, query: np.ndarray,
               scale: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of some neighbours and the given rows, compared exactly; rows with key ``own`` don't count."""
        keys, scores = best
        rough = self.vectors[near] @ query
        if len(rough) > k + 1:
            worst = np.max([np.partition(rough, -k - 1)[-k - 1], *scores[k - 1:]])
            near = near[rough >= worst - 1e-9 * scale]
        near = near[self.keys[near] != own]
        # Summed one way for every row, so that copies tie exactly.
        keys = np.concatenate((keys, self.keys[near]))
        scores = np.concatenate((scores, (self.vectors[near] * query).sum(1)))
        first = np.lexsort((keys, -scores))[:k]
        return keys[first], scores[first]


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and vectors of a partition in blocks of bounded size."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            yield part.column("key").to_numpy(zero_copy_only=False), matrix(part.column("vector"), length)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score) of the ``k`` vectors with the largest inner product for each query.

    Both tables hold (key, vector). A query's own key does not count; equal
    scores go to the smaller key. Scores are exact inner products in double
    precision; a neighbour is missed with a small chance, see ``MISSED``. Null,
    zero and incomplete vectors, and rows without a key, take no part; an empty
    table gives no rows. Repeated rows count as often as they are given; repeated
    queries count once. Other columns are ignored.

    Queries are sent to the vectors in groups of ``QUERY_BYTES``, so memory does
    not depend on their number. Every group passes over all vectors.
    """
    spark = vectors.sparkSession
    some = F.col("key").isNotNull() & F.exists("vector", lambda x: x != 0)
    rows, length = usable(vectors, key, vector)
    rows = rows.where(some)
    asked = usable(queries, key, vector)[0].where(some & (F.size("vector") == length)).dropDuplicates(["key"])
    groups = asked.count() * max(1, length) * 8 // QUERY_BYTES + 1
    asked = stored(asked.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups))), "queries")
    axes = directions(length)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")

    def neighbours(group: int) -> DataFrame:
        part = asked.where(F.col("group") == group).select("key", "vector").toArrow().combine_chunks()
        if not part.num_rows:
            return None
        shared = spark.sparkContext.broadcast(Queries.of(
            part["key"].to_numpy(), matrix(part["vector"].combine_chunks(), length), axes))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = shared.value
            found = [(np.empty(0, np.int64), np.empty(0))] * len(queries.keys)
            for keys, block in _blocks(batches, length):
                SortedProjections(keys, block, axes).search(queries, found, k)
            counts = [len(keys) for keys, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(queries.keys, counts)), pa.array(np.concatenate([x for x, _ in found])),
                 pa.array(np.concatenate([x for _, x in found]))], ["query_id", "key", "score"])
        hits = rows.select("key", "vector").mapInArrow(run, "query_id long, key long, score double")
        return stored(hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "nearest")
    parts = [part for part in map(neighbours, range(groups)) if part is not None]
    result = parts[0] if parts else spark.createDataFrame([], "query_id long, key long, score double, rank int")
    for part in parts[1:]:
        result = result.unionAll(part)
    return result.select("query_id", "rank", F.col("key").alias(key), "score")
