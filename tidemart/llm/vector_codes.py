"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

All work is on integers, so results never depend on the order of sums. Parts and
entries go through a Walsh-Hadamard transform, which keeps squared distances but
for a known factor and gathers most of a difference in its first places. These
are compared first, and an entry is dropped as soon as its partial distance
exceeds that of a good guess.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.components import stored
from tidemart.llm.vectors import matrix, usable

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
GREATEST = 1 << 24  # scaled components up to this keep all distances within 64 bits
SLICE_ROWS = 4096


def walsh(size: int) -> np.ndarray:
    """Walsh-Hadamard matrix whose rows are ordered by their number of sign changes."""
    full = np.ones((1, 1), np.int64)
    while len(full) < size:
        full = np.block([[full, full], [full, -full]])
    return full[np.argsort((np.diff(full) != 0).sum(1))]


def integers(vectors: np.ndarray) -> np.ndarray:
    """Scaled components, rounded down."""
    scaled = np.floor(vectors * SCALE)
    if len(scaled) and np.abs(scaled).max() > GREATEST:
        raise ValueError(f"vector components beyond {GREATEST // SCALE} cannot be coded exactly")
    return scaled.astype(np.int64)


@dataclass
class Codebooks:
    """The entries of every part, as integers and transformed."""

    entries: np.ndarray  # part, entry, place within the part

    def __post_init__(self) -> None:
        width = self.entries.shape[2]
        self.walsh = walsh(1 << max(0, width - 1).bit_length())
        self.turned = self.entries @ self.walsh[:, :width].T

    def nearest(self, part: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry for each row of ``values`` and its squared distance; ties go to the lower one."""
        turned = values @ self.walsh[:, :values.shape[1]].T
        entries = self.turned[part]
        partial = (turned[:, :1] - entries[:, 0]) ** 2
        guess = entries[partial.argmin(1)]
        bound = ((turned - guess) ** 2).sum(1)
        row, entry = np.nonzero(partial <= bound[:, None])
        distance = partial[row, entry]
        for place in range(1, len(self.walsh)):
            distance = distance + (turned[row, place] - entries[entry, place]) ** 2
            left = distance <= bound[row]
            row, entry, distance = row[left], entry[left], distance[left]
        # The guess itself is always left, so every row has a start here.
        least = np.minimum.reduceat(distance, np.searchsorted(row, np.arange(len(values))))
        at = np.flatnonzero(distance == least[row])
        first = at[np.searchsorted(row[at], np.arange(len(values)))]
        return entry[first], least // len(self.walsh)

    def digest(self) -> str:
        """SHA-256 of all entries' components in decimal, by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their integer vectors as (row, part, place)."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            yield part, integers(matrix(part.column("vector"), length)).reshape(part.num_rows, PARTS, -1)


def _means(rows: DataFrame, books: Codebooks, length: int) -> Codebooks:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused entries stay."""
    shared = rows.sparkSession.sparkContext.broadcast(books)
    shape = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        totals = np.zeros((shape[0], shape[1], shape[2] + 1), np.int64)  # the last place counts
        for _, values in _parts(batches, length):
            for part in range(PARTS):
                entry, _ = books.nearest(part, values[:, part])
                np.add.at(totals[part, :, :-1], entry, values[:, part])
                totals[part, :, -1] += np.bincount(entry, minlength=shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"])
    sums = rows.select("vector").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(shape[0] * shape[1] * (shape[2] + 1), np.int64)
    for row in sums.collect():  # one row per component of the codebooks
        totals[row.place] = row.total
    totals = totals.reshape(shape[0], shape[1], -1)
    count = totals[:, :, -1:]
    return Codebooks(np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books.entries))


def train(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> Codebooks | None:
    """Codebooks of all parts, started from the vectors with the least keys and averaged over all vectors.

    None if the table holds no complete vector.
    """
    rows, length = usable(vectors, key, vector)
    if length % PARTS:
        raise ValueError(f"vectors of {length} components have no {PARTS} equal parts")
    first = rows.orderBy(F.asc_nulls_last("key"), "vector").limit(ENTRIES).collect()
    if not first:
        return None
    start = integers(np.array([r.vector for r in first])).reshape(len(first), PARTS, -1)
    books = Codebooks(start.transpose(1, 0, 2))
    for _ in range(ROUNDS):
        books = _means(rows, books, length)
    return books


def encode(vectors: DataFrame, books: Codebooks | None, key: str = "vec_id", vector: str = "embedding",
           group: str = "label") -> DataFrame:
    """(key, group, code, error) of every complete vector.

    ``code`` holds two hexadecimal digits per part, ``error`` the squared
    distances of all parts to their entries. Rows with a null, null or
    non-finite components, or another length than the rest are left out;
    repeated rows are coded as often as given.
    """
    rows, length = usable(vectors, key, vector, F.col(group).alias("group"))
    kind = rows.schema["group"].dataType.simpleString()
    names = [key, group, "code", "error"]
    if books is None:
        return rows.select(F.col("key").alias(key), F.col("group").alias(group), F.lit("").alias("code"),
                           F.lit(0).cast("long").alias("error"))
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch, values in _parts(batches, length):
            found = [books.nearest(part, values[:, part]) for part in range(PARTS)]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("group"), pa.array([row.tobytes().hex() for row in codes]),
                 pa.array(sum(distance for _, distance in found))], ["key", "group", "code", "error"])
    return rows.mapInArrow(run, f"key long, group {kind}, code string, error long").toDF(*names)


def with_group_error(coded: DataFrame, group: str = "label") -> DataFrame:
    """Adds the sum of ``error`` over the rows with the same group, nulls together, as ``<group>_error``."""
    coded = stored(coded, "codes")
    totals = coded.groupBy(F.col(group).alias("same")).agg(F.sum("error").alias(f"{group}_error"))
    return coded.join(totals, F.col(group).eqNullSafe(F.col("same"))).drop("same")
