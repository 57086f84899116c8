"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

For a distance of r bits, every fingerprint bit gets a random code of r + 1
bits, and each of the 2^(r+1) - 1 non-zero vectors defines a mask of the bits
whose code is not orthogonal to it. Any r differing bits leave at least one vector
orthogonal to all their codes: its mask hides all the differences, so the pair
is certain to share a bucket in that table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.arrays import give_back
from tidemart.llm.components import connected_components, stored

HASH_SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a text; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    # Runs of 255 rows keep the sums in one byte, which NumPy adds fastest.
    ones = sum(np.add.reduce(bits[i:i + 255], 0, np.uint8).astype(np.int64) for i in range(0, len(bits), 255))
    return int(np.packbits(2 * ones > len(bits), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(key, fingerprint) with the 64 bits as a signed long; null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            values = [fingerprint(x.as_py() or b"", shingle) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.array(values, np.uint64).view(np.int64))], ["key", "fingerprint"])
            give_back()
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, fingerprint long")


def covering_masks(distance: int, seed: int = 1) -> list[int]:
    """Masks such that any ``distance`` bits are all hidden by at least one of them."""
    codes = np.random.default_rng(seed).integers(0, 2 << distance, 64)
    return [sum(1 << i for i, code in enumerate(codes.tolist()) if (code & vector).bit_count() % 2)
            for vector in range(1, 2 << distance)]


def link_values(values: np.ndarray, distance: int, block: int = 256) -> np.ndarray:
    """For each distinct value, the first value of its group of chained neighbours.

    Groups grow from their frontier a block at a time, so memory is linear in
    the number of values and no list of pairs is made.
    """
    root = np.empty(len(values), np.int64)
    left = np.arange(len(values))
    while len(left):
        start, left = left[0], left[1:]
        root[start] = start
        frontier = np.array([start])
        while len(frontier) and len(left):
            near = np.zeros(len(left), bool)
            for i in range(0, len(frontier), block):
                other = np.flatnonzero(~near)
                gap = values[left[other]][:, None] ^ values[frontier[i:i + block]]
                near[other] = (np.bitwise_count(gap) <= distance).any(1)
            frontier, left = left[near], left[~near]
            root[frontier] = start
    return values[root]


def _bucket_links(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table, masked, value = (np.concatenate([b.column(c).to_numpy() for b in batches])
                                for c in ("table", "masked", "fingerprint"))
        order = np.lexsort((value, masked, table))
        table, masked, value = table[order], masked[order], value[order]
        new = np.concatenate(([True], (table[1:] != table[:-1]) | (masked[1:] != masked[:-1])))
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(value))
        links = [(np.empty(0, np.int64),) * 2]
        for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            group = value[a:b]
            first = link_values(group.view(np.uint64), distance).view(np.int64)
            links.append((group[first != group], first[first != group]))
        a, b = (np.concatenate(x) for x in zip(*links, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """(key, fingerprint, component_id): groups of documents chained by close fingerprints.

    Words are runs without ASCII white space, with A-Z lower-cased. Two
    documents link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the least key reachable over links, the document's own
    if it has none. Null and empty texts have fingerprint zero and link like any
    other. Equal fingerprints are one node, so thousands of copies cost one
    comparison. Repeated rows come back as often as they are given; other
    columns are ignored.
    """
    prints = stored(fingerprints(documents, key, text, shingle), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    tables = F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("masked"))
        for i, mask in enumerate(covering_masks(distance))]))
    buckets = nodes.select("fingerprint", tables.alias("t")).select("t.table", "t.masked", "fingerprint")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = buckets.repartition(parts, "table", "masked").mapInArrow(_bucket_links(distance), "a long, b long")
    labels = nodes.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = labels.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
