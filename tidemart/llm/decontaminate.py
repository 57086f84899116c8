"""Finds benchmark passages in training documents by winnowed fingerprints.

Of every nine consecutive five-word grams the smallest hash is kept, so any
shared run of thirteen words has a fingerprint in common. Documents look their
fingerprints up among the benchmark's; around each hit the whole
thirteen-word windows are compared, which settles the match.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm import arrays
from tidemart.llm.components import stored

WINDOW, GRAM = 13, 5
BLOCK_BYTES = 16 << 20

HITS = "row long, key long, n_words long, hits binary, items array<string>"


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``width`` consecutive ones (all of them if fewer)."""
    if len(grams) < width:
        return np.arange(len(grams))
    least = arrays.sliding(grams, width)
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    return np.flatnonzero(arrays.sliding(padded, width, np.maximum) == grams)


class ItemIndex:
    """Windows of a block of benchmark items: sorted hashes, the items that hold them, and fingerprints."""

    def __init__(self, ids: list[str], texts: pa.Array) -> None:
        data, offsets = arrays.utf8(texts)
        starts, ends, rows = arrays.words(data, offsets, arrays.ALNUM_WORDS)
        hashes = arrays.word_hashes(data, starts, ends, arrays.Powers())
        found: dict[int, list] = {}
        prints = [np.empty(0, np.uint64)]
        bounds = np.searchsorted(rows, np.arange(len(ids) + 1))
        for item, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if a == b:
                continue
            size = min(WINDOW, int(b - a))
            windows = arrays.gram_hashes(hashes[a:b], size)
            found.setdefault(size, []).append((windows, np.full(len(windows), item)))
            if size == WINDOW:
                grams = arrays.gram_hashes(hashes[a:b], GRAM)
                prints.append(grams[winnow(grams, WINDOW - GRAM + 1)])
        self.ids = ids
        self.prints = np.unique(np.concatenate(prints))
        self.windows = {}
        for size, parts in found.items():
            keys, items = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((items, keys))
            keys, items = keys[order], items[order]
            distinct, first = np.unique(keys, return_index=True)
            self.windows[size] = distinct, np.append(first, len(keys)), items

    def search(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(window size, first word, window's position in the index) of every window that an item has."""
        for size, (keys, _, _) in self.windows.items():
            last = len(hashes) - size
            if last < 0:
                continue
            if size == WINDOW:
                grams = arrays.gram_hashes(hashes, GRAM)
                kept = winnow(grams, WINDOW - GRAM + 1)
                hits = kept[arrays.found(self.prints, grams[kept]) >= 0]
                at = np.unique(hits[:, None] - np.arange(WINDOW - GRAM + 1))
                at = at[(at >= 0) & (at <= last)]
                windows = np.zeros(len(at), np.uint64)
                windows = arrays.gram_hashes(hashes[at[:, None] + np.arange(size)].T, size)[0] if len(at) else windows
            else:
                at, windows = np.arange(last + 1), arrays.gram_hashes(hashes, size)
            place = arrays.found(keys, windows)
            good = (place >= 0) & (rows[at] == rows[at + size - 1])
            yield size, at[good], place[good]


def _find(index, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, powers = index.value, arrays.Powers()
    for batch in batches:
        n_words, hit, items = [], [], []
        for _, data, offsets in arrays.text_slices(batch.column("text")):
            starts, ends, rows = arrays.words(data, offsets, arrays.ALNUM_WORDS)
            hashes = arrays.word_hashes(data, starts, ends, powers)
            bounds = np.searchsorted(rows, np.arange(len(offsets)))
            change, pairs = np.zeros(len(rows) + 1, np.int64), {}
            for size, at, place in index.search(hashes, rows):
                np.add.at(change, at, 1)
                np.add.at(change, at + size, -1)
                _, first, holders = index.windows[size]
                for row, p in np.unique(np.stack((rows[at], place), 1), axis=0):
                    pairs.setdefault(int(row), set()).update(holders[first[p]:first[p + 1]].tolist())
            covered = np.cumsum(change)[:-1] > 0
            n_words += np.diff(bounds).tolist()
            for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                hit.append(np.packbits(covered[a:b]).tobytes() if row in pairs else b"")
                items.append(sorted(index.ids[i] for i in pairs.get(row, ())))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("key"), pa.array(n_words, pa.int64()), pa.array(hit, pa.binary()),
             pa.array(items, pa.list_(pa.string()))], ["row", "key", "n_words", "hits", "items"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts from the word masks and items that the blocks of the benchmark found for each document."""
    for batch in batches:
        out = []
        for masks, lists in zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist(), strict=True):
            masks = [np.frombuffer(m, np.uint8) for m in masks if m]
            hit = int(np.unpackbits(np.bitwise_or.reduce(masks)).sum()) if masks else 0
            ids = sorted({i for x in lists for i in x})
            out.append((hit, ids, sha256(",".join(ids).encode()).hexdigest()))
        hit, ids, digest = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("n_words"), pa.array(hit, pa.int64()),
             pa.array(ids, pa.list_(pa.string())), pa.array(digest, pa.string())],
            ["key", "n_words", "n_hit", "items", "items_sha256"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of each document that lie in a passage of the benchmark, and the items concerned.

    Returns (key, n_words, n_hit, items, items_sha256, contaminated). A passage
    is thirteen consecutive words of an item, or the whole item if it is
    shorter. Words are runs of digits, letters and non-ASCII characters, with
    A-Z lower-cased. A document is contaminated if at least a twentieth of its
    words are hit. Null texts have no words and items without words match
    nothing. The benchmark is read in blocks of about ``block_bytes``, so any
    size works: each block passes over the documents once. Repeated rows are
    judged one by one; other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"),
                            F.col(text).alias("text"))
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(text).alias("text")).where("id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = None
    if blocks > 1:  # every pass must see the same row numbers
        rows = stored(rows, "numbered")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex(part.column("id").to_pylist(), part.column("text")))
        hits = rows.mapInArrow(lambda batches, index=index: _find(index, batches), HITS)
        found = hits if found is None else found.unionAll(hits)
    if blocks > 1:
        found = found.groupBy("row", "key", "n_words").agg(F.collect_list("hits").alias("hits"),
                                                           F.collect_list("items").alias("items"))
    else:
        found = found.select("key", "n_words", F.array("hits").alias("hits"), F.array("items").alias("items"))
    merged = found.select("key", "n_words", "hits", "items").mapInArrow(
        _merge, "key long, n_words long, n_hit long, items array<string>, items_sha256 string")
    return merged.select(F.col("key").alias(key), "n_words", "n_hit", "items", "items_sha256",
                         ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
