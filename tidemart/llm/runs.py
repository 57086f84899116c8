"""Stretches of text that repeat themselves with a fixed period, such as a phrase said over and over.

A text grows word by word. Whenever a block of a power of two words is complete,
a catcher is set on it, which watches for the block to come back at a distance
of about its own length: that is a square, two equal stretches side by side.
Squares with the same distance whose blocks follow each other merge into one
run, whose ends come from comparing the words around it. Blocks inside a known
run only confirm it and are skipped. The catchers of one size advance together
as array operations, over many short texts or one long text at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm import arrays

MIN_LENGTH = 6
MIN_EXPONENT = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _blocks_caught(hashes: np.ndarray, size: int, low: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of blocks that recur ``low`` to ``2 * low - 1`` words later, outside known runs."""
    later = np.concatenate((hashes, np.zeros(low, np.uint64)))[low:]
    later = np.lib.stride_tricks.sliding_window_view(later, low)[::size]
    block, shift = np.nonzero(later == hashes[::size][:len(later), None])
    start, distance = block * size, shift + low
    if len(known) and len(start):
        known = known[np.argsort(known[:, 0], kind="stable")]
        ends = np.maximum.accumulate(known[:, 0] + known[:, 1])
        before = np.searchsorted(known[:, 0], start, "right") - 1
        new = (before < 0) | (ends[before] < start + distance + size)
        start, distance = start[new], distance[new]
    order = np.lexsort((start, distance))
    return start[order], distance[order]


def find_runs(words: np.ndarray, longest: int, min_exponent: int = MIN_EXPONENT) -> np.ndarray:
    """(start, length, smallest period) of all runs of at least ``min_exponent`` periods, by start and period.

    ``words`` are non-negative numbers; negative ones part texts and never occur
    twice. ``longest`` is the length of the longest text. ``min_exponent`` is 3 or more.
    """
    known = np.empty((0, 3), np.int64)
    hashes, size = arrays.mix(words.view(np.uint64) + _MIX), 1
    for low in (1 << level for level in range((longest // min_exponent).bit_length())):
        # Every run with a period from low to 2 * low - 1 holds a whole block of this size and its copy.
        wanted = 1 << (((min_exponent - 1) * low + 1).bit_length() - 2)
        while size < wanted:
            hashes = arrays.mix(hashes[:-size] * _MIX + hashes[size:])
            size *= 2
        start, distance = _blocks_caught(hashes, size, low, known)
        if not len(start):
            continue
        head = np.flatnonzero(np.concatenate(([True], (np.diff(distance) != 0) | (np.diff(start) != size))))
        tail = np.append(head[1:], len(start)) - 1
        first, last, period = start[head], start[tail] + size, distance[head]
        likely = last - first + 2 * (size - 1) >= (min_exponent - 1) * period
        found = []
        for a, b, p in zip(*(x[likely].tolist() for x in (first, last, period)), strict=True):
            left, right = max(0, a - size), min(len(words) - p, b + size)
            same = np.zeros(right - left + 2, np.int8)
            same[1:-1] = words[left:right] == words[left + p:right + p]
            edge = np.diff(same)
            for x, y in zip((np.flatnonzero(edge == 1) + left).tolist(), (np.flatnonzero(edge == -1) + left).tolist(),
                            strict=True):
                if x < b and y > a and y - x >= (min_exponent - 1) * p:
                    found.append((x, y - x + p, p))
        if found:
            known = np.concatenate((known, np.array(found, np.int64)))
    return known[np.lexsort((known[:, 2], known[:, 0]))]


def _texts_runs(texts: list[bytes], min_length: int, min_exponent: int) -> Iterator[tuple[list[tuple], bytes]]:
    """Runs and collapsed text of each of some texts, which are searched together."""
    numbers = defaultdict(count().__next__)
    split = [text.split() for text in texts]
    starts = np.cumsum([0] + [len(words) + 1 for words in split])
    ids = np.empty(starts[-1], np.int64)
    for i, words in enumerate(split):
        ids[starts[i]:starts[i + 1] - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        ids[starts[i + 1] - 1] = -1 - i
    runs = find_runs(ids, int(np.diff(starts).max(initial=1)) - 1, min_exponent)
    runs = runs[runs[:, 1] >= min_length]
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    bounds = np.searchsorted(runs[:, 0], starts)
    for i, words in enumerate(split):
        own = runs[bounds[i]:bounds[i + 1]]
        if len(own):
            words = compress(words, kept[starts[i]:starts[i + 1]].tolist())
        yield [(a - int(starts[i]), n, p) for a, n, p in own.tolist()], b" ".join(words)


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH,
                  min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """(key, runs, collapsed) of every document.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch
    with a smallest period p, at least ``min_length`` words and ``min_exponent``
    periods long, that no neighbouring word continues. ``runs`` lists their
    (start, length, period) by start, then period. ``collapsed`` is the text with
    only the first period of every run, its words joined by single spaces. Null
    and empty texts have no runs and collapse to an empty text. Repeated rows come
    back as often as given; other columns are ignored. A text is never cut:
    memory follows the longest one, about 100 bytes a word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = "start", "length", "period"
        kind = pa.list_(pa.struct([(x, pa.int64()) for x in names]))
        for batch in batches:
            for first, data, offsets in arrays.text_slices(batch.column("text")):
                texts = [data[a:b].tobytes() for a, b in pairwise(offsets.tolist())]
                runs, collapsed = zip(*_texts_runs(texts, min_length, min_exponent), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, len(texts)),
                     pa.array([[dict(zip(names, x, strict=True)) for x in own] for own in runs], kind),
                     pa.array(collapsed, pa.binary())], ["key", "runs", "collapsed"])
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    out = f"key {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    found = rows.mapInArrow(run, out)
    return found.select(F.col("key").alias(key), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, by exact fractions; ties go to the earlier one, then to the shorter period."""
    def order(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(left != right, F.when(left > right, -1).otherwise(1))
                .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                .otherwise(F.when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0)))
    return F.get(F.array_sort(runs, order), 0)


def run_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents, key, text).withColumn("top", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[x].cast("string") for x in ("start", "length", "period")]))
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
