"""Removes byte strings that an earlier document already holds.

Only the first 50 bytes of each suffix matter, so suffixes are ordered by three
digits, most significant first, and equal groups are the repeated windows:

1. Each window of 50 bytes is filed under its anchor, the 26-byte gram inside it
   with the least hash. Equal windows have equal anchors, and one anchor serves
   many neighbouring windows, so this pass moves a thirteenth of the positions.
2. Anchors found in one context only are settled. The others are compared with
   the 12 bytes before them and with the 12 bytes after them; each window holds
   one of the two.
3. Where that is shared as well, the exact windows are compared.

Documents are dealt into groups by ranges of their ids, so the order of groups
is the order of documents. A group sends each digit once, without ids, and gets
back one mark for each: whether an earlier group has it. A passage that millions
of documents share costs a few entries per group, never one per document.
Windows count as equal when their 64-bit hashes are, and so do the contexts of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm import arrays

WINDOW, GRAM, BESIDE = 50, 26, 12
GROUP_BYTES = 3 << 20
SLICE_BYTES = 1 << 19
BUCKET_BYTES = 16 << 20
ID_RANGES = 256
CONTEXTS = 8  # of one anchor that a group lists; beyond, it says only that there are several

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)

_LOW = np.uint64(0xFFFFFFFF)

ENTRIES = "bucket int, part int, keys binary"
REPLIES = "part int, digit int, bucket int, earlier binary, mixed binary"


def _load(data: np.ndarray, shift: int, n: int) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(n, "<u8", data, shift, (1,)).copy()


class Windows:
    """Hashes of all windows of some texts, and the runs of windows that share an anchor."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        n = len(data)
        padded = np.concatenate((data, np.zeros(WINDOW + 8, np.uint8)))
        room = n + WINDOW - GRAM
        gram = _load(padded, 0, room) * _A
        for shift in (8, 16, GRAM - 8):
            gram = ((gram ^ (gram >> _HALF)) + _load(padded, shift, room)) * _B
        gram = arrays.mix(gram)
        self.hashes = arrays.mix(gram[:n] * _A + gram[WINDOW - GRAM:])
        # The position in the low bits makes the first of equal grams the anchor.
        ranked = (gram & ~_LOW) | np.arange(room, dtype=np.uint64)
        anchor = (arrays.sliding(ranked, WINDOW - GRAM + 1)[:n] & _LOW).astype(np.int64)
        change = np.zeros(n + 1, np.int64)
        long = np.flatnonzero(np.diff(offsets) >= WINDOW)
        np.add.at(change, offsets[long], 1)
        np.add.at(change, offsets[long + 1] - WINDOW + 1, -1)
        valid = np.cumsum(change)[:n] > 0
        edge = np.ones(n, bool)
        edge[1:] = (anchor[1:] != anchor[:-1]) | ~valid[:-1]
        edge[offsets[long]] = True
        self.first = np.flatnonzero(edge & valid)
        self.row = np.searchsorted(offsets, self.first, "right") - 1
        self.last = np.minimum(np.append(self.first[1:], n), offsets[self.row + 1] - WINDOW + 1) - 1
        place = anchor[self.first]
        context = (self.hashes[self.first] * _A + self.hashes[self.last]) * _B + (place - self.first).astype(np.uint64)
        self.contexts = arrays.mix(context)
        # Anchor gram in the upper half, the start of the context's hash in the lower, which is always even.
        # Anchors have small hashes, so these are mixed again to fill the ranges of keys evenly.
        self.codes = (arrays.mix(gram[place] * _B) & ~_LOW) | (self.contexts >> _HALF & ~np.uint64(1))
        # Windows that hold the bytes before the anchor, and those that hold the bytes after it.
        before, after = (gram[np.clip(place + x, 0, room - 1)] for x in (-BESIDE, BESIDE))
        self.sides = ((self.first, np.minimum(self.last, place - BESIDE), arrays.mix(before * _A + gram[place])),
                      (np.maximum(self.first, place - BESIDE + 1), self.last, arrays.mix(gram[place] * _A + after)))


def _least(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with its least document."""
    order = np.argsort(keys)
    keys = keys[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[start], np.minimum.reduceat(docs[order], start) if len(start) else docs


def _changes(keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Where a key or its context differs from the one before."""
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (contexts[1:] != contexts[:-1])
    return new


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions of some runs."""
    sizes = last - first + 1
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Group:
    """The texts of one group of documents, with what it asks about each digit."""

    def __init__(self, texts: pa.Table) -> None:
        keys = texts.column("key").to_numpy()
        self.slices = []
        for first, data, offsets in arrays.text_slices(texts.column("text"), SLICE_BYTES):
            self.slices.append((keys[first:first + len(offsets) - 1], data, offsets, Windows(data, offsets)))
        codes, contexts, holders = (np.concatenate(x) for x in zip(
            *((w.codes, w.contexts, docs[w.row]) for docs, *_, w in self.slices), strict=True))
        order = np.lexsort((contexts, codes))
        codes, contexts = codes[order], contexts[order]
        first = _changes(codes, contexts)
        start = np.flatnonzero(first)
        self.codes, self.contexts = codes[start], contexts[start]
        self.holders = np.minimum.reduceat(holders[order], start) if len(start) else holders
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(first) - 1
        self.places = np.split(place, np.cumsum([len(w.codes) for *_, w in self.slices])[:-1])
        grams = self.codes >> _HALF
        new = np.ones(len(grams), bool)
        new[1:] = grams[1:] != grams[:-1]
        sizes = np.diff(np.append(np.flatnonzero(new), len(grams)))
        self.crowded = np.repeat(sizes, sizes) > CONTEXTS
        self.asked = ~self.crowded | np.append(new[1:], True)[:len(new)]

    def anchors(self) -> np.ndarray:
        """First digit: the contexts of each anchor, or one odd code for an anchor with very many."""
        return np.where(self.crowded, self.codes | _LOW, self.codes)[self.asked]

    def anchor_contexts(self) -> np.ndarray:
        """The whole hashes of those contexts, without which two of them never count as equal."""
        return np.where(self.crowded, np.uint64(0), self.contexts)[self.asked]

    def sides(self, earlier: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """Second digit, given the answers to the first: anchors with several contexts, and the bytes beside them."""
        known, several = np.zeros(len(self.codes), bool), self.crowded.copy()
        known[self.asked] = earlier
        several[self.asked] |= mixed
        known &= ~self.crowded
        self.gone, self.open = [], []
        for at, (docs, _, _, w) in zip(self.places, self.slices, strict=True):
            doc = docs[w.row]
            gone = known[at] | (self.holders[at] < doc)
            # The first document with a context asks for all that share it.
            ask = several[at] & ~gone
            chosen = [np.flatnonzero(ask & (first <= last)) for first, last, _ in w.sides]
            self.gone.append(np.flatnonzero(gone))
            self.open.append([np.concatenate([x[i] for x, i in zip(column, chosen, strict=True)])
                              for column in (*zip(*w.sides, strict=True), (doc, doc))])
        self.beside, counts = np.unique(np.concatenate([keys for _, _, keys, _ in self.open]), return_counts=True)
        self.repeated = counts > 1
        return self.beside

    def windows(self, mixed: np.ndarray) -> np.ndarray:
        """Third digit, given the answers to the second: the windows that have to be compared."""
        self.single, hashes = [], []
        for (*_, w), (first, last, keys, doc) in zip(self.slices, self.open, strict=True):
            shared = (mixed | self.repeated)[np.searchsorted(self.beside, keys)]
            first, last, doc = first[shared], last[shared], doc[shared]
            self.single.append((_spread(first, last), np.repeat(doc, last - first + 1)))
            hashes.append(w.hashes[self.single[-1][0]])
        self.compared, self.owners = _least(np.concatenate(hashes), np.concatenate([x for _, x in self.single]))
        return self.compared

    def results(self, earlier: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(document, bytes, which of them go), given the answers to the third digit."""
        for (docs, data, offsets, w), gone, (single, owner) in zip(self.slices, self.gone, self.single, strict=True):
            at = np.searchsorted(self.compared, w.hashes[single])
            single = single[earlier[at] | (self.owners[at] < owner)]
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.concatenate((w.first[gone], single)), 1)
            np.add.at(change, np.concatenate((w.last[gone], single)) + WINDOW, -1)
            removed = np.cumsum(change)[:-1] > 0
            for doc, a, b in zip(docs.tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                yield doc, data[a:b], removed[a:b]


def _pack(rows: list[tuple], types: pa.Schema) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types.types, strict=True)], schema=types)


_ENTRY = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("keys", pa.binary())])
_REPLY = pa.schema([("part", pa.int32()), ("digit", pa.int32()), ("bucket", pa.int32()), ("earlier", pa.binary()),
                    ("mixed", pa.binary())])
_RESULT = pa.schema([("key", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept_sha256", pa.string()), ("kept", pa.binary())])


def _planes(values: np.ndarray) -> bytes:
    """Eight-byte values by byte position, which the shuffle compresses far better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _cuts(keys: np.ndarray, buckets: int) -> list[int]:
    """Where sorted keys are cut into ranges that never part the contexts of an anchor."""
    bounds = np.array([(i << 32) // buckets << 32 for i in range(1, buckets)], np.uint64)
    return [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]


def _dealt(part: int, keys: np.ndarray, buckets: int, contexts: np.ndarray | None = None) -> pa.Table:
    """Sorted keys of a group, one row for each range; those of anchors are followed by their contexts."""
    cuts = _cuts(keys, buckets)
    return _pack([(i, part, _planes(keys[a:b]) + (b"" if contexts is None else contexts[a:b].tobytes()))
                  for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b], _ENTRY)


def _settle(digit: int):
    """For one range of keys: tell each group which keys an earlier group has.

    Marks as mixed the anchors with several contexts (first digit) or the keys of several groups.
    """
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table.column("part").to_numpy(), kind="stable")))
        parts = table.column("part").to_pylist()
        sent = table.column("keys").to_pylist()
        keys = [_values(x[:len(x) // 2] if digit == 1 else x) for x in sent]
        cuts = np.cumsum([0, *map(len, keys)])
        keys = np.concatenate(keys)
        if digit == 1:
            contexts = np.concatenate([np.frombuffer(x[len(x) // 2:], np.uint64) for x in sent])
            order = np.lexsort((contexts, keys))
            repeated = ~_changes(keys[order], contexts[order])
        else:
            order = np.argsort(keys, kind="stable")
            repeated = np.append(False, keys[order][1:] == keys[order][:-1])
        ranked = keys[order]
        # A group has each key once, so every entry but the first comes from a later group.
        earlier, mixed = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        earlier[order] = repeated
        if digit == 1:
            grams = ranked >> _HALF
            start = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            several = np.add.reduceat(~repeated, start, dtype=np.int64) > 1
            mixed[order] = np.repeat(several, np.diff(np.append(start, len(grams))))
        else:
            mixed[order] = repeated | np.append(repeated[1:], False)
        return _pack([(part, digit, key[0].as_py(), *(np.packbits(x[a:b]).tobytes() for x in (earlier, mixed)))
                      for part, a, b in zip(parts, cuts[:-1], cuts[1:], strict=True)], _REPLY)
    return run


def _answers(replies: pa.Table, digit: int, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """What a group was told about each of the sorted keys it sent."""
    earlier, mixed = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    cuts = _cuts(keys, buckets)
    for row in replies.to_pylist():
        if row["digit"] == digit:
            a, b = cuts[row["bucket"]], cuts[row["bucket"] + 1]
            for marks, name in ((earlier, "earlier"), (mixed, "mixed")):
                marks[a:b] = np.unpackbits(np.frombuffer(row[name], np.uint8), count=b - a)
    return earlier, mixed


def _asked(group: Group, replies: pa.Table | None, digit: int, buckets: int) -> np.ndarray:
    """What a group asks about a digit, given the answers to the ones before."""
    keys = group.anchors()
    if digit > 1:
        keys = group.sides(*_answers(replies, 1, keys, buckets))
    if digit > 2:
        keys = group.windows(_answers(replies, 2, keys, buckets)[1])
    return keys


def _entries(digit: int, buckets: int):
    if digit == 1:
        def anchors(key: tuple, texts: pa.Table) -> pa.Table:
            group = Group(texts)
            return _dealt(key[0].as_py(), group.anchors(), buckets, group.anchor_contexts())
        return anchors
    return lambda key, texts, replies: _dealt(key[0].as_py(), _asked(Group(texts), replies, digit, buckets), buckets)


def _result(buckets: int, with_text: bool):
    def run(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        group, out = Group(texts), []
        windows = _asked(group, replies, 3, buckets)
        for doc, data, gone in group.results(_answers(replies, 3, windows, buckets)[0]):
            removed = int(gone.sum())
            kept = (data[~gone] if removed else data).tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()) if removed else 0
            out.append((doc, len(data), removed, spans, sha256(kept).hexdigest(), kept if with_text else None))
        return _pack(out, _RESULT)
    return run


def _id_ranges(rows: DataFrame) -> tuple[Column, int]:
    """Group number of a document, rising with its id, for groups of about ``GROUP_BYTES``; and the total of bytes.

    The bytes before an id are known at some quantiles of the ids and taken to
    grow evenly in between.
    """
    shares = [i / ID_RANGES for i in range(ID_RANGES + 1)]
    bounds = sorted(set(rows.agg(F.percentile_approx("key", shares, 100 * ID_RANGES)).first()[0] or [0]))
    place = F.size(F.filter(F.array(*map(F.lit, bounds[1:])).cast("array<long>"), lambda bound: bound <= F.col("key")))
    sizes = dict(rows.groupBy(place).agg(F.sum(F.octet_length("text"))).collect())
    before, total = [], 0
    for i in range(len(bounds)):
        before.append(total)
        total += sizes.get(i) or 0
    before, first = (F.array(*(F.lit(x).cast("double") for x in [*values, values[-1]])) for values in (before, bounds))
    share = (F.col("key") - first[place]) / F.greatest(first[place + 1] - first[place], F.lit(1.0))
    share = F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))
    return F.floor((before[place] + share * (before[place + 1] - before[place])) / GROUP_BYTES).cast("int"), total


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """What each document keeps after losing every byte of a 50-byte string that a document with a smaller id holds.

    Returns (key, n_bytes, n_removed, n_spans, kept_sha256), and the remaining
    bytes as ``kept`` if asked for. Texts are UTF-8 bytes and null is empty.
    Matches are judged on the input and never cross documents. Rows that share
    an id do not remove from each other, rows without one are left out and other columns
    are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    part, size = _id_ranges(rows)
    buckets = size // BUCKET_BYTES + 8
    texts = rows.withColumn("part", part)
    asked = texts.groupBy("part").applyInArrow(_entries(1, buckets), ENTRIES)
    replies = asked.groupBy("bucket").applyInArrow(_settle(1), REPLIES)
    for digit in (2, 3):
        asked = (texts.groupBy("part").cogroup(replies.groupBy("part"))
                 .applyInArrow(_entries(digit, buckets), ENTRIES))
        replies = replies.unionAll(asked.groupBy("bucket").applyInArrow(_settle(digit), REPLIES))
    result = texts.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(
        _result(buckets, with_text),
        "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return result.select(F.col("key").alias(key), "n_bytes", "n_removed", "n_spans", "kept_sha256",
                         *["kept"] * with_text)
