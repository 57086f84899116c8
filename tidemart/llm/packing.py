"""Packs tokenised documents into sequences of fixed length with little padding.

Documents are cut into full sequences and one rest. Which rests share a sequence
is a cutting-stock problem over the histogram of their lengths: column
generation solves its linear program, pricing new patterns by a knapsack
dynamic program. The rounded patterns are then dealt to the rests by their rank
within each length class. Only the histogram reaches the driver.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tidemart.llm.arrays import give_back
from tidemart.llm.components import stored

SEQUENCE_TOKENS = 2048
CLASS_TOKENS = 8
END_TOKEN = 1
CLOSING = ".,;:!?)]}\"'*$#%&"
CACHED_WORDS = 120_000  # kept twice at most, at about 250 bytes each
GROUP_ROWS = 200_000
TOLERANCE = 0.002  # of the number of sequences


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit bytes; words not met before are encoded when looked up.

    The tokenizer ignores case and never joins characters across white space, nor
    a letter or digit with the punctuation after it, so words share their stem's ids
    and only stems are kept.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # Lower-case Latin letters are one normal, undivided part already: skipping those steps halves the time.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.older = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            stem = word.rstrip(CLOSING)
            if stem != word and stem[-1:].isalnum() and stem[-1] != "\u0130":  # its lower case ends in a mark
                return self[stem] + self[word[len(stem):]]
            latin = word.isalpha() and max(word) < "\u0250"
            if latin and word != (lower := word.lower()):
                return self[lower]
            found = (self.letters if latin else self.tokenizer).encode(word, add_special_tokens=False)
            ids = array("I", found.ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text."""
        if len(self) > CACHED_WORDS:  # words in use come back from the older half
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_ids(path: str) -> WordIds:
    """One memory of words per worker process, kept from task to task."""
    return WordIds(path)


def tokenised_pieces(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                     length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(key, start, length, ids_crc32, doc_tokens) of each document's full sequences and rest."""
    end = np.array([END_TOKEN], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        give_back()
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                out = []
                for key, text in zip(part.column("key").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = words.encode(text or "") + end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        piece = ids[4 * start:4 * (start + length)]
                        out.append((key, start, len(piece) // 4, zlib.crc32(piece), total))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)],
                                                 ["key", "start", "length", "ids_crc32", "doc_tokens"])
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(worth: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1..n that fits into n, given each size's worth."""
    n = len(worth)
    value, choice = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        gains = value[room - 1::-1] + worth[:room]
        size = gains.argmax()
        value[room], choice[room] = max((gains[size], size + 1), (value[room - 1], 0))
    pattern, room = np.zeros(n), n
    while room > 0:
        if choice[room]:
            pattern[choice[room] - 1] += 1
        room -= max(1, choice[room])
    return value[n], pattern


def cut_patterns(demand: np.ndarray, rounds: int = 5000) -> list[tuple[int, np.ndarray]]:
    """(count, pattern) list that holds every item: ``demand[i]`` items of size i + 1, sequences of size n.

    The linear program's solution is rounded down; what is left, a few items per
    pattern, goes where it fits, largest first.
    """
    n = len(demand)
    basis = np.diag([float(n // (i + 1)) for i in range(n)])
    # Slightly uneven demand keeps the simplex steps from standing still; rounding removes it again.
    used = (demand + 1e-4 * (1 + np.arange(n) / n)) / basis.diagonal()
    for _ in range(rounds):
        worth = np.linalg.solve(basis.T, np.ones(n))
        value, pattern = best_pattern(worth)
        if value <= 1 + TOLERANCE:
            break
        direction = np.linalg.solve(basis, pattern)
        ratio = np.where(direction > 1e-9, np.maximum(used, 0) / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = np.where(ratio <= ratio.min() * (1 + 1e-9) + 1e-12, direction, 0).argmax()
        used = used - ratio[leaves] * direction
        used[leaves] = ratio[leaves]
        basis[:, leaves] = pattern
    out, left = [], demand.astype(np.int64).copy()
    for count, pattern in zip(np.floor(used + 1e-6).astype(np.int64), basis.T.astype(np.int64), strict=True):
        held = pattern > 0
        count = min(count, (left[held] // pattern[held]).min()) if held.any() else 0
        if count > 0:
            out.append((int(count), pattern))
            left -= count * pattern
    while left.any():
        pattern, room = np.zeros(n, np.int64), n
        for size in np.flatnonzero(left)[::-1] + 1:
            take = min(left[size - 1], room // size)
            pattern[size - 1] = take
            room -= take * size
        count = int((left[pattern > 0] // pattern[pattern > 0]).min())
        out.append((count, pattern))
        left -= count * pattern
    return out


def _slots(patterns: list[tuple[int, np.ndarray]], classes: int) -> list[tuple[np.ndarray, ...]]:
    """Per class: first rank, items per sequence and first sequence of each pattern that takes the class."""
    found = [[] for _ in range(classes)]
    taken, sequence = np.zeros(classes, np.int64), 0
    for count, pattern in patterns:
        for i in np.flatnonzero(pattern):
            found[i].append((taken[i], pattern[i], sequence))
            taken[i] += count * pattern[i]
        sequence += count
    return [tuple(np.array(x, np.int64) for x in zip(*f, strict=True)) if f else () for f in found]


def pack_documents(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Returns (key, start, length, ids_crc32, doc_tokens, sequence_id, offset).
    Every document ends with an end token, so null and empty texts have one
    token. ``tokenizer`` is the path of a tokenizer file that every executor
    can read. Repeated rows are packed as often as given; other columns are
    ignored. An empty table gives no sequences.
    """
    pieces = stored(tokenised_pieces(documents, tokenizer, key, text, length), "pieces")
    size = F.ceil(F.col("length") / CLASS_TOKENS).cast("int") - 1
    classes = -(-length // CLASS_TOKENS)
    # A class may hold a third of all pieces: it is ranked in groups whose counts then add up.
    groups = pieces.count() // GROUP_ROWS + 1
    pieces = pieces.select("*", size.alias("class"), F.pmod(F.xxhash64("key", "start"), F.lit(groups)).alias("group"))
    counts = pieces.groupBy("class", "group").agg(F.count("*").alias("n"))
    demand = np.zeros(classes)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n")).collect():
        demand[row["class"]] = row.n
    slots = documents.sparkSession.sparkContext.broadcast(_slots(cut_patterns(demand), classes))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("class").orderBy("group")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = counts.select("class", "group", before.alias("first"))
    order = Window.partitionBy("class", "group").orderBy("key", "start", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(order) - 1).join(first, ["class", "group"])
              .withColumn("rank", F.col("rank") + F.col("first")).drop("first", "group"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, rank = batch.column("class").to_numpy(), batch.column("rank").to_numpy()
            sequence = np.zeros(len(kind), np.int64)
            for i in np.unique(kind):
                own = np.flatnonzero(kind == i)
                start, each, base = slots.value[i]
                at = np.searchsorted(start, rank[own], "right") - 1
                sequence[own] = base[at] + (rank[own] - start[at]) // each[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence)], [*names, "sequence_id"])
    names = ["key", "start", "length", "ids_crc32", "doc_tokens"]
    dealt = ranked.select(*names, "class", "rank").mapInArrow(
        deal, ", ".join(f"{c} long" for c in [*names, "sequence_id"]))
    inside = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "key", "start")
              .rowsBetween(Window.unboundedPreceding, -1))
    return dealt.select(F.col("key").alias(key), *names[1:], "sequence_id",
                        F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))
