"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over whole texts.
Every word of the labelled examples counts, weighted by its frequency in the text,
its rarity in the whole corpus and how surely it leans to one class: two texts are
alike if they share words that tell, not just a topic. The examples lie in an
inverted index in blocks that know the greatest weight of each of their words.
Blocks that cannot hold a near enough example are skipped without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm import arrays
from tidemart.llm.components import stored

MAX_EXAMPLES = 3000
NEIGHBOURS = 15
BLOCK = 64
FIRST_BLOCKS = 3
LIGHT = 0.01  # of a cosine, which the words looked up last can add together
VOTE_POWER = 2
PRIOR_WEIGHT = 0.002


def term_counts(data: np.ndarray, offsets: np.ndarray, powers: arrays.Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word hash, count) of the distinct words of each text, ordered by row and hash."""
    starts, ends, rows = arrays.words(data, offsets, arrays.ALNUM_WORDS)
    hashes = arrays.word_hashes(data, starts, ends, powers)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows) + 1, bool)
    new[1:-1] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new[:-1]) if len(rows) else np.empty(0, np.int64)
    return rows[first], hashes[first], np.diff(np.append(first, len(rows)))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start to its end, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def leaning(toxic: np.ndarray, clean: np.ndarray, all_toxic: float, all_clean: float) -> np.ndarray:
    """How surely a word leans to either class, from the documents of each that hold it.

    That is the fourth power of its log odds in standard deviations, so that the
    many words that lean a little by chance don't add up to one that tells.
    """
    odds = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
    return (odds ** 2 / (1 / (toxic + 0.5) + 1 / (clean + 0.5))) ** 2


@dataclass
class ExampleIndex:
    """Unit vectors of the examples, by example and as postings by word.

    The postings of a word are cut into entries, one per block of examples, which
    know the greatest weight in them.
    """

    words: np.ndarray  # sorted hashes; words are known by their place here
    weights: np.ndarray
    labels: np.ndarray
    vectors: tuple[np.ndarray, np.ndarray, np.ndarray]  # first position of each example, word, weight
    postings: tuple[np.ndarray, np.ndarray]  # example, weight
    entries: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # first entry of each word; block, greatest weight, first posting
    greatest: np.ndarray
    plain_rate: float

    @classmethod
    def build(cls, words: np.ndarray, weights: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]],
              labels: np.ndarray) -> ExampleIndex:
        """Index examples given as (word, count) arrays."""
        units = [unit_vector(weights, *v) for v in vectors]
        # Examples with the same leading word share blocks, which makes the greatest weights telling.
        order = np.argsort([words[np.argmax(w)] if len(w) else -1 for words, w in units], kind="stable")
        sizes = np.array([len(units[i][0]) for i in order], np.int64)
        word, weight = (np.concatenate([np.empty(0, t), *(units[i][j] for i in order)]) for j, t in ((0, np.int64), (1, float)))
        example = np.repeat(np.arange(len(order)), sizes)
        by_word = np.argsort(word, kind="stable")
        blocks = len(order) // BLOCK + 1
        held, start = np.unique(word[by_word] * blocks + example[by_word] // BLOCK, return_index=True)
        peak = np.maximum.reduceat(weight[by_word], start) if len(start) else np.empty(0)
        greatest = np.zeros(len(words))
        np.maximum.at(greatest, word, weight)
        rate = (labels.sum() + 0.05) / (len(labels) + 0.5)
        return cls(words, weights, labels[order], (np.append(0, np.cumsum(sizes)), word, weight),
                   (example[by_word], weight[by_word]),
                   (np.searchsorted(held // blocks, np.arange(len(words) + 1)), held % blocks, peak, np.append(start, len(word))),
                   greatest, float(rate))

    def nearest(self, words: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the ``k`` most similar examples, best first; ties go to the earlier one."""
        words, weights = unit_vector(self.weights, words, counts)
        impact = weights * self.greatest[words]
        order = np.argsort(impact, kind="stable")
        light = order[np.cumsum(impact[order]) <= LIGHT]
        near, scores = self._similar(words, weights, light, k)
        if near is None:
            near, scores = self._similar(words, weights, light[:0], k)
        best = np.lexsort((near, -scores.round(12)))[:k]
        return near[best], scores[best]

    def _similar(self, words: np.ndarray, weights: np.ndarray, light: np.ndarray, k: int) -> tuple[np.ndarray | None, np.ndarray]:
        """Examples that can be among the ``k`` nearest, with their cosines.

        ``light`` words hardly matter but are the most frequent: they are only looked
        up for examples that come near enough without them. None if that leaves too few.
        """
        first, block, peak, start = self.entries
        spare = (weights[light] * self.greatest[words[light]]).sum()
        heavy = np.ones(len(words), bool)
        heavy[light] = False
        a, b = first[words[heavy]], first[words[heavy] + 1]
        entry, weight = ranges(a, b), np.repeat(weights[heavy], b - a)
        own = block[entry]
        bounds = np.bincount(own, weight * peak[entry], len(self.labels) // BLOCK + 1) + spare

        def scores_in(chosen: np.ndarray) -> np.ndarray:
            some = chosen[own]
            a, b = start[entry[some]], start[entry[some] + 1]
            at = ranges(a, b)
            return np.bincount(self.postings[0][at], np.repeat(weight[some], b - a) * self.postings[1][at], len(self.labels))

        def worst(scores: np.ndarray) -> float:
            return np.partition(scores, -k)[-k] if len(scores) >= k else 0.0
        ahead = bounds >= np.partition(bounds, -FIRST_BLOCKS)[-FIRST_BLOCKS] if len(bounds) > FIRST_BLOCKS else bounds >= 0
        scores = scores_in(ahead)
        least = worst(scores)
        more = ~ahead & (bounds >= least - 1e-12)
        if more.any():
            scores += scores_in(more)
            least = worst(scores)
        least -= spare + 1e-12
        if not len(light):
            near = np.flatnonzero((scores > 0) & (scores >= least))
            return near, scores[near]
        if least <= 0:
            return None, scores
        near = np.flatnonzero(scores >= least)
        a, b = self.vectors[0][near], self.vectors[0][near + 1]
        at = ranges(a, b)
        by_word = np.argsort(words[light])
        place = arrays.found(words[light][by_word], self.vectors[1][at])
        rest = np.where(place >= 0, weights[light][by_word][place], 0) * self.vectors[2][at]
        return near, scores[near] + np.bincount(np.repeat(np.arange(len(near)), b - a), rest, len(near))

    def score(self, words: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
        """Share of toxic examples among the nearest, weighted by similarity, and the similarity of the nearest toxic one."""
        places, cosines = self.nearest(words, counts)
        votes = cosines ** VOTE_POWER
        share = (votes @ self.labels[places] + PRIOR_WEIGHT * self.plain_rate) / (votes.sum() + PRIOR_WEIGHT)
        return float(share), float((cosines * self.labels[places]).max(initial=0))


def unit_vector(weights: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with their weights in a text, scaled to length one; words that tell nothing have no part."""
    found = (1 + np.log(counts)) * weights[words]
    some = found > 0
    return words[some], found[some] / max(np.sqrt((found ** 2).sum()), 1e-300)


def _word_counts(texts: DataFrame, vocabulary, label: bool) -> pa.Table:
    """(word, n, toxic): texts that hold each word, of the vocabulary if one is given, and the toxic ones among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, powers = vocabulary and vocabulary.value, arrays.Powers()
        total = np.zeros(len(known) if vocabulary else 0, np.int64)
        for batch in batches:
            for first, data, offsets in arrays.text_slices(batch.column("text")):
                rows, hashes, _ = term_counts(data, offsets, powers)
                if vocabulary:
                    at = arrays.found(known, hashes)
                    total += np.bincount(at[at >= 0], minlength=len(total))
                    continue
                toxic = batch.column("label").to_numpy()[first + rows]
                words, place = np.unique(hashes, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(np.bincount(place, minlength=len(words))),
                     pa.array(np.bincount(place, toxic, len(words)).astype(np.int64))], ["word", "n", "toxic"])
        if vocabulary:
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some]), pa.array(np.zeros(len(some), np.int64))],
                                             ["word", "n", "toxic"])
    return (texts.select("text", *["label"] * label).mapInArrow(run, "word long, n long, toxic long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).toArrow())


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index of labelled examples for :func:`score_documents`.

    ``labels`` holds (key, label 0/1); rows with a null in either teach nothing.
    At most about ``max_examples`` rows are used, chosen by a hash of the key.
    Word rarities are counted over all ``documents``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marks = labels.select(F.col(key).alias("key"), F.col(label).cast("long").alias("label")).dropna()
    share = min(1.0, max_examples / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < 1_000_000 * share)
    examples = stored(texts.join(F.broadcast(marks), "key"), "examples")  # at most about max_examples short rows
    counts = _word_counts(examples, None, label=True)
    hashes, n, toxic = (counts[c].to_numpy() for c in ("word", "n", "toxic"))
    order = np.argsort(hashes.view(np.uint64))
    words, n, toxic = hashes.view(np.uint64)[order], n[order], toxic[order]
    known = spark.sparkContext.broadcast(words)
    held = _word_counts(texts, known, label=False)
    frequency = np.zeros(len(words))
    frequency[held["word"].to_numpy()] = held["n"].to_numpy()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = arrays.Powers()
        for batch in batches:
            for first, data, offsets in arrays.text_slices(batch.column("text")):
                rows, hashes, count = term_counts(data, offsets, powers)
                bounds = pa.array(np.searchsorted(rows, np.arange(len(offsets))), pa.int32())
                own = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [own.column("key"), own.column("label"),
                     pa.ListArray.from_arrays(bounds, pa.array(arrays.found(known.value, hashes))),
                     pa.ListArray.from_arrays(bounds, pa.array(count))], ["key", "label", "words", "counts"])
    kind = examples.schema["key"].dataType.simpleString()
    rows = examples.mapInArrow(vectors, f"key {kind}, label long, words array<long>, counts array<long>").orderBy("key").toArrow()
    marks = rows["label"].to_numpy().astype(float)
    pairs = [(np.asarray(w.values), np.asarray(c.values)) for w, c in zip(rows["words"], rows["counts"], strict=True)]
    weights = np.log((1 + texts.count()) / (1 + frequency)) * leaning(toxic, n - toxic, marks.sum(), (1 - marks).sum())
    return ExampleIndex.build(words, weights, pairs, marks)


def score_documents(documents: DataFrame, index: ExampleIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, predicted, evidence) for each document, from its whole text.

    ``score`` is between 0 and 1, higher for toxic; ``predicted`` is 1 from 0.5.
    ``evidence`` is the similarity of the nearest toxic example among those that
    voted, 0 without one. Texts that share no telling word with any example, null
    and empty ones included, get the share of toxic examples. Repeated rows are
    scored one by one; other columns are ignored. Memory follows the longest text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, powers = shared.value, arrays.Powers()
        for batch in batches:
            found = []
            for _, data, offsets in arrays.text_slices(batch.column("text")):
                rows, hashes, counts = term_counts(data, offsets, powers)
                words = arrays.found(index.words, hashes)
                rows, words, counts = (x[words >= 0] for x in (rows, words, counts))
                bounds = np.searchsorted(rows, np.arange(len(offsets)))
                found += [index.score(words[a:b], counts[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            score, evidence = (np.array(x, float) for x in zip(*found, strict=True)) if found else (np.empty(0),) * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(evidence)],
                ["key", "score", "predicted", "evidence"])
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, score double, predicted int, evidence double").withColumnRenamed("key", key)
