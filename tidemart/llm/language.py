"""Language identification with interpolated Kneser-Ney character models.

One model per language predicts each letter, or the end of the word, from up to
three characters before it in the word. Probabilities are estimated in stored tables
that hold every gram. A log-probability is a sum: for each order the back-off
weight of the context, plus what knowing the gram adds. So the tables are cut
into blocks of bounded size by a hash of the key, each block passes over the
documents once, and the sums of the blocks are added up per document. The
language with the least cross-entropy per character wins.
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

ORDER = 4
UNKNOWN = "und"
BLOCK_VALUES = 4_000_000
SCALES = (3.0, 5.0, 10.0, 20.0, 30.0, 50.0, 80.0)
SLICE_CHARS = 1 << 19

_LETTERS = np.array([i if chr(i).isalpha() else 0 for i in range(1 << 16)], np.uint16)
_SUFFIX = [np.uint64((1 << 16 * n) - 1) for n in range(ORDER)] + [np.uint64((1 << 64) - 1)]
_CHAR = np.uint64(16)


def gram_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed key of every character with its context, and the number of keys of each text.

    Letters are lower-cased; what lies between words counts as one word end.
    Contexts stop at the start of the word, so texts never mix.
    """
    lower = [t.lower() for t in texts]
    points = np.frombuffer(("\n".join(lower) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = _LETTERS[np.minimum(points, 0xFFFF)]
    for point in np.unique(points[points > 0xFFFF]):
        chars[points == point] = 0xFFFF if chr(point).isalpha() else 0
    before = np.concatenate(([0], chars[:-1])).astype(np.uint16)
    kept = (chars > 0) | (before > 0)
    bounds = np.cumsum([0, *(len(t) + 1 for t in lower)])
    counts = np.diff(np.concatenate(([0], np.cumsum(kept)))[bounds])
    chars = chars[kept].astype(np.uint64)
    keys, context, inside = chars.copy(), chars, np.ones(len(chars), bool)
    for n in range(1, ORDER):
        context = np.concatenate((np.zeros(1, np.uint64), context[:-1]))[:len(chars)]
        inside &= context > 0
        keys |= np.where(inside, context, np.uint64(0)) << np.uint64(16 * n)
    return keys, counts


def _slices(texts: list) -> Iterator[list[str]]:
    """Runs of texts of about ``SLICE_CHARS`` characters; null counts as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def count_grams(documents: DataFrame, language: str = "lang", text: str = "text") -> DataFrame:
    """(lang, gram, n): how often each packed gram occurs in the texts of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            for name in batch.column("lang").unique().to_pylist():
                chosen = batch.filter(pa.compute.equal(batch.column("lang"), name)).column("text").to_pylist()
                for part in _slices(chosen):
                    parts = held.setdefault(name, [])
                    parts.append(np.unique(gram_keys(part)[0], return_counts=True))
                    if len(parts) > 16:
                        held[name] = [_merged(parts)]
        for name, parts in held.items():
            keys, counts = _merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])
    rows = documents.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    return (rows.mapInArrow(run, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def estimate(grams: DataFrame) -> tuple[DataFrame, int]:
    """(part, key, lang, value) of every gram and context, and the number of different characters.

    Part 2 * order holds the logarithms of the contexts' back-off weights, part
    2 * order + 1 what a known gram adds to the logarithm of its backed-off chance.
    """
    counts = {ORDER: grams}
    for order in range(ORDER - 1, 0, -1):
        # Lower orders count the distinct characters seen before a gram, not its occurrences.
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1))
        counts[order] = stored(counts[order + 1].groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n")), "grams")
    alphabet = counts[1].select("gram").distinct().count() + 1
    chances, parts = None, []
    for order in range(1, ORDER + 1):
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discounts = counts[order].groupBy("lang").agg(
            F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5).alias("discount"))
        own = counts[order].withColumn("context", F.shiftrightunsigned("gram", 16))
        contexts = (own.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
                    .join(F.broadcast(discounts), "lang")
                    .withColumn("weight", F.col("discount") * F.col("kinds") / F.col("total")))
        own = own.join(contexts, ["lang", "context"])
        if order == 1:
            own = own.withColumn("lower", F.lit(1 / alphabet))
        else:
            lower = chances.select("lang", F.col("gram").alias("shorter"), F.col("chance").alias("lower"))
            own = (own.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1)))
                   .join(lower, ["lang", "shorter"]))
        backed_off = F.col("weight") * F.col("lower")
        chance = (F.col("n") - F.col("discount")) / F.col("total") + backed_off
        chances = stored(own.select("lang", "gram", chance.alias("chance"), F.log(chance / backed_off).alias("value")), "chances")
        parts += [contexts.select(F.lit(2 * order).alias("part"), F.col("context").alias("key"), "lang",
                                  F.log("weight").alias("value")),
                  chances.select(F.lit(2 * order + 1).alias("part"), F.col("gram").alias("key"), "lang", "value")]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionAll(part)
    return stored(every, "language_model"), alphabet


class Block:
    """Some rows of the estimated table: for each part sorted keys with a column per language."""

    def __init__(self, rows: pa.Table, languages: int) -> None:
        part, key, lang, value = (rows.column(c).to_numpy() for c in ("part", "key", "lang", "value"))
        key, self.languages, self.parts = key.view(np.uint64), languages, {}
        for i in np.unique(part):
            own = part == i
            keys, place = np.unique(key[own], return_inverse=True)
            values = np.zeros((len(keys), languages))
            values[place, lang[own]] = value[own]
            self.parts[int(i)] = keys, values

    def sums(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """What the block adds to each text's log-probability in each language, and the texts' numbers of characters."""
        keys, counts = gram_keys(texts)
        out = np.zeros((len(texts), self.languages))
        full = np.flatnonzero(counts)
        if len(full):
            grams, place = np.unique(keys, return_inverse=True)
            value = np.zeros((len(grams), self.languages))
            for part, (known, values) in self.parts.items():
                shorter = grams & _SUFFIX[part // 2]
                at = arrays.found(known, shorter if part % 2 else shorter >> _CHAR)
                value[at >= 0] += values[at[at >= 0]]
            out[full] = np.add.reduceat(value[place], np.concatenate(([0], np.cumsum(counts)[:-1]))[full], 0)
        return out, counts


@dataclass
class LanguageModel:
    """The broadcast blocks of the estimated table, and what turns entropies into verdicts."""

    languages: list[str]
    blocks: list
    alphabet: int
    scale: float = 30.0
    limits: np.ndarray | None = None

    def entropies(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """(key, chars, entropies): letters and word ends of each text, and its cross-entropy per one in each language."""
        rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
        kind = rows.schema["key"].dataType.simpleString()
        if len(self.blocks) > 1:  # every pass must see the same row numbers
            rows = stored(rows, "numbered")

        def add(block):
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    parts = [block.value.sums(part) for part in _slices(batch.column("text").to_pylist())]
                    sums, chars = [x for s, _ in parts for x in s.tolist()], [x for _, n in parts for x in n.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("row"), batch.column("key"), pa.array(chars, pa.int64()),
                         pa.array(sums, pa.list_(pa.float64()))], ["row", "key", "chars", "sums"])
            return rows.mapInArrow(run, f"row long, key {kind}, chars long, sums array<double>")
        found = add(self.blocks[0])
        for block in self.blocks[1:]:
            found = found.unionAll(add(block))
        if len(self.blocks) > 1:
            found = found.groupBy("row", "key", "chars").agg(
                F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(len(self.languages)))).alias("sums"))
        unseen = float(np.log(self.alphabet))
        return found.select("key", "chars", F.transform(
            "sums", lambda x: unseen - x / F.greatest("chars", F.lit(1))).alias("entropies"))

    def confidence(self, entropies: np.ndarray) -> np.ndarray:
        """Calibrated probability of each language."""
        odds = np.exp(-self.scale * (entropies - entropies.min(1, keepdims=True)))
        return odds / odds.sum(1, keepdims=True)

    def calibrate(self, documents: DataFrame) -> None:
        """Fit the confidence scale to known (lang, text), and the entropy above which a language is doubtful.

        Every row counts. Entropies are counted by the thousandth, so what comes back
        does not grow with the rows. Each language weighs the same in the scale.
        """
        self.limits = np.full(len(self.languages), np.inf)
        judges = [LanguageModel(self.languages, [], self.alphabet, scale) for scale in SCALES]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, right = np.arange(batch.num_rows), batch.column("right").to_numpy()
                entropies = np.array(batch.column("entropies").to_pylist(), float).reshape(len(rows), -1)
                losses = [-np.log(np.maximum(judge.confidence(entropies)[rows, right], 1e-9)) for judge in judges]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(right), pa.array(np.ceil(entropies[rows, right] * 1000) / 1000), *map(pa.array, losses)],
                    ["right", "own", *(f"loss{i}" for i in range(len(SCALES)))])
        known = self.entropies(documents, "lang", "text").where("chars > 0")
        number = F.array_position(F.array(*map(F.lit, self.languages)).cast("array<string>"), F.col("key")) - 1
        losses = [f"loss{i}" for i in range(len(SCALES))]
        counted = (known.select(number.cast("int").alias("right"), "entropies")
                   .mapInArrow(run, ", ".join(["right int, own double", *(f"{c} double" for c in losses)]))
                   .groupBy("right", "own").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in losses)).toArrow())
        right, own, n = (counted.column(c).to_numpy() for c in ("right", "own", "n"))
        total = np.zeros(len(SCALES))
        for i in np.unique(right):
            mine = right == i
            values, times = own[mine], n[mine]
            spread = np.sqrt(np.average((values - np.average(values, weights=times)) ** 2, weights=times))
            self.limits[i] = np.quantile(values, 0.99, weights=times, method="inverted_cdf") + 3 * spread
            total += [counted.column(c).to_numpy()[mine].sum() / times.sum() for c in losses]
        if len(right):
            self.scale = SCALES[int(total.argmin())]


def train(documents: DataFrame, language: str = "lang", text: str = "text",
          block_values: int = BLOCK_VALUES) -> LanguageModel:
    """Model of the languages of labelled documents; rows with a null text or language teach nothing.

    Grams are counted over all rows and all of them count. The model is read in
    blocks of about ``block_values`` numbers, so any size works. Calibration uses
    all rows too.
    """
    documents = documents.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    grams = stored(count_grams(documents), "grams")
    names = sorted(r.lang for r in grams.select("lang").distinct().collect())
    table, alphabet = estimate(grams)
    number = F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("lang")) - 1
    table = table.select("part", "key", number.cast("int").alias("lang"), "value")
    count = table.count() * len(names) // block_values + 1
    blocks = [documents.sparkSession.sparkContext.broadcast(Block(
        table.where(F.pmod(F.xxhash64("part", "key"), F.lit(count)) == i).toArrow(), len(names))) for i in range(count)]
    model = LanguageModel(names, blocks, alphabet)
    model.calibrate(documents)
    return model


def identify(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score, accepted) for each document, from its whole text.

    ``score`` is the calibrated probability of the language. ``accepted`` is
    false where even the best language fits worse than its own texts do. Null
    texts and texts without a letter get ``und``, score 0. Repeated rows are read
    one by one; other columns are ignored.
    """
    names, limits = np.array([*model.languages, UNKNOWN], object), model.limits
    judge = LanguageModel(model.languages, [], model.alphabet, model.scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            known = (batch.column("chars").to_numpy() > 0) & (len(judge.languages) > 0)
            entropies = np.array(batch.column("entropies").to_pylist(), float).reshape(rows, len(judge.languages))[known]
            first = np.full(rows, len(judge.languages))
            chance, fits = np.zeros(rows), np.zeros(rows, bool)
            if known.any():
                first[known] = entropies.argmin(1)
                chance[known] = judge.confidence(entropies).max(1)
                fits[known] = entropies.min(1) <= limits[first[known]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names[first], pa.string()), pa.array(chance), pa.array(fits)],
                ["key", "lang_pred", "score", "accepted"])
    rows = model.entropies(documents.withColumn(key, F.col(key).cast("long")), key, text)
    return rows.mapInArrow(run, "key long, lang_pred string, score double, accepted boolean").withColumnRenamed(
        "key", key)
