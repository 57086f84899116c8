"""Learned operators: accuracy on documents they have not seen, and exactness of their search."""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np

from tests.llm.texts import ODD_TEXTS, documents, prose
from tidemart.llm import arrays, language, toxicity

SYLLABLES = {"aa": ["lo", "ra", "mi", "ta"], "bb": ["sch", "ung", "er", "ein"], "cc": ["eau", "oi", "ent", "que"]}


def speech(name, seed, words=12):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[name], k=r.randint(1, 3))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    train = [(speech(x, i), x) for x in SYLLABLES for i in range(40)] + [(None, "aa"), ("lost", None)]
    model = language.train(spark.createDataFrame(train, "text string, lang string"))
    fresh = [speech(x, 1000 + i) for x in SYLLABLES for i in range(20)]
    got = {r.doc_id: r for r in language.identify(documents(spark, fresh), model).collect()}
    assert [got[i].lang_pred for i in range(60)] == [x for x in SYLLABLES for _ in range(20)]
    assert all(0 <= r.score <= 1 for r in got.values())
    odd = {r.doc_id: r.lang_pred for r in language.identify(documents(spark), model).collect()}
    assert len(odd) == len(ODD_TEXTS)
    assert all((odd[i] == "und") == (not any(c.isalpha() for c in t or "")) for i, t in enumerate(ODD_TEXTS))
    empty = language.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify(documents(spark), empty).collect()} == {"und"}


def test_doubt_is_judged_by_every_row(spark):
    # Made up: one odd text stands in a third of the rows.
    train = [(speech("aa", i), "aa") for i in range(40)] + [("zq xw vk " * 4, "aa")] * 20
    rows = spark.createDataFrame(train, "text string, lang string")
    model = language.train(rows)
    own = np.array([r.entropies[0] for r in model.entropies(rows, "lang", "text").collect()])
    assert abs(model.limits[0] - (np.quantile(own, 0.99, method="inverted_cdf") + 3 * own.std())) < 0.005


@dataclass
class PlainModel:
    """Log-probabilities by order: sorted gram keys with a column per language, and back-off weights by context."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    backoff: list[tuple[np.ndarray, np.ndarray]]
    alphabet: int

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> PlainModel:
        """Estimate the models from the gram counts (keys, counts) of each language."""
        names = sorted(counts)
        every = np.unique(np.concatenate([counts[x][0] for x in names] or [np.empty(0, np.uint64)]))
        model = cls(names, [], [], len(np.unique(every & language._SUFFIX[1])) + 1)
        tables = [dict() for _ in range(language.ORDER + 1)]
        for name in names:
            keys, n = counts[name]
            for order in range(language.ORDER, 0, -1):
                tables[order][name] = keys, n.astype(float)
                # Lower orders count the distinct characters seen before a gram, not its occurrences.
                keys, n = np.unique(keys & language._SUFFIX[order - 1], return_counts=True)
        for order in range(1, language.ORDER + 1):
            keys = np.unique(np.concatenate([t[0] for t in tables[order].values()] or [every]))
            contexts = np.unique(keys >> language._CHAR)
            weight = np.ones((len(contexts), len(names)))
            direct = np.zeros((len(keys), len(names)))
            for i, name in enumerate(names):
                own, n = tables[order][name]
                once, twice = (n == 1).sum(), (n == 2).sum()
                discount = once / (once + 2 * twice) if once and twice else 0.5
                place = np.searchsorted(contexts, own >> language._CHAR)
                total = np.bincount(place, n, len(contexts))
                kinds = np.bincount(place, minlength=len(contexts))
                seen = total > 0
                weight[seen, i] = discount * kinds[seen] / total[seen]
                direct[np.searchsorted(keys, own), i] = (n - discount) / total[place]
            lower = np.exp(model.score(keys & language._SUFFIX[order - 1], order - 1))
            chance = direct + weight[np.searchsorted(contexts, keys >> language._CHAR)] * lower
            model.grams.append((keys, np.log(chance).astype(np.float32)))
            model.backoff.append((contexts, np.log(weight).astype(np.float32)))
        return model

    def score(self, keys: np.ndarray, order: int = language.ORDER) -> np.ndarray:
        """Log-probability of each packed gram in each language."""
        if not order:
            return np.full((len(keys), len(self.languages)), -np.log(self.alphabet), np.float32)
        known, chance = self.grams[order - 1]
        at = arrays.found(known, keys)
        out = chance[at] if len(chance) else np.zeros((len(keys), len(self.languages)), np.float32)
        new = np.flatnonzero(at < 0)
        if len(new):
            contexts, weight = self.backoff[order - 1]
            place = arrays.found(contexts, keys[new] >> language._CHAR)
            out[new] = self.score(keys[new] & language._SUFFIX[order - 1], order - 1)
            out[new[place >= 0]] += weight[place[place >= 0]]
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and the texts' numbers of characters."""
        keys, counts = language.gram_keys(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(counts)
        if len(full):
            starts = np.concatenate(([0], np.cumsum(counts)[:-1]))[full]
            sums[full] = np.add.reduceat(self.score(keys), starts, 0, np.float64)
        return -sums / np.maximum(counts, 1)[:, None], counts


def test_every_gram_counts_in_blocks_of_any_size(spark):
    train = [(speech(x, i), x) for x in SYLLABLES for i in range(30)] + [("日本語 東京都 한국어말 한국어", "cc")]
    texts = [speech(x, 500 + i) for x in SYLLABLES for i in range(5)] + ["東京 한국어말 Ünï xyz", *filter(None, ODD_TEXTS)]
    counts = {x: np.unique(language.gram_keys([t for t, y in train if y == x])[0], return_counts=True) for x in SYLLABLES}
    want, chars = PlainModel.fit(counts).entropies(texts)
    for size in (10_000_000, 600):
        model = language.train(spark.createDataFrame(train, "text string, lang string"), block_values=size)
        assert (len(model.blocks) > 1) == (size == 600)
        got = {r.key: r for r in model.entropies(documents(spark, texts), "doc_id", "text").collect()}
        assert [got[i].chars for i in range(len(texts))] == chars.tolist()
        full = [i for i in range(len(texts)) if chars[i]]
        np.testing.assert_allclose([got[i].entropies for i in full], want[full], atol=1e-4)


def test_character_models_are_distributions():
    keys, counts = np.unique(language.gram_keys([speech("aa", 1, 200), speech("aa", 2, 50)])[0], return_counts=True)
    model = PlainModel.fit({"aa": (keys, counts)})
    letters = np.append(model.grams[0][0], np.uint64(0x7A7A))  # one character the model has not seen
    for context in (keys[5] >> np.uint64(16), np.uint64(0), np.uint64(0x7B7B7B)):
        total = np.exp(model.score((context << np.uint64(16)) | letters)[:, 0]).sum()
        assert abs(total - 1) < 0.02


def insults(seed):
    # Made-up insults stand for the real vocabulary.
    return " ".join(random.Random(seed).choices(["grobnik", "snurfel", "plotzwad", "grobnikly"], k=6))


def test_toxic_texts_are_told_apart(spark):
    texts = [prose(i, 150, 3000) + (insults(i) if i % 4 == 0 else "") for i in range(400)] + ODD_TEXTS
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(300)] + [(301, None, 0)], "doc_id long, toxic int, text int")
    index = toxicity.train(rows, labels)
    got = {r.doc_id: r for r in toxicity.score_documents(rows, index).collect()}
    assert len(got) == len(texts)
    assert all(got[i].predicted == (i % 4 == 0) for i in range(300, 400))
    assert all(0 <= r.score <= 1 for r in got.values()) and not any(got[400 + i].predicted for i in range(len(ODD_TEXTS)))
    nothing = toxicity.train(rows, labels.limit(0))
    assert toxicity.score_documents(rows, nothing).where("predicted = 1").count() == 0


def test_search_equals_the_cosine_with_every_example():
    r = np.random.default_rng(3)
    for size, examples in ((5, 3), (60, 700), (400, 300)):
        weights = r.random(size) ** 3 * r.choice([0, 1, 1], size)
        chance = 1 / np.arange(1, size + 1)

        def text():
            words = np.unique(r.choice(size, r.integers(0, 40), p=chance / chance.sum()))
            return words, r.integers(1, 4, len(words))

        def dense(words, counts):
            out = np.zeros(size)
            out[words] = (1 + np.log(counts)) * weights[words]
            return out / max(np.sqrt((out ** 2).sum()), 1e-300)
        vectors = [text() for _ in range(examples)]
        labels = r.integers(0, 2, examples).astype(float)
        index = toxicity.ExampleIndex.build(np.arange(size, dtype=np.uint64), weights, vectors, labels)
        every = np.array([dense(*v) for v in vectors])
        for query in [text() for _ in range(100)]:
            best = np.sort(every @ dense(*query))[::-1][:15]
            np.testing.assert_allclose(index.nearest(*query)[1], best[best > 0], atol=1e-9)


def test_a_rare_toxic_word_is_enough(spark):
    texts = [prose(i, 150, 3000) + (insults(i) if i % 4 == 0 else "") for i in range(300)]
    for i in range(8, 48, 4):  # a made-up insult that a few examples hold instead of the frequent ones
        texts[i] = prose(i, 150, 3000) + " vorkelhund"
    rows = spark.createDataFrame(list(enumerate([*texts, prose(999, 150, 3000) + " vorkelhund"])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = toxicity.score_documents(rows.where("doc_id = 300"), toxicity.train(rows, labels)).first()
    assert got.predicted == 1 and got.evidence > 0
