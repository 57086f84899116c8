"""Made-up documents for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, label int"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Reproducible nonsense with a few frequent words and line breaks."""
    r = random.Random(seed)
    out = []
    for _ in range(words):
        word = r.choice(("the", "of", "and")) if r.random() < 0.3 else f"w{r.randrange(vocabulary)}x"
        out.append(word.capitalize() if r.random() < 0.1 else word)
    return "".join(w + r.choice((" ", " ", " ", "  ", "\n", ", ")) for w in out)


ODD_TEXTS = [
    None, "", " \n\t ", "a", "A b", "é ü ß", "the the the the the the", "x" * 5000, "\x00 \x1f ok", "Ünï cödé 😀 テスト",
    "one\ntwo\none\r\none\n\none", "a b c a b c a b", prose(1, 3000), prose(2, 60), prose(2, 60), prose(2, 61),
]


def documents(spark, texts=None):
    """The odd texts with repeated rows and a clashing extra column."""
    texts = ODD_TEXTS if texts is None else texts
    return spark.createDataFrame(
        [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, i % 2) for i, t in enumerate(texts)], SCHEMA)
