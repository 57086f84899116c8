"""Runs of words against a search of every period."""

from __future__ import annotations

import hashlib
import random

from tests.llm.texts import ODD_TEXTS, documents
from tidemart.llm.runs import collapse_runs, run_report


def plain_runs(words, min_length=6, min_exponent=4):
    """All runs, found by comparing every word with the one a period later, for every period."""
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_length, min_exponent * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(r):
    """Made-up words with repeated phrases of many periods, some of them nested or overlapping."""
    words = []
    while len(words) < r.randint(0, 150):
        phrase = [r.choice("abc") for _ in range(r.randint(1, 9))]
        words += (phrase * 60)[:r.randint(1, 70)] if r.random() < 0.6 else phrase
    return words


def test_runs_equal_a_search_of_every_period(spark):
    r = random.Random(3)
    texts = [*ODD_TEXTS, *(" ".join(repetitive(r)) for _ in range(600)), "ha " * 40_000, " ".join(["x y"] * 3)]
    got = {x.doc_id: x for x in collapse_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if i != len(texts) - 2 else [(0, 40_000, 1)]
        assert [tuple(x) for x in got[i].runs] == runs
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert got[i].collapsed.encode() == b" ".join(w for j, w in enumerate(words) if j not in dropped)


def test_report_names_the_run_with_most_periods(spark):
    texts = ["a b a b a b a b x y y y y y y y", "q " * 8 + "r " * 8, "no run here", None]
    got = {r.doc_id: r for r in run_report(documents(spark, texts)).collect()}
    assert tuple(got[0])[1:6] == (2, 9, 7, 1, 7000)
    assert tuple(got[1])[1:6] == (2, 0, 8, 1, 8000)
    assert got[1].runs_sha256 == hashlib.sha256(b"0,8,1\n8,8,1\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"q r").hexdigest()
    for i in (2, 3):
        assert tuple(got[i])[1:6] == (0, None, None, None, None)
        assert got[i].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_report(documents(spark, [])).count() == 0
