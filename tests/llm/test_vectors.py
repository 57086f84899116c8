"""Vector search and vector codes against plain versions over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tidemart.llm.nearest import nearest_vectors
from tidemart.llm.vector_codes import encode, train, with_group_error

SCHEMA = "vec_id long, embedding array<float>, label int, key string, vector int"
ODD = [None, [], [float("nan")] + [0.5] * 31, [None] + [0.5] * 31, [float("inf")] + [0.5] * 31, [0.5] * 7]


def table(spark, vectors):
    """Vectors with clashing extra columns."""
    rows = [(i, v, i % 3 if i % 4 else None, "k", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def clustered(seed, count, size=32, spread=0.3):
    """Reproducible vectors of different lengths around a few centres, with copies."""
    r = np.random.default_rng(seed)
    centres = r.standard_normal((8, size))
    found = centres[r.integers(0, 8, count)] + spread * r.standard_normal((count, size))
    found *= r.uniform(0.2, 3, (count, 1))
    found[count // 2:count // 2 + count // 10] = found[0]
    return found.astype(np.float32).astype(float).tolist()


@pytest.mark.parametrize("spread", [0.1, 2.0])
def test_search_finds_the_largest_inner_products(spark, spread):
    vectors = clustered(4, 3000, spread=spread) + ODD + [[0.0] * 32]
    frame = table(spark, vectors)
    got = {}
    for r in nearest_vectors(frame, frame.where("vec_id % 20 = 0"), k=20).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    full = np.array(vectors[:3000])
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for query, found in got.items():
        scores = (full * full[query]).sum(1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != query][:20]
        assert sorted(found) == list(range(1, 21)) and query not in {i for i, _ in found.values()}
        assert all(math.isclose(score, scores[i], rel_tol=1e-12, abs_tol=1e-12) for i, score in found.values())
        ranked = [found[x] for x in range(1, 21)]
        assert ranked == sorted(ranked, key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in ranked} & set(order))
    assert hits >= 0.97 * 20 * len(got)


def test_search_of_small_tables_returns_every_candidate(spark):
    frame = table(spark, [[1.0, 0.0], [0.5, 0.5], None, [0.0, 0.0], [-1.0, 0.0], [0.5, 0.5]])
    got = [tuple(r) for r in nearest_vectors(frame, frame.where("vec_id = 0")).collect()]
    assert sorted(got) == [(0, 1, 1, 0.5), (0, 2, 5, 0.5), (0, 3, 4, -1.0)]
    assert nearest_vectors(frame.limit(0), frame).count() == 0
    assert nearest_vectors(frame, frame.limit(0)).count() == 0


def plain_codes(vectors, parts=16, entries=64, rounds=2):
    """Codes and errors by comparing every part with every entry in Python integers."""
    rows = [[math.floor(256 * x) for x in v] for v in vectors]
    width = len(rows[0]) // parts
    cut = [[row[p * width:(p + 1) * width] for row in rows] for p in range(parts)]
    books = [[list(x) for x in own[:entries]] for own in cut]

    def nearest(part, value):
        return min((sum((a - b) ** 2 for a, b in zip(value, entry, strict=True)), i)
                   for i, entry in enumerate(books[part]))
    for _ in range(rounds):
        for part in range(parts):
            groups = {}
            for value in cut[part]:
                groups.setdefault(nearest(part, value)[1], []).append(value)
            for i, group in groups.items():
                books[part][i] = [sum(x) // len(group) for x in zip(*group, strict=True)]
    final = [[nearest(p, cut[p][i]) for p in range(parts)] for i in range(len(rows))]
    return books, ["".join(f"{i:02x}" for _, i in row) for row in final], [sum(d for d, _ in row) for row in final]


@pytest.mark.parametrize(("count", "size"), [(400, 48), (20, 32), (150, 16)])
def test_codes_equal_plain_integer_arithmetic(spark, count, size):
    vectors = clustered(count, count, size)
    r = random.Random(1)
    places = sorted(r.sample(range(count), 5))
    mixed = list(vectors)
    for place in places:
        mixed.insert(place, r.choice(ODD[:3]) if size != 32 else r.choice(ODD))
    frame = table(spark, mixed)
    books, codes, errors = plain_codes([v for v in mixed if v and len(v) == size and all(
        x is not None and math.isfinite(x) for x in v)])
    trained = train(frame)
    assert trained.entries.tolist() == books
    got = with_group_error(encode(frame, trained)).orderBy("vec_id").collect()
    assert [r.code for r in got] == codes and [r.error for r in got] == errors
    totals = {}
    for r in got:
        totals[r.label] = totals.get(r.label, 0) + r.error
    assert all(r.label_error == totals[r.label] for r in got)


def test_codes_of_an_empty_table(spark):
    frame = table(spark, [None, []])
    assert train(frame) is None
    assert with_group_error(encode(frame, None)).count() == 0
