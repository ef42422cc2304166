"""Vector codes and hard negatives against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumtone.llm import hard_negatives, vector_codes

VECTORS = "vec_id bigint, embedding array<double>, label int, anchor string, code string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 20))
    x = centres[rng.integers(0, 12, 700)] + rng.normal(size=(700, 20)) * rng.choice([0, 0.1, 0.6], (700, 1))
    return [(i, v.tolist(), None if i % 41 == 0 else int(rng.integers(0, 4)), "own", "own") for i, v in enumerate(x)]


@pytest.fixture(scope="module")
def table(spark, rows):
    odd = [(900, None, 1), (901, [0.0, None] * 10, 1), (902, [math.nan] * 20, 1), (903, [1e300] * 20, 1), (904, [], 1),
           (905, [1.0, 2.0], 1), (906, [math.inf] * 20, None)]
    return spark.createDataFrame(rows + [(*r, "own", "own") for r in odd], VECTORS)


def test_nearest_entries_are_the_nearest():
    rng = np.random.default_rng(1)
    for spread in (2, 5000):
        parts, entries = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (16, 3))
        entries[7] = entries[3]
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        number, best = vector_codes.nearest_entries(parts, entries)
        assert (number == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_codes(table, rows):
    codes, codebooks = vector_codes.compress(table, parts=8, entries=16, rounds=3, scale=64)
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64)
    for k, part in enumerate(np.array_split(x, 8, axis=1)):
        book = part[:16].copy()
        for _ in range(3):
            nearest = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for entry in set(nearest.tolist()):
                own = part[nearest == entry]
                book[entry] = own.sum(axis=0) // len(own)
        assert (book == codebooks[k]).all()
    found = {r.vec_id: r for r in codes.collect()}
    assert sorted(found) == [r[0] for r in rows]
    whole = np.array([np.concatenate([book[c] for book, c in zip(codebooks, found[r[0]].code)]) for r in rows])
    assert [found[r[0]].error for r in rows] == ((x - whole) ** 2).sum(axis=1).tolist()
    assert vector_codes.compress(table.limit(0))[0].count() == 0
    few, books = vector_codes.compress(table.where("vec_id < 3").union(table.where("vec_id < 3")))
    assert few.count() == 6 and len(books[0]) == 6 and {r.error for r in few.collect()} == {0}


def test_hard_negatives(table, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    doubled = table.union(table.where("vec_id % 2 = 0"))
    found = hard_negatives.mine(doubled, F.col("vec_id") % 20 == 0).collect()
    x = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v, label, *_ in rows if label is not None}
    labels = {r[0]: r[2] for r in rows}
    want = set()
    for a in [i for i in x if i % 20 == 0]:
        best = sorted((-int(x[a] @ x[i]), i) for i in x if i != a)
        for p, positive in [s for s in best if labels[s[1]] == labels[a]][:5]:
            fits = [(s, i) for s, i in best if labels[i] != labels[a] and -80 * p <= -100 * s <= -100 * p]
            want |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(fits[:5])}
    assert len(want) > 500 and sorted(map(tuple, found)) == sorted(want)
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(table, F.lit(False)).count() == 0


def test_segments_bound_the_product():
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(2, 300, 21)) + rng.normal(size=(2, 300, 1))
    for length in hard_negatives.SEGMENTS:
        (mean_a, apart_a), (mean_b, apart_b) = (hard_negatives.summarise(v, length) for v in (a, b))
        assert (np.abs(a @ b.T - mean_a @ mean_b.T) <= apart_a @ apart_b.T + 1e-9).all()
