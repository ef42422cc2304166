"""Removal of repeated word sequences against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from forumtone.llm import substring_dedup
from odd_rows import ODD

DOCS = "doc_id bigint, text string, version string, marks string"


def expected(texts, window):
    """Words, removed words and digest of the rest for each text, in order."""
    words = [(t or "").encode().split() for t in texts]
    runs = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if runs[tuple(w[i:i + window])] > 1 for k in range(window)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def random_texts(seed):
    """Texts of few words that share passages, some of them only in part or with themselves."""
    rng = random.Random(seed)
    prose = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(n)]
    passages = [prose(rng.randint(12, 70)) for _ in range(8)]
    texts = []
    for _ in range(150):
        words = prose(rng.randint(0, 30))
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(passages)
            start = rng.choice([0, 0, rng.randint(0, 11)])
            words += p[start:rng.choice([len(p), rng.randint(start, len(p))])] + prose(rng.choice([0, 1, 9]))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts + ["x " * 50, "y z " * 40, "y z " * 10, "v " * 34, "É é " * 14]


@pytest.mark.parametrize("seed, window", [(1, 35), (2, 14)])
def test_repeats_go(spark, monkeypatch, seed, window):
    # Small shards: passages are dealt to several of them, and read by several tasks.
    for name, size in (("SHARD", 150), ("STRETCH", 40), ("READ", 2000)):
        monkeypatch.setattr(substring_dedup, name, size)
    texts = random_texts(seed) + [t for _, t in ODD]
    docs = spark.createDataFrame([(None if i % 9 == 0 else i // 2, t, "own", "own") for i, t in enumerate(texts)], DOCS)
    found = substring_dedup.remove_repeats(docs, window).collect()
    want = [(None if i % 9 == 0 else i // 2, *row) for i, row in enumerate(expected(texts, window))]
    assert Counter(map(tuple, found)) == Counter(want)
    assert sum(row[2] > 0 for row in want) > 50


def test_empty_and_repeated_rows(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (None, None, None, None)], DOCS)
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.remove_repeats(docs).collect()) == [(0, 0), (1, 40), (1, 40)]


def test_matches_are_maximal():
    automaton = substring_dedup.SuffixAutomaton(list("abcabxabcd"))
    assert list(automaton.matches(list("zabcabcdab"), 3)) == [(1, 0, 5), (4, 6, 4)]
