"""The document operators against brute force, on odd rows and on an empty table."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import numpy as np
import pytest

from forumtone.llm import (byte_bpe, exact_dedup, line_dedup, quality_classifier,
                           simhash_dedup, source_mixing)
from odd_rows import ODD, PASSAGE


DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


@pytest.fixture(scope="module")
def documents(spark):
    """Builds a table of (doc_id, text) pairs, with a column whose name an operator also uses."""
    def build(texts, source="a"):
        return spark.createDataFrame([(i, t, None, source, None, "own") for i, t in texts], DOCS)
    return build


def lower(text):
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


@pytest.fixture(scope="module")
def odd(documents):
    return documents(ODD)


@pytest.fixture(scope="module")
def empty(documents):
    return documents([])


def test_exact_copies(odd, empty):
    rows = exact_dedup.exact_copies(odd).collect()
    texts = [(i, lower(t)) for i, t in ODD]
    assert len(rows) == len(ODD)
    for r in rows:
        own = next(t for i, t in texts if i == r.doc_id)
        same = [i for i, t in texts if t == own]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(own.encode()).hexdigest()
    assert exact_dedup.exact_copies(empty).count() == 0


def test_chunks_follow_the_content():
    data = np.random.default_rng(3).integers(0, 256, 200_000).astype(np.uint8).tobytes()
    ends, moved = exact_dedup.chunk_ends(data), exact_dedup.chunk_ends(b"new start" + data)
    assert ends[-1] == len(data) and len(set(ends) & {e - 9 for e in moved}) > len(ends) / 2


def test_near_copies(odd, empty):
    rows = simhash_dedup.near_copies(odd).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert len(rows) == len(ODD) and prints[1] == prints[2] == prints[9] == 0
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash_dedup.drop_near_copies(odd).columns == odd.columns
    assert simhash_dedup.near_copies(empty).count() == 0


def test_close_pairs_miss_none(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**62, 60)
    flips = [sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 7), replace=False)) for _ in range(600)]
    prints = sorted({int(rng.choice(base)) ^ f for f in flips})
    for most in (1, 4):
        found = simhash_dedup.close_pairs(spark.createDataFrame(list(enumerate(prints)), "group bigint, fp bigint"), most)
        want = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if a < b and (a ^ b).bit_count() <= most}
        assert {(r.a, r.b) for r in found.collect()} == want


def test_dense_groups_of_near_copies(spark, monkeypatch):
    rng = np.random.default_rng(6)
    flip = lambda fp, n: fp ^ sum(1 << int(b) for b in rng.choice(62, n, replace=False))
    # A dense group, chains that lead away from it, and strangers.
    prints = [flip(1 << 61, rng.integers(0, 4)) for _ in range(300)]
    for _ in range(100):
        prints.append(flip(prints[-1] if rng.random() < 0.7 else int(rng.choice(prints)), 4))
    prints = [int(fp) for fp in rng.permutation(prints + rng.integers(0, 2**62, 50).tolist())]
    table = spark.createDataFrame(list(enumerate(prints)), "doc_id bigint, fp bigint")
    monkeypatch.setattr(simhash_dedup, "fingerprints", lambda docs, shingle_words: docs)
    group, before = list(range(len(prints))), None
    while group != before:
        before, group = group, [min(g for g, b in zip(group, prints) if (a ^ b).bit_count() <= 4) for a in prints]
    rows = simhash_dedup.near_copies(table).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group)) and 50 < len(set(group)) < 200
    links = simhash_dedup.first_links(table.withColumnRenamed("doc_id", "id"), 4)
    assert links.count() <= 10 * len(prints)


def test_tokens_round_trip(odd, empty):
    ranks = byte_bpe.read_ranks()
    whole = byte_bpe.encoding(ranks)
    texts = {i: t or "" for i, t in ODD} | {5: "x" * 70_000}
    # Small chunks: boundaries fall within words, blanks and a run longer than the overlap.
    rows = byte_bpe.decode(byte_bpe.encode(odd, ranks, chunk_chars=50, overlap_chars=20), ranks).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(texts[r.doc_id])
        assert bytes(r.bytes).decode() == texts[r.doc_id]
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_repeated_passages(odd, empty, documents):
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(odd, 50).collect()}
    assert rows[7] == PASSAGE and rows[8] == "start\nend" and rows[1] is None and rows[4] == "one line"
    assert rows[6] == "\n".join("a" * 50) + "\n"
    run = "\n".join(f"line {i} of a longer passage" for i in range(12))
    chain = documents([(1, "line 5 of a longer passage"), (2, f"a\n{run}\n\nb"), (3, f"c\n\n{run}\nd"), (4, run[:200])])
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(chain, 50).collect()}
    assert rows[2] == f"a\n{run}\n\nb" and rows[3] == "c\n\nd" and rows[4] == run[:200]
    assert line_dedup.drop_repeated_lines(empty, 50).count() == 0


def test_repeated_passages_equal_brute_force(documents):
    rng = random.Random(4)
    kinds = ["p q r", "s t", "u", "v w x y", " ", ""]
    texts = {i: "\n".join(rng.choice(kinds[:rng.randint(1, 6)]) for _ in range(rng.randint(0, 40))) for i in range(120)}
    first, places = {}, []
    for doc, text in texts.items():
        lines = [(n, line) for n, line in enumerate(text.split("\n")) if line.split()]
        for end in range(len(lines)):
            for start in range(end, -1, -1):
                run = lines[start:end + 1]
                if sum(len(line.split()) for _, line in run) >= 12:
                    key = tuple(line for _, line in run)
                    first.setdefault(key, (doc, run[-1][0]))
                    places.append((key, doc, [n for n, _ in run]))
                    break
    gone = {(doc, n) for key, doc, lines in places if first[key][0] != doc or lines[0] > first[key][1]
            for n in range(lines[0], lines[-1] + 1)}
    want = {doc: "\n".join(line for n, line in enumerate(text.split("\n")) if (doc, n) not in gone) for doc, text in texts.items()}
    found = line_dedup.drop_repeated_lines(documents(list(texts.items())), 12).collect()
    assert {r.doc_id: r.text for r in found} == want and gone


def test_mix_counts_repeated_rows(documents):
    docs = documents([(1, "w " * 500), (1, "w " * 500), (2, "w " * 500)]).union(documents([(1, "w " * 500), (9, "w " * 400)], "b"))
    table, mixed = source_mixing.mix(docs, weights=(1, 1))
    taken = source_mixing.words_taken(table, mixed).collect()
    texts = source_mixing.mixed_texts(docs, mixed).collect()
    assert len(taken) == 5 and all(r.taken <= 3 * r.size for r in taken)
    for source in "ab":
        words = sum(len(r.text.split()) for r in texts if r.source == source)
        assert words == sum(r.taken for r in taken if r.source == source) and abs(words - 1200) < 24


def test_targets_reshare_what_is_over(spark):
    rng = random.Random(3)
    for sizes in ([rng.choice([0, 3, 50, 900, 20_000]) for _ in range(rng.randint(1, 12))] for _ in range(6)):
        weights, full = [(1, 2, 3)[i % 3] for i in range(len(sizes))], set()
        while True:  # whoever is above its limit gets the limit, and the rest share what is left
            free = [i for i in range(len(sizes)) if i not in full]
            rest = sum(sizes) - sum(3 * sizes[i] for i in full)
            want = [3 * n if i in full else rest * weights[i] / sum(weights[j] for j in free) for i, n in enumerate(sizes)]
            over = {i for i in free if want[i] > 3 * sizes[i]}
            if not over:
                break
            full |= over
        table = spark.createDataFrame([(f"s{i:02}", n) for i, n in enumerate(sizes)], "source string, source_size bigint")
        found = [r.target for r in source_mixing.source_targets(table, (1, 2, 3)).orderBy("source").collect()]
        assert found == pytest.approx(want)


def test_mix_meets_targets(documents, empty):
    sizes = {"a": 9000, "b": 300, None: 5000, "c": 0}
    parts = [documents([(1000 * k + i, "w " * (n // 20)) for i in range(20)], s) for k, (s, n) in enumerate(sizes.items())]
    docs = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    table, mixed = source_mixing.mix(docs)
    rows = source_mixing.words_taken(table, mixed).collect()
    assert len(rows) == 80 and all(r.taken <= 3 * r.size for r in rows)
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * size
    assert next(r.target for r in rows if r.source == "b") == 900
    texts = source_mixing.mixed_texts(docs, mixed).collect()
    assert sum(len(r.text.split()) for r in texts) == sum(r.taken for r in rows)
    assert source_mixing.words_taken(*source_mixing.mix(empty)).count() == 0


def test_quality_of_labelled_texts(documents, spark, empty):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("aeioustr"), rng.integers(2, 8)))
    good = [(i, " ".join(word() for _ in range(rng.integers(20, 90))) + ".") for i in range(0, 120, 2)]
    bad = [(i, f"{word()}!! " * int(rng.integers(20, 90))) for i in range(1, 120, 2)]
    docs = documents(good + bad + [(200, None), (201, "")])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(70, None)], "doc_id bigint, quality int")
    scored = {r.doc_id: r.score for r in quality_classifier.score(docs.drop("score"), quality_classifier.fit(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 2 == 0) for i in range(60, 120)) and 0 <= scored[200] == scored[201] <= 1
    assert quality_classifier.keep_good(docs, labels).columns == docs.columns
    assert quality_classifier.keep_good(empty, labels).count() == 0
    assert quality_classifier.keep_good(docs, labels.limit(0)).count() == docs.count()
