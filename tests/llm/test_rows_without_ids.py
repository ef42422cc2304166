"""Rows that lack an id, or every value, get defined results. All of them are made up for the tests."""

from __future__ import annotations

import pytest

from forumtone.llm import (embedding_dedup, exact_dedup,
                           simhash_dedup, source_mixing)
from odd_rows import PASSAGE

ROWS = [(None, PASSAGE, "s", "v"), (None, None, None, None), (None, "x" * 40_000, "s", "v"), (1, PASSAGE, "s", "v"),
        (2, "other words", None, "v"), (2, "third text", "s", "v")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id bigint, text string, source string, version string")


def test_copies(docs):
    rows = exact_dedup.exact_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (0, 0, True), (0, 1, False), (1, 1, True), (2, 2, True), (2, 2, True)]
    assert simhash_dedup.near_copies(docs).count() == len(ROWS)
    kept = simhash_dedup.drop_near_copies(docs.union(docs)).collect()
    assert [r.doc_id for r in kept].count(None) == 3 and sorted(r.doc_id for r in kept if r.doc_id) == [1, 2]


def test_mix_takes_them(docs):
    table, mixed = source_mixing.mix(docs)
    taken = source_mixing.words_taken(table, mixed)
    texts = source_mixing.mixed_texts(docs, mixed)
    assert taken.count() == len(ROWS) and texts.columns == docs.columns
    assert taken.where("doc_id IS NULL AND taken > 0").count() > 0
    assert sum(len(r.text.split()) for r in texts.collect()) == sum(r.taken for r in taken.collect())


def test_vectors(spark):
    rows = [(None, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.99, 0.01], 1), (None, [0.0, 1.0], 2), (None, None, None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = embedding_dedup.near_vectors(table).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 0, 0, True), (0, 2, 1, False), (1, 2, 1, True), (2, 2, 1, False)]
