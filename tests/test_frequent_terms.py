"""Frequent terms against exact document frequencies on built rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows, table_dir
from forumtone.functions import text
from forumtone.operators import corpus, frequent
from forumtone.operators.versions import latest_derived, latest_versions
from forumtone.sources.tables import read_table


@pytest.mark.parametrize("support", [0.01, 0.15])
def test_frequent_terms_are_exact(spark, support):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    docs = []
    for d in range(2000):
        terms = [vocab[min(int(rng.paretovariate(1.2)) - 1, 399)] for _ in range(rng.randint(0, 30))]
        terms += ["everywhere"] * 3  # repeats inside one document count once
        docs.append((d, terms))
    docs.append((2000, None))
    df = spark.createDataFrame(docs, "id int, terms array<string>")
    truth = Counter(t for _, ts in docs if ts is not None for t in set(ts))
    # At the higher support, a sample is drawn first.
    assert (frequent.sample_size(support, 0.99) < 2000) == (support == 0.15)
    got = {r.term: r.doc_freq for r in frequent.frequent_terms(df, support=support).collect()}
    assert got == {term: n for term, n in truth.items() if n >= support * 2000}
    by_key = frequent.frequent_terms(df, support=support, key="id", total=2000)
    assert {r.term: r.doc_freq for r in by_key.collect()} == got
    assert frequent.frequent_terms(df.limit(0)).count() == 0


def test_texts_are_tokenized_once_when_counting(spark):
    df = spark.createDataFrame([(i, f"a{i % 3} b, c") for i in range(9)], "id int, body string")
    counted = frequent.frequent_terms(text.with_terms(df), support=0.5, key="id", total=9)
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert {r.term: r.doc_freq for r in counted.collect()} == {"b": 9, "c": 9}


def test_texts_are_not_shuffled(spark, data_root):
    comments = read_table(spark, table_dir(data_root, "odd"), "forum_comments")
    plan = corpus.corpus_term_document_frequency(comments)._jdf.queryExecution().optimizedPlan().toString()
    rows = corpus.scoring_terms(comments)
    exchanged = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanged and "body" in plan and not any("body" in line for line in exchanged)


def test_latest_derived_equals_latest(spark, data_root):
    rows = read_table(spark, table_dir(data_root, "odd"), "forum_comments").select("id", "retrieved_on", "score")
    derive = lambda df: df.select("id", "retrieved_on", (F.col("score") * 2).alias("double"))
    want = spark_rows(derive(latest_versions(rows)))
    for most_keys in (0, 1000_000):  # with and without the broadcast
        assert spark_rows(latest_derived(rows, derive, most_keys=most_keys)) == want
