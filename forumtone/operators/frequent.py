"""Frequent terms of a corpus in bounded memory: candidates from a sample, then exact counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.operators.splits import id_sample

# Part of the support that a term needs in the sample.
LOWERED = 0.5


def sample_size(support: float, confidence: float, lowered: float = LOWERED) -> int:
    """Documents to draw so that a term at ``support`` reaches the lowered support with this confidence.

    By Chernoff's bound on the lower tail of the term's count in the sample.
    """
    return math.ceil(2 * math.log(1 / (1 - confidence)) / ((1 - lowered) ** 2 * support))


def frequent_terms(docs: DataFrame, terms_col: str = "terms", support: float = 0.001,
                   confidence: float = 0.99, seed: int = 42, key: str | None = None,
                   total: int | None = None) -> DataFrame:
    """Terms held by at least ``support`` of all documents: term and doc_freq, which is exact.

    ``docs`` holds one row per document with an array of terms; a document
    counts once per term, and a NULL array isn't a document. Only terms that
    reach half the support in a sample are counted, so a task holds no more
    groups than there are terms per document over half the support, however
    many terms the corpus has. A term is missed with a chance of at most
    ``1 - confidence``. A corpus no larger than the sample is counted whole.

    Where terms are costly to make, name the unique ``key`` of a document and
    the ``total`` of documents. The sample is then drawn by key, before any
    terms are made, so all but the sample is tokenized once.
    """
    # Not a filter: the optimizer would copy the making of the terms into it, once for each use of the tokens.
    total = docs.agg(F.count(terms_col)).first()[0] if total is None else total
    wanted = sample_size(support, confidence)
    terms = lambda rows: rows.select(F.explode(F.array_distinct(terms_col)).alias("term"))
    rows = terms(docs)
    if total > wanted:
        share = min(1.0, 1.1 * wanted / total)
        drawn = docs.sample(share, seed) if key is None else docs.filter(id_sample(key, seed, share))
        # The sample's own size varies a little; the tenth drawn beyond need makes up for that.
        candidates = terms(drawn).groupBy("term").count().filter(
            F.col("count") >= LOWERED * support * share * total).select("term")
        rows = rows.join(F.broadcast(candidates), "term", "left_semi")
    return rows.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")).filter(
        F.col("doc_freq") >= support * total)
