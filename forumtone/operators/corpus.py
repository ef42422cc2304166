"""The comment corpus: tokens, term bags, the scoring set and its exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.functions import keys, text
from forumtone.operators.versions import latest_derived, latest_versions

SCORING_COLUMNS = ("id", "link_id", "body", "created_utc", "score", "gilded",
                   "author_flair_text", "retrieved_on")


def comment_tokens(comments: DataFrame) -> DataFrame:
    """Token sequence of every comment row (repeats and re-crawls included)."""
    return comments.select("id", "retrieved_on", text.tokens("body").alias("tokens"))


def comment_term_bags(comments: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Term bag (unigrams, bigrams, trigrams) of every comment row."""
    return text.with_terms(comments.select("id", "retrieved_on", "body"),
                           keep_empty=keep_empty).drop("body")


def latest_comments(comments: DataFrame, columns=SCORING_COLUMNS) -> DataFrame:
    """Latest crawl of each comment id, restricted to ``columns``."""
    return latest_versions(comments.select(*columns))


def scoring_set(comments: DataFrame, columns=SCORING_COLUMNS) -> DataFrame:
    """Latest crawl per comment id, kept when its body is present and is
    neither a quote ('&gt' at the start) nor sarcasm ('/s' anywhere)."""
    return latest_comments(comments, columns).filter(keys.is_scorable("body"))


def scoring_frame(comments: DataFrame) -> DataFrame:
    """The scoring set with its story key, UTC day and term count."""
    crawls = text.with_terms(comments.select(*SCORING_COLUMNS)).select(
        *(c for c in SCORING_COLUMNS if c != "body"), F.size("terms").alias("term_count"),
        keys.is_scorable("body").alias("scorable"))
    return latest_versions(crawls).filter("scorable").select(
        "id",
        keys.story_key("link_id").alias("story_id"),
        keys.utc_day("created_utc").alias("day"),
        "created_utc",
        F.col("score").alias("c_score"),
        "gilded",
        "author_flair_text",
        "term_count",
    )


def scoring_exclusions(comments: DataFrame) -> DataFrame:
    """Comment ids whose latest crawl is left out of scoring, with the first reason."""
    reasons = comments.select("id", "retrieved_on", keys.exclusion_reason("body").alias("reason"))
    return latest_versions(reasons).filter(F.col("reason").isNotNull()).select("id", "reason")


def scoring_exclusion_counts(comments: DataFrame) -> DataFrame:
    """Comments left out of scoring per UTC creation day and first reason.

    Shows whether the quote and sarcasm filter removes an even share of each
    day or shifts the daily report. One aggregation by (day, reason) after the
    latest-crawl reduction; both are map-side combined.
    """
    reasons = comments.select("id", "retrieved_on", keys.utc_day("created_utc").alias("day"),
                              keys.exclusion_reason("body").alias("reason"))
    return (latest_versions(reasons).filter(F.col("reason").isNotNull())
            .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("comments")))


def scoring_terms(comments: DataFrame) -> DataFrame:
    """Id and term bag of the scoring set, ready for vectorizing.

    Comments are tokenized where they are read, and no text is shuffled
    (see ``latest_derived``).
    """
    def derive(rows: DataFrame) -> DataFrame:
        return text.with_terms(rows).select("id", "retrieved_on", keys.is_scorable("body").alias("scorable"), "terms")

    rows = comments.select("id", "retrieved_on", "body")
    return latest_derived(rows, derive).filter("scorable").select("id", "terms")


def document_frequency(docs: DataFrame, terms_col: str = "terms", min_docs: int = 1) -> DataFrame:
    """Number of rows holding each term at least once, for terms in >= ``min_docs`` rows.

    Each row's terms are de-duplicated before exploding, and the count is a
    hash aggregation with map-side combining, so frequent terms shrink before
    the shuffle.
    """
    exploded = docs.select(F.explode(F.array_distinct(terms_col)).alias("term"))
    counts = exploded.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    return counts.filter(F.col("doc_freq") >= min_docs)


def corpus_term_document_frequency(comments: DataFrame, min_docs: int = 10) -> DataFrame:
    """Document frequency over the scoring set of every term in >= ``min_docs`` comments."""
    return document_frequency(scoring_terms(comments).select("terms"), min_docs=min_docs)
