"""Corpus tables: latest crawls, the scoring set, exclusions, coverage and profiles.

Each function takes the folder holding the input tables and returns a lazy
DataFrame. The SQL constants state the same results for DuckDB over views
named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumtone.config import STATE_NAMES
from forumtone.operators import corpus, profiling, frequent, validation
from forumtone.operators.versions import latest_versions
from forumtone.plans.text_queries import terms_cte
from forumtone.session import fresh_work_folder
from forumtone.sources.tables import read_table

_STATES_SQL = ", ".join("'" + s + "'" for s in STATE_NAMES)

LATEST_COMMENT_VERSIONS_SQL = """
SELECT DISTINCT c.* FROM forum_comments c
JOIN (SELECT id, max(retrieved_on) AS r FROM forum_comments GROUP BY id) m
  ON c.id = m.id AND c.retrieved_on = m.r
"""

LATEST_STORY_VERSIONS_SQL = """
SELECT DISTINCT s.* FROM forum_submissions s
JOIN (SELECT id, max(retrieved_on) AS r FROM forum_submissions GROUP BY id) m
  ON s.id = m.id AND s.retrieved_on = m.r
"""

_SCORING_SET_CTE = """
latest AS (""" + LATEST_COMMENT_VERSIONS_SQL + """),
kept AS (
  SELECT * FROM latest
  WHERE body IS NOT NULL AND NOT starts_with(body, '&gt') AND NOT contains(body, '/s'))
"""

SCORING_FRAME_SQL = "WITH " + _SCORING_SET_CTE + ", " + terms_cte("kept") + """
SELECT k.id,
       CASE WHEN k.link_id IS NULL THEN NULL ELSE substr(k.link_id, 4) END AS story_id,
       DATE '1970-01-01' + CAST(floor(k.created_utc / 86400) AS INTEGER) AS day,
       k.created_utc, k.score AS c_score, k.gilded, k.author_flair_text,
       CAST(len(t.terms) AS INTEGER) AS term_count
FROM kept k JOIN terms t ON k.id = t.id
"""

SCORING_EXCLUSIONS_SQL = "WITH latest AS (" + LATEST_COMMENT_VERSIONS_SQL + """)
SELECT id, CASE WHEN body IS NULL THEN 'null_body'
                WHEN starts_with(body, '&gt') THEN 'quote'
                ELSE 'sarcasm' END AS reason
FROM latest
WHERE body IS NULL OR starts_with(body, '&gt') OR contains(body, '/s')
"""

SCORING_EXCLUSION_COUNTS_SQL = "WITH latest AS (" + LATEST_COMMENT_VERSIONS_SQL + """),
excluded AS (
  SELECT DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day,
         CASE WHEN body IS NULL THEN 'null_body'
              WHEN starts_with(body, '&gt') THEN 'quote'
              ELSE 'sarcasm' END AS reason
  FROM latest
  WHERE body IS NULL OR starts_with(body, '&gt') OR contains(body, '/s'))
SELECT day, reason, count(*) AS comments FROM excluded GROUP BY day, reason
"""

CORPUS_TERM_DOCUMENT_FREQUENCY_SQL = "WITH " + _SCORING_SET_CTE + ", " + terms_cte("kept") + """,
pairs AS (SELECT DISTINCT id, unnest(terms) AS term FROM terms)
SELECT term, count(*) AS doc_freq FROM pairs GROUP BY term HAVING count(*) >= 10
"""

ORPHAN_COMMENTS_BY_STORY_SQL = "WITH latest AS (" + LATEST_COMMENT_VERSIONS_SQL + """)
SELECT substr(link_id, 4) AS story_id, count(*) AS comments
FROM latest
WHERE link_id IS NULL OR substr(link_id, 4) NOT IN (SELECT id FROM forum_submissions)
GROUP BY 1
"""

STATE_FLAIR_COVERAGE_SQL = "WITH latest AS (" + LATEST_COMMENT_VERSIONS_SQL + """)
SELECT author_flair_text AS flair, count(*) AS comments,
       author_flair_text IN (""" + _STATES_SQL + """) AS accepted
FROM latest WHERE author_flair_text IS NOT NULL
GROUP BY author_flair_text
"""

EXACT_REPEAT_COUNTS_SQL = """
SELECT 'forum_comments' AS table_name, (SELECT count(*) FROM forum_comments) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM forum_comments)) AS distinct_rows,
       (SELECT count(DISTINCT id) FROM forum_comments) AS distinct_keys
UNION ALL
SELECT 'forum_submissions', (SELECT count(*) FROM forum_submissions),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM forum_submissions)),
       (SELECT count(DISTINCT id) FROM forum_submissions)
UNION ALL
SELECT 'stance_labels', (SELECT count(*) FROM stance_labels),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stance_labels)),
       (SELECT count(DISTINCT input_id) FROM stance_labels)
"""

VALIDATE_COMMENT_RECORDS_SQL = """
SELECT id, retrieved_on,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN link_id IS NULL THEN 'null_link'
            ELSE 'bad_link' END AS reason
FROM forum_comments
WHERE body IS NULL OR link_id IS NULL OR NOT starts_with(link_id, 't3_')
"""


def latest_comment_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per comment id: its latest crawl, all columns."""
    return latest_versions(read_table(spark, base_dir, "forum_comments"))


def latest_story_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per story id: its latest crawl, all columns."""
    return latest_versions(read_table(spark, base_dir, "forum_submissions"))


def scoring_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comments to score with story key, UTC day and term count."""
    return corpus.scoring_frame(read_table(spark, base_dir, "forum_comments"))


def scoring_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment ids left out of scoring, with the first reason."""
    return corpus.scoring_exclusions(read_table(spark, base_dir, "forum_comments"))


def scoring_exclusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments left out of scoring per UTC day and reason."""
    return corpus.scoring_exclusion_counts(read_table(spark, base_dir, "forum_comments"))


def corpus_term_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document frequency over the scoring set of every term in at least 10 comments."""
    return corpus.corpus_term_document_frequency(read_table(spark, base_dir, "forum_comments"))


def orphan_comments_by_story(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments per missing story id (NULL link ids form one group)."""
    return profiling.orphan_comments_by_story(
        read_table(spark, base_dir, "forum_comments"),
        read_table(spark, base_dir, "forum_submissions"))


def state_flair_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flair value with its comment count and whether the state report accepts it."""
    return profiling.state_flair_coverage(read_table(spark, base_dir, "forum_comments"))


def exact_repeat_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rows, distinct rows and distinct keys of each raw input table."""
    tables = {name: read_table(spark, base_dir, name)
              for name in ("forum_comments", "forum_submissions", "stance_labels")}
    return profiling.exact_repeat_counts(tables)


def validate_comment_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment rows the scoring cannot use, with the first failing reason.

    Passing rows are written unchanged to a valid table and failing rows to a
    quarantine table, both in a fresh folder under the checkpoint root; the
    quarantine table is returned.
    """

    folder = fresh_work_folder(spark, "validated-comments")
    _, quarantine = validation.write_validated_comments(
        read_table(spark, base_dir, "forum_comments"),
        folder + "/valid", folder + "/quarantine")
    return quarantine


def approx_term_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms in a thousandth of the scoring set or more, without counting all others."""
    docs = corpus.scoring_terms(read_table(spark, base_dir, "forum_comments"))
    return frequent.frequent_terms(docs, support=0.001, confidence=0.99, key="id", total=docs.select("id").count())
