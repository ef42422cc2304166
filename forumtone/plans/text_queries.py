"""Token and term-bag tables of the raw comment rows.

Each function takes the folder holding the input tables. The SQL constants
state the same results for DuckDB over views named like the tables; the test
suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumtone.operators import corpus
from forumtone.sources.tables import read_table

# DuckDB statement of the tokenizer. DuckDB's lower() maps dotted capital I to
# a plain i and ignores the word-final sigma rule; both are spelled out so the
# result equals full Unicode lower-casing.
def tokens_cte(source: str = "forum_comments", carry: str = "id, retrieved_on",
               prefix: str = "") -> str:
    """``tok`` CTE: the ``carry`` columns of ``source`` and the tokens of its body."""
    return "\n" + prefix + r"""tok AS (
  SELECT """ + carry + r""", regexp_extract_all(
           regexp_replace(
             lower(replace(regexp_replace(regexp_replace(body, '[\n\t]+', ' ', 'g'),
                   '\[([^)]*)\]\([^)]*\)|https?://[^\t-\r\x1c-\x20\x85\p{Z}]+', '\1', 'g'),
                   'İ', 'i' || chr(775))),
             '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'),
           '[\p{L}\p{N}](?:[^ ]*[\p{L}\p{N}])?|[.,!?;:]') AS tokens
  FROM """ + source + ")"


def terms_cte(source: str = "forum_comments", carry: str = "id, retrieved_on",
              prefix: str = "") -> str:
    """``tok``, ``words`` and ``terms`` CTEs (names led by ``prefix``). Clause marks
    become NULL, which voids every n-gram touching one; unigrams, then bigrams,
    then trigrams, in text order."""
    return tokens_cte(source, carry, prefix) + ",\n" + prefix + r"""words AS (
  SELECT """ + carry + r""", tokens,
         list_transform(tokens, lambda x: CASE WHEN x IN ('.', ',', '!', '?', ';', ':') THEN NULL ELSE x END) AS w
  FROM """ + prefix + r"""tok),
""" + prefix + r"""terms AS (
  SELECT """ + carry + r""", tokens, w,
    CASE WHEN w IS NULL THEN NULL ELSE
      list_concat(
        list_filter(w, lambda x: x IS NOT NULL),
        list_filter(list_transform(range(1, greatest(len(w) - 1, 0) + 1),
                    lambda i: w[i] || '_' || w[i + 1]), lambda x: x IS NOT NULL),
        list_filter(list_transform(range(1, greatest(len(w) - 2, 0) + 1),
                    lambda i: w[i] || '_' || w[i + 1] || '_' || w[i + 2]), lambda x: x IS NOT NULL))
    END AS terms
  FROM """ + prefix + "words)"


COMMENT_TOKENS_SQL = "WITH " + tokens_cte() + "\nSELECT id, retrieved_on, tokens FROM tok"

COMMENT_TERM_BAGS_SQL = "WITH " + terms_cte() + "\nSELECT id, retrieved_on, terms FROM terms"


def comment_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered token sequence of every comment row."""
    comments = read_table(spark, base_dir, "forum_comments").select("id", "retrieved_on", "body")
    return corpus.comment_tokens(comments)


def comment_term_bags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unigrams, bigrams and trigrams of every comment row, never across a clause mark."""
    comments = read_table(spark, base_dir, "forum_comments").select("id", "retrieved_on", "body")
    return corpus.comment_term_bags(comments)
