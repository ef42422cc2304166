"""Share reports stated in SQL over registered views.

For users who query the scored table with SQL: the scored comments and the
raw stories are registered as temporary views and each report is one
statement using the library's SQL functions. The statements give the same
rows as ``reports.share_report`` and, like it, sum comments by story and key
before they meet the stories.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from forumtone.functions import sql_functions

# Report name -> (output key column, key over c = comments or s = stories).
KEYS = {
    "title": ("title", "s.title"),
    "day": ("day", "utc_day(c.created_utc)"),
    "state": ("state", "c.author_flair_text"),
    "comment_score": ("comment_score", "c.c_score"),
    "submission_score": ("submission_score", "s.s_score"),
    "gilded": ("gilded", "c.gilded"),
}

REPORT_SQL = """
WITH stories AS (
  SELECT id AS story_id, v.title AS title, v.score AS s_score
  FROM (SELECT id, max(struct(retrieved_on, title, score)) AS v FROM {stories} GROUP BY id)),
sums AS (
  SELECT c.link_id, {comment_key} AS comment_key, sum(c.pos) AS pos, sum(c.neg) AS neg, count(*) AS n
  FROM {scored} c {where}
  GROUP BY ALL)
SELECT {key} AS {name}, sum(p.pos) / sum(p.n) AS pos_percentage, sum(p.neg) / sum(p.n) AS neg_percentage
FROM sums p JOIN stories s ON p.link_id = s.story_id
GROUP BY ALL
"""


def report_sql(report: str, scored_view: str, stories_view: str) -> str:
    """The SQL statement of one share report over the two named views."""
    name, key = KEYS[report]
    of_story = key.startswith("s.")
    where = "WHERE is_state(c.author_flair_text)" if report == "state" else ""
    return REPORT_SQL.format(key=key if of_story else "p.comment_key", name=name,
                             comment_key="NULL" if of_story else key,
                             scored=scored_view, stories=stories_view, where=where)


def share_report_sql(scored: DataFrame, submissions: DataFrame, report: str) -> DataFrame:
    """One share report of a scored table and the raw story table, through SQL."""
    spark = scored.sparkSession
    sql_functions.register(spark)
    tag = uuid.uuid4().hex[:8]
    scored_view, stories_view = f"scored_{tag}", f"stories_{tag}"
    scored.createOrReplaceTempView(scored_view)
    submissions.createOrReplaceTempView(stories_view)
    return spark.sql(report_sql(report, scored_view, stories_view))
