"""Who says it and to whom: shares by community, by single story and by answered comment.

The scored table holds no community or parent; both are looked up in the
latest crawl of the comment, by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumtone.functions import keys
from forumtone.operators import reports, threads
from forumtone.operators.versions import latest_versions
from forumtone.plans import jobs
from forumtone.plans.report_queries import written
from forumtone.sources.tables import read_table

PARENT_COMMENT = "t1_"


def _with_latest(scored: DataFrame, comments: DataFrame, column: str) -> DataFrame:
    """The scored comments with a further column of their latest crawl."""
    return scored.join(latest_versions(comments.select("id", "retrieved_on", column)), "id")


def shares_by_community(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative share of comments per community, over the forum's and the boards' tables.

    The heads learnt from the forum's labels score both. Also written as a
    single-file CSV folder.
    """
    boards = read_table(spark, base_dir, "board_comments")
    parts = [(jobs.stored_scores(spark, base_dir), read_table(spark, base_dir, "forum_comments"), "forum_submissions"),
             (jobs.scored_comments(boards, jobs.trained_model(spark, base_dir)), boards, "board_submissions")]
    sums = [reports.story_sums(_with_latest(scored, comments, "community"),
                               reports.latest_stories(read_table(spark, base_dir, stories)), "community")
            for scored, comments, stories in parts]
    return written(spark, reports.shares(sums[0].unionByName(sums[1]), "community"), "community")


def top_stories_by_stance(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k stories with the highest positive and the k with the highest negative share.

    Ties go to the story with more comments, then to the smaller id.
    """
    stories = reports.latest_stories(read_table(spark, base_dir, "forum_submissions"))
    sums = reports.story_sums(jobs.stored_scores(spark, base_dir), stories)
    lists = []
    for name, total in (("positive", "sum_pos"), ("negative", "sum_neg")):
        order = [F.desc("share"), F.desc("comments"), F.asc("story_id")]
        top = sums.select("story_id", "title", F.col("n").alias("comments"),
                          (F.col(total) / F.col("n")).alias("share")).orderBy(*order).limit(k)
        # Only the k rows left are numbered.
        lists.append(top.select(F.lit(name).alias("list"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
                                "story_id", "title", "comments", "share"))
    return lists[0].unionByName(lists[1])


def reply_stance_by_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of positive and negative replies by the decisions on the comment they answer.

    Replies to comments that are missing or left out of scoring form the row
    with NULL decisions.
    """
    scored = jobs.stored_scores(spark, base_dir)
    comments = read_table(spark, base_dir, "forum_comments")
    replies = _with_latest(scored.select("id", "pos", "neg"), comments, "parent_id").filter(
        F.col("parent_id").startswith(PARENT_COMMENT))
    # One row per answered comment meets the parents, however many replies it has.
    sums = reports.sums(replies, [F.substring("parent_id", len(PARENT_COMMENT) + 1, 2**31 - 1).alias("parent")])
    parents = scored.select(F.col("id").alias("parent"), F.col("pos").alias("parent_pos"),
                            F.col("neg").alias("parent_neg"))
    return sums.join(parents, "parent", "left").groupBy("parent_pos", "parent_neg").agg(
        F.sum("n").alias("replies"), (F.sum("sum_pos") / F.sum("n")).alias("pos_percentage"),
        (F.sum("sum_neg") / F.sum("n")).alias("neg_percentage"))


def share_error_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the six share reports with bounds that tell real differences from chance."""
    scored = _with_latest(jobs.stored_scores(spark, base_dir), read_table(spark, base_dir, "forum_comments"), "author")
    # Nobody knows who wrote deleted comments: each counts as an author of its own.
    author = F.when(F.col("author") == threads.DELETED_AUTHOR, F.concat(F.lit(f"{threads.DELETED_AUTHOR} "), "id")).otherwise(F.col("author"))
    return reports.share_error_bounds(scored.withColumn("author", author),
                                      reports.latest_stories(read_table(spark, base_dir, "forum_submissions")))


def stance_along_reply_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares by depth in the discussion, and how many replies decide like the comment that opened it."""
    comments = latest_versions(read_table(spark, base_dir, "forum_comments").select("id", "retrieved_on", "parent_id"))
    return threads.stance_by_depth(jobs.stored_scores(spark, base_dir).select("id", "pos", "neg"), threads.reply_chains(comments))


def author_bursts(spark: SparkSession, base_dir: str, gap: int = 1800) -> DataFrame:
    """Bursts of comments by one author, and the stance they post."""
    return threads.author_bursts(
        _with_latest(jobs.stored_scores(spark, base_dir), read_table(spark, base_dir, "forum_comments"), "author"), gap)


STORY_SCORE_AT_CRAWL_SQL = """
WITH current AS (
  SELECT id, max(retrieved_on) AS retrieved_on, arg_max(link_id, retrieved_on) AS link_id
  FROM forum_comments c
  WHERE NOT EXISTS (SELECT 1 FROM forum_comments l WHERE l.id = c.id AND l.retrieved_on > c.retrieved_on)
    AND body IS NOT NULL AND NOT starts_with(body, '&gt') AND NOT contains(body, '/s')
  GROUP BY id),
crawls AS (SELECT DISTINCT id, retrieved_on, score FROM forum_submissions)
SELECT c.id, substr(link_id, 4) AS story_id, c.retrieved_on,
       (SELECT arg_max(s.score, s.retrieved_on) FROM crawls s
        WHERE s.id = substr(c.link_id, 4) AND s.retrieved_on <= c.retrieved_on) AS story_score,
       (SELECT max(s.retrieved_on) FROM crawls s
        WHERE s.id = substr(c.link_id, 4) AND s.retrieved_on <= c.retrieved_on) AS story_retrieved_on,
       (SELECT arg_max(s.score, s.retrieved_on) FROM crawls s WHERE s.id = substr(c.link_id, 4)) AS final_score
FROM current c
"""


def story_score_at_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each comment to score with its story's score as known when the comment was crawled."""
    rows = read_table(spark, base_dir, "forum_comments").select(
        "id", "retrieved_on", keys.story_key("link_id").alias("story_id"), keys.is_scorable("body").alias("scorable"))
    return threads.story_score_at_crawl(latest_versions(rows).filter("scorable"), read_table(spark, base_dir, "forum_submissions"))
