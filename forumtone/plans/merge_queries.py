"""Incremental maintenance: upserting later crawls, erasing comments and refreshing the daily report.

The two crawl batches are the comment rows retrieved before and from a
cut-over time; both come straight from the comment table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.config import SECOND_BATCH_START
from forumtone.functions import keys
from forumtone.operators import merge
from forumtone.operators.versions import latest_versions
from forumtone.plans import jobs
from forumtone.session import checkpoint_root, fresh_work_folder
from forumtone.sources import schemas
from forumtone.sources.tables import read_table


def crawl_batches(spark: SparkSession, base_dir: str, cut: int = SECOND_BATCH_START):
    """(rows retrieved before ``cut``, rows retrieved from ``cut`` on)."""
    comments = read_table(spark, base_dir, "forum_comments")
    return (comments.filter(F.col("retrieved_on") < cut),
            comments.filter(F.col("retrieved_on") >= cut))


def merge_comment_recrawls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store batch 1's latest crawls, merge batch 2 twice; return the final table."""
    table = merge.BatchLog(spark, fresh_work_folder(spark, "comments"), schemas.COMMENTS)
    first, second = crawl_batches(spark, base_dir)
    for batch_id, crawls in ((0, first), (1, second), (2, second)):
        table.write(latest_versions(crawls), batch_id)
    return table.latest()


def _merged_scores(spark: SparkSession, base_dir: str) -> merge.ScoredComments:
    """Scores and daily report of batch 1, with batch 2 merged twice."""
    table = merge.ScoredComments(spark, jobs.trained_model(spark, base_dir), fresh_work_folder(spark, "scored"))
    table.merge_stories(read_table(spark, base_dir, "forum_submissions"), 0)
    first, second = crawl_batches(spark, base_dir)
    for batch_id, crawls in ((0, first), (1, second), (2, second)):
        table.merge(crawls, batch_id)
    return table


def upsert_scored_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scored table after a later crawl was merged, only newer crawls being scored."""
    return _merged_scores(spark, base_dir).scored_table()


def incremental_daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily report after a later crawl was merged and only the days it touches were rewritten."""
    return _merged_scores(spark, base_dir).daily_report()


def erase_deleted(comments: merge.BatchLog, scored: merge.ScoredComments, batch_id: int) -> DataFrame:
    """Erase comments that were deleted on the site from the stored comments, scores and reports.

    A comment is deleted if its latest crawl says so; its earlier crawls, which
    still hold the text, go too. Returns for each reported day how many
    comments it lost and what is left.
    """
    checkpoint_root(comments.spark)
    before = scored.daily_counts().filter("comments > 0").select("day", F.col("comments").alias("had")).checkpoint()
    crawls = comments.rows().select("id", "retrieved_on", keys.is_deleted("body").alias("deleted"))
    ids = latest_versions(crawls).filter("deleted").select("id").checkpoint()
    # The stored comments tell which ids to erase, so they come last: a run that failed finds them again.
    scored.erase(ids, batch_id)
    comments.erase(ids)
    return before.join(scored.daily_counts(), "day").select(
        "day", (F.col("had") - F.col("comments")).alias("erased_comments"), "comments", "pos_percentage", "neg_percentage")


def erase_deleted_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store comments, scores and the daily report, then erase what was deleted on the site."""
    crawls = read_table(spark, base_dir, "forum_comments")
    comments = merge.BatchLog(spark, fresh_work_folder(spark, "comments"), schemas.COMMENTS)
    comments.write(crawls, 0)
    scored = merge.ScoredComments(spark, jobs.trained_model(spark, base_dir), fresh_work_folder(spark, "scored"))
    scored.merge_stories(read_table(spark, base_dir, "forum_submissions"), 0)
    scored.merge(crawls, 0)
    return erase_deleted(comments, scored, 1)
