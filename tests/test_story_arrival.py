"""Reports over comments and stories that arrive in any order, and which stored files a merge reads."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows, table_dir
from forumtone.operators import merge
from forumtone.plans import jobs, report_queries
from forumtone.sources.tables import read_table

ORDERS = {
    "stories last": [("comments", 0), ("comments", 1), ("stories", 0), ("stories", 1)],
    "by turns, later crawls first": [("comments", 1), ("stories", 1), ("comments", 0), ("stories", 0)],
}


@pytest.mark.parametrize("order", ORDERS)
def test_any_order_gives_the_batch_reports(spark, data_root, order):
    folder = table_dir(data_root, "sf0.001")
    parts = {}
    for name, table in (("comments", "forum_comments"), ("stories", "forum_submissions")):
        rows = read_table(spark, folder, table)
        cut = rows.approxQuantile("retrieved_on", [0.5], 0.0)[0]
        parts[name] = [rows.filter(F.col("retrieved_on") <= cut), rows.filter(F.col("retrieved_on") > cut)]
    table = merge.ScoredComments(spark, jobs.trained_model(spark, folder), tempfile.mkdtemp(prefix="forumtone-order-"),
                                 reports=("daily", "titles"))
    for batch_id, (name, part) in enumerate(ORDERS[order]):
        (table.merge if name == "comments" else table.merge_stories)(parts[name][part], batch_id)
    assert spark_rows(table.daily_report()) == spark_rows(report_queries.shares_by_day(spark, folder))
    assert spark_rows(table.title_report()) == spark_rows(report_queries.shares_by_title(spark, folder))


def test_a_renamed_story_moves_its_comments(spark, data_root):
    table = merge.ScoredComments(spark, jobs.trained_model(spark, table_dir(data_root, "sf0.001")),
                                 tempfile.mkdtemp(prefix="forumtone-title-"), reports=("titles",))
    comments = spark.createDataFrame(
        [(str(i), f"t3_s{i % 2}", "fine", 0, 0, 0, None, 5) for i in range(5)],
        "id string, link_id string, body string, created_utc long, score long, gilded long, author_flair_text string, retrieved_on long")
    crawl = lambda *rows: spark.createDataFrame(rows, "id string, retrieved_on long, title string")
    table.merge(comments, 0)
    table.merge_stories(crawl(("s0", 1, "old"), ("s1", 1, "other")), 0)
    assert {r.title for r in table.title_report().collect()} == {"old", "other"}
    table.merge_stories(crawl(("s0", 3, "new")), 1)
    table.merge_stories(crawl(("s0", 2, "older")), 2)
    assert {r.title for r in table.title_report().collect()} == {"new", "other"}


def test_untouched_buckets_are_not_read(spark):
    log = merge.BatchLog(spark, tempfile.mkdtemp(prefix="forumtone-log-"), merge.STORY_CRAWLS)
    rows = spark.range(2000).selectExpr("CAST(id AS STRING) AS id", "id AS retrieved_on", "'t' AS title")
    log.write(rows, 0)
    log.write(rows.filter("retrieved_on < 3"), 1)
    found = log.matching(rows.filter("retrieved_on = 7").select("id"))
    assert [r.id for r in found.collect()] == ["7"]
    assert found.select(F.input_file_name()).distinct().count() == 1
    assert len({os.path.dirname(f) for f in log.rows().inputFiles()}) > merge.BUCKETS
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan[plan.index("PartitionFilters"):].splitlines()[0]
