"""Share reports and their derivatives: CSV folders, previews, maps and estimates.

Scores come from the stored scored table of ``jobs.stored_scores`` (written
once per input and model); stories are the latest crawl of each story id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumtone.config import DEFAULT_SEED, SAMPLE_FRACTION
from forumtone.functions import keys
from forumtone.operators import merge, reports, splits, sql_reports
from forumtone.operators.versions import latest_versions
from forumtone.plans import jobs
from forumtone.session import fresh_work_folder
from forumtone.sources import report_csv
from forumtone.sources.tables import read_table


def scored_and_stories(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored scored table of these inputs and the latest stories."""
    scored = jobs.stored_scores(spark, base_dir)
    stories = reports.latest_stories(read_table(spark, base_dir, "forum_submissions"))
    return scored, stories


def share_report(spark: SparkSession, base_dir: str, report: str) -> DataFrame:
    scored, stories = scored_and_stories(spark, base_dir)
    return reports.share_report(scored, stories, report)


def written(spark: SparkSession, report: DataFrame, name: str, sort_by=None) -> DataFrame:
    """Keep a report (aggregated, small) in memory, write it as a single-file CSV
    folder under the checkpoint root, and return it."""
    kept = report.persist()
    path = os.path.join(fresh_work_folder(spark, f"report-{name}"), name)
    report_csv.write_single_csv(kept, path, sort_by=sort_by)
    return kept


def shares_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative share of comments per story title."""
    return written(spark, share_report(spark, base_dir, "title"), "title")


def shares_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative share of comments per UTC calendar day, ascending."""
    report = written(spark, share_report(spark, base_dir, "day"), "day", sort_by=("day",))
    return report.orderBy("day")


def shares_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative share of comments per US state named in the flair."""
    return written(spark, share_report(spark, base_dir, "state"), "state")


def shares_by_comment_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative share of comments per exact comment score."""
    return share_report(spark, base_dir, "comment_score")


def shares_by_story_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative share of comments per exact story score."""
    return share_report(spark, base_dir, "submission_score")


def shares_by_award_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative share of comments per award count."""
    return share_report(spark, base_dir, "gilded")


def shares_by_state_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state report as one SQL statement over registered views, using the
    library's SQL functions; the same rows as ``shares_by_state``."""
    return sql_reports.share_report_sql(jobs.stored_scores(spark, base_dir),
                                        read_table(spark, base_dir, "forum_submissions"), "state")


def net_negativity_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative share minus positive share per state."""
    return reports.net_negativity(share_report(spark, base_dir, "state"))


def state_map_shades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per map shape, its state's shares and the three colour indices."""
    shapes = read_table(spark, base_dir, "map_shapes")
    return reports.state_map_shades(shapes, share_report(spark, base_dir, "state"))


def title_report_preview(spark: SparkSession, base_dir: str, rows: int = 20) -> DataFrame:
    """The first rows of the title report in code-point order of titles."""
    return share_report(spark, base_dir, "title").orderBy("title").limit(rows)


def _written_suite(spark: SparkSession, base_dir: str) -> tuple[DataFrame, str]:
    """The six reports as one long table, and the folder with their CSV folders."""
    folder = os.path.join(fresh_work_folder(spark, "report-suite"), "reports")
    suite = jobs.write_reports(jobs.stored_scores(spark, base_dir),
                               read_table(spark, base_dir, "forum_submissions"), folder)
    return suite, folder


def sentiment_report_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the six reports of the stored scored table as CSV folders.

    Returns the long table: report, key as text, shares.
    """
    return _written_suite(spark, base_dir)[0]


def sentiment_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, score, write and report in sequence; return the title report."""
    return jobs.end_to_end(spark, base_dir, fresh_work_folder(spark, "end-to-end"))


def daily_trend_excluding_days(spark: SparkSession, base_dir: str,
                               excluded_days=()) -> DataFrame:
    """Read the suite's day report back for charting, type its days, drop listed days."""
    suite, folder = _written_suite(spark, base_dir)
    suite.unpersist()
    return trend_from_csv(spark, os.path.join(folder, "day"), excluded_days)


def trend_from_csv(spark: SparkSession, path: str, excluded_days=()) -> DataFrame:
    """A stored day report, with its days parsed (padded or not), listed days
    dropped, in ascending day order."""
    raw = report_csv.read_report_csv(spark, path, T.StructType([
        T.StructField("day", T.StringType()),
        T.StructField("pos_percentage", T.DoubleType()),
        T.StructField("neg_percentage", T.DoubleType()),
    ]))
    typed = raw.select(keys.report_day("day").alias("day"), "pos_percentage", "neg_percentage")
    if excluded_days:
        days = [F.to_date(F.lit(str(d))) for d in excluded_days]
        typed = typed.filter(F.col("day").isNull() | ~F.col("day").isin(*days))
    return typed.orderBy("day")


def report_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a title report as a single-file CSV folder and read it back with types."""
    stories = latest_versions(read_table(spark, base_dir, "forum_submissions").select(
        "id", "retrieved_on", "title"))
    report = stories.groupBy("title").agg(F.count("id").alias("stories"))
    path = os.path.join(fresh_work_folder(spark, "csv-round-trip"), "titles")
    report_csv.write_single_csv(report, path)
    schema = T.StructType([T.StructField("title", T.StringType()),
                           T.StructField("stories", T.LongType())])
    return report_csv.read_report_csv(spark, path, schema)


def approx_daily_shares_sampled(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                                fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Daily shares estimated from a seeded sample of comments.

    The sample is a function of the comment id, so it is drawn on the raw
    crawls before anything else: only the kept comments are de-duplicated,
    tokenized and scored.
    """
    model = jobs.trained_model(spark, base_dir, seed)
    comments = read_table(spark, base_dir, "forum_comments")
    sampled = comments.filter(splits.id_sample("id", seed, fraction))
    scored = jobs.scored_comments(sampled, model)
    stories = reports.latest_stories(read_table(spark, base_dir, "forum_submissions"))
    daily = merge.daily_sums(scored, stories)
    return daily.select("day", F.col("n").alias("sampled_comments"),
                        "pos_percentage", "neg_percentage").orderBy("day")


REPORT_CSV_ROUND_TRIP_SQL = """
WITH latest AS (
  SELECT DISTINCT s.id, s.title FROM forum_submissions s
  JOIN (SELECT id, max(retrieved_on) AS r FROM forum_submissions GROUP BY id) m
    ON s.id = m.id AND s.retrieved_on = m.r)
SELECT title, count(id) AS stories FROM latest GROUP BY title
"""
