"""Plan shapes that the library relies on at scale.

These check the optimized and physical plans, not results: stories meet
comments only after the pre-aggregation (so a hot thread is a handful of
rows at the join), scans read only the columns used, repeated crawls
collapse map-side before the shuffle, and no Python worker runs in the
scoring path.
"""

from __future__ import annotations

import pytest

from conftest import table_dir
from forumtone.operators import reports
from forumtone.plans import jobs
from forumtone.sources.tables import read_table


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = table_dir(data_root, "sf0.001")
    scored = jobs.stored_scores(spark, folder)
    stories = reports.latest_stories(read_table(spark, folder, "forum_submissions"))
    return folder, scored, stories


@pytest.mark.parametrize("report", sorted(reports.REPORT_KEYS))
def test_stories_join_after_preaggregation(inputs, report):
    _, scored, stories = inputs
    lines = optimized(reports.share_report(scored, stories, report)).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join " in line)
    below = "\n".join(lines[join:])
    assert "Aggregate [link_id" in below, "comments must be summed per story before the join"
    assert "LeftSemi" not in below


def test_suite_joins_after_preaggregation(inputs):
    _, scored, stories = inputs
    lines = optimized(reports.report_suite(scored, stories)).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join " in line)
    assert "Aggregate [link_id" in "\n".join(lines[join:])


def test_report_scan_reads_only_used_columns(inputs):
    _, scored, stories = inputs
    plan = physical(reports.share_report(scored, stories, "day"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line
                and "created_utc" in line)
    schema = scan[scan.index("ReadSchema"):]
    assert "author_flair_text" not in schema and "c_score" not in schema and "gilded" not in schema


def test_latest_crawl_collapses_before_the_shuffle(spark, inputs):
    folder, _, _ = inputs
    from forumtone.operators.versions import latest_versions

    plan = physical(latest_versions(read_table(spark, folder, "forum_comments")))
    exchange = plan.index("Exchange hashpartitioning(id")
    assert "partial_max" in plan[exchange:], "repeated crawls must be reduced map-side"


def test_scoring_runs_no_python(spark, inputs):
    folder, _, _ = inputs
    model = jobs.trained_model(spark, folder)
    plan = physical(jobs.scored_comments(read_table(spark, folder, "forum_comments"), model))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_comment_scan_prunes_columns_for_scoring(spark, inputs):
    folder, _, _ = inputs
    model = jobs.trained_model(spark, folder)
    plan = physical(jobs.scored_comments(read_table(spark, folder, "forum_comments"), model))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    schema = scan[scan.index("ReadSchema"):]
    for unused in ("parent_id", "controversiality", "stickied", "distinguished", "community"):
        assert unused not in schema
