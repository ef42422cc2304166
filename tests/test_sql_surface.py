"""SQL functions and SQL reports against the DataFrame expressions and reports."""

from __future__ import annotations

import pytest

from conftest import spark_rows, table_dir
from forumtone.functions import keys, sql_functions
from forumtone.operators import reports, sql_reports
from forumtone.plans import jobs
from forumtone.sources.tables import read_table


def test_functions_match_column_expressions(spark):
    sql_functions.register(spark)
    # Made-up flairs, link ids and bodies, odd ones included.
    rows = [("Ohio", "t3_abc", "fine", 1514764799, 0.21),
            ("ohio", "t3", "&gt; quoted", 1514764800, 0.2),
            (None, None, None, 0, None),
            ("Texas ", "x", "so /s", -1, 0.26)]
    df = spark.createDataFrame(rows, "f string, l string, b string, t long, p double")
    got = df.selectExpr("is_state(f)", "story_key(l)", "is_scorable(b)", "utc_day(t)",
                        "positive_decision(p)", "negative_decision(p)").collect()
    want = df.select(keys.is_state("f"), keys.story_key("l"), keys.is_scorable("b"),
                     keys.utc_day("t"), keys.positive_decision("p"),
                     keys.negative_decision("p")).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


@pytest.mark.parametrize("report", sorted(sql_reports.KEYS))
def test_sql_report_equals_dataframe_report(spark, data_root, report):
    folder = table_dir(data_root, "sf0.01")
    scored = jobs.stored_scores(spark, folder)
    submissions = read_table(spark, folder, "forum_submissions")
    via_sql = sql_reports.share_report_sql(scored, submissions, report)
    via_df = reports.share_report(scored, reports.latest_stories(submissions), report)
    assert via_sql.columns == via_df.columns
    assert spark_rows(via_sql) == spark_rows(via_df)


def test_state_report_query_through_sql(spark, data_root):
    from forumtone.plans import report_queries

    folder = table_dir(data_root, "sf0.01")
    assert spark_rows(report_queries.shares_by_state_sql(spark, folder)) == \
        spark_rows(report_queries.shares_by_state(spark, folder))
