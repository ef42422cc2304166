"""Heads after training: later months, comments to label next, causes of daily swings, erased comments."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from conftest import spark_rows, table_dir
from forumtone.config import DELETED_BODIES
from forumtone.functions import keys
from forumtone.operators import merge
from forumtone.plans import jobs, label_queries, merge_queries
from forumtone.session import fresh_work_folder
from forumtone.sources import schemas
from forumtone.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return table_dir(data_root, "sf0.01")


@pytest.fixture(scope="module")
def latest(spark, folder):
    rows = sorted(read_table(spark, folder, "forum_comments").withColumn("day", keys.utc_day("created_utc")).collect(),
                  key=lambda r: r.retrieved_on)
    return {r.id: r for r in rows}


@pytest.fixture(scope="module")
def present(spark, folder):
    terms = defaultdict(set)
    for r in label_queries.corpus_feature_presence(spark, folder).collect():
        terms[r.id].add(r.term)
    return terms


def test_erased_comments_leave_all_tables(spark, folder, latest):
    crawls = read_table(spark, folder, "forum_comments")
    comments = merge.BatchLog(spark, fresh_work_folder(spark, "comments"), schemas.COMMENTS)
    cut = 1_517_443_200
    comments.write(crawls.filter(f"retrieved_on < {cut}"), 0)
    comments.write(crawls.filter(f"retrieved_on >= {cut}"), 1)
    # A bucket of its own whose comments all go.
    comments.write(crawls.filter("body = '[deleted]'").limit(1), 2)
    scored = merge.ScoredComments(spark, jobs.trained_model(spark, folder), fresh_work_folder(spark, "scored"))
    scored.merge_stories(read_table(spark, folder, "forum_submissions"), 0)
    scored.merge(crawls, 0)
    whole = {r.id: r for r in scored.scored_table().collect()}
    result = {r.day: r for r in merge_queries.erase_deleted(comments, scored, 1).collect()}

    gone = {i for i, r in latest.items() if r.body in DELETED_BODIES}
    assert gone and spark_rows(comments.rows()) == spark_rows(crawls.filter(~crawls.id.isin(*gone)))
    assert spark_rows(scored.scored_table()) == Counter(tuple(r) for i, r in whole.items() if i not in gone)
    stories, days = {r.id for r in read_table(spark, folder, "forum_submissions").collect()}, defaultdict(list)
    for i, r in whole.items():
        if r.link_id in stories:
            days[latest[i].day].append(r)
    assert set(result) == set(days)
    for day, rows in days.items():
        left = [r for r in rows if r.id not in gone]
        assert (result[day].erased_comments, result[day].comments) == (len(rows) - len(left), len(left))
        assert result[day].pos_percentage == (sum(r.pos for r in left) / len(left) if left else None)
    assert [r.day for r in scored.daily_report().collect()] == sorted(d for d, r in result.items() if r.comments)

    before = [spark_rows(t) for t in (comments.rows(), scored.crawls.rows(), scored.daily_counts())]
    assert all(r.erased_comments == 0 for r in merge_queries.erase_deleted(comments, scored, 2).collect())
    assert before == [spark_rows(t) for t in (comments.rows(), scored.crawls.rows(), scored.daily_counts())]
