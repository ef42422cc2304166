"""Community, story and reply reports against a recomputation; thresholds and feature sets by their laws."""

from __future__ import annotations

from collections import defaultdict

import pytest

from conftest import spark_rows, table_dir
from forumtone.operators import heads
from forumtone.plans import discussion_queries, jobs
from forumtone.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return table_dir(data_root, "sf0.01")


@pytest.fixture(scope="module")
def scored(spark, folder):
    return {r.id: r for r in jobs.stored_scores(spark, folder).collect()}


def latest(spark, folder, table):
    rows = sorted(read_table(spark, folder, table).collect(), key=lambda r: r.retrieved_on)
    return {r.id: r for r in rows}


def test_shares_by_community(spark, folder, scored):
    boards = jobs.scored_comments(read_table(spark, folder, "board_comments"), jobs.trained_model(spark, folder))
    groups = defaultdict(list)
    for name, rows in (("forum", scored.values()), ("board", boards.collect())):
        comments, stories = latest(spark, folder, f"{name}_comments"), latest(spark, folder, f"{name}_submissions")
        for r in rows:
            if r.link_id in stories:
                groups[comments[r.id].community].append((r.pos, r.neg))
    found = {r.community: (r.pos_percentage, r.neg_percentage)
             for r in discussion_queries.shares_by_community(spark, folder).collect()}
    assert found == {c: tuple(sum(x) / len(v) for x in zip(*v)) for c, v in groups.items()}


def test_top_stories(spark, folder, scored):
    stories, groups = latest(spark, folder, "forum_submissions"), defaultdict(list)
    for r in scored.values():
        if r.link_id in stories:
            groups[r.link_id].append((r.pos, r.neg))
    want = set()
    for k, name in enumerate(("positive", "negative")):
        ranked = sorted((-sum(x[k] for x in v) / len(v), -len(v), s) for s, v in groups.items())[:10]
        want |= {(name, i + 1, s, stories[s].title, -n, -share) for i, (share, n, s) in enumerate(ranked)}
    assert {tuple(r) for r in discussion_queries.top_stories_by_stance(spark, folder).collect()} == want


def test_replies_by_parent(spark, folder, scored):
    comments, groups = latest(spark, folder, "forum_comments"), defaultdict(list)
    for r in scored.values():
        parent = comments[r.id].parent_id
        if parent.startswith("t1_"):
            p = scored.get(parent[3:])
            groups[(p.pos, p.neg) if p else (None, None)].append((r.pos, r.neg))
    found = {(r.parent_pos, r.parent_neg): (r.replies, r.pos_percentage, r.neg_percentage)
             for r in discussion_queries.reply_stance_by_parent(spark, folder).collect()}
    assert found == {k: (len(v), *(sum(x) / len(v) for x in zip(*v))) for k, v in groups.items()}


def test_subjects_are_scored_in_one_pass(spark, folder):
    comments = read_table(spark, folder, "forum_comments")
    models = {c: jobs.trained_model(spark, folder, label_col=c) for c in ("label_party_a", "label_leader")}
    together = jobs.scored_by_all(comments, models)
    assert together._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    for name, model in models.items():
        got = together.select(*jobs.SCORED_KEYS, f"{name}.*")
        assert spark_rows(got) == spark_rows(jobs.scored_comments(comments, model))


def test_auc_counts_ties_half(spark):
    scores = [(0.1, 0), (0.4, 1), (0.4, 0), (0.4, 0), (0.8, 1), (0.8, 0), (0.9, 1)]
    ones, zeros = [s for s, t in scores if t], [s for s, t in scores if not t]
    want = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))
    assert heads.area_under_roc(spark.createDataFrame(scores, "s double, t int"), "s", "t") == (
        7, 3, pytest.approx(want))
