"""Trained heads, scoring and share reports at sf0.01, checked against brute force.

Shares are recomputed in pandas from the scored table and the latest stories;
the saved heads must reproduce the training session's probabilities; held-out
AUC must beat chance.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest

from conftest import duck_rows, duck_views, table_dir
from forumtone.plans import corpus_queries as cq
from forumtone.plans import merge_queries as mq
from forumtone.plans import model_queries as mdl
from forumtone.plans import report_queries as rq

KEY_OF = {
    "title": "title", "day": "day", "state": "state",
    "comment_score": "c_score", "submission_score": "s_score", "gilded": "gilded",
}


@pytest.fixture(scope="module")
def folder(data_root):
    return table_dir(data_root, "sf0.01")


@pytest.fixture(scope="module")
def scored(spark, folder):
    return mdl.score_comment_corpus(spark, folder).toPandas()


@pytest.fixture(scope="module")
def joined(scored, folder):
    con = duck_views(folder)
    stories = con.sql("""
        SELECT DISTINCT s.id AS story_id, s.title, s.score AS s_score FROM forum_submissions s
        JOIN (SELECT id, max(retrieved_on) AS r FROM forum_submissions GROUP BY id) m
          ON s.id = m.id AND s.retrieved_on = m.r""").df()
    df = scored.merge(stories, left_on="link_id", right_on="story_id", how="inner")
    df["day"] = pd.to_datetime(df["created_utc"], unit="s").dt.date.astype(str)
    from forumtone.config import STATE_NAMES as names
    df["state"] = df["author_flair_text"].where(df["author_flair_text"].isin(names))
    return df


def brute_shares(joined: pd.DataFrame, key: str) -> dict:
    df = joined if key != "state" else joined[joined["state"].notna()]
    g = df.groupby(KEY_OF[key], dropna=False)[["pos", "neg"]].mean()
    return {k: (round(p, 9), round(n, 9)) for k, (p, n) in zip(g.index, g.values.tolist())}


def test_scored_columns_follow_the_input(scored, folder):
    con = duck_views(folder)
    want = duck_rows(con, """
        SELECT id, substr(link_id, 4) AS link_id, created_utc, author_flair_text, score, gilded
        FROM (""" + cq.LATEST_COMMENT_VERSIONS_SQL + """)
        WHERE body IS NOT NULL AND NOT starts_with(body, '&gt') AND NOT contains(body, '/s')""")
    got = {}
    for r in scored.itertuples(index=False):
        got[(r.id, r.link_id, int(r.created_utc), r.author_flair_text, int(r.c_score), int(r.gilded))] = 1
    assert set(got) == set(want)
    assert set(scored["pos"].unique()) <= {0, 1} and set(scored["neg"].unique()) <= {0, 1}


def test_decisions_follow_probabilities(spark, folder, scored):
    probs = mdl.head_probabilities(spark, folder).toPandas().set_index("id")
    s = scored.set_index("id").join(probs)
    assert ((s["prob_pos"] > 0.2).astype(int) == s["pos"]).all()
    assert ((s["prob_neg"] > 0.25).astype(int) == s["neg"]).all()
    assert s["prob_pos"].between(0, 1).all() and s["prob_neg"].between(0, 1).all()


def test_saved_heads_reproduce_probabilities(spark, folder):
    live = mdl.head_probabilities(spark, folder).toPandas().set_index("id").sort_index()
    saved = mdl.score_with_saved_heads(spark, folder).toPandas().set_index("id").sort_index()
    assert list(live.index) == list(saved.index)
    assert (live["prob_pos"] - saved["prob_pos"]).abs().max() < 1e-12
    assert (live["prob_neg"] - saved["prob_neg"]).abs().max() < 1e-12


def test_heldout_auc_beats_chance(spark, folder):
    rows = mdl.heldout_auc_by_head(spark, folder).collect()
    assert {r.head for r in rows} == {"positive", "negative"}
    for r in rows:
        assert r.test_rows > 0 and 0 < r.test_positives < r.test_rows
        assert r.auc > 0.5, r


def test_top_terms_agree_with_coefficients(spark, folder):
    coefs = mdl.fit_positive_head(spark, folder).toPandas()
    coefs = coefs[coefs["term"].notna()]
    top = mdl.top_weighted_terms(spark, folder, k=5).toPandas()
    up = top[(top["head"] == "positive") & (top["direction"] == "up")].sort_values("rank")
    want = coefs.sort_values(["coefficient", "term"], ascending=[False, True]).head(5)
    assert list(up["term"]) == list(want["term"])


def test_threshold_rates_match_probabilities(spark, folder):
    probs = mdl.head_probabilities(spark, folder).toPandas()
    rates = mdl.decision_threshold_rates(spark, folder).toPandas()
    assert len(rates) == 38
    for r in rates.itertuples(index=False):
        col = "prob_pos" if r.head == "positive" else "prob_neg"
        assert r.flagged_share == pytest.approx((probs[col] > r.threshold).mean())


@pytest.mark.parametrize("report,fn", [
    ("title", rq.shares_by_title), ("day", rq.shares_by_day), ("state", rq.shares_by_state),
    ("comment_score", rq.shares_by_comment_score), ("submission_score", rq.shares_by_story_score),
    ("gilded", rq.shares_by_award_count)])
def test_share_report_equals_brute_force(spark, folder, joined, report, fn):
    got = {}
    for r in fn(spark, folder).collect():
        key = r[0].isoformat() if report == "day" else r[0]
        got[key] = (round(r[1], 9), round(r[2], 9))
    assert got == brute_shares(joined, report)


def test_report_suite_holds_all_six(spark, folder, joined):
    suite = rq.sentiment_report_suite(spark, folder).toPandas()
    assert sorted(suite["report"].unique()) == sorted(KEY_OF)
    for report in KEY_OF:
        part = suite[suite["report"] == report]
        assert len(part) == len(brute_shares(joined, report))


def test_state_map_shades(spark, folder, joined):
    shares = brute_shares(joined, "state")
    rows = rq.state_map_shades(spark, folder).collect()
    con = duck_views(folder)
    shapes = con.sql("SELECT shape_id, state_name FROM map_shapes "
                     "WHERE state_name NOT IN ('District of Columbia', 'Puerto Rico')").fetchall()
    assert sorted(r.shape_id for r in rows) == sorted(s for s, _ in shapes)
    for r in rows:
        if r.state_name not in shares:
            assert r.pos_percentage is None and r.pos_index is None
            continue
        p, n = shares[r.state_name]
        assert r.neg_minus_pos == pytest.approx(n - p)
        assert r.pos_index == pytest.approx((p - 0.30) / 0.15)
        assert r.net_index == pytest.approx((n - p - 0.25) / 0.45)
        ratio = (n - 0.95) / (0.75 - 0.95)
        if ratio < 0:
            assert r.neg_index is None
        else:
            assert r.neg_index == pytest.approx(1 - math.sqrt(ratio))


def test_upsert_equals_full_scoring(spark, folder, scored):
    merged = mq.upsert_scored_comments(spark, folder).toPandas()
    cols = ["id", "link_id", "created_utc", "author_flair_text", "c_score", "gilded", "pos", "neg"]
    a = merged[cols].sort_values("id").reset_index(drop=True)
    b = scored[cols].sort_values("id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_incremental_refresh_equals_full_report(spark, folder, joined):
    got = {r.day.isoformat(): (round(r.pos_percentage, 9), round(r.neg_percentage, 9))
           for r in mq.incremental_daily_refresh(spark, folder).collect()}
    assert got == brute_shares(joined, "day")


def test_sampled_daily_shares_are_a_sample(spark, folder, joined):
    rows = rq.approx_daily_shares_sampled(spark, folder).collect()
    per_day = joined.groupby("day").size().to_dict()
    total = sum(r.sampled_comments for r in rows)
    assert 0 < total < len(joined)
    for r in rows:
        assert r.sampled_comments <= per_day[r.day.isoformat()]
    again = {(r.day, r.sampled_comments) for r in rq.approx_daily_shares_sampled(spark, folder).collect()}
    assert again == {(r.day, r.sampled_comments) for r in rows}


def test_approx_document_frequency_never_underestimates(spark, folder):
    exact = {r.term: r.doc_freq for r in cq.corpus_term_document_frequency(spark, folder).collect()}
    approx = {r.term: r.doc_freq for r in cq.approx_term_document_frequency(spark, folder).collect()}
    assert approx
    for term, est in approx.items():
        assert term in exact or est >= 1
        assert est >= exact.get(term, 0)
    big = [t for t, n in exact.items() if n >= max(approx.values()) * 0.5]
    assert all(t in approx for t in big)
