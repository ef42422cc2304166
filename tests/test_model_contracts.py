"""Laws of the training, validation and report-derived queries.

Training figures must agree with the label tables; cross-validation and
tuning with each other; previews, trends and net negativity with the reports
they are cut from; held-out AUC must clear 0.65 from sf0.1 up.
"""

from __future__ import annotations

import datetime

import pytest

from conftest import table_dir
from forumtone.plans import label_queries as lq
from forumtone.plans import model_queries as mdl
from forumtone.plans import report_queries as rq


@pytest.fixture(scope="module")
def folder(data_root):
    return table_dir(data_root, "sf0.01")


def test_training_summary_matches_label_tables(spark, folder):
    summary = {r.head: r for r in mdl.train_sentiment_heads(spark, folder).collect()}
    targets = lq.stance_targets(spark, folder).collect()
    half = {r.input_id: r.half for r in lq.seeded_train_test_split(spark, folder).collect()}
    train = [r for r in targets if half[r.input_id] == "train"]
    vocab_size = lq.label_vocabulary(spark, folder).count()
    folds = mdl.cross_validate_heads(spark, folder).collect()
    for head, target in (("positive", "pos_target"), ("negative", "neg_target")):
        s = summary[head]
        assert s.labelled_rows == len(targets)
        assert s.vocabulary_size == vocab_size
        assert s.train_rows == len(train)
        assert s.train_positives == sum(r[target] for r in train)
        aucs = [f.auc for f in folds if f.head == head and f.auc is not None]
        assert s.cv_auc == pytest.approx(sum(aucs) / len(aucs))


def test_cross_validation_covers_the_train_half(spark, folder):
    folds = mdl.cross_validate_heads(spark, folder).collect()
    assert sorted((f.head, f.fold) for f in folds) == sorted(
        (h, k) for h in ("positive", "negative") for k in range(5))
    train_rows = {r.head: r.train_rows for r in mdl.train_sentiment_heads(spark, folder).collect()}
    for head in ("positive", "negative"):
        rows = [f for f in folds if f.head == head]
        assert sum(f.held_rows for f in rows) == train_rows[head]
        assert all(f.auc is None or 0 <= f.auc <= 1 for f in rows)
        assert len({f.cv_auc for f in rows}) == 1


def test_tuning_chooses_one_best_penalty_per_head(spark, folder):
    rows = mdl.tune_regularization(spark, folder).collect()
    grid = [0.01, 0.1, 1.0, 10.0]
    for head in ("positive", "negative"):
        mine = [r for r in rows if r.head == head]
        assert sorted(r.reg_param for r in mine) == grid
        chosen = [r for r in mine if r.chosen]
        assert len(chosen) == 1
        best = max(r.mean_auc for r in mine if r.mean_auc is not None)
        first_best = next(r for r in sorted(mine, key=lambda r: grid.index(r.reg_param))
                          if r.mean_auc == best)
        assert chosen[0].reg_param == first_best.reg_param


def test_threshold_rates_laws(spark, folder):
    rates = mdl.decision_threshold_rates(spark, folder).collect()
    scored = mdl.score_comment_corpus(spark, folder).collect()
    for head, col, fixed in (("positive", "pos", 0.2), ("negative", "neg", 0.25)):
        mine = sorted((r.threshold, r.flagged_share) for r in rates if r.head == head)
        shares = [s for _, s in mine]
        assert all(0 <= s <= 1 for s in shares)
        assert all(a >= b for a, b in zip(shares, shares[1:]))
        at_fixed = dict(mine)[fixed]
        assert at_fixed == pytest.approx(sum(r[col] for r in scored) / len(scored))


def test_probabilities_are_open_unit_and_equal_for_equal_terms(spark, folder):
    probs = {r.id: (r.prob_pos, r.prob_neg) for r in mdl.head_probabilities(spark, folder).collect()}
    assert all(0 < p < 1 and 0 < n < 1 for p, n in probs.values())
    presence = {}
    for r in lq.corpus_feature_presence(spark, folder).collect():
        presence.setdefault(r.id, set()).add(r.term)
    by_terms = {}
    for cid, value in probs.items():
        by_terms.setdefault(frozenset(presence.get(cid, ())), set()).add(value)
    assert all(len(values) == 1 for values in by_terms.values())


def test_top_terms_have_twenty_per_direction(spark, folder):
    rows = mdl.top_weighted_terms(spark, folder).collect()
    for head in ("positive", "negative"):
        for direction in ("up", "down"):
            mine = sorted((r.rank, r.coefficient) for r in rows
                          if r.head == head and r.direction == direction)
            assert [k for k, _ in mine] == list(range(1, 21))
            coefs = [c for _, c in mine]
            assert coefs == sorted(coefs, reverse=(direction == "up"))


def test_daily_trend_is_the_day_report_in_order(spark, folder):
    days = {r.day: (r.pos_percentage, r.neg_percentage) for r in rq.shares_by_day(spark, folder).collect()}
    trend = rq.daily_trend_excluding_days(spark, folder).collect()
    assert [r.day for r in trend] == sorted(days)
    for r in trend:
        p, n = days[r.day]
        assert r.pos_percentage == pytest.approx(p, rel=1e-15)
        assert r.neg_percentage == pytest.approx(n, rel=1e-15)
    drop = [datetime.date(2017, 12, 31), datetime.date(2018, 1, 1), datetime.date(2030, 1, 1)]
    kept = [r.day for r in rq.daily_trend_excluding_days(spark, folder, excluded_days=drop).collect()]
    assert kept == [d for d in sorted(days) if d not in drop]


def test_title_preview_is_the_first_twenty_titles(spark, folder):
    titles = sorted(rq.shares_by_title(spark, folder).collect(),
                    key=lambda r: [ord(ch) for ch in r.title])
    preview = rq.title_report_preview(spark, folder).collect()
    assert [tuple(r) for r in preview] == [tuple(r) for r in titles[:20]]


def test_net_negativity_is_negative_minus_positive(spark, folder):
    shares = {r.state: r.neg_percentage - r.pos_percentage
              for r in rq.shares_by_state(spark, folder).collect()}
    net = {r.state: r.neg_minus_pos for r in rq.net_negativity_by_state(spark, folder).collect()}
    assert set(net) == set(shares)
    for state, value in net.items():
        assert value == pytest.approx(shares[state])
        assert -1 <= value <= 1


def test_heldout_auc_clears_the_fault_line_at_sf01(spark, data_root):
    rows = mdl.heldout_auc_by_head(spark, table_dir(data_root, "sf0.1")).collect()
    assert {r.head for r in rows} == {"positive", "negative"}
    assert all(r.auc >= 0.65 for r in rows), rows
