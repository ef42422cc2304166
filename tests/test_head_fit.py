"""Each head's coefficients against the exact minimiser of its objective.

The objective is mean log loss + 0.5 * sum_j (sigma_j * w_j)^2 over the train
half, sigma_j the sample standard deviation of feature j and the intercept
unpenalised. numpy solves it by Newton's method to machine precision.
"""

from __future__ import annotations

import time

import numpy as np
import pytest

from conftest import table_dir
from forumtone import config
from forumtone.operators import vocabulary
from forumtone.plans import label_queries as lq
from forumtone.plans import model_queries as mdl


def exact_minimiser(x: np.ndarray, y: np.ndarray, reg: float = 1.0) -> tuple[np.ndarray, float]:
    n, d = x.shape
    sigma = x.std(axis=0, ddof=1)
    live = sigma > 0
    xs, s2 = x[:, live], sigma[live] ** 2
    w, b = np.zeros(xs.shape[1]), 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(xs @ w + b)))
        gw = xs.T @ (p - y) / n + reg * s2 * w
        gb = np.mean(p - y)
        r = p * (1 - p) / n
        h = np.zeros((xs.shape[1] + 1, xs.shape[1] + 1))
        h[:-1, :-1] = (xs * r[:, None]).T @ xs + np.diag(reg * s2)
        h[:-1, -1] = h[-1, :-1] = xs.T @ r
        h[-1, -1] = r.sum()
        step = np.linalg.solve(h, np.append(gw, gb))
        w, b = w - step[:-1], b - step[-1]
        if np.abs(step).max() < 1e-13:
            break
    full = np.zeros(d)
    full[live] = w
    return full, b


@pytest.mark.parametrize("head,target,fit", [("positive", "pos_target", mdl.fit_positive_head),
                                             ("negative", "neg_target", mdl.fit_negative_head)])
def test_head_is_near_exact_minimiser(spark, data_root, head, target, fit):
    folder = table_dir(data_root, "sf0.01")
    vocab = sorted(r.term for r in lq.label_vocabulary(spark, folder).collect())
    index = {t: i for i, t in enumerate(vocab)}
    half = {r.input_id: r.half for r in lq.seeded_train_test_split(spark, folder).collect()}
    present: dict[str, set] = {}
    for r in lq.labelled_feature_presence(spark, folder).collect():
        present.setdefault(r.input_id, set()).add(index[r.term])
    rows = [r for r in lq.stance_targets(spark, folder).collect() if half[r.input_id] == "train"]
    x = np.zeros((len(rows), len(vocab)))
    for k, r in enumerate(rows):
        for j in present.get(r.input_id, ()):
            x[k, j] = 1.0
    y = np.array([float(r[target]) for r in rows])
    w, b = exact_minimiser(x, y)

    got = {r.term: r.coefficient for r in fit(spark, folder).collect()}
    assert set(got) == set(vocab) | {None}

    def close(a: float, want: float) -> bool:
        return abs(a - want) <= (0.05 * abs(want) if abs(want) > 1e-3 else 5e-5)

    assert close(got[None], b), (got[None], b)
    bad = [(t, got[t], w[index[t]]) for t in vocab if not close(got[t], w[index[t]])]
    assert not bad, bad[:5]


def test_full_vocabulary_is_handed_over_at_once(spark):
    terms = spark.range(config.MAX_VOCABULARY).selectExpr("format_string('t%06d', id) AS term").persist()
    terms.count()
    started = time.monotonic()
    model = vocabulary.vectorizer(terms)
    assert time.monotonic() - started < 10
    assert len(model.vocabulary) == config.MAX_VOCABULARY and model.vocabulary[7] == "t000007"
    row = model.transform(spark.createDataFrame([(["t000007", "t000007", "other"],)], "terms array<string>")).first()
    assert row.features.indices.tolist() == [7] and row.features.values.tolist() == [1.0]
    terms.unpersist()
