"""Approximate jobs keep their stated error bounds on the sample tables."""

import numpy as np

from scorecraft import config
from scorecraft.plans import development, inputs, scorecard, validation


def within_rank(values, v, p, eps=0.001):
    n = len(values)
    below = int(np.sum(values < v))
    at_or_below = int(np.sum(values <= v))
    return v in values and below <= (p + eps) * n and at_or_below >= (p - eps) * n


def test_approx_caps_within_rank_error(spark, sf001):
    train = inputs.train_split(spark, sf001).toPandas()
    caps = {r["variable"]: r for r in development.approx_fit_caps(spark, sf001).collect()}
    for v in config.CAPPED_FEATURES:
        values = train[v].dropna().to_numpy(dtype=float)
        assert within_rank(values, caps[v]["lo"], 0.01) and within_rank(values, caps[v]["hi"], 0.99)


def test_approx_grade_edges_within_rank_error(spark, sf001):
    scores = scorecard._train_scores(spark, sf001).toPandas()["score"].to_numpy()
    row = scorecard.approx_grade_edges(spark, sf001).collect()[0]
    edges = list(row["edges"])
    assert edges == sorted(set(edges)) and row["n_grades"] == len(edges) - 1
    assert edges[0] == scores.min() and edges[-1] == scores.max()
    for e in edges:
        assert any(within_rank(scores, e, p / 10) for p in range(11))


def test_approx_auc_within_bound(spark, sf001):
    exact = {(r["model_type"], r["split"]): r for r in validation.roc_auc(spark, sf001).collect()}
    for r in validation.approx_roc_auc(spark, sf001).collect():
        e = exact[(r["model_type"], r["split"])]
        assert r["n"] == e["n"] and abs(r["auc"] - e["auc"]) <= 0.002
