"""Scorecards redeveloped on parts of the sample, against solvers in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.operators import development
from scorecraft.operators.linear import correlations, fit_feature_sets
from scorecraft.operators.scorecard import apply_scorecard
from scorecraft.plans import inputs, scorecard


def newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic fit with a penalty of one on all but the intercept."""
    x = np.column_stack([np.ones(len(y)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        q = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (q * (1 - q))[:, None]) + penalty, x.T @ (q - y) + penalty @ w)
    return w


def test_sets_fitted_together_match_single_fits(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(500, 3)).round(1) * [1, 5, 0.1]
    y = (rng.uniform(size=500) < 1 / (1 + np.exp(1 - x[:, 0] - x[:, 1]))).astype(int)
    rows = [(*map(float, r), int(k), 2) for r, k in zip(x, y)]
    counted = spark.createDataFrame(rows, "woe_a double, woe_b double, woe_c double, bad_flag int, rows long")
    fits = fit_feature_sets(counted, {"all": ["a", "b", "c"], "swapped": ["c", "a"], "none": []})
    x, y = np.repeat(x, 2, axis=0), np.repeat(y, 2)
    assert fits["all"] == pytest.approx(newton(x, y), abs=1e-8)
    assert fits["swapped"] == pytest.approx(newton(x[:, [2, 0]], y), abs=1e-8)
    assert fits["none"] == pytest.approx([np.log(y.mean() / (1 - y.mean()))], abs=1e-8)
    with pytest.raises(Exception, match="NULL label"):
        fit_feature_sets(counted.withColumn("bad_flag", F.lit(None).cast("int")), {"none": []})


def test_correlations_of_columns(spark):
    x = np.random.default_rng(3).normal(size=(200, 3)) @ [[1, 0.5, 0], [0, 1, 0], [0, 0, 0]] + 3
    got = correlations(spark.createDataFrame(x.tolist(), "a double, b double, c double").repartition(3), ["a", "b", "c"])
    assert got[:2, :2] == pytest.approx(np.corrcoef(x[:, :2].T)) and np.isnan(got[2]).all()


def test_feature_sets_are_fitted_on_train_alone(spark, sf001):
    sample = inputs.published_sample(spark, sf001)
    got = {(r["feature_set"], r["split"]): r for r in scorecard.benchmark_feature_sets(spark, sf001).collect()}
    sets = {s for s, _ in got}
    assert {"selected", "all"} < sets and len(got) == 3 * len(sets) and got["all", "oot"]["n_variables"] == 17
    assert len(sets) == 2 + got["selected", "train"]["n_variables"]
    sizes = {r["split"]: r["count"] for r in sample.groupBy("split").count().collect()}
    assert all(r["n"] == sizes[split] for (_, split), r in got.items())
    assert got["all", "train"]["auc"] >= got["selected", "train"]["auc"] - 0.01
    flipped = sample.withColumn("bad_flag", F.when(F.col("split") == "train", F.col("bad_flag")).otherwise(1 - F.col("bad_flag")))
    for r in development.compare_feature_sets(flipped).collect():
        own = got[r["feature_set"], r["split"]]
        assert r["auc"] == pytest.approx(own["auc"] if r["split"] == "train" else 1 - own["auc"], abs=1e-9)
