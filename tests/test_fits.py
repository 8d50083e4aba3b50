"""Fitted jobs on the sample tables against independent solvers."""

import numpy as np
import pytest

from scorecraft.operators import woe
from scorecraft.plans import scorecard


def test_fit_scorecard_matches_newton(spark, sf001):
    card, selected, train = scorecard._retrained_bins(spark, sf001)
    encoded = woe.woe_encode(train, card, keep=("bad_flag",)).toPandas()
    X = np.column_stack([np.ones(len(encoded))] + [encoded[f"woe_{v}"].to_numpy() for v in selected])
    y = encoded["bad_flag"].to_numpy().astype(float)
    w = np.zeros(X.shape[1])
    penalty = np.diag([0.0] + [1.0] * len(selected))
    for _ in range(100):
        q = 1 / (1 + np.exp(-X @ w))
        step = np.linalg.solve(X.T @ (X * (q * (1 - q))[:, None]) + penalty, X.T @ (q - y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    got = {r["variable"]: (r["position"], r["coefficient"]) for r in scorecard.fit_scorecard(spark, sf001).collect()}
    assert got["(intercept)"][1] == pytest.approx(w[0], abs=1e-6)
    for i, v in enumerate(selected, start=1):
        assert got[v][0] == i
        assert got[v][1] == pytest.approx(w[i], abs=1e-6)
    signs = {r["variable"]: r["sign_ok"] for r in scorecard.coefficient_signs(spark, sf001).collect()}
    assert signs == {v: bool(w[i] < 0) for i, v in enumerate(selected, start=1)}


def test_monotone_grades_are_monotone(spark, sf001):
    rows = sorted(scorecard.monotone_grades(spark, sf001).collect(), key=lambda r: r["grade"])
    rates = [r["bad_rate"] for r in rows]
    assert all(a <= b for a, b in zip(rates, rates[1:]))
    assert rows[0]["hi"] is None and rows[-1]["lo"] is None
    assert sum(r["n"] for r in rows) == scorecard._train_scores(spark, sf001).count()


def test_select_features_follows_the_rules(spark, sf001):
    sel = {r["variable"]: r for r in scorecard.select_features(spark, sf001).collect()}
    corr = {(r["var_a"], r["var_b"]): r["abs_corr"] for r in scorecard.woe_correlation(spark, sf001).collect()}
    ranks = {r["variable"]: r["rank"] for r in scorecard.iv_ranking(spark, sf001).collect()}
    kept = []
    for v in sorted(sel, key=ranks.get):
        r = sel[v]
        if r["iv"] < 0.02:
            assert r["reason"] == "low_iv" and not r["selected"]
            continue
        hit = next((k for k in kept if corr[(v, k)] is not None and corr[(v, k)] > 0.7), None)
        assert r["selected"] == (hit is None) and r["corr_with"] == hit
        if hit is None:
            kept.append(v)


def test_developed_champion_round_trips(spark, sf0001):
    from pyspark.sql import functions as F
    from scorecraft.operators.scorecard import apply_scorecard
    from scorecraft.plans import inputs
    from scorecraft.sources import GradeScales, Scorecard, job_dir
    terms = scorecard.develop_champion(spark, sf0001).collect()
    root = job_dir(spark, "develop_champion_champion-dev", inputs.fingerprint(spark, sf0001, ["loan_book"]))
    card = Scorecard.load(spark.read.parquet(f"{root}/scorecard_bins"), spark.read.parquet(f"{root}/scorecard_terms"))
    scales = GradeScales.load(spark.read.parquet(f"{root}/grade_edges"))
    assert sorted(card.variables) == sorted(r["variable"] for r in terms if r["variable"] != "(intercept)")
    assert all(card.coefficients[v] == next(r["coefficient"] for r in terms if r["variable"] == v)
               for v in card.variables)
    edges = scales.edges["champion"]
    assert edges == sorted(set(edges)) and len(edges) >= 2
    train = inputs.train_split(spark, sf0001)
    scored = apply_scorecard(train, card, keep=("id", "bad_flag")).withColumn(
        "grade", scales.grade("score", F.lit("champion")))
    rates = sorted(((r["grade"], r["rate"]) for r in
                    scored.groupBy("grade").agg(F.avg("bad_flag").alias("rate")).collect()))
    assert [g for g, _ in rates] == list(range(1, len(edges)))
