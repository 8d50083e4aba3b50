"""Operators on small rows built by the tests, including boundary and odd values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.functions import clean_text, month_start, parse_percent, pd_to_points, term_months
from scorecraft.operators import grades, policy
from scorecraft.operators.quantiles import exact_percentiles
from scorecraft.sources.deployed import GradeScales, HardRule


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_parsers(spark):
    df = one_col(spark, [" 12.5% ", "29.7", "45.3%", "", None, "junk", "12.5%%", "-3"])
    got = [r[0] for r in df.select(parse_percent("x")).collect()]
    assert got == [12.5, 29.7, 45.3, None, None, None, None, -3.0]
    months = one_col(spark, ["Dec-2015", "Sept-2015", "2015-09", "0000-00", None, "dec-2015"])
    got = [r[0] for r in months.select(month_start("x")).collect()]
    assert str(got[0]) == "2015-12-01" and got[1:] == [None] * 5
    terms = one_col(spark, [" 36 months", "60 months", "months", None])
    assert [r[0] for r in terms.select(term_months("x")).collect()] == [36, 60, None, None]


def test_clean_text(spark):
    # Made-up job titles, including full-width letters and punctuation only.
    df = one_col(spark, ["TRUCK-DRIVER", "???", "  Teacher ", "ＴＥＡＣＨＥＲ x", None, "Café  Owner"])
    got = [r[0] for r in df.select(clean_text("x")).collect()]
    assert got == ["truck driver", None, "teacher", "x", None, "caf owner"]
    again = df.select(clean_text("x").alias("x")).select(clean_text("x")).collect()
    assert [r[0] for r in again] == got


def test_points_scale(spark):
    df = one_col(spark, [1 / 51, 0.0, 1.0, None, 0.5], "double")
    pts = [r[0] for r in df.select(pd_to_points("x")).collect()]
    assert abs(pts[0] - 600.0) < 1e-9
    assert pts[3] is None
    assert pts[1] > pts[4] > pts[2]


def test_grades_on_edges(spark):
    edges = [400.0, 500.0, 600.0, 700.0]  # three grades
    df = one_col(spark, [350.0, 400.0, 500.0, 500.01, 600.0, 650.0, 800.0, None], "double")
    got = [r[0] for r in df.select(GradeScales.grade_of("x", edges)).collect()]
    assert got == [3, 3, 3, 2, 2, 1, 1, None]


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(0, 1, 3000).round(2), np.full(500, 0.5)])
    groups = rng.integers(0, 3, len(values))
    df = spark.createDataFrame(pd.DataFrame({"g": groups, "v": values}))
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    for error in (0.2, 0.01, 1e-4):
        rows = exact_percentiles(df, "v", probs, ["g"], relative_error=error).collect()
        assert len(rows) == 3 * len(probs)
        for r in rows:
            assert r["value"] == pytest.approx(np.quantile(values[groups == r["g"]], r["p"]), abs=1e-12)


def test_exact_percentiles_of_very_many_groups(spark):
    df = spark.range(18_000).select((F.col("id") % 6_000).alias("g"), (F.col("id") * 0.5).alias("v"))
    got = exact_percentiles(df, "v", [0.25], ["g"])
    assert got.count() == 6_000
    assert got.where(F.abs(F.col("value") - (F.col("g") * 0.5 + 1_500)) > 1e-9).count() == 0


def test_merge_monotone_grades():
    edges = [0.0, 1.0, 2.0, 3.0, 4.0]
    counts = {0: (10, 5), 1: (10, 6), 2: (0, 0), 3: (10, 1)}
    bins = grades.merge_monotone(edges, counts)
    rates = [b[3] / b[2] for b in bins]
    assert all(a >= b for a, b in zip(rates, rates[1:]))
    assert sum(b[2] for b in bins) == 30 and bins[0][0] is None and bins[-1][1] is None


def brute_auc(p, y):
    bads = [a for a, t in zip(p, y) if t == 1]
    goods = [a for a, t in zip(p, y) if t == 0]
    s = sum(1.0 if b > g else 0.5 if b == g else 0.0 for b in bads for g in goods)
    return s / (len(bads) * len(goods))


def brute_ks(p, y):
    B, G = sum(y), len(y) - sum(y)
    return max(abs(sum(t for a, t in zip(p, y) if a >= c) / B - sum(1 - t for a, t in zip(p, y) if a >= c) / G)
               for c in set(p))


def test_swap_set_segments(spark):
    rows = []
    for i, (c, h) in enumerate([(400, 600), (600, 400), (700, 750), (300, 200)]):
        rows += [(str(i), "champion", float(c), 0), (str(i), "challenger", float(h), 0)]
    rows.append(("9", "champion", 800.0, 1))  # scored by one model only
    df = spark.createDataFrame(rows, "applicant_id string, model_type string, score double, bad_flag int")
    got = {r["segment"]: r["n"] for r in policy.swap_set(df, 500).collect()}
    assert got == {"swap_in": 1, "swap_out": 1, "stable_approved": 1, "stable_rejected": 1}


def test_rules_are_strict_and_ignore_null(spark):
    df = spark.createDataFrame([(40.0, 0, 500.0, 100.0), (40.01, 1, 600.0, -50.0), (None, 0, 500.0, 10.0)],
                               "dti double, bad_flag int, score double, profit double")
    r = policy.rule_audit(df, [HardRule("R1", "dti above 40", "dti", ">", 40.0)], cutoff=546).collect()[0]
    assert r["n_excluded"] == 1 and r["excluded_bad_rate"] == 1.0 and r["opportunity_loss"] == 0.0


def test_opportunity_loss(spark):
    df = spark.createDataFrame([(50.0, 0, 1500.0), (50.0, 0, -1000.0), (50.0, 1, 800.0), (10.0, 0, 99.0)],
                               "dti double, bad_flag int, profit double").withColumn("score", F.lit(600.0))
    r = policy.rule_audit(df, [HardRule("R1", "dti above 40", "dti", ">", 40.0)]).collect()[0]
    assert r["opportunity_loss"] == 1500.0 and r["verdict"] in ("keep", "weak")


def test_loan_profit_and_zero_principal(spark):
    df = spark.createDataFrame([(10000.0, 2000.0, 500.0)], "loan_amnt double, total_pymnt double, recoveries double")
    r = policy.loan_profit(df).collect()[0]
    assert r["profit"] == -7500.0 and r["return_rate"] == -0.75
    zero = spark.createDataFrame([(0.0, 1.0, 0.0)], "loan_amnt double, total_pymnt double, recoveries double")
    with pytest.raises(Exception, match="zero principal"):
        policy.loan_profit(zero).collect()


def test_cutoff_curve_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    scores = list(np.round(rng.normal(550, 30, 400), 3))
    y = [int(rng.uniform() < 0.2) for _ in scores]
    df = spark.createDataFrame([("m", float(s), b) for s, b in zip(scores, y)],
                               "model_type string, score double, bad_flag int")
    curve = {r["grid_index"]: r for r in policy.cutoff_curve(df).collect()}
    s0, s1 = min(scores), max(scores)
    for i in (0, 1, 37, 99, 100):
        c = s1 if i == 100 else s0 + i * (s1 - s0) / 100
        assert curve[i]["approved_count"] == sum(s >= c for s in scores)
    assert curve[0]["approval_rate"] == 1.0 and curve[100]["approved_count"] >= 1


def test_empty_population_fails(spark):
    df = spark.createDataFrame([("1", 2014, "champion", 500.0, 0)],
                               "applicant_id string, vintage int, model_type string, score double, bad_flag int")
    with pytest.raises(ValueError):
        policy.select_population(df, "champion", 2015)


def test_logistic_fit_matches_newton(spark):
    from scorecraft.operators.linear import fit_logistic
    rng = np.random.default_rng(2)
    x = rng.normal(0, 1, (500, 2))
    y = (rng.uniform(size=500) < 1 / (1 + np.exp(-(0.3 + x @ [1.0, -0.5])))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(x, y)], "a double, b double, y int")
    got = {r["variable"]: r["coefficient"] for r in fit_logistic(df, ["a", "b"], label="y").collect()}
    X = np.column_stack([np.ones(500), x])
    w = np.zeros(3)
    for _ in range(50):
        q = 1 / (1 + np.exp(-X @ w))
        grad = X.T @ (q - y) + np.r_[0, w[1:]]
        hess = X.T @ (X * (q * (1 - q))[:, None]) + np.diag([0, 1, 1])
        w -= np.linalg.solve(hess, grad)
    assert got["(intercept)"] == pytest.approx(w[0], abs=1e-6)
    assert got["a"] == pytest.approx(w[1], abs=1e-6) and got["b"] == pytest.approx(w[2], abs=1e-6)


def pav(x, y):
    order = np.argsort(x, kind="stable")
    xs, ys = np.asarray(x)[order], np.asarray(y, float)[order]
    ux = np.unique(xs)
    blocks = [[ys[xs == v].sum(), (xs == v).sum(), [v]] for v in ux]
    i = 0
    while i < len(blocks) - 1:
        if blocks[i][0] / blocks[i][1] > blocks[i + 1][0] / blocks[i + 1][1]:
            a, b = blocks[i], blocks.pop(i + 1)
            blocks[i] = [a[0] + b[0], a[1] + b[1], a[2] + b[2]]
            i = max(i - 1, 0)
        else:
            i += 1
    return {v: b[0] / b[1] for b in blocks for v in b[2]}


def test_reasons_empty_for_safest_applicant(spark):
    from scorecraft.operators.scorecard import reasons_column
    from scorecraft.sources.deployed import Bin, Scorecard
    card = Scorecard("v", [Bin("x", 1, "range", None, 10.0, (), -0.5), Bin("x", 2, "range", 10.0, None, (), 0.5),
                           Bin("x", 3, "missing", None, None, (), 0.0)],
                     {"x": -1.0}, {"x": 1}, {"x": "feature x"}, -1.0)
    df = spark.createDataFrame([(20.0,), (5.0,), (None,)], "x double")
    got = [r[0] for r in df.select(reasons_column(card)).collect()]
    assert got[0] == []
    assert got[1][0]["points_lost"] == pytest.approx(round(config.FACTOR * 1.0, 4))
    assert got[2][0]["points_lost"] == pytest.approx(round(config.FACTOR * 0.5, 4))


def test_scoring_needs_no_shuffle(spark):
    from scorecraft.operators.scorecard import apply_scorecard
    from scorecraft.sources.deployed import Bin, Scorecard
    card = Scorecard("v", [Bin("x", 1, "range", None, 10.0, (), -0.5), Bin("x", 2, "range", 10.0, None, (), 0.5)],
                     {"x": -1.0}, {"x": 1}, {"x": "x"}, -1.0)
    df = spark.range(100).select(F.col("id").cast("string").alias("id"), (F.col("id") / 3).alias("x"))
    plan = apply_scorecard(df, card)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and math.isfinite(1.0)


def test_best_merge_matches_exhaustive_search():
    import itertools
    from scorecraft.operators.binning import _iv_terms, best_merge
    rng = np.random.default_rng(7)
    for _ in range(20):
        n = [int(v) for v in rng.integers(5, 40, 7)]
        nb = [int(rng.integers(0, k + 1)) for k in n]
        G, B = sum(n) - sum(nb), sum(nb)
        if G == 0 or B == 0:
            continue
        best = None
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, 7), r) for r in range(7)):
            bounds = [0, *cuts, 7]
            segs = list(zip(bounds, bounds[1:]))
            ok, rates, total = True, [], 0.0
            for i, j in segs:
                t, b = sum(n[i:j]), sum(nb[i:j])
                if t < 20 or b == 0 or b == t:
                    ok = False
                    break
                rates.append(b / t)
                total += _iv_terms(t - b, b, G, B)[1]
            up = all(a <= c for a, c in zip(rates, rates[1:]))
            down = all(a >= c for a, c in zip(rates, rates[1:]))
            if ok and (up or down) and (best is None or total > best + 1e-12):
                best = total
        got = best_merge(n, nb, 20)
        total = sum(_iv_terms(sum(n[i:j]) - sum(nb[i:j]), sum(nb[i:j]), G, B)[1] for i, j in got)
        if best is None:
            assert got == [(0, 7)]
        else:
            assert total == pytest.approx(best, abs=1e-12)


def test_guards_fire_even_when_only_counting(spark):
    scored = spark.createDataFrame([("1", 2015, "champion", None, 0), ("2", 2015, "champion", 500.0, 1)],
                                   "applicant_id string, vintage int, model_type string, score double, bad_flag int")
    with pytest.raises(Exception, match="without score or label"):
        policy.select_population(scored, "champion", 2015).count()
    pop = spark.createDataFrame([("m", 500.0, 0, None), ("m", 600.0, 1, 0.1)],
                                "model_type string, score double, bad_flag int, return_rate double")
    with pytest.raises(Exception, match="NULL return rate"):
        policy.profit_curve(pop).count()
    zero = spark.createDataFrame([(0.0, 1.0, 0.0)], "loan_amnt double, total_pymnt double, recoveries double")
    with pytest.raises(Exception, match="zero principal"):
        policy.loan_profit(zero).count()
    pairs = spark.createDataFrame([("1", "champion", 500.0, 0), ("1", "challenger", 600.0, 1)],
                                  "applicant_id string, model_type string, score double, bad_flag int")
    with pytest.raises(Exception, match="disagree"):
        policy.swap_set(pairs, 550).count()
    raw = spark.createDataFrame([("7", "Dec-2015")], "id string, issue_d string")
    with pytest.raises(Exception, match="without a loan"):
        policy.enrich_scored(pairs.select("applicant_id").distinct(),
                             raw.select("id", *[F.lit(None).cast("double").alias(c) for c in
                                                ("loan_amnt", "annual_inc", "dti", "delinq_2yrs", "inq_last_6mths",
                                                 "pub_rec")], F.lit(None).cast("string").alias("revol_util"),
                                        "issue_d")).count()
    flat = spark.createDataFrame([(600.0,)] * 5, "score double")
    with pytest.raises(Exception, match="fewer than two"):
        grades.fit_grade_edges(flat).count()
