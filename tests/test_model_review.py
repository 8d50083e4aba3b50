"""Model comparison, calibration effect, default curves and the policy waterfall, on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from scorecraft.operators.comparison import compare_models
from scorecraft.operators.maturity import default_curves
from scorecraft.operators.policy import policy_waterfall
from scorecraft.plans import validation
from scorecraft.sources import HardRule

SCORED = "applicant_id string, split string, model_type string, pd double, bad_flag int"


def scored_pairs(n=400):
    """PDs in steps of a twentieth, so that ties are common, in two splits."""
    rng = np.random.default_rng(8)
    y = rng.integers(0, 4, n) // 3
    a, b = (np.clip(np.round((rng.uniform(size=n) + lift * y) * 20) / 20, 0, 1) for lift in (0.1, 0.3))
    split = np.where(np.arange(n) % 3, "valid", "oot")
    return split, y, a, b


def rows_of(split, y, a, b, names=("champion", "challenger")):
    return [(str(i), str(split[i]), m, float(p[i]), int(y[i])) for i in range(len(y)) for m, p in zip(names, (a, b))]


def test_auc_gap_matches_counting_pairs(spark):
    split, y, a, b = scored_pairs()
    one_model = [("x1", "oot", "champion", 0.5, 1), ("x2", "valid", "challenger", 0.5, 0)]
    got = {r["split"]: r for r in compare_models(spark.createDataFrame(rows_of(split, y, a, b) + one_model, SCORED)).collect()}
    for s in ("valid", "oot"):
        bad, good = (np.flatnonzero((split == s) & (y == k)) for k in (1, 0))
        wins = [(p[bad][:, None] > p[good]) + (p[bad][:, None] == p[good]) / 2 for p in (a, b)]
        of_bad, of_good = (wins[1].mean(k) - wins[0].mean(k) for k in (1, 0))
        error = np.sqrt(of_bad.var(ddof=1) / len(bad) + of_good.var(ddof=1) / len(good))
        r = got[s]
        assert (r["n_bad"], r["n_good"]) == (len(bad), len(good))
        want = [wins[0].mean(), wins[1].mean(), of_bad.mean(), error, of_bad.mean() - 1.96 * error, of_bad.mean() + 1.96 * error]
        assert [r[c] for c in ("auc_champion", "auc_challenger", "auc_diff", "std_error", "ci_low", "ci_high")] == pytest.approx(want, abs=1e-12)
    swapped = compare_models(spark.createDataFrame(rows_of(split, y, b, a), SCORED)).collect()
    assert all(r["auc_diff"] == pytest.approx(-got[r["split"]]["auc_diff"]) and r["std_error"] == pytest.approx(got[r["split"]]["std_error"]) for r in swapped)


def test_comparison_refuses_absent_models_and_two_outcomes(spark):
    split, y, a, b = scored_pairs(30)
    rows = rows_of(split, y, a, b)
    with pytest.raises(ValueError, match="challenger in oot"):
        compare_models(spark.createDataFrame([r for r in rows if r[1:3] != ("oot", "challenger")], SCORED))
    rows[0] = (*rows[0][:4], 1 - rows[0][4])
    with pytest.raises(Exception, match="disagree on the outcome"):
        compare_models(spark.createDataFrame(rows, SCORED)).collect()


def test_single_class_has_no_auc(spark):
    rows = [(str(i), s, m, 0.1 * i, 0) for i in range(3) for s in ("valid", "oot") for m in ("champion", "challenger")]
    for r in compare_models(spark.createDataFrame(rows, SCORED)).collect():
        assert (r["n_bad"], r["n_good"]) == (0, 3) and r["auc_champion"] is r["auc_diff"] is r["std_error"] is r["ci_low"] is None


def test_saved_calibrator_is_applied_without_refitting(spark, sf001, monkeypatch):
    first = validation.validate_calibrator(spark, sf001).orderBy("split", "bin").collect()

    def refit(*_):
        raise AssertionError("the calibrator was fitted again")
    monkeypatch.setattr(validation, "fit_isotonic", refit)
    assert validation.validate_calibrator(spark, sf001).orderBy("split", "bin").collect() == first
    assert {r["split"] for r in first} == {"valid", "oot"}
    assert all(r["brier_after"] <= r["brier_before"] for r in first if r["split"] == "valid")


def test_default_curves_count_every_watched_month(spark):
    loan = "id string, issue_d string, term string, loan_status string, last_pymnt_d string"
    rows = [("1", "Jan-2017", " 36 months", "Charged Off", "Mar-2017"), ("1", "Jan-2017", " 36 months", "Charged Off", "Mar-2017"),
            ("2", "Dec-2017", "36 months", "Default", None), ("3", "Jun-2017", " 36 months", "Charged Off", "Jan-2017"),
            ("4", "May-2017", " 36 months", "Current", "Jun-2018"), ("5", "Feb-2017", " 36 months", "charged off", "Mar-2017"),
            ("6", "Jan-2018", " 60 months", "Default", "Feb-2018"), ("7", "2017-05", " 36 months", "Fully Paid", "Dec-2018"), ("total", None, None, None, None)]
    got = default_curves(spark.createDataFrame(rows, loan)).orderBy("vintage", "term_months", "month").collect()
    assert [(r["vintage"], r["month"], r["n_loans"], r["n_bad"]) for r in got] == (
        [(2017, m, 5, 2 if m < 2 else 3) for m in range(13)] + [(2018, 0, 1, 0)])


def test_waterfall_gives_each_loan_to_its_first_step(spark):
    rng = np.random.default_rng(5)
    rows = [(int(rng.integers(0, 2)), float(rng.choice([500.0, 546.0, 600.0])), *(None if rng.uniform() < 0.2 else float(v) for v in rng.integers(0, 50, 2)),
             1000.0, None if i % 9 == 0 else float(rng.integers(0, 2000)), 5.0) for i in range(300)]
    loans = spark.createDataFrame(rows, "bad_flag int, score double, dti double, inq double, loan_amnt double, total_pymnt double, recoveries double")
    rules = [HardRule("b", "", "dti", ">", 30.0), HardRule("B", "", "inq", ">=", 25.0), HardRule.where("c", "", F.col("dti") + F.col("inq") < 0)]
    got = policy_waterfall(loans, rules).orderBy("step_no").collect()
    assert [r["step"] for r in got] == ["B", "b", "c", "cutoff", "approved"]
    tests = [lambda r: r[3] is not None and r[3] >= 25, lambda r: r[2] is not None and r[2] > 30, lambda r: False, lambda r: r[1] < 546]
    hits = [[i for i, t in enumerate(tests) if t(r)] for r in rows]
    for i, r in enumerate(got):
        own = [row for row, h in zip(rows, hits) if (h or [4])[0] == i]
        paid = [row[5] + row[6] - row[4] for row in own if row[5] is not None]
        assert (r["n"], r["n_only"]) == (len(own), sum((h or [4]) == [i] for h in hits))
        assert r["bad_rate"] == (pytest.approx(np.mean([row[0] for row in own])) if own else None) and r["profit"] == (pytest.approx(sum(paid)) if paid else None)
    renamed = [HardRule("z", "", "inq", ">=", 25.0), *rules[:1]]
    other = {r["step"]: r for r in policy_waterfall(loans, renamed).collect()}
    assert (other["z"]["n_only"], other["b"]["n_only"], other["approved"]["n"]) == (got[0]["n_only"], got[1]["n_only"], got[4]["n"])
