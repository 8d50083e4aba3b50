"""Ties, time zones, malformed text, absent models and free rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.functions import month_start, parse_percent
from scorecraft.functions.parsing import utc_day
from scorecraft.operators import binning, policy
from scorecraft.sources.deployed import HardRule


def test_trailing_newline_is_malformed(spark):
    row = spark.createDataFrame([("Dec-2015\n", "Dec-2015", "12.5x\n")], "a string, b string, c string").select(
        month_start("a"), month_start("b"), parse_percent("c")).first()
    assert row[0] is None and str(row[1]) == "2015-12-01" and row[2] is None


def test_months_follow_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        frame = spark.range(1).select(F.timestamp_seconds(F.lit(1546300800)).alias("t"))
        assert str(frame.select(F.trunc(utc_day("t"), "month")).first()[0]) == "2019-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_swap_set_needs_both_models(spark):
    frame = spark.createDataFrame([("x", "champion", 600.0, 0)], "applicant_id string, model_type string, score double, bad_flag int")
    with pytest.raises(ValueError, match="challenger"):
        policy.swap_set(frame)


def test_rules_take_free_conditions(spark):
    frame = spark.createDataFrame([(50.0, 1.0, 600.0, 1, -5.0), (50.0, 9.0, 600.0, 0, 7.0), (None, 9.0, 500.0, 0, 1.0)],
                                  "dti double, inquiries double, score double, bad_flag int, profit double")
    rules = [HardRule.where("A", "text", "dti > 40 and inquiries > 5"), HardRule.where("B", "column", F.col("dti") > 40)]
    got = {r["rule_id"]: (r["n_excluded"], r["opportunity_loss"]) for r in policy.rule_audit(frame, rules, cutoff=546).collect()}
    assert got == {"A": (1, 7.0), "B": (2, 7.0)}


def test_bins_count_missing_rows_and_reject_missing_labels(spark):
    rng = np.random.default_rng(2)
    x = rng.random(4000)
    rows = [(None if i % 5 == 0 else float(v), "c%d" % (v * 4), int(rng.random() < 0.1 + 0.5 * v)) for i, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "x double, c string, bad_flag int")
    bad = sum(r[2] for r in rows)
    for table, n_missing in ((binning.fit_numeric_bins(frame, ["x"]), 800), (binning.fit_categorical_bins(frame, ["c"]), 0)):
        bins = table.orderBy("bin_id").collect()
        assert sum(b["n"] for b in bins) == 4000 and bins[-1]["kind"] == "missing" and bins[-1]["n"] == n_missing
        rates = [b["n_bad"] / b["n"] for b in bins[:-1]]
        assert len(rates) > 1 and rates == sorted(rates)
        for b in bins[:-1]:
            assert b["n"] >= 200 and abs(b["woe"] - np.log((b["n"] - b["n_bad"]) / (4000 - bad) / (b["n_bad"] / bad))) < 1e-9
    with pytest.raises(Exception, match="NULL label"):
        binning.fit_numeric_bins(frame.withColumn("bad_flag", F.lit(None).cast("int")), ["x"]).collect()
