"""Samples, bins of many categories, and the challenger's jobs from tuning to reasons. Loans are made up where built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.operators.binning import fit_categorical_bins
from scorecraft.plans import policy


def test_many_categories_are_pooled_before_merging(spark):
    many = spark.range(100_000 * 3).select(F.concat(F.lit("c"), F.col("id") % 100_000).alias("c"),
                                             (F.pmod(F.xxhash64("id"), F.lit(100)) < 10 + F.col("id") % 100_000 / 2000).cast("int").alias("bad_flag"))
    frame = many.unionByName(spark.createDataFrame([(None, 1), (None, 0)], many.schema))
    bins = fit_categorical_bins(frame, ["c"]).orderBy("bin_id").collect()
    members = [c for b in bins[:-1] for c in b["categories"]]
    assert len(members) == len(set(members)) == 100_000 and (bins[-1]["kind"], bins[-1]["n"]) == ("missing", 2)
    rates = [b["n_bad"] / b["n"] for b in bins[:-1]]
    assert len(rates) > 1 and rates == sorted(rates) and sum(b["n"] for b in bins) == 300_002


def test_pooling_close_rates_costs_little_information(spark):
    rng = np.random.default_rng(1)
    rows = [(f"c{c}", int(rng.uniform() < 0.1 + 0.005 * c)) for c in range(60) for _ in range(100)]
    frame = spark.createDataFrame(rows, "c string, bad_flag int")
    exact, pooled = (fit_categorical_bins(frame, ["c"], max_prebins=n).agg(F.sum("iv")).first()[0] for n in (60, 59))
    assert 0.97 * exact < pooled <= exact + 1e-12


def test_policy_views_hold_both_curves(spark, sf0001):
    views = policy.refresh_policy_views(spark, sf0001)
    rows = {(r["model_type"], r["grid_index"]): r for r in views.collect()}
    cutoffs = {(r["model_type"], r["grid_index"]): r for r in policy.cutoff_curve(spark, sf0001).collect()}
    profits = {(r["model_type"], r["grid_index"]): r for r in policy.profit_curve(spark, sf0001).collect()}
    assert rows.keys() == cutoffs.keys() == profits.keys() and len(rows) == 202
    assert all((r["cutoff"], r["bad_rate"]) == (cutoffs[k]["cutoff"], cutoffs[k]["bad_rate"]) and r["mean_return"] == profits[k]["mean_return"] for k, r in rows.items())
