"""Developing a scorecard from one train population: caps, bins, selected variables and coefficients.

Everything is fitted on the rows that are given, so a scorecard developed on the loans before some date
is the one that could have been built on that date.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.functions import logistic
from scorecraft.operators import prepare, woe
from scorecraft.operators.binning import fit_categorical_bins, fit_numeric_bins
from scorecraft.operators.linear import correlations, fit_feature_sets
from scorecraft.operators.metrics import rank_metrics
from scorecraft.operators.scorecard import apply_scorecard
from scorecraft.operators.stability import psi_table
from scorecraft.sources.deployed import Bin, Scorecard, collect_bounded


@dataclass
class Draft:
    """What is known of a scorecard before its coefficients are fitted."""

    caps: dict  # variable -> (lo, hi)
    card: Scorecard  # bins of every candidate; coefficients are placeholders
    ivs: dict  # variable -> information value
    selected: list  # variables that passed selection, by falling information value

    def encode(self, loans: DataFrame, keep) -> DataFrame:
        """`keep` and the WOE of every candidate, values capped first."""
        return woe.woe_encode(prepare.cap_outliers(loans, self.caps), self.card, keep=keep)

    def fitted(self, coefficients: list) -> Scorecard:
        """The scorecard of the selected variables, given its intercept and their coefficients."""
        chosen = {v: i for i, v in enumerate(self.selected, 1)}
        return replace(self.card, bins=[b for b in self.card.bins if b.variable in chosen], positions=chosen,
                       coefficients=dict(zip(self.selected, coefficients[1:])), intercept=coefficients[0],
                       labels={v: v.replace("_", " ") for v in chosen})


def draft_scorecard(train: DataFrame, model_version: str = "draft") -> Draft:
    """Caps and monotone bins of all candidates on `train`, and the variables chosen by IV and correlation.

    Percentiles are exact, so the draft depends on the rows alone and not on how they are stored.
    """
    spark = train.sparkSession
    caps = prepare.caps_dict(prepare.fit_caps(train))
    capped = prepare.cap_outliers(train, caps)
    rows = collect_bounded(fit_numeric_bins(capped, config.NUMERIC_FEATURES, exact=True)
                           .unionByName(fit_categorical_bins(capped, config.CATEGORICAL_FEATURES)), what="bins")
    variables = [v for v in config.FEATURE_CANDIDATES if any(r["variable"] == v for r in rows)]
    position = {v: i for i, v in enumerate(variables, 1)}
    bins = sorted((Bin(r["variable"], r["bin_id"], r["kind"], r["lo"], r["hi"], tuple(r["categories"] or ()), r["woe"]) for r in rows),
                  key=lambda b: (position[b.variable], b.bin_id))
    card = Scorecard(model_version, bins, dict.fromkeys(variables, -1.0), position, {v: v for v in variables}, 0.0)
    ivs = {v: sum(r["iv"] for r in rows if r["variable"] == v) for v in variables}
    ranked = sorted(variables, key=lambda v: (-round(ivs[v], 10), position[v]))
    ranking = spark.createDataFrame([(v, ivs[v], i) for i, v in enumerate(ranked, 1)], "variable string, iv double, rank int")
    related = np.abs(correlations(woe.woe_encode(capped, card, keep=()), [f"woe_{v}" for v in variables]))
    pairs = [(a, b, None if np.isnan(r) else float(r)) for a, row in zip(variables, related) for b, r in zip(variables, row) if a != b]
    pairs = spark.createDataFrame(pairs, "var_a string, var_b string, abs_corr double")
    chosen = {r["variable"] for r in woe.select_features(ranking, pairs).where("selected").collect()}
    return Draft(caps, card, ivs, [v for v in ranked if v in chosen])


def count_combinations(encoded: DataFrame) -> DataFrame:
    """Rows per distinct combination of values, as column `rows`: all that fits and rank metrics on WOE need."""
    return encoded.groupBy(*encoded.columns).agg(F.count("*").alias("rows"))


def develop(train: DataFrame, model_version: str = "draft") -> tuple[Scorecard, Draft]:
    """The penalised scorecard of `train` with the draft it came from."""
    draft = draft_scorecard(train, model_version)
    counted = count_combinations(draft.encode(train, keep=("bad_flag",)).select("bad_flag", *[f"woe_{v}" for v in draft.selected]))
    return draft.fitted(fit_feature_sets(counted, {"selected": draft.selected})["selected"]), draft


def compare_feature_sets(sample: DataFrame) -> DataFrame:
    """AUC, KS and AP per split of scorecards on the selected variables, on all, and without each selected one.

    Bins and coefficients are fitted on the train split. Loans are counted per combination of bins once;
    all fits share each pass over the counts, and the metrics come from them too.
    """
    draft = draft_scorecard(sample.where(F.col("split") == "train"))
    sets = {"selected": draft.selected, "all": draft.card.variables}
    sets |= {f"without_{v}": [w for w in draft.selected if w != v] for v in draft.selected}
    counted = count_combinations(draft.encode(sample, keep=("split", "bad_flag"))).cache()
    fits = fit_feature_sets(counted.where(F.col("split") == "train"), sets)
    cells = []
    for name, variables in sets.items():
        logit = F.lit(fits[name][0])
        for v, c in zip(variables, fits[name][1:]):
            logit = logit + F.lit(c) * F.col(f"woe_{v}")
        cells.append(F.struct(F.lit(name).alias("feature_set"), F.lit(len(variables)).alias("n_variables"), logistic(logit).alias("pd")))
    scored = counted.select("split", "bad_flag", "rows", F.inline(F.array(*cells)))
    measured = rank_metrics(scored, ["feature_set", "split", "n_variables"], weight="rows").select("feature_set", "split", "n_variables", "n", "auc", "ks", "ap")
    table = sample.sparkSession.createDataFrame(collect_bounded(measured, what="metrics"), measured.schema)
    counted.unpersist()
    return table


BACKTEST = ("vintage int, n_train long, n_test long, variables array<string>, auc double, ks double, mean_pd double, "
            "bad_rate double, psi double")


def backtest(sample: DataFrame, vintages) -> DataFrame:
    """Power of scorecards developed on all earlier vintages, tested on the next one.

    One row per test vintage. The tests are independent and run side by side. Fails if a vintage or the
    time before it has no loans.
    """
    def test(vintage: int) -> tuple:
        before, then = sample.where(F.col("vintage") < vintage), sample.where(F.col("vintage") == vintage)
        if before.isEmpty() or then.isEmpty():
            raise ValueError(f"no loans of {vintage} or none before it")
        card, draft = develop(before, f"before-{vintage}")
        tested = F.col("vintage") == vintage
        loans = prepare.cap_outliers(sample.where(F.col("vintage") <= vintage), draft.caps)
        scored = apply_scorecard(loans, card, keep=("bad_flag", tested.alias("tested"))).cache()
        new = scored.where("tested")
        power = rank_metrics(new, ["tested"]).first()
        n_train, mean_pd, bad_rate = scored.agg(F.count_if(~F.col("tested")), F.avg(F.when(F.col("tested"), F.col("pd"))),
                                                F.avg(F.when(F.col("tested"), F.col("bad_flag")))).first()
        drift = psi_table(scored.where("not tested"), new, "score").first()
        scored.unpersist()
        return vintage, n_train, power["n"], draft.selected, power["auc"], power["ks"], mean_pd, bad_rate, drift["psi"]

    spark = sample.sparkSession
    with ThreadPoolExecutor(4) as pool:
        return spark.createDataFrame(list(pool.map(inheritable_thread_target(spark)(test), vintages)), BACKTEST)
