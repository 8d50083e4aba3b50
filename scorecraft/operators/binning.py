"""Optimal weight-of-evidence binning.

Numeric features are cut into quantile pre-bins (one sketch per variable) and
counted on Spark in one pass over all variables. Categorical features are
counted per category and ordered by bad rate. Per variable, a dynamic
programme over the ordered pre-bins then picks the contiguous merge with the
greatest information value whose bad rate is monotone (either direction for
numeric features), each bin holding at least `min_share` of the rows and both
classes. The programme runs in `applyInPandas` on the counts, which are
bounded by the number of pre-bins, never by the data.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.operators.quantiles import approx_percentile_arrays, percentile_arrays
from scorecraft.sources.deployed import small_side
from scorecraft.sources.runtime import ensure_importable

BIN_SCHEMA = ("variable string, bin_id int, kind string, lo double, hi double, categories array<string>, "
              "n long, n_bad long, woe double, iv double")


def _iv_terms(g: float, b: float, G: float, B: float):
    if g <= 0 or b <= 0:
        return 0.0, 0.0
    gs, bs = g / G, b / B
    w = math.log(gs / bs)
    return w, (gs - bs) * w


def best_merge(n: list, nb: list, min_n: float, directions=("up", "down"), totals=None) -> list:
    """Segments [(i, j)] of an ordered list of pre-bins maximising total IV under the
    monotone, minimum-size and both-classes constraints; one segment if none fits.
    `totals` are the goods and bads of all rows, those with missing values included."""
    m = len(n)
    if m == 0:
        return []
    G, B = totals or (float(sum(n) - sum(nb)) or 1.0, float(sum(nb)) or 1.0)
    pn, pb = [0], [0]
    for a, b in zip(n, nb):
        pn.append(pn[-1] + a)
        pb.append(pb[-1] + b)

    def seg(i, j):
        tot, bad = pn[j] - pn[i], pb[j] - pb[i]
        good = tot - bad
        ok = tot >= min_n and bad > 0 and good > 0
        return ok, (bad / tot if tot else 0.0), _iv_terms(good, bad, G, B)[1]

    best_total, best_cut = None, [(0, m)]
    for direction in directions:
        dp = {}
        for j in range(1, m + 1):
            for i in range(0, j):
                ok, rate, iv = seg(i, j)
                if not ok:
                    continue
                if i == 0:
                    dp[(i, j)] = (iv, None)
                    continue
                best = None
                for k in range(0, i):
                    prev = dp.get((k, i))
                    if prev is None:
                        continue
                    prev_rate = seg(k, i)[1]
                    if (direction == "up" and prev_rate > rate) or (direction == "down" and prev_rate < rate):
                        continue
                    if best is None or prev[0] + iv > best[0]:
                        best = (prev[0] + iv, k)
                if best is not None:
                    dp[(i, j)] = best
        ends = [(v[0], i) for (i, j), v in dp.items() if j == m]
        if not ends:
            continue
        total, i = max(ends)
        if best_total is None or total > best_total:
            cuts, j = [], m
            while i is not None:
                cuts.append((i, j))
                i, j = dp[(i, j)][1], i
            best_total, best_cut = total, list(reversed(cuts))
    return best_cut


def _merge_group(min_share: float, categorical: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        variable = pdf["variable"].iloc[0]
        total_n, total_bad = float(pdf["n"].sum()), float(pdf["n_bad"].sum())
        G, B = (total_n - total_bad) or 1.0, total_bad or 1.0
        missing = pdf[pdf["slot"].isna()]
        real = pdf[pdf["slot"].notna()]
        if categorical:
            real = real.assign(rate=real["n_bad"] / real["n"]).sort_values(["rate", "slot"])
        else:
            real = real.sort_values("prebin")
        n, nb = real["n"].tolist(), real["n_bad"].tolist()
        segments = best_merge(n, nb, min_share * total_n, ("up",) if categorical else ("up", "down"), (G, B))
        rows = []
        for bin_id, (i, j) in enumerate(segments, start=1):
            part = real.iloc[i:j]
            bad, tot = float(part["n_bad"].sum()), float(part["n"].sum())
            woe, iv = _iv_terms(tot - bad, bad, G, B)
            if categorical:
                rows.append((variable, bin_id, "categories", None, None, sorted(c for own in part["members"] for c in own),
                             int(tot), int(bad), woe, iv))
            else:
                lo = None if i == 0 else float(part["lo_edge"].iloc[0])
                hi = None if j == len(real) else float(part["hi_edge"].iloc[-1])
                rows.append((variable, bin_id, "range", lo, hi, None, int(tot), int(bad), woe, iv))
        bad, tot = float(missing["n_bad"].sum()), float(missing["n"].sum())
        woe, iv = _iv_terms(tot - bad, bad, G, B)
        rows.append((variable, len(rows) + 1, "missing", None, None, None, int(tot), int(bad), woe, iv))
        return pd.DataFrame(rows, columns=["variable", "bin_id", "kind", "lo", "hi", "categories", "n", "n_bad",
                                           "woe", "iv"])
    return run


def _label(label: str):
    """The outcome; a row without one stops the fit."""
    return F.when(F.col(label).isNull(), F.raise_error(F.lit("NULL label"))).otherwise(F.col(label))


def fit_numeric_bins(train: DataFrame, variables, label: str = "bad_flag", n_prebins: int = 20,
                     min_share: float = 0.05, exact: bool = False) -> DataFrame:
    """Monotone IV-maximising range bins per numeric variable, plus a missing bin.

    Pre-bins end at percentiles: those of a sketch, or `exact` ones, which cost further passes but do
    not depend on how the rows are stored.
    """
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                      for v in variables])
    long = train.select(_label(label).alias("_y"), F.inline(cells))
    probs = [i / n_prebins for i in range(1, n_prebins)]
    edges = (percentile_arrays if exact else approx_percentile_arrays)(long, "value", probs, ["variable"], name="_q").select(
        "variable", F.array_sort(F.array_distinct("_q")).alias("_e"))
    x = F.col("value")
    prebin = F.size(F.filter("_e", lambda e: e <= x))
    counts = (long.join(small_side(edges), "variable", "left")
              .withColumn("prebin", F.when(x.isNotNull(), prebin))
              .groupBy("variable", "prebin")
              .agg(F.count("*").alias("n"), F.sum("_y").alias("n_bad"), F.first("_e").alias("_e")))
    counts = counts.select(
        "variable", "prebin", F.col("prebin").cast("string").alias("slot"), "n", "n_bad",
        F.when(F.col("prebin") > 0, F.element_at("_e", F.col("prebin"))).alias("lo_edge"),
        F.when(F.col("prebin") < F.size("_e"), F.element_at("_e", F.col("prebin") + 1)).alias("hi_edge"))
    ensure_importable(train.sparkSession)
    return counts.groupBy("variable").applyInPandas(_merge_group(min_share, False), BIN_SCHEMA)


def fit_categorical_bins(train: DataFrame, variables, label: str = "bad_flag",
                         min_share: float = 0.05, max_prebins: int = 200) -> DataFrame:
    """Groups of categories of similar bad rate per categorical variable, plus a missing bin.

    Up to `max_prebins` categories are merged one by one. Beyond it, those whose bad rates agree to one
    part in `max_prebins` are pooled on Spark first, so the merge always sees a short list.
    """
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("value"))
                      for v in variables])
    counts = (train.select(_label(label).alias("_y"), F.inline(cells))
              .groupBy("variable", F.col("value").alias("slot"))
              .agg(F.count("*").alias("n"), F.sum("_y").alias("n_bad")))
    known = small_side(counts.groupBy("variable").agg(F.count("slot").alias("_known")))
    rate = F.floor(F.col("n_bad") / F.col("n") * (max_prebins - 1)).cast("int")
    pool = F.when(F.col("slot").isNotNull() & (F.col("_known") > max_prebins), rate)
    counts = (counts.join(known, "variable").withColumn("prebin", pool)
              .groupBy("variable", "prebin", F.when(F.col("prebin").isNull(), F.col("slot")).alias("_own"))
              .agg(F.min("slot").alias("slot"), F.array_sort(F.collect_list("slot")).alias("members"), F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
              .select("variable", "prebin", "slot", "members", "n", "n_bad",
                      F.lit(None).cast("double").alias("lo_edge"), F.lit(None).cast("double").alias("hi_edge")))
    ensure_importable(train.sparkSession)
    return counts.groupBy("variable").applyInPandas(_merge_group(min_share, True), BIN_SCHEMA)
