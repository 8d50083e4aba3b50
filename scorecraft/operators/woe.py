"""Weight of evidence and information value on a binary outcome.

With g and b a bin's shares of all goods and all bads (missing values counted
in the totals), WOE = ln(g / b) and IV = (g - b) * WOE; both are 0 for a bin
with no goods or no bads. Higher WOE is safer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.sources.deployed import Scorecard, collect_bounded


def woe_iv_columns(n_bad="n_bad", n_good="n_good", total_bad="B", total_good="G"):
    """WOE and IV of a bin from its counts and the class totals."""
    g = F.col(n_good) / F.col(total_good)
    b = F.col(n_bad) / F.col(total_bad)
    ok = (F.col(n_good) > 0) & (F.col(n_bad) > 0)
    woe = F.when(ok, F.ln(g / b)).otherwise(F.lit(0.0))
    iv = F.when(ok, (g - b) * F.ln(g / b)).otherwise(F.lit(0.0))
    return woe.alias("woe"), iv.alias("iv")


def woe_encode(df: DataFrame, scorecard: Scorecard, keep=("id",), inputs: dict | None = None) -> DataFrame:
    """Replace each scorecard input by the WOE of its deployed bin. No shuffle."""
    inputs = inputs or {}
    return df.select(*keep, *[scorecard.woe(v, inputs.get(v, v)).alias(f"woe_{v}")
                              for v in scorecard.variables])


def bin_counts(train: DataFrame, scorecard: Scorecard, label: str = "bad_flag") -> DataFrame:
    """(variable, bin_id, n, n_bad) of train rows per deployed bin, in one scan.

    Each row is unpivoted to one (variable, bin_id) cell per variable and
    counted with map-side partial aggregation; unseen categories get no bin.
    """
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), scorecard.bin_id(v, v).alias("bin_id"))
                      for v in scorecard.variables])
    return (train.select(F.col(label).alias("_y"), F.inline(cells))
            .where(F.col("bin_id").isNotNull())
            .groupBy("variable", "bin_id")
            .agg(F.count("*").alias("n"), F.sum("_y").alias("n_bad")))


def class_totals(train: DataFrame, label: str = "bad_flag") -> DataFrame:
    return train.agg(F.sum(F.col(label)).cast("long").alias("B"),
                     F.sum(1 - F.col(label)).cast("long").alias("G"))


def binning_table(train: DataFrame, scorecard: Scorecard, label: str = "bad_flag") -> DataFrame:
    """Counts, WOE and IV of each deployed bin, recomputed on `train`.

    The class totals are one aggregate attached to the small bin table by a
    window over it, so no join with the data is needed.
    """
    spark = train.sparkSession
    bins = scorecard.bins_frame(spark).select("variable", "position", "bin_id", "kind")
    counts = bin_counts(train, scorecard, label)
    totals = class_totals(train, label).collect()[0]
    big_b, big_g = int(totals["B"] or 0), int(totals["G"] or 0)
    table = (bins.join(counts, ["variable", "bin_id"], "left")
             .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
             .withColumn("n_bad", F.coalesce(F.col("n_bad"), F.lit(0)).cast("long"))
             .withColumn("n_good", (F.col("n") - F.col("n_bad")).cast("long"))
             .withColumn("B", F.lit(big_b)).withColumn("G", F.lit(big_g)))
    return table.select("variable", "bin_id", "kind", "n", "n_bad", "n_good",
                        *woe_iv_columns(), "position")


def iv_ranking(table: DataFrame, tie_digits: int = 10) -> DataFrame:
    """Total IV per variable, rank 1 highest; equal rounded IVs tie to the smaller position."""
    totals = table.groupBy("variable").agg(F.sum("iv").alias("iv"), F.min("position").alias("position"))
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc(F.round("iv", tie_digits)), "position")
    return totals.select("variable", "iv", F.row_number().over(order).cast("int").alias("rank"),
                         "position")


def woe_correlation(woe: DataFrame, variables) -> DataFrame:
    """|Pearson correlation| of each ordered pair of WOE columns, in one pass.

    Uses co-moments (regr_sxy, regr_sxx, regr_syy), which stay defined on a
    constant column (giving NULL) where `corr` would fail.
    """
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    if not pairs:
        return woe.sparkSession.createDataFrame([], "var_a string, var_b string, abs_corr double")
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(f"woe_{a}"), F.col(f"woe_{b}")
        aggs += [F.regr_sxy(y, x).alias(f"sxy{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}")]
    wide = woe.agg(*aggs)
    cells = []
    for i, (a, b) in enumerate(pairs):
        denom = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        r = F.when(denom > 0, F.abs(F.col(f"sxy{i}")) / denom)
        r = F.when(r > 1.0, F.lit(1.0)).otherwise(r)
        cells.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), r.alias("abs_corr")))
        cells.append(F.struct(F.lit(b).alias("var_a"), F.lit(a).alias("var_b"), r.alias("abs_corr")))
    return wide.select(F.inline(F.array(*cells)))


def select_features(ranking: DataFrame, correlations: DataFrame, iv_min: float = config.IV_MIN,
                    corr_max: float = config.CORR_MAX) -> DataFrame:
    """Drop IV below iv_min; visit the rest by rank, dropping one correlated above
    corr_max with an already kept variable (naming the first such by rank).

    The walk runs on the driver over the k x k correlation matrix and k IVs,
    both bounded by the number of variables, never by the data.
    """
    spark = ranking.sparkSession
    ranks = sorted(collect_bounded(ranking, what="iv ranking"), key=lambda r: r["rank"])
    corr = {(r["var_a"], r["var_b"]): r["abs_corr"]
            for r in collect_bounded(correlations, 1_000_000, what="correlations")}
    kept, out = [], []
    for r in ranks:
        v, iv = r["variable"], r["iv"]
        if iv is None or iv < iv_min:
            out.append((v, iv, False, "low_iv", None))
            continue
        hit = next((k for k in kept if corr.get((v, k)) is not None and corr[(v, k)] > corr_max), None)
        if hit is not None:
            out.append((v, iv, False, "correlated", hit))
        else:
            kept.append(v)
            out.append((v, iv, True, "kept", None))
    undefined = [(a, b) for a in kept for b in kept if a != b and corr.get((a, b)) is None]
    if undefined:
        raise ValueError(f"undefined correlation among selected variables: {undefined[0]}")
    return spark.createDataFrame(out, "variable string, iv double, selected boolean, reason string, "
                                      "corr_with string")


def category_woe_table(train: DataFrame, category: str, label: str = "bad_flag") -> DataFrame:
    """Count, bad count, WOE and IV per category, each category its own bin."""
    counts = train.groupBy(category).agg(F.count("*").alias("n"), F.sum(label).alias("n_bad"))
    totals = Window.partitionBy(F.lit(1))
    return (counts
            .withColumn("n", F.col("n").cast("long"))
            .withColumn("n_bad", F.col("n_bad").cast("long"))
            .withColumn("n_good", (F.col("n") - F.col("n_bad")).cast("long"))
            .withColumn("B", F.sum("n_bad").over(totals))
            .withColumn("G", F.sum("n_good").over(totals))
            .select(category, "n", "n_bad", "n_good", *woe_iv_columns()))

