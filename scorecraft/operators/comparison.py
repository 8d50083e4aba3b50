"""Comparing two models on the same applicants by their placement values.

A bad's placement is the share of goods with a lower PD, a good's the share of bads with a higher one;
equal PDs count half. The mean placement of the bads is the AUC. Since both models rank the same
applicants, their AUCs are correlated; the variance of the paired differences accounts for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.operators.metrics import running_counts
from scorecraft.operators.policy import guard


def placements(df: DataFrame, keys, pd: str = "pd", label: str = "bad_flag") -> DataFrame:
    """Per group and distinct PD, the placement of a bad and of a good with that PD.

    NULL where the other class is empty.
    """
    levels = running_counts(df, keys, pd, label)
    lower_goods = F.col("total_good") - F.col("_cum_g") + F.col("_cnt_g") / 2
    higher_bads = F.col("_cum_b") - F.col("_cnt_b") / 2
    return levels.select(*keys, pd, F.try_divide(lower_goods, F.col("total_good")).alias("place_bad"),
                         F.try_divide(higher_bads, F.col("total_bad")).alias("place_good"))


def compare_models(scored: DataFrame, champion: str = "champion", challenger: str = "challenger", by: str = "split",
                   groups=("valid", "oot"), z: float = 1.96) -> DataFrame:
    """Difference of the two models' AUCs per group, with its standard error and confidence bounds.

    Only applicants that both models scored count. Fails if a model has no row in one of `groups`, or
    if an applicant's two rows disagree on the outcome.
    """
    model = F.col("model_type")
    rows = scored.where(model.isin(champion, challenger) & F.col("pd").isNotNull())
    seen = {(r[0], r[1]) for r in rows.groupBy(by, model).count().collect()}
    absent = [f"{m} in {g}" for g in groups for m in (champion, challenger) if (g, m) not in seen]
    if absent:
        raise ValueError(f"no scored rows for {', '.join(absent)}")
    pairs = (rows.groupBy(by, "applicant_id")
             .agg(F.max(F.when(model == champion, F.col("pd"))).alias("pd_a"), F.max(F.when(model == challenger, F.col("pd"))).alias("pd_b"),
                  F.min("bad_flag").alias("bad_flag"), F.max("bad_flag").alias("_other"))
             .where(F.col("pd_a").isNotNull() & F.col("pd_b").isNotNull()))
    pairs = guard(pairs, F.col("bad_flag") != F.col("_other"), "models disagree on the outcome").drop("_other")
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"pd_{s}").alias("pd")) for s in "ab"])
    levels = placements(pairs.select(by, "bad_flag", F.inline(sides)), [by, "side"])
    bad = F.col("bad_flag") == 1
    placed = pairs
    for s in "ab":
        side = levels.where(F.col("side") == s).select(by, F.col("pd").alias(f"pd_{s}"), F.col("place_bad").alias(f"_bad_{s}"), F.col("place_good").alias(f"_good_{s}"))
        placed = placed.join(side, [by, f"pd_{s}"]).withColumn(f"place_{s}", F.when(bad, F.col(f"_bad_{s}")).otherwise(F.col(f"_good_{s}")))
    gap = F.col("place_b") - F.col("place_a")
    found = placed.groupBy(by).agg(
        F.count_if(bad).alias("n_bad"), F.count_if(~bad).alias("n_good"),
        F.avg(F.when(bad, F.col("place_a"))).alias("auc_champion"), F.avg(F.when(bad, F.col("place_b"))).alias("auc_challenger"),
        F.var_samp(F.when(bad, gap)).alias("_var_bad"), F.var_samp(F.when(~bad, gap)).alias("_var_good"))
    enough = (F.col("n_bad") > 1) & (F.col("n_good") > 1)
    error = F.when(enough, F.sqrt(F.try_divide(F.col("_var_bad"), F.col("n_bad")) + F.try_divide(F.col("_var_good"), F.col("n_good"))))
    diff = F.col("auc_diff")
    return (found.withColumn("auc_diff", F.col("auc_challenger") - F.col("auc_champion")).withColumn("std_error", error)
            .select(by, "n_bad", "n_good", "auc_champion", "auc_challenger", "auc_diff", "std_error",
                    (diff - z * F.col("std_error")).alias("ci_low"), (diff + z * F.col("std_error")).alias("ci_high")))
