"""Applying a logistic scorecard: WOE, logit, PD, points and reason codes.

Scoring is one projection of literal CASE expressions over the input: no
shuffle, no Python, whatever the size of the input or the number of rows.
"""

from __future__ import annotations



from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.functions import logistic, pd_to_points
from scorecraft.sources.deployed import Scorecard


def score_columns(scorecard: Scorecard, inputs: dict | None = None) -> dict:
    """Column expressions for logit, pd and score of the scorecard."""
    inputs = inputs or {}
    logit = F.lit(scorecard.intercept)
    for v in scorecard.variables:
        logit = logit + F.lit(scorecard.coefficients[v]) * scorecard.woe(v, inputs.get(v, v))
    pd = logistic(logit)
    return {"logit": logit, "pd": pd, "score": pd_to_points(pd)}


def apply_scorecard(df: DataFrame, scorecard: Scorecard, keep=("id",),
                    inputs: dict | None = None) -> DataFrame:
    """Score every row: logit = intercept + sum of coefficient * WOE,
    pd = logistic(logit), score on the shared points scale. No rounding."""
    cols = score_columns(scorecard, inputs)
    return (df.select(*keep, cols["logit"].alias("logit"))
            .withColumn("pd", logistic("logit"))
            .withColumn("score", pd_to_points("pd")))


def scorecard_table(spark, scorecard: Scorecard, factor: float = config.FACTOR,
                    offset: float = config.OFFSET) -> DataFrame:
    """The scorecard as one lookup table: per bin its WOE, coefficient and points,
    with the intercept and scale constants, so base_points plus the points of a
    loan's bins is its score."""
    bins = scorecard.bins_frame(spark)
    coef = F.create_map(*[x for v in scorecard.variables
                          for x in (F.lit(v), F.lit(scorecard.coefficients[v]))])
    label = F.create_map(*[x for v in scorecard.variables
                           for x in (F.lit(v), F.lit(scorecard.labels.get(v)).cast("string"))])
    base_points = offset - factor * scorecard.intercept
    return (bins.withColumn("coefficient", coef[F.col("variable")])
            .withColumn("points", -F.lit(factor) * F.col("coefficient") * F.col("woe"))
            .withColumn("intercept", F.lit(scorecard.intercept))
            .withColumn("base_points", F.lit(base_points))
            .withColumn("factor", F.lit(factor))
            .withColumn("offset", F.lit(offset))
            .withColumn("label", label[F.col("variable")])
            .select("model_version", "variable", "position", "bin_id", "kind", "lo", "hi", "categories",
                    "woe", "coefficient", "points", "intercept", "base_points", "factor", "offset",
                    "label"))


REASON_TYPE = "array<struct<variable:string,label:string,points_lost:double>>"


def reasons_column(scorecard: Scorecard, inputs: dict | None = None, top_n: int = config.TOP_REASONS,
                   factor: float = config.FACTOR, epsilon: float = config.REASON_EPSILON) -> Column:
    """Adverse reason codes: variables that cost the most points against their safest bin.

    points_lost = max(0, factor * coefficient * (woe - safest_woe)); values above
    epsilon are kept, sorted descending with ties in feature order, cut to top_n
    and rounded to 4 dp. The list may be empty.
    """
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    inputs = inputs or {}
    cells = []
    for v in scorecard.variables:
        lost = F.lit(factor * scorecard.coefficients[v]) * (
            scorecard.woe(v, inputs.get(v, v)) - F.lit(scorecard.safest_woe(v)))
        lost = F.when(lost > 0, lost).otherwise(F.lit(0.0))
        cells.append(F.struct((-lost).alias("neg"), F.lit(scorecard.positions[v]).alias("pos"),
                              F.lit(v).alias("variable"),
                              F.lit(scorecard.labels.get(v)).cast("string").alias("label")))
    ranked = F.sort_array(F.filter(F.array(*cells), lambda s: -s["neg"] > F.lit(epsilon)))
    top = F.slice(ranked, 1, top_n)
    return F.transform(top, lambda s: F.struct(
        s["variable"].alias("variable"), s["label"].alias("label"),
        F.round(-s["neg"], 4).alias("points_lost"))).cast(REASON_TYPE)


