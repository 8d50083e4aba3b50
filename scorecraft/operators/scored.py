"""The scored frame: one row per (applicant, model) of the valid and
out-of-time populations, with score, PD, grade and outcome fields.

All policy analysis reads this table, written once and partitioned by
model_type and vintage, so later jobs prune to the partitions they need and
never re-score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.functions import parse_percent, pd_to_points
from scorecraft.operators.sample import labelled_cohort
from scorecraft.operators.scorecard import score_columns
from scorecraft.sources.deployed import GradeScales, Scorecard

SCORED_COLUMNS = ("applicant_id", "vintage", "model_type", "score", "pd", "grade", "bad_flag",
                  "int_rate", "recoveries", "total_pymnt")


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Per (applicant_id, model_type), the event with a PD and the latest scored_at,
    ties to the larger log_id. Repeated events (same log_id) change nothing.

    One hash-partitioned aggregate; partial aggregation collapses an
    applicant's events map-side, so a hot applicant never lands whole on one task.
    """
    event = F.struct("log_id", "model_version", "pd", "scored_at")
    return (score_log.where(F.col("pd").isNotNull())
            .groupBy("applicant_id", "model_type")
            .agg(F.max_by(event, F.struct("scored_at", "log_id")).alias("_e"))
            .select("applicant_id", "model_type", "_e.log_id", "_e.model_version", "_e.pd",
                    "_e.scored_at"))


def outcome_loans(raw_loans: DataFrame, vintages=(2014, 2015)) -> DataFrame:
    """Labelled cohort loans of the given vintages with their outcome fields."""
    return (labelled_cohort(raw_loans, extra=[
        parse_percent("int_rate").alias("int_rate"), "recoveries", "total_pymnt"])
        .where(F.col("vintage").isin(*vintages)))


def scored_frame_from_log(score_log: DataFrame, raw_loans: DataFrame, scales: GradeScales,
                          vintages=(2014, 2015)) -> DataFrame:
    """Scored frame of the logged champion and challenger scores."""
    latest = latest_scores(score_log)
    loans = outcome_loans(raw_loans, vintages).withColumnRenamed("id", "applicant_id")
    joined = latest.join(loans, "applicant_id")
    return (joined.withColumn("score", pd_to_points("pd"))
            .withColumn("grade", scales.grade("score", "model_type"))
            .select(*SCORED_COLUMNS))


def scored_frame_from_scorecard(raw_loans: DataFrame, scorecard: Scorecard, scales: GradeScales,
                                vintages=(2014, 2015), model_type: str = "champion") -> DataFrame:
    """Scored frame of the loans scored afresh by the deployed scorecard."""
    from scorecraft.operators.sample import sample_features
    loans = labelled_cohort(raw_loans, extra=[
        parse_percent("int_rate").alias("int_rate"), "recoveries", "total_pymnt",
        *[f for f, name in zip(sample_features(), config.FEATURE_CANDIDATES)
          if name in scorecard.variables]]).where(F.col("vintage").isin(*vintages))
    cols = score_columns(scorecard)
    return (loans.withColumn("model_type", F.lit(model_type))
            .withColumnRenamed("id", "applicant_id")
            .withColumn("pd", cols["pd"])
            .withColumn("score", pd_to_points("pd"))
            .withColumn("grade", scales.grade("score", "model_type"))
            .select(*SCORED_COLUMNS))


def with_split(scored: DataFrame) -> DataFrame:
    """Split of a scored row: valid for vintage 2014, oot for 2015."""
    return scored.withColumn("split", F.when(F.col("vintage") == 2014, F.lit("valid"))
                             .when(F.col("vintage") == 2015, F.lit("oot")))
