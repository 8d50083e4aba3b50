"""Inputs and published intermediates shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.operators.sample import check_splits, dev_sample
from scorecraft.operators.scored import scored_frame_from_log, with_split
from scorecraft.sources import (GradeScales, Scorecard, job_dir, path_fingerprint, publish_parquet,
                                read_applications, read_loan_book, read_score_log, read_table,
                                table_path)


def loan_book(spark: SparkSession, base: str) -> DataFrame:
    return read_loan_book(spark, base)


def score_log(spark: SparkSession, base: str) -> DataFrame:
    return read_score_log(spark, base)


def applications(spark: SparkSession, base: str) -> DataFrame:
    return read_applications(spark, base)


def scorecard(spark: SparkSession, base: str) -> Scorecard:
    return Scorecard.load(read_table(spark, base, "scorecard_bins"), read_table(spark, base, "scorecard_terms"))


def grade_scales(spark: SparkSession, base: str) -> GradeScales:
    return GradeScales.load(read_table(spark, base, "grade_edges"))


def fingerprint(spark: SparkSession, base: str, tables) -> str:
    return path_fingerprint(spark, [table_path(base, t) for t in tables])


def sample_path(spark: SparkSession, base: str) -> str:
    """Write the development sample once (partitioned by split) and return its folder."""
    out = job_dir(spark, "dev_sample", fingerprint(spark, base, ["loan_book"]))
    return publish_parquet(dev_sample(loan_book(spark, base)), out, partition_by=["split"])


def published_sample(spark: SparkSession, base: str, check: bool = True) -> DataFrame:
    """The development sample, read from its published table; every split must be non-empty."""
    df = spark.read.parquet(sample_path(spark, base))
    if check:
        check_splits(df)
    return df


def train_split(spark: SparkSession, base: str) -> DataFrame:
    return published_sample(spark, base, check=False).where(F.col("split") == "train")


def scored_path(spark: SparkSession, base: str) -> str:
    """Write the scored frame of the logged scores once, partitioned by model_type
    and vintage, and return its folder."""
    out = job_dir(spark, "scored_frame", fingerprint(spark, base, ["score_log", "loan_book", "grade_edges"]))
    frame = scored_frame_from_log(score_log(spark, base), loan_book(spark, base), grade_scales(spark, base))
    return publish_parquet(frame, out, partition_by=["model_type", "vintage"])


def published_scored(spark: SparkSession, base: str, split: bool = False) -> DataFrame:
    """The scored frame, read from its published table (never re-scored)."""
    from scorecraft.operators.scored import SCORED_COLUMNS
    df = spark.read.parquet(scored_path(spark, base)).select(*SCORED_COLUMNS)
    return with_split(df) if split else df


__all__ = ["loan_book", "score_log", "applications", "scorecard", "grade_scales", "published_sample",
           "train_split", "published_scored", "sample_path", "scored_path", "fingerprint"]
