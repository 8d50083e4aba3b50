"""Readers and writers: the raw loan export, score log, application feed,
the deployed model's fixed tables, and published results."""

from scorecraft.sources.tables import (
    table_path,
    read_table,
    read_loan_book,
    read_loan_export_csv,
    read_score_log,
    read_applications,
)
from scorecraft.sources.deployed import Scorecard, GradeScales, HardRule, load_hard_rules
from scorecraft.sources.storage import shared_dir, job_dir, publish_parquet, path_fingerprint, exists

__all__ = [
    "table_path",
    "read_table",
    "read_loan_book",
    "read_loan_export_csv",
    "read_score_log",
    "read_applications",
    "Scorecard",
    "GradeScales",
    "HardRule",
    "load_hard_rules",
    "shared_dir",
    "job_dir",
    "publish_parquet",
    "exists",
    "path_fingerprint",
]
