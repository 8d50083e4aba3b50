"""Every job with reference SQL returns the same rows as DuckDB does."""

import os

import pytest

from oracle import compare
from scorecraft.plans import development, policy, scorecard, serving, validation

CASES = [
    (development, "normalize_loans", ["id"]),
    (development, "filter_cohort", ["id"]),
    (development, "drop_leaky_columns", ["id"]),
    (development, "label_outcomes", ["id"]),
    (development, "assign_splits", ["id"]),
    (development, "performance_window", ["id"]),
    (development, "vintage_default_curves", ["vintage", "term_months", "month"]),
    (development, "build_dev_sample", ["id"]),
    (development, "ingest_loans", ["id"]),
    (development, "cohort_summary", ["vintage"]),
    (development, "split_summary", ["split"]),
    (development, "missing_profile", ["variable"]),
    (development, "fit_caps", ["variable"]),
    (development, "cap_outliers", ["id"]),
    (development, "capping_report", ["variable", "stage"]),
    (development, "clean_text_column", ["id"]),
    (development, "top_categories", ["title"]),
    (development, "categorize_text", ["id"]),
    (development, "text_woe_table", ["title_category"]),
    (scorecard, "woe_encode", ["id"]),
    (scorecard, "apply_scorecard", ["id"]),
    (scorecard, "binning_table", ["variable", "bin_id"]),
    (scorecard, "iv_ranking", ["variable"]),
    (scorecard, "woe_correlation", ["var_a", "var_b"]),
    (scorecard, "scorecard_table", ["variable", "bin_id"]),
    (scorecard, "fit_grade_edges", ["n_grades"]),
    (scorecard, "scored_frame", ["applicant_id"]),
    (validation, "pd_to_score", ["log_id"]),
    (validation, "assign_grades", ["log_id"]),
    (validation, "publish_scored_frame", ["applicant_id", "model_type"]),
    (validation, "roc_auc", ["model_type", "split"]),
    (validation, "ks_statistic", ["model_type", "split"]),
    (validation, "average_precision", ["model_type", "split"]),
    (validation, "evaluation_table", ["model_type", "split"]),
    (validation, "compare_models", ["split"]),
    (validation, "brier_score", ["model_type", "vintage"]),
    (validation, "grade_table", ["model_type", "grade"]),
    (validation, "grade_monotonicity", ["model_type"]),
    (policy, "select_population", ["applicant_id"]),
    (policy, "cutoff_lookup", ["model_type"]),
    (policy, "cutoff_curve", ["model_type", "grid_index"]),
    (policy, "swap_set", ["segment"]),
    (policy, "enrich_scored", ["applicant_id", "model_type"]),
    (policy, "loan_profit", ["id"]),
    (policy, "profit_curve", ["model_type", "grid_index"]),
    (policy, "optimal_cutoff", ["model_type"]),
    (policy, "profit_uplift", ["model_type"]),
    (policy, "rule_audit", ["rule_id"]),
    (policy, "policy_waterfall", ["step_no"]),
    (scorecard, "text_iv_comparison", ["variable"]),
    (validation, "score_psi", ["model_type"]),
    (validation, "feature_psi", ["variable"]),
    (validation, "model_summary", ["model_type"]),
    (validation, "characteristic_analysis", ["variable", "bin_id"]),
    (validation, "reliability_curve", ["model_type", "bin"]),
    (serving, "validate_applicants", ["request_id"]),
    (serving, "scorecard_reasons", ["request_id"]),
    (serving, "score_applicants", ["request_id"]),
    (serving, "grade_distribution", ["grade"]),
    (serving, "score_gap", ["applicant_id"]),
    (serving, "score_tie_out", ["applicant_id"]),
    (serving, "latest_scores_merge", ["applicant_id", "model_type"]),
    (serving, "monitor_drift", ["month", "variable"]),
]

FOLDERS = ["sf0.01", "odd"]


# The odd tables hold loans without principal or payments; these jobs must refuse them.
FAILS_ON_ODD = {"profit_curve", "optimal_cutoff", "profit_uplift"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,job,key", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, module, job, key, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.exists(os.path.join(base, "loan_book.parquet")):
        pytest.skip(f"no tables in {base}")
    sql = getattr(module, job.upper() + "_SQL")
    if folder == "odd" and job in FAILS_ON_ODD:
        with pytest.raises(Exception, match="NULL return rate"):
            getattr(module, job)(spark, base).collect()
        return
    df = getattr(module, job)(spark, base)
    assert compare(df, base, sql, key) >= 0


def test_streaming_jobs_match_batch_statements(spark, sf001):
    from scorecraft.streaming import applications, ingest
    assert compare(applications.score_application_stream(spark, sf001), sf001, serving.SCORE_APPLICANTS_SQL,
                   ["request_id"]) > 0
    assert compare(applications.monitor_drift_stream(spark, sf001), sf001, serving.MONITOR_DRIFT_SQL,
                   ["month", "variable"]) > 0
    assert compare(ingest.ingest_loans_incremental(spark, sf001), sf001, development.INGEST_LOANS_SQL, ["id"]) > 0
