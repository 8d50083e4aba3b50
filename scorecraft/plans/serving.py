"""Serving jobs: score incoming applications, compare the models' logged
scores, reconcile logged scores, and monitor input drift."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.plans.reference_sql import points_sql as _points
from scorecraft.functions.parsing import utc_day
from scorecraft.operators import grades, scoring, stability
from scorecraft.operators.scored import latest_scores
from scorecraft.operators.scorecard import apply_scorecard
from scorecraft.plans import inputs
from scorecraft.plans.scorecard import _scorecard_loans
from scorecraft.operators.sample import vintage_of
from scorecraft.operators.treepaths import DeployedTrees
from scorecraft.sources import job_dir, publish_parquet, read_table
from scorecraft.sources.runtime import ensure_importable

log = logging.getLogger("scorecraft")

DRIFT_VARIABLES = ("fico_range_low", "annual_inc", "dti", "revol_util", "inq_last_6mths")


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return scoring.distinct_requests(inputs.applications(spark, base))


def validate_applicants(spark: SparkSession, base: str) -> DataFrame:
    return scoring.validate_applicants(_requests(spark, base), inputs.scorecard(spark, base))


def scorecard_reasons(spark: SparkSession, base: str) -> DataFrame:
    return scoring.scorecard_reasons(_requests(spark, base), inputs.scorecard(spark, base))


def score_applicants(spark: SparkSession, base: str) -> DataFrame:
    return scoring.score_applicants(_requests(spark, base), inputs.scorecard(spark, base),
                                    inputs.grade_scales(spark, base))


def score_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every application answered by the deployed model or models it asks for."""
    requests = scoring.first_deliveries(inputs.applications(spark, base), extra=("model",))
    trees = DeployedTrees.load(read_table(spark, base, "tree_nodes"), read_table(spark, base, "calibration_points"), scoring.FEATURES)
    ensure_importable(spark)
    return scoring.score_requests(requests, inputs.scorecard(spark, base), inputs.grade_scales(spark, base), trees)


def grade_distribution(spark: SparkSession, base: str) -> DataFrame:
    scored = score_applicants(spark, base).where("valid")
    return grades.grade_distribution(scored)


def score_gap(spark: SparkSession, base: str) -> DataFrame:
    return scoring.score_gap(latest_scores(inputs.score_log(spark, base)))


def score_tie_out(spark: SparkSession, base: str) -> DataFrame:
    """Logged champion scores against a re-scoring of the same loans (2014-2015)."""
    from scorecraft.functions import pd_to_points
    logged = (latest_scores(inputs.score_log(spark, base)).where(F.col("model_type") == "champion")
              .select("applicant_id", pd_to_points("pd").alias("score")))
    loans = _scorecard_loans(spark, base, where=vintage_of().isin(2014, 2015))
    recomputed = apply_scorecard(loans, inputs.scorecard(spark, base)).withColumnRenamed("id", "applicant_id")
    out = job_dir(spark, "score_tie_out", inputs.fingerprint(
        spark, base, ["score_log", "loan_book", "scorecard_bins", "scorecard_terms"]))
    table = spark.read.parquet(publish_parquet(scoring.score_tie_out(logged, recomputed), f"{out}/table"))
    summary = spark.read.parquet(publish_parquet(scoring.tie_out_summary(table), f"{out}/report")).first()
    log.info("score_tie_out: %d of %d applicants pass; largest difference %s points",
             summary["passing"], summary["rows"], summary["max_abs_diff"])
    return table


def latest_scores_merge(spark: SparkSession, base: str) -> DataFrame:
    """The latest score per (applicant, model) merged from the score log as a stream."""
    from scorecraft.streaming.merge import merge_score_log_stream
    return merge_score_log_stream(spark, base)


def monitor_drift(spark: SparkSession, base: str) -> DataFrame:
    """Monthly PSI of each numeric scorecard input, applications against train."""
    train = inputs.train_split(spark, base)
    apps = scoring.first_deliveries(inputs.applications(spark, base))
    return drift_table(train, apps)


def drift_table(train: DataFrame, requests: DataFrame) -> DataFrame:
    """PSI per (month, variable) of request values against train values."""
    def long(df, extra):
        cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                          for v in DRIFT_VARIABLES])
        return df.select(*extra, F.inline(cells))

    expected = long(train, [])
    month = F.trunc(utc_day("received_at"), "month")
    actual = long(requests.withColumn("month", month), ["month"])
    return stability.psi_table(expected, actual, "value", ["variable"], ["month", "variable"]).select(
        "month", "variable", "psi", "band", "n_bins", "n_actual")


# Reference SQL of the jobs above.

_REQ = """req AS (SELECT request_id, fico_range_low, annual_inc, dti, home_ownership, revol_util,
                       inq_last_6mths, purpose FROM applications
                QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at) = 1)"""
_ALLNULL = ("fico_range_low IS NULL AND annual_inc IS NULL AND dti IS NULL AND home_ownership IS NULL "
            "AND revol_util IS NULL AND inq_last_6mths IS NULL AND purpose IS NULL")
_BOUNDS = [("fico_range_low", 300, 850), ("annual_inc", 0, 1e9), ("dti", 0, 999), ("revol_util", 0, 500),
           ("inq_last_6mths", 0, 100)]
_ORDER = ["fico_range_low", "annual_inc", "dti", "home_ownership", "revol_util", "inq_last_6mths", "purpose"]
_CATS = ("home_ownership", "purpose")


def _known(var: str) -> str:
    return (f"list_contains((SELECT flatten(list(categories)) FROM scorecard_bins "
            f"WHERE variable = '{var}' AND kind = 'categories'), {var})")


_ERRORS = ("CASE WHEN " + _ALLNULL + " THEN ['all_null'] ELSE list_filter([" + ", ".join(
    f"CASE WHEN {v} IS NOT NULL AND NOT ({v} BETWEEN {lo} AND {hi}) THEN '{v}' END" for v, lo, hi in _BOUNDS)
    + "], lambda e: e IS NOT NULL) END")
_WARNINGS = ("CASE WHEN " + _ALLNULL + " THEN []::VARCHAR[] ELSE list_filter([" + ", ".join(
    (f"CASE WHEN {v} IS NOT NULL AND NOT COALESCE({_known(v)}, false) THEN 'unseen:{v}' END" if v in _CATS
     else f"CASE WHEN {v} IS NULL THEN 'missing:{v}' END") for v in _ORDER)
    + "], lambda e: e IS NOT NULL) END")

VALIDATE_APPLICANTS_SQL = f"""WITH {_REQ}
SELECT request_id, {_ERRORS} AS errors, {_WARNINGS} AS warnings FROM req"""


def _applicant_score_sql() -> str:
    from scorecraft.plans.scorecard import _VARS, _woe_sql
    woes = ", ".join(f"{_woe_sql(v, 'r.' + v)} AS woe_{v}" for v in _VARS)
    coef = lambda v: f"(SELECT coefficient FROM scorecard_terms WHERE variable = '{v}')"
    label = lambda v: f"(SELECT label FROM scorecard_terms WHERE variable = '{v}')"
    pos = lambda v: f"(SELECT position FROM scorecard_terms WHERE variable = '{v}')"
    safest = lambda v: (f"(SELECT CASE WHEN {coef(v)} < 0 THEN max(woe) ELSE min(woe) END FROM scorecard_bins "
                        f"WHERE variable = '{v}' AND kind <> 'missing')")
    lost = lambda v: f"greatest(0, (20 / ln(2)) * {coef(v)} * (woe_{v} - {safest(v)}))"
    cells = ", ".join(f"{{'neg': -{lost(v)}, 'pos': {pos(v)}, 'variable': '{v}', 'label': {label(v)}}}" for v in _VARS)
    logit = " + ".join([coef("(intercept)")] + [f"{coef(v)} * woe_{v}" for v in _VARS])
    return f"""enc AS (SELECT r.*, {woes} FROM req r),
sc AS (SELECT *, 1 / (1 + exp(-({logit}))) AS p,
              list_transform(list_sort(list_filter([{cells}], lambda s: -s.neg > 1e-8))[1:3],
                             lambda s: {{'variable': s.variable, 'label': s.label,
                                         'points_lost': round(-s.neg, 4)}}) AS reasons FROM enc)"""


SCORECARD_REASONS_SQL = f"""WITH {_REQ}, {_applicant_score_sql()}
SELECT request_id, reasons FROM sc"""

SCORE_APPLICANTS_SQL = f"""WITH {_REQ}, {_applicant_score_sql()},
ce AS (SELECT edges, len(edges) AS k FROM grade_edges WHERE model_type = 'champion'),
v AS (SELECT sc.*, {_ERRORS} AS errors, {_WARNINGS} AS warnings FROM sc),
s AS (SELECT v.*, len(errors) = 0 AS valid, CASE WHEN len(errors) = 0 THEN {_points('p')} END AS pts FROM v)
SELECT request_id, valid, errors, warnings, round(pts, 1) AS score, CASE WHEN valid THEN round(p, 6) END AS pd,
       CASE WHEN valid THEN CAST(ce.k - 1 - len(list_filter(ce.edges[2:ce.k - 1], lambda e: e < pts)) AS INTEGER) END
         AS grade,
       CASE WHEN valid THEN reasons END AS reasons,
       (SELECT any_value(model_version) FROM scorecard_terms) AS model_version
FROM s, ce"""

GRADE_DISTRIBUTION_SQL = f"""WITH a AS ({SCORE_APPLICANTS_SQL})
SELECT grade, count(DISTINCT request_id) AS n FROM a WHERE valid GROUP BY grade"""

_LATEST = """latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY applicant_id, model_type
                                                          ORDER BY scored_at DESC, log_id DESC) AS rn
                            FROM score_log WHERE pd IS NOT NULL) WHERE rn = 1)"""

SCORE_GAP_SQL = f"""WITH {_LATEST},
c AS (SELECT applicant_id, round({_points('pd')}, 1) AS s FROM latest WHERE model_type = 'champion'),
h AS (SELECT applicant_id, round({_points('pd')}, 1) AS s FROM latest WHERE model_type = 'challenger')
SELECT c.applicant_id, c.s AS champion_score, h.s AS challenger_score, round(h.s - c.s, 1) AS gap
FROM c JOIN h ON c.applicant_id = h.applicant_id"""


def _tie_out_sql() -> str:
    from scorecraft.plans.reference_sql import LOANS_CTE
    from scorecraft.plans.scorecard import _SCORE_CTE
    return f"""WITH {LOANS_CTE}, {_SCORE_CTE}, {_LATEST},
a AS (SELECT applicant_id, {_points('pd')} AS s FROM latest WHERE model_type = 'champion'),
b AS (SELECT sc.id AS applicant_id, {_points('sc.pd')} AS s FROM sc JOIN norm n ON sc.id = n.id
      WHERE n.vintage IN (2014, 2015))
SELECT COALESCE(a.applicant_id, b.applicant_id) AS applicant_id, a.s AS logged_score, b.s AS recomputed_score,
       abs(a.s - b.s) AS abs_diff, COALESCE(abs(a.s - b.s) < 0.5, false) AS pass
FROM a FULL OUTER JOIN b ON a.applicant_id = b.applicant_id"""


SCORE_TIE_OUT_SQL = _tie_out_sql()

LATEST_SCORES_MERGE_SQL = f"""WITH {_LATEST},
n AS (SELECT applicant_id, model_type, count(DISTINCT log_id) AS n_events FROM score_log GROUP BY ALL)
SELECT l.applicant_id, l.model_type, l.log_id, l.model_version, l.pd, CAST(l.scored_at AS TIMESTAMP) AS scored_at,
       n.n_events
FROM latest l JOIN n ON l.applicant_id = n.applicant_id AND l.model_type = n.model_type"""


def _drift_sql() -> str:
    from scorecraft.plans.reference_sql import LOANS_CTE, psi_sql
    exp = " UNION ALL ".join(f"SELECT '{v}' AS variable, CAST({v} AS DOUBLE) AS x FROM train" for v in DRIFT_VARIABLES)
    act = " UNION ALL ".join(f"SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, '{v}' AS variable, "
                             f"CAST({v} AS DOUBLE) AS x FROM ar" for v in DRIFT_VARIABLES)
    return f"""WITH {LOANS_CTE},
ar AS (SELECT request_id, received_at, {", ".join(DRIFT_VARIABLES)} FROM applications
       QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at) = 1),
{psi_sql(exp, act, ["variable"], ["month", "variable"])}
SELECT month, variable, psi, band, n_bins, n_actual FROM pfin"""


MONITOR_DRIFT_SQL = _drift_sql()
