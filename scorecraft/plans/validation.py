"""Jobs that validate the models on the scored frame: points, grades,
discrimination, calibration, stability and grade tables."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.plans.reference_sql import psi_sql
from scorecraft import config
from scorecraft.functions import pd_to_points
from scorecraft.operators import grades, metrics, stability
from scorecraft.operators import comparison
from scorecraft.operators.calibration import apply_isotonic, apply_sigmoid, calibration_effect, fit_isotonic, fit_sigmoid
from scorecraft.plans import inputs
from scorecraft.plans.reference_sql import LOANS_CTE, SCORED_CTE, points_sql
from scorecraft.sources import job_dir
from scorecraft.sources.storage import publish_model


def pd_to_score(spark: SparkSession, base: str) -> DataFrame:
    log = inputs.score_log(spark, base)
    return (log.select("log_id", "model_type", "pd").distinct()
            .withColumn("points", pd_to_points("pd")))


def assign_grades(spark: SparkSession, base: str) -> DataFrame:
    log = inputs.score_log(spark, base).where(F.col("pd").isNotNull())
    scales = inputs.grade_scales(spark, base)
    rows = log.select("log_id", "model_type", "pd").distinct().withColumn("score", pd_to_points("pd"))
    return grades.assign_grades(rows, scales).select("log_id", "model_type", "score", "grade")


def publish_scored_frame(spark: SparkSession, base: str) -> DataFrame:
    """The scored frame of the logged scores, written partitioned by model_type and vintage."""
    return inputs.published_scored(spark, base)


def _metrics(spark: SparkSession, base: str) -> DataFrame:
    scored = inputs.published_scored(spark, base, split=True)
    return metrics.rank_metrics(scored, ["model_type", "split"])


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return _metrics(spark, base).select("model_type", "split", "auc", "n")


def ks_statistic(spark: SparkSession, base: str) -> DataFrame:
    return _metrics(spark, base).select("model_type", "split", "ks", "n")


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return _metrics(spark, base).select("model_type", "split", "ap", "n")


def evaluation_table(spark: SparkSession, base: str) -> DataFrame:
    return metrics.evaluation_table(_metrics(spark, base))


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    scored = inputs.published_scored(spark, base, split=True)
    return metrics.approx_auc(scored, ["model_type", "split"])


def brier_score(spark: SparkSession, base: str) -> DataFrame:
    return metrics.brier_score(inputs.published_scored(spark, base), ["model_type", "vintage"])


def reliability_curve(spark: SparkSession, base: str) -> DataFrame:
    return metrics.reliability_curve(inputs.published_scored(spark, base), ["model_type"])


def _score_psi(spark: SparkSession, base: str) -> DataFrame:
    scored = inputs.published_scored(spark, base)
    return stability.psi_table(scored.where(F.col("vintage") == 2014), scored.where(F.col("vintage") == 2015),
                               "score", ["model_type"])


def score_psi(spark: SparkSession, base: str) -> DataFrame:
    return _score_psi(spark, base).select("model_type", "psi", "band", "n_bins")


def feature_psi(spark: SparkSession, base: str) -> DataFrame:
    """PSI of each numeric feature, train against out-of-time, with missing rates."""
    sample = inputs.published_sample(spark, base, check=False)
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value"))
                      for c in config.NUMERIC_FEATURES])
    long = sample.where(F.col("split").isin("train", "oot")).select("split", F.inline(cells))
    train, oot = long.where(F.col("split") == "train"), long.where(F.col("split") == "oot")
    psi = stability.psi_table(train, oot, "value", ["variable"])
    miss = long.groupBy("variable").agg(
        F.avg(F.when(F.col("split") == "train", F.col("value").isNull().cast("double"))).alias("missing_rate_expected"),
        F.avg(F.when(F.col("split") == "oot", F.col("value").isNull().cast("double"))).alias("missing_rate_actual"))
    return psi.join(miss, "variable").select("variable", "psi", "band", "n_bins", "missing_rate_expected",
                                             "missing_rate_actual")


def grade_table(spark: SparkSession, base: str) -> DataFrame:
    scored = inputs.published_scored(spark, base, split=True)
    return grades.grade_table(scored, inputs.grade_scales(spark, base))


def grade_monotonicity(spark: SparkSession, base: str) -> DataFrame:
    return grades.grade_monotonicity(grade_table(spark, base))


def model_summary(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-time AUC and KS and valid-against-oot score PSI per model, 4 dp."""
    m = _metrics(spark, base).where(F.col("split") == "oot")
    psi = _score_psi(spark, base).select("model_type", "psi")
    models = inputs.published_scored(spark, base).select("model_type").distinct()

    def r4(c):
        x = F.col(c)
        return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.round(x, 4))

    return (models.join(m, "model_type", "left").join(psi, "model_type", "left")
            .select("model_type", r4("auc").alias("auc_oot"), r4("ks").alias("ks_oot"), r4("psi").alias("psi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_oot")))


def characteristic_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Per deployed scorecard bin: train against out-of-time shares, points and score shift."""
    sample = inputs.published_sample(spark, base, check=False)
    return stability.characteristic_analysis(sample.where(F.col("split") == "train"),
                                             sample.where(F.col("split") == "oot"), inputs.scorecard(spark, base))


def _challenger(spark: SparkSession, base: str):
    scored = inputs.published_scored(spark, base).where(F.col("model_type") == "challenger")
    fit = scored.where(F.col("vintage") == 2014).select(F.col("pd").alias("raw_pd"), "bad_flag")
    oot = scored.where(F.col("vintage") == 2015).select("applicant_id", F.col("pd").alias("raw_pd"))
    return fit, oot


def calibrate_isotonic(spark: SparkSession, base: str) -> DataFrame:
    fit, oot = _challenger(spark, base)
    model = fit_isotonic(fit)
    return apply_isotonic(model, oot).select("applicant_id", "raw_pd", "calibrated_pd")


def calibrate_sigmoid(spark: SparkSession, base: str) -> DataFrame:
    fit, oot = _challenger(spark, base)
    a, b = fit_sigmoid(fit)
    return oot.select("applicant_id", "raw_pd", apply_sigmoid(a, b).alias("calibrated_pd"))


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Whether the challenger ranks the same applicants better than the champion, per split."""
    return comparison.compare_models(inputs.published_scored(spark, base, split=True))


def validate_calibrator(spark: SparkSession, base: str) -> DataFrame:
    """What the challenger's saved calibrator changes on valid and out-of-time loans.

    The map is fitted on valid once per input, saved, and only loaded afterwards.
    """
    path = f"{job_dir(spark, 'calibrator', inputs.fingerprint(spark, base, ['score_log', 'loan_book', 'grade_edges']))}/isotonic"
    publish_model(spark, lambda: fit_isotonic(_challenger(spark, base)[0]), path)
    scored = inputs.published_scored(spark, base, split=True).where(F.col("model_type") == "challenger")
    rows = scored.select("split", "bad_flag", F.col("pd").alias("raw_pd"))
    return calibration_effect(apply_isotonic(IsotonicRegressionModel.load(path), rows), ["split"])


# Reference SQL of the jobs above.
PD_TO_SCORE_SQL = f"""SELECT DISTINCT log_id, model_type, pd, {points_sql('pd')} AS points FROM score_log"""

ASSIGN_GRADES_SQL = f"""WITH l AS (SELECT DISTINCT log_id, model_type, pd, {points_sql('pd')} AS score
                        FROM score_log WHERE pd IS NOT NULL),
e AS (SELECT model_type, edges, len(edges) AS k FROM grade_edges)
SELECT l.log_id, l.model_type, l.score,
       CAST(e.k - 1 - len(list_filter(e.edges[2:e.k - 1], lambda x: x < l.score)) AS INTEGER) AS grade
FROM l LEFT JOIN e ON l.model_type = e.model_type"""

PUBLISH_SCORED_FRAME_SQL = f"""WITH {LOANS_CTE}, {SCORED_CTE.strip()}
SELECT applicant_id, vintage, model_type, score, pd, grade, bad_flag, int_rate, recoveries, total_pymnt FROM scored"""

_RANK_CTE = f"""{LOANS_CTE}, {SCORED_CTE.strip()},
lv AS (SELECT model_type, split, pd, sum(bad_flag) AS b, count(*) - sum(bad_flag) AS g FROM scored GROUP BY ALL),
rc AS (SELECT *, sum(b) OVER w AS cb, sum(g) OVER w AS cg,
              sum(b) OVER (PARTITION BY model_type, split) AS BB, sum(g) OVER (PARTITION BY model_type, split) AS GG
       FROM lv WINDOW w AS (PARTITION BY model_type, split ORDER BY pd DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT model_type, split,
             CASE WHEN any_value(BB) > 0 AND any_value(GG) > 0
                  THEN sum(g * (cb - b / 2)) / (any_value(BB) * any_value(GG)) END AS auc,
             CASE WHEN any_value(BB) > 0 AND any_value(GG) > 0 THEN max(abs(cb / BB - cg / GG)) END AS ks,
             CASE WHEN any_value(BB) > 0 THEN sum((b / BB) * cb / (cb + cg)) END AS ap,
             CAST(sum(b + g) AS BIGINT) AS n
      FROM rc GROUP BY ALL)"""

ROC_AUC_SQL = f"WITH {_RANK_CTE}\nSELECT model_type, split, auc, n FROM m"
KS_STATISTIC_SQL = f"WITH {_RANK_CTE}\nSELECT model_type, split, ks, n FROM m"
AVERAGE_PRECISION_SQL = f"WITH {_RANK_CTE}\nSELECT model_type, split, ap, n FROM m"
EVALUATION_TABLE_SQL = f"""WITH {_RANK_CTE}
SELECT model_type, split, auc, ks, ap, n,
       CASE WHEN split <> 'oot' THEN NULL WHEN model_type = 'champion' THEN ks >= 0.25
            WHEN model_type = 'challenger' THEN auc >= 0.70 END AS meets_target FROM m"""

BRIER_SCORE_SQL = f"""WITH {LOANS_CTE}, {SCORED_CTE.strip()}
SELECT model_type, vintage, avg((pd - bad_flag) * (pd - bad_flag)) AS brier, count(*) AS n FROM scored GROUP BY ALL"""

_GRADE_CTE = f"""{LOANS_CTE}, {SCORED_CTE.strip()},
g AS (SELECT model_type, CAST(unnest(range(1, len(edges))) AS INTEGER) AS grade, edges, len(edges) AS k FROM grade_edges),
bands AS (SELECT model_type, grade, CASE WHEN grade < k - 1 THEN edges[k - grade] END AS score_lo,
                 CASE WHEN grade > 1 THEN edges[k - grade + 1] END AS score_hi FROM g),
gc AS (SELECT model_type, grade, count(*) AS n, avg(bad_flag) AS r FROM scored WHERE split = 'oot' GROUP BY ALL),
gt AS (SELECT b.model_type, b.grade, b.score_lo, b.score_hi, COALESCE(gc.n, 0) AS n, round(gc.r, 4) AS bad_rate
       FROM bands b LEFT JOIN gc ON b.model_type = gc.model_type AND b.grade = gc.grade)"""

GRADE_TABLE_SQL = f"WITH {_GRADE_CTE}\nSELECT * FROM gt"

GRADE_MONOTONICITY_SQL = f"""WITH {_GRADE_CTE},
used AS (SELECT *, lag(bad_rate) OVER (PARTITION BY model_type ORDER BY grade) AS prev
         FROM gt WHERE bad_rate IS NOT NULL),
v AS (SELECT model_type, bool_and(prev IS NULL OR bad_rate >= prev) AS monotone, count(*) AS n FROM used GROUP BY ALL)
SELECT m.model_type, COALESCE(v.monotone, true) AS monotone, CAST(COALESCE(v.n, 0) AS INTEGER) AS n_grades_used
FROM (SELECT DISTINCT model_type FROM gt) m LEFT JOIN v ON m.model_type = v.model_type"""


_SCORE_PSI_CTE = f"""{LOANS_CTE}, {SCORED_CTE.strip()},
{psi_sql("SELECT model_type, score AS x FROM scored WHERE vintage = 2014",
         "SELECT model_type, score AS x FROM scored WHERE vintage = 2015", ["model_type"], ["model_type"])}"""

SCORE_PSI_SQL = f"WITH {_SCORE_PSI_CTE}\nSELECT model_type, psi, band, n_bins FROM pfin"

_NUMERIC = list(config.NUMERIC_FEATURES)
_CASTS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC)
_LONG = (f"SELECT split, variable, x FROM (SELECT split, {_CASTS} FROM sample) "
         f"UNPIVOT INCLUDE NULLS (x FOR variable IN ({', '.join(_NUMERIC)}))")
FEATURE_PSI_SQL = f"""WITH {LOANS_CTE}, lg AS ({_LONG}),
{psi_sql("SELECT variable, x FROM lg WHERE split = 'train'", "SELECT variable, x FROM lg WHERE split = 'oot'",
         ["variable"], ["variable"])},
miss AS (SELECT variable, avg(CASE WHEN x IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS mre,
                avg(CASE WHEN x IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'oot') AS mra FROM lg GROUP BY ALL)
SELECT f.variable, f.psi, f.band, f.n_bins, m.mre AS missing_rate_expected, m.mra AS missing_rate_actual
FROM pfin f JOIN miss m ON f.variable = m.variable"""

MODEL_SUMMARY_SQL = f"""WITH {_RANK_CTE}, {psi_sql("SELECT model_type, score AS x FROM scored WHERE vintage = 2014",
                                                    "SELECT model_type, score AS x FROM scored WHERE vintage = 2015",
                                                    ["model_type"], ["model_type"])}
SELECT m.model_type, round(m.auc, 4) AS auc_oot, round(m.ks, 4) AS ks_oot, round(p.psi, 4) AS psi, m.n AS n_oot
FROM m LEFT JOIN pfin p ON m.model_type = p.model_type WHERE m.split = 'oot'"""

RELIABILITY_CURVE_SQL = f"""WITH {LOANS_CTE}, {SCORED_CTE.strip()},
e AS (SELECT model_type, list_sort(list_distinct(quantile_cont(pd, [{", ".join(f"CAST({i} AS DOUBLE) / 10" for i in range(11))}]))) AS d
      FROM scored WHERE pd IS NOT NULL GROUP BY ALL),
e2 AS (SELECT model_type, CASE WHEN len(d) < 2 THEN [0.0, 1.0] ELSE d END AS e FROM e),
b AS (SELECT s.model_type, s.pd, s.bad_flag, e2.e, greatest(len(list_filter(e2.e, lambda q: q < s.pd)), 1) AS bin
      FROM scored s JOIN e2 ON s.model_type = e2.model_type WHERE s.pd IS NOT NULL)
SELECT model_type, CAST(bin AS INTEGER) AS bin, any_value(e[bin]) AS lo, any_value(e[bin + 1]) AS hi,
       avg(pd) AS mean_pd, avg(bad_flag) AS observed_rate, count(*) AS n
FROM b WHERE pd >= e[1] AND bin <= len(e) - 1 GROUP BY model_type, bin"""


def _characteristic_sql() -> str:
    from scorecraft.plans.scorecard import _VARS, _lookup_sql
    bins = ", ".join(_lookup_sql(v, "x." + v, "bin_id", "NULL") + f" AS bin_{v}" for v in _VARS)
    cells = " UNION ALL ".join(f"SELECT split, '{v}' AS variable, bin_{v} AS bin_id FROM sb" for v in _VARS)
    return f"""WITH {LOANS_CTE},
sb AS (SELECT x.split, {bins} FROM sample x WHERE x.split IN ('train', 'oot')),
tot AS (SELECT count(*) FILTER (WHERE split = 'train') AS te, count(*) FILTER (WHERE split = 'oot') AS ta FROM sb),
c AS (SELECT variable, bin_id, count(*) FILTER (WHERE split = 'train') AS ne, count(*) FILTER (WHERE split = 'oot') AS na
      FROM ({cells}) WHERE bin_id IS NOT NULL GROUP BY ALL),
j AS (SELECT b.variable, b.bin_id, b.kind, -(20 / ln(2)) * t.coefficient * b.woe AS points,
             COALESCE(c.ne, 0) AS n_expected, COALESCE(c.na, 0) AS n_actual,
             CASE WHEN tot.te > 0 THEN COALESCE(c.ne, 0) / tot.te ELSE 0 END AS es,
             CASE WHEN tot.ta > 0 THEN COALESCE(c.na, 0) / tot.ta ELSE 0 END AS acs
      FROM scorecard_bins b JOIN scorecard_terms t ON b.variable = t.variable
      LEFT JOIN c ON b.variable = c.variable AND b.bin_id = c.bin_id, tot)
SELECT variable, bin_id, kind, points, n_expected, n_actual, es AS expected_share, acs AS actual_share,
       (acs - es) * points AS score_shift,
       (greatest(acs, 1e-6) - greatest(es, 1e-6)) * ln(greatest(acs, 1e-6) / greatest(es, 1e-6)) AS stability_term
FROM j"""


CHARACTERISTIC_ANALYSIS_SQL = _characteristic_sql()

COMPARE_MODELS_SQL = f"""WITH {LOANS_CTE}, {SCORED_CTE.strip()},
pairs AS (SELECT a.split, a.applicant_id, a.bad_flag, a.pd AS pa, b.pd AS pb FROM scored a JOIN scored b
          ON a.applicant_id = b.applicant_id AND a.model_type = 'champion' AND b.model_type = 'challenger'),
long AS (SELECT split, applicant_id, bad_flag, 'a' AS side, pa AS pd FROM pairs UNION ALL SELECT split, applicant_id, bad_flag, 'b', pb FROM pairs),
ranked AS (SELECT *, COALESCE(sum(1 - bad_flag) OVER lower, 0) + sum(1 - bad_flag) OVER upto AS goods_twice,
                  sum(bad_flag) OVER every * 2 - COALESCE(sum(bad_flag) OVER lower, 0) - sum(bad_flag) OVER upto AS bads_twice,
                  sum(1 - bad_flag) OVER every AS g, sum(bad_flag) OVER every AS b FROM long
           WINDOW every AS (PARTITION BY split, side),
                  upto AS (PARTITION BY split, side ORDER BY pd RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  lower AS (PARTITION BY split, side ORDER BY pd RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)),
placed AS (SELECT split, applicant_id, bad_flag, side,
                  CASE WHEN bad_flag = 1 THEN goods_twice / (2 * g) ELSE bads_twice / (2 * b) END AS p FROM ranked),
d AS (SELECT a.split, a.bad_flag, a.p AS pa, b.p AS pb FROM placed a JOIN placed b ON a.applicant_id = b.applicant_id AND a.side = 'a' AND b.side = 'b'),
m AS (SELECT split, count(*) FILTER (bad_flag = 1) AS n_bad, count(*) FILTER (bad_flag = 0) AS n_good,
             avg(pa) FILTER (bad_flag = 1) AS auc_champion, avg(pb) FILTER (bad_flag = 1) AS auc_challenger,
             var_samp(pb - pa) FILTER (bad_flag = 1) AS vb, var_samp(pb - pa) FILTER (bad_flag = 0) AS vg FROM d GROUP BY split),
e AS (SELECT *, auc_challenger - auc_champion AS auc_diff, sqrt(vb / n_bad + vg / n_good) AS std_error FROM m)
SELECT split, n_bad, n_good, auc_champion, auc_challenger, auc_diff, std_error,
       auc_diff - 1.96e0 * std_error AS ci_low, auc_diff + 1.96e0 * std_error AS ci_high FROM e"""
