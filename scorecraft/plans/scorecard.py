"""Jobs around the logistic scorecard: WOE, scoring, bin statistics, feature
selection, the penalised fit, grade scales and the scorecard export."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.functions import parse_percent
from scorecraft.operators import grades, prepare, scorecard as sc, woe
from scorecraft.operators.development import backtest, compare_feature_sets, develop
from scorecraft.operators.sample import loan_rows
from scorecraft.operators.scored import scored_frame_from_scorecard
from scorecraft.plans import inputs
from scorecraft.plans.reference_sql import LOANS_CTE, points_sql
from scorecraft.sources import job_dir, publish_parquet


def _scorecard_loans(spark: SparkSession, base: str, where=None) -> DataFrame:
    """One row per loan with the scorecard inputs, revol_util parsed."""
    cols = ["id", "fico_range_low", "annual_inc", "dti", "home_ownership",
            parse_percent("revol_util").alias("revol_util"), "inq_last_6mths", "purpose"]
    return loan_rows(inputs.loan_book(spark, base), cols, where=where)


def woe_encode(spark: SparkSession, base: str) -> DataFrame:
    return woe.woe_encode(_scorecard_loans(spark, base), inputs.scorecard(spark, base))


def apply_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return sc.apply_scorecard(_scorecard_loans(spark, base), inputs.scorecard(spark, base))


def _binning(spark: SparkSession, base: str) -> DataFrame:
    return woe.binning_table(inputs.train_split(spark, base), inputs.scorecard(spark, base))


def binning_table(spark: SparkSession, base: str) -> DataFrame:
    return _binning(spark, base).drop("position")


def iv_ranking(spark: SparkSession, base: str) -> DataFrame:
    return woe.iv_ranking(_binning(spark, base)).drop("position")


def woe_correlation(spark: SparkSession, base: str) -> DataFrame:
    card = inputs.scorecard(spark, base)
    encoded = woe.woe_encode(inputs.train_split(spark, base), card)
    return woe.woe_correlation(encoded, card.variables)


def select_features(spark: SparkSession, base: str) -> DataFrame:
    card = inputs.scorecard(spark, base)
    train = inputs.train_split(spark, base)
    ranking = woe.iv_ranking(woe.binning_table(train, card))
    corr = woe.woe_correlation(woe.woe_encode(train, card), card.variables)
    return woe.select_features(ranking, corr)


def scorecard_table(spark: SparkSession, base: str) -> DataFrame:
    return sc.scorecard_table(spark, inputs.scorecard(spark, base))


def _retrained_bins(spark: SparkSession, base: str):
    """The deployed bins with WOE recomputed on train, and the selected variables in rank order."""
    card = inputs.scorecard(spark, base)
    train = inputs.train_split(spark, base).cache()
    table = woe.binning_table(train, card).cache()
    fresh = {(r["variable"], r["bin_id"]): r["woe"] for r in table.select("variable", "bin_id", "woe").collect()}
    bins = [replace(b, woe=float(fresh.get((b.variable, b.bin_id), 0.0))) for b in card.bins]
    ranking = woe.iv_ranking(table)
    corr = woe.woe_correlation(woe.woe_encode(train, card), card.variables)
    chosen = woe.select_features(ranking, corr).where("selected").select("variable").collect()
    ranks = {r["variable"]: r["rank"] for r in ranking.collect()}
    selected = sorted((r["variable"] for r in chosen), key=lambda v: ranks[v])
    table.unpersist()
    return replace(card, bins=bins), selected, train


def fit_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """L2-penalised (strength one) logistic fit on the train WOE of the selected variables.

    WOE takes one value per bin, so the fit runs on the counts of distinct rows.
    """
    from scorecraft.operators.linear import fit_logistic
    card, selected, train = _retrained_bins(spark, base)
    encoded = woe.woe_encode(train, card, keep=("bad_flag",))
    columns = [f"woe_{v}" for v in selected]
    counted = encoded.groupBy(*columns, "bad_flag").agg(F.count("*").cast("double").alias("rows"))
    fitted = fit_logistic(counted, columns, names=selected, label="bad_flag", weight="rows")
    train.unpersist()
    return fitted


def coefficient_signs(spark: SparkSession, base: str) -> DataFrame:
    fitted = fit_scorecard(spark, base)
    return (fitted.where(F.col("variable") != "(intercept)")
            .select("variable", "coefficient", (F.col("coefficient") < 0).alias("sign_ok")))


def _train_scores(spark: SparkSession, base: str) -> DataFrame:
    card = inputs.scorecard(spark, base)
    return sc.apply_scorecard(inputs.train_split(spark, base), card, keep=("id", "bad_flag"))


def fit_grade_edges(spark: SparkSession, base: str) -> DataFrame:
    return grades.fit_grade_edges(_train_scores(spark, base))


def approx_grade_edges(spark: SparkSession, base: str) -> DataFrame:
    return grades.approx_grade_edges(_train_scores(spark, base))


def monotone_grades(spark: SparkSession, base: str) -> DataFrame:
    scores = _train_scores(spark, base).cache()
    edges = grades.fit_grade_edges(scores).collect()[0]["edges"]
    out = grades.monotone_grades(scores, list(edges))
    scores.unpersist()
    return out


def scored_frame(spark: SparkSession, base: str) -> DataFrame:
    """Valid and out-of-time loans scored by the deployed scorecard, champion grades."""
    return scored_frame_from_scorecard(inputs.loan_book(spark, base), inputs.scorecard(spark, base),
                                       inputs.grade_scales(spark, base))


def text_iv_comparison(spark: SparkSession, base: str) -> DataFrame:
    """IV of the job-title category ranked among the scorecard variables."""
    from pyspark.sql import Window
    from scorecraft.plans.development import text_woe_table
    title_iv = text_woe_table(spark, base).agg(F.sum("iv").alias("iv")).select(
        F.lit("emp_title_category").alias("variable"), "iv")
    card_iv = iv_ranking(spark, base).select("variable", "iv")
    both = card_iv.unionByName(title_iv)
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc(F.round("iv", 10)), "variable")
    return both.select("variable", "iv", F.row_number().over(order).cast("int").alias("rank"))


def coverage_sample(spark: SparkSession, base: str, n: int = 12) -> DataFrame:
    """A scored out-of-time audit set of about n loans, written as CSV."""
    from scorecraft.operators.sampling import coverage_sample as pick
    card = inputs.scorecard(spark, base)
    oot = inputs.published_sample(spark, base, check=False).where(F.col("split") == "oot")
    scored = sc.apply_scorecard(oot, card, keep=("id", *card.variables))
    chosen = pick(scored.select("id", *card.variables, "score"), n=n, features=card.variables)
    out = job_dir(spark, f"coverage_sample_{n}", inputs.fingerprint(
        spark, base, ["loan_book", "scorecard_bins", "scorecard_terms"]))
    schema = chosen.schema
    path = publish_parquet(chosen.coalesce(1), out, fmt="csv")
    return spark.read.schema(schema).option("header", True).csv(path)


# Reference SQL of the jobs above.
_CATEGORICAL = ("home_ownership", "purpose")


def _match_sql(var: str, value: str, alias: str) -> str:
    if var in _CATEGORICAL:
        return f"({alias}.kind = 'categories' AND list_contains({alias}.categories, {value}))"
    return (f"({alias}.kind = 'range' AND ({alias}.lo IS NULL OR {value} >= {alias}.lo) "
            f"AND ({alias}.hi IS NULL OR {value} < {alias}.hi))")


def _lookup_sql(var: str, value: str, field: str, unmatched: str) -> str:
    """A bin field of a value from the scorecard_bins table, as a correlated subquery.
    Where bins overlap, the one with the lowest bin_id holds the value."""
    return f"""COALESCE(CASE WHEN {value} IS NULL THEN (SELECT arg_min({field}, bin_id) FROM scorecard_bins m
                                         WHERE m.variable = '{var}' AND m.kind = 'missing')
                       ELSE (SELECT arg_min({field}, b.bin_id) FROM scorecard_bins b WHERE b.variable = '{var}'
                             AND {_match_sql(var, value, 'b')}) END, {unmatched})"""


def _woe_sql(var: str, value: str) -> str:
    return _lookup_sql(var, value, "woe", "0")


_VARS = ("fico_range_low", "annual_inc", "dti", "revol_util", "inq_last_6mths", "home_ownership", "purpose")
_WOE_COLS = ", ".join(f"{_woe_sql(v, 'x.' + v)} AS woe_{v}" for v in _VARS)
_SCORE_CTE = f"""inp AS (SELECT id, fico_range_low, annual_inc, dti, home_ownership, revol_util_pct AS revol_util,
                         inq_last_6mths, purpose FROM norm),
enc AS (SELECT x.id, {_WOE_COLS} FROM inp x),
lg AS (SELECT id, (SELECT coefficient FROM scorecard_terms WHERE variable = '(intercept)')
                  {''.join(f" + (SELECT coefficient FROM scorecard_terms WHERE variable = '{v}') * woe_{v}" for v in _VARS)} AS logit
       FROM enc),
sc AS (SELECT id, logit, 1 / (1 + exp(-logit)) AS pd FROM lg)"""

WOE_ENCODE_SQL = f"""WITH {LOANS_CTE}, {_SCORE_CTE}
SELECT * FROM enc"""

APPLY_SCORECARD_SQL = f"""WITH {LOANS_CTE}, {_SCORE_CTE}
SELECT id, logit, pd, {points_sql('pd')} AS score FROM sc"""

_BIN_CTE = f"""tb AS (SELECT x.*, {', '.join(_lookup_sql(v, 'x.' + v, 'bin_id', 'NULL') + f' AS bin_{v}' for v in _VARS)} FROM train x),
cells AS ({' UNION ALL '.join(f"SELECT '{v}' AS variable, bin_{v} AS bin_id, bad_flag FROM tb" for v in _VARS)}),
cnt AS (SELECT variable, bin_id, count(*) AS n, CAST(sum(bad_flag) AS BIGINT) AS n_bad FROM cells
        WHERE bin_id IS NOT NULL GROUP BY ALL),
tot AS (SELECT sum(bad_flag) AS B, count(*) - sum(bad_flag) AS G FROM train),
bt AS (SELECT b.variable, b.bin_id, b.kind, COALESCE(c.n, 0) AS n, COALESCE(c.n_bad, 0) AS n_bad,
              COALESCE(c.n, 0) - COALESCE(c.n_bad, 0) AS n_good, t.B, t.G
       FROM scorecard_bins b LEFT JOIN cnt c ON b.variable = c.variable AND b.bin_id = c.bin_id, tot t),
bt2 AS (SELECT variable, bin_id, kind, n, n_bad, n_good,
               CASE WHEN n_good > 0 AND n_bad > 0 THEN ln((n_good / G) / (n_bad / B)) ELSE 0 END AS woe,
               CASE WHEN n_good > 0 AND n_bad > 0 THEN (n_good / G - n_bad / B) * ln((n_good / G) / (n_bad / B))
                    ELSE 0 END AS iv FROM bt)"""

BINNING_TABLE_SQL = f"""WITH {LOANS_CTE}, {_BIN_CTE}
SELECT * FROM bt2"""

IV_RANKING_SQL = f"""WITH {LOANS_CTE}, {_BIN_CTE},
s AS (SELECT b.variable, sum(b.iv) AS iv, any_value(t.position) AS position FROM bt2 b
      JOIN scorecard_terms t ON b.variable = t.variable GROUP BY b.variable)
SELECT variable, iv, CAST(row_number() OVER (ORDER BY round(iv, 10) DESC, position) AS INTEGER) AS rank FROM s"""

_TRAIN_ENC_CTE = f"""tenc AS (SELECT x.id, {', '.join(f"{_woe_sql(v, 'x.' + v)} AS woe_{v}" for v in _VARS)} FROM train x)"""

WOE_CORRELATION_SQL = f"""WITH {LOANS_CTE}, {_TRAIN_ENC_CTE},
pairs AS ({' UNION ALL '.join(f"SELECT '{a}' AS var_a, '{b}' AS var_b, abs(corr(woe_{a}, woe_{b})) AS abs_corr, var_pop(woe_{a}) AS va, var_pop(woe_{b}) AS vb FROM tenc" for a in _VARS for b in _VARS if a != b)})
SELECT var_a, var_b, CASE WHEN va > 0 AND vb > 0 THEN least(abs_corr, 1.0) END AS abs_corr FROM pairs"""

SCORECARD_TABLE_SQL = """WITH i AS (SELECT coefficient AS intercept FROM scorecard_terms WHERE variable = '(intercept)')
SELECT b.model_version, b.variable, t.position, b.bin_id, b.kind, b.lo, b.hi, b.categories, b.woe, t.coefficient,
       -(20 / ln(2)) * t.coefficient * b.woe AS points, i.intercept,
       (600 - (20 / ln(2)) * ln(50)) - (20 / ln(2)) * i.intercept AS base_points, 20 / ln(2) AS factor,
       600 - (20 / ln(2)) * ln(50) AS "offset", t.label
FROM scorecard_bins b JOIN scorecard_terms t ON b.variable = t.variable AND b.model_version = t.model_version, i"""

_TRAIN_SCORE_CTE = f"""tlg AS (SELECT id, (SELECT coefficient FROM scorecard_terms WHERE variable = '(intercept)')
                  {''.join(f" + (SELECT coefficient FROM scorecard_terms WHERE variable = '{v}') * woe_{v}" for v in _VARS)} AS logit
       FROM tenc),
tsc AS (SELECT id, {points_sql('(1 / (1 + exp(-logit)))')} AS score FROM tlg)"""

FIT_GRADE_EDGES_SQL = f"""WITH {LOANS_CTE}, {_TRAIN_ENC_CTE}, {_TRAIN_SCORE_CTE},
q AS (SELECT list_distinct(list_sort([{', '.join(f'quantile_cont(score, {i / 10})' for i in range(11))}])) AS e FROM tsc)
SELECT list_sort(e) AS edges, CAST(len(e) - 1 AS INTEGER) AS n_grades FROM q"""

SCORED_FRAME_SQL = f"""WITH {LOANS_CTE}, {_SCORE_CTE},
ce AS (SELECT edges, len(edges) AS k FROM grade_edges WHERE model_type = 'champion')
SELECT l.id AS applicant_id, l.vintage, 'champion' AS model_type, {points_sql('s.pd')} AS score, s.pd,
       CAST(ce.k - 1 - len(list_filter(ce.edges[2:ce.k - 1], lambda e: e < {points_sql('s.pd')})) AS INTEGER) AS grade,
       l.bad_flag, l.int_rate_pct AS int_rate, l.recoveries, l.total_pymnt
FROM lab l JOIN sc s ON l.id = s.id, ce WHERE l.split IN ('valid', 'oot')"""



def _capped_train(spark: SparkSession, base: str) -> DataFrame:
    train = inputs.train_split(spark, base)
    return prepare.cap_outliers(train, prepare.caps_dict(prepare.fit_caps(train)))


def fit_numeric_bins(spark: SparkSession, base: str) -> DataFrame:
    """Monotone IV-maximising bins of each numeric feature on the capped train split."""
    from scorecraft import config
    from scorecraft.operators.binning import fit_numeric_bins as fit
    return fit(_capped_train(spark, base), list(config.NUMERIC_FEATURES))


def fit_categorical_bins(spark: SparkSession, base: str) -> DataFrame:
    """Groups of categories of similar bad rate for each categorical feature on train."""
    from scorecraft import config
    from scorecraft.operators.binning import fit_categorical_bins as fit
    return fit(inputs.train_split(spark, base), list(config.CATEGORICAL_FEATURES))


def develop_champion(spark: SparkSession, base: str, model_version: str = "champion-dev") -> DataFrame:
    """Develop the logistic scorecard end to end and save it as tables.

    Caps and optimal bins are fitted on train; WOE, IV and correlations select
    the variables; an L2-penalised logistic fit gives the coefficients; train
    scores give a monotone grade scale. The model is written in the deployed
    tables' format (scorecard_bins, scorecard_terms, grade_edges) under the
    shared folder, and its terms are returned with each variable's IV.
    """
    train = inputs.train_split(spark, base).cache()
    card, draft = develop(train, model_version)
    if not draft.selected:
        raise ValueError("no variable passed feature selection")
    scores = sc.apply_scorecard(prepare.cap_outliers(train, draft.caps), card, keep=("id", "bad_flag")).cache()
    start = grades.fit_grade_edges(scores).collect()[0]["edges"]
    merged = grades.monotone_grades(scores, list(start)).orderBy(F.desc("grade")).collect()
    edges = [float(start[0])] + [r["hi"] for r in merged if r["hi"] is not None] + [float(start[-1])]
    root = job_dir(spark, f"develop_champion_{model_version}", inputs.fingerprint(spark, base, ["loan_book"]))
    publish_parquet(card.bins_frame(spark).drop("position"), f"{root}/scorecard_bins")
    term_rows = [(model_version, "(intercept)", 0, card.intercept, None)] + [
        (model_version, v, card.positions[v], card.coefficients[v], card.labels[v]) for v in draft.selected]
    saved = publish_parquet(spark.createDataFrame(term_rows, "model_version string, variable string, position int, "
                                                             "coefficient double, label string"),
                            f"{root}/scorecard_terms")
    publish_parquet(spark.createDataFrame([("champion", model_version, edges)],
                                          "model_type string, model_version string, edges array<double>"),
                    f"{root}/grade_edges")
    for df in (train, scores):
        df.unpersist()
    ivs = spark.createDataFrame(list(draft.ivs.items()), "variable string, iv double")
    return spark.read.parquet(saved).join(ivs, "variable", "left").select(
        "model_version", "variable", "position", "coefficient", "label", "iv")


def backtest_vintages(spark: SparkSession, base: str, vintages=(2013, 2014, 2015)) -> DataFrame:
    """The scorecard redeveloped before each vintage and tested on it, to see whether its power lasts."""
    return backtest(inputs.published_sample(spark, base, check=False), vintages)


def benchmark_feature_sets(spark: SparkSession, base: str) -> DataFrame:
    """What the narrow feature set costs, against all candidates and without each selected variable."""
    return compare_feature_sets(inputs.published_sample(spark, base))


def _text_iv_sql() -> str:
    from scorecraft.plans.development import _TOP_CTE
    return f"""WITH {LOANS_CTE}, {_BIN_CTE}, {_TOP_CTE},
c AS (SELECT title_category, count(*) AS n, sum(bad_flag) AS n_bad, count(*) - sum(bad_flag) AS n_good
      FROM categorized WHERE split = 'train' GROUP BY title_category),
t AS (SELECT sum(n_bad) AS B, sum(n_good) AS G FROM c),
tiv AS (SELECT 'emp_title_category' AS variable,
               sum(CASE WHEN n_good > 0 AND n_bad > 0 THEN (n_good / G - n_bad / B) * ln((n_good / G) / (n_bad / B))
                        ELSE 0 END) AS iv FROM c, t),
allv AS (SELECT variable, sum(iv) AS iv FROM bt2 GROUP BY variable UNION ALL SELECT * FROM tiv)
SELECT variable, iv, CAST(row_number() OVER (ORDER BY round(iv, 10) DESC, variable) AS INTEGER) AS rank FROM allv"""


TEXT_IV_COMPARISON_SQL = _text_iv_sql()
