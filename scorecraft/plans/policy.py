"""Lending-policy jobs on the published scored frame: population, cutoffs,
swap set, profit and hard-rule audit. The default population is the
out-of-time vintage (2015) of each model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.operators import policy
from scorecraft.operators.sample import labelled_cohort
from scorecraft.plans import inputs
from scorecraft.plans.reference_sql import LOANS_CTE, SCORED_CTE
from scorecraft.sources import job_dir, publish_parquet, read_table
from scorecraft.sources.deployed import load_hard_rules

OOT = 2015


def select_population(spark: SparkSession, base: str, model_type: str = "champion", vintage=OOT) -> DataFrame:
    return policy.select_population(inputs.published_scored(spark, base), model_type, vintage)


def _population(spark: SparkSession, base: str, model_type=None, vintage=OOT) -> DataFrame:
    return policy.select_population(inputs.published_scored(spark, base), model_type, vintage)


def cutoff_lookup(spark: SparkSession, base: str, cutoff: float = config.DEFAULT_CUTOFF) -> DataFrame:
    return policy.cutoff_lookup(_population(spark, base), cutoff)


def cutoff_curve(spark: SparkSession, base: str) -> DataFrame:
    return policy.cutoff_curve(_population(spark, base))


def swap_set(spark: SparkSession, base: str, cutoff: float = config.DEFAULT_CUTOFF) -> DataFrame:
    scored = inputs.published_scored(spark, base).where(F.col("vintage") == OOT)
    return policy.swap_set(scored, cutoff)


def enrich_scored(spark: SparkSession, base: str) -> DataFrame:
    scored = inputs.published_scored(spark, base)
    return policy.enrich_scored(scored, inputs.loan_book(spark, base), vintages=(2014, 2015))


def loan_profit(spark: SparkSession, base: str) -> DataFrame:
    loans = labelled_cohort(inputs.loan_book(spark, base), extra=["loan_amnt", "total_pymnt", "recoveries"])
    return policy.loan_profit(loans).select("id", "bad_flag", "profit", "return_rate")


def _profit_population(spark: SparkSession, base: str, model_type=None) -> DataFrame:
    pop = _population(spark, base, model_type)
    enriched = policy.enrich_scored(pop, inputs.loan_book(spark, base), vintages=(OOT,))
    return policy.loan_profit(enriched)


def profit_curve(spark: SparkSession, base: str, avg_loan_amnt: float = config.AVG_LOAN_AMOUNT) -> DataFrame:
    scored = _population(spark, base)
    loans = policy.loan_profit(policy.enrich_scored(scored, inputs.loan_book(spark, base), vintages=(OOT,)))
    return policy.profit_curve(loans, avg_loan_amnt, scored=scored)


def optimal_cutoff(spark: SparkSession, base: str) -> DataFrame:
    return policy.optimal_cutoff(profit_curve(spark, base))


def profit_uplift(spark: SparkSession, base: str, current_cutoff: float = config.DEFAULT_CUTOFF) -> DataFrame:
    curve = profit_curve(spark, base)
    return policy.profit_uplift(curve, policy.optimal_cutoff(curve), current_cutoff)


def rule_audit(spark: SparkSession, base: str, cutoff: float = config.DEFAULT_CUTOFF) -> DataFrame:
    rules = load_hard_rules(read_table(spark, base, "hard_rules"))
    return policy.rule_audit(_profit_population(spark, base, "champion"), rules, cutoff)


def policy_waterfall(spark: SparkSession, base: str, cutoff: float = config.DEFAULT_CUTOFF) -> DataFrame:
    """What each hard rule and then the cutoff decline of the out-of-time champion loans, and what remains."""
    population = _population(spark, base, "champion")
    enriched = policy.enrich_scored(population, inputs.loan_book(spark, base), vintages=(OOT,))
    return policy.policy_waterfall(enriched, load_hard_rules(read_table(spark, base, "hard_rules")), cutoff)


def refresh_policy_views(spark: SparkSession, base: str) -> DataFrame:
    """Precompute what policy analysis serves, per model: summary metrics, grade
    tables and the 101-point cutoff and profit curves, each written as a table.

    Returns the combined curve (cutoff and profit figures per grid point).
    """
    from scorecraft.plans import validation
    key = inputs.fingerprint(spark, base, ["score_log", "loan_book", "grade_edges"])
    root = job_dir(spark, "policy_views", key)
    publish_parquet(validation.model_summary(spark, base), f"{root}/model_summary")
    publish_parquet(validation.grade_table(spark, base), f"{root}/grade_table")
    cutoffs = cutoff_curve(spark, base)
    profits = profit_curve(spark, base).select("model_type", "grid_index", "mean_return",
                                               "expected_annual_profit")
    curve = cutoffs.join(profits, ["model_type", "grid_index"])
    path = publish_parquet(curve, f"{root}/curves")
    return spark.read.parquet(path)


# Reference SQL of the jobs above.
_POP = f"""{LOANS_CTE}, {SCORED_CTE.strip()},
pop AS (SELECT * FROM scored WHERE vintage = 2015)"""

SELECT_POPULATION_SQL = f"""WITH {_POP}
SELECT applicant_id, vintage, model_type, score, pd, grade, bad_flag, int_rate, recoveries, total_pymnt
FROM pop WHERE model_type = 'champion'"""

CUTOFF_LOOKUP_SQL = f"""WITH {_POP}
SELECT model_type, CAST(546 AS DOUBLE) AS cutoff, count(*) FILTER (WHERE score >= 546) / count(*) AS approval_rate,
       avg(bad_flag) FILTER (WHERE score >= 546) AS bad_rate,
       avg(bad_flag) FILTER (WHERE score < 546) AS bad_rate_rejected,
       count(*) FILTER (WHERE score >= 546) AS approved_count
FROM pop GROUP BY model_type"""

_GRID = f"""{_POP},
span AS (SELECT model_type, min(score) AS s0, max(score) AS s1 FROM pop GROUP BY ALL),
grid AS (SELECT model_type, CAST(i AS INTEGER) AS grid_index,
                CASE WHEN i = 100 THEN s1 ELSE s0 + i * (s1 - s0) / 100 END AS cutoff
         FROM span, range(0, 101) t(i))"""

CUTOFF_CURVE_SQL = f"""WITH {_GRID}
SELECT g.model_type, g.grid_index, g.cutoff,
       count(*) FILTER (WHERE p.score >= g.cutoff) / count(*) AS approval_rate,
       avg(p.bad_flag) FILTER (WHERE p.score >= g.cutoff) AS bad_rate,
       avg(p.bad_flag) FILTER (WHERE p.score < g.cutoff) AS bad_rate_rejected,
       count(*) FILTER (WHERE p.score >= g.cutoff) AS approved_count
FROM grid g JOIN pop p ON g.model_type = p.model_type GROUP BY g.model_type, g.grid_index, g.cutoff"""

SWAP_SET_SQL = f"""WITH {_POP},
pairs AS (SELECT c.applicant_id, c.score >= 546 AS ca, h.score >= 546 AS ha, c.bad_flag
          FROM pop c JOIN pop h ON c.applicant_id = h.applicant_id
          WHERE c.model_type = 'champion' AND h.model_type = 'challenger'),
seg AS (SELECT CASE WHEN ca AND ha THEN 'stable_approved' WHEN NOT ca AND NOT ha THEN 'stable_rejected'
                    WHEN ha THEN 'swap_in' ELSE 'swap_out' END AS segment, bad_flag FROM pairs),
names AS (SELECT * FROM (VALUES ('swap_in'), ('swap_out'), ('stable_approved'), ('stable_rejected')) v(segment))
SELECT n.segment, count(s.segment) AS n, avg(s.bad_flag) AS bad_rate
FROM names n LEFT JOIN seg s ON n.segment = s.segment GROUP BY n.segment"""

ENRICH_SCORED_SQL = f"""WITH {LOANS_CTE}, {SCORED_CTE.strip()}
SELECT s.applicant_id, s.vintage, s.model_type, s.score, s.pd, s.grade, s.bad_flag, s.int_rate, s.recoveries,
       s.total_pymnt, n.loan_amnt, n.annual_inc, n.dti, n.delinq_2yrs, n.inq_last_6mths, n.pub_rec,
       n.revol_util_pct AS revol_util
FROM scored s JOIN norm n ON s.applicant_id = n.id"""

LOAN_PROFIT_SQL = f"""WITH {LOANS_CTE}
SELECT id, bad_flag, total_pymnt + recoveries - loan_amnt AS profit,
       (total_pymnt + recoveries - loan_amnt) / loan_amnt AS return_rate FROM lab"""

_PROFIT = f"""{_GRID},
pp AS (SELECT p.*, (p.total_pymnt + p.recoveries - n.loan_amnt) / n.loan_amnt AS rr
       FROM pop p JOIN norm n ON p.applicant_id = n.id),
pc AS (SELECT g.model_type, g.grid_index, g.cutoff, count(*) FILTER (WHERE p.score >= g.cutoff) AS approved_count,
              count(*) FILTER (WHERE p.score >= g.cutoff) / count(*) AS approval_rate,
              avg(p.rr) FILTER (WHERE p.score >= g.cutoff) AS mean_return
       FROM grid g JOIN pp p ON g.model_type = p.model_type GROUP BY g.model_type, g.grid_index, g.cutoff),
curve AS (SELECT *, mean_return * 12000.0 * approved_count AS expected_annual_profit FROM pc)"""

PROFIT_CURVE_SQL = f"WITH {_PROFIT}\nSELECT * FROM curve"

OPTIMAL_CUTOFF_SQL = f"""WITH {_PROFIT}
SELECT model_type, grid_index, cutoff, approval_rate, expected_annual_profit FROM (
  SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY expected_annual_profit DESC, grid_index) AS rn
  FROM curve WHERE expected_annual_profit IS NOT NULL) WHERE rn = 1"""

PROFIT_UPLIFT_SQL = f"""WITH {_PROFIT},
opt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY expected_annual_profit DESC,
                                                    grid_index) AS rn
                       FROM curve WHERE expected_annual_profit IS NOT NULL) WHERE rn = 1),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY abs(cutoff - 546), grid_index)
                               AS rn FROM curve) WHERE rn = 1)
SELECT c.model_type, CAST(546 AS DOUBLE) AS current_cutoff, c.cutoff AS snapped_cutoff, abs(c.cutoff - 546) AS snap_distance,
       abs(c.cutoff - 546) > 5 AS snap_warning, o.cutoff AS optimal_cutoff,
       round(100 * (o.approval_rate - c.approval_rate), 2) AS approval_delta_pp,
       round(o.expected_annual_profit - c.expected_annual_profit, 2) AS profit_delta
FROM cur c JOIN opt o ON c.model_type = o.model_type"""

RULE_AUDIT_SQL = f"""WITH {_POP},
rp AS (SELECT p.*, n.dti, n.inq_last_6mths, n.delinq_2yrs, n.revol_util_pct AS revol_util, n.pub_rec, n.annual_inc,
              p.total_pymnt + p.recoveries - n.loan_amnt AS profit
       FROM pop p JOIN norm n ON p.applicant_id = n.id WHERE p.model_type = 'champion'),
ex AS (SELECT r.rule_id, r.description, p.bad_flag, p.score, p.profit,
              COALESCE(CASE r.op WHEN '>' THEN v.x > r.threshold WHEN '>=' THEN v.x >= r.threshold
                                 WHEN '<' THEN v.x < r.threshold WHEN '<=' THEN v.x <= r.threshold END, false) AS hit
       FROM hard_rules r CROSS JOIN rp p,
            LATERAL (SELECT CASE r.variable WHEN 'dti' THEN p.dti WHEN 'inq_last_6mths' THEN p.inq_last_6mths
                     WHEN 'delinq_2yrs' THEN p.delinq_2yrs WHEN 'revol_util' THEN p.revol_util
                     WHEN 'pub_rec' THEN p.pub_rec WHEN 'annual_inc' THEN p.annual_inc END AS x) v
       WHERE r.active),
pop_rate AS (SELECT avg(bad_flag) AS pr FROM rp),
agg AS (SELECT rule_id, any_value(description) AS description, count(*) FILTER (WHERE hit) AS n_excluded,
               avg(bad_flag) FILTER (WHERE hit) AS excluded_bad_rate,
               avg(CASE WHEN score < 546 THEN 1.0 ELSE 0.0 END) FILTER (WHERE hit) AS overlap,
               COALESCE(sum(profit) FILTER (WHERE hit AND bad_flag = 0 AND profit > 0), 0) AS opportunity_loss
        FROM ex GROUP BY rule_id)
SELECT a.*, pr AS population_bad_rate, CASE WHEN pr > 0 THEN excluded_bad_rate / pr END AS bad_rate_multiple,
       CASE WHEN n_excluded = 0 THEN 'no_exclusions' WHEN overlap >= 0.7 THEN 'redundant' WHEN pr = 0 THEN 'no_bads'
            WHEN excluded_bad_rate / pr >= 1.5 THEN 'keep' ELSE 'weak' END AS verdict
FROM agg a, pop_rate"""

POLICY_WATERFALL_SQL = f"""WITH {_POP},
rp AS (SELECT p.applicant_id, p.bad_flag, p.score, p.total_pymnt + p.recoveries - n.loan_amnt AS profit,
              {{'dti': n.dti, 'inq_last_6mths': n.inq_last_6mths, 'delinq_2yrs': n.delinq_2yrs,
                'revol_util': n.revol_util_pct, 'pub_rec': n.pub_rec, 'annual_inc': n.annual_inc}} AS v
       FROM pop p JOIN norm n ON p.applicant_id = n.id WHERE p.model_type = 'champion'),
active AS (SELECT *, row_number() OVER (ORDER BY rule_id) AS step_no FROM hard_rules WHERE active),
steps AS (SELECT step_no, rule_id AS step FROM active
          UNION ALL SELECT (SELECT count(*) FROM active) + 1, 'cutoff' UNION ALL SELECT (SELECT count(*) FROM active) + 2, 'approved'),
x AS (SELECT a.step_no, a.op, a.threshold, p.applicant_id,
             CASE a.variable WHEN 'dti' THEN v.dti WHEN 'inq_last_6mths' THEN v.inq_last_6mths WHEN 'delinq_2yrs' THEN v.delinq_2yrs
                  WHEN 'revol_util' THEN v.revol_util WHEN 'pub_rec' THEN v.pub_rec WHEN 'annual_inc' THEN v.annual_inc END AS value
      FROM active a CROSS JOIN rp p),
hits AS (SELECT applicant_id, step_no FROM x WHERE CASE op WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
                                                          WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold END
         UNION ALL SELECT applicant_id, (SELECT count(*) FROM active) + 1 FROM rp WHERE score < 546),
own AS (SELECT applicant_id, min(step_no) AS step_no, count(*) AS k FROM hits GROUP BY applicant_id),
placed AS (SELECT p.*, COALESCE(o.step_no, (SELECT max(step_no) FROM steps)) AS step_no, COALESCE(o.k, 1) AS k
           FROM rp p LEFT JOIN own o ON p.applicant_id = o.applicant_id)
SELECT CAST(s.step_no AS INTEGER) AS step_no, any_value(s.step) AS step, count(p.applicant_id) AS n, avg(p.bad_flag) AS bad_rate,
       sum(p.profit) AS profit, count(p.applicant_id) FILTER (p.k = 1) AS n_only
FROM steps s LEFT JOIN placed p ON s.step_no = p.step_no GROUP BY s.step_no"""
