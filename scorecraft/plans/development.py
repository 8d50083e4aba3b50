"""Jobs that build and describe the development sample: ingest, typing,
cohort, labels, splits, summaries, caps and the job-title feature."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.operators import prepare, sample, text
from scorecraft.operators.maturity import default_curves
from scorecraft.operators.sample import loan_rows, vintage_of
from scorecraft.plans import inputs
from scorecraft.plans.reference_sql import LOANS_CTE
from scorecraft.sources import job_dir, publish_parquet

log = logging.getLogger("scorecraft")


def ingest_loans(spark: SparkSession, base: str) -> DataFrame:
    """Read the export by column name, keep the 2012-2015 36-month cohort with its
    vintage, write it partitioned by vintage and return the written table.

    The count of loans with an unparseable issue date is reported by
    `bad_issue_dates`.
    """
    raw = inputs.loan_book(spark, base)
    cohort = loan_rows(raw, [*config.LOAN_COLUMN_NAMES, vintage_of().alias("vintage")],
                       where=sample.cohort_condition())
    out = job_dir(spark, "cohort", inputs.fingerprint(spark, base, ["loan_book"]))
    table = publish_parquet(cohort, f"{out}/table", partition_by=["vintage"])
    report = spark.createDataFrame([(bad_issue_dates(spark, base),)], "bad_issue_dates long")
    n_bad = spark.read.parquet(publish_parquet(report, f"{out}/report")).first()["bad_issue_dates"]
    log.info("ingest_loans: %d loans with an unparseable issue date", n_bad)
    return spark.read.parquet(table).select(*config.LOAN_COLUMN_NAMES, "vintage")


def ingest_loan_export_csv(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """Ingest a raw CSV export (plain or gzip): the cohort with its vintage, written
    partitioned by vintage to `out`, plus a one-row report of unparseable issue dates."""
    from scorecraft.sources import read_loan_export_csv
    raw = read_loan_export_csv(spark, csv_path)
    cohort = loan_rows(raw, [*config.LOAN_COLUMN_NAMES, vintage_of().alias("vintage")],
                       where=sample.cohort_condition())
    table = publish_parquet(cohort, f"{out}/table", partition_by=["vintage"])
    n_bad = loan_rows(raw, ["id"], where=vintage_of().isNull()).count()
    publish_parquet(spark.createDataFrame([(n_bad,)], "bad_issue_dates long"), f"{out}/report")
    log.info("ingest_loan_export_csv: %d loans with an unparseable issue date", n_bad)
    return spark.read.parquet(table).select(*config.LOAN_COLUMN_NAMES, "vintage")


def bad_issue_dates(spark: SparkSession, base: str) -> int:
    """Loans whose issue date is NULL or malformed (counted once per loan id)."""
    raw = inputs.loan_book(spark, base)
    return loan_rows(raw, ["id"], where=vintage_of().isNull()).count()


def normalize_loans(spark: SparkSession, base: str) -> DataFrame:
    return sample.normalize_loans(inputs.loan_book(spark, base))


def filter_cohort(spark: SparkSession, base: str) -> DataFrame:
    return sample.filter_cohort(inputs.loan_book(spark, base))


def drop_leaky_columns(spark: SparkSession, base: str) -> DataFrame:
    return sample.drop_leaky_columns(inputs.loan_book(spark, base))


def label_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return sample.label_outcomes(inputs.loan_book(spark, base))


def assign_splits(spark: SparkSession, base: str) -> DataFrame:
    """Labelled cohort loans with their split; fails on an empty split."""
    df = inputs.published_sample(spark, base)
    return df.select("id", "vintage", "split", "bad_flag")


def performance_window(spark: SparkSession, base: str) -> DataFrame:
    return sample.performance_window(inputs.loan_book(spark, base))


def vintage_default_curves(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative default rate by months on book, for every vintage and term of the whole book."""
    return default_curves(inputs.loan_book(spark, base))


def build_dev_sample(spark: SparkSession, base: str) -> DataFrame:
    """The leakage-free development sample, written with its split column."""
    return inputs.published_sample(spark, base).select(
        "id", "vintage", "split", "bad_flag", *config.FEATURE_CANDIDATES)


def cohort_summary(spark: SparkSession, base: str) -> DataFrame:
    raw = inputs.loan_book(spark, base)
    cohort = loan_rows(raw, ["id", vintage_of().alias("vintage"), "term"], where=sample.cohort_condition())
    return sample.cohort_summary(cohort)


def split_summary(spark: SparkSession, base: str) -> DataFrame:
    return sample.split_summary(inputs.published_sample(spark, base))


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return sample.missing_profile(inputs.published_sample(spark, base, check=False))


def _caps(spark: SparkSession, base: str) -> dict:
    return prepare.caps_dict(prepare.fit_caps(inputs.train_split(spark, base)))


def fit_caps(spark: SparkSession, base: str) -> DataFrame:
    return prepare.fit_caps(inputs.train_split(spark, base))


def approx_fit_caps(spark: SparkSession, base: str) -> DataFrame:
    return prepare.approx_fit_caps(inputs.train_split(spark, base))


def cap_outliers(spark: SparkSession, base: str) -> DataFrame:
    df = inputs.published_sample(spark, base, check=False)
    capped = prepare.cap_outliers(df, _caps(spark, base))
    return capped.select("id", "split", "bad_flag", *config.FEATURE_CANDIDATES)


def capping_report(spark: SparkSession, base: str) -> DataFrame:
    df = inputs.published_sample(spark, base, check=False)
    return prepare.capping_report(df, _caps(spark, base))


def clean_text_column(spark: SparkSession, base: str) -> DataFrame:
    from scorecraft.functions import clean_text
    return loan_rows(inputs.loan_book(spark, base), ["id", clean_text("emp_title").alias("title_clean")])


def _titled(df: DataFrame) -> DataFrame:
    return text.with_clean_title(df)


def top_categories(spark: SparkSession, base: str, k: int = config.TOP_TITLES) -> DataFrame:
    return text.top_categories(_titled(inputs.train_split(spark, base)), k=k)


def _categorized(spark: SparkSession, base: str, k: int = config.TOP_TITLES) -> DataFrame:
    df = _titled(inputs.published_sample(spark, base, check=False))
    top = text.top_list(text.top_categories(df.where(F.col("split") == "train"), k=k))
    return text.categorize_text(df, top)


def categorize_text(spark: SparkSession, base: str) -> DataFrame:
    return _categorized(spark, base).select("id", "split", "title_category")


def text_woe_table(spark: SparkSession, base: str) -> DataFrame:
    from scorecraft.operators.woe import category_woe_table
    train = _categorized(spark, base).where(F.col("split") == "train")
    return category_woe_table(train, "title_category")


def background_sample(spark: SparkSession, base: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of train loans with the scorecard inputs, written as Parquet."""
    from scorecraft.operators.sampling import background_sample as draw
    cols = ["id", "fico_range_low", "annual_inc", "dti", "home_ownership", "revol_util",
            "inq_last_6mths", "purpose"]
    picked = draw(inputs.train_split(spark, base).select(*cols), n=n, seed=seed)
    out = job_dir(spark, f"background_sample_{n}_{seed}", inputs.fingerprint(spark, base, ["loan_book"]))
    return spark.read.parquet(publish_parquet(picked, out)).select(*cols)



# Reference SQL of the jobs above.
NORMALIZE_LOANS_SQL = f"""WITH {LOANS_CTE}
SELECT id, issue_month, vintage, last_pymnt_month, term_months, int_rate_pct, revol_util_pct FROM norm"""

FILTER_COHORT_SQL = f"""WITH {LOANS_CTE}
SELECT id, vintage, term_months, loan_status FROM cohort"""

DROP_LEAKY_COLUMNS_SQL = f"""WITH {LOANS_CTE}
SELECT id, loan_amnt, emp_title, emp_length, home_ownership, annual_inc, verification_status, purpose, dti,
       delinq_2yrs, fico_range_low, fico_range_high, inq_last_6mths, open_acc, pub_rec, revol_bal, revol_util,
       total_acc, addr_state FROM loans"""

LABEL_OUTCOMES_SQL = f"""WITH {LOANS_CTE}
SELECT id, loan_status, CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1 ELSE 0 END AS bad_flag
FROM loans WHERE loan_status IN ('Charged Off', 'Default', 'Fully Paid')"""

ASSIGN_SPLITS_SQL = f"""WITH {LOANS_CTE}
SELECT id, vintage, split, bad_flag FROM lab"""

PERFORMANCE_WINDOW_SQL = f"""WITH {LOANS_CTE}
SELECT id, CAST(12 * (year(last_pymnt_month) - year(issue_month)) + month(last_pymnt_month)
                - month(issue_month) AS INTEGER) AS months FROM norm"""

VINTAGE_DEFAULT_CURVES_SQL = f"""WITH {LOANS_CTE},
snap AS (SELECT max(last_pymnt_month) AS s FROM norm),
l AS (SELECT vintage, term_months, CASE WHEN loan_status IN ('Charged Off', 'Default') THEN greatest(COALESCE(
             12 * (year(last_pymnt_month) - vintage) + month(last_pymnt_month) - month(issue_month), 0), 0) END AS m
      FROM norm WHERE vintage IS NOT NULL AND term_months IS NOT NULL),
g AS (SELECT vintage, term_months, count(*) AS n_loans, list(m) FILTER (m IS NOT NULL) AS defaults,
             least(term_months, 12 * (year(any_value(s)) - vintage) + month(any_value(s)) - 12) AS until
      FROM l, snap GROUP BY vintage, term_months),
r AS (SELECT *, unnest(range(0, until + 1)) AS month FROM g)
SELECT vintage, term_months, CAST(month AS INTEGER) AS month, n_loans,
       COALESCE(len(list_filter(defaults, lambda x: x <= month)), 0) AS n_bad,
       COALESCE(len(list_filter(defaults, lambda x: x <= month)), 0) / n_loans AS bad_rate FROM r"""

BUILD_DEV_SAMPLE_SQL = f"""WITH {LOANS_CTE}
SELECT * FROM sample"""

INGEST_LOANS_SQL = f"""WITH {LOANS_CTE}
SELECT id, issue_d, term, loan_status, loan_amnt, int_rate, grade, sub_grade, emp_title, emp_length,
       home_ownership, annual_inc, verification_status, purpose, dti, delinq_2yrs, fico_range_low,
       fico_range_high, inq_last_6mths, open_acc, pub_rec, revol_bal, revol_util, total_acc, addr_state,
       recoveries, total_pymnt, last_pymnt_d, vintage FROM cohort"""

COHORT_SUMMARY_SQL = f"""WITH {LOANS_CTE},
terms AS (SELECT list_sort(list(DISTINCT term) FILTER (WHERE term IS NOT NULL)) AS term_values,
                 count(*) AS total_rows FROM cohort)
SELECT vintage, count(*) AS rows, any_value(total_rows) AS total_rows, any_value(term_values) AS term_values
FROM cohort, terms GROUP BY vintage"""

SPLIT_SUMMARY_SQL = f"""WITH {LOANS_CTE}
SELECT split, count(*) AS rows, avg(bad_flag) AS bad_rate FROM sample GROUP BY split"""

_FEATURE_NAMES = [c for c in config.FEATURE_CANDIDATES]
MISSING_PROFILE_SQL = f"""WITH {LOANS_CTE},
counts AS (SELECT count(*) AS n, {', '.join(f'count(*) FILTER (WHERE {c} IS NULL) AS m_{c}' for c in _FEATURE_NAMES)}
           FROM sample)
{' UNION ALL '.join(f"SELECT '{c}' AS variable, m_{c} AS n_missing, CASE WHEN n > 0 THEN m_{c} / n ELSE 0 END AS missing_rate FROM counts" for c in _FEATURE_NAMES)}"""

_CAPPED = list(config.CAPPED_FEATURES)
_CAPS_UNION = ' UNION ALL '.join(
    f"SELECT '{c}' AS variable, quantile_cont({c}, 0.01) AS lo, quantile_cont({c}, 0.99) AS hi FROM train"
    for c in _CAPPED)
FIT_CAPS_SQL = f"""WITH {LOANS_CTE}
{_CAPS_UNION}"""

_CAPS_CTE = f"""caps AS ({_CAPS_UNION}),
capped AS (
  SELECT s.id, s.split, s.bad_flag,
  {', '.join(f"(SELECT CASE WHEN s.{c} < lo THEN lo WHEN s.{c} > hi THEN hi ELSE s.{c} END FROM caps WHERE variable = '{c}') AS {c}" for c in _CAPPED)}
  FROM sample s)"""

CAP_OUTLIERS_SQL = f"""WITH {LOANS_CTE}, {_CAPS_CTE}
SELECT c.id, c.split, c.bad_flag, c.loan_amnt, s.emp_title, s.emp_length, s.home_ownership, c.annual_inc,
       s.verification_status, s.purpose, c.dti, s.delinq_2yrs, c.fico_range_low, c.fico_range_high,
       s.inq_last_6mths, c.open_acc, s.pub_rec, c.revol_bal, c.revol_util, c.total_acc, s.addr_state
FROM capped c JOIN sample s ON c.id = s.id"""

CAPPING_REPORT_SQL = f"""WITH {LOANS_CTE}, {_CAPS_CTE}
{' UNION ALL '.join(f"SELECT '{c}' AS variable, 'before' AS stage, min({c}) AS min, max({c}) AS max, avg({c}) AS mean, count(*) FILTER (WHERE {c} IS NULL) AS n_missing FROM sample UNION ALL SELECT '{c}', 'after', min({c}), max({c}), avg({c}), count(*) FILTER (WHERE {c} IS NULL) FROM capped" for c in _CAPPED)}"""

_CLEAN = "NULLIF(trim(regexp_replace(lower(emp_title), '[^a-z0-9]+', ' ', 'g')), '')"
CLEAN_TEXT_COLUMN_SQL = f"""WITH {LOANS_CTE}
SELECT id, {_CLEAN} AS title_clean FROM loans"""

_TOP_CTE = f"""titled AS (SELECT *, {_CLEAN} AS title_clean FROM sample),
top AS (SELECT title_clean AS title, count(*) AS n FROM titled WHERE split = 'train' AND title_clean IS NOT NULL
        GROUP BY title_clean ORDER BY n DESC, title_clean LIMIT 20),
categorized AS (SELECT t.*, CASE WHEN t.title_clean IS NULL THEN 'MISSING'
                                 WHEN t.title_clean IN (SELECT title FROM top) THEN t.title_clean ELSE 'OTHER' END
                         AS title_category FROM titled t)"""

TOP_CATEGORIES_SQL = f"""WITH {LOANS_CTE}, {_TOP_CTE}
SELECT title, n, CAST(row_number() OVER (ORDER BY n DESC, title) AS INTEGER) AS rank FROM top"""

CATEGORIZE_TEXT_SQL = f"""WITH {LOANS_CTE}, {_TOP_CTE}
SELECT id, split, title_category FROM categorized"""

TEXT_WOE_TABLE_SQL = f"""WITH {LOANS_CTE}, {_TOP_CTE},
c AS (SELECT title_category, count(*) AS n, CAST(sum(bad_flag) AS BIGINT) AS n_bad,
             CAST(count(*) - sum(bad_flag) AS BIGINT) AS n_good
      FROM categorized WHERE split = 'train' GROUP BY title_category),
t AS (SELECT sum(n_bad) AS B, sum(n_good) AS G FROM c)
SELECT title_category, n, n_bad, n_good,
       CASE WHEN n_good > 0 AND n_bad > 0 THEN ln((n_good / G) / (n_bad / B)) ELSE 0 END AS woe,
       CASE WHEN n_good > 0 AND n_bad > 0 THEN (n_good / G - n_bad / B) * ln((n_good / G) / (n_bad / B)) ELSE 0 END AS iv
FROM c, t"""
