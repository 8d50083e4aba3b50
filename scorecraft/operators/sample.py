"""From the raw loan export to the leakage-free development sample.

Every function here is a narrow projection or filter over the export plus one
de-duplicating aggregate. Filters are applied before the aggregate (copies of a
loan are identical, so filtering commutes with de-duplication), which keeps
both the scan and the shuffle down to the cohort's rows and columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.functions import all_digits, month_start, parse_percent, term_months


def loan_rows(raw: DataFrame, columns=None, where: Column | None = None) -> DataFrame:
    """One row per loan id of a raw export.

    Summary lines (non-numeric id) are dropped. Rows repeating an id are copies,
    so a hash `distinct` over the selected columns (which include `id`) leaves
    exactly one row per loan; map-side partial aggregation collapses copies,
    including a hot id, before the shuffle.
    """
    df = raw.where(all_digits("id"))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def vintage_of(issue_d="issue_d") -> Column:
    return F.year(month_start(issue_d)).cast("int")


def cohort_condition(first: int = config.COHORT_FIRST_VINTAGE,
                     last: int = config.COHORT_LAST_VINTAGE,
                     term: int = config.COHORT_TERM_MONTHS) -> Column:
    """True for loans of vintages first..last with the given term; NULL in either fails."""
    v = vintage_of("issue_d")
    return F.coalesce(v.between(first, last) & (term_months("term") == term), F.lit(False))


def bad_flag_of(status="loan_status", bad=config.BAD_STATUSES, good=config.GOOD_STATUSES) -> Column:
    """1 for an exact bad status, 0 for an exact good one, NULL for anything else."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s.isin(*bad), F.lit(1)).when(s.isin(*good), F.lit(0)).cast("int")


def split_of(vintage="vintage", split_map: dict = config.SPLIT_OF_VINTAGE) -> Column:
    """The split of a vintage; a vintage outside the map stops the job."""
    v = F.col(vintage) if isinstance(vintage, str) else vintage
    expr = None
    for name in dict.fromkeys(split_map.values()):
        years = [y for y, s in split_map.items() if s == name]
        expr = F.when(v.isin(*years), F.lit(name)) if expr is None else expr.when(v.isin(*years), F.lit(name))
    return expr.otherwise(F.raise_error(F.concat(F.lit("no split for vintage "),
                                                 F.coalesce(v.cast("string"), F.lit("NULL")))))


def normalize_loans(raw: DataFrame) -> DataFrame:
    """Typed loan fields: issue and payment months, vintage, term months, rates as numbers."""
    issue = month_start("issue_d")
    return loan_rows(raw, [
        "id",
        issue.alias("issue_month"),
        F.year(issue).cast("int").alias("vintage"),
        month_start("last_pymnt_d").alias("last_pymnt_month"),
        term_months("term").alias("term_months"),
        parse_percent("int_rate").alias("int_rate_pct"),
        parse_percent("revol_util").alias("revol_util_pct"),
    ])


def filter_cohort(raw: DataFrame, **cohort) -> DataFrame:
    """Loans of the development cohort with their vintage and term; status unchanged."""
    return loan_rows(raw, [
        "id", vintage_of().alias("vintage"), term_months("term").alias("term_months"), "loan_status",
    ], where=cohort_condition(**cohort))


def label_outcomes(raw: DataFrame) -> DataFrame:
    """Loans with a binary outcome; other statuses are dropped."""
    flag = bad_flag_of()
    return loan_rows(raw, ["id", "loan_status", flag.alias("bad_flag")], where=flag.isNotNull())


def performance_window(raw: DataFrame) -> DataFrame:
    """Calendar months from issue to last payment; NULL when either month is malformed."""
    issue, last = month_start("issue_d"), month_start("last_pymnt_d")
    months = ((F.year(last) - F.year(issue)) * 12 + (F.month(last) - F.month(issue))).cast("int")
    return loan_rows(raw, ["id", months.alias("months")])


def drop_leaky_columns(raw: DataFrame) -> DataFrame:
    """Feature candidates only: id and the application-time fields, values unchanged."""
    return loan_rows(raw, ["id", *config.FEATURE_CANDIDATES])


def labelled_cohort(raw: DataFrame, extra=(), **cohort) -> DataFrame:
    """Labelled cohort loans with vintage, split and bad_flag, plus `extra` columns."""
    flag = bad_flag_of()
    return loan_rows(raw, [
        "id", vintage_of().alias("vintage"), split_of(vintage_of()).alias("split"),
        flag.alias("bad_flag"), *extra,
    ], where=cohort_condition(**cohort) & flag.isNotNull())


def assign_splits(raw: DataFrame, **cohort) -> DataFrame:
    """Labelled cohort loans with their split (train 2012-13, valid 2014, oot 2015)."""
    return labelled_cohort(raw, **cohort)


def sample_features() -> list:
    """The 18 application-time features, revol_util parsed to a number."""
    return [parse_percent("revol_util").alias("revol_util") if c == "revol_util" else F.col(c)
            for c in config.FEATURE_CANDIDATES]


def dev_sample(raw: DataFrame, **cohort) -> DataFrame:
    """The leakage-free development sample: labelled cohort, split and the 18 features."""
    return labelled_cohort(raw, extra=sample_features(), **cohort)


def check_splits(sample: DataFrame, splits=config.SPLITS) -> dict:
    """Row count per split; fails when a split is empty. One small aggregate."""
    counts = {r["split"]: r["n"] for r in sample.groupBy("split").agg(F.count("*").alias("n")).collect()}
    empty = [s for s in splits if not counts.get(s)]
    if empty:
        raise ValueError(f"empty split(s): {', '.join(empty)}")
    return counts


def cohort_summary(cohort: DataFrame, term_col: str = "term") -> DataFrame:
    """Loans per vintage, the cohort total and the sorted distinct raw term texts.

    Aggregates to (vintage, term) first; the totals and the term list are then
    windows over that small table, with no join.
    """
    by_term = cohort.groupBy("vintage", term_col).agg(F.count("*").alias("n"))
    everything = by_term.withColumn("_all", F.lit(1))
    from pyspark.sql import Window
    all_rows = Window.partitionBy("_all")
    return (everything
            .withColumn("total_rows", F.sum("n").over(all_rows))
            .withColumn("term_values", F.sort_array(F.collect_set(term_col).over(all_rows)))
            .groupBy("vintage")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.first("total_rows").cast("long").alias("total_rows"),
                 F.first("term_values").alias("term_values")))


def split_summary(sample: DataFrame) -> DataFrame:
    """Rows and bad rate per split."""
    return sample.groupBy("split").agg(F.count("*").alias("rows"),
                                       F.avg("bad_flag").cast("double").alias("bad_rate"))


def missing_profile(sample: DataFrame, columns=config.FEATURE_CANDIDATES) -> DataFrame:
    """Missing count and rate per column, in one pass; the rate is 0 on an empty table."""
    aggs = [F.count("*").alias("_n")] + [F.count_if(F.col(c).isNull()).alias(f"_m{i}")
                                         for i, c in enumerate(columns)]
    wide = sample.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"_m{i}").alias("n_missing"))
                      for i, c in enumerate(columns)])
    return (wide.select("_n", F.inline(cells))
            .select("variable", F.col("n_missing").cast("long").alias("n_missing"),
                    F.when(F.col("_n") > 0, F.col("n_missing") / F.col("_n"))
                    .otherwise(F.lit(0.0)).alias("missing_rate")))
