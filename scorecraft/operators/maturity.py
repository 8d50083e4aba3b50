"""How defaults of a loan book build up with the months that loans are on book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.functions import month_start, term_months
from scorecraft.operators.sample import bad_flag_of, loan_rows, vintage_of


def default_months(raw: DataFrame) -> DataFrame:
    """Loans per vintage, term and month of default (NULL for loans that did not default), with their latest payment month.

    A bad loan defaults in the month of its last payment; without one, or with one before its issue, in month 0.
    """
    issue, last = month_start("issue_d"), month_start("last_pymnt_d")
    months = (F.year(last) - F.year(issue)) * 12 + F.month(last) - F.month(issue)
    defaulted = F.when(F.coalesce(bad_flag_of() == 1, F.lit(False)), F.greatest(F.coalesce(months, F.lit(0)), F.lit(0)))
    loans = loan_rows(raw, ["id", vintage_of().alias("vintage"), term_months("term").alias("term_months"), defaulted.cast("int").alias("month"), last.alias("last")])
    return loans.groupBy("vintage", "term_months", "month").agg(F.count("*").alias("n"), F.max("last").alias("last"))


def default_curves(raw: DataFrame) -> DataFrame:
    """Cumulative default rate per vintage, term and month on book.

    The snapshot is the latest payment month of the whole book. Curves end at the term, or where a loan
    issued in December of the vintage stands at the snapshot, so that every loan has been watched for
    all months shown. Unfinished loans count among the loans throughout.
    """
    counts = default_months(raw)
    everything, curve = Window.partitionBy(F.lit(1)), Window.partitionBy("vintage", "term_months")
    snapshot = F.max("last").over(everything)
    watched = (F.year(snapshot) - F.col("vintage")) * 12 + F.month(snapshot) - 12
    counts = counts.select("*", watched.alias("watched")).where(F.col("vintage").isNotNull() & F.col("term_months").isNotNull())
    loans = (counts.groupBy("vintage", "term_months").agg(F.sum("n").alias("n_loans"), F.least("term_months", F.max("watched")).alias("until"))
             .where(F.col("until") >= 0))
    months = loans.select("vintage", "term_months", "n_loans", F.explode(F.sequence(F.lit(0), "until")).alias("month"))
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(curve.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return (months.join(counts.select("vintage", "term_months", "month", "n"), ["vintage", "term_months", "month"], "left")
            .select("vintage", "term_months", "month", "n_loans", so_far.alias("n_bad"))
            .withColumn("bad_rate", F.col("n_bad") / F.col("n_loans")))
