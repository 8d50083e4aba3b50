"""Free-text job titles as a categorical feature: clean, keep the k most
frequent train titles, map the rest to OTHER and absent titles to MISSING."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.functions import clean_text
from scorecraft.sources.deployed import collect_bounded


def top_categories(train: DataFrame, column: str = "title_clean", k: int = config.TOP_TITLES) -> DataFrame:
    """The k most frequent non-NULL values, ties by value in code-point order.

    A distributed top-k: counts are a hash aggregate, the k best rows are taken
    per partition and merged.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    spark = train.sparkSession
    if k == 0:
        return spark.createDataFrame([], "title string, n long, rank int")
    counts = (train.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), F.col(column)).limit(k))
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("n"), F.col(column))
    return counts.select(F.col(column).alias("title"), F.col("n").cast("long").alias("n"),
                         F.row_number().over(order).cast("int").alias("rank"))


def top_list(top: DataFrame) -> list:
    """The top values as a list, failing if it holds NULL or a marker category."""
    values = [r["title"] for r in collect_bounded(top, what="top categories")]
    bad = [v for v in values if v is None or v in (config.OTHER_CATEGORY, config.MISSING_CATEGORY)]
    if bad:
        raise ValueError(f"top list holds a reserved value: {bad[0]!r}")
    return values


def categorize_text(df: DataFrame, top: list, column: str = "title_clean",
                    out: str = "title_category") -> DataFrame:
    """The cleaned value when among the top values, OTHER otherwise, MISSING when NULL."""
    c = F.col(column)
    keep = c.isin(*top) if top else F.lit(False)
    return df.withColumn(out, F.when(c.isNull(), F.lit(config.MISSING_CATEGORY))
                         .when(keep, c).otherwise(F.lit(config.OTHER_CATEGORY)))


def with_clean_title(df: DataFrame, source: str = "emp_title", out: str = "title_clean") -> DataFrame:
    return df.withColumn(out, clean_text(source))
