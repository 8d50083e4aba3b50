"""Risk grades: fitting a grade scale, merging it to a monotone one, and
summarising scored populations per grade.

Bands are (lo, hi] with open outer ends: a score on an edge goes to the lower
band, i.e. the larger grade number; grade 1 holds the highest scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.operators.quantiles import percentile_arrays
from scorecraft.sources.deployed import GradeScales, collect_bounded


def assign_grades(df: DataFrame, scales: GradeScales, score: str = "score",
                  model_type: str = "model_type") -> DataFrame:
    return df.withColumn("grade", scales.grade(score, model_type))


def grade_probs(n_grades: int = config.N_GRADES) -> list:
    return [i / n_grades for i in range(n_grades + 1)]


def fit_grade_edges(scores: DataFrame, score: str = "score", n_grades: int = config.N_GRADES,
                    keys=()) -> DataFrame:
    """Distinct equal-frequency percentiles of the scores; fails with fewer than two edges."""
    arr = percentile_arrays(scores, score, grade_probs(n_grades), keys, name="_e")
    edges = F.array_distinct("_e")
    fitted = arr.select(*keys, edges.alias("edges"), (F.size(edges) - 1).cast("int").alias("n_grades"))
    return _at_least_two_edges(fitted, empty=scores.sparkSession.range(1).select(
        F.lit(None).cast("array<double>").alias("edges"), F.lit(-1).alias("n_grades")) if not keys else None)


def _at_least_two_edges(fitted: DataFrame, empty: DataFrame | None = None) -> DataFrame:
    """Fail when a scale has fewer than two distinct edges (also when there are no scores)."""
    from scorecraft.operators.policy import guard
    if empty is not None:
        fitted = fitted.unionByName(empty).orderBy(F.desc("n_grades")).limit(1)
    return guard(fitted, F.coalesce(F.col("n_grades"), F.lit(-1)) < 1, "fewer than two distinct grade edges")


def approx_grade_edges(scores: DataFrame, score: str = "score", n_grades: int = config.N_GRADES,
                       relative_error: float = 1e-4) -> DataFrame:
    """Grade edges from one quantile sketch (rank error relative_error * n), with the
    exact minimum and maximum as the outer edges. For very large inputs."""
    import math
    inner = grade_probs(n_grades)[1:-1]
    s = F.col(score).cast("double")
    agg = scores.where(s.isNotNull()).agg(
        F.min(s).alias("_min"), F.max(s).alias("_max"),
        F.percentile_approx(s, inner, int(math.ceil(1.0 / relative_error))).alias("_q"))
    edges = F.array_distinct(F.concat(F.array("_min"), "_q", F.array("_max")))
    fitted = agg.select(edges.alias("edges"), (F.coalesce(F.size(edges), F.lit(0)) - 1).cast("int").alias("n_grades"))
    return _at_least_two_edges(fitted)


def merge_monotone(edges: list, counts: dict) -> list:
    """Merge neighbouring bins until the bad rate falls as the score rises.

    `counts` maps the ascending bin index (0 = lowest scores) to (n, n_bad).
    First each empty bin merges into its next higher bin (the top bin downward);
    then, repeatedly, the first pair whose higher-score bin has a strictly
    greater bad rate is merged. Returns (lo, hi, n, n_bad) ascending; lo and hi
    are None at the open ends.
    """
    k = len(edges)
    bins = []
    for j in range(k - 1):
        lo = edges[j] if j > 0 else None
        hi = edges[j + 1] if j < k - 2 else None
        n, nb = counts.get(j, (0, 0))
        bins.append([lo, hi, n, nb])

    def merge(i):  # merge bin i with bin i + 1
        a, b = bins[i], bins[i + 1]
        bins[i:i + 2] = [[a[0], b[1], a[2] + b[2], a[3] + b[3]]]

    while len(bins) > 1:
        empty = next((i for i, b in enumerate(bins) if b[2] == 0), None)
        if empty is None:
            break
        merge(empty if empty < len(bins) - 1 else empty - 1)
    while len(bins) > 1:
        rising = next((i for i in range(len(bins) - 1)
                       if bins[i + 1][3] / bins[i + 1][2] > bins[i][3] / bins[i][2]), None)
        if rising is None:
            break
        merge(rising)
    return bins


def monotone_grades(scored: DataFrame, edges: list, score: str = "score",
                    label: str = "bad_flag") -> DataFrame:
    """Final merged grades of a scale, fitted on scored rows with an outcome.

    The rows are counted per starting bin on Spark; the merge runs on the k
    bin counts, bounded by the size of the scale.
    """
    spark = scored.sparkSession
    k = len(edges)
    bin_index = F.lit(k - 1) - GradeScales.grade_of(score, edges)
    counts = {r["b"]: (r["n"], r["n_bad"]) for r in collect_bounded(
        scored.where(F.col(score).isNotNull()).groupBy(bin_index.alias("b"))
        .agg(F.count("*").alias("n"), F.sum(label).alias("n_bad")), what="grade bins")}
    bins = merge_monotone(edges, counts)
    m = len(bins)
    rows = [(m - i, lo, hi, int(n), int(nb), (nb / n) if n else None)
            for i, (lo, hi, n, nb) in enumerate(bins)]
    return spark.createDataFrame(rows, "grade int, lo double, hi double, n long, n_bad long, "
                                       "bad_rate double").orderBy("grade")


def grade_bands(spark, scales: GradeScales) -> DataFrame:
    """Every grade of every scale with its score range; open outer bounds are NULL."""
    rows = []
    for model_type, e in scales.edges.items():
        k = len(e)
        for g in range(1, k):
            lo = e[k - 1 - g] if g < k - 1 else None
            hi = e[k - g] if g > 1 else None
            rows.append((model_type, g, lo, hi))
    return spark.createDataFrame(rows, "model_type string, grade int, score_lo double, score_hi double")


def grade_table(scored: DataFrame, scales: GradeScales, split: str = "oot") -> DataFrame:
    """Score range, count and bad rate (4 dp) of every grade of each model's scale
    on one split; empty grades have n 0 and a NULL bad rate."""
    counts = (scored.where(F.col("split") == split)
              .groupBy("model_type", "grade")
              .agg(F.count("*").alias("n"), F.avg("bad_flag").alias("_rate")))
    return (grade_bands(scored.sparkSession, scales).join(counts, ["model_type", "grade"], "left")
            .select("model_type", "grade", "score_lo", "score_hi",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.round("_rate", 4).alias("bad_rate")))


def grade_monotonicity(table: DataFrame) -> DataFrame:
    """Whether the bad rate never falls as the grade number rises; empty grades skipped."""
    used = table.where(F.col("bad_rate").isNotNull())
    w = Window.partitionBy("model_type").orderBy("grade")
    steps = used.withColumn("_prev", F.lag("bad_rate").over(w))
    models = table.select("model_type").distinct()
    verdict = steps.groupBy("model_type").agg(
        F.coalesce(F.bool_and(F.col("_prev").isNull() | (F.col("bad_rate") >= F.col("_prev"))),
                   F.lit(True)).alias("monotone"),
        F.count("*").cast("int").alias("n_grades_used"))
    return (models.join(verdict, "model_type", "left")
            .select("model_type", F.coalesce("monotone", F.lit(True)).alias("monotone"),
                    F.coalesce("n_grades_used", F.lit(0)).cast("int").alias("n_grades_used")))


def grade_distribution(scored: DataFrame, key: str = "request_id") -> DataFrame:
    """Distinct keys per grade, only grades that occur."""
    return (scored.where(F.col("grade").isNotNull())
            .groupBy("grade").agg(F.countDistinct(key).cast("long").alias("n")))
