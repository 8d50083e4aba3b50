"""Lending policy on the scored history: cutoffs, swap sets, profit and hard rules.

Approve when score >= cutoff. A rate over no rows is NULL, never 0. Curves
over a 101-point grid are computed in one pass: each loan is counted in the
highest grid cell it still passes, and a descending running sum over the
101 cells per model gives every point at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.functions import parse_percent
from scorecraft.operators.sample import loan_rows, vintage_of
from scorecraft.sources.deployed import collect_bounded



def _fail_if(cond: Column, message: str, value: Column) -> Column:
    return F.when(cond, F.raise_error(F.lit(message))).otherwise(value)


def guard(df: DataFrame, cond: Column, message: str) -> DataFrame:
    """Stop the job when `cond` holds on any row. A filter, unlike a column,
    is never pruned away, so the check runs whatever the caller selects."""
    return df.where(F.when(cond, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def select_population(scored: DataFrame, model_type: str | None = "champion",
                      vintage=2015) -> DataFrame:
    """Rows of one model and vintage ('all' keeps every vintage; None every model).

    Fails if no row remains (one limit-1 probe) or a kept row lacks a score or label.
    """
    df = scored
    if model_type is not None:
        df = df.where(F.col("model_type") == model_type)
    if vintage != "all":
        df = df.where(F.col("vintage") == int(vintage))
    if not df.limit(1).collect():
        raise ValueError(f"no scored rows for model {model_type!r}, vintage {vintage!r}")
    bad = F.col("score").isNull() | F.col("bad_flag").isNull()
    return guard(df, bad, "scored row without score or label")


def cutoff_lookup(population: DataFrame, cutoff: float = config.DEFAULT_CUTOFF,
                  keys=("model_type",)) -> DataFrame:
    """Approval rate and count, approved and rejected bad rates at one cutoff."""
    ok = F.col("score") >= F.lit(cutoff)
    return population.groupBy(*keys).agg(
        F.lit(float(cutoff)).alias("cutoff"),
        (F.count_if(ok) / F.count("*")).alias("approval_rate"),
        F.avg(F.when(ok, F.col("bad_flag"))).alias("bad_rate"),
        F.avg(F.when(~ok, F.col("bad_flag"))).alias("bad_rate_rejected"),
        F.count_if(ok).cast("long").alias("approved_count"))


def _grid_cutoff(i, s0, s1, points: int) -> Column:
    last = points - 1
    return F.when(i >= last, s1).otherwise(s0 + i * (s1 - s0) / F.lit(last))


def grid_cells(population: DataFrame, keys=("model_type",), points: int = config.GRID_POINTS,
               sums: dict | None = None, scored: DataFrame | None = None) -> DataFrame:
    """Rows per (keys, grid_index, cutoff) of an even grid from the lowest to the highest
    score (the last point is the maximum itself), with the approved count, approved
    bads and approved `sums` at every point, plus population totals.

    `scored` are the same rows before columns were joined to them; the score range is taken from there,
    so that the join runs once."""
    keys = list(keys)
    sums = sums or {}
    last = points - 1
    spark = population.sparkSession
    spans = (population if scored is None else scored).groupBy(*keys).agg(
        F.min("score").alias("_s0"), F.max("score").alias("_s1"), F.count("*").alias("_pop_n"), F.sum("bad_flag").alias("_pop_bad"))
    # One row per group (model): kept as a small local relation so the
    # population is scanned once more only, to count the grid cells.
    span = spark.createDataFrame(collect_bounded(spans, what="score spans"), spans.schema)
    s0, s1, s = F.col("_s0"), F.col("_s1"), F.col("score")
    guess = F.when(s1 > s0, F.floor((s - s0) / (s1 - s0) * last)).otherwise(F.lit(last)).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(last))
    up = F.least(F.col("_c0") + 1, F.lit(last))
    cell = (F.when((F.col("_c0") < last) & (_grid_cutoff(up, s0, s1, points) <= s), up)
            .when(_grid_cutoff(F.col("_c0"), s0, s1, points) > s, F.col("_c0") - 1)
            .otherwise(F.col("_c0")))
    counted = (population.join(span.select(*keys, "_s0", "_s1"), keys)
               .withColumn("_c0", guess).withColumn("_cell", cell)
               .groupBy(*keys, "_cell")
               .agg(F.count("*").alias("_n"), F.sum("bad_flag").alias("_nb"),
                    *[F.sum(c).alias(f"_sum_{name}") for name, c in sums.items()],
                    *[F.count_if(c.isNull()).alias(f"_null_{name}") for name, c in sums.items()]))
    grid = span.select(*keys, "_s0", "_s1", "_pop_n", "_pop_bad",
                       F.explode(F.sequence(F.lit(0), F.lit(last))).alias("grid_index"))
    grid = grid.withColumn("cutoff", _grid_cutoff(F.col("grid_index"), s0, s1, points))
    down = Window.partitionBy(*keys).orderBy(F.desc("grid_index")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    joined = grid.join(counted.withColumnRenamed("_cell", "grid_index"), [*keys, "grid_index"], "left")
    out = joined.select(
        *keys, F.col("grid_index").cast("int").alias("grid_index"), "cutoff", "_pop_n", "_pop_bad",
        F.coalesce(F.sum("_n").over(down), F.lit(0)).cast("long").alias("approved_count"),
        F.coalesce(F.sum("_nb").over(down), F.lit(0)).alias("_approved_bad"),
        *[F.sum(f"_sum_{name}").over(down).alias(f"approved_{name}") for name in sums],
        *[F.coalesce(F.sum(f"_null_{name}").over(whole), F.lit(0)).alias(f"_nulls_{name}")
          for name in sums])
    return out


def cutoff_curve(population: DataFrame, keys=("model_type",),
                 points: int = config.GRID_POINTS) -> DataFrame:
    """cutoff_lookup at every point of the even grid over the population's score range."""
    keys = list(keys)
    g = grid_cells(population, keys, points)
    approved, n, nb = F.col("approved_count"), F.col("_pop_n"), F.col("_pop_bad")
    return g.select(*keys, "grid_index", "cutoff",
                    (approved / n).alias("approval_rate"),
                    F.when(approved > 0, F.col("_approved_bad") / approved).alias("bad_rate"),
                    F.when(n - approved > 0, (nb - F.col("_approved_bad")) / (n - approved))
                    .alias("bad_rate_rejected"),
                    "approved_count")


def swap_set(scored: DataFrame, cutoff: float = config.DEFAULT_CUTOFF,
             champion: str = "champion", challenger: str = "challenger") -> DataFrame:
    """Count and bad rate of applicants approved by both models, neither, only the
    challenger (swap_in) or only the champion (swap_out). Applicants scored by one
    model are dropped; all four segments are always returned.

    Fails if either model has no rows, on a NULL score or label, an applicant scored twice by one model, or
    two models disagreeing on an applicant's outcome. The checks travel with the
    segment counts into a full join with the segment names, so no optimisation
    can drop them, whatever the caller selects.
    """
    spark = scored.sparkSession
    s, y, m = F.col("score"), F.col("bad_flag"), F.col("model_type")
    absent = [x for x in (champion, challenger) if not scored.where(m == x).limit(1).collect()]
    if absent:
        raise ValueError(f"no scored rows for {' and '.join(absent)}")
    per = (scored.where(m.isin(champion, challenger))
           .groupBy("applicant_id")
           .agg(F.count_if(m == champion).alias("_nc"), F.count_if(m == challenger).alias("_nh"),
                F.max(F.when(m == champion, s)).alias("_sc"), F.max(F.when(m == challenger, s)).alias("_sh"),
                F.min(y).alias("_ymin"), F.max(y).alias("_ymax"),
                F.count_if(s.isNull() | y.isNull()).alias("_nulls")))
    both = (F.col("_nc") > 0) & (F.col("_nh") > 0)
    ca, ha = F.col("_sc") >= cutoff, F.col("_sh") >= cutoff
    segment = F.when(both, F.when(ca & ha, "stable_approved").when(~ca & ~ha, "stable_rejected")
                     .when(ha, "swap_in").otherwise("swap_out"))
    counts = per.groupBy(segment.alias("segment")).agg(
        F.count_if(both).alias("n"), F.avg(F.when(both, F.col("_ymax"))).alias("bad_rate"),
        F.max((F.col("_nulls") > 0).cast("int")).alias("_v_null"),
        F.max(((F.col("_nc") > 1) | (F.col("_nh") > 1)).cast("int")).alias("_v_dup"),
        F.max((F.col("_ymin") != F.col("_ymax")).cast("int")).alias("_v_label"))
    names = spark.createDataFrame([("swap_in",), ("swap_out",), ("stable_approved",), ("stable_rejected",)],
                                  "segment string")
    joined = names.join(counts, "segment", "full")
    joined = guard(joined, F.col("_v_null") > 0, "scored row without score or label")
    joined = guard(joined, F.col("_v_dup") > 0, "applicant scored twice by one model")
    joined = guard(joined, F.col("_v_label") > 0, "models disagree on the outcome")
    return joined.where(F.col("segment").isNotNull()).select(
        "segment", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "bad_rate")


ENRICH_COLUMNS = ("loan_amnt", "annual_inc", "dti", "delinq_2yrs", "inq_last_6mths", "pub_rec",
                  "revol_util")


def enrich_scored(scored: DataFrame, raw_loans: DataFrame, vintages=None) -> DataFrame:
    """Many-to-one match of each scored row to its loan, adding principal and rule inputs.

    Fails if a scored row has no loan. `vintages` (those of the scored rows)
    prunes the loan side before the shuffle.
    """
    cond = None
    if vintages is not None:
        cond = vintage_of().isin(*vintages)
    loans = loan_rows(raw_loans, [
        F.col("id").alias("applicant_id"), F.lit(True).alias("_matched"),
        *[parse_percent("revol_util").alias("revol_util") if c == "revol_util" else F.col(c)
          for c in ENRICH_COLUMNS]], where=cond)
    joined = scored.join(loans, "applicant_id", "left")
    return guard(joined, F.col("_matched").isNull(), "scored row without a loan").drop("_matched")


def loan_profit(loans: DataFrame) -> DataFrame:
    """Realised profit (payments + recoveries - principal) and return rate per loan.

    A NULL input gives NULL; a zero principal stops the job.
    """
    amt = F.col("loan_amnt")
    profit = F.col("total_pymnt") + F.col("recoveries") - amt
    checked = guard(loans, amt == 0, "loan with zero principal")
    return checked.withColumn("profit", profit).withColumn("return_rate", profit / amt)


def profit_curve(population: DataFrame, avg_loan_amnt: float = config.AVG_LOAN_AMOUNT,
                 keys=("model_type",), points: int = config.GRID_POINTS, scored: DataFrame | None = None) -> DataFrame:
    """Mean return and expected annual profit of approved loans at every grid point.

    expected_annual_profit = mean(return rate of approved) * avg_loan_amnt *
    approved count (the mean is unweighted); NULL when nobody is approved. Any
    NULL return rate in the population stops the job. `scored` as in grid_cells.
    """
    if not (0 < avg_loan_amnt <= 1e7):
        raise ValueError("avg_loan_amnt must lie in (0, 1e7]")
    keys = list(keys)
    g = grid_cells(population, keys, points, sums={"rr": F.col("return_rate")}, scored=scored)
    g = guard(g, F.col("_nulls_rr") > 0, "population has a NULL return rate")
    approved = F.col("approved_count")
    mean = F.when(approved > 0, F.col("approved_rr") / approved)
    return g.select(*keys, "grid_index", "cutoff", "approved_count",
                    (approved / F.col("_pop_n")).alias("approval_rate"),
                    mean.alias("mean_return"),
                    (mean * F.lit(float(avg_loan_amnt)) * approved).alias("expected_annual_profit"))


def optimal_cutoff(curve: DataFrame, keys=("model_type",)) -> DataFrame:
    """Grid point of greatest expected profit per model, the lowest index on ties.
    Fails for a model whose every point is NULL."""
    keys = list(keys)
    p = F.col("expected_annual_profit")
    point = F.struct("grid_index", "cutoff", "approval_rate", "expected_annual_profit")
    best = curve.groupBy(*keys).agg(
        F.max_by(F.when(p.isNotNull(), point), F.when(p.isNotNull(), F.struct(p, -F.col("grid_index"))))
        .alias("_b"))
    checked = guard(best, F.col("_b").isNull(), "no defined profit point")
    return checked.select(*keys, "_b.grid_index", "_b.cutoff", "_b.approval_rate", "_b.expected_annual_profit")


def profit_uplift(curve: DataFrame, optimum: DataFrame, current_cutoff: float = config.DEFAULT_CUTOFF,
                  keys=("model_type",), warn_distance: float = config.SNAP_WARNING_POINTS) -> DataFrame:
    """The current cutoff snapped to the nearest grid point (lower index on ties)
    against the most profitable point: approval (percentage points) and profit deltas."""
    keys = list(keys)
    c = F.lit(float(current_cutoff))
    point = F.struct("cutoff", "approval_rate", "expected_annual_profit")
    nearest = curve.groupBy(*keys).agg(
        F.min_by(point, F.struct(F.abs(F.col("cutoff") - c), "grid_index")).alias("_c"))
    joined = nearest.join(optimum.select(*keys, F.col("cutoff").alias("_oc"),
                                         F.col("approval_rate").alias("_oa"),
                                         F.col("expected_annual_profit").alias("_op")), keys)
    dist = F.abs(F.col("_c.cutoff") - c)
    return joined.select(
        *keys, c.alias("current_cutoff"), F.col("_c.cutoff").alias("snapped_cutoff"),
        dist.alias("snap_distance"), (dist > warn_distance).alias("snap_warning"),
        F.col("_oc").alias("optimal_cutoff"),
        F.round(F.lit(100.0) * (F.col("_oa") - F.col("_c.approval_rate")), 2).alias("approval_delta_pp"),
        F.round(F.col("_op") - F.col("_c.expected_annual_profit"), 2).alias("profit_delta"))


def rule_audit(population: DataFrame, rules, cutoff: float = config.DEFAULT_CUTOFF,
               redundant_overlap: float = 0.7, keep_multiple: float = 1.5) -> DataFrame:
    """Diagnose hard rules on an enriched, profit-bearing population, all in one scan.

    Per rule: loans excluded (NULL input excludes nobody), their bad rate, the
    share also rejected by the model (overlap), profit foregone on excluded good
    loans, and a verdict (first match wins): no_exclusions, redundant (overlap
    >= 0.7), no_bads (population bad rate 0), keep (bad rate >= 1.5 times the
    population's), else weak.
    """
    spark = population.sparkSession
    rules = list(rules)
    if not rules:
        return spark.createDataFrame([], "rule_id string, description string, n_excluded long, "
                                         "excluded_bad_rate double, overlap double, opportunity_loss double, "
                                         "population_bad_rate double, bad_rate_multiple double, verdict string")
    y, s, profit = F.col("bad_flag"), F.col("score"), F.col("profit")
    aggs = [F.avg(y).alias("_pop")]
    for i, r in enumerate(rules):
        ex = r.predicate()
        aggs += [F.count_if(ex).alias(f"_n{i}"), F.sum(F.when(ex, y)).alias(f"_b{i}"),
                 F.count_if(ex & (s < cutoff)).alias(f"_o{i}"),
                 F.sum(F.when(ex & (y == 0) & (profit > 0), profit)).alias(f"_p{i}")]
    wide = population.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.description).alias("description"),
                               F.col(f"_n{i}").cast("long").alias("n"), F.col(f"_b{i}").cast("double").alias("nb"),
                               F.col(f"_o{i}").cast("double").alias("no"),
                               F.col(f"_p{i}").cast("double").alias("pl"))
                      for i, r in enumerate(rules)])
    long = wide.select("_pop", F.inline(cells))
    n = F.col("n")
    rate = F.when(n > 0, F.col("nb") / n)
    overlap = F.when(n > 0, F.col("no") / n)
    pop = F.col("_pop")
    multiple = F.when(pop > 0, rate / pop)
    verdict = (F.when(n == 0, "no_exclusions").when(overlap >= redundant_overlap, "redundant")
               .when(pop == 0, "no_bads").when(multiple >= keep_multiple, "keep").otherwise("weak"))
    return long.select("rule_id", "description", n.alias("n_excluded"), rate.alias("excluded_bad_rate"),
                       overlap.alias("overlap"), F.coalesce("pl", F.lit(0.0)).alias("opportunity_loss"),
                       pop.alias("population_bad_rate"), multiple.alias("bad_rate_multiple"),
                       verdict.alias("verdict"))


def policy_waterfall(population: DataFrame, rules, cutoff: float = config.DEFAULT_CUTOFF) -> DataFrame:
    """What each step of the whole policy declines: the rules by id, then the score cutoff, then what is approved.

    A loan belongs to the first step that matches it; `n_only` counts the loans that no other step
    matches. One scan keeps, per loan, the list of steps that match, so both follow from one aggregate.
    Profit is payments plus recoveries minus principal, over loans that have all three. Steps without
    loans have rows too.
    """
    rules = sorted(rules, key=lambda r: r.rule_id)
    steps = [r.rule_id for r in rules] + ["cutoff", "approved"]
    hits = [r.predicate() for r in rules] + [F.col("score") < cutoff]
    matched = F.array_compact(F.array(*[F.when(hit, F.lit(i)) for i, hit in enumerate(hits, 1)]))
    loans = population.select("bad_flag", (F.col("total_pymnt") + F.col("recoveries") - F.col("loan_amnt")).alias("profit"), matched.alias("_hits"))
    counts = loans.groupBy(F.coalesce(F.get("_hits", F.lit(0)), F.lit(len(steps))).alias("step_no")).agg(
        F.count("*").alias("n"), F.avg("bad_flag").alias("bad_rate"), F.sum("profit").alias("profit"), F.count_if(F.size("_hits") <= 1).alias("n_only"))
    names = population.sparkSession.createDataFrame(list(enumerate(steps, 1)), "step_no int, step string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return names.join(counts, "step_no", "left").select("step_no", "step", count("n"), "bad_rate", "profit", count("n_only"))
