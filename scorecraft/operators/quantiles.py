"""Percentiles of grouped columns, exact and approximate.

Spark's `percentile` aggregate is exact but keeps every distinct value of a
group in one in-memory buffer, which does not survive a continuous variable at
cluster scale. `exact_percentiles` reaches the same interpolated values
without that buffer, by one method for groups of every size:

1. `percentile_approx` gives edges a little below and above each percentile.
   The edges cut a group into slices; each edge value is a slice of its own.
2. Rows are counted per slice, combined map-side, so the slices that hold the
   wanted ranks are known exactly, however good the sketch was.
3. Only the values of those slices are shuffled and sorted.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.sources.deployed import small_side
from scorecraft.sources.storage import publish_parquet, shared_dir

DEFAULT_RELATIVE_ERROR = 1e-4


def _keys(keys) -> list:
    return [keys] if isinstance(keys, str) else list(keys or [])


def _fixed(per_group: DataFrame) -> DataFrame:
    """A table of a few rows per group, worked out once: broadcast if small, else written to the shared folder."""
    side = small_side(per_group)
    if side is not per_group:
        return side
    spark = per_group.sparkSession
    return spark.read.parquet(publish_parquet(per_group, f"{shared_dir(spark)}/scorecraft/percentiles/{uuid.uuid4().hex}"))


def exact_percentiles(df: DataFrame, value, probs, keys=(),
                      relative_error: float = DEFAULT_RELATIVE_ERROR) -> DataFrame:
    """Exact percentiles of `value` per group, interpolated at p * (n - 1).

    Returns one row per group and p: keys..., p, value, n (non-NULL count).
    NULL values are ignored; groups without values do not appear.
    `relative_error` sets how narrow the sorted slices are, not the result.
    """
    keys = _keys(keys)
    probs = sorted({float(p) for p in probs})
    gk = keys or ["_g"]
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not keys:
        base = base.withColumn("_g", F.lit(0))
    margin = 2.0 * relative_error
    near = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-margin, margin)})
    edges = _fixed(base.groupBy(*gk).agg(F.array_sort(F.array_distinct(
        F.percentile_approx("_v", near, int(math.ceil(1.0 / relative_error))))).alias("_edges")))

    # Slice 2i lies between two edges, slice 2i + 1 is the edge value i itself.
    sliced = base.join(edges, gk).withColumn("_i", F.size(F.filter("_edges", lambda e: e < F.col("_v"))))
    on_edge = F.coalesce(F.get("_edges", F.col("_i")) == F.col("_v"), F.lit(False)).cast("int")
    sliced = sliced.select(*gk, "_v", (2 * F.col("_i") + on_edge).alias("_slice"))
    whole = Window.partitionBy(*gk)
    upto = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (sliced.groupBy(*gk, "_slice").agg(F.count("*").alias("_w"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
              .withColumn("_end", F.sum("_w").over(upto)).withColumn("_n", F.sum("_w").over(whole))
              .withColumn("_start", F.col("_end") - F.col("_w")))

    def inside(rank):
        return (F.col("_start") <= rank) & (rank < F.col("_end"))

    def position(p):
        return p * (F.col("_n") - 1)

    ranks = F.filter(F.array(*[F.lit(p) for p in probs]),
                     lambda p: inside(F.floor(position(p))) | inside(F.ceil(position(p))))
    wanted = _fixed(counts.withColumn("_ps", ranks).where(F.size("_ps") > 0)
                    .select(*gk, "_slice", "_start", "_end", "_n", "_min", "_max", "_ps"))

    # A slice of one value is its own answer; the others are sorted.
    single = F.col("_min") == F.col("_max")
    order = Window.partitionBy(*gk, "_slice").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sorted_values = (sliced.join(wanted.where(~single).select(*gk, "_slice", F.col("_start").alias("_before"), "_n", "_ps"), [*gk, "_slice"])
                     .groupBy(*gk, "_slice", "_v").agg(F.count("*").alias("_w"), *[F.first(c).alias(c) for c in ("_before", "_n", "_ps")])
                     .withColumn("_end", F.col("_before") + F.sum("_w").over(order))
                     .withColumn("_start", F.col("_end") - F.col("_w")))
    columns = [*gk, "_v", "_start", "_end", "_n", "_ps"]
    found = (wanted.where(single).withColumn("_v", F.col("_min")).select(*columns)
             .unionByName(sorted_values.select(*columns)).withColumn("p", F.explode("_ps")))
    at = position(F.col("p"))
    low, high = (F.max(F.when(inside(rank), F.col("_v"))) for rank in (F.floor(at), F.ceil(at)))
    picked = found.groupBy(*gk, "p").agg(low.alias("_low"), high.alias("_high"), F.max("_n").alias("_n"))
    share = at - F.floor(at)
    return picked.select(*keys, "p", (F.col("_low") + share * (F.col("_high") - F.col("_low"))).alias("value"),
                         F.col("_n").cast("long").alias("n"))


def percentile_arrays(df: DataFrame, value, probs, keys=(), name: str = "values",
                      relative_error: float = DEFAULT_RELATIVE_ERROR) -> DataFrame:
    """exact_percentiles with the values of each group gathered into one array, in `probs` order."""
    keys = _keys(keys)
    rows = exact_percentiles(df, value, probs, keys, relative_error)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("p", "value"))), lambda s: s["value"])
    return rows.groupBy(*keys).agg(ordered.alias(name), F.first("n").alias("n"))


def approx_percentile_arrays(df: DataFrame, value, probs, keys=(), name: str = "values",
                             relative_error: float = 1e-4) -> DataFrame:
    """Percentiles within a rank error of relative_error * n, by `percentile_approx`.

    One pass with a fixed-size sketch per group; no interpolation.
    """
    keys = _keys(keys)
    v = F.col(value) if isinstance(value, str) else value
    accuracy = int(math.ceil(1.0 / relative_error))
    return (df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
            .groupBy(*keys).agg(F.percentile_approx("_v", list(probs), accuracy).alias(name),
                                F.min("_v").alias("min"), F.max("_v").alias("max"),
                                F.count("*").alias("n")))
