"""Mixing sources to target weights with one temperature.

Source shares p become weights proportional to p ** exponent. The exponent is bisected until the mix
meets a target entropy or a limit on repetition. Each source then fills its share of the token budget
with whole passes over its documents and one part pass; every pass reads the source's blocks in a
permutation of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorecraft.llm.tables import Scratch, spare

WORD = r"[^\x20\x09-\x0D]+"


def find_exponent(shares: DataFrame, target_entropy: float | None, max_repetition: float | None, steps: int = 6) -> float:
    """The exponent nearest 1 that meets the entropy, but none that repeats a source too often.

    `shares` has one row per source with share `p` > 0. The entropy target is a fraction of the
    largest possible entropy. Repetition is how often the rarest source is read while the largest is
    read once. Each step evaluates 15 exponents in one aggregate: four bisections at a time.
    """
    low, high = 0.0, 1.0
    first = shares.agg(F.count("*"), F.max("p"), F.min("p")).first()
    if not first[0]:
        return 1.0
    spread, floor = math.log(first[1] / first[2]), 0.0
    if max_repetition is not None and spread > math.log(max_repetition):
        too_low, floor = 0.0, 1.0
        for _ in range(60):
            middle = (too_low + floor) / 2
            too_low, floor = (middle, floor) if (1 - middle) * spread > math.log(max_repetition) else (too_low, middle)
    if target_entropy is None:
        return floor
    for _ in range(steps):
        grid = [low + (high - low) * i / 16 for i in range(1, 16)]
        sums = shares.agg(*[f(F.pow("p", F.lit(a))) for a in grid for f in (F.sum, lambda x: F.sum(x * F.log("p")))]).first()
        entropy = [math.log(sums[2 * i]) - a * sums[2 * i + 1] / sums[2 * i] for i, a in enumerate(grid)]
        met = [a for a, h in zip(grid, entropy) if h >= target_entropy * math.log(first[0])]
        low, high = (max(met), min([a for a in grid if a > max(met)], default=high)) if met else (low, grid[0])
    return max(low, floor)


def mix(docs: DataFrame, target_entropy: float | None = None, max_repetition: float | None = 2.0,
        budget: int | None = None, seed: int = 0) -> DataFrame:
    """`docs` (doc_id, text, source, ...) mixed to the found weights, one row for each reading of a document.

    Adds `epoch` (the pass over the source, from 0) and `turn` (ascending order of turn within an
    epoch is the permuted order of blocks); a column of such a name in `docs` is kept and the new one
    gets an underscore. Tokens are words. Without a `budget` of tokens the mix is the smallest in which every
    source is read at least once in full, so no document is lost. A null source is a source of its own;
    sources without any word are read once; repeated rows count as often as they occur.

    A source of n documents has about sqrt(n) blocks of sqrt(n) documents, which bounds every ordered
    group however large the source.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    names, (source, tokens, block, rank, epoch, turn) = spare(docs, "epoch", "turn"), ("source", "tokens", "block", "rank", "epoch", "turn")
    # The document's own columns travel in one struct, so none of them can clash with those of the plan.
    keyed = docs.select(F.struct("*").alias("doc"), F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias(source),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias(tokens),
                        F.xxhash64(F.lit(seed), "doc_id", F.length("text")).alias(rank))
    sized = scratch.save(keyed.groupBy(source).agg(F.sum(tokens).alias("total"), F.count("*").alias("n")))
    all_tokens = sized.agg(F.sum("total")).first()[0] or 0
    shares = sized.where("total > 0").withColumn("p", F.col("total") / F.lit(float(max(all_tokens, 1))))
    exponent = find_exponent(shares, target_entropy, max_repetition)
    power = shares.withColumn("w", F.pow("p", F.lit(exponent)))
    norm, once = power.agg(F.sum("w"), F.max(F.col("total") / F.col("w"))).first()
    spend = (once or 0.0) if budget is None else budget / norm if norm else 0.0
    readings = F.when(F.col("total") > 0, F.pow(F.col("total") / max(all_tokens, 1), F.lit(exponent)) * spend / F.col("total")).otherwise(1.0)
    plan = scratch.save(sized.select(source, "total", F.ceil(F.sqrt("n")).cast("int").alias("blocks"),
                                     F.floor(readings + 1e-9).cast("int").alias("passes"),
                                     F.greatest(F.lit(0.0), readings - F.floor(readings + 1e-9)).alias("part")))
    in_block = F.pmod(F.xxhash64(rank, F.lit(1)), F.col("blocks")).cast("int")
    order = F.xxhash64(F.lit(seed), F.col(epoch), F.col(source), F.col(block))

    # The part pass: blocks in permuted order while the rest of the budget lasts; the last one is read in part.
    counted = keyed.select(source, tokens, rank).join(plan, source).withColumn(block, in_block)
    by_block = counted.groupBy(source, block).agg(F.sum(tokens).alias("size"), F.first("passes").alias("passes"),
                                                  F.first(F.col("part") * F.col("total")).alias("rest"))
    upto = Window.partitionBy(source).orderBy(F.xxhash64(F.lit(seed), "passes", source, block), block)
    blocks = scratch.save(by_block.withColumn("before", F.sum("size").over(upto) - F.col("size"))
                          .select(source, block, "passes", (F.col("rest") - F.col("before")).alias("left"), "size"))
    placed = keyed.join(plan.select(source, "blocks"), source).withColumn(block, in_block).join(blocks, [source, block])
    whole = F.col("size") <= F.col("left") + 0.5
    cut = (F.col("left") > 0.5) & ~whole
    inner = Window.partitionBy(source, block).orderBy(rank).rowsBetween(Window.unboundedPreceding, -1)
    sure = placed.where(~cut).withColumn("readings", F.col("passes") + F.when(whole & (F.col("left") > 0.5), 1).otherwise(0))
    split = placed.where(cut).withColumn("readings", F.col("passes") + F.when(
        F.coalesce(F.sum(tokens).over(inner), F.lit(0)) < F.col("left"), 1).otherwise(0))
    read = sure.unionByName(split).where("readings > 0").withColumn(epoch, F.explode(F.sequence(F.lit(0), F.col("readings") - 1)))
    return read.select("doc.*", F.col(epoch).alias(names[0]), order.alias(names[1]))
