"""URL filters: explicit rules first, gradient-boosted trees on lexical features for the rest.

URLs that a rule judges are the labelled examples, so the trees carry a site list over to addresses it
does not name. Everything runs as DataFrame expressions and Spark ML stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.tables import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, where the path starts as the rule's does."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL column; both empty for null and where `://` is missing."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _ratio(pattern: str) -> Column:
    return F.regexp_count("url", F.lit(pattern)) / F.greatest(F.length("url"), F.lit(1))


def _entropy() -> Column:
    """Bits per character of the URL."""
    length = F.length("url")
    share = lambda c: (length - F.length(F.replace("url", c, F.lit("")))) / length
    return F.coalesce(F.aggregate(F.array_distinct(F.split("url", "")), F.lit(0.0), lambda total, c: F.when(
        F.length(c) == 1, total - share(c) * F.log2(share(c))).otherwise(total)), F.lit(0.0))


FEATURES = {
    "f_length": lambda: F.log1p(F.length("url").cast("double")),
    "f_host_length": lambda: F.length("host").cast("double"),
    "f_labels": lambda: F.regexp_count("host", F.lit("[.]")).cast("double"),
    "f_depth": lambda: F.regexp_count("path", F.lit("/[^/]")).cast("double"),
    "f_digits": lambda: _ratio("[0-9]"),
    "f_marks": lambda: _ratio("[-_%~]"),
    "f_entropy": _entropy,
    "f_parameters": lambda: F.regexp_count("url", F.lit("[?&][^=&#]+=")).cast("double"),
    "f_suffix_share": lambda: F.col("suffix_share"),
    "f_suffix_count": lambda: F.col("suffix_count"),
}


def judge_urls(pages: DataFrame, rules: list[Rule], max_labelled: int = 20_000, trees: int = 15, depth: int = 4) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and block_score of every row of `pages` (page_id, url).

    The longest fitting rule decides, of equally long ones the first in text order; where none fits,
    `rule` is null and the trees decide at 0.5. Block shares per host suffix count all labelled URLs;
    the trees learn from about `max_labelled` of them, picked by a hash. Without URLs of both verdicts
    to learn from, the more frequent verdict applies, or allow. Null and malformed URLs are judged
    with empty host and path. Repeated rows give repeated results and other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    host, path = host_and_path("url")
    chosen = F.lit(None).cast("string")
    verdict = chosen
    for rule in sorted(rules, key=lambda r: (-len(r.pattern), r.pattern), reverse=True):
        fits = rule.fits(F.col("host"), F.col("path"))
        chosen, verdict = F.when(fits, rule.pattern).otherwise(chosen), F.when(fits, rule.verdict).otherwise(verdict)
    parsed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path")).withColumns(
        {"rule": chosen, "known": verdict, "suffix": F.substring_index("host", ".", -1)})
    label = (F.col("known") == "block").cast("double")
    suffixes = scratch.save(parsed.where("known is not null").groupBy("suffix").agg(
        ((F.sum(label) + 1) / (F.count("*") + 2)).alias("suffix_share"), F.log1p(F.count("*").cast("double")).alias("suffix_count"),
        F.count("*").alias("n"), F.sum(label).alias("blocked")))
    n, blocked = suffixes.agg(F.sum("n"), F.sum("blocked")).first()
    usual = {"suffix_share": ((blocked or 0) + 1) / ((n or 0) + 2), "suffix_count": 0.0}
    rows = parsed.join(suffixes.drop("n", "blocked"), "suffix", "left").fillna(usual).withColumns({k: f() for k, f in FEATURES.items()})
    if not n or blocked in (0, n):
        scored = rows.withColumn("block_score", F.lit(1.0 if n and blocked == n else 0.0))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        sampled = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, max_labelled / n)) + 1
        examples = scratch.save(rows.where(F.col("known").isNotNull() & sampled).select(label.alias("label"), *FEATURES).repartition(2))
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, checkpointInterval=-1).setProbabilityCol("chance").fit(vectors.transform(examples))
        scored = model.transform(vectors.transform(rows)).withColumn("block_score", vector_to_array("chance")[1])
    return scored.select("page_id", "host", "path", "rule", F.coalesce("known", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
                         .alias("verdict"), "block_score")
