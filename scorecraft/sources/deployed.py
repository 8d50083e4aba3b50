"""The deployed model's fixed tables, turned into literal Spark expressions.

The scorecard's bins and coefficients, the grade scales and the hard rules are
small tables whose size depends on the model, never on the data. They are read
to the driver once, behind an explicit size check, and applied as `CASE WHEN`
expressions: scoring a table of any size is then a narrow, shuffle-free
projection that whole-stage code generation compiles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MAX_MODEL_ROWS = 100_000


def collect_bounded(df: DataFrame, limit: int = MAX_MODEL_ROWS, what: str = "table"):
    """Collect a model-sized table, failing instead of pulling a large one to the driver."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a model table")
    return rows


def small_side(df: DataFrame, limit: int = 5_000) -> DataFrame:
    """A table of one row per group, to be joined with data rows on the group.

    Up to `limit` rows are collected and broadcast, so a few large groups are not
    gathered in as many tasks. Beyond it the groups spread over many tasks by
    themselves, and the table is returned for an ordinary join.
    """
    rows = df.limit(limit + 1).collect()
    return df if len(rows) > limit else F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Bin:
    variable: str
    bin_id: int
    kind: str  # 'range', 'categories' or 'missing'
    lo: float | None
    hi: float | None
    categories: tuple
    woe: float


@dataclass
class Scorecard:
    """A logistic scorecard: WOE bins per variable, coefficients and an intercept."""

    model_version: str
    bins: list  # of Bin, in (variable position, bin_id) order
    coefficients: dict  # variable -> coefficient
    positions: dict  # variable -> position (1-based feature order)
    labels: dict  # variable -> reason text
    intercept: float
    numeric: dict = field(default_factory=dict)  # variable -> True if range-binned

    @classmethod
    def load(cls, bins_df: DataFrame, terms_df: DataFrame, model_version: str | None = None):
        """Read a scorecard from its bin and term tables.

        Without `model_version`, the terms must hold one version.
        """
        term_rows = collect_bounded(terms_df, what="scorecard_terms")
        versions = sorted({r["model_version"] for r in term_rows})
        if not versions:
            raise ValueError("scorecard_terms is empty")
        if model_version is None and len(versions) > 1:
            raise ValueError(f"scorecard_terms holds the versions {versions}; name one")
        version = model_version or versions[0]
        term_rows = [r for r in term_rows if r["model_version"] == version]
        bin_rows = [r for r in collect_bounded(bins_df.where(F.col("model_version") == version),
                                               what="scorecard_bins")]
        intercept = None
        coefficients, positions, labels = {}, {}, {}
        for r in term_rows:
            if r["variable"] == "(intercept)":
                intercept = float(r["coefficient"])
            else:
                coefficients[r["variable"]] = float(r["coefficient"])
                positions[r["variable"]] = int(r["position"])
                labels[r["variable"]] = r["label"]
        if intercept is None:
            raise ValueError(f"scorecard {version} has no intercept")
        bins = sorted(
            (Bin(r["variable"], int(r["bin_id"]), r["kind"],
                 None if r["lo"] is None else float(r["lo"]),
                 None if r["hi"] is None else float(r["hi"]),
                 tuple(r["categories"] or ()), float(r["woe"]))
             for r in bin_rows if r["variable"] in coefficients),
            key=lambda b: (positions[b.variable], b.bin_id))
        numeric = {v: any(b.kind == "range" for b in bins if b.variable == v) for v in coefficients}
        return cls(version, bins, coefficients, positions, labels, intercept, numeric)

    @property
    def variables(self) -> list:
        """Scorecard variables in feature order."""
        return sorted(self.coefficients, key=lambda v: self.positions[v])

    def bins_of(self, variable: str) -> list:
        return [b for b in self.bins if b.variable == variable]

    def known_categories(self, variable: str) -> list:
        return [c for b in self.bins_of(variable) if b.kind == "categories" for c in b.categories]

    def safest_woe(self, variable: str) -> float:
        """Best attainable WOE: the largest over real bins for a negative coefficient,
        else the smallest. Missing bins do not count."""
        real = [b.woe for b in self.bins_of(variable) if b.kind != "missing"]
        if not real:
            return 0.0
        return max(real) if self.coefficients[variable] < 0 else min(real)

    def _lookup(self, variable: str, value, pick, unmatched) -> Column:
        """A CASE expression mapping a value to `pick(bin)` of the bin holding it."""
        x = _col(value)
        expr = None
        missing = [b for b in self.bins_of(variable) if b.kind == "missing"]
        missing_value = F.lit(pick(missing[0])) if missing else unmatched(True)
        expr = F.when(x.isNull(), missing_value)
        for b in self.bins_of(variable):
            if b.kind == "range":
                cond = F.lit(True)
                if b.lo is not None:
                    cond = cond & (x >= F.lit(b.lo))
                if b.hi is not None:
                    cond = cond & (x < F.lit(b.hi))
                expr = expr.when(cond, F.lit(pick(b)))
            elif b.kind == "categories" and b.categories:
                expr = expr.when(x.isin(*b.categories), F.lit(pick(b)))
        return expr.otherwise(unmatched(False))

    def woe(self, variable: str, value) -> Column:
        """WOE of the bin holding `value` (the lowest bin_id where bins overlap):
        ranges are [lo, hi), a value on a split point goes to the upper bin; NULL takes the missing bin's WOE (0 if there
        is none); an unseen category, empty text included, takes 0."""
        return self._lookup(variable, value, lambda b: b.woe,
                            lambda missing: F.lit(0.0)).cast("double")

    def bin_id(self, variable: str, value) -> Column:
        """bin_id of the bin holding `value`; NULL for an unseen category."""
        return self._lookup(variable, value, lambda b: b.bin_id,
                            lambda missing: F.lit(None).cast("int")).cast("int")

    def woe_columns(self, df: DataFrame, prefix: str = "woe_", inputs: dict | None = None) -> DataFrame:
        """Add one `woe_<variable>` column per scorecard variable."""
        inputs = inputs or {}
        return df.withColumns({f"{prefix}{v}": self.woe(v, inputs.get(v, v)) for v in self.variables})

    def logit(self, woe_prefix: str = "woe_") -> Column:
        """intercept + sum of coefficient * WOE, over `woe_<variable>` columns."""
        total = F.lit(self.intercept)
        for v in self.variables:
            total = total + F.lit(self.coefficients[v]) * F.col(f"{woe_prefix}{v}")
        return total

    def bins_frame(self, spark) -> DataFrame:
        """The bins as a small DataFrame, with the variable's position."""
        rows = [(self.model_version, b.variable, self.positions[b.variable], b.bin_id, b.kind,
                 b.lo, b.hi, list(b.categories) if b.kind == "categories" else None, b.woe)
                for b in self.bins]
        schema = ("model_version string, variable string, position int, bin_id int, kind string, "
                  "lo double, hi double, categories array<string>, woe double")
        return spark.createDataFrame(rows, schema)


@dataclass
class GradeScales:
    """Grade edges per model type: k ascending edges make k - 1 grades, grade 1
    the highest scores. Bands are (lo, hi] with open outer ends."""

    edges: dict  # model_type -> list of floats
    versions: dict  # model_type -> model_version

    @classmethod
    def load(cls, grade_edges_df: DataFrame):
        rows = collect_bounded(grade_edges_df, what="grade_edges")
        edges, versions = {}, {}
        for r in rows:
            edges[r["model_type"]] = [float(e) for e in r["edges"]]
            versions[r["model_type"]] = r["model_version"]
        return cls(edges, versions)

    @staticmethod
    def grade_of(score, edges) -> Column:
        """(k - 1) minus the number of inner edges strictly below the score."""
        s = _col(score)
        k = len(edges)
        below = F.lit(0)
        for e in edges[1:-1]:
            below = below + F.when(s > F.lit(e), 1).otherwise(0)
        return F.when(s.isNotNull(), F.lit(k - 1) - below).cast("int")

    def grade(self, score, model_type) -> Column:
        """Grade of `score` on the scale of the row's model type; NULL without a scale."""
        mt = _col(model_type)
        expr = None
        for name, e in self.edges.items():
            g = self.grade_of(score, e)
            expr = F.when(mt == name, g) if expr is None else expr.when(mt == name, g)
        return (expr if expr is not None else F.lit(None)).cast("int")


@dataclass(frozen=True)
class HardRule:
    rule_id: str
    description: str
    variable: str
    op: str
    threshold: float
    active: bool = True
    condition: Column | str | None = None

    @classmethod
    def where(cls, rule_id: str, description: str, condition: Column | str) -> HardRule:
        """A rule that excludes the rows on which a column or SQL condition holds."""
        return cls(rule_id, description, "", "", 0.0, condition=condition)

    def predicate(self, value=None) -> Column:
        """True when the rule excludes the row; NULL input excludes nobody."""
        if self.condition is not None:
            free = F.expr(self.condition) if isinstance(self.condition, str) else self.condition
            return F.coalesce(free, F.lit(False))
        x = _col(value if value is not None else self.variable)
        t = F.lit(self.threshold)
        ops = {">": x > t, ">=": x >= t, "<": x < t, "<=": x <= t}
        if self.op not in ops:
            raise ValueError(f"rule {self.rule_id}: unknown operator {self.op!r}")
        return F.coalesce(ops[self.op], F.lit(False))


def load_hard_rules(df: DataFrame, active_only: bool = True) -> list:
    rows = collect_bounded(df, what="hard_rules")
    rules = [HardRule(r["rule_id"], r["description"], r["variable"], r["op"],
                      float(r["threshold"]), bool(r["active"])) for r in rows]
    rules.sort(key=lambda r: r.rule_id)
    return [r for r in rules if r.active or not active_only]
