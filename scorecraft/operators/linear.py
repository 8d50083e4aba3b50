"""Penalised logistic regression with Spark ML.

The objective is the sum of log-losses plus (l2 / 2) * ||w||^2 with a free
intercept. Spark minimises the mean log-loss plus (regParam / 2) * ||w||^2, so
regParam = l2 / n; standardization is off so the penalty acts on the raw
coefficients. The fit is a distributed L-BFGS over tree aggregates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.sources.deployed import collect_bounded


def fit_logistic(df: DataFrame, features, names=None, label: str = "bad_flag", l2: float = 1.0,
                 weight: str | None = None, max_iter: int = 500, tol: float = 1e-12) -> DataFrame:
    """(variable, position, coefficient) rows: '(intercept)' at position 0, then the
    features in the given order. Fails on a NULL label."""
    spark = df.sparkSession
    names = list(names or features)
    checked = df.withColumn(label, F.when(F.col(label).isNull(), F.raise_error(F.lit("NULL label")))
                            .otherwise(F.col(label)).cast("double"))
    data = VectorAssembler(inputCols=list(features), outputCol="_x").transform(checked)
    data = data.select("_x", label, *([weight] if weight else [])).cache()
    n = data.count() if weight is None else data.agg(F.sum(weight)).collect()[0][0]
    lr = LogisticRegression(featuresCol="_x", labelCol=label, regParam=(l2 / n) if l2 else 0.0,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol)
    if weight:
        lr = lr.setWeightCol(weight)
    model = lr.fit(data)
    data.unpersist()
    rows = [("(intercept)", 0, float(model.intercept))]
    rows += [(v, i + 1, float(c)) for i, (v, c) in enumerate(zip(names, model.coefficients.toArray()))]
    return spark.createDataFrame(rows, "variable string, position int, coefficient double")


def fit_feature_sets(counted: DataFrame, sets: dict, label: str = "bad_flag", weight: str = "rows", l2: float = 1.0,
                     prefix: str = "woe_", tolerance: float = 1e-10, max_passes: int = 100) -> dict:
    """Penalised logistic fits of several sets of variables at once: set name -> [intercept, coefficients in order].

    The objective is that of `fit_logistic`. Every pass over the data gives the loss, gradient and
    Hessian of all fits that still move; the Newton steps, of the size of the sets, are taken on the
    driver, and halved when they raised the loss. Fails on a NULL label.
    """
    columns = [f"{prefix}{v}" for v in dict.fromkeys(v for names in sets.values() for v in names)]
    places = {name: [0, *(1 + columns.index(f"{prefix}{v}") for v in names)] for name, names in sets.items()}
    checked = F.when(F.col(label).isNull(), F.raise_error(F.lit("NULL label"))).otherwise(F.col(label)).cast("double")
    data = counted.select(checked.alias("_y"), F.col(weight).cast("double").alias("_w"), *columns)
    at = {name: np.zeros(len(p)) for name, p in places.items()}
    best = {name: (np.inf, at[name]) for name in sets}
    moving = list(sets)
    for _ in range(max_passes):
        if not moving:
            break
        sums = _newton_sums(data, {name: (places[name], at[name]) for name in moving})
        for name in list(moving):
            size, b = len(places[name]), at[name]
            penalty = np.diag([0.0] + [l2] * (size - 1))
            loss = sums[name][0] + b @ penalty @ b / 2
            if loss > best[name][0] + 1e-12 * abs(loss):
                at[name] = (b + best[name][1]) / 2
                continue
            best[name] = (loss, b)
            gradient, hessian = sums[name][1:size + 1] + penalty @ b, sums[name][size + 1:].reshape(size, size) + penalty
            step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
            at[name] = b - step
            if np.abs(step).max() < tolerance:
                moving.remove(name)
    return {name: b.tolist() for name, b in at.items()}


def correlations(df: DataFrame, columns) -> np.ndarray:
    """Pearson correlation of every two columns, from one pass that keeps a matrix per task; NaN where one is constant."""
    data = df.select(F.lit(0.0).alias("_y"), F.lit(1.0).alias("_w"), *columns)
    size = len(columns) + 1
    # At coefficients of zero the Hessian is a quarter of the sums of products.
    sums = 4 * _newton_sums(data, {"all": (list(range(size)), np.zeros(size))})["all"][size + 1:].reshape(size, size)
    mean = sums[0, 1:] / max(sums[0, 0], 1)
    products = sums[1:, 1:] - sums[0, 0] * np.outer(mean, mean)
    spread = np.diag(products).copy()
    spread[spread <= 1e-12 * np.diag(sums)[1:]] = np.nan
    return products / np.sqrt(np.outer(spread, spread))


def _newton_sums(data: DataFrame, models: dict) -> dict:
    """Per model, the sums over all rows of its loss, gradient and Hessian, flat in this order."""
    def partial(batches):
        totals = {name: np.zeros(1 + len(b) + len(b) ** 2) for name, (_, b) in models.items()}
        for batch in batches:
            y, w, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.column_stack([np.ones(len(y)), *x])
            for name, (places, b) in models.items():
                own = x[:, places]
                z = own @ b
                q = 1 / (1 + np.exp(-z))
                totals[name] += np.concatenate([[w @ (np.logaddexp(0, z) - y * z)], own.T @ (w * (q - y)),
                                                ((own * (w * q * (1 - q))[:, None]).T @ own).ravel()])
        name = [n for n, t in totals.items() for _ in t]
        place = [i for t in totals.values() for i in range(len(t))]
        yield pa.RecordBatch.from_arrays([pa.array(name, pa.string()), pa.array(place, pa.int32()), pa.array(np.concatenate(list(totals.values())))], ["name", "place", "total"])

    found = data.mapInArrow(partial, "name string, place int, total double").groupBy("name", "place").agg(F.sum("total"))
    sums = {name: np.zeros(1 + len(b) + len(b) ** 2) for name, (_, b) in models.items()}
    for name, place, total in collect_bounded(found, 1_000_000, what="Newton sums"):
        sums[name][place] = total
    return sums
