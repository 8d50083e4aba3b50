"""The application feed as a stream: scoring and monthly input drift.

A request is answered once, from its earliest delivery. Each micro-batch keeps
the earliest delivery of every request in it and drops requests already
handled, by an anti-join against the ids in the ledger of handled requests,
however long ago they were. Outputs are
written per batch, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.functions.parsing import utc_day
from scorecraft.operators import scoring, stability
from scorecraft.plans import inputs
from scorecraft.plans.serving import DRIFT_VARIABLES
from scorecraft.sources import exists, job_dir, publish_parquet, table_path
from scorecraft.sources.tables import APPLICATION_COLUMNS
from scorecraft.streaming.common import VersionedTable, file_stream, run_until_caught_up, table_files

RESULT_COLUMNS = ["request_id", "valid", "errors", "warnings", "score", "pd", "grade", "reasons", "model_version"]


def new_requests(spark: SparkSession, batch: DataFrame, ledger: str):
    """Earliest delivery of each request of the batch not yet handled, with its day of
    receipt; cached, for the caller to unpersist once written."""
    firsts = scoring.first_deliveries(batch).withColumn("received_day", utc_day("received_at"))
    if exists(spark, ledger):
        seen = spark.read.schema(batch.select("request_id").schema).parquet(ledger).select("request_id")
        firsts = firsts.join(seen, "request_id", "left_anti")
    return firsts.cache()


def _batch_done(spark: SparkSession, root: str, batch_id: int) -> bool:
    return exists(spark, f"{root}/batch={batch_id:012d}/_SUCCESS")


def score_stream(spark: SparkSession, folder: str, pattern: str, out: str, checkpoint: str, scorecard, scales,
                 schema, max_files=None) -> DataFrame:
    """Append the scoring result of every new request to the table `out`."""

    def apply(batch: DataFrame, batch_id: int):
        if _batch_done(spark, out, batch_id):
            return
        fresh = new_requests(spark, batch, out)
        scored = scoring.score_applicants(fresh, scorecard, scales).join(
            fresh.select("request_id", "received_day"), "request_id")
        publish_parquet(scored, f"{out}/batch={batch_id:012d}", partition_by=["received_day"])
        fresh.unpersist()

    stream = file_stream(spark, folder, pattern, schema, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(apply), checkpoint)
    shape = scoring.score_applicants(spark.createDataFrame([], schema), scorecard, scales).select(*RESULT_COLUMNS)
    return spark.read.schema(shape.schema).parquet(out).select(*RESULT_COLUMNS)


def score_application_stream(spark: SparkSession, base: str) -> DataFrame:
    schema = spark.read.parquet(table_path(base, "applications")).select(*APPLICATION_COLUMNS).schema
    root = job_dir(spark, "application_scores", inputs.fingerprint(
        spark, base, ["applications", "scorecard_bins", "scorecard_terms", "grade_edges"]))
    return score_stream(spark, *table_files(spark, base, "applications"), f"{root}/scores", f"{root}/checkpoint",
                        inputs.scorecard(spark, base), inputs.grade_scales(spark, base), schema)


def _long(df: DataFrame) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                      for v in DRIFT_VARIABLES])
    return df.select(F.trunc(utc_day("received_at"), "month").alias("month"), F.inline(cells))


def drift_stream(spark: SparkSession, folder: str, pattern: str, out_root: str, train: DataFrame, schema,
                 max_files=None) -> DataFrame:
    """Monthly drift kept up to date as requests arrive; late requests count in their month.

    Bin counts per (month, variable) accumulate across micro-batches in a
    versioned table; each batch rewrites the drift rows from the totals.
    """
    expected = _long(train.withColumn("received_at", F.lit(None).cast("timestamp"))).drop("month")
    cuts, e_counts = stability.expected_side(expected, "value", ["variable"])
    e_counts = e_counts.cache()
    counts = VersionedTable(f"{out_root}/counts")
    drift = VersionedTable(f"{out_root}/drift")
    ledger = f"{out_root}/requests"
    keys = ["month", "variable"]

    def apply(batch: DataFrame, batch_id: int):
        if drift.latest(spark) == drift.path(batch_id):
            return
        if not _batch_done(spark, ledger, batch_id):
            fresh = new_requests(spark, batch, ledger)
            publish_parquet(fresh.select("request_id", "received_at", *DRIFT_VARIABLES, "received_day"),
                            f"{ledger}/batch={batch_id:012d}", partition_by=["received_day"])
            fresh.unpersist()
        fresh = spark.read.schema(batch.select("received_at", *DRIFT_VARIABLES).schema).parquet(f"{ledger}/batch={batch_id:012d}")
        added = stability.actual_counts(_long(fresh), cuts, "value", ["variable"], keys)
        old = counts.read(spark, added.schema)
        total = added if old is None else old.unionByName(added).groupBy(*keys, "_bin").agg(
            F.sum("_ca").alias("_ca"))
        path = counts.write(total, batch_id)
        table = stability.psi_from_counts(cuts, e_counts, spark.read.schema(total.schema).parquet(path), ["variable"], keys)
        drift.write(table.select("month", "variable", "psi", "band", "n_bins", "n_actual"), batch_id)

    stream = file_stream(spark, folder, pattern, schema, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(apply), f"{out_root}/checkpoint")
    return drift.read(spark)


def monitor_drift_stream(spark: SparkSession, base: str) -> DataFrame:
    schema = spark.read.parquet(table_path(base, "applications")).select(*APPLICATION_COLUMNS).schema
    root = job_dir(spark, "drift_stream", inputs.fingerprint(spark, base, ["applications", "loan_book"]))
    return drift_stream(spark, *table_files(spark, base, "applications"), root, inputs.train_split(spark, base), schema)
