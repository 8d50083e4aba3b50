"""Incremental ingest: each newly landed loan export joins the cohort table.

Every micro-batch keeps the cohort rows of its files whose loan id is not yet
in the table (reading only the vintage partitions the batch touches, since
copies of a loan share its vintage) and writes them under its own batch
folder, partitioned by vintage; ids with an unparseable issue date go to a small ledger. A replayed
batch finds its folders complete and writes nothing, so after a stop and
restart no file is skipped or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from scorecraft import config
from scorecraft.operators.sample import cohort_condition, loan_rows, vintage_of
from scorecraft.plans import inputs
from scorecraft.sources import exists, job_dir, publish_parquet, table_path
from scorecraft.streaming.common import file_stream, run_until_caught_up, table_files

COHORT_COLUMNS = [*config.LOAN_COLUMN_NAMES, "vintage"]


def ingest_stream(spark: SparkSession, folder: str, pattern: str, out_root: str, schema,
                  max_files: int | None = None) -> DataFrame:
    """Run the incremental ingest over `folder` and return the cohort table."""
    cohort_root, bad_root = f"{out_root}/cohort", f"{out_root}/bad_issue_dates"

    def existing(root, columns):
        return spark.read.schema(columns).parquet(root) if exists(spark, root) else None

    def apply(batch: DataFrame, batch_id: int):
        rows = batch.select(*config.LOAN_COLUMN_NAMES)
        found = loan_rows(rows, [*config.LOAN_COLUMN_NAMES, vintage_of().alias("vintage")],
                           where=cohort_condition()).cache()
        cohort = found
        seen = existing(cohort_root, "id string, vintage int")
        if seen is not None:
            # Copies of a loan share its vintage: only those partitions are read.
            vintages = [r["vintage"] for r in cohort.select("vintage").distinct().collect()]
            seen = seen.where(F.col("vintage").isin(*vintages)).select("id")
            cohort = cohort.join(seen, "id", "left_anti")
        publish_parquet(cohort, f"{cohort_root}/batch={batch_id:012d}", partition_by=["vintage"])
        found.unpersist()
        bad = loan_rows(rows, ["id"], where=vintage_of().isNull())
        seen_bad = existing(bad_root, "id string")
        if seen_bad is not None:
            bad = bad.join(seen_bad, "id", "left_anti")
        publish_parquet(bad, f"{bad_root}/batch={batch_id:012d}")

    stream = file_stream(spark, folder, pattern, schema, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(apply), f"{out_root}/checkpoint")
    shape = spark.createDataFrame([], schema).select(*config.LOAN_COLUMN_NAMES, vintage_of().alias("vintage"))
    return spark.read.schema(shape.schema).parquet(cohort_root).select(*COHORT_COLUMNS)


def bad_issue_dates(spark: SparkSession, out_root: str) -> int:
    """Loans with an unparseable issue date over all ingested files, each counted once."""
    root = f"{out_root}/bad_issue_dates"
    return spark.read.schema("id string").parquet(root).distinct().count() if exists(spark, root) else 0


def ingest_loans_incremental(spark: SparkSession, base: str) -> DataFrame:
    schema = spark.read.parquet(table_path(base, "loan_book")).select(*config.LOAN_COLUMN_NAMES).schema
    root = job_dir(spark, "cohort_stream", inputs.fingerprint(spark, base, ["loan_book"]))
    return ingest_stream(spark, *table_files(spark, base, "loan_book"), root, schema)
