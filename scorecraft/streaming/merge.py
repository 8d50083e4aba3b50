"""The latest score of each applicant under each model, merged from the score log.

Each micro-batch is an upsert: its events not yet seen (by log_id) are
appended to an append-only ledger, one folder per batch, and each touched
(applicant, model) state becomes the later of its old latest event and the
batch's latest, with the event counts added. Keys whose events all lack a PD
are kept (hidden) so their counts survive. The latest event is the one with
the greatest (scored_at, log_id) among events with a PD, so neither arrival
order nor batch boundaries nor replays change the result. The state is split
into hash buckets of the key, and a batch rewrites only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.plans import inputs
from scorecraft.sources import exists, job_dir, publish_parquet, table_path
from scorecraft.sources.tables import SCORE_LOG_COLUMNS
from scorecraft.streaming.common import BucketedState, file_stream, run_until_caught_up, table_files

KEYS = ["applicant_id", "model_type"]
EVENT_COLUMNS = ["log_id", "applicant_id", "model_type", "model_version", "pd", "scored_at"]


STATE_COLUMNS = [*KEYS, "log_id", "model_version", "pd", "scored_at", "n_events"]


def latest_from_events(events: DataFrame) -> DataFrame:
    """Per key: the latest event with a PD (NULL fields if none yet) and the event count."""
    has_pd = F.col("pd").isNotNull()
    event = F.struct("scored_at", "log_id", "model_version", "pd")
    return (events.groupBy(*KEYS)
            .agg(F.max_by(F.when(has_pd, event), F.when(has_pd, F.struct("scored_at", "log_id"))).alias("_e"),
                 F.count("*").cast("long").alias("n_events"))
            .select(*KEYS, "_e.log_id", "_e.model_version", "_e.pd", "_e.scored_at", "n_events"))


def _later(a: str, b: str):
    """The later of two latest events (by scored_at, then log_id); NULL loses."""
    ka, kb = F.struct(F.col(f"{a}.scored_at"), F.col(f"{a}.log_id")), F.struct(F.col(f"{b}.scored_at"),
                                                                                F.col(f"{b}.log_id"))
    return F.when(F.col(f"{a}.log_id").isNull(), F.col(b)).when(F.col(f"{b}.log_id").isNull(), F.col(a)) \
        .when(ka >= kb, F.col(a)).otherwise(F.col(b))


STATE_SCHEMA = ("applicant_id string, model_type string, log_id bigint, model_version string, pd double, "
                "scored_at timestamp, n_events bigint")


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, ledger_root: str,
                 state: BucketedState) -> None:
    """Apply one batch of score events: new events (by log_id) join the append-only
    ledger, and each touched key's state becomes the later of its old latest
    event and the batch's, with the event counts added. Only the hash buckets
    holding touched keys are read and rewritten."""
    if state.has_version(spark, batch_id):
        return
    part = f"{ledger_root}/batch={batch_id:012d}"
    if not exists(spark, f"{part}/_SUCCESS"):
        events = batch.select(*EVENT_COLUMNS).distinct()
        if exists(spark, ledger_root):
            events = events.join(spark.read.schema(batch.select("log_id").schema).parquet(ledger_root).select("log_id"),
                                 "log_id", "left_anti")
        publish_parquet(events, part)
    delta = latest_from_events(spark.read.schema(batch.select(*EVENT_COLUMNS).schema).parquet(part)).withColumn("bucket", state.bucket(*KEYS))
    touched = [r["bucket"] for r in delta.select("bucket").distinct().collect()]
    old = state.read(spark, STATE_SCHEMA, touched)
    fields = ["log_id", "model_version", "pd", "scored_at"]
    if old is None:
        merged = delta
    else:
        both = (old.select(*KEYS, F.struct(*fields).alias("_o"), F.col("n_events").alias("_no"))
                .join(delta.select(*KEYS, F.struct(*fields).alias("_d"), F.col("n_events").alias("_nd")),
                      KEYS, "full"))
        merged = both.select(*KEYS, _later("_o", "_d").alias("_e"),
                             (F.coalesce("_no", F.lit(0)) + F.coalesce("_nd", F.lit(0))).alias("n_events")) \
            .select(*KEYS, *[F.col(f"_e.{c}").alias(c) for c in fields], "n_events") \
            .withColumn("bucket", state.bucket(*KEYS))
    state.write(spark, merged.select(*STATE_COLUMNS, "bucket"), batch_id, touched)


def merge_score_events(spark: SparkSession, folder: str, pattern: str, out_root: str, schema,
                       max_files: int | None = None) -> DataFrame:
    """Run the merge over the score-log files of `folder` and return the latest table."""
    state = BucketedState(f"{out_root}/latest")
    stream = file_stream(spark, folder, pattern, schema, max_files)
    writer = stream.writeStream.foreachBatch(lambda df, i: upsert_batch(spark, df, i, f"{out_root}/ledger", state))
    run_until_caught_up(writer, f"{out_root}/checkpoint")
    result = state.read(spark, STATE_SCHEMA)
    if result is None:
        raise ValueError("no score events were merged")
    return result.where(F.col("log_id").isNotNull()).select(*STATE_COLUMNS)


def merge_score_log_stream(spark: SparkSession, base: str) -> DataFrame:
    schema = spark.read.parquet(table_path(base, "score_log")).select(*SCORE_LOG_COLUMNS).schema
    root = job_dir(spark, "latest_scores_bucketed", inputs.fingerprint(spark, base, ["score_log"]))
    return merge_score_events(spark, *table_files(spark, base, "score_log"), root, schema)
