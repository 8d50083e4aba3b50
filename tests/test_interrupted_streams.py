"""Streams that are stopped while they write, and unusual first files."""

import uuid

import pytest

from oracle import compare
from scorecraft import config
from scorecraft.plans import development, inputs, serving
from scorecraft.sources import shared_dir, storage
from scorecraft.sources.tables import APPLICATION_COLUMNS, SCORE_LOG_COLUMNS


def run_merge(spark, base, folder, out):
    from scorecraft.streaming.merge import merge_score_events
    schema = spark.read.parquet(f"{base}/score_log.parquet").select(*SCORE_LOG_COLUMNS).schema
    return merge_score_events(spark, folder, "*.parquet", out, schema)


def run_scores(spark, base, folder, out):
    from scorecraft.streaming.applications import score_stream
    schema = spark.read.parquet(f"{base}/applications.parquet").select(*APPLICATION_COLUMNS).schema
    return score_stream(spark, folder, "*.parquet", f"{out}/scores", f"{out}/checkpoint", inputs.scorecard(spark, base),
                        inputs.grade_scales(spark, base), schema)


def run_drift(spark, base, folder, out):
    from scorecraft.streaming.applications import drift_stream
    schema = spark.read.parquet(f"{base}/applications.parquet").select(*APPLICATION_COLUMNS).schema
    return drift_stream(spark, folder, "*.parquet", out, inputs.train_split(spark, base), schema)


def run_ingest(spark, base, folder, out):
    from scorecraft.streaming.ingest import ingest_stream
    schema = spark.read.parquet(f"{base}/loan_book.parquet").select(*config.LOAN_COLUMN_NAMES).schema
    return ingest_stream(spark, folder, "*.parquet", out, schema)


STREAMS = {
    "merge": (run_merge, "score_log", 2, serving.LATEST_SCORES_MERGE_SQL, ["applicant_id", "model_type"]),
    "scores": (run_scores, "applications", 1, serving.SCORE_APPLICANTS_SQL, ["request_id"]),
    "drift": (run_drift, "applications", 3, serving.MONITOR_DRIFT_SQL, ["month", "variable"]),
    "ingest": (run_ingest, "loan_book", 2, development.INGEST_LOANS_SQL, ["id"]),
}


@pytest.mark.parametrize("name,write", [(n, i) for n, s in STREAMS.items() for i in range(1, s[2] + 1)])
def test_stop_between_write_and_rename_loses_nothing(spark, sf0001, monkeypatch, name, write):
    run, table, _, sql, keys = STREAMS[name]
    root = f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"
    spark.read.parquet(f"{sf0001}/{table}.parquet").coalesce(1).write.parquet(f"{root}/in")
    inputs.train_split(spark, sf0001)
    put, calls = storage._put_in_place, []

    def stop(session, staging, path):
        calls.append(path)
        if len(calls) == write:
            raise RuntimeError("stopped")
        return put(session, staging, path)
    with monkeypatch.context() as patch:
        patch.setattr(storage, "_put_in_place", stop)
        with pytest.raises(Exception):
            run(spark, sf0001, f"{root}/in", f"{root}/out")
    assert len(calls) == write
    assert compare(run(spark, sf0001, f"{root}/in", f"{root}/out"), sf0001, sql, keys) > 0


def test_first_export_without_cohort_loans(spark, sf0001):
    root = f"{shared_dir(spark)}/tests/empty-first-{uuid.uuid4().hex[:8]}"
    raw = spark.read.parquet(f"{sf0001}/loan_book.parquet")
    raw.where("term like '%60%'").coalesce(1).write.parquet(f"{root}/in")
    assert run_ingest(spark, sf0001, f"{root}/in", f"{root}/out").count() == 0
    raw.coalesce(1).write.mode("append").parquet(f"{root}/in")
    assert compare(run_ingest(spark, sf0001, f"{root}/in", f"{root}/out"), sf0001, development.INGEST_LOANS_SQL, ["id"]) > 0


@pytest.mark.parametrize("name", ["scores", "drift"])
def test_file_of_repeated_requests_changes_nothing(spark, sf0001, name):
    run, table, _, sql, keys = STREAMS[name]
    root = f"{shared_dir(spark)}/tests/repeats-{uuid.uuid4().hex[:8]}"
    rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(f"{root}/in")
        assert compare(run(spark, sf0001, f"{root}/in", f"{root}/out"), sf0001, sql, keys) > 0


def test_half_written_manifest_is_not_read(spark):
    from scorecraft.streaming.common import BucketedState
    state = BucketedState(f"{shared_dir(spark)}/tests/manifest-{uuid.uuid4().hex[:8]}", buckets=2)
    rows = lambda x: spark.createDataFrame([(x, 0)], "x int, bucket int")
    state.write(spark, rows(1), 0, [0])
    fs, draft = storage._hadoop_fs(spark, f"{state.root}/_manifest/_draft-stopped")
    fs.create(draft, False).close()
    assert state.manifest(spark) == (0, {0: 0}) and not state.has_version(spark, 1)
    state.write(spark, rows(2), 1, [0])
    assert [r["x"] for r in state.read(spark, "x int").collect()] == [2]
