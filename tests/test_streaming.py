"""Streaming jobs over files that arrive one by one, with stops and restarts."""


import uuid


from pyspark.sql import functions as F

from oracle import compare, duck
from scorecraft.plans import development, inputs, serving
from scorecraft.sources import shared_dir
from scorecraft.sources.tables import APPLICATION_COLUMNS, SCORE_LOG_COLUMNS
from scorecraft import config


def fresh_dir(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def land(df, folder, parts, order_col):
    """Write `df` as `parts` files in arrival order: file i holds the i-th slice of `order_col`."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_application_stream_survives_restarts(spark, sf0001):
    from scorecraft.streaming.applications import score_stream
    apps = spark.read.parquet(f"{sf0001}/applications.parquet").select(*APPLICATION_COLUMNS)
    staging, landing = fresh_dir(spark, "apps-staging"), fresh_dir(spark, "apps-landing")
    out, ck = fresh_dir(spark, "apps-out"), fresh_dir(spark, "apps-ck")
    land(apps, staging, 4, "ingested_at")
    card, scales = inputs.scorecard(spark, sf0001), inputs.grade_scales(spark, sf0001)
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(staging).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))

    def arrive(i):
        src = jvm.org.apache.hadoop.fs.Path(f"{staging}/part{i:03d}")
        for st in fs.listStatus(src):
            name = st.getPath().getName()
            if name.endswith(".parquet"):
                fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{landing}/apps-{i:03d}.parquet"))

    arrive(1)
    arrive(2)
    first = score_stream(spark, landing, "*.parquet", out, ck, card, scales, apps.schema, max_files=1).count()
    again = score_stream(spark, landing, "*.parquet", out, ck, card, scales, apps.schema, max_files=1).count()
    assert first == again > 0
    arrive(3)
    arrive(4)
    final = score_stream(spark, landing, "*.parquet", out, ck, card, scales, apps.schema, max_files=1)
    assert final.count() == final.select("request_id").distinct().count()
    assert compare(final, sf0001, serving.SCORE_APPLICANTS_SQL, ["request_id"]) > 0


def test_incremental_ingest_survives_restarts(spark, sf0001):
    from scorecraft.streaming.ingest import bad_issue_dates, ingest_stream
    raw = spark.read.parquet(f"{sf0001}/loan_book.parquet").select(*config.LOAN_COLUMN_NAMES)
    landing, out = fresh_dir(spark, "loans-landing"), fresh_dir(spark, "loans-out")
    # Copies of some loans arrive again in a later file.
    raw.coalesce(1).write.parquet(f"{landing}/a")
    ingest_stream(spark, f"{landing}/a", "*.parquet", out, raw.schema)
    raw.orderBy("id").limit(300).coalesce(1).write.mode("append").parquet(f"{landing}/a")
    first = ingest_stream(spark, f"{landing}/a", "*.parquet", out, raw.schema).count()
    from scorecraft.sources import exists
    assert exists(spark, f"{out}/cohort/batch={1:012d}/_SUCCESS")
    assert first == ingest_stream(spark, f"{landing}/a", "*.parquet", out, raw.schema).count()
    assert compare(ingest_stream(spark, f"{landing}/a", "*.parquet", out, raw.schema), sf0001,
                   development.INGEST_LOANS_SQL, ["id"]) > 0
    want = duck(sf0001, "SELECT count(DISTINCT id) AS n FROM loan_book WHERE regexp_full_match(id, '[0-9]+') AND "
                        "NOT regexp_full_match(COALESCE(issue_d, ''), "
                        "'(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')")[0]["n"]
    assert bad_issue_dates(spark, out) == want


def test_score_merge_is_order_free_and_idempotent(spark, sf0001):
    from scorecraft.streaming.merge import merge_score_events
    log = spark.read.parquet(f"{sf0001}/score_log.parquet").select(*SCORE_LOG_COLUMNS)
    landing, out = fresh_dir(spark, "log-landing"), fresh_dir(spark, "log-out")
    # Arrival in reverse logged_at order, with the log's repeats spread over files.
    land(log, landing, 3, F.desc("logged_at"))
    flat = fresh_dir(spark, "log-flat")
    spark.read.parquet(f"{landing}/part001").write.parquet(f"{flat}/f1")
    result = merge_score_events(spark, f"{flat}/f1", "*.parquet", out, log.schema)
    for part in ("part002", "part003"):
        spark.read.parquet(f"{landing}/{part}").write.parquet(f"{flat}/f1", mode="append")
    result = merge_score_events(spark, f"{flat}/f1", "*.parquet", out, log.schema, max_files=1)
    again = merge_score_events(spark, f"{flat}/f1", "*.parquet", out, log.schema, max_files=1)
    assert compare(result, sf0001, serving.LATEST_SCORES_MERGE_SQL, ["applicant_id", "model_type"]) > 0
    assert result.exceptAll(again).count() == 0




def test_csv_export_ingests_like_parquet(spark, sf0001):
    """A CSV export written from the loan table (gzip, with an extra column) ingests to the same cohort."""
    from scorecraft.plans.development import ingest_loan_export_csv
    raw = spark.read.parquet(f"{sf0001}/loan_book.parquet").select(*config.LOAN_COLUMN_NAMES)
    folder = fresh_dir(spark, "csv-export")
    (raw.withColumn("extra_col", F.lit("x,\"y\"")).coalesce(1).write.option("header", True)
     .option("escape", '"').option("compression", "gzip").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(folder))
    got = ingest_loan_export_csv(spark, folder, fresh_dir(spark, "csv-out"))
    assert compare(got, sf0001, development.INGEST_LOANS_SQL, ["id"], tol=1e-12) > 0


def as_folders(spark, base, *grown):
    """A copy of the tables in which `grown` are folders of several files."""
    folder = fresh_dir(spark, "tables")
    for name in ("loan_book", "score_log", "applications", "scorecard_bins", "scorecard_terms", "grade_edges"):
        rows = spark.read.parquet(f"{base}/{name}.parquet")
        rows.repartition(3 if name in grown else 1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_ingest_reads_tables_of_several_files(spark, sf0001):
    from scorecraft.streaming.ingest import ingest_loans_incremental
    got = ingest_loans_incremental(spark, as_folders(spark, sf0001, "loan_book"))
    assert compare(got, sf0001, development.INGEST_LOANS_SQL, ["id"]) > 0


def test_score_merge_reads_tables_of_several_files(spark, sf0001):
    got = serving.latest_scores_merge(spark, as_folders(spark, sf0001, "score_log"))
    assert compare(got, sf0001, serving.LATEST_SCORES_MERGE_SQL, ["applicant_id", "model_type"]) > 0


def test_drift_reads_tables_of_several_files(spark, sf0001):
    from scorecraft.streaming.applications import monitor_drift_stream
    got = monitor_drift_stream(spark, as_folders(spark, sf0001, "applications"))
    assert compare(got, sf0001, serving.MONITOR_DRIFT_SQL, ["month", "variable"]) > 0


def test_scoring_reads_tables_of_several_files(spark, sf0001):
    from scorecraft.streaming.applications import score_application_stream
    got = score_application_stream(spark, as_folders(spark, sf0001, "applications"))
    assert compare(got, sf0001, serving.SCORE_APPLICANTS_SQL, ["request_id"]) > 0
