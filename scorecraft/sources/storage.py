"""Where jobs write: the shared folder the cluster names in spark.checkpoint.dir.

Published tables are written to a fresh folder and then renamed into place, so
readers never see a half-written result, and a lost executor only re-runs its
tasks. Nothing here writes to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from spark.checkpoint.dir (or the context's checkpoint folder). Only
    when neither is set, a folder under the SQL warehouse, which a cluster keeps
    on shared storage, is registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = warehouse.rstrip("/") + "/scorecraft-checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(conf), jpath


def path_fingerprint(spark: SparkSession, paths) -> str:
    """A short digest of the paths, sizes and modification times of input files.

    Used to key published results, so a changed input gives a new output folder
    instead of a stale one.
    """
    digest = hashlib.sha1()
    for path in sorted(paths):
        fs, jpath = _hadoop_fs(spark, path)
        digest.update(path.encode())
        if fs.exists(jpath):
            it = fs.listFiles(jpath, True)
            entries = []
            while it.hasNext():
                st = it.next()
                entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
            for entry in sorted(entries):
                digest.update(repr(entry).encode())
    return digest.hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """Output folder of one job for one input fingerprint, under the shared folder."""
    return f"{shared_dir(spark)}/scorecraft/{job}/{key}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def _put_in_place(spark: SparkSession, staging: str, path: str) -> bool:
    """Rename a complete staging folder to `path`; False if that is taken."""
    fs, target = _hadoop_fs(spark, path)
    _, source = _hadoop_fs(spark, staging)
    return not fs.exists(target) and bool(fs.rename(source, target))


def publish_model(spark: SparkSession, fit, path: str) -> str:
    """Save the Spark ML model that `fit()` returns to `path`, unless one is there; then `fit` is not called.

    The model is renamed into place once complete.
    """
    if not exists(spark, f"{path}/metadata"):
        staging = f"{path.rstrip('/').rpartition('/')[0]}/_staging-{uuid.uuid4().hex[:12]}"
        fit().write().save(staging)
        if not _put_in_place(spark, staging, path) and not exists(spark, f"{path}/metadata"):
            raise RuntimeError(f"{path} holds an incomplete model")
    return path


def publish_parquet(df: DataFrame, path: str, partition_by=(), fmt: str = "parquet") -> str:
    """Write `df` once to `path` and return the folder holding the complete result.

    Outputs are keyed by their inputs (see path_fingerprint), so a complete
    folder at `path` already holds these rows and is reused. Otherwise the rows
    go to a staging folder made by this call, which is renamed into place once
    complete. Its name starts with an underscore, so readers of the parent folder
    skip what an interrupted write leaves behind. Fails if `path` is taken by
    anything but a complete result. Existing folders are never deleted.
    """
    spark = df.sparkSession
    if exists(spark, f"{path}/_SUCCESS"):
        return path
    parent = path.rstrip("/").rpartition("/")[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex[:12]}"  # a name with "=" would be read as a partition
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(staging)
    else:
        writer.format(fmt).save(staging)
    if _put_in_place(spark, staging, path) or exists(spark, f"{path}/_SUCCESS"):
        return path
    raise RuntimeError(f"{path} holds an incomplete result")
