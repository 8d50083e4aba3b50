"""Stream sources and idempotent, versioned batch outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.sources.storage import exists, is_folder, publish_parquet
from scorecraft.sources.tables import table_path


def table_files(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of the files of table `name`, which is one Parquet file or a folder of them."""
    path = table_path(base, name)
    return (path, "*") if is_folder(spark, path) else tuple(path.rsplit("/", 1))


def file_stream(spark: SparkSession, folder: str, pattern: str, schema, max_files: int | None = None) -> DataFrame:
    """Files of `folder` whose name matches `pattern`, read as they arrive."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_until_caught_up(writer, checkpoint: str):
    """Process everything available now, then stop (resumable from `checkpoint`)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class VersionedTable:
    """A table rewritten by micro-batches: each batch writes version v=<batch id>.

    A version is complete once its folder holds _SUCCESS; a replayed batch
    finds its version complete and writes nothing, so replays are harmless.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def latest(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        if not fs.exists(p):
            return None
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
        done = [n for n in names if n.startswith("v=") and exists(spark, f"{self.root}/{n}/_SUCCESS")]
        return f"{self.root}/{done[-1]}" if done else None

    def read(self, spark: SparkSession, schema=None):
        path = self.latest(spark)
        if path is None:
            return None
        return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)

    def write(self, df: DataFrame, version: int, partition_by=()) -> str:
        return publish_parquet(df, self.path(version), partition_by=partition_by)


class BucketedState:
    """A keyed table split into hash buckets, each rewritten only when touched.

    Batch v writes the new rows of the buckets it touches under v=<v>/bucket=<b>,
    then a manifest naming, for every bucket, the batch holding its current rows.
    Readers follow the newest manifest, so a half-written batch is never read
    and a replayed batch (its manifest present) is skipped.
    """

    def __init__(self, root: str, buckets: int = 64):
        self.root = root.rstrip("/")
        self.buckets = buckets

    def bucket(self, *keys):
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifest/v={version:012d}.json"

    def manifest(self, spark: SparkSession):
        import json
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_manifest")
        fs = p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        if not fs.exists(p):
            return -1, {}
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().endswith(".json"))
        if not names:
            return -1, {}
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self.root}/_manifest/{names[-1]}"))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = reader.readLine()
        reader.close()
        version = int(names[-1][2:-5])
        return version, {int(b): int(v) for b, v in json.loads(text).items()}

    def has_version(self, spark: SparkSession, version: int) -> bool:
        return exists(spark, self._manifest_path(version))

    def paths(self, spark: SparkSession, buckets=None) -> list:
        _, current = self.manifest(spark)
        wanted = current if buckets is None else {b: current[b] for b in buckets if b in current}
        return [f"{self.root}/v={v:012d}/bucket={b}" for b, v in sorted(wanted.items())
                if exists(spark, f"{self.root}/v={v:012d}/bucket={b}")]

    def read(self, spark: SparkSession, schema, buckets=None):
        paths = self.paths(spark, buckets)
        return spark.read.schema(schema).parquet(*paths) if paths else None

    def write(self, spark: SparkSession, df: DataFrame, version: int, touched) -> None:
        """Write the rows of the touched buckets (df has a `bucket` column), then the manifest.

        The manifest is renamed into place once complete, so a stop on the way leaves the batch undone.
        """
        import json
        publish_parquet(df, f"{self.root}/v={version:012d}", partition_by=["bucket"])
        _, current = self.manifest(spark)
        current.update({int(b): version for b in touched})
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(self._manifest_path(version))
        fs = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        draft = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_manifest/_draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps({str(b): v for b, v in current.items()}).encode()))
        out.close()
        if not fs.rename(draft, target):
            raise RuntimeError(f"cannot put {target} in place")
