"""Intermediate tables of a job, written once under the session's shared checkpoint folder.

A written table survives lost executors, cuts the plan's lineage and tells Spark its size, so joins
against a small one are broadcast by Spark's own threshold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.sources.runtime import ensure_importable
from scorecraft.sources.storage import _hadoop_fs, shared_dir


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on executors, and bound what a worker receives at once.

    Texts vary from a word to whole books, so Arrow batches are limited by size. A limit that the
    session sets itself is kept.
    """
    ensure_importable(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


class Scratch:
    """Folders that one job writes its intermediate tables to."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/scorecraft/{job}-{uuid.uuid4().hex[:12]}"
        self._paths: dict[int, str] = {}
        prepare_workers(spark)

    def save(self, df: DataFrame, partition_by=()) -> DataFrame:
        path = f"{self.root}/{len(self._paths):03d}"
        df.write.partitionBy(*partition_by).parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        self._keep = getattr(self, "_keep", []) + [table]
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this object saved and nothing reads any more."""
        fs, path = _hadoop_fs(self.spark, self._paths[id(table)])
        fs.delete(path, True)


def spare(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores appended until no column of `df` has it."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def numbered(df: DataFrame, name: str) -> DataFrame:
    """`df` with a unique row number; save the result before relying on it twice."""
    return df.withColumn(name, F.monotonically_increasing_id())


def split(df: DataFrame, key: str, keys: DataFrame, slots: int = 1 << 26) -> tuple[DataFrame, DataFrame]:
    """Rows of `df` whose `key` may be among `keys` (same column name), and the rows whose key is not.

    Keys are hashed to `slots` bits, 64 to a row, which bounds what is broadcast. Wide rows of the second
    part need no shuffle to be told from the others; only the first part has to be joined exactly.
    """
    row, bit, taken_row, taken_bits = spare(df, "row", "bit", "taken_row", "taken_bits")
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    number = F.floor(slot / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    taken = F.broadcast(keys.select(number[0].alias(taken_row), number[1].alias(bit)).groupBy(taken_row).agg(F.bit_or(bit).alias(taken_bits)))
    among = (F.col(row) == F.col(taken_row)) & (F.col(bit).bitwiseAND(F.col(taken_bits)) != 0)
    numbered_rows = df.select("*", number[0].alias(row), number[1].alias(bit))
    return tuple(numbered_rows.join(taken, among, how).drop(row, bit) for how in ("left_semi", "left_anti"))
