"""Session settings sized to the input, for running the jobs on a cluster.

Shuffle partitions are sized so each holds about `partition_bytes` of shuffled
data at the start; adaptive execution then coalesces small partitions and
splits skewed ones at run time. File splits of `split_bytes` keep scan tasks
short. The settings only apply where the session does not set them already.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1 << 20


def recommended_conf(input_bytes: int, partition_bytes: int = 128 * MB, split_bytes: int = 256 * MB,
                     min_partitions: int = 200, max_partitions: int = 100_000) -> dict:
    """Spark SQL settings for jobs reading about `input_bytes` of Parquet."""
    shuffle = int(min(max_partitions, max(min_partitions, math.ceil(input_bytes / partition_bytes))))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }


def apply_conf(spark: SparkSession, input_bytes: int, **kwargs) -> dict:
    """Set the recommended runtime settings that the session leaves unset; returns those set."""
    applied = {}
    for key, value in recommended_conf(input_bytes, **kwargs).items():
        if key == "spark.ui.enabled":
            continue
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
