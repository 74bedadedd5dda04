"""Session settings that suit these jobs on a cluster.

Adaptive execution re-plans joins from runtime sizes, splits skewed shuffle partitions and
coalesces small ones; shuffle partitions start at a few per core so that partial aggregates
stay small; splits of 128 MB keep per-task memory bounded while scanning line tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(total_cores: int) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }


def get_session(app_name: str, total_cores: int, checkpoint_dir: str, **extra: str) -> SparkSession:
    """A session with the recommended settings and a shared checkpoint folder."""
    builder = SparkSession.builder.appName(app_name).config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in {**recommended_conf(total_cores), **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
