"""Session settings the jobs rely on, and where jobs keep what they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings worth having on any cluster that runs these jobs. Adaptive execution coalesces
# small shuffle partitions, splits skewed join partitions (one restaurant or batch can hold a
# large share of all lines) and picks broadcast joins from measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Sizing for a large cluster reading tens of terabytes: start shuffles wide and let adaptive
# execution merge them to about 256 MB per task, split input files into 256 MB scan tasks,
# and split any shuffle partition over 1 GB caused by a hot restaurant, batch or date.
LARGE_CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def apply_large_cluster_conf(spark: SparkSession) -> None:
    """Settings for runs over very large tables (see ``LARGE_CLUSTER_CONF``)."""
    for k, v in LARGE_CLUSTER_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write zones, tables and lineage cuts only below it, never to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/dabba/{name}-{uuid.uuid4().hex[:12]}"
