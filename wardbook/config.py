"""Session settings and shared storage locations.

Jobs that write tables (load jobs, snapshots, streams) place their output
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), in a
fresh sub-folder per run, so that nothing is written to a machine-local path
and lineage can be cut by reading back what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around. AQE re-plans joins at runtime:
# a side whose measured shuffle output is under the broadcast threshold is
# broadcast, anything larger stays a sort-merge join, and skewed partitions
# (the hot room and the hot doctor) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Text dates rely on the strict java.time parser (31-FEB-18 is invalid).
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    # Running counts of streams: state on disk, saved as changes rather than whole.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job must not fall back to a
    machine-local folder on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "for job output and checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{storage_root(spark)}/wardbook/{job}-{uuid.uuid4().hex[:12]}"
