"""Session settings every entry point relies on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the operators assume.  The session time zone only affects how
# timestamps are displayed and how zone-less text is read by Spark itself; the
# operators compute UTC days without depending on it, but a UTC session keeps
# displayed values and written files unambiguous.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Lenient JSON: of repeated keys in one object the last one wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Partition values such as landing_dt=2026-03-01 stay text when read back.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # Streaming state lives on local disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the library relies on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """Folder for intermediate tables, below the cluster's checkpoint folder.

    The cluster names a shared, fault-tolerant folder in ``spark.checkpoint.dir``;
    every job that needs to materialise intermediate data writes below it, in a
    fresh sub-folder per call so that concurrent runs never collide.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # Without a checkpoint folder, fall back to the warehouse, which a
        # cluster also keeps on shared storage.
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_txnflow_work")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(root))
    return os.path.join(str(root), "txnflow-" + uuid.uuid4().hex[:12])
