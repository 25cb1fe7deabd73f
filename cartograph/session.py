"""Spark session settings and the shared folder for written tables.

Jobs write tables and streaming checkpoints under the folder named by the
session setting ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage (HDFS, an object store, a network file system); the
library never invents a machine-local folder there.  Only a ``local[...]``
session without the setting gets a fresh private temporary folder, so tests
and notebooks run without extra configuration.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that matter for the workload: adaptive execution re-plans joins
# and coalesces small shuffle partitions at run time, skew handling splits
# the partition of a hot buyer, and a fixed UTC zone keeps load timestamps
# and calendar dates stable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cartograph", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a session configured for the analytics jobs.

    ``master`` and ``shuffle_partitions`` are left to the cluster defaults
    when not given.  The Spark web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Settings a job may switch on in a caller's running session: they change
# plans, never results.  The session time zone is left as the caller set it.
_RUNTIME_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.parquet.filterPushdown",
)


def apply_runtime_conf(spark: SparkSession) -> None:
    """Switch on adaptive execution and pushdown in a running session."""
    for key in _RUNTIME_KEYS:
        spark.conf.set(key, RECOMMENDED_CONF[key])


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new private temporary folder
    (and the setting is filled in so later calls agree).  Any other session
    without it is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "written tables and checkpoints survive executor loss")
    folder = tempfile.mkdtemp(prefix="cartograph-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")
