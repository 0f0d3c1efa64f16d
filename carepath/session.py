"""Spark session defaults and the shared working folder.

The reports rely on adaptive query execution: it turns shuffle joins into
broadcast joins only when the measured side is small, splits skewed join
partitions, and coalesces small shuffle partitions.  Those settings are turned
on here for sessions we build; an existing cluster session is left as it is.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from typing import Any

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Tables partitioned by day have many folders, which Spark otherwise lists in a task each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carepath",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above (used by the command line and tests)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stages and written outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  When the
    setting is unset on a local session (tests, a laptop) a fresh folder is made
    and registered; on a cluster an unset checkpoint folder is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="carepath-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The Hadoop file system that holds ``path``, and ``path`` as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared working folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Where the whole-job runners write their named outputs.

    ``CAREPATH_OUTPUT_DIR`` overrides it; otherwise a folder under the shared
    working folder is used.
    """
    root = os.environ.get("CAREPATH_OUTPUT_DIR")
    if root:
        return root.rstrip("/")
    return f"{work_dir(spark)}/outputs"
