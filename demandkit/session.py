"""Session helpers.

``build_session`` is a convenience for command-line runs and tests. Library
operators never create sessions; they take the session that owns their input.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC wall-clock semantics for TIMESTAMP_NTZ
# arithmetic, adaptive execution for shuffle sizing and skewed joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "demandkit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage write there, so a lost executor never forces a
    recomputation of the whole plan. A local session that names no folder gets
    one under its warehouse directory; on a cluster that is an error, since
    only the configured folder is known to be shared.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        log.warning("spark.checkpoint.dir is not set; checkpointing under %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
