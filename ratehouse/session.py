"""Session helpers: a configured session for command-line runs, and shared folders.

Library code never invents machine-local paths. Lineage is cut with reliable
checkpoints in the folder the cluster names in ``spark.checkpoint.dir``; only
when that setting is absent (a laptop or a test) is a folder under the SQL
warehouse directory used instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_ROOT_CONF = "ratehouse.warehouse.root"


def build_session(master: str | None = None, app_name: str = "ratehouse") -> SparkSession:
    """A session with adaptive execution and skew-join splitting on, and UTC clocks."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{_warehouse_dir(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables: ``ratehouse.warehouse.root``, else under the SQL warehouse."""
    root = spark.conf.get(WAREHOUSE_ROOT_CONF, None)
    return (root or f"{_warehouse_dir(spark)}/ratehouse").rstrip("/")
