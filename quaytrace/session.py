"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job assumes. UTC makes wall-clock parsing exact; AQE re-plans
# joins and shuffle sizes at run time and splits skewed join partitions (one
# vessel call can carry a large share of all messages).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "quaytrace",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`SESSION_DEFAULTS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if master and master.startswith("local"):
        # In local mode the driver JVM runs every task; give it room for wide plans.
        settings["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    # Runtime-settable options also apply to a session that already existed.
    for k in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
              "spark.sql.adaptive.skewJoin.enabled", "spark.sql.parquet.inferTimestampNTZ.enabled"):
        spark.conf.set(k, settings[k])
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The checkpoint folder for reliable ``checkpoint()`` calls.

    The cluster's ``spark.checkpoint.dir`` is used when set. Otherwise
    ``fallback`` is used if given; a local-mode session without either gets a
    fresh temporary folder, and a cluster session without either is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    root = checkpoint_root(spark)
    if root is None:
        if fallback is None:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a shared folder for this job")
            import tempfile

            fallback = tempfile.mkdtemp(prefix="quaytrace-checkpoints-")
        root = fallback
        if "://" not in root:
            os.makedirs(root, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root
