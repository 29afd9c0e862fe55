"""Session settings the operators rely on, and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every query needs for correct results: log times are zone-less and
# read as UTC, and datetime parsing follows the strict (non-legacy) rules.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
}

# Settings that help at scale but do not change results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stateful streams (running word counts, message de-duplication) keep every key forever.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def builder(app_name: str = "clickflow", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the library's settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**REQUIRED_CONF, **RECOMMENDED_CONF}.items():
        b = b.config(key, value)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, counter stores and lineage cuts all live below it so
    that a lost executor or a restarted driver finds them again.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    spark.sparkContext.setCheckpointDir(conf_dir)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder itself, stable across applications.

    ``checkpoint_root`` adds a per-application subfolder; long-running jobs that
    must find their checkpoint again after a restart live directly below this.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf_dir:
        return conf_dir.rstrip("/")
    return checkpoint_root(spark).rsplit("/", 1)[0]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/clickflow/{name}-{uuid.uuid4().hex[:12]}"
