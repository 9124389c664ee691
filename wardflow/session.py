"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session settings the library relies on: UTC wall clock, adaptive execution
# (runtime broadcast of measured-small sides, skew-join splitting, partition
# coalescing) and ANSI arithmetic.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "wardflow",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


@contextmanager
def wide_rows(spark: SparkSession):
    """For jobs over tables of many columns: the JVM only interprets methods above
    8,000 bytes, so Spark is to generate smaller ones."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint dir. Only
    when neither is set (a local test session) a folder under the warehouse
    is taken and registered.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    fallback = os.path.join(_warehouse(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Output root for published tables, logs and stream sinks.

    ``wardflow.work.dir`` when set, otherwise ``wardflow`` under the SQL
    warehouse, which a cluster keeps on shared storage.
    """
    root = spark.conf.get("wardflow.work.dir", None) or _join(_warehouse(spark), "wardflow")
    return _join(root, *parts)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new output folder below ``parts`` for one run. Later and concurrent
    runs get folders of their own, so none replaces tables that others read."""
    return work_dir(spark, *parts, f"run-{time.time_ns() // 10 ** 6}-{uuid.uuid4().hex[:12]}")


def _join(root: str, *parts: str) -> str:
    out = root.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out
