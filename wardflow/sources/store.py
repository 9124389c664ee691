"""Published tables that later jobs find again.

A snapshot is a folder of tables made from one state of an input. It gets a
marker once every table is written. Readers take the newest marked snapshot, so
they never see a half-written one or a mixture of two runs, and a run that fails
leaves the previous snapshot in place. Snapshots are keyed by the input's files,
their sizes and modification times: unchanged inputs are found without reading
them, changed ones have no snapshot yet.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from .tables import table_path


def _file_system(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and modification time of every data file at or below ``path``."""
    files, path = _file_system(spark, path)
    found, at = {}, files.listFiles(path, True)
    while at.hasNext():
        status = at.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found[status.getPath().toString()] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def input_key(spark: SparkSession, root: str, *tables: str) -> str:
    """Key of the present state of input tables."""
    files = sorted(f"{name}:{state}" for t in tables for name, state in data_files(spark, table_path(root, t)).items())
    return hashlib.sha256("|".join(files).encode()).hexdigest()[:20]


def new_snapshot(spark: SparkSession, name: str, key: str) -> str:
    """Folder for the tables of a new snapshot, unseen until it is committed."""
    return work_dir(spark, "published", name, key, f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}")


def commit_snapshot(spark: SparkSession, folder: str) -> None:
    """Make a finished snapshot the current one of its key."""
    parent, run = folder.rsplit("/", 1)
    files, marker = _file_system(spark, f"{parent}/_complete/{run}")
    files.create(marker, False).close()


def find_snapshot(spark: SparkSession, name: str, key: str) -> str | None:
    """Folder of the current snapshot of a key, if there is one."""
    parent = work_dir(spark, "published", name, key)
    files, markers = _file_system(spark, f"{parent}/_complete")
    if not files.exists(markers):
        return None
    runs = [m.getPath().getName() for m in files.listStatus(markers)]
    return f"{parent}/{max(runs)}" if runs else None


def publish_snapshot(spark: SparkSession, name: str, key: str, tables: dict[str, DataFrame]) -> str:
    """Write all ``tables`` as the current snapshot of a key."""
    folder = new_snapshot(spark, name, key)
    for table, rows in tables.items():
        rows.write.parquet(f"{folder}/{table}")
    commit_snapshot(spark, folder)
    return folder


def snapshot(spark: SparkSession, name: str, key: str, build: Callable[[], str]) -> str:
    """Folder of the current snapshot of a key; ``build`` makes and commits it if
    there is none."""
    return find_snapshot(spark, name, key) or build()
