"""Writers: published tables, append-only logs, CSV exports and JSON metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Overwrite a published table; rerunning replaces, never appends."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_log(df: DataFrame, path: str, partition_by=None) -> str:
    """Append one batch to an append-only log; the first write creates it."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def log_run(df: DataFrame, path: str, run_id: str) -> str:
    """Append the rows of one run to a log; repeating the run replaces its own."""
    df.write.mode("overwrite").parquet(f"{path}/run_id={run_id}")
    return path


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an append-only log, or an empty frame with its schema if absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception:  # log not written yet
        return spark.createDataFrame([], schema)


def export_csv(df: DataFrame, path: str) -> str:
    """Write a table as CSV files with a header line. Quotes inside values are doubled,
    as spreadsheets expect; a null is left blank and an empty text is ``""``."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return path


def write_json_records(df: DataFrame, path: str) -> str:
    """Write rows (nested structs included) as JSON lines."""
    df.write.mode("overwrite").json(path)
    return path


def read_json_records(spark: SparkSession, path: str, schema: str | None = None,
                      multiline: bool = False) -> DataFrame:
    reader = spark.read.option("multiLine", multiline)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def with_audit_columns(df: DataFrame, created_by: str, created_at=None) -> DataFrame:
    """Add ``created_by`` and ``created_at``; the clock is an argument so runs reproduce."""
    ts = F.lit(created_at).cast("timestamp_ntz") if created_at is not None else \
        F.current_timestamp().cast("timestamp_ntz")
    return df.withColumn("created_by", F.lit(created_by)).withColumn("created_at", ts)
