"""Streaming jobs: request de-duplication, hourly tier counts and daily
fallback counts, each resumable from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import event_kind
from ..operators.events import admission_order
from ..operators.outcomes import early_returns
from .incremental import read_partials, run_incremental, stream_locations, stream_table

REQUEST_PAYLOAD = ["hadm_id", "endpoint", "icd_families", "requested_by", "requested_at"]


def _request_partial(batch: DataFrame) -> DataFrame:
    order = F.struct("received_at", *REQUEST_PAYLOAD)
    return batch.groupBy("request_id").agg(
        F.min_by(F.struct(*REQUEST_PAYLOAD), order).alias("first"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_arrivals"))


def dedupe_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """One row per request id (its first arrival) with arrival count and
    first and last arrival time, over requests read as a stream.

    Each micro-batch is reduced per request id; the partials of all batches
    are merged, so retries arriving in later batches, however late, are
    counted and never duplicate a request.
    """
    ckpt, sink = stream_locations(spark, "dedupe_request_stream", root, "prediction_requests")
    run_incremental(stream_table(spark, root, "prediction_requests"), _request_partial, ckpt, sink)
    schema = ("request_id long, first struct<hadm_id:long,endpoint:string,icd_families:string,requested_by:string,"
              "requested_at:timestamp_ntz>, first_received_at timestamp_ntz, last_received_at timestamp_ntz, "
              "n_arrivals long")
    parts = read_partials(spark, sink, schema)
    merged = parts.groupBy("request_id").agg(
        F.min_by("first", F.struct("first_received_at", "first")).alias("first"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("n_arrivals").cast("long").alias("n_arrivals"))
    return merged.select("request_id", *[F.col(f"first.{c}").alias(c) for c in REQUEST_PAYLOAD],
                         "first_received_at", "last_received_at", "n_arrivals")


AUDIT_FIELDS = ["created_at", "model_version", "risk_tier", "risk_score"]


def _trace_partial(batch: DataFrame) -> DataFrame:
    row = F.struct(*AUDIT_FIELDS)
    return batch.groupBy("trace_id").agg(F.min(row).alias("row"))


def hourly_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Served predictions and mean score per model, tier and hour, from the
    audit log read as a stream.

    Each micro-batch keeps one row per trace id, and the batches are merged the
    same way on read. So a copy counts once and a late row is counted, however
    far apart they arrive.
    """
    ckpt, sink = stream_locations(spark, "hourly_tier_counts", root, "predictions_audit")
    run_incremental(stream_table(spark, root, "predictions_audit"), _trace_partial, ckpt, sink)
    parts = read_partials(spark, sink, "trace_id string, row struct<created_at:timestamp_ntz,model_version:string,"
                                       "risk_tier:string,risk_score:double>")
    rows = parts.groupBy("trace_id").agg(F.min("row").alias("row")).select("row.*")
    score = F.when(~F.isnan("risk_score"), F.col("risk_score"))
    return rows.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("window_start"), "model_version",
                        "risk_tier").agg(F.count(F.lit(1)).alias("n_predictions"), F.avg(score).alias("mean_score"))


def _daily_partial(batch: DataFrame) -> DataFrame:
    return (batch.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.coalesce(F.col("fallback_used"), F.lit(False))).alias("f")))


def daily_fallback_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary calls, fallbacks and fallback share, from the call log
    read as a stream."""
    ckpt, sink = stream_locations(spark, "daily_fallback_stream", root, "llm_call_log")
    run_incremental(stream_table(spark, root, "llm_call_log"), _daily_partial, ckpt, sink)
    parts = read_partials(spark, sink, "day date, n long, f long")
    merged = parts.groupBy("day").agg(F.sum("n").cast("long").alias("n_calls"),
                                      F.sum("f").cast("long").alias("n_fallbacks"))
    return merged.select("day", "n_calls", "n_fallbacks", (F.col("n_fallbacks") / F.col("n_calls")).alias("fallback_share"))


def _visit_partial(batch: DataFrame) -> DataFrame:
    linked = batch.filter(F.col("hadm_id").isNotNull()).withColumn("kind", event_kind("code"))
    of = lambda kind, value: F.min(F.when(F.col("kind") == kind, value))
    return linked.filter(F.col("kind").isin("HOSPITAL_ADMISSION", "HOSPITAL_DISCHARGE")).groupBy("hadm_id").agg(
        of("HOSPITAL_ADMISSION", admission_order()).alias("admission"), of("HOSPITAL_DISCHARGE", F.col("time")).alias("discharge_time"))


def stream_readmission_alerts(spark: SparkSession, root: str) -> DataFrame:
    """An alert for every admission within 30 days of the patient's last discharge,
    from the event log read as a stream.

    Each micro-batch keeps its first admission and discharge event per visit. The
    alerts come from the first over all batches, so an event that arrives late
    corrects, adds or withdraws the alerts that it touches.
    """
    ckpt, sink = stream_locations(spark, "stream_readmission_alerts", root, "event_log")
    run_incremental(stream_table(spark, root, "event_log"), _visit_partial, ckpt, sink)
    parts = spark.read.parquet(sink)
    visits = parts.groupBy("hadm_id").agg(F.min("admission").alias("a"), F.min("discharge_time").alias("discharge_time"))
    return early_returns(visits.select("hadm_id", "a.subject_id", F.col("a.time").alias("admit_time"), "discharge_time"))
