"""Jobs over the governance tables: registry views and policies, drift,
fairness roll-up, health, audit-log hygiene, fingerprints and registry
upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as au
from ..operators import monitor as mo
from ..sources import sinks, store
from ..sources.tables import read_table, try_read_table
from ..session import run_dir

MONITORED_TABLES = ["model_registry", "fairness_reports", "feature_registry", "llm_call_log", "predictions_audit"]


def _audit(spark, root):
    return mo.dedupe_by_key(read_table(spark, root, "predictions_audit"), "trace_id")


def score_drift(spark: SparkSession, root: str, baseline=None, min_n: int = 30) -> DataFrame:
    """Drift index of served scores per model against the baseline distribution."""
    return mo.score_drift(_audit(spark, root), baseline, min_n)


def fallback_rate(spark: SparkSession, root: str) -> DataFrame:
    """Summary calls, fallbacks and fallback percentage."""
    return mo.fallback_rate(read_table(spark, root, "llm_call_log"))


def fairness_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Subgroups tested and flagged per model and dimension, with a verdict."""
    return mo.fairness_rollup(read_table(spark, root, "fairness_reports"))


def best_approved_model(spark: SparkSession, root: str) -> DataFrame:
    """The approved model with the highest ROC AUC."""
    return mo.best_approved_model(read_table(spark, root, "model_registry"))


def check_policies(spark: SparkSession, root: str) -> DataFrame:
    """The three registry policies."""
    return mo.check_policies(spark, read_table(spark, root, "model_registry"),
                             read_table(spark, root, "feature_registry"))


def table_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Row count and status of each monitored governance table."""
    return mo.table_completeness(spark, {t: try_read_table(spark, root, t) for t in MONITORED_TABLES})


def monitor_health(spark: SparkSession, root: str) -> DataFrame:
    """One overall health status."""
    return mo.monitor_health(read_table(spark, root, "model_registry"), table_completeness(spark, root))


def model_comparison_view(spark: SparkSession, root: str) -> DataFrame:
    """Latest metrics per registered model, best ROC AUC first."""
    return mo.model_comparison(read_table(spark, root, "model_registry"))


def dedupe_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per trace id with its number of copies."""
    return mo.dedupe_by_key(read_table(spark, root, "predictions_audit"), "trace_id", "n_copies")


def tier_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows whose tier disagrees with the tier of their score."""
    return mo.tier_mismatches(_audit(spark, root))


def table_fingerprint(spark: SparkSession, root: str, tables=("event_log", "guideline_docs")) -> DataFrame:
    """Order-independent content hash and row count of the lineage inputs."""
    out = None
    for t in tables:
        fp = au.fingerprint(read_table(spark, root, t), t)
        out = fp if out is None else out.unionByName(fp)
    return out


def upsert_feature_registry(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Merge registrations so each (feature, version) has one current row,
    written as a new registry snapshot."""
    rows = read_table(spark, root, "feature_registry")
    merged = au.upsert_registry(rows.limit(0), rows)
    path = out_path or run_dir(spark, "governance", "feature_registry_snapshot")
    sinks.publish_table(merged, path)
    return spark.read.parquet(path)


METADATA_KEYS = ["model_version", "model_type", "training_hash", "chosen_threshold", "metrics", "approved"]


def registry_metadata_documents(registry: DataFrame) -> DataFrame:
    """Model metadata JSON documents built from registry rows."""
    return registry.select(
        "model_version", "created_at",
        F.to_json(F.struct("model_version", "model_type", "training_hash", "chosen_threshold",
                           F.struct("recall", "precision", "f1", "auc_roc", "pr_auc").alias("metrics"),
                           "approved")).alias("json"))


def model_metadata_files(spark: SparkSession, root: str) -> str:
    """Folder of the metadata files that go with the present model registry, one
    folder ``source=<version>@<time>`` for each registration. They are written once,
    when the registry has changed."""
    def publish() -> str:
        folder = store.new_snapshot(spark, "model_metadata", key)
        registry_metadata_documents(registry).select(source, "json").write.partitionBy("source").text(f"{folder}/documents")
        store.commit_snapshot(spark, folder)
        return folder

    registry, key = read_table(spark, root, "model_registry"), store.input_key(spark, root, "model_registry")
    source = F.concat_ws("@", "model_version", F.col("created_at").cast("string")).alias("source")
    return f"{store.snapshot(spark, 'model_metadata', key, publish)}/documents"


def validate_model_metadata_json(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Whether the saved metadata of every registered model is valid JSON and has the
    six required keys. A registration whose file is gone fails too.

    With ``path``, the JSON lines files under it are checked instead (one document
    per line).
    """
    if path:
        docs = spark.read.text(path).select(F.input_file_name().alias("source"), F.col("value").alias("json"))
    else:
        saved = spark.read.schema("json string, source string").text(model_metadata_files(spark, root))
        registered = read_table(spark, root, "model_registry").select(
            F.concat_ws("@", "model_version", F.col("created_at").cast("string")).alias("source")).distinct()
        docs = registered.join(saved, "source", "left")
    return mo.validate_json_records(docs, METADATA_KEYS)


def publish_dashboard_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five listings of the governance dashboard as one snapshot, so that
    readers never mix two runs, and report rows and newest source row of each."""
    read = lambda name: read_table(spark, root, name)
    reports = read("fairness_reports").filter(
        F.when(F.col("dimension") == "race", F.col("n") >= 30).otherwise(F.col("recall").isNotNull()))
    registry, features, calls, audit = read("model_registry"), read("feature_registry"), read("llm_call_log"), _audit(spark, root)
    listings = {
        "models": (mo.model_comparison(registry), registry),
        "subgroups": (reports.select("model_version", "dimension", "subgroup_value", "n", "recall", "flagged_concern")
                      .orderBy("model_version", "dimension", F.col("recall").asc_nulls_last()), reports),
        "audit": (audit.select("trace_id", "model_version", "risk_score", "risk_tier", "created_at"), audit),
        "calls": (calls.select("trace_id", "llm_model", "n_chunks_retrieved", "fallback_used", "created_at"), calls),
        "features": (au.upsert_registry(features.limit(0), features).select("feature_name", "version", "leakage_note"), features)}
    tables = ["model_registry", "fairness_reports", "predictions_audit", "llm_call_log", "feature_registry"]
    folder = store.publish_snapshot(spark, "dashboard", store.input_key(spark, root, *tables),
                                    {name: rows for name, (rows, _) in listings.items()})
    sizes = [spark.read.parquet(f"{folder}/{name}").agg(F.count("*").alias("n_rows"))
             .crossJoin(source.agg(F.max("created_at").alias("latest_created_at")))  # one row each
             .select(F.lit(name).alias("listing"), "n_rows", "latest_created_at") for name, (_, source) in listings.items()]
    return reduce(DataFrame.unionByName, sizes)
