"""Declared schemas of the input tables and readers for them.

Every table is read with an explicit schema, so a file with a drifted
schema fails at the scan instead of deep inside a plan, and Parquet column
pruning and filter pushdown apply from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the raw and governance tables, as DDL.
SCHEMAS = {
    "event_log": (
        "subject_id long, time timestamp_ntz, code string, numeric_value double, "
        "text_value string, hadm_id long, insurance string, language string, "
        "marital_status string, race string"
    ),
    "code_dictionary": "code string, description string",
    "guideline_docs": "doc_name string, icd_tags string, text string",
    "risk_scores": (
        "model_version string, hadm_id long, subject_id long, predicted_risk double, "
        "scored_at timestamp_ntz"
    ),
    "prediction_requests": (
        "request_id long, hadm_id long, endpoint string, icd_families string, "
        "requested_by string, requested_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "llm_responses": (
        "request_id long, llm_model string, response_text string, received_at timestamp_ntz"
    ),
    "predictions_audit": (
        "trace_id string, patient_id_hash string, input_hash string, model_version string, "
        "risk_score double, risk_tier string, explanation_snippet string, env string, "
        "created_by string, created_at timestamp_ntz"
    ),
    "llm_call_log": (
        "trace_id string, model_version string, index_version string, llm_model string, "
        "request_hash string, response_hash string, n_chunks_retrieved int, "
        "fallback_used boolean, created_by string, created_at timestamp_ntz"
    ),
    "model_registry": (
        "model_version string, model_type string, training_hash string, "
        "chosen_threshold double, recall double, precision double, f1 double, "
        "auc_roc double, pr_auc double, approved boolean, clinical_signoff string, "
        "fairness_report_path string, created_by string, created_at timestamp_ntz"
    ),
    "fairness_reports": (
        "model_version string, model_type string, dimension string, subgroup_value string, "
        "n long, recall double, precision double, auc_roc double, flagged_concern boolean, "
        "created_by string, created_at timestamp_ntz"
    ),
    "feature_registry": (
        "feature_name string, version string, window string, computation_source string, "
        "leakage_note string, created_by string, created_at timestamp_ntz"
    ),
}

# Columns whose NaN readings are treated as missing on entry.
NAN_AS_NULL = {
    "event_log": ["numeric_value"],
    "risk_scores": ["predicted_risk"],
    "predictions_audit": ["risk_score"],
    "model_registry": ["chosen_threshold", "recall", "precision", "f1", "auc_roc", "pr_auc"],
    "fairness_reports": ["recall", "precision", "auc_roc"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(col_name: str):
    c = F.col(col_name)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(col_name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table root with its declared schema.

    NaN readings become null, so every later ``isNull`` also covers NaN.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(table_path(root, name))
    nan_cols = NAN_AS_NULL.get(name, [])
    if nan_cols:
        df = df.select(*[nan_to_null(c) if c in nan_cols else F.col(c) for c in df.columns])
    return df


def scan_parquet(spark: SparkSession, *paths: str, schema: str | None = None) -> DataFrame:
    """Read one or more Parquet paths (event shards) as one DataFrame."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*paths)


def register_tables(spark: SparkSession, root: str, names) -> dict:
    """Expose tables of a root as temporary SQL views.

    A table that cannot be read is reported as missing instead of failing the
    whole registration. Returns ``{name: True/False}``.
    """
    status = {}
    for name in names:
        try:
            read_table(spark, root, name).createOrReplaceTempView(name)
            status[name] = True
        except Exception:  # unreadable or absent table
            status[name] = False
    return status


def try_read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read a table, or None when it does not exist or cannot be read."""
    try:
        df = read_table(spark, root, name)
        df.schema  # forces resolution of the path
        return df
    except Exception:
        return None


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table in parallel slices of a numeric partition column."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)
