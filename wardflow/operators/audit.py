"""Lineage and audit rows: table fingerprints, registry upserts, audit
records of served predictions and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import null_safe_text, sha256_text

N_SLICES = 4  # independent 64-bit row hashes summed into the fingerprint


def fingerprint(df: DataFrame, name: str | None = None) -> DataFrame:
    """Order-independent content hash and row count of a table.

    Every row is encoded null-safely as text and hashed four times with
    64-bit xxHash under different seeds (a 256-bit row hash, computed inside
    generated code). The four hashes are summed as exact decimals, so the
    result does not depend on row order or partitioning but changes with any
    row, copy or value; the sums, count and column names are hashed into one
    SHA-256 digest. One aggregate, combined map-side.
    """
    text = null_safe_text(*[F.col(c) for c in df.columns])
    slices = [F.xxhash64(F.lit(f"slice{i}"), text).cast("decimal(38,0)") for i in range(N_SLICES)]
    agg = df.select(*[s.alias(f"s{i}") for i, s in enumerate(slices)]).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(N_SLICES)])
    digest = F.sha2(F.concat_ws(":", F.lit(",".join(df.columns)), F.col("n_rows").cast("string"),
                                *[F.coalesce(F.col(f"s{i}").cast("string"), F.lit("0")) for i in range(N_SLICES)]), 256)
    out = agg.select(F.col("n_rows").cast("long").alias("n_rows"), digest.alias("content_hash"))
    if name is not None:
        out = out.select(F.lit(name).alias("table_name"), "*")
    return out


def upsert_registry(current: DataFrame, updates: DataFrame, keys=("feature_name", "version"),
                    order=("created_at", "leakage_note")) -> DataFrame:
    """One row per key: the latest by ``order`` (nulls lowest) over the
    current rows and the updates. Applying the same updates again changes
    nothing."""
    cols = current.columns
    allrows = current.unionByName(updates.select(*cols))
    picked = allrows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
    return picked.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def audit_rows(predictions: DataFrame, salt: str, env: str = "prod") -> DataFrame:
    """Audit record per served prediction: trace id, salted patient/visit hash,
    input hash, unrounded score, tier and the first 200 characters of the
    driver text."""
    return predictions.select(
        "trace_id",
        sha256_text("subject_id", "hadm_id", salt=salt).alias("patient_id_hash"),
        F.col("input_hash"),
        "model_version", F.col("predicted_risk").alias("risk_score"), "risk_tier",
        F.substring(F.coalesce(F.col("top_drivers"), F.lit("")), 1, 200).alias("explanation_snippet"),
        F.lit(env).alias("env"))
