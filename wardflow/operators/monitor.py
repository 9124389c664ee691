"""Monitoring and policy checks over the governance tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import risk_tier, round_half_up

# Expected share of served scores in each tenth of [0, 1]: the fixed
# baseline distribution of the drift index.
PSI_BASELINE = [0.35, 0.25, 0.15, 0.08, 0.06, 0.04, 0.03, 0.02, 0.01, 0.01]
PSI_EPS = 1e-6


def dedupe_by_key(df: DataFrame, key: str, count_col: str | None = None) -> DataFrame:
    """One row per key where rows sharing the key are copies; optionally the
    number of copies. ``first`` per key combines map-side."""
    others = [c for c in df.columns if c != key]
    aggs = [F.first(c).alias(c) for c in others]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(key).agg(*aggs).select(key, *others, *([count_col] if count_col else []))


def score_bin(c="risk_score"):
    """Right-closed tenth of [0, 1] (0 falls in the first); null outside."""
    s = F.col(c)
    k = F.ceil(s * F.lit(10.0)).cast("int")
    k = F.when(s > k / F.lit(10.0), k + 1).when((k >= 1) & (s <= (k - 1) / F.lit(10.0)), k - 1).otherwise(k)
    k = F.when(s == 0, F.lit(1)).otherwise(k)
    return F.when((s >= 0) & (s <= 1), k)


def score_drift(audit: DataFrame, baseline=None, min_n: int = 30) -> DataFrame:
    """Population stability index of scores per model against a baseline."""
    base = list(baseline or PSI_BASELINE)
    rows = audit.select("model_version", score_bin("risk_score").alias("bin"))
    n = rows.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"))
    counts = rows.filter(F.col("bin").isNotNull()).groupBy("model_version", "bin").agg(F.count(F.lit(1)).alias("cnt"))
    expected = F.array(*[F.lit(float(e)) for e in base])
    grid = n.select("model_version", "n", F.explode(F.sequence(F.lit(1), F.lit(len(base)))).alias("bin"))
    j = grid.join(counts, on=["model_version", "bin"], how="left")
    a = F.coalesce("cnt", F.lit(0)) / F.col("n")
    e = F.element_at(expected, F.col("bin"))
    term = (a - e) * F.log((a + F.lit(PSI_EPS)) / (e + F.lit(PSI_EPS)))
    psi = j.groupBy("model_version", "n").agg(F.sum(term).alias("psi"))
    ok = F.col("n") >= F.lit(min_n)
    status = (F.when(~ok, F.lit("INSUFFICIENT_DATA")).when(F.col("psi") < 0.10, F.lit("LOW"))
              .when(F.col("psi") < 0.25, F.lit("MODERATE")).otherwise(F.lit("HIGH")))
    return psi.select("model_version", F.col("n").cast("long").alias("n"),
                      F.when(ok, F.col("psi")).alias("psi"), status.alias("status"))


def monthly_performance(scored: DataFrame, thresholds: DataFrame, min_n: int = 30, min_recall: float = 0.85,
                        max_psi: float = 0.25) -> DataFrame:
    """Recall and score drift per model and month of discharge, and whether either
    calls for new training.

    ``scored`` has ``model_version, predicted_risk, readmit_30d, discharge_time``;
    models without a threshold are left out. Months with fewer than ``min_n`` visits
    call for nothing.
    """
    keys = ["model_version", "month"]
    rows = scored.join(thresholds, "model_version").withColumn("month", F.trunc("discharge_time", "month"))
    returned = F.col("readmit_30d") == 1
    found = F.count_if(returned & (F.col("predicted_risk") >= F.col("threshold"))) / F.nullif(F.count_if(returned), F.lit(0))
    recall = rows.groupBy(*keys).agg(F.count("*").alias("n_scored"), found.alias("recall"))
    drift = score_drift(rows.select(F.struct(*keys).alias("model_version"), F.col("predicted_risk").alias("risk_score")), min_n=min_n)
    due = (F.col("n_scored") >= min_n) & (F.coalesce(F.col("recall") < min_recall, F.lit(False))
                                         | F.coalesce(F.col("psi") >= max_psi, F.lit(False)))
    return (recall.join(drift.select("model_version.*", "psi"), keys)
            .select(*keys, "n_scored", "recall", "psi", due.alias("retrain_due")))


def feature_drift(reference: DataFrame, current: DataFrame, n_bins: int = 10, min_n: int = 30,
                  accuracy: int = 10000) -> DataFrame:
    """Population stability index per predictor of ``current`` values
    against bins cut at the ``reference`` values' quantiles.

    Both inputs are long ``(predictor, x)``. Cut points are the reference's
    1/n_bins .. (n_bins-1)/n_bins quantiles from a bounded sketch, with
    repeats removed (an indicator yields two cut values at most); a value
    falls in the bin numbered by how many cut points lie below it, a null in
    bin -1. Shares of empty bins count as 0:
    psi = sum((a - e) * ln((a + 1e-6) / (e + 1e-6))), a the current and e the
    reference share. Status as for score drift; fewer than ``min_n`` current
    values gives a null psi and 'INSUFFICIENT_DATA'.
    """
    probs = [i / n_bins for i in range(1, n_bins)]
    cuts = (reference.filter(F.col("x").isNotNull()).groupBy("predictor")
            .agg(F.array_distinct(F.percentile_approx("x", probs, accuracy)).alias("cuts")))

    def binned(df, tag):
        # one row of cut points per predictor goes to the values, not all values to their predictor's task
        b = df.join(F.broadcast(cuts), on="predictor", how="left").select(
            "predictor", F.when(F.col("x").isNull(), F.lit(-1))
            .otherwise(F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")),
                                       lambda c: c < F.col("x")))).alias("bin"))
        counts = b.groupBy("predictor", "bin").agg(F.count(F.lit(1)).alias(f"cnt_{tag}"))
        totals = counts.groupBy("predictor").agg(F.sum(f"cnt_{tag}").alias(f"n_{tag}"))
        return counts, totals

    ref_counts, ref_n = binned(reference, "ref")
    cur_counts, cur_n = binned(current, "cur")
    grid = (ref_counts.join(cur_counts, on=["predictor", "bin"], how="full_outer")
            .join(ref_n, on="predictor", how="left").join(cur_n, on="predictor", how="left"))
    e = F.coalesce(F.col("cnt_ref"), F.lit(0)) / F.col("n_ref")
    a = F.coalesce(F.col("cnt_cur"), F.lit(0)) / F.col("n_cur")
    term = (a - e) * F.log((a + F.lit(PSI_EPS)) / (e + F.lit(PSI_EPS)))
    psi = grid.groupBy("predictor").agg(F.first("n_ref", ignorenulls=True).alias("n_ref"),
                                        F.first("n_cur", ignorenulls=True).alias("n_cur"),
                                        F.sum(term).alias("psi"))
    n_cur = F.coalesce(F.col("n_cur"), F.lit(0))
    ok = (n_cur >= F.lit(min_n)) & F.col("n_ref").isNotNull()
    status = (F.when(~ok, F.lit("INSUFFICIENT_DATA")).when(F.col("psi") < 0.10, F.lit("LOW"))
              .when(F.col("psi") < 0.25, F.lit("MODERATE")).otherwise(F.lit("HIGH")))
    return psi.select("predictor", F.coalesce(F.col("n_ref"), F.lit(0)).cast("long").alias("n_reference"),
                      n_cur.cast("long").alias("n_current"), F.when(ok, F.col("psi")).alias("psi"),
                      status.alias("status"))


def fallback_rate(call_log: DataFrame) -> DataFrame:
    """Calls, fallbacks and fallback percentage (one decimal); 0 when empty."""
    agg = call_log.agg(F.count(F.lit(1)).alias("n_calls"),
                       F.count_if(F.coalesce(F.col("fallback_used"), F.lit(False))).alias("n_fallbacks"))
    pct = F.when(F.col("n_calls") == 0, F.lit(0.0)).otherwise(
        F.floor(F.lit(1000.0) * F.col("n_fallbacks") / F.col("n_calls") + F.lit(0.5)) / F.lit(10.0))
    return agg.select(F.col("n_calls").cast("long"), F.col("n_fallbacks").cast("long"), pct.alias("fallback_pct"))


def fairness_rollup(reports: DataFrame, min_n: int = 30) -> DataFrame:
    """Subgroups tested and flagged per model and dimension, plus 'ALL'."""
    tested = F.col("n") >= F.lit(min_n)
    agg = (reports.rollup("model_version", "dimension")
           .agg(F.count_if(tested).alias("n_tested"),
                F.count_if(tested & F.coalesce(F.col("flagged_concern"), F.lit(False))).alias("n_flagged"),
                F.grouping_id().alias("_g"))
           .filter(F.col("_g") < 3))
    verdict = (F.when(F.col("n_tested") == 0, F.lit("NO_DATA")).when(F.col("n_flagged") > 0, F.lit("FLAGGED"))
               .otherwise(F.lit("CLEAR")))
    return agg.select("model_version",
                      F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("dimension")).alias("dimension"),
                      F.col("n_tested").cast("long"), F.col("n_flagged").cast("long"), verdict.alias("verdict"))


def best_approved_model(registry: DataFrame) -> DataFrame:
    """The approved row with the highest ROC AUC (ties: later, then smaller version)."""
    top = (registry.filter(F.col("approved"))
           .orderBy(F.col("auc_roc").desc_nulls_last(), F.col("created_at").desc(), F.col("model_version").asc())
           .limit(1))
    return top.select("model_version", "model_type", "chosen_threshold", "recall", "auc_roc")


def check_policies(spark: SparkSession, registry: DataFrame, features: DataFrame, min_recall: float = 0.85) -> DataFrame:
    """Three registry policies with pass flag and violation count."""
    r = registry.agg(
        F.count_if(F.col("approved")).alias("n_approved"),
        F.count_if(F.col("approved") & F.col("recall").isNotNull() & (F.col("recall") < F.lit(min_recall))).alias("n_low"))
    f = features.agg(F.count(F.lit(1)).alias("n_features"),
                     F.count_if(F.col("leakage_note").isNotNull()
                                & (F.regexp_replace("leakage_note", r"^\s+|\s+$", "") == "")).alias("n_blank"))
    rr, ff = r.collect()[0], f.collect()[0]
    rows = [(1, "model_approved", rr["n_approved"] > 0, 0 if rr["n_approved"] > 0 else 1),
            (2, "approved_recall_floor", rr["n_low"] == 0, rr["n_low"]),
            (3, "feature_registry_documented", ff["n_features"] > 0 and ff["n_blank"] == 0, ff["n_blank"])]
    return spark.createDataFrame(rows, "policy_id int, policy string, passed boolean, n_violations long")


def table_completeness(spark: SparkSession, tables: dict, exists_is_enough=("predictions_audit",)) -> DataFrame:
    """Row count and status per table: OK, EMPTY or MISSING (``None`` frame)."""
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.createDataFrame([(name, 0, "MISSING")], "table_name string, n_rows long, status string"))
            continue
        cnt = df.agg(F.count(F.lit(1)).alias("n_rows"))
        ok = (F.col("n_rows") > 0) | F.lit(name in exists_is_enough)
        parts.append(cnt.select(F.lit(name).alias("table_name"), F.col("n_rows").cast("long"),
                                F.when(ok, F.lit("OK")).otherwise(F.lit("EMPTY")).alias("status")))
    return reduce(DataFrame.unionByName, parts)


def monitor_health(registry: DataFrame, completeness: DataFrame, min_recall: float = 0.85) -> DataFrame:
    r = registry.agg(
        (F.count_if(F.col("approved")) > 0).alias("has_approved"),
        (F.count_if(F.col("approved") & F.col("recall").isNotNull() & (F.col("recall") < F.lit(min_recall))) == 0)
        .alias("recall_ok"))
    t = completeness.agg((F.count_if(F.col("status") != "OK") == 0).alias("tables_ok"))
    rr, tt = r.collect()[0], t.collect()[0]
    healthy = rr["has_approved"] and rr["recall_ok"] and tt["tables_ok"]
    return registry.sparkSession.createDataFrame(
        [(rr["has_approved"], rr["recall_ok"], tt["tables_ok"], "HEALTHY" if healthy else "ATTENTION_REQUIRED")],
        "has_approved boolean, recall_ok boolean, tables_ok boolean, status string")


def latest_registrations(registry: DataFrame) -> DataFrame:
    """The latest registry row of each model."""
    cols = registry.columns
    return (registry.groupBy("model_version")
            .agg(F.max_by(F.struct(*cols), F.struct("created_at", "training_hash")).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in cols]))


def model_comparison(registry: DataFrame) -> DataFrame:
    """Latest registry row per model, metrics rounded to 3 places, best ROC AUC first."""
    from pyspark.sql import Window
    latest = latest_registrations(registry)
    metrics = ["chosen_threshold", "recall", "precision", "f1", "auc_roc", "pr_auc"]
    # One row per registered model version: a small listing, ranked in one window.
    w = Window.orderBy(F.col("auc_roc").desc_nulls_last(), F.col("model_version").asc())
    return latest.select(F.row_number().over(w).cast("int").alias("position"), "model_version", "model_type",
                         *[round_half_up(m, 3).alias(m) for m in metrics], "approved")


def tier_mismatches(audit: DataFrame, high: float = 0.58, medium: float = 0.30) -> DataFrame:
    return (audit.withColumn("expected_tier", risk_tier("risk_score", high, medium))
            .filter(~F.col("risk_tier").eqNullSafe(F.col("expected_tier")))
            .select("trace_id", "model_version", "risk_score", "risk_tier", "expected_tier"))


def validate_json_records(docs: DataFrame, required, text_col: str = "json") -> DataFrame:
    """Per document: valid JSON object, missing required top-level keys, pass flag."""
    keys = F.json_object_keys(F.col(text_col))
    req = F.array(*[F.lit(k) for k in required])
    missing = F.when(keys.isNull(), req).otherwise(F.array_except(req, keys))
    return docs.select("*", keys.isNotNull().alias("valid_json"), missing.alias("missing_keys"),
                       (keys.isNotNull() & (F.size(missing) == 0)).alias("passed"))
