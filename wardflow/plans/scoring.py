"""Jobs over stored model scores: tiers, threshold sweep and choice, ROC and
PR area, subgroup fairness, the clinical review worklist and the recorded
evaluation of each model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import round_half_up
from ..functions.isotonic import monotone_means
from ..operators import evaluate as evl
from ..operators import monitor as mo
from ..sources import sinks
from ..sources.tables import read_table
from ..session import work_dir
from .context import Cohort

SERVED_MODEL = "gbt_v4"


def _scored(spark: SparkSession, root: str, model_version: str | None):
    c = Cohort(spark, root)
    scored = evl.scored_set(read_table(spark, root, "risk_scores"), c.visits, model_version)
    return c, c.visits, scored


def assign_risk_tier(spark: SparkSession, root: str, model_version: str = SERVED_MODEL,
                     high: float = 0.58, medium: float = 0.30) -> DataFrame:
    """Risk tier and flag of every scored visit of one model."""
    _, _, scored = _scored(spark, root, model_version)
    return evl.assign_risk_tier(scored, high, medium).select(
        "hadm_id", "subject_id", "predicted_risk", "risk_tier", "flagged")


def threshold_sweep(spark: SparkSession, root: str, model_version: str = SERVED_MODEL) -> DataFrame:
    """Confusion counts, recall, precision and F1 at thresholds 0.01..0.99."""
    _, _, scored = _scored(spark, root, model_version)
    return evl.threshold_sweep(spark, scored)


def choose_threshold(spark: SparkSession, root: str, model_version: str = SERVED_MODEL,
                     min_recall: float = 0.85) -> DataFrame:
    """Operating threshold meeting the recall floor, and whether it was met."""
    return evl.choose_threshold(threshold_sweep(spark, root, model_version), min_recall)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC area and class sizes per model version."""
    _, _, scored = _scored(spark, root, None)
    return evl.roc_auc(scored, ["model_version"])


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall area per model version."""
    _, _, scored = _scored(spark, root, None)
    return evl.pr_auc(scored, ["model_version"])


def _with_demographics(c: Cohort, visits: DataFrame, scored: DataFrame) -> DataFrame:
    persons = c.persons.select("subject_id", "gender")
    demo = (visits.select("hadm_id", F.col("subject_id").alias("_visit_subject"), "race", "insurance")
            .join(persons.withColumnRenamed("subject_id", "_visit_subject"), on="_visit_subject", how="left")
            .select("hadm_id", F.coalesce("gender", F.lit("Unknown")).alias("gender"), "race", "insurance"))
    return scored.join(demo, on="hadm_id", how="inner")


def subgroup_metrics(spark: SparkSession, root: str, model_version: str = SERVED_MODEL,
                     threshold: float = 0.58) -> DataFrame:
    """Size, recall and precision per gender, race and insurance value."""
    events, visits, scored = _scored(spark, root, model_version)
    return evl.subgroup_metrics(_with_demographics(events, visits, scored), threshold)


def flag_disparity(spark: SparkSession, root: str, model_version: str = SERVED_MODEL,
                   threshold: float = 0.58, min_n: int = 30, gap: float = 0.15) -> DataFrame:
    """Subgroup size and recall with small-group and recall-gap flags."""
    return evl.flag_disparity(subgroup_metrics(spark, root, model_version, threshold), min_n, gap).select(
        "dimension", "subgroup_value", "n", "recall", "small", "flagged_concern")


def review_worklist_table(scored: DataFrame, n: int = 15) -> DataFrame:
    """The n highest-risk visits, ties by smaller visit id, ranked 1..n."""
    from pyspark.sql import Window
    top = scored.orderBy(F.col("predicted_risk").desc(), F.col("hadm_id").asc()).limit(n)
    w = Window.orderBy(F.col("predicted_risk").desc(), F.col("hadm_id").asc())
    # ``top`` holds at most n rows, so the un-partitioned window is bounded.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "subject_id", "hadm_id",
                      round_half_up("predicted_risk", 4).alias("predicted_risk"),
                      F.col("readmit_30d").cast("int").alias("actual_readmit_30d"),
                      F.lit("PENDING").alias("clinical_signoff"))


def review_worklist(spark: SparkSession, root: str, model_version: str = SERVED_MODEL, n: int = 15,
                    out_path: str | None = None) -> DataFrame:
    """Highest-risk visits for clinical review; also written as CSV with a header."""
    _, _, scored = _scored(spark, root, model_version)
    worklist = review_worklist_table(scored, n)
    sinks.export_csv(worklist.coalesce(1), out_path or work_dir(spark, "reports", "review_worklist"))
    return worklist


MODEL_REGISTRY_SCHEMA = (
    "model_version string, model_type string, training_hash string, chosen_threshold double, "
    "recall double, precision double, f1 double, auc_roc double, pr_auc double, approved boolean, "
    "clinical_signoff string, fairness_report_path string, created_by string, created_at timestamp_ntz")


def evaluation_table(spark: SparkSession, scored: DataFrame, min_recall: float = 0.85) -> DataFrame:
    """Per model: chosen threshold and its metrics, ROC and PR area, approval."""
    g = ["model_version"]
    sweep = evl.threshold_sweep(spark, scored, g)
    chosen = evl.choose_threshold(sweep, min_recall, g)
    n = scored.groupBy(*g).agg(F.count(F.lit(1)).alias("n_scored"))
    return (n.join(chosen, on=g, how="left")
            .join(evl.roc_auc(scored, g).select("model_version", "auc_roc"), on=g, how="left")
            .join(evl.pr_auc(scored, g), on=g, how="left")
            .select("model_version", "n_scored", "threshold", "recall", "precision", "f1", "auc_roc", "pr_auc",
                    F.coalesce("approved", F.lit(False)).alias("approved")))


def evaluate_scored_models(spark: SparkSession, root: str, min_recall: float = 0.85,
                           created_by: str = "wardflow", out_dir: str | None = None) -> DataFrame:
    """Evaluate every model's latest scores and record the result.

    Appends one model-registry row per model (metrics rounded to 4 places)
    and writes model metadata JSON with a nested ``metrics`` object. The
    training hash is the one the model is registered with, null for a model
    not registered before; no fairness report belongs to the new row yet.
    """
    _, _, scored = _scored(spark, root, None)
    table = evaluation_table(spark, scored, min_recall).persist()
    out = out_dir or work_dir(spark, "governance")
    r4 = {c: round_half_up(c, 4) for c in ["threshold", "recall", "precision", "f1", "auc_roc", "pr_auc"]}
    model_type = F.when(F.col("model_version").startswith("enet"), F.lit("elastic_net")).when(
        F.col("model_version").startswith("gbt"), F.lit("boosted_trees")).otherwise(F.lit("unknown"))
    registered = latest_registry(read_table(spark, root, "model_registry")).select("model_version", "training_hash")
    registry_rows = table.join(registered, on="model_version", how="left").select(
        "model_version", model_type.alias("model_type"), "training_hash",
        r4["threshold"].alias("chosen_threshold"), r4["recall"].alias("recall"),
        r4["precision"].alias("precision"), r4["f1"].alias("f1"), r4["auc_roc"].alias("auc_roc"),
        r4["pr_auc"].alias("pr_auc"), "approved", F.lit("pending").alias("clinical_signoff"),
        F.lit(None).cast("string").alias("fairness_report_path"))
    registry_rows = sinks.with_audit_columns(registry_rows, created_by)
    sinks.append_log(registry_rows, f"{out}/model_registry")
    metadata = registry_rows.select(
        "model_version", "model_type", "training_hash", "chosen_threshold",
        F.struct("recall", "precision", "f1", "auc_roc", "pr_auc").alias("metrics"), "approved",
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss").alias("created_at"))
    sinks.write_json_records(metadata, f"{out}/model_metadata")
    return table


def latest_registry(registry: DataFrame) -> DataFrame:
    """Each model's latest registry row (ties by greater training hash)."""
    cols = registry.columns
    picked = registry.groupBy("model_version").agg(
        F.max_by(F.struct(*cols), F.struct("created_at", "training_hash")).alias("r"))
    return picked.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def fairness_audit_table(events: Cohort, visits: DataFrame, scored: DataFrame, registry: DataFrame,
                         min_n: int = 30, gap: float = 0.15) -> DataFrame:
    thresholds = latest_registry(registry).select("model_version", "chosen_threshold")
    with_thr = _with_demographics(events, visits, scored).join(thresholds, on="model_version", how="inner")
    metrics = evl.subgroup_metrics(with_thr, "chosen_threshold", group_cols=["model_version"])
    flagged = evl.flag_disparity(metrics, min_n, gap, group_cols=["model_version"])
    return flagged.select("model_version", "dimension", "subgroup_value", "n", "recall", "precision",
                          F.lit(None).cast("double").alias("auc_roc"), "flagged_concern")


def fairness_audit(spark: SparkSession, root: str, min_n: int = 30, gap: float = 0.15,
                   created_by: str = "wardflow", out_dir: str | None = None) -> DataFrame:
    """Per model, subgroup recall and precision at the registered threshold with
    disparity flags; the rows are appended to a fairness report log."""
    events, visits, scored = _scored(spark, root, None)
    registry = read_table(spark, root, "model_registry")
    table = fairness_audit_table(events, visits, scored, registry, min_n, gap).persist()
    model_type = latest_registry(registry).select("model_version", "model_type")
    rows = table.join(model_type, on="model_version", how="left").select(
        "model_version", "model_type", "dimension", "subgroup_value", "n", "recall", "precision", "auc_roc",
        "flagged_concern")
    sinks.append_log(sinks.with_audit_columns(rows, created_by),
                     (out_dir or work_dir(spark, "governance")) + "/fairness_reports")
    return table


def calibrate_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """The readmission probability that each score of each model stands for.

    Models learn from balanced classes, so their scores are too high. The calibrated
    risk follows the observed outcomes and never falls as the score rises.
    """
    _, _, scored = _scored(spark, root, None)
    counts = scored.groupBy("model_version", "predicted_risk").agg(
        F.count("*").alias("n_visits"), F.sum("readmit_30d").cast("long").alias("n_readmitted"))
    return monotone_means(counts, "model_version", "predicted_risk", "n_visits", "n_readmitted", "calibrated_risk")


def watch_for_retraining(spark: SparkSession, root: str) -> DataFrame:
    """Each model's recall and score drift per month of discharge, and whether new
    training is due. Visits of the last 30 days are left out: their outcome is open."""
    _, visits, scored = _scored(spark, root, None)
    last = visits.agg((F.max("admit_time") - F.expr("interval 30 days")).alias("last"))  # one row
    known = visits.crossJoin(F.broadcast(last)).filter("discharge_time <= last").select("hadm_id", "discharge_time")
    thresholds = (mo.latest_registrations(read_table(spark, root, "model_registry")).filter("chosen_threshold is not null")
                  .select("model_version", F.col("chosen_threshold").alias("threshold")))
    return mo.monthly_performance(scored.join(known, "hadm_id"), thresholds)


def compare_challenger_models(spark: SparkSession, root: str, served: str = SERVED_MODEL) -> DataFrame:
    """Whether another model ranks visits better than the served one, or the difference
    may be chance."""
    _, visits, scored = _scored(spark, root, None)
    return evl.compare_rankings(scored.drop("subject_id").join(visits.select("hadm_id", "subject_id"), "hadm_id"), served)
