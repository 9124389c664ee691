"""Model evaluation on scored tables: threshold sweep, operating point,
ROC and PR area, subgroup metrics and disparity flags.

All metrics are computed from aggregates: scores are first reduced to counts
per threshold bin or per distinct score, so the work after the first
shuffle is proportional to the number of distinct scores, not visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_div
from ..functions.ranking import running_totals

N_THRESHOLDS = 99  # thresholds k / 100 for k = 1 .. 99


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per model and visit, the latest score (ties: higher score; null lowest),
    dropped when that score is null."""
    order = F.struct("scored_at", "predicted_risk")
    picked = (scores.groupBy("model_version", "hadm_id")
              .agg(F.max_by(F.struct("subject_id", "predicted_risk"), order).alias("s")))
    return (picked.select("model_version", "hadm_id", F.col("s.subject_id").alias("subject_id"),
                          F.col("s.predicted_risk").alias("predicted_risk"))
            .filter(F.col("predicted_risk").isNotNull()))


def scored_set(scores: DataFrame, visits: DataFrame, model_version: str | None = None) -> DataFrame:
    """Latest non-null score per visit joined to the visit label.

    With ``model_version`` only that model; otherwise every model.
    """
    if model_version is not None:
        scores = scores.filter(F.col("model_version") == F.lit(model_version))
    return latest_scores(scores).join(visits.select("hadm_id", "readmit_30d"), on="hadm_id", how="inner")


def _threshold_bin(score: str = "predicted_risk"):
    """Largest k in 0..99 with score >= k/100 (k = 0: positive at no threshold)."""
    s = F.col(score)
    k0 = F.floor(s * F.lit(100.0)).cast("int")
    k1 = F.when(s >= (k0 + 1) / F.lit(100.0), k0 + 1).when(s < k0 / F.lit(100.0), k0 - 1).otherwise(k0)
    return F.least(F.greatest(k1, F.lit(0)), F.lit(N_THRESHOLDS))


def threshold_sweep(spark: SparkSession, scored: DataFrame, group_cols=()) -> DataFrame:
    """TP, FP, FN, recall, precision and F1 at every threshold 0.01..0.99.

    Each visit adds to the counts of one threshold bin (the highest
    threshold it passes); a reverse running sum over the 99 bins gives the
    counts at each threshold. All 99 rows are present per group.
    """
    group_cols = list(group_cols)
    binned = (scored.withColumn("k", _threshold_bin())
              .groupBy(*group_cols, "k")
              .agg(F.sum(F.col("readmit_30d").cast("long")).alias("pos"),
                   F.sum((1 - F.col("readmit_30d")).cast("long")).alias("neg")))
    totals = binned.groupBy(*group_cols).agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
                                              F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))
    full = totals.select(*group_cols, "P", "N",
                         F.explode(F.sequence(F.lit(1), F.lit(N_THRESHOLDS))).alias("k"))
    full = full.join(binned, on=[*group_cols, "k"], how="left").fillna(0, subset=["pos", "neg"])
    w = Window.partitionBy(*group_cols).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    above = (full.withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w))
             .withColumn("fn", F.col("P") - F.col("tp")))
    recall = safe_div("tp", F.col("tp") + F.col("fn"))
    precision = safe_div("tp", F.col("tp") + F.col("fp"))
    out = above.select(*group_cols, (F.col("k") / F.lit(100.0)).alias("threshold"),
                       F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
                       F.col("fn").cast("long").alias("fn"), recall.alias("recall"), precision.alias("precision"))
    f1 = F.when(F.col("recall").isNull() | F.col("precision").isNull(), F.lit(None).cast("double")).otherwise(
        safe_div(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1)


def choose_threshold(sweep: DataFrame, min_recall: float = 0.85, group_cols=()) -> DataFrame:
    """Largest threshold whose recall meets the floor (approved); otherwise the
    smallest threshold with the highest recall (not approved)."""
    group_cols = list(group_cols)
    meets = F.coalesce(F.col("recall") >= F.lit(min_recall), F.lit(False))
    # Sort key: meeting rows first by largest threshold; then by highest recall, smallest threshold.
    key = F.struct(meets.alias("m"),
                   F.when(meets, F.col("threshold")).otherwise(F.lit(None).cast("double")).alias("t_hi"),
                   F.when(~meets, F.col("recall")).alias("r"),
                   (-F.col("threshold")).alias("t_lo"))
    cand = sweep.filter(F.col("recall").isNotNull())
    payload = F.struct("threshold", "recall", "precision", "f1", meets.alias("approved"))
    if group_cols:
        best = cand.groupBy(*group_cols).agg(F.max_by(payload, key).alias("b"))
    else:
        best = cand.agg(F.max_by(payload, key).alias("b"))
    return best.select(*group_cols, "b.threshold", "b.recall", "b.precision", "b.f1", "b.approved")


def score_counts(scored: DataFrame, group_cols=()) -> DataFrame:
    """Positive and negative counts per distinct score."""
    return (scored.groupBy(*group_cols, "predicted_risk")
            .agg(F.sum(F.col("readmit_30d").cast("long")).alias("pos"),
                 F.sum((1 - F.col("readmit_30d")).cast("long")).alias("neg")))


def roc_auc(scored: DataFrame, group_cols=()) -> DataFrame:
    """Area under the ROC curve: share of (positive, negative) pairs ranked
    correctly, ties counting one half. Null when a class is empty.

    Computed from counts per distinct score and running totals of negatives
    below each score, never from pairs.
    """
    group_cols = list(group_cols)
    counts = score_counts(scored, group_cols)
    cum = running_totals(counts, group_cols, "predicted_risk", ["neg"], descending=False)
    # negatives strictly below the score = cum_neg - neg
    contrib = cum.select(*group_cols, "pos", "neg",
                         (F.col("pos") * (F.col("cum_neg") - F.col("neg")) + F.lit(0.5) * F.col("pos") * F.col("neg"))
                         .cast("double").alias("c"))
    agg = contrib.groupBy(*group_cols).agg(F.sum("pos").cast("long").alias("n_pos"),
                                           F.sum("neg").cast("long").alias("n_neg"),
                                           F.sum("c").alias("c"))
    auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(None).cast("double")).otherwise(
        F.col("c") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(*group_cols, "n_pos", "n_neg", auc.alias("auc_roc"))


def pr_auc(scored: DataFrame, group_cols=()) -> DataFrame:
    """Trapezoid area under the precision-recall curve.

    Points are taken at every distinct score in descending order; the curve
    starts at recall 0, precision 1. Null without positives.
    """
    ungrouped = not group_cols
    group_cols = list(group_cols) or ["_all"]
    if ungrouped:
        scored = scored.withColumn("_all", F.lit(0))
    counts = score_counts(scored, group_cols)
    cum = running_totals(counts, group_cols, "predicted_risk", ["pos", "neg"], descending=True)
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"))
    j = cum.join(totals, on=group_cols, how="inner")
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    P = F.col("P").cast("double")
    r1, p1 = tp / P, tp / (tp + fp)
    r0 = tp0 / P
    p0 = F.when((tp0 + fp0) == 0, F.lit(1.0)).otherwise(tp0 / (tp0 + fp0))
    area = j.filter(F.col("P") > 0).select(*group_cols, ((r1 - r0) * (p1 + p0) / F.lit(2.0)).alias("a"))
    summed = area.groupBy(*group_cols).agg(F.sum("a").alias("pr_auc"))
    out = totals.select(*group_cols).join(summed, on=group_cols, how="left")
    return out.drop("_all") if ungrouped else out


def assign_risk_tier(scored: DataFrame, high: float = 0.58, medium: float = 0.30) -> DataFrame:
    from ..functions.columns import risk_tier
    return (scored.withColumn("risk_tier", risk_tier("predicted_risk", high, medium))
            .withColumn("flagged", F.col("predicted_risk") >= F.lit(high)))


def subgroup_metrics(scored: DataFrame, threshold=0.58, dims=("gender", "race", "insurance"),
                     group_cols=()) -> DataFrame:
    """Size, recall and precision per value of each demographic dimension.

    Each visit is unpivoted to one row per dimension and the counts are one
    grouped aggregate. ``threshold`` is a number or a column name.
    """
    group_cols = list(group_cols)
    thr = F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
    pred = (F.col("predicted_risk") >= thr).cast("int")
    y = F.col("readmit_30d")
    stacked = scored.select(
        *group_cols, pred.alias("pred"), y.alias("y"),
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("subgroup_value"))
                            for d in dims])).alias("d"))
    agg = (stacked.groupBy(*group_cols, "d.dimension", "d.subgroup_value")
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.col("pred") * F.col("y")).alias("tp"),
                F.sum(F.col("pred") * (1 - F.col("y"))).alias("fp"),
                F.sum((1 - F.col("pred")) * F.col("y")).alias("fn")))
    return agg.select(*group_cols, "dimension", "subgroup_value", "n",
                      safe_div("tp", F.col("tp") + F.col("fn")).alias("recall"),
                      safe_div("tp", F.col("tp") + F.col("fp")).alias("precision"))


def flag_disparity(metrics: DataFrame, min_n: int = 30, gap: float = 0.15, group_cols=()) -> DataFrame:
    """Flag every eligible subgroup of a dimension whose eligible recall range
    is strictly wider than ``gap``. Eligible: ``n >= min_n`` and a recall;
    two eligible subgroups are needed."""
    part = [*group_cols, "dimension"]
    eligible = (F.col("n") >= F.lit(min_n)) & F.col("recall").isNotNull()
    w = Window.partitionBy(*part)
    r = F.when(eligible, F.col("recall"))
    spread_hi = F.max(r).over(w)
    spread_lo = F.min(r).over(w)
    n_elig = F.count(r).over(w)
    dim_flag = (n_elig >= 2) & ((spread_hi - spread_lo) > F.lit(gap))
    return metrics.select(*metrics.columns,
                          (F.col("n") < F.lit(min_n)).alias("small"),
                          F.coalesce(eligible & dim_flag, F.lit(False)).alias("flagged_concern"))


def compare_rankings(scored: DataFrame, served: str) -> DataFrame:
    """Difference in ROC area between each model and the ``served`` one over the visits
    that both scored, with its standard error.

    ``scored`` has ``model_version, hadm_id, subject_id, predicted_risk, readmit_30d``.
    A visit's placement is the share of visits with the other outcome that a model ranks
    on the right side of it. The error follows from how placements differ between the
    models (DeLong), summed per patient, since a patient's visits are alike. It comes
    from counts per distinct score, never from pairs of visits.
    """
    own = scored.filter(F.col("model_version") == served).select("hadm_id", F.col("predicted_risk").alias("served_risk"))
    both = scored.filter(F.col("model_version") != served).join(own, "hadm_id")
    sides = F.explode(F.array(F.struct(F.lit(1).alias("side"), "predicted_risk"),
                              F.struct(F.lit(-1).alias("side"), F.col("served_risk").alias("predicted_risk"))))
    long = both.select(F.col("model_version").alias("challenger"), "subject_id", "readmit_30d", sides.alias("s"))
    model, score = ["challenger", "side"], ["challenger", "side", "predicted_risk"]
    tallies = score_counts(long.select("challenger", "subject_id", "readmit_30d", "s.*"), ["challenger", "side", "subject_id"])
    cum = running_totals(tallies.groupBy(*score).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")),
                         model, "predicted_risk", ["pos", "neg"])
    lower, higher = F.col("cum_neg") - F.col("neg") / 2, F.col("n_pos") - F.col("cum_pos") + F.col("pos") / 2
    n_pos, n_neg = F.nullif(F.sum("pos"), F.lit(0)), F.nullif(F.sum("neg"), F.lit(0))
    # one row per challenger and side
    areas = cum.groupBy(*model).agg(n_pos.alias("n_pos"), n_neg.alias("n_neg"), F.sum(F.col("pos") + F.col("neg")).alias("n_visits"),
                                    (F.sum(F.col("pos") * lower) / n_pos / n_neg).alias("auc"))
    weights = cum.join(areas, model).select(
        *score, ((lower / F.col("n_neg") - F.col("auc")) / F.col("n_pos")).alias("w_pos"),
        ((higher / F.col("n_pos") - F.col("auc")) / F.col("n_neg")).alias("w_neg"))
    per_patient = tallies.join(weights, score).groupBy("challenger", "subject_id").agg(
        F.sum(F.col("side") * (F.col("pos") * F.col("w_pos") + F.col("neg") * F.col("w_neg"))).alias("w"))
    errors = per_patient.groupBy("challenger").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("standard_error"))
    area = lambda side: F.max(F.when(F.col("side") == side, F.col("auc")))
    difference, error = F.col("auc_difference"), F.col("standard_error")
    return (areas.groupBy("challenger").agg(F.max("n_visits").alias("n_visits"), area(-1).alias("auc_served"), area(1).alias("auc_challenger"))
            .withColumn("auc_difference", F.col("auc_challenger") - F.col("auc_served")).join(errors, "challenger")
            .withColumn("verdict", F.when(difference.isNull(), "undecided").when(difference > 1.96 * error, "better")
                        .when(difference < -1.96 * error, "worse").otherwise("no_difference")))
