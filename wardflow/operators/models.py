"""Readmission classifiers, scoring, explanations and permutation importance.

Models are MLlib estimators trained on the encoded, class-balanced training
matrix. Scoring carries ids, label and raw demographic columns through the
transform instead of binding results back by position.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, \
    LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import keyed_uniform, round_half_up
from ..session import checkpoint_dir
from .evaluate import roc_auc
from .preprocess import assign_row_ids

#: Rows with a swapped value that one task scores, about.
SCORED_PER_TASK = 500_000

DISCLAIMER = "Decision support only; not a clinical decision."


def fit_elastic_net(train: DataFrame, reg: float = 0.01, l1_share: float = 0.5, label: str = "readmit_30d"):
    return LogisticRegression(featuresCol="features", labelCol=label, regParam=reg,
                              elasticNetParam=l1_share, maxIter=100).fit(train)


def fit_boosted_trees(train: DataFrame, rounds: int = 300, depth: int = 4, rate: float = 0.05,
                      node_min: int = 30, rows: float = 0.7, cols: float = 0.4, seed: int = 42,
                      label: str = "readmit_30d"):
    """Boosted trees with the given rounds, depth, learning rate, node
    minimum and row and column sampling. Lineage is checkpointed every 10
    rounds (into the session's checkpoint folder)."""
    gbt = GBTClassifier(featuresCol="features", labelCol=label, maxIter=rounds, maxDepth=depth, stepSize=rate,
                        minInstancesPerNode=node_min, subsamplingRate=rows, featureSubsetStrategy=str(cols),
                        seed=seed, checkpointInterval=10)
    return gbt.fit(train)


def load_model(kind: str, path: str):
    return (GBTClassificationModel if kind == "boosted_trees" else LogisticRegressionModel).load(path)


def score(model, encoded: DataFrame, keep) -> DataFrame:
    """Positive-class probability next to the carried columns."""
    out = model.transform(encoded)
    return out.select(*keep, vector_to_array("probability")[1].alias("predicted_risk"))


def feature_weights(model) -> list[float]:
    """Tree importances, or coefficients of a linear model; 0 for a feature that
    the model doesn't use."""
    return (model.featureImportances if hasattr(model, "featureImportances") else model.coefficients).toArray().tolist()


def global_importance(model, columns) -> list:
    """Feature names by decreasing global importance: tree importances, or
    absolute coefficients of the (standardised) linear model."""
    imp = [abs(x) for x in feature_weights(model)]
    order = sorted(range(len(columns)), key=lambda i: (-imp[i], columns[i]))
    return [columns[i] for i in order]


def explain_against_median(encoded: DataFrame, medians: dict, top_features: list, keep) -> DataFrame:
    """Per row and top feature: standardised value, training median, signed
    delta (3 places), direction and rank, plus the driver text.

    The text lists each feature in rank order with its distance from the median
    and the direction; a tie or a missing value counts as below.
    """
    items = []
    for rank, f in enumerate(top_features, start=1):
        value = F.col(f)
        med = F.lit(float(medians.get(f, 0.0)))
        delta = round_half_up(value - med, 3)
        direction = F.when(value.isNotNull() & (value > med), F.lit("above_median")).otherwise(F.lit("below_median"))
        items.append(F.struct(F.lit(f).alias("feature"), value.alias("value"), med.alias("median"),
                              delta.alias("delta"), direction.alias("direction"), F.lit(rank).alias("rank")))
    arr = F.array(*items)
    text = F.array_join(F.transform(arr, lambda x: F.format_string(
        "%s (%.2f %s median)", x["feature"], F.abs(round_half_up(x["delta"], 2)),
        F.when(x["direction"] == "above_median", "above").otherwise("below"))), "; ")
    return encoded.select(*keep, arr.alias("explanation"), text.alias("top_drivers"))


def driver_frequency(explained: DataFrame, weight: str, flagged: str) -> DataFrame:
    """Per explained feature and direction: the summed row weights, the
    summed weights of flagged rows and the share of the feature's total.

    Every row lists each top feature once with one direction, so the two
    direction rows of a feature add up to the total weight; the share is
    taken over those (at most two) rows and needs no global total.
    """
    ex = explained.select(F.col(weight).cast("long").alias("_w"), F.col(flagged).alias("_f"),
                          F.explode("explanation").alias("e"))
    counts = ex.groupBy(F.col("e.feature").alias("feature"), F.col("e.rank").alias("rank"),
                        F.col("e.direction").alias("direction")).agg(
        F.sum("_w").alias("n_requests"), F.sum(F.when(F.col("_f"), F.col("_w")).otherwise(F.lit(0))).alias("n_flagged"))
    total = F.sum("n_requests").over(Window.partitionBy("feature"))
    return counts.select("feature", F.col("rank").cast("int").alias("rank"), "direction", "n_requests",
                         F.col("n_flagged").cast("long").alias("n_flagged"),
                         (F.col("n_requests") / total).alias("request_share"))


def permutation_importance(model, encoded: DataFrame, columns, label: str = "readmit_30d", key: str = "hadm_id",
                           repeats: int = 3, seed: int = 42) -> DataFrame:
    """Mean and sample SD of the ROC AUC drop when each column is shuffled.

    Per repeat, a keyed hash ranks the rows; row ``i`` takes its donor values
    from the row ranked ``i`` (an equi-join on row ids). Each row is then
    exploded once per feature that the model uses, with that one value swapped,
    and AUC is computed grouped by (repeat, feature) from score counts. Variants are
    scored in one transform; one that got the value it had keeps the row's own score.
    Rows are spread by the number of their variants before that, since few bytes
    of them make much work. Shuffling a feature that the model
    doesn't use changes no score, so its drop is 0 without scoring anything.
    """
    used = [j for j, weight in enumerate(feature_weights(model)) if weight]
    values = F.array(*[F.col(c).cast("double") for c in columns])
    base = model.transform(encoded.select(key, label, values.alias("x"), "features")).select(
        key, label, "x", vector_to_array("probability")[1].alias("predicted_risk"))
    natural = assign_row_ids(base, [], key)
    parts = []
    for r in range(repeats):
        ranked = assign_row_ids(base.withColumn("_u", keyed_uniform(seed, f"perm:{r}", key)).select(
            F.col(key).alias("_dkey"), F.col("x").alias("dx"), "_u"), [], "_u").select("row_id", "dx")
        parts.append(natural.join(ranked, on="row_id").select(
            F.lit(r).alias("repeat"), key, label, "predicted_risk", "x", "dx"))
    paired = parts[0]
    for p in parts[1:]:
        paired = paired.unionByName(p)
    variants = base.count() * repeats * len(used)
    tasks = max(base.sparkSession.sparkContext.defaultParallelism, -(-variants // SCORED_PER_TASK))
    spread = paired.repartition(tasks, "repeat", key)
    same = lambda j: F.get("x", j).eqNullSafe(F.get("dx", j))
    features = F.lit(used).cast("array<int>")
    kept = spread.select("repeat", F.explode(F.filter(features, same)).alias("j"), label, "predicted_risk")
    changed = spread.select("repeat", F.explode(F.filter(features, lambda j: ~same(j))).alias("j"), label, "x", "dx")
    j = F.col("j")
    swapped = F.concat(F.slice("x", F.lit(1), j), F.slice("dx", j + 1, F.lit(1)), F.slice("x", j + 2, F.lit(len(columns))))
    scored = score(model, changed.select("repeat", "j", label, array_to_vector(swapped).alias("features")), ["repeat", "j", label])
    # kept in the checkpoint folder, since the areas need the scores more than once
    checkpoint_dir(base.sparkSession)
    aucs = roc_auc(kept.unionByName(scored).checkpoint(), ["repeat", "j"])
    base_auc = roc_auc(base.select(label, "predicted_risk")).collect()[0]["auc_roc"]
    drops = aucs.select("repeat", "j", (F.lit(base_auc) - F.col("auc_roc")).alias("drop"))
    names = F.array(*[F.lit(c) for c in columns])
    summary = drops.groupBy("j").agg(F.avg("drop").alias("mean_auc_drop"), F.stddev_samp("drop").alias("sd_auc_drop"),
                                     F.count(F.lit(1)).alias("n_repeats"))
    unused = [(c, 0.0, 0.0 if repeats > 1 else None, repeats) for j, c in enumerate(columns) if j not in used]
    return summary.select(F.element_at(names, F.col("j") + 1).alias("feature"), "mean_auc_drop", "sd_auc_drop",
                          F.col("n_repeats").cast("long")).unionByName(encoded.sparkSession.createDataFrame(
                              unused, "feature string, mean_auc_drop double, sd_auc_drop double, n_repeats long"))


def metadata_document(version: str, model_type: str, training_hash: str, threshold, metrics: dict,
                      approved: bool) -> str:
    return json.dumps({"model_version": version, "model_type": model_type, "training_hash": training_hash,
                       "chosen_threshold": threshold, "metrics": metrics, "approved": approved})
