"""Jobs that build the feature table, split and preprocess it, train the
two readmission models, and score, explain and serve with them.

Training results are saved as a bundle (fitted preprocessing, both models
and their metadata) keyed by the input's content fingerprint; later jobs on
the same input load the bundle instead of retraining.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import replace

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import risk_tier, sha256_text, stack_columns
from ..operators import audit as au
from ..operators import evaluate as evl
from ..operators import features as ft
from ..operators import models as md
from ..operators import monitor as mon
from ..operators import preprocess as pp
from ..operators.audit import fingerprint
from ..operators.serving import first_arrivals
from ..sources import sinks, store
from ..sources.tables import read_table
from ..session import run_dir, wide_rows, work_dir
from .context import Cohort, reliable

SEED = 42
N_LAB_ITEMS = 20
MODEL_KINDS = {"enet": "elastic_net", "gbt": "boosted_trees"}
SERVED = "gbt"
CARRY = ["subject_id", "hadm_id", "readmit_30d", "gender", "race", "insurance"]


def _events(spark, root):
    return read_table(spark, root, "event_log")


def chosen_lab_items(c: Cohort, n: int = N_LAB_ITEMS) -> list:
    """Ids of the n lab items with most numeric readings (n strings)."""
    top = ft.top_items_from_aggregates(c.lab_aggregates, n)
    return [r["lab_itemid"] for r in top.orderBy("rank").collect()]


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    c = Cohort(spark, root)
    return pp.build_feature_table(c, chosen_lab_items(c))


FEATURE_REGISTRY_SCHEMA = ("feature_name string, version string, window string, computation_source string, "
                           "leakage_note string, created_by string, created_at timestamp_ntz")


def build_feature_table(spark: SparkSession, root: str, version: str = "v1", created_by: str = "wardflow",
                        out_dir: str | None = None) -> DataFrame:
    """Build, publish and register the per-visit feature table.

    The table is written (overwriting) and read back, which also cuts the
    lineage for later jobs; each feature column is upserted with its version and
    leakage note into the feature registry that all runs share.
    """
    out = out_dir or run_dir(spark, "features")
    table = feature_table(spark, root)
    sinks.publish_table(table, f"{out}/features_{version}")
    published = spark.read.parquet(f"{out}/features_{version}")
    regs = [(c, version, "admit_to_discharge", f"features_{version}", "uses data up to discharge only")
            for c in published.columns if c not in pp.EXCLUDED]
    updates = sinks.with_audit_columns(
        spark.createDataFrame(regs, "feature_name string, version string, window string, computation_source string, "
                                    "leakage_note string"), created_by)
    earlier = store.find_snapshot(spark, "feature_registry", "current")
    current = spark.read.parquet(f"{earlier}/features") if earlier else spark.createDataFrame([], FEATURE_REGISTRY_SCHEMA)
    store.publish_snapshot(spark, "feature_registry", "current", {"features": au.upsert_registry(current, updates)})
    return published


def split_visits(spark: SparkSession, root: str, seed: int = SEED, prop: float = 0.8) -> DataFrame:
    return pp.group_split(Cohort(spark, root).visits, seed, prop)


def group_split(spark: SparkSession, root: str) -> DataFrame:
    """Train or test per visit; each patient lies wholly in one split."""
    return split_visits(spark, root).select("hadm_id", "subject_id", "split")


def check_split_disjoint(spark: SparkSession, root: str) -> DataFrame:
    """Patients present in both splits (must be none)."""
    s = split_visits(spark, root)
    return (s.filter(F.col("split") == "train").select("subject_id")
            .intersect(s.filter(F.col("split") == "test").select("subject_id")))


def _split_predictors(spark, root):
    c = Cohort(spark, root)
    visits = pp.group_split(c.visits, SEED, 0.8)
    persons = c.persons.select("subject_id", "gender", "age_at_first_admit")
    prior = ft.count_prior_visits(visits).select("hadm_id", "n_prior_admissions")
    dx = ft.diagnosis_features(visits, c.conditions).select("hadm_id", "n_diagnoses", "pct_high_risk_dx")
    labs = ft.lab_counts_from_aggregates(visits, c.lab_aggregates).select("hadm_id", "total_lab_count")
    return (visits.join(persons, on="subject_id", how="left").join(prior, on="hadm_id", how="left")
            .join(dx, on="hadm_id", how="left").join(labs, on="hadm_id", how="left"))


def numeric_fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Training-split median, mean and SD of the six numeric predictors."""
    train = _split_predictors(spark, root).filter(F.col("split") == "train")
    return pp.numeric_fit_statistics(train, pp.SPLIT_NUMERICS)


def categorical_levels(spark: SparkSession, root: str) -> DataFrame:
    """Training-split levels and indicator names of each categorical."""
    train = _split_predictors(spark, root).filter(F.col("split") == "train")
    return pp.categorical_levels(train, pp.CATEGORICALS)


def _predictor_columns(table: DataFrame):
    numeric = [c for c, t in table.dtypes if c not in pp.EXCLUDED and c not in pp.CATEGORICALS
               and t in ("double", "int", "bigint", "float")]
    return numeric, [c for c in pp.CATEGORICALS if c in table.columns]


def _bundle_key(spark, root) -> str:
    """Key of the trained bundle: the event log's files with their sizes and
    modification times (file metadata only, no data scan) and the seed."""
    df = _events(spark, root)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(f) for f in df.inputFiles()]
    # One listing per folder instead of one status call per file; names are
    # compared fully qualified, as the listing returns them.
    files = {p.getFileSystem(conf).makeQualified(p).toString() for p in paths}
    folders = {p.getFileSystem(conf).makeQualified(p.getParent()).toString(): p.getParent() for p in paths}
    parts = []
    for _, folder in sorted(folders.items()):
        for st in folder.getFileSystem(conf).listStatus(folder):
            name = st.getPath().toString()
            if name in files:
                parts.append(f"{name}:{st.getLen()}:{st.getModificationTime()}")
    if len(parts) != len(files):
        raise RuntimeError(f"listed {len(parts)} of {len(files)} event log files")
    parts.sort()
    return hashlib.sha256("|".join([root.rstrip("/"), str(SEED)] + parts).encode()).hexdigest()[:20]


def train_bundle(spark: SparkSession, root: str, out: str, gbt_rounds: int = 300) -> dict:
    """Fit preprocessing and both models on the training split, evaluate on
    the test split and save everything under ``out``."""
    table = pp.group_split(feature_table(spark, root), SEED, 0.8)
    sinks.publish_table(table, f"{out}/split_features")
    table = spark.read.parquet(f"{out}/split_features")
    train = table.filter(F.col("split") == "train")
    test = table.filter(F.col("split") == "test")
    numeric, categorical = _predictor_columns(table)
    prep = pp.fit_preprocessor(train, numeric, categorical)
    # encoded once: balancing reads these rows several times
    enc_train = prep.encode(train, True, keep=["hadm_id", "readmit_30d"])
    sinks.publish_table(enc_train.select("hadm_id", "readmit_30d", F.array(*prep.columns).alias("x")), f"{out}/encoded_train")
    enc_train = spark.read.parquet(f"{out}/encoded_train")
    fitted, prep = prep, replace(prep, columns=varying_in_every_class(enc_train, prep.columns, values="x"))
    kept = F.array(*[F.lit(fitted.columns.index(c)) for c in prep.columns]).cast("array<int>")
    enc_train = enc_train.withColumn("x", F.transform(kept, lambda i: F.get("x", i)))
    balanced = pp.smoothed_oversample_arrays(enc_train, len(prep.columns), seed=SEED)
    sinks.publish_table(balanced.select("hadm_id", "readmit_30d", array_to_vector("x").alias("features")), f"{out}/balanced_train")
    matrix = even_parts(spark.read.parquet(f"{out}/balanced_train"), "hadm_id").persist()
    training_hash = fingerprint(matrix.select("hadm_id", "readmit_30d", vector_to_string("features"))).collect()[0]["content_hash"]
    meta = {"preprocessor": json.loads(fitted.to_json()), "model_columns": prep.columns, "models": {}, "training_hash": training_hash}
    test_enc = prep.transform(test, keep=CARRY)
    for short, kind in MODEL_KINDS.items():
        model = md.fit_elastic_net(matrix) if short == "enet" else md.fit_boosted_trees(matrix, rounds=gbt_rounds)
        model.write().overwrite().save(f"{out}/{short}")
        scored = reliable(md.score(model, test_enc, ["readmit_30d"]))  # read by every metric
        ev_row = evaluation_row(spark, scored)
        importance = md.global_importance(model, prep.columns)
        meta["models"][short] = {"model_type": kind, "model_version": f"{short}_{training_hash[:8]}",
                                 "top_features": importance[:5], **ev_row}
    matrix.unpersist()
    meta["medians"] = prep.encoded_medians()
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{out}/meta")
    return meta


def even_parts(rows: DataFrame, key: str, most: int = 500_000) -> DataFrame:
    """``rows`` in equal parts of at most about ``most`` rows: one for each core, or a
    multiple of that. Training reads them over a thousand times, and each
    time all cores would wait for a part that is left over."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * (-(-rows.count() // (cores * most)) or 1), key).sortWithinPartitions(key)


def varying_in_every_class(encoded: DataFrame, columns: list, label: str = "readmit_30d", values=None) -> list:
    """The columns that vary within each class. Balancing blurs a class by its own
    spread, so one that a class holds constant would mark that class by its
    exact value and teach the models nothing else. ``values`` is the array of the
    columns, if ``encoded`` has them in one."""
    x = array_to_vector(F.array(*columns) if values is None else values)
    spread = encoded.groupBy(label).agg(vector_to_array(Summarizer.std(x)).alias("sd")).collect()
    return [c for i, c in enumerate(columns) if all(row["sd"][i] > 0.0 for row in spread)]


def vector_to_string(col_name: str):
    return F.array_join(F.transform(vector_to_array(col_name), lambda x: x.cast("string")), ",").alias(col_name)


def evaluation_row(spark, scored: DataFrame, min_recall: float = 0.85) -> dict:
    sweep = evl.threshold_sweep(spark, scored)
    chosen = evl.choose_threshold(sweep, min_recall).collect()
    auc = evl.roc_auc(scored).collect()[0]["auc_roc"]
    pra = evl.pr_auc(scored).collect()[0]["pr_auc"]
    c = chosen[0] if chosen else None

    def r4(x):
        return None if x is None else float(int(x * 10000 + 0.5)) / 10000

    return {"chosen_threshold": c["threshold"] if c else None, "approved": bool(c["approved"]) if c else False,
            "metrics": {"recall": r4(c["recall"]) if c else None, "precision": r4(c["precision"]) if c else None,
                        "f1": r4(c["f1"]) if c else None, "auc_roc": r4(auc), "pr_auc": r4(pra)}}


def finished_run(spark: SparkSession, folder: str) -> str | None:
    """The first training run under ``folder`` that was saved completely."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/run-*/meta/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    runs = sorted(f.getPath().getParent().getParent().toString() for f in found)
    return runs[0] if runs else None


def model_bundle(spark: SparkSession, root: str, gbt_rounds: int = 300):
    """Load the trained bundle for this input, training it first if absent.

    Every training writes to a folder of its own and its metadata last. Callers
    that start together may each train, but none overwrites what another reads.
    """
    folder = work_dir(spark, "models", _bundle_key(spark, root) + f"_r{gbt_rounds}")
    out = finished_run(spark, folder)
    if out is None:
        out = run_dir(spark, "models", folder.rsplit("/", 1)[-1])
        with wide_rows(spark):
            train_bundle(spark, root, out, gbt_rounds)
    meta = json.loads(spark.read.text(f"{out}/meta").collect()[0]["value"])
    prep = replace(pp.FittedPreprocessor(**meta["preprocessor"]), columns=meta["model_columns"])
    models = {s: md.load_model(MODEL_KINDS[s], f"{out}/{s}") for s in MODEL_KINDS}
    table = spark.read.parquet(f"{out}/split_features")
    return meta, prep, models, table, out


def fit_preprocessor(spark: SparkSession, root: str) -> DataFrame:
    """The fitted preprocessing applied to every feature row: ids, split,
    label and the standardised encoded predictors."""
    meta, _, models, table, out = model_bundle(spark, root)
    prep = pp.FittedPreprocessor(**meta["preprocessor"])
    return prep.encode(table, True, keep=["hadm_id", "subject_id", "split", "readmit_30d"])


def smoothed_oversample(spark: SparkSession, root: str) -> DataFrame:
    """The class-balanced smoothed bootstrap of the encoded training rows."""
    meta, _, models, table, out = model_bundle(spark, root)
    prep = pp.FittedPreprocessor(**meta["preprocessor"])
    enc = prep.encode(table.filter(F.col("split") == "train"), True, keep=["hadm_id", "readmit_30d"])
    return pp.smoothed_oversample(enc, prep.columns, seed=SEED)


def fit_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the fitted elastic-net model (intercept first)."""
    meta, prep, models, table, out = model_bundle(spark, root)
    m = models["enet"]
    rows = [("(intercept)", float(m.intercept))] + list(zip(prep.columns, md.feature_weights(m)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of the fitted boosted-tree model."""
    meta, prep, models, table, out = model_bundle(spark, root)
    m = models["gbt"]
    rows = list(zip(prep.columns, md.feature_weights(m)))
    return spark.createDataFrame(rows, "feature string, importance double").withColumn(
        "n_trees", F.lit(int(m.getNumTrees)))


def train_readmission_models(spark: SparkSession, root: str) -> DataFrame:
    """Train (or load) both models; one metadata row per model with its
    test-split threshold, metrics and approval."""
    meta, prep, models, table, out = model_bundle(spark, root)
    rows = []
    for short, m in meta["models"].items():
        mt = m["metrics"]
        rows.append((m["model_version"], m["model_type"], meta["training_hash"], m["chosen_threshold"],
                     mt["recall"], mt["precision"], mt["f1"], mt["auc_roc"], mt["pr_auc"], m["approved"],
                     f"{out}/{short}",
                     md.metadata_document(m["model_version"], m["model_type"], meta["training_hash"],
                                          m["chosen_threshold"], mt, m["approved"])))
    return spark.createDataFrame(rows, "model_version string, model_type string, training_hash string, "
                                       "chosen_threshold double, recall double, precision double, f1 double, "
                                       "auc_roc double, pr_auc double, approved boolean, bundle_path string, "
                                       "metadata_json string")


def scored_features(spark: SparkSession, root: str, short: str = SERVED):
    meta, prep, models, table, out = model_bundle(spark, root)
    enc = prep.transform(table, keep=CARRY)
    return md.score(models[short], enc, CARRY), meta["models"][short]


def score_visits(spark: SparkSession, root: str) -> DataFrame:
    """Served-model readmission probability for every feature row, with ids,
    label and raw demographics."""
    scored, info = scored_features(spark, root)
    return scored.withColumn("model_version", F.lit(info["model_version"]))


def explanations(spark: SparkSession, root: str, short: str = SERVED) -> DataFrame:
    meta, prep, models, table, out = model_bundle(spark, root)
    info = meta["models"][short]
    enc = prep.encode(table, True, keep=["hadm_id", "subject_id"])
    return md.explain_against_median(enc, meta["medians"], info["top_features"], ["hadm_id", "subject_id"])


def explain_visits(spark: SparkSession, root: str) -> DataFrame:
    """Per visit and global top-5 feature: value, training median, delta,
    direction and rank, with the visit's driver text."""
    ex = explanations(spark, root)
    return ex.select("hadm_id", "subject_id", F.explode("explanation").alias("e"), "top_drivers").select(
        "hadm_id", "subject_id", F.col("e.rank").alias("rank"), F.col("e.feature").alias("feature"),
        F.col("e.value").alias("value"), F.col("e.median").alias("median"), F.col("e.delta").alias("delta"),
        F.col("e.direction").alias("direction"), "top_drivers")


def permutation_importance(spark: SparkSession, root: str, repeats: int = 3) -> DataFrame:
    """AUC drop per shuffled predictor on the test split, sorted descending."""
    meta, prep, models, table, out = model_bundle(spark, root)
    enc_cols = prep.encode(table.filter(F.col("split") == "test"), True, keep=["hadm_id", "readmit_30d"])
    from pyspark.ml.feature import VectorAssembler
    enc = VectorAssembler(inputCols=prep.columns, outputCol="features").transform(enc_cols)
    res = md.permutation_importance(models[SERVED], enc, prep.columns, repeats=repeats, seed=SEED)
    return res.orderBy(F.col("mean_auc_drop").desc(), F.col("feature"))


def served_visits(spark: SparkSession, root: str, requests: DataFrame):
    """Risk, explanation, input hash and ``stay`` (its length and the visits before it) of
    the visits that ``requests`` name, and the served model's description. No other
    visit is encoded or scored."""
    meta, prep, models, table, out = model_bundle(spark, root)
    info = meta["models"][SERVED]
    asked = requests.select("hadm_id").distinct()
    known = table.withColumn("stay", F.struct("los_days", "n_prior_admissions"))
    enc = prep.encode(known.join(asked, on="hadm_id", how="left_semi"), True, keep=["hadm_id", "subject_id", "stay"])
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=prep.columns, outputCol="features").transform(
        enc.withColumn("input_hash", sha256_text(*prep.columns)))
    scored = md.score(models[SERVED], vec, ["hadm_id", "subject_id", "stay", "input_hash", *info["top_features"]])
    return md.explain_against_median(scored, meta["medians"], info["top_features"],
                                     ["hadm_id", "subject_id", "stay", "input_hash", "predicted_risk"]), info


def _served_threshold(info: dict) -> float:
    return float(info["chosen_threshold"] if info["chosen_threshold"] is not None else 0.58)


def _served_tier(threshold: float):
    """Tier of a served score: high exactly for the visits that the model flags."""
    return risk_tier("predicted_risk", threshold, min(0.30, threshold))


def predict_requests(spark: SparkSession, root: str, requests: DataFrame, run_id: str = "batch",
                     salt: str = "wardflow") -> DataFrame:
    """Answer predict requests: score, tier, threshold, flag, drivers, model
    version, trace id and disclaimer. A request for a visit without a feature
    row is answered too, with the status ``unknown_visit`` and no score."""
    served, info = served_visits(spark, root, requests)
    thr = _served_threshold(info)
    found = requests.join(served, on="hadm_id", how="left")
    known = F.col("predicted_risk").isNotNull()
    return found.select(
        sha256_text(F.lit(run_id), "request_id").alias("trace_id"), F.lit(info["model_version"]).alias("model_version"),
        "request_id", "hadm_id", "subject_id", "predicted_risk",
        F.when(known, _served_tier(thr)).alias("risk_tier"), F.lit(thr).alias("threshold"),
        (F.col("predicted_risk") >= F.lit(thr)).alias("flagged"), "top_drivers",
        F.lit(md.DISCLAIMER).alias("disclaimer"), "input_hash",
        F.when(known, "ok").otherwise("unknown_visit").alias("status"))


def serve_explain_requests(spark: SparkSession, root: str, run_id: str = "explain") -> DataFrame:
    """Answer every explain request (first arrival per id) with the visit's
    risk, tier and the model's top features against their training medians. A
    request for an unknown visit gets the status ``unknown_visit`` alone."""
    reqs = first_arrivals(read_table(spark, root, "prediction_requests")).filter(F.col("endpoint") == "explain")
    served, info = served_visits(spark, root, reqs)
    known = F.col("predicted_risk").isNotNull()
    listed = F.transform("explanation", lambda e: F.struct(
        e["feature"].alias("feature"), F.round(e["value"], 3).alias("value"), F.round(e["median"], 3).alias("median"),
        F.round(e["value"] - e["median"], 3).alias("delta"), e["direction"].alias("direction")))
    return reqs.select("request_id", "hadm_id").join(served, on="hadm_id", how="left").select(
        "request_id", "hadm_id", "subject_id", F.when(known, "ok").otherwise("unknown_visit").alias("status"),
        sha256_text(F.lit(run_id), "request_id").alias("trace_id"), F.lit(info["model_version"]).alias("model_version"),
        F.round("predicted_risk", 4).alias("predicted_risk"),
        F.when(known, _served_tier(_served_threshold(info))).alias("risk_tier"),
        F.when(known, listed).alias("explanation"))


def served_model_drift_by_feature(spark: SparkSession, root: str, min_n: int = 30) -> DataFrame:
    """Input drift of the served model: population stability index of every
    encoded predictor between the training rows and the feature rows of the
    predict requests (first arrival per id; a visit asked for twice counts
    twice), on bins cut at the training deciles."""
    meta, prep, models, table, out = model_bundle(spark, root)
    reqs = first_arrivals(read_table(spark, root, "prediction_requests")).filter(F.col("endpoint") == "predict")
    served = reqs.select("hadm_id").join(table, on="hadm_id", how="inner")
    train = table.filter(F.col("split") == "train")
    reference = stack_columns(prep.encode(train, True), prep.columns)
    current = stack_columns(prep.encode(served, True), prep.columns)
    return mon.feature_drift(reference, current, min_n=min_n).withColumn(
        "model_version", F.lit(meta["models"][SERVED]["model_version"]))


def served_driver_frequency(spark: SparkSession, root: str, gbt_rounds: int = 300) -> DataFrame:
    """Which drivers reach clinicians: per top feature of the served model and
    direction against the training median, the answered predict requests
    (first arrival per id; a visit asked for twice counts twice), how many of
    them were flagged and their share of all answered requests.

    Requests are counted per visit before anything is joined, so a visit
    asked for very often is one weighted row; only requested visits are
    scored and explained.
    """
    meta, prep, models, table, out = model_bundle(spark, root, gbt_rounds)
    info = meta["models"][SERVED]
    thr = float(info["chosen_threshold"] if info["chosen_threshold"] is not None else 0.58)
    reqs = first_arrivals(read_table(spark, root, "prediction_requests")).filter(F.col("endpoint") == "predict")
    per_visit = reqs.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n_req"))
    served = table.join(per_visit, on="hadm_id", how="inner")
    enc = prep.encode(served, True, keep=["hadm_id", "n_req"])
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=prep.columns, outputCol="features").transform(enc)
    scored = md.score(models[SERVED], vec, ["hadm_id", "n_req", *info["top_features"]])
    flagged = scored.withColumn("flagged", F.col("predicted_risk") >= F.lit(thr))
    ex = md.explain_against_median(flagged, meta["medians"], info["top_features"], ["n_req", "flagged"])
    return md.driver_frequency(ex, "n_req", "flagged").select(
        F.lit(info["model_version"]).alias("model_version"), "feature", "rank", "direction", "n_requests",
        "n_flagged", "request_share")


AUDIT_SCHEMA = ("trace_id string, patient_id_hash string, input_hash string, model_version string, risk_score double, "
                "risk_tier string, explanation_snippet string, env string, created_by string, created_at timestamp_ntz")


def serve_prediction_requests(spark: SparkSession, root: str, run_id: str = "batch", salt: str = "wardflow",
                              env: str = "prod", created_by: str = "wardflow") -> DataFrame:
    """Answer every predict request (first arrival per id) and write one audit
    row per scored answer to the prediction audit log of this run."""
    return _serve_and_audit(spark, root, run_id, salt, env, created_by)[0]


def audit_predictions(spark: SparkSession, root: str, run_id: str = "batch", salt: str = "wardflow",
                      env: str = "prod", created_by: str = "wardflow") -> DataFrame:
    """Serve all predict requests and return the audit rows written for them
    (trace id, salted id hash, input hash, score, tier, 200-character driver
    snippet)."""
    return spark.read.parquet(_serve_and_audit(spark, root, run_id, salt, env, created_by)[1])


def _serve_and_audit(spark, root, run_id, salt, env, created_by):
    reqs = first_arrivals(read_table(spark, root, "prediction_requests")).filter(F.col("endpoint") == "predict")
    answers = predict_requests(spark, root, reqs.select("request_id", "hadm_id"), run_id, salt)
    path = run_dir(spark, "governance", "predictions_audit", f"run_id={run_id}")
    audit = au.audit_rows(answers.filter(F.col("status") == "ok"), salt, env)
    sinks.publish_table(sinks.with_audit_columns(audit, created_by), path)
    return answers, path
