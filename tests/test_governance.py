"""Validation checks, registry upsert, fingerprints, policies and health."""

import math
import random

import pytest
from pyspark.sql import functions as F

from wardflow.operators import audit as AU
from wardflow.operators import monitor as MO
from wardflow.operators.preprocess import assign_row_ids, group_split, numeric_fit_statistics

REG = ("model_version string, model_type string, training_hash string, chosen_threshold double, recall double, "
       "precision double, f1 double, auc_roc double, pr_auc double, approved boolean, clinical_signoff string, "
       "fairness_report_path string, created_by string, created_at timestamp")


def test_upsert_is_idempotent(spark):
    schema = ("feature_name string, version string, window string, computation_source string, leakage_note string, "
              "created_by string, created_at timestamp")
    rows = [("f", "v1", "w", "s", "b note", "u", None), ("f", "v1", "w", "s", None, "u", None), ("f", "v1", "w", "s", "a note", "u", None)]
    upd = spark.createDataFrame(rows, schema)
    once = AU.upsert_registry(upd.limit(0), upd)
    twice = AU.upsert_registry(once, upd)
    assert once.count() == 1 and sorted(once.collect()) == sorted(twice.collect())
    assert once.collect()[0]["leakage_note"] == "b note"


def test_fingerprint_ignores_order_but_not_content(spark):
    a = spark.createDataFrame([(1, None), (None, 1), (2, 3)], "x long, y long")
    b = spark.createDataFrame([(2, 3), (None, 1), (1, None)], "x long, y long").repartition(3)
    c = spark.createDataFrame([(2, 3), (None, 1), (1, None), (1, None)], "x long, y long")
    fa, fb, fc = (AU.fingerprint(d).collect()[0]["content_hash"] for d in (a, b, c))
    assert fa == fb and fa != fc


def test_policies_and_health_without_approved_model(spark):
    reg = spark.createDataFrame([("m1", "t", "h", 0.5, 0.7, 0.2, 0.3, 0.6, 0.2, False, None, "p", "u", None)], REG)
    feats = spark.createDataFrame([("f", "v1", "w", "s", "note", "u", None)],
                                  "feature_name string, version string, window string, computation_source string, "
                                  "leakage_note string, created_by string, created_at timestamp")
    pol = {r["policy_id"]: r["passed"] for r in MO.check_policies(spark, reg, feats).collect()}
    assert pol == {1: False, 2: True, 3: True}
    comp = spark.createDataFrame([("t", 1, "OK")], "table_name string, n_rows long, status string")
    assert MO.monitor_health(reg, comp).collect()[0]["status"] == "ATTENTION_REQUIRED"


def test_median_imputation_statistics(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = numeric_fit_statistics(df, ["x"]).collect()[0]
    assert r["median"] == 2.5 and r["n_missing"] == 1
    assert abs(r["mean"] - (1 + 2 + 3 + 10 + 2.5) / 5) < 1e-12


def test_split_keeps_patients_whole_and_row_ids_are_consecutive(spark):
    df = spark.createDataFrame([(i, i % 37) for i in range(500)], "hadm_id long, subject_id long")
    s = group_split(df)
    per = s.groupBy("subject_id").agg({"split": "count"}).count()
    assert per == 37
    both = s.filter("split = 'train'").select("subject_id").intersect(s.filter("split = 'test'").select("subject_id"))
    assert both.count() == 0
    ids = sorted(r["row_id"] for r in assign_row_ids(df, [], "hadm_id", 8).collect())
    assert ids == list(range(500))


def test_feature_drift_matches_brute_force(spark):
    rnd = random.Random(5)
    ref = [("age", float(rnd.randrange(100))) for _ in range(400)] + [("flag", float(rnd.random() < 0.2)) for _ in range(400)]
    ref += [("age", None), ("const", 1.0), ("const", 1.0)]
    cur = [("age", float(rnd.randrange(60, 120))) for _ in range(200)] + [("flag", float(rnd.random() < 0.6)) for _ in range(200)]
    cur += [("age", None), ("const", 1.0)] + [("new", 1.0)] * 40
    rdf = spark.createDataFrame(ref, "predictor string, x double")
    cdf = spark.createDataFrame(cur, "predictor string, x double")
    got = {r["predictor"]: r for r in MO.feature_drift(rdf, cdf).collect()}
    # Deciles of small inputs are exact sample values; recompute them with the
    # same sketch so that only the binning and the index are under test.
    cuts = {r["predictor"]: sorted(set(r["c"])) for r in rdf.filter("x is not null").groupBy("predictor").agg(
        F.percentile_approx("x", [i / 10 for i in range(1, 10)], 10000).alias("c")).collect()}

    def bins(rows, p):
        out = {}
        for q, x in rows:
            if q == p:
                b = -1 if x is None else sum(1 for c in cuts.get(p, []) if c < x)
                out[b] = out.get(b, 0) + 1
        return out

    for p in ["age", "flag"]:
        rb, cb = bins(ref, p), bins(cur, p)
        nr, nc = sum(rb.values()), sum(cb.values())
        psi = sum((cb.get(b, 0) / nc - rb.get(b, 0) / nr)
                  * math.log((cb.get(b, 0) / nc + 1e-6) / (rb.get(b, 0) / nr + 1e-6)) for b in set(rb) | set(cb))
        assert abs(got[p]["psi"] - psi) < 1e-9
        assert got[p]["n_reference"] == nr and got[p]["n_current"] == nc
    assert got["age"]["status"] == "HIGH"
    assert got["const"]["status"] == "INSUFFICIENT_DATA" and got["const"]["psi"] is None
    assert got["new"]["status"] == "INSUFFICIENT_DATA" and got["new"]["n_reference"] == 0


def test_json_records_report_invalid_documents_and_missing_keys(spark):
    # Made-up metadata documents: complete, missing keys, broken, an array and null.
    docs = spark.createDataFrame([
        ("full", '{"model_version": "m", "model_type": "t", "training_hash": "h", "chosen_threshold": 0.5, '
                 '"metrics": {}, "approved": true}'),
        ("partial", '{"model_version": "m", "metrics": {"auc": 0.6}}'),
        ("broken", '{"model_version": '),
        ("array", '[1, 2]'),
        ("empty", None),
    ], "source string, json string")
    keys = ["model_version", "model_type", "training_hash", "chosen_threshold", "metrics", "approved"]
    got = {r["source"]: (r["valid_json"], sorted(r["missing_keys"]), r["passed"])
           for r in MO.validate_json_records(docs, keys).collect()}
    assert got == {
        "full": (True, [], True),
        "partial": (True, sorted(["model_type", "training_hash", "chosen_threshold", "approved"]), False),
        "broken": (False, sorted(keys), False),
        "array": (False, sorted(keys), False),
        "empty": (False, sorted(keys), False),
    }


def test_audit_rows_hash_ids_with_the_salt_and_cut_the_snippet(spark):
    import hashlib
    # Made-up served predictions; the driver text is longer than the snippet.
    preds = spark.createDataFrame(
        [("t1", 7, 70, "in1", "m", 0.123456789, "HIGH", "x" * 250), ("t2", None, 71, "in2", "m", 0.5, "LOW", None)],
        "trace_id string, subject_id long, hadm_id long, input_hash string, model_version string, "
        "predicted_risk double, risk_tier string, top_drivers string")
    got = {r["trace_id"]: r for r in AU.audit_rows(preds, "pepper", env="dev").collect()}
    assert got["t1"]["patient_id_hash"] == hashlib.sha256(b"pepper|1:7|2:70").hexdigest()
    assert got["t2"]["patient_id_hash"] == hashlib.sha256(b"pepper|~|2:71").hexdigest()
    assert AU.audit_rows(preds, "other").collect()[0]["patient_id_hash"] != got["t1"]["patient_id_hash"]
    assert got["t1"]["explanation_snippet"] == "x" * 200 and got["t2"]["explanation_snippet"] == ""
    assert got["t1"]["risk_score"] == 0.123456789 and got["t1"]["env"] == "dev"
    assert "subject_id" not in AU.audit_rows(preds, "pepper").columns


def test_feature_drift_sends_cut_points_instead_of_values(spark):
    values = spark.createDataFrame([("a", float(i)) for i in range(40)], "predictor string, x double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        drift = MO.feature_drift(values, values)
        assert "BroadcastHashJoin" in drift._jdf.queryExecution().executedPlan().toString()
        assert [(r["predictor"], r["psi"]) for r in drift.collect()] == [("a", 0.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
