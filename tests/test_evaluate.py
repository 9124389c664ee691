"""Threshold sweep, operating point, ROC and PR area, tiers and disparity."""

import random

from wardflow.operators import evaluate as EV
from wardflow.operators.monitor import score_drift

SCORED = [(0.9, 1), (0.9, 0), (0.6, 1), (0.4, 0), (0.2, 1), (0.1, 0)]


def _scored(spark, pairs, group=None):
    rows = [(i, s, y) for i, (s, y) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "hadm_id long, predicted_risk double, readmit_30d int")
    return df


def test_sweep_choice_and_areas(spark):
    df = _scored(spark, SCORED)
    sweep = EV.threshold_sweep(spark, df)
    assert sweep.count() == 99
    chosen = EV.choose_threshold(sweep, 0.85).collect()[0]
    assert abs(chosen["threshold"] - 0.20) < 1e-12 and chosen["approved"]
    assert chosen["recall"] == 1.0 and abs(chosen["precision"] - 0.6) < 1e-12 and abs(chosen["f1"] - 0.75) < 1e-12
    assert abs(EV.roc_auc(df).collect()[0]["auc_roc"] - 0.611111) < 1e-6
    assert abs(EV.pr_auc(df).collect()[0]["pr_auc"] - 0.627778) < 1e-6


def test_threshold_edges_are_inclusive(spark):
    df = _scored(spark, [(0.58, 1), (0.3, 0), (0.07, 1)])
    rows = {round(r["threshold"], 2): r for r in EV.threshold_sweep(spark, df).collect()}
    assert rows[0.58]["tp"] == 1 and rows[0.59]["tp"] == 0
    assert rows[0.3]["fp"] == 1 and rows[0.31]["fp"] == 0
    assert rows[0.07]["tp"] == 2 and rows[0.08]["tp"] == 1


def test_roc_auc_matches_pair_count(spark):
    rnd = random.Random(7)
    pairs = [(round(rnd.random(), 2), int(rnd.random() < 0.3)) for _ in range(400)]
    df = _scored(spark, pairs)
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(EV.roc_auc(df).collect()[0]["auc_roc"] - brute) < 1e-12


def test_pr_auc_matches_direct_curve(spark):
    rnd = random.Random(11)
    pairs = [(round(rnd.random(), 2), int(rnd.random() < 0.4)) for _ in range(300)]
    P = sum(y for _, y in pairs)
    area, r0, p0 = 0.0, 0.0, 1.0
    for s in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for x, y in pairs if x >= s and y == 1)
        fp = sum(1 for x, y in pairs if x >= s and y == 0)
        r1, p1 = tp / P, tp / (tp + fp)
        area += (r1 - r0) * (p1 + p0) / 2
        r0, p0 = r1, p1
    assert abs(EV.pr_auc(_scored(spark, pairs)).collect()[0]["pr_auc"] - area) < 1e-12


def test_tiers(spark):
    df = spark.createDataFrame([(1, 0.58), (2, 0.30), (3, 0.2999)], "hadm_id long, predicted_risk double")
    got = {r["hadm_id"]: (r["risk_tier"], r["flagged"]) for r in EV.assign_risk_tier(df).collect()}
    assert got == {1: ("high", True), 2: ("medium", False), 3: ("low", False)}


def test_disparity_flags_every_eligible_subgroup(spark):
    m = spark.createDataFrame([("race", "a", 30, 0.9, 0.5), ("race", "b", 30, 0.7, 0.5), ("race", "c", 29, 0.1, 0.5),
                               ("race", "d", 40, None, None)],
                              "dimension string, subgroup_value string, n long, recall double, precision double")
    got = {r["subgroup_value"]: (r["small"], r["flagged_concern"]) for r in EV.flag_disparity(m).collect()}
    assert got == {"a": (False, True), "b": (False, True), "c": (True, False), "d": (False, False)}


def test_psi_of_baseline_is_zero_and_small_samples_are_insufficient(spark):
    counts = [35, 25, 15, 8, 6, 4, 3, 2, 1, 1]
    rows = [("m", (b + 1) / 10.0) for b, c in enumerate(counts) for _ in range(c)]
    df = spark.createDataFrame(rows, "model_version string, risk_score double")
    got = score_drift(df).collect()[0]
    assert abs(got["psi"]) < 1e-9 and got["status"] == "LOW"
    small = score_drift(spark.createDataFrame(rows[:29], "model_version string, risk_score double")).collect()[0]
    assert small["psi"] is None and small["status"] == "INSUFFICIENT_DATA"
