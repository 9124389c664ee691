"""Citations, dashboard listings and monthly performance against plain versions."""

import collections
import math
import os

import pytest

from wardflow.operators.monitor import PSI_BASELINE
from wardflow.plans import cohort, governance, guidelines, scoring
from wardflow.sources.tables import read_table


def test_citations_equal_checking_each_response(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    hits = collections.defaultdict(set)
    for r in guidelines.hybrid_retrieve(spark, root).collect():
        hits[r["request_id"]].add(r["doc_name"])
    names = {r["doc_name"] for r in read_table(spark, root, "guideline_docs").collect()}
    asked = {r["request_id"] for r in guidelines.summary_requests(spark, root).collect()}
    want = set()
    for r in read_table(spark, root, "llm_responses").collect():
        if r["response_text"] is not None and r["request_id"] in asked:
            cited = {n.strip() for n in r["response_text"].partition("CITATIONS:")[2].split(",")} - {""}
            missing, other = cited - names, (cited & names) - hits[r["request_id"]]
            status = "uncited" if not cited else "unsupported" if missing or other else "supported"
            want.add((r["request_id"], len(cited), len(missing), len(other), status))
    assert {tuple(r) for r in guidelines.audit_citations(spark, root).collect()} == want and len(want) > 5


def test_dashboard_lists_all_five_tables_alike_on_reruns(spark, sf0001):
    out = {r["listing"]: tuple(r)[1:] for r in governance.publish_dashboard_bundle(spark, sf0001).collect()}
    assert out == {r["listing"]: tuple(r)[1:] for r in governance.publish_dashboard_bundle(spark, sf0001).collect()}
    rows = lambda name: read_table(spark, sf0001, name).collect()
    reports = [r for r in rows("fairness_reports") if (r["n"] >= 30 if r["dimension"] == "race" else r["recall"] is not None)]
    latest = lambda found: max((r["created_at"] for r in found), default=None)
    want = {"models": (len({r["model_version"] for r in rows("model_registry")}), latest(rows("model_registry"))),
            "subgroups": (len(reports), latest(reports)),
            "audit": (len({r["trace_id"] for r in rows("predictions_audit")}), latest(rows("predictions_audit"))),
            "calls": (len(rows("llm_call_log")), latest(rows("llm_call_log"))),
            "features": (len({(r["feature_name"], r["version"]) for r in rows("feature_registry")}), latest(rows("feature_registry")))}
    assert out == want


def test_monthly_performance_equals_a_plain_version(spark, data_dir):
    import datetime as dt
    root = os.path.join(data_dir, "sf0.01")
    visits = {r["hadm_id"]: r for r in cohort.build_visits(spark, root).collect()}
    last = max(v["admit_time"] for v in visits.values() if v["admit_time"]) - dt.timedelta(days=30)
    limits = {}
    for r in sorted(read_table(spark, root, "model_registry").collect(), key=lambda r: (r["created_at"], r["training_hash"])):
        limits[r["model_version"]] = r["chosen_threshold"]
    latest = {}
    for r in read_table(spark, root, "risk_scores").collect():
        key, risk = (r["model_version"], r["hadm_id"]), r["predicted_risk"]
        latest[key] = max(latest.get(key, (dt.datetime.min, -1)), (r["scored_at"], -1 if risk is None else risk))
    per = collections.defaultdict(list)
    for (model, visit), (_, risk) in latest.items():
        v = visits.get(visit)
        if v and risk >= 0 and v["discharge_time"] and v["discharge_time"] <= last and limits.get(model) is not None:
            per[model, v["discharge_time"].date().replace(day=1)].append((risk, v["readmit_30d"]))
    want = {}
    for (model, month), rows in per.items():
        back = [risk >= limits[model] for risk, y in rows if y]
        recall = sum(back) / len(back) if back else None
        bins = collections.Counter(max(1, math.ceil(round(risk * 10, 9))) for risk, _ in rows)
        psi = sum((bins[i] / len(rows) - e) * math.log((bins[i] / len(rows) + 1e-6) / (e + 1e-6)) for i, e in enumerate(PSI_BASELINE, 1))
        enough = len(rows) >= 30
        want[model, month] = (len(rows), recall if recall is None else pytest.approx(recall), pytest.approx(psi) if enough else None,
                              enough and ((recall is not None and recall < 0.85) or psi >= 0.25))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in scoring.watch_for_retraining(spark, root).collect()} == want
