"""Prompts, cited summaries and served summaries agree with the retrieval
they are built from and with the supplied responses."""

import hashlib
import math
import os

import pytest

from wardflow.operators.audit import fingerprint
from wardflow.operators.features import count_prior_visits
from wardflow.plans import guidelines, modeling, scoring
from wardflow.plans.context import Cohort
from wardflow.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]
ROUNDS = 5


@pytest.fixture(autouse=True)
def quick_training(monkeypatch):
    """A short boosting run; prompts and summaries don't depend on its length."""
    load = modeling.model_bundle
    monkeypatch.setattr(modeling, "model_bundle", lambda spark, root, gbt_rounds=ROUNDS: load(spark, root, gbt_rounds))


def _hits(spark, root):
    out = {}
    for r in guidelines.hybrid_retrieve(spark, root).collect():
        out.setdefault(r["request_id"], []).append((r["rank"], r["doc_name"]))
    return {k: [d for _, d in sorted(v)] for k, v in out.items()}


def _distinct(seq):
    seen = []
    for x in seq:
        if x not in seen:
            seen.append(x)
    return seen


@pytest.mark.parametrize("folder", FOLDERS)
def test_prompts_number_the_retrieved_passages_in_rank_order(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    hits = _hits(spark, root)
    requests = {r["request_id"] for r in guidelines.summary_requests(spark, root).select("request_id").collect()}
    prompts = guidelines.assemble_prompts(spark, root).collect()
    explained = {r["hadm_id"]: r["top_drivers"] for r in modeling.explain_visits(spark, root).collect()}
    risks = {r["hadm_id"]: r["predicted_risk"] for r in modeling.score_visits(spark, root).collect()}
    assert sorted(r["request_id"] for r in prompts) == sorted(requests)
    for r in prompts:
        lines = r["prompt_text"].split("\n")
        risk = risks.get(r["hadm_id"])
        assert lines[0] == f"Readmission risk: {'unknown' if risk is None else math.floor(risk * 1000 + 0.5) / 10}%"
        assert lines[1] == "Top factors: " + explained.get(r["hadm_id"], "unknown")
        assert lines[5] == "Guideline passages:"
        docs = hits.get(r["request_id"], [])
        numbered = [ln for ln in lines[6:] if ln.startswith("[")]
        assert len(numbered) == len(docs)
        for i, (ln, doc) in enumerate(zip(numbered, docs), start=1):
            assert ln.startswith(f"[{i}] ({doc}) ")


@pytest.mark.parametrize("folder", FOLDERS)
def test_summaries_cite_the_distinct_hit_documents(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    hits = _hits(spark, root)
    for r in guidelines.cited_summaries(spark, root).collect():
        docs = hits.get(r["request_id"], [])
        assert list(r["citations"]) == _distinct(docs)
        top2 = _distinct(docs[:2])
        assert ("Relevant guidance: " + (", ".join(top2) if top2 else "none retrieved") + ".") in r["summary_text"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_served_summaries_follow_the_fallback_flag(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    hits = _hits(spark, root)
    resolved = {r["request_id"]: (r["fallback_used"], r["citations"])
                for r in guidelines.resolve_responses(spark, root).collect()}
    summaries = {r["request_id"]: r["summary_text"] for r in guidelines.cited_summaries(spark, root).collect()}
    prompts = {r["request_id"]: r["prompt_text"] for r in guidelines.assemble_prompts(spark, root).collect()}
    served = guidelines.serve_summary_requests(spark, root).collect()
    version = fingerprint(read_table(spark, root, "guideline_docs")).first()["content_hash"][:12]
    assert {r["request_id"] for r in served} == set(resolved)
    for r in served:
        fallback, citation_text = resolved[r["request_id"]]
        assert r["fallback_used"] == fallback
        assert r["citation_text"] == citation_text
        assert r["request_hash"] == hashlib.sha256(prompts[r["request_id"]].encode()).hexdigest()
        assert r["index_version"] == version
        assert r["n_chunks_retrieved"] == len(hits.get(r["request_id"], []))
        if fallback:
            assert r["answer_text"] == summaries[r["request_id"]]
            assert r["llm_model"] == "template_fallback"
        else:
            assert r["answer_text"] is not None


def test_recorded_evaluations_carry_the_registered_training_hash(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    evaluated = scoring.evaluate_scored_models(spark, root, out_dir=str(tmp_path)).collect()
    registered = {r["model_version"]: r["training_hash"]
                  for r in scoring.latest_registry(read_table(spark, root, "model_registry")).collect()}
    recorded = spark.read.parquet(str(tmp_path / "model_registry")).collect()
    assert sorted(r["model_version"] for r in recorded) == sorted(r["model_version"] for r in evaluated)
    for r in recorded:
        assert r["training_hash"] == registered.get(r["model_version"])
        assert r["fairness_report_path"] is None


def test_the_context_of_requests_comes_from_the_scored_feature_table(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    visits = Cohort(spark, root).visits
    prior = {r["hadm_id"]: r["n_prior_admissions"] for r in count_prior_visits(visits).collect()}
    stays = {r["hadm_id"]: (r["los_days"], prior[r["hadm_id"]]) for r in visits.collect()}
    bundle = modeling.model_bundle(spark, root, 2)
    monkeypatch.setattr(modeling, "model_bundle", lambda *_: bundle)
    monkeypatch.setattr(Cohort, "visits", property(lambda _: pytest.fail("the event log is read again")))
    found = guidelines.request_context(spark, root).collect()
    assert found and any(r["hadm_id"] in stays for r in found)
    for r in found:
        assert (r["los_days"], r["n_prior_admissions"]) == stays.get(r["hadm_id"], (None, None))
