"""Serving with the trained bundle: every request is answered once, unknown
visits are rejected by name, and each scored answer has one audit row."""

import os

import pytest
from pyspark.sql import functions as F

from wardflow.operators.serving import first_arrivals
from wardflow.plans import modeling
from wardflow.sources.tables import read_table

ROUNDS = 5


@pytest.fixture
def quick_training(monkeypatch):
    """A short boosting run; serving does not depend on its length."""
    load = modeling.model_bundle
    monkeypatch.setattr(modeling, "model_bundle", lambda spark, root, gbt_rounds=ROUNDS: load(spark, root, gbt_rounds))


def test_every_request_is_answered_and_scored_answers_are_audited(spark, data_dir, quick_training):
    root = os.path.join(data_dir, "sf0.001")
    requests = first_arrivals(read_table(spark, root, "prediction_requests"))
    answers = {r["request_id"]: r for r in modeling.serve_prediction_requests(spark, root).collect()}
    asked = {r["request_id"] for r in requests.filter("endpoint = 'predict'").collect()}
    assert set(answers) == asked
    scored = {r["trace_id"] for r in answers.values() if r["status"] == "ok"}
    assert all((r["predicted_risk"] is None) == (r["status"] == "unknown_visit") for r in answers.values())
    audited = [r["trace_id"] for r in modeling.audit_predictions(spark, root).collect()]
    assert len(audited) == len(set(audited)) and set(audited) == scored

    explained = modeling.serve_explain_requests(spark, root).collect()
    assert {r["request_id"] for r in explained} == {r["request_id"] for r in requests.filter("endpoint = 'explain'").collect()}
    assert {len(r["explanation"]) for r in explained if r["status"] == "ok"} <= {5}


def test_columns_that_a_class_holds_constant_are_not_learned_from(spark):
    # Made-up encoded rows: "mark" is always 0 in class 1.
    rows = spark.range(40).select((F.col("id") % 2).cast("int").alias("readmit_30d"), F.col("id").cast("double").alias("x"),
                                  F.when(F.col("id") == 0, 1.0).otherwise(0.0).alias("mark"))
    assert modeling.varying_in_every_class(rows, ["x", "mark"]) == ["x"]


def test_an_unfinished_training_run_is_not_loaded(spark, tmp_path):
    (tmp_path / "run-1" / "enet").mkdir(parents=True)
    assert modeling.finished_run(spark, str(tmp_path)) is None
    spark.createDataFrame([("{}",)], "meta string").write.text(str(tmp_path / "run-2" / "meta"))
    assert modeling.finished_run(spark, str(tmp_path)).endswith("run-2")
