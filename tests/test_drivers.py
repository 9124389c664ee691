"""Driver frequency of served predictions against a per-request count, and
the key that decides when the model bundle is trained again."""

import os

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from wardflow.operators import models as md
from wardflow.operators.serving import first_arrivals
from wardflow.plans import modeling
from wardflow.sources.tables import read_table

# A short boosting run keeps the test quick; the counting does not depend on it.
ROUNDS = 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_served_driver_frequency_matches_per_request_count(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = modeling.served_driver_frequency(spark, root, gbt_rounds=ROUNDS).toPandas()

    meta, prep, models, table, out = modeling.model_bundle(spark, root, ROUNDS)
    info = meta["models"][modeling.SERVED]
    thr = float(info["chosen_threshold"] if info["chosen_threshold"] is not None else 0.58)
    top = info["top_features"]
    reqs = (first_arrivals(read_table(spark, root, "prediction_requests"))
            .filter(F.col("endpoint") == "predict").select("request_id", "hadm_id").toPandas())
    enc = prep.encode(table, True, keep=["hadm_id"])
    vec = VectorAssembler(inputCols=prep.columns, outputCol="features").transform(enc)
    scores = md.score(models[modeling.SERVED], vec, ["hadm_id", *top]).toPandas()
    # One row per answered request, every visit scored.
    answered = reqs.merge(scores, on="hadm_id", how="inner")
    assert len(answered) > 0

    expected = {}
    for rank, f in enumerate(top, start=1):
        med = meta["medians"][f]
        for _, row in answered.iterrows():
            v = row[f]
            above = v is not None and v == v and v > med
            key = (f, rank, "above_median" if above else "below_median")
            n, k = expected.get(key, (0, 0))
            expected[key] = (n + 1, k + int(row["predicted_risk"] >= thr))

    actual = {(r.feature, r.rank, r.direction): (r.n_requests, r.n_flagged) for r in got.itertuples()}
    assert actual == expected
    assert set(got["model_version"]) == {info["model_version"]}
    for f, part in got.groupby("feature"):
        assert part["request_share"].sum() == pytest.approx(1.0)
        assert part["n_requests"].sum() == len(answered)


def test_bundle_key_follows_event_log_files(spark, data_dir, tmp_path):
    events = spark.read.parquet(os.path.join(data_dir, "sf0.001", "event_log.parquet")).limit(50)
    root = str(tmp_path)
    events.repartition(3).write.parquet(os.path.join(root, "event_log.parquet"))
    first = modeling._bundle_key(spark, root)
    assert modeling._bundle_key(spark, root) == first
    events.limit(20).repartition(2).write.mode("overwrite").parquet(os.path.join(root, "event_log.parquet"))
    assert modeling._bundle_key(spark, root) != first


def test_explanations_and_driver_counts_on_small_rows(spark):
    # Made-up standardised values: above, below, tied with and missing against the median.
    enc = spark.createDataFrame([(1, 2.0, None, 3, True), (2, 0.5, -1.25, 1, False), (3, 1.0, 3.14159, 2, True)],
                                "hadm_id long, a double, b double, n_req long, flagged boolean")
    ex = md.explain_against_median(enc, {"a": 1.0, "b": 0.0}, ["a", "b"], ["hadm_id", "n_req", "flagged"])
    rows = {r["hadm_id"]: r for r in ex.collect()}
    got = {h: [(e["rank"], e["feature"], e["value"], e["median"], e["delta"], e["direction"]) for e in r["explanation"]]
           for h, r in rows.items()}
    assert got == {
        1: [(1, "a", 2.0, 1.0, 1.0, "above_median"), (2, "b", None, 0.0, None, "below_median")],
        2: [(1, "a", 0.5, 1.0, -0.5, "below_median"), (2, "b", -1.25, 0.0, -1.25, "below_median")],
        3: [(1, "a", 1.0, 1.0, 0.0, "below_median"), (2, "b", 3.14159, 0.0, 3.142, "above_median")],
    }
    assert rows[2]["top_drivers"] == "a (0.50 below median); b (1.25 below median)"
    assert rows[3]["top_drivers"] == "a (0.00 below median); b (3.14 above median)"

    freq = {(r["feature"], r["direction"]): (r["rank"], r["n_requests"], r["n_flagged"], r["request_share"])
            for r in md.driver_frequency(ex, "n_req", "flagged").collect()}
    assert freq == {
        ("a", "above_median"): (1, 3, 3, 0.5), ("a", "below_median"): (1, 3, 2, 0.5),
        ("b", "above_median"): (2, 2, 2, pytest.approx(2 / 6)), ("b", "below_median"): (2, 4, 3, pytest.approx(4 / 6)),
    }
