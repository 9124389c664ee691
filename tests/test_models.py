"""Both classifiers on made-up rows whose link between predictors and label is known."""

import math
import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from wardflow.operators import features, models as md
from wardflow.operators.evaluate import roc_auc
from wardflow.plans import modeling

COLUMNS = ["up", "down", "noise", "fixed"]


def _rows(spark, n, seed, label):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        up, down, noise = (rng.gauss(0, 1) for _ in range(3))
        rows.append((i, int(label(up, down, rng)), up, down, noise, 0.0))
    table = spark.createDataFrame(rows, "hadm_id long, readmit_30d int, up double, down double, noise double, fixed double")
    return VectorAssembler(inputCols=COLUMNS, outputCol="features").transform(table)


def _linear(up, down, rng):
    return rng.random() < 1 / (1 + math.exp(-(2 * up - down)))


def test_elastic_net_finds_the_planted_weights_and_scores_by_them(spark):
    model = md.fit_elastic_net(_rows(spark, 4000, 1, _linear))
    up, down, noise, fixed = md.feature_weights(model)
    assert up > 1.2 and -1.1 < down < -0.5 and abs(noise) < 0.05 and fixed == 0
    assert md.global_importance(model, COLUMNS)[:2] == ["up", "down"]
    fresh = _rows(spark, 50, 2, _linear)
    scored = {r["hadm_id"]: r["predicted_risk"] for r in md.score(model, fresh, ["hadm_id"]).collect()}
    for r in fresh.collect():
        z = model.intercept + sum(w * r[c] for w, c in zip((up, down, noise, fixed), COLUMNS))
        assert scored[r["hadm_id"]] == pytest.approx(1 / (1 + math.exp(-z)))


def test_boosted_trees_learn_a_link_that_no_linear_model_can(spark):
    same_sign = lambda up, down, rng: up * down > 0
    train, fresh = _rows(spark, 3000, 3, same_sign), _rows(spark, 1000, 4, same_sign)
    auc = lambda model: roc_auc(md.score(model, fresh, ["readmit_30d"])).first()["auc_roc"]
    trees = md.fit_boosted_trees(train, rounds=20, rate=0.2, cols=1.0)
    assert auc(trees) > 0.95 > 0.65 > auc(md.fit_elastic_net(train, reg=0.0))
    assert set(md.global_importance(trees, COLUMNS)[:2]) == {"up", "down"}


def test_shuffling_a_predictor_costs_what_the_model_gets_from_it(spark):
    model = md.fit_elastic_net(_rows(spark, 4000, 1, _linear), reg=0.05)
    fresh = _rows(spark, 2000, 5, _linear)
    drops = {r["feature"]: r for r in md.permutation_importance(model, fresh, COLUMNS, repeats=3).collect()}
    assert set(drops) == set(COLUMNS) and all(r["n_repeats"] == 3 for r in drops.values())
    # without "up", only "down" is left to tell the classes apart, and the other way round
    rows = fresh.collect()
    auc = lambda value: _plain_auc([(value(r), r["readmit_30d"]) for r in rows])
    rng = random.Random(6)
    w = dict(zip(COLUMNS, md.feature_weights(model)))
    whole = auc(lambda r: sum(w[c] * r[c] for c in COLUMNS))
    for c in ("up", "down"):
        others = [r[c] for r in rows]
        rng.shuffle(others)
        swapped = dict(zip((r["hadm_id"] for r in rows), others))
        plain = whole - auc(lambda r: sum(w[x] * (swapped[r["hadm_id"]] if x == c else r[x]) for x in COLUMNS))
        assert drops[c]["mean_auc_drop"] == pytest.approx(plain, abs=0.03) and 0 < drops[c]["sd_auc_drop"] < 0.05
    assert drops["fixed"]["mean_auc_drop"] == drops["fixed"]["sd_auc_drop"] == 0


def test_swapped_rows_are_scored_by_many_tasks(spark, monkeypatch):
    model = md.fit_elastic_net(_rows(spark, 1000, 1, _linear))
    fresh = _rows(spark, 300, 5, _linear)
    widths, score = [], md.score

    def counted(model, rows, keep):
        widths.append(rows.rdd.getNumPartitions())
        return score(model, rows, keep)

    monkeypatch.setattr(md, "score", counted)
    monkeypatch.setattr(md, "SCORED_PER_TASK", 100)
    md.permutation_importance(model, fresh, COLUMNS, repeats=1)
    assert widths[0] >= 300 * 2 // 100


def _plain_auc(pairs):
    """Share of (positive, negative) pairs in the right order, ties half."""
    ups, downs = ([v for v, y in pairs if y == k] for k in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in ups for b in downs) / (len(ups) * len(downs))


def test_training_rows_lie_in_equal_parts_one_for_each_core(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(4000).withColumnRenamed("id", "hadm_id").repartition(cores + 1)
    sizes = modeling.even_parts(rows, "hadm_id").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == cores and sum(r["count"] for r in sizes) == 4000
    assert max(r["count"] for r in sizes) < 1.3 * 4000 / cores
    assert modeling.even_parts(rows, "hadm_id", most=400).rdd.getNumPartitions() == cores * -(-4000 // (cores * 400))


def test_lab_columns_are_gathered_without_a_wide_row_per_item(spark):
    per = spark.createDataFrame([(1, "a/1", 2.0, 1.0, 3.0), (1, "b", None, None, None), (2, "b", 5.0, 4.0, 6.0), (3, "c", 1.0, 1.0, 1.0)],
                                "hadm_id long, lab_itemid string, lab_mean double, lab_min double, lab_max double")
    wide = features.lab_features_from_aggregates(per, ["a/1", "b"])
    assert wide.columns == ["hadm_id", "lab_a_1_mean", "lab_a_1_min", "lab_a_1_max", "lab_b_mean", "lab_b_min", "lab_b_max"]
    assert sorted(map(tuple, wide.collect())) == [(1, 2.0, 1.0, 3.0, None, None, None), (2, None, None, None, 5.0, 4.0, 6.0)]
    assert "max(" not in wide._jdf.queryExecution().executedPlan().toString()
