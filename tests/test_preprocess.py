"""Preprocessing fitted on some rows and applied to others."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from wardflow.functions.columns import column_aggregates
from wardflow.operators import preprocess as pp


def test_fit_then_transform(spark):
    # levels that Spark would give one column name, a rare one, nulls and a constant column
    random.seed(3)
    levels = ["A/B", "A B", "A_B", "a b", "Z"]
    rows = [(i, random.choice([None, float(i % 17)]), 5.0, levels[i % 5] if i % 50 else None) for i in range(400)] + [(400, 1.0, 5.0, "rare")]
    train = spark.createDataFrame(rows, "hadm_id long, x double, fixed double, kind string")
    fitted = pp.fit_preprocessor(train, ["x", "fixed"], ["kind"])
    assert len(set(map(str.lower, fitted.columns))) == len(fitted.columns) and "fixed" not in fitted.columns
    readable = fitted.readable_names()
    assert {readable[c] for c in fitted.columns} == {"x", *(f"kind_{v}" for v in ["A/B", "A_B", "a b", "Z", "other", "unknown"])}
    again = pp.FittedPreprocessor.from_json(fitted.to_json())
    fresh = spark.createDataFrame([(1, None, 9.0, "A/B"), (2, 3.0, 9.0, "never seen"), (3, 4.0, 9.0, None), (4, 4.0, 9.0, "A B")], train.schema)
    plain = {r["hadm_id"]: {readable[c] for c in fitted.columns if r[c] == 1 and c != "x"} for r in again.encode(fresh, False, ["hadm_id"]).collect()}
    assert plain == {1: {"kind_A/B"}, 2: {"kind_other"}, 3: {"kind_unknown"}, 4: set()}
    known = [x for _, x, _, _ in rows if x is not None]
    middle = statistics.median(known)
    filled = [middle if x is None else x for _, x, _, _ in rows]
    scaled = {r["hadm_id"]: r["x"] for r in again.encode(fresh, True, ["hadm_id"]).collect()}
    assert scaled == {h: pytest.approx((x - statistics.mean(filled)) / statistics.stdev(filled)) for h, x in [(1, middle), (2, 3.0), (3, 4.0), (4, 4.0)]}


def test_statistics_of_many_columns_are_taken_a_few_at_a_time(spark):
    rows = spark.createDataFrame([(1.0, 2.0, None), (3.0, None, None), (8.0, 4.0, None)], "a double, b double, c double")
    measures = {"n": F.count, "low": F.min, "mean": F.avg}
    found = column_aggregates(rows, rows.columns, measures, at_once=2)
    assert {c: (r["n"], r["low"], r["mean"]) for c, r in found.items()} == {"a": (3, 1.0, 4.0), "b": (2, 2.0, 3.0), "c": (0, None, None)}
    assert column_aggregates(rows, [], measures) == {}


def test_columns_that_look_past_discharge_are_refused(spark):
    pp.check_no_leakage(spark.range(1))
    with pytest.raises(ValueError, match="days_to_next"):
        pp.check_no_leakage(spark.range(1).withColumnRenamed("id", "days_to_next"))


def test_encoded_medians_follow_from_the_fitted_statistics(spark):
    from statistics import median

    from wardflow.operators.preprocess import fit_preprocessor
    # Made-up rows with missing values and two levels
    rows = spark.createDataFrame([(float(i * i % 50) if i % 4 else None, "a" if i % 3 else "b") for i in range(101)], "x double, kind string")
    fitted = fit_preprocessor(rows, ["x"], ["kind"])
    encoded = fitted.encode(rows).collect()
    assert fitted.encoded_medians() == {c: median(r[c] for r in encoded) for c in fitted.columns}
