"""Sketch-based summaries against exact counts and ranks."""

import math
import os

import pytest
from pyspark.sql import functions as F

from wardflow.operators import events as ev
from wardflow.plans import cohort
from wardflow.sources.tables import read_table

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_lab_quantiles_are_readings_near_the_exact_rank(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r["lab_itemid"]: r for r in cohort.approx_lab_quantiles(spark, root).collect()}
    readings = (ev.extract_measurements(read_table(spark, root, "event_log"))
                .filter(F.col("numeric_value").isNotNull()).select("lab_itemid", "numeric_value").toPandas())
    exact = {k: sorted(v) for k, v in readings.groupby("lab_itemid")["numeric_value"]}
    assert set(got) == set(exact)
    for item, values in exact.items():
        n = len(values)
        row = got[item]
        assert row["n_values"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            x = row[col]
            # 1-based ranks the reported value occupies among the readings.
            ranks = [i + 1 for i, v in enumerate(values) if v == x]
            assert ranks, (item, col, x)
            target = max(1, math.ceil(q * n))
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (item, col, x, target, n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_patients_per_code_are_near_exact(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r["code"]: r for r in cohort.approx_patients_per_code(spark, root).collect()}
    events = read_table(spark, root, "event_log")
    exact = {r["code"]: r for r in events.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("subject_id").alias("n_subjects")).collect()}
    assert set(got) == set(exact)
    close = 0
    for code, row in exact.items():
        assert got[code]["n_events"] == row["n_events"]
        want = row["n_subjects"]
        est = got[code]["n_subjects_approx"]
        close += (est == want) if want == 0 else (abs(est - want) <= 0.05 * want)
    assert close >= 0.95 * len(exact)
