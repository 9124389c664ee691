"""Published snapshots: found again, rebuilt after changes, all or nothing."""

import shutil

import pytest
from helpers import day, ev
from pyspark.sql import functions as F
from wardflow.plans import guidelines, modeling
from wardflow.sources import store


def test_readers_see_only_complete_snapshots(spark):
    rows = spark.range(3)
    assert store.find_snapshot(spark, "sample", "a") is None
    first = store.publish_snapshot(spark, "sample", "a", {"x": rows, "y": rows})
    half = store.new_snapshot(spark, "sample", "a")
    rows.write.parquet(f"{half}/x")
    assert store.find_snapshot(spark, "sample", "a") == first
    second = store.publish_snapshot(spark, "sample", "a", {"x": rows.limit(1), "y": rows})
    assert store.find_snapshot(spark, "sample", "a") == second and store.find_snapshot(spark, "sample", "b") is None


@pytest.fixture(scope="module")
def copied(sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables") / "root")
    shutil.copytree(sf0001, root)
    return root


def test_repeated_runs_keep_one_log_row_and_one_registration(spark, sf0001):
    from wardflow.session import work_dir
    for _ in range(2):
        n = guidelines.serve_summary_requests(spark, sf0001, run_id="repeated").count()
        modeling.build_feature_table(spark, sf0001)
    log = spark.read.parquet(work_dir(spark, "governance", "llm_call_log")).filter("run_id = 'repeated'")
    assert log.count() == n == log.select("trace_id").distinct().count()
    registry = spark.read.parquet(store.find_snapshot(spark, "feature_registry", "current") + "/features")
    assert registry.count() == registry.select("feature_name", "version").distinct().count() > 70


# Made-up patients: one with two stays, then the same with a fault.
SOUND = [ev(1, None, "GENDER//F"), ev(1, day(-9000), "MEDS_BIRTH"), ev(1, day(0), "HOSPITAL_ADMISSION//EW//ER", 10),
         ev(1, day(1), "LAB//50//mg", 10, 1.0), ev(1, day(2), "DIAGNOSIS//ICD//10//I50", 10), ev(1, day(3), "HOSPITAL_DISCHARGE//HOME", 10)]
