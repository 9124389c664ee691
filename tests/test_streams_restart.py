"""Streams over tables that are folders: late rows, copies in later batches and
restarts give the same counts as one pass over the whole table."""

import datetime as dt
from wardflow.sources.tables import SCHEMAS
from wardflow.streaming import jobs as streams


def _add(spark, rows, root, name):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def _audit(trace, day, score=0.5):
    return (trace, "p", "i", "m1", score, "medium", "", "prod", "x", dt.datetime(2135, 1, day, 10, 30))


def test_hourly_counts_include_very_late_rows_and_count_copies_once(spark, tmp_path):
    # Made-up audit rows.
    root = str(tmp_path)
    _add(spark, [_audit("a", 28), _audit("b", 28, 0.7)], root, "predictions_audit")
    first = streams.hourly_tier_counts(spark, root).collect()
    assert [(r["n_predictions"], r["mean_score"]) for r in first] == [(2, 0.6)]
    _add(spark, [_audit("c", 2), _audit("a", 28)], root, "predictions_audit")
    again = streams.hourly_tier_counts(spark.newSession(), root).orderBy("window_start").collect()
    assert [(r["window_start"].day, r["n_predictions"]) for r in again] == [(2, 1), (28, 2)]


def test_fallback_counts_resume_in_a_new_session(spark, tmp_path):
    # Made-up call-log rows.
    root, at = str(tmp_path), dt.datetime(2135, 1, 3, 8)
    call = lambda t, used: (t, "m", "v", "llm", "h", "h", 3, used, "x", at)
    _add(spark, [call("a", True), call("b", False)], root, "llm_call_log")
    assert [tuple(r)[1:3] for r in streams.daily_fallback_stream(spark, root).collect()] == [(2, 1)]
    assert [tuple(r)[1:3] for r in streams.daily_fallback_stream(spark.newSession(), root).collect()] == [(2, 1)]
