"""Stream jobs resume from their checkpoints: a rerun over the same input
adds nothing, and every input row is counted exactly once."""

import os

import pytest

from wardflow.sources.tables import read_table
from wardflow.streaming import jobs as streams

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_stream_rerun_counts_each_arrival_once(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    first = sorted(streams.dedupe_request_stream(spark, root).collect())
    second = sorted(streams.dedupe_request_stream(spark, root).collect())
    assert first == second
    requests = read_table(spark, root, "prediction_requests")
    assert sum(r["n_arrivals"] for r in first) == requests.count()
    assert len(first) == requests.select("request_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_fallback_stream_rerun_adds_nothing(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    first = sorted(streams.daily_fallback_stream(spark, root).collect())
    second = sorted(streams.daily_fallback_stream(spark, root).collect())
    assert first == second
    calls = read_table(spark, root, "llm_call_log")
    # Calls without a timestamp are counted under a null day.
    assert sum(r["n_calls"] for r in first) == calls.count()
