"""Readmission over time, early returns, calibrated risks and pseudonyms against
plain versions."""

import collections
import datetime as dt
import os
import random

import pytest
from helpers import EVENT_SCHEMA, day, ev
from pyspark.sql import functions as F

from wardflow.functions.isotonic import monotone_means
from wardflow.operators import events as evn
from wardflow.operators import features as ft
from wardflow.operators.pseudonyms import pseudonymise
from wardflow.plans import cohort, scoring
from wardflow.streaming import jobs as streams

ROOTS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
DAY = dt.timedelta(days=1)


@ROOTS
def test_time_to_readmission_equals_following_each_visit(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    c = cohort.Cohort(spark, root)
    admissions = collections.defaultdict(list)
    for r in evn.extract_admissions(c.spine).filter("admit_time is not null").collect():
        admissions[r["subject_id"]].append((r["admit_time"], r["hadm_id"]))
    last = max(t for rows in admissions.values() for t, _ in rows)
    deaths = {r["subject_id"]: r["death_time"] for r in evn.earliest_deaths(c.spine).collect()}
    severe = {r["hadm_id"]: r["high_risk_dx_flag"] for r in ft.diagnosis_features(c.visits, c.conditions).collect()}
    followed = collections.defaultdict(list)
    for v in c.visits.filter("discharge_time is not null").collect():
        start = v["discharge_time"]
        after = min((t for t, h in admissions[v["subject_id"]] if t >= start and h != v["hadm_id"]), default=None)
        end = min(t for t in (after, deaths.get(v["subject_id"]), last) if t is not None)
        if end >= start:
            for group in ("severe" if severe[v["hadm_id"]] else "not_severe", "all"):
                followed[group].append(((end - start) // DAY, end == after))
    want = {}
    for group, rows in followed.items():
        free = 1.0
        for d in sorted({d for d, back in rows if back}):
            at_risk, back = sum(x >= d for x, _ in rows), sum(x == d and b for x, b in rows)
            free *= 1 - back / at_risk
            want[group, d] = (at_risk, back, pytest.approx(free))
    assert {(r["group"], r["day"]): tuple(r)[2:] for r in cohort.time_to_readmission(spark, root).collect()} == want


def _alerts(events):
    """All alerts of a log, one patient after another."""
    first = evn.extract_admissions(events).filter("admit_time is not null").join(evn.first_discharges(events), "hadm_id", "left")
    per = collections.defaultdict(list)
    for r in first.collect():
        per[r["subject_id"]].append((r["admit_time"], r["hadm_id"], r["discharge_time"]))
    out = {}
    for subject, visits in per.items():
        index = None
        for admit, visit, discharge in sorted(visits, key=lambda v: v[:2]):
            if index and dt.timedelta(0) <= admit - index[1] <= 30 * DAY:
                out[visit, subject, admit, *index] = pytest.approx((admit - index[1]) / DAY)
            index = (visit, discharge) if discharge else index
    return out


@ROOTS
def test_alerts_of_a_whole_log(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    found = {tuple(r)[:5]: r["days_since_discharge"] for r in streams.stream_readmission_alerts(spark, root).collect()}
    assert found == _alerts(spark.read.parquet(f"{root}/event_log.parquet"))
    readmitted = {r["hadm_id"] for r in cohort.build_visits(spark, root).filter("readmit_30d = 1 and admit_time is not null").collect()}
    assert readmitted <= {a[3] for a in found}


def test_late_events_correct_alerts_and_a_rewritten_log_starts_afresh(spark, tmp_path):
    # Made-up patient with three stays, reported out of order.
    path, alerts = f"{tmp_path}/event_log.parquet", lambda s: {
        (r["hadm_id"], r["index_hadm_id"]) for r in streams.stream_readmission_alerts(s, str(tmp_path)).collect()}
    add = lambda rows, mode="append": spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode(mode).parquet(path)
    add([ev(1, day(0), "HOSPITAL_ADMISSION", 10), ev(1, day(2), "HOSPITAL_DISCHARGE", 10), ev(1, day(20), "HOSPITAL_ADMISSION", 12)])
    assert alerts(spark) == {(12, 10)}
    add([ev(1, day(5), "HOSPITAL_ADMISSION", 11), ev(1, day(6), "HOSPITAL_DISCHARGE", 11)])
    assert alerts(spark.newSession()) == {(11, 10), (12, 11)} == alerts(spark)
    add([ev(1, day(1), "HOSPITAL_ADMISSION", 10), ev(1, day(1), "HOSPITAL_DISCHARGE", 12)])
    assert alerts(spark) == {(11, 10), (12, 11)}
    add([ev(1, day(0), "HOSPITAL_ADMISSION", 10), ev(1, day(3), "HOSPITAL_ADMISSION", 11)], "overwrite")
    assert alerts(spark) == set()


def test_rewritten_tables_are_counted_once(spark, tmp_path):
    # Made-up call-log rows, in a folder and in a single file.
    at = dt.datetime(2135, 1, 3, 8)
    from wardflow.sources.tables import SCHEMAS
    calls = lambda n: spark.createDataFrame([(str(i), "m", "v", "llm", "h", "h", 3, i == 0, "x", at) for i in range(n)], SCHEMAS["llm_call_log"])
    count = lambda root: [tuple(r)[1:3] for r in streams.daily_fallback_stream(spark, str(root)).collect()]
    (tmp_path / "folder").mkdir()
    for n in (2, 2, 5):
        calls(n).write.mode("overwrite").parquet(f"{tmp_path}/folder/llm_call_log.parquet")
        assert count(tmp_path / "folder") == [(n, 1)]
    for n in (4, 5):
        calls(n).toPandas().to_parquet(tmp_path / "llm_call_log.parquet", coerce_timestamps="us")
        assert count(tmp_path) == [(n, 1)]


def _monotone(rows):
    """Best non-decreasing fit by its max-min formula."""
    mean = lambda part: sum(p for _, p in part) / sum(n for n, _ in part)
    return [max(min(mean(rows[i:j + 1]) for j in range(k, len(rows))) for i in range(k + 1)) for k in range(len(rows))]


def test_monotone_means_over_many_runs(spark):
    random.seed(6)
    groups = {"falling": [(random.randint(1, 5), 0) for _ in range(40)], "any": [(n, random.randint(0, n)) for n in [3] * 60],
              "rising": [(40, i) for i in range(40)], "one": [(1, 1)]}
    groups["falling"][0] = (4, 4)
    rows = [(g, i / 64, *r) for g, part in groups.items() for i, r in enumerate(part)]
    table = spark.createDataFrame(rows, "g string, s double, n long, p long")
    for run in (4, 4096):
        out = {(r["g"], r["s"]): r["fit"] for r in monotone_means(table, "g", "s", "n", "p", "fit", run=run).collect()}
        assert out == {(g, i / 64): pytest.approx(x) for g, part in groups.items() for i, x in enumerate(_monotone(part))}
    assert monotone_means(table.limit(0), "g", "s", "n", "p", "fit").count() == 0


@ROOTS
def test_calibrated_risks_keep_the_number_of_readmissions(spark, data_dir, folder):
    out = scoring.calibrate_risk_scores(spark, os.path.join(data_dir, folder)).orderBy("model_version", "predicted_risk").collect()
    per = collections.defaultdict(list)
    for r in out:
        per[r["model_version"]].append(r)
    for rows in per.values():
        assert sum(r["n_visits"] * r["calibrated_risk"] for r in rows) == pytest.approx(sum(r["n_readmitted"] for r in rows))
        assert [r["calibrated_risk"] for r in rows] == pytest.approx(_monotone([(r["n_visits"], r["n_readmitted"]) for r in rows]))


@ROOTS
def test_deidentified_log_keeps_all_but_ids_dates_and_texts(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw = spark.read.parquet(f"{root}/event_log.parquet")
    copy = cohort.deidentify_event_log(spark, root, "a")
    assert sorted(copy.columns) == sorted(raw.columns) and copy.filter("text_value is not null").isEmpty()
    same = ["code", "numeric_value", "insurance", "language", "marital_status", "race"]
    count = lambda df: collections.Counter(str(tuple(r)) for r in df.select(same).collect())
    assert count(copy) == count(raw)
    profile = lambda df: collections.Counter(map(tuple, df.groupBy("subject_id").agg(
        F.count("*"), F.countDistinct("hadm_id"), F.max("time") - F.min("time"), F.sort_array(F.collect_list("code")).cast("string"))
        .drop("subject_id").collect()))
    assert profile(copy) == profile(raw)
    times = [df.groupBy("code", "numeric_value").agg(F.count("*").alias("n"), F.first("subject_id").alias("s"), F.first("time").alias("t"))
             .filter("n = 1 and t is not null") for df in (raw, copy)]
    moved = times[0].join(times[1].toDF("code", "numeric_value", "n2", "s2", "t2"), ["code", "numeric_value"]).collect()
    assert moved and all(r["s"] != r["s2"] and r["t2"] < r["t"] and (r["t"] - r["t2"]) % DAY == dt.timedelta(0) for r in moved)
    assert len({r["t"] - r["t2"] for r in moved}) > 1
    assert sorted(map(str, copy.collect())) == sorted(map(str, cohort.deidentify_event_log(spark, root, "a").collect()))
    assert copy.select("subject_id").intersect(cohort.deidentify_event_log(spark, root, "b").select("subject_id")).isEmpty()


def test_pseudonyms_never_meet(spark):
    ids = spark.range(200_000).select(F.explode(F.array(F.col("id"), -F.col("id") - 1, F.col("id") + 2 ** 62)).alias("id"))
    out = pseudonymise(ids, "id", "key")
    assert out.distinct().count() == 600_000 and out.filter("id between 0 and 4611686018427387903").count() == 200_000
