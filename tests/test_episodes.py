"""Episodes of care against a plain merge of each patient's stays."""

import collections
import datetime as dt
import os
import random

import pytest
from helpers import EVENT_SCHEMA, day, ev

from wardflow.operators import events as evn
from wardflow.plans import cohort


def _episodes(events):
    deaths = {r["subject_id"]: r["death_time"] for r in evn.earliest_deaths(events).collect()}
    stays = collections.defaultdict(list)
    for r in evn.admitted_stays(events).filter("admit_time <= discharge_time").collect():
        stays[r["subject_id"]].append((r["admit_time"], r["hadm_id"], r["discharge_time"]))
    out = set()
    for subject, rows in stays.items():
        merged = []
        for start, visit, end in sorted(rows):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]), merged[-1][2] + (visit,))
            else:
                merged.append((start, end, (visit,)))
        for i, (start, end, visits) in enumerate(merged):
            soon = i + 1 < len(merged) and merged[i + 1][0] - end <= dt.timedelta(30)
            died = deaths.get(subject)
            if died is None or not start <= died <= end:
                out.add((subject, start, end, visits, len(visits), int(soon)))
    return out


def _found(spark, root):
    rows = cohort.build_care_episodes(spark, root).collect()
    found = {(*tuple(r)[:3], tuple(r["hadm_ids"]), *tuple(r)[4:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_episodes_of_a_log(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = _episodes(spark.read.parquet(f"{root}/event_log.parquet"))
    assert want and _found(spark, root) == want


def test_long_chains_of_stays(spark, tmp_path):
    # Made-up patients whose stays overlap over weeks, touch, repeat or end too early.
    random.seed(4)
    rows = []
    for visit in range(600):
        subject, start = visit % 7, random.randint(0, 1500)
        length = random.choice([0, 1, 3, 10, 60, -1])
        rows += [ev(subject, day(start), "HOSPITAL_ADMISSION", visit)] * random.choice([1, 2])
        rows += [ev(subject, day(start + length), "HOSPITAL_DISCHARGE", visit)]
    rows += [ev(3, day(700), "MEDS_DEATH"), ev(5, None, "HOSPITAL_ADMISSION", 900), ev(5, day(1), "HOSPITAL_DISCHARGE", 900)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    events.write.parquet(f"{tmp_path}/event_log.parquet")
    want = _episodes(events)
    assert max(e[4] for e in want) > 5 and {e[5] for e in want} == {0, 1}
    assert _found(spark, str(tmp_path)) == want


def test_no_events_give_no_episodes(spark, tmp_path):
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{tmp_path}/event_log.parquet")
    assert _found(spark, str(tmp_path)) == set()
