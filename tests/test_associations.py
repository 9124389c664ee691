"""Frequent sets, links between attributes and comparisons of models against plain versions."""

import collections
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from wardflow.operators import evaluate as evl
from wardflow.plans import cohort, scoring

ROOTS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def _sets(visits, fewest):
    """Common sets of categories, grown one category at a time."""
    holders = collections.defaultdict(set)
    for visit, (items, _) in visits.items():
        for item in items:
            holders[item,].add(visit)
    level = single = {s: v for s, v in holders.items() if len(v) >= fewest}
    found = {}
    while level:
        level = {(*s, *t): v & w for s, v in level.items() for t, w in single.items() if t[0] > s[-1] and len(v & w) >= fewest}
        found |= level
    return found


@ROOTS
def test_comorbidities_of_a_log(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    c = cohort.Cohort(spark, root)
    visits = {r["hadm_id"]: (set(), r["readmit_30d"]) for r in c.visits.collect()}
    for r in c.conditions.collect():
        if r["hadm_id"] in visits and r["icd_code"]:
            visits[r["hadm_id"]][0].add(r["icd_code"][:3])
    returned = sum(y for _, y in visits.values())
    fewest = max(3, -(-len(visits) // 50))
    want = {}
    for items, having in _sets(visits, fewest).items():
        n = sum(visits[v][1] for v in having)
        want[items] = (len(having), n, pytest.approx(n / len(having) / (returned / len(visits))))
    rows = cohort.mine_comorbidities(spark, root, min_share=0.02, min_visits=3).collect()
    assert want and len(rows) == len(want)
    assert {tuple(r["categories"]): tuple(r)[1:] for r in rows} == want


def _link(rows):
    """Cramer's V over all combinations of occurring values."""
    n, cells = len(rows), collections.Counter(rows)
    a, b = (collections.Counter(r[i] for r in rows) for i in (0, 1))
    if min(len(a), len(b)) < 2:
        return None
    chi = sum((cells[x, y] - a[x] * b[y] / n) ** 2 / (a[x] * b[y] / n) for x in a for y in b)
    return pytest.approx((chi / (n * (min(len(a), len(b)) - 1))) ** 0.5, abs=1e-7)


def _placements(rows, score):
    side = lambda a, b: (a > b) + (a == b) / 2
    out = {}
    for r in rows:
        other = [o for o in rows if o["readmit_30d"] != r["readmit_30d"]]
        out[r["hadm_id"]] = sum(side(r[score], o[score]) if r["readmit_30d"] else side(o[score], r[score]) for o in other) / len(other)
    return out


def _compare(rows):
    """Areas, error and verdict from all pairs of visits."""
    y = {r["hadm_id"]: r["readmit_30d"] for r in rows}
    if len(set(y.values())) < 2:
        return (len(rows), None, None, None, None, "undecided")
    size = collections.Counter(y.values())
    v = {s: _placements(rows, s) for s in ("own", "new")}
    auc = {s: sum(v[s][h] for h in y if y[h]) / size[1] for s in v}
    per = collections.Counter()
    for r in rows:
        h = r["hadm_id"]
        per[r["subject_id"]] += ((v["new"][h] - auc["new"]) - (v["own"][h] - auc["own"])) / size[y[h]]
    error, gain = sum(w * w for w in per.values()) ** 0.5, auc["new"] - auc["own"]
    verdict = "better" if gain > 1.96 * error else "worse" if gain < -1.96 * error else "no_difference"
    return (len(rows), *(pytest.approx(x, abs=1e-9) for x in (auc["own"], auc["new"], gain, error)), verdict)


def _expected(scored, served):
    models = collections.defaultdict(dict)
    for r in scored:
        models[r["model_version"]][r["hadm_id"]] = r
    own = models.pop(served, {})
    shared = {m: [{**r, "new": r["predicted_risk"], "own": own[h]["predicted_risk"]} for h, r in rows.items() if h in own]
              for m, rows in models.items()}
    return {m: _compare(rows) for m, rows in shared.items() if rows}


@ROOTS
def test_challengers_of_the_served_model(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    visits = cohort.build_visits(spark, root)
    scored = evl.scored_set(scoring.read_table(spark, root, "risk_scores"), visits).drop("subject_id")
    want = _expected([r.asDict() for r in scored.join(visits.select("hadm_id", "subject_id"), "hadm_id").collect()], "gbt_v4")
    assert want and {r[0]: tuple(r)[1:] for r in scoring.compare_challenger_models(spark, root).collect()} == want


def test_verdicts_depend_on_ranks_only(spark):
    random.seed(2)
    rows = []
    for visit in range(300):
        y, noise = visit % 3 == 0, random.random()
        good = (y + noise) / 2.2
        for model, risk in {"own": noise, "good": good, "same": noise ** 3 / 9, "bad": 1 - good}.items():
            rows.append((model, visit, visit // 2, risk, int(y)))
        if y:
            rows.append(("single", visit, visit // 2, good, 1))
    scored = spark.createDataFrame(rows, "model_version string, hadm_id long, subject_id long, predicted_risk double, readmit_30d int")
    found = {r[0]: tuple(r)[1:] for r in evl.compare_rankings(scored, "own").collect()}
    assert found == _expected([r.asDict() for r in scored.collect()], "own")
    assert {m: r[-1] for m, r in found.items()} == {"good": "better", "same": "no_difference", "bad": "worse", "single": "undecided"}
    assert evl.compare_rankings(scored, "absent").count() == 0
