"""Keyed bootstrap draws, column-by-column synthesis and the smoothed
class-balancing bootstrap."""

import math


def test_smoothed_oversample_balances_classes_and_keeps_constant_columns(spark):
    from wardflow.operators.preprocess import smoothed_oversample
    # Made-up encoded rows: 10% positives; "flag" is constant within each class.
    rows = [(i, 1 if i % 10 == 0 else 0, float(i % 7), 1.0 if i % 10 == 0 else 0.0) for i in range(2000)]
    enc = spark.createDataFrame(rows, "hadm_id long, readmit_30d int, x double, flag double")
    out = smoothed_oversample(enc, ["x", "flag"], seed=7)
    again = smoothed_oversample(enc.repartition(5), ["x", "flag"], seed=7)
    got = sorted(out.collect())
    other = sorted(again.collect())
    # Same draws whatever the partitioning; noise equal up to summation order of the class SD.
    assert [(r["hadm_id"], r["readmit_30d"], r["flag"]) for r in got] == [
        (r["hadm_id"], r["readmit_30d"], r["flag"]) for r in other]
    assert all(math.isclose(a["x"], b["x"], rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(got, other))
    assert [r["hadm_id"] for r in got] == list(range(2000))
    share = sum(r["readmit_30d"] for r in got) / len(got)
    assert 0.45 < share < 0.55
    # No noise where a class has no spread.
    assert all(r["flag"] == float(r["readmit_30d"]) for r in got)
    # Noise of SD h * class SD around values drawn from the row's class.
    d, sd = 2, {c: float(enc.filter(f"readmit_30d = {c}").agg({"x": "stddev_samp"}).collect()[0][0]) for c in (0, 1)}
    n = {0: 1800, 1: 200}
    values = {c: {float(i % 7) for i in range(2000) if (i % 10 == 0) == (c == 1)} for c in (0, 1)}
    for r in got:
        c = r["readmit_30d"]
        h = (4.0 / ((d + 2) * n[c])) ** (1.0 / (d + 4))
        assert min(abs(r["x"] - v) for v in values[c]) <= 6 * h * sd[c]
