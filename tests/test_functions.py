"""Skew-safe column helpers against brute force: bucketed per-key sequence
values (one key holding most rows across many buckets, tied times, null
times, one-row keys), block-wise count expansion, and exact medians (many
distinct values, a value held by a third of the rows, even counts, null-only
groups)."""

import hashlib
import random
import statistics

from helpers import day
from pyspark.sql import functions as F

from wardflow.functions.columns import code_part
from wardflow.functions.hashing import md5_starts
from wardflow.functions.quantiles import exact_medians
from wardflow.functions.sequence import earlier_count, exclusive_running_sum, expand_counts, next_value


def _rows(seed=7):
    rnd = random.Random(seed)
    rows, hadm = [], 0
    # Key 1 is hot: 300 rows over about three years, so it spans many buckets.
    for key, n, span in [(1, 300, 1100), (2, 12, 40), (3, 1, 5), (4, 6, 2)]:
        for _ in range(n):
            hadm += 1
            t = None if rnd.random() < 0.05 else day(rnd.randrange(span) + rnd.choice([0, 0.25, 0.5]))
            rows.append((key, hadm, t))
    # Exact ties on time within one key, on a bucket edge.
    rows += [(2, 900, day(14)), (2, 901, day(14)), (2, 902, day(14))]
    return rows


def _order_key(r):
    return (r[2] is None, r[2] or day(0), r[1])


def _brute(rows):
    prior, nxt = {}, {}
    for key in {r[0] for r in rows}:
        mine = sorted([r for r in rows if r[0] == key], key=_order_key)
        for i, r in enumerate(mine):
            prior[r[1]] = 0 if r[2] is None else sum(1 for o in mine if o[2] is not None and o[2] < r[2])
            nxt[r[1]] = mine[i + 1][2] if i + 1 < len(mine) else None
    return prior, nxt


def test_earlier_count_and_next_value_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, hadm_id long, t timestamp_ntz")
    want_prior, want_next = _brute(rows)
    for width in (1, 7, 365):
        got_prior = {r["hadm_id"]: r["n"] for r in earlier_count(df, "k", "t", "n", width).collect()}
        got_next = {r["hadm_id"]: r["nx"] for r in next_value(df, "k", "t", "hadm_id", "nx", width).collect()}
        assert got_prior == want_prior
        assert got_next == want_next


def test_exclusive_running_sum_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(k, pos, float(rnd.randrange(10)) if rnd.random() > 0.1 else None)
            for k, n in [(1, 700), (2, 3), (3, 1)] for pos in range(1, n + 1)]
    df = spark.createDataFrame(rows, "k long, pos long, v double")
    got = {(r["k"], r["pos"]): r["s"] for r in exclusive_running_sum(df, "k", "pos", F.col("v"), "s", 16).collect()}
    for k, pos, _ in rows:
        assert got[(k, pos)] == sum(v for kk, p, v in rows if kk == k and p < pos and v is not None)


def test_exact_medians_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    # Group a: many distinct values; b: a third of the rows share one value;
    # c: even count; d: one value; e: nulls only.
    rows += [("a", rnd.gauss(0, 1)) for _ in range(5001)]
    rows += [("b", 0.0)] * 700 + [("b", float(rnd.randrange(50))) for _ in range(1400)]
    rows += [("c", float(v)) for v in (4, 1, 3, 2, 2, 9)]
    rows += [("d", 5.0), ("e", None), ("e", None), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for accuracy in (10000, 50):
        got = {r["g"]: r["median"] for r in exact_medians(df, "g", "v", accuracy).collect()}
        want = {g: statistics.median([v for gg, v in rows if gg == g and v is not None]) for g in "abcd"}
        assert set(got) == set(want)
        for g in want:
            assert abs(got[g] - want[g]) < 1e-12


def test_expand_counts_gives_every_number_once(spark):
    rows = [(1, 0), (2, None), (3, 1), (4, 7), (5, 14), (6, 15), (7, 3000)]
    df = spark.createDataFrame(rows, "k long, n long")
    got = sorted((r["k"], r["i"]) for r in expand_counts(df, "n", "i", "k", block_rows=7).collect())
    want = sorted((k, i) for k, n in rows for i in range(1, (n or 0) + 1))
    assert got == want


def test_keyed_uniform_is_stable_per_key_and_spread_evenly(spark):
    from wardflow.functions.columns import keyed_uniform
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = {r["k"]: r["u"] for r in df.select("k", keyed_uniform(42, "p", "k").alias("u")).collect()}
    b = {r["k"]: r["u"] for r in df.repartition(7).select("k", keyed_uniform(42, "p", "k").alias("u")).collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())
    other = df.select("k", keyed_uniform(42, "q", "k").alias("u")).collect()
    assert sum(a[r["k"]] == r["u"] for r in other) == 0
    counts = [0] * 10
    for u in a.values():
        counts[int(u * 10)] += 1
    assert all(abs(c - 2000) < 200 for c in counts)


def test_column_medians_match_brute_force(spark):
    from statistics import median

    from wardflow.functions.quantiles import column_medians
    # Made-up columns: spread out, mostly one value, with nulls, and empty
    rows = [(float(i * 37 % 1001) / 7, 0.0 if i % 9 else float(i), float(i) if i % 3 else None, None) for i in range(1000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(3)
    known = [[r[i] for r in rows if r[i] is not None] for i in range(4)]
    for accuracy in (10, 1000):
        got = column_medians(df, list("abcd"), [len(x) for x in known], accuracy)
        assert got == {c: median(x) if x else None for c, x in zip("abcd", known)}


def test_code_parts_equal_those_of_split(spark):
    codes = [None, "", "/", "//", "///", "////", "LAB", "LAB/5", "LAB//", "LAB//50", "LAB//50//mg", "LAB//50//mg//dl", "LAB///50////mg", "é//ü//ß//x//"]
    rows = spark.createDataFrame([(c,) for c in codes], "code string")
    for limit in (3, 4):
        for r in rows.select("code", *[code_part("code", i, limit).alias(str(i)) for i in range(1, limit + 1)]).collect():
            parts = [] if r["code"] is None else r["code"].split("//", limit - 1)
            assert list(r[1:]) == parts + [None] * (limit - len(parts)), r


def test_hashes_of_many_texts_equal_hashlib():
    heads, tails = [b"", b"a", "é7".encode(), b"k" * 50, b"k" * 130], [b"", b":1:a", b":12:b", b"t" * 70]
    assert md5_starts(heads, tails).tolist() == [[int.from_bytes(hashlib.md5(h + t).digest()[:8]) for t in tails] for h in heads]
