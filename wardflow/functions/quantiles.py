"""Exact medians with bounded memory per task.

Spark's exact ``median`` keeps one counter per distinct value of a group in
a single aggregation buffer; for a continuous column over a very large table
that buffer holds nearly every row. Here a ``percentile_approx`` sketch
(bounded size, merged map-side) first brackets the median: its rank error is
at most n / accuracy, so the values ranked within 2n / accuracy of the middle
lie between two sketch quantiles. Only the distinct values inside that
bracket are counted and ranked; rows below it are only counted. A group
whose bracket misses the middle ranks (the sketch bound failing) falls back
to the exact aggregate, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(long: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """``(group, median)``: the exact median of the non-null ``value`` per
    ``group``, interpolated between the two middle values for an even count
    (as SQL ``median``). Groups without a non-null value are absent."""
    x = long.select(group, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    eps = 2.0 / accuracy
    sketch = x.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_x", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_q"))
    bounds = sketch.select(group, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    j = x.join(bounds, on=group, how="inner")
    below = j.groupBy(group).agg(F.count_if(F.col("_x") < F.col("_lo")).alias("_below"))
    inside = (j.filter((F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi")))
              .groupBy(group, "_x").agg(F.count(F.lit(1)).alias("_k")))
    w = Window.partitionBy(group).orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (inside.join(below, on=group, how="inner")
              .withColumn("_cum", F.col("_below") + F.sum("_k").over(w)))

    pos = (F.col("_n") - F.lit(1)) / F.lit(2.0)
    r_lo = F.floor(pos) + F.lit(1)
    r_hi = F.ceil(pos) + F.lit(1)
    picked = (ranked.join(bounds.select(group, "_n"), on=group, how="inner")
              .groupBy(group)
              .agg(F.first("_n").alias("_n"), F.first("_below").alias("_below"), F.max("_cum").alias("_top"),
                   F.min(F.when(F.col("_cum") >= r_lo, F.col("_x"))).alias("_v_lo"),
                   F.min(F.when(F.col("_cum") >= r_hi, F.col("_x"))).alias("_v_hi")))
    ok = (F.col("_below") < r_lo) & (F.col("_top") >= r_hi)
    frac = pos - F.floor(pos)
    exact = picked.filter(ok).select(
        group, (F.col("_v_lo") + frac * (F.col("_v_hi") - F.col("_v_lo"))).alias("median"))
    missed = bounds.select(group).join(exact.select(group), on=group, how="left_anti")
    fallback = (x.join(missed, on=group, how="left_semi")
                .groupBy(group).agg(F.median("_x").alias("median")))
    return exact.unionByName(fallback)


def column_medians(df: DataFrame, cols: list[str], counts: list[int], accuracy: int = 1000) -> dict:
    """The exact median of the non-null values of each double column, ``counts`` of
    them, or None if there are none.

    Works as ``exact_medians`` does, but reads the columns side by side. What reaches
    the driver is a bracket, a count and a median per column."""
    eps = 2.0 / accuracy
    brackets = df.agg(F.count(F.lit(1)), *[F.percentile_approx(c, [0.5 - eps, 0.5 + eps], accuracy).alias(c) for c in cols]).first()
    known = [(c, n, *brackets[c]) for c, n in zip(cols, counts) if n]
    if not known:
        return dict.fromkeys(cols)
    below = df.agg(*[F.count_if(F.col(c) < F.lit(lo)).alias(c) for c, _, lo, _ in known]).first()
    inside = F.filter(F.array(*[F.struct(F.lit(c).alias("c"), F.when(F.col(c).between(F.lit(lo), F.lit(hi)), F.col(c)).alias("x"))
                                for c, _, lo, hi in known]), lambda s: s["x"].isNotNull())
    counted = df.select(F.explode(inside).alias("s")).groupBy("s.c", "s.x").agg(F.count(F.lit(1)).alias("k"))
    limits = df.sparkSession.createDataFrame([(c, n, below[c]) for c, n, _, _ in known], "c string, n long, below long")
    ranked = counted.join(F.broadcast(limits), "c").withColumn("upto", F.col("below") + F.sum("k").over(
        Window.partitionBy("c").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)))
    # the middle rank, or the two around it
    first, last = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = ranked.groupBy("c").agg(F.min(F.when(F.col("upto") >= first, F.col("x"))).alias("a"),
                                     F.min(F.when(F.col("upto") >= last, F.col("x"))).alias("b"),
                                     F.first(F.col("below") < first).alias("ok"))
    found = {r["c"]: r["a"] + (0.5 if r["a"] != r["b"] else 0.0) * (r["b"] - r["a"]) for r in middle.collect() if r["ok"] and r["b"] is not None}
    missed = [c for c, *_ in known if c not in found]
    if missed:
        found |= df.agg(*[F.median(c).alias(c) for c in missed]).first().asDict()
    return {c: found.get(c) for c in cols}
