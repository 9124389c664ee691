"""Running totals over a global order without funnelling rows into one task.

A window ordered over a whole table runs in one partition. Instead, rows are
cut into value-range buckets: each bucket's totals are summed, the bucket
offsets are a prefix sum over the (few) buckets, and the running total inside
a bucket is a window partitioned by bucket. Every step is partitioned; only
the bucket totals, whose count is the bucket parameter, pass through a
broadcast (per group, when grouped, they are joined as Spark sees fit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group_cols, order_col: str, value_cols, descending: bool = False,
                   n_buckets: int = 1024, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Inclusive running sums of ``value_cols`` ordered by ``order_col``.

    ``order_col`` must be unique within each group (aggregate first). Values
    are bucketed on the range [lo, hi]; values outside land in the end
    buckets, which keeps results exact and only affects balance.
    Adds ``cum_<value>`` columns.
    """
    group_cols = list(group_cols)
    width = (hi - lo) / n_buckets
    x = F.col(order_col)
    bucket = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(n_buckets - 1)).cast("int")
    if descending:
        bucket = F.lit(n_buckets - 1) - bucket
    b = df.withColumn("_bucket", bucket)

    totals = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in value_cols])
    w_b = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{v}").over(w_b), F.lit(0)).alias(f"_off_{v}") for v in value_cols])

    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    # Without groups the offsets are at most n_buckets rows and are broadcast;
    # with groups their size grows with the number of groups, so Spark picks
    # the join from the measured size.
    side = F.broadcast(offsets) if not group_cols else offsets
    joined = b.join(side, on=[*group_cols, "_bucket"], how="inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_off_{v}") + F.sum(v).over(w_in)).alias(f"cum_{v}") for v in value_cols])
    return out
