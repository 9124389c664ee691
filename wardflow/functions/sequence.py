"""Per-key sequence values (earlier-row counts, next value, running sums)
without sending a whole key to one task.

A window partitioned by patient puts every visit of a patient into one task;
a patient holding a large share of all visits would make that task as large
as the share. Here each key's rows are cut into consecutive buckets (by time
or by position): the window runs per (key, bucket), and what crosses bucket
boundaries comes from a per-(key, bucket) summary table, itself windowed per
key. The summary has one row per bucket, so a hot key's part of it is the
number of its buckets, not of its rows. The summary is joined back on
(key, bucket); it grows with the number of keys, so no broadcast is forced
and Spark broadcasts it only when its measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket of rows whose time is null: after every real bucket.
NULL_BUCKET = 2 ** 62
DEFAULT_WIDTH_DAYS = 7
BUCKET = "_seq_bucket"


def time_bucket(time_col: str, width_days: int = DEFAULT_WIDTH_DAYS) -> Column:
    """Bucket number of a timestamp: whole ``width_days`` periods since
    1970-01-01, non-decreasing in time; null times get ``NULL_BUCKET``."""
    day = F.datediff(F.to_date(F.col(time_col)), F.lit("1970-01-01").cast("date"))
    return F.coalesce(F.floor(day / F.lit(width_days)).cast("long"), F.lit(NULL_BUCKET).cast("long"))


def earlier_count(df: DataFrame, key: str, time_col: str, out: str,
                  width_days: int = DEFAULT_WIDTH_DAYS) -> DataFrame:
    """Add ``out``: rows of the same key with a strictly earlier non-null
    ``time_col`` (``rank() - 1``, ties do not count each other). A row
    without a time gets 0."""
    b = df.withColumn(BUCKET, time_bucket(time_col, width_days))
    per_bucket = b.groupBy(key, BUCKET).agg(F.count(time_col).alias("_n"))
    w_b = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, BUCKET, F.coalesce(F.sum("_n").over(w_b), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(key, BUCKET).orderBy(F.col(time_col).asc_nulls_last())
    within = b.withColumn("_rank", F.rank().over(w_in))
    value = F.when(F.col(time_col).isNull(), F.lit(0)).otherwise(F.col("_off") + F.col("_rank") - F.lit(1))
    return (within.join(offsets, on=[key, BUCKET], how="inner")
            .withColumn(out, value.cast("long"))
            .drop(BUCKET, "_rank", "_off"))


def next_value(df: DataFrame, key: str, time_col: str, tie_col: str, out: str,
               width_days: int = DEFAULT_WIDTH_DAYS) -> DataFrame:
    """Add ``out``: ``time_col`` of the key's next row in the order
    (``time_col`` ascending, nulls last; ``tie_col`` ascending), null for the
    key's last row; the same as ``lead(time_col)`` over that order."""
    b = df.withColumn(BUCKET, time_bucket(time_col, width_days))
    per_bucket = b.groupBy(key, BUCKET).agg(F.min(time_col).alias("_first"))
    w_b = Window.partitionBy(key).orderBy(BUCKET)
    following = per_bucket.select(key, BUCKET, F.lead("_first").over(w_b).alias("_next_first"))
    w_in = Window.partitionBy(key, BUCKET).orderBy(F.col(time_col).asc_nulls_last(), F.col(tie_col).asc())
    within = (b.withColumn("_lead", F.lead(time_col).over(w_in))
              .withColumn("_last", F.lead(F.lit(1)).over(w_in).isNull()))
    value = F.when(F.col("_last"), F.col("_next_first")).otherwise(F.col("_lead"))
    return (within.join(following, on=[key, BUCKET], how="inner")
            .withColumn(out, value)
            .drop(BUCKET, "_lead", "_last", "_next_first"))


def exclusive_running_sum(df: DataFrame, key: str, position_col: str, value: Column, out: str,
                          bucket_rows: int = 256) -> DataFrame:
    """Add ``out``: sum of ``value`` over the key's rows with a smaller
    ``position_col`` (an integer, unique per key); 0.0 for the first row.

    Positions are cut into buckets of ``bucket_rows`` consecutive values."""
    b = df.withColumn("_v", value).withColumn(BUCKET, F.floor(F.col(position_col) / F.lit(bucket_rows)).cast("long"))
    per_bucket = b.groupBy(key, BUCKET).agg(F.sum("_v").alias("_t"))
    w_b = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, BUCKET, F.coalesce(F.sum("_t").over(w_b), F.lit(0.0)).alias("_off"))
    w_in = Window.partitionBy(key, BUCKET).orderBy(position_col).rowsBetween(Window.unboundedPreceding, -1)
    within = b.withColumn("_in", F.coalesce(F.sum("_v").over(w_in), F.lit(0.0)))
    return (within.join(offsets, on=[key, BUCKET], how="inner")
            .withColumn(out, F.col("_off") + F.col("_in"))
            .drop(BUCKET, "_v", "_in", "_off"))


def expand_counts(df: DataFrame, count_col, out: str, key: str, block_rows: int = 1024) -> DataFrame:
    """One row per ``out`` = 1 .. ``count_col`` for every input row.

    A row with a very large count would otherwise be expanded by a single
    task. Rows are first expanded into blocks of ``block_rows`` numbers,
    the blocks are redistributed by (``key``, block), and each block is then
    expanded into its numbers, so the work of one large count is shared by
    many tasks. Counts of 0 or null give no rows.
    """
    n = F.coalesce(F.col(count_col) if isinstance(count_col, str) else count_col, F.lit(0)).cast("long")
    with_n = df.withColumn("_n", n).filter(F.col("_n") > 0)
    blocks = (with_n.withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                              F.floor((F.col("_n") - 1) / F.lit(block_rows)).cast("long"))))
              .repartition(key, "_blk"))
    lo = F.col("_blk") * F.lit(block_rows) + F.lit(1)
    hi = F.least(F.col("_n"), (F.col("_blk") + F.lit(1)) * F.lit(block_rows))
    return blocks.withColumn(out, F.explode(F.sequence(lo, hi))).drop("_n", "_blk")


def nearest_value(df: DataFrame, key: str, time_col: str, tie_cols: list, value: Column, out: str, later: bool = True,
                  width_days: int = DEFAULT_WIDTH_DAYS) -> DataFrame:
    """Add ``out``: ``value`` of the nearest later (else earlier) row of the key that
    has one, in the order of ``time_col`` and ``tie_cols``. Times are never null."""
    b = df.withColumn("_v", value).withColumn(BUCKET, time_bucket(time_col, width_days))
    order = F.struct(time_col, *tie_cols)
    edge = (F.min_by if later else F.max_by)("_v", F.when(F.col("_v").isNotNull(), order))
    per_bucket = b.groupBy(key, BUCKET).agg(edge.alias("_edge"))
    nearest = F.first if later else F.last

    def beyond(window):
        return window.rowsBetween(1, Window.unboundedFollowing) if later else window.rowsBetween(Window.unboundedPreceding, -1)

    outside = per_bucket.select(key, BUCKET, nearest("_edge", ignorenulls=True).over(
        beyond(Window.partitionBy(key).orderBy(BUCKET))).alias("_outside"))
    inside = nearest("_v", ignorenulls=True).over(beyond(Window.partitionBy(key, BUCKET).orderBy(time_col, *tie_cols)))
    return (b.withColumn("_inside", inside).join(outside, on=[key, BUCKET], how="inner")
            .withColumn(out, F.coalesce("_inside", "_outside")).drop(BUCKET, "_v", "_inside", "_outside"))


def earlier_maximum(df: DataFrame, key: str, time_col: str, tie_cols: list, value: str, out: str,
                    width_days: int = DEFAULT_WIDTH_DAYS) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the key's rows before this one, in the
    order of ``time_col`` and ``tie_cols``; null for the first. Times are never null."""
    b = df.withColumn(BUCKET, time_bucket(time_col, width_days))
    before = lambda window: F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    outside = b.groupBy(key, BUCKET).agg(F.max(value).alias(value)).select(
        key, BUCKET, before(Window.partitionBy(key).orderBy(BUCKET)).alias("_outside"))
    inside = before(Window.partitionBy(key, BUCKET).orderBy(time_col, *tie_cols))
    return (b.withColumn("_inside", inside).join(outside, on=[key, BUCKET], how="inner")
            .withColumn(out, F.greatest("_inside", "_outside")).drop(BUCKET, "_inside", "_outside"))
