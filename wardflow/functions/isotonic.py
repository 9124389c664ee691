"""Monotone regression over many tasks.

Rows ordered by a score are pooled wherever the mean outcome falls, until it never
does. Pools can be formed in any order with the same result, so each round pools
within runs of consecutive blocks, one run per task. The next round shifts the runs
by half their length. When two rounds in a row change nothing, no neighbours are
left to pool. A task sees one run of blocks, never all scores of a group.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .ranking import running_totals

RUN = 4096


def _pool(rows: pd.DataFrame) -> pd.DataFrame:
    """First block of the pool that each block of one run falls into."""
    rows = rows.sort_values("low")
    pools = []  # rows and positives of a pool, and how many blocks it holds
    for n, positive in zip(rows.n.tolist(), rows.positive.tolist()):
        size = 1
        while pools and pools[-1][1] * n > positive * pools[-1][0]:
            before = pools.pop()
            n, positive, size = n + before[0], positive + before[1], size + before[2]
        pools.append((n, positive, size))
    sizes = [p[2] for p in pools]
    starts = pd.Series(sizes).cumsum().sub(sizes)
    first = rows.low.to_numpy()[starts.repeat(sizes).to_numpy()]
    return pd.DataFrame({"group": rows.group, "low": rows.low, "pool": first})


def monotone_means(df: DataFrame, group: str, score: str, n: str, positive: str, out: str, run: int = RUN) -> DataFrame:
    """Add ``out``: the share of ``positive`` among ``n`` as the best fit, by squared
    error, that never falls as ``score`` rises. Rows are distinct in group and score, neither null."""
    spark, folder = df.sparkSession, f"{checkpoint_dir(df.sparkSession)}/monotone-{uuid.uuid4().hex}"
    members = df.select(F.col(group).alias("group"), F.col(score).alias("low"), F.col(score).alias("pool"),
                        F.col(n).alias("n"), F.col(positive).alias("positive"))
    still, shift, count, step = 0, 0, members.count(), 0
    while still < 2 and count:
        blocks = (members.groupBy("group", F.col("pool").alias("low"))
                  .agg(F.sum("n").alias("n"), F.sum("positive").alias("positive")).withColumn("one", F.lit(1)))
        ranked = running_totals(blocks, ["group"], "low", ["one"])
        runs = ranked.withColumn("run", F.floor((F.col("cum_one") + shift) / run))
        pooled = runs.groupBy("group", "run").applyInPandas(_pool, _schema(df, group))
        moved = pooled.select(F.col("group").alias("g"), F.col("low").alias("l"), F.col("pool").alias("to"))
        # stored, so that Spark knows the size instead of multiplying estimates
        (members.join(moved, (F.col("group") == F.col("g")) & (F.col("pool") == F.col("l")))
                   .select("group", "low", F.col("to").alias("pool"), "n", "positive").write.parquet(f"{folder}/{step}"))
        members, step = spark.read.parquet(f"{folder}/{step}"), step + 1
        left = members.select("group", "pool").distinct().count()
        still, count, shift = (still + 1 if left == count else 0), left, run // 2 - shift
    means = members.groupBy("group", "pool").agg((F.sum("positive") / F.sum("n")).alias(out))
    fitted = members.join(means.select(F.col("group").alias("g"), F.col("pool").alias("p"), out),
                          (F.col("group") == F.col("g")) & (F.col("pool") == F.col("p")))
    return fitted.select(F.col("group").alias(group), F.col("low").alias(score), F.col("n").alias(n),
                         F.col("positive").alias(positive), out)


def _schema(df: DataFrame, group: str) -> str:
    return f"group {df.schema[group].dataType.simpleString()}, low double, pool double"
