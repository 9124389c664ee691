"""Training order that mixes sources to weights which change over training.

Every source has a weight schedule: its weight at evenly spaced moments from
the start of training (0) to its end (1), linear in between. The integral of
the schedule is the source's overall weight and fixes its share of all words,
within a limit on repeats. The running integral, scaled to that share, is the
source's cumulative demand. A source's documents are laid end to end in a keyed
random order, again for every repeat, and the moment at which the demand
reaches the middle of a document is its position. Sorting by position gives
the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Adds ``target`` to one row per source (``size``, ``weight``).

    Together the sources get ``share`` times all words, split by weight. No
    target exceeds ``max_repeats`` times its source's size; what is left over is
    shared by weight among the others. A source reaches its limit at a certain
    water level; ordered by that level, running sums say how many are full.
    """
    cap = F.col("size") * F.lit(float(max_repeats))
    everyone, upto = Window.partitionBy(), Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, 0)
    level = (sizes.withColumn("full_at", cap / F.col("weight"))
             .withColumn("goal", F.sum("size").over(everyone) * F.lit(float(share)))
             .withColumn("left", F.col("goal") - F.sum(cap).over(upto) + cap)
             .withColumn("weights", F.sum("weight").over(everyone) - F.sum("weight").over(upto) + F.col("weight"))
             .withColumn("own_level", F.col("left") / F.col("weights")))
    # the level is that of the first source it does not fill; if it fills all, each has its limit
    rises = F.min(F.when(F.col("own_level") <= F.col("full_at"), F.struct("full_at", "source", "own_level"))).over(everyone)
    return (level.withColumn("level", rises["own_level"])
            .withColumn("target", F.coalesce(F.least(cap, F.col("level") * F.col("weight")), cap))
            .select(*sizes.columns, "target"))


def _moment(demand: Column, schedule: Column) -> Column:
    """When the integral of ``schedule`` reaches the share ``demand`` of its total."""
    steps = F.size(schedule) - 1
    pairs = F.arrays_zip(F.slice(schedule, F.lit(1), steps).alias("a"), F.slice(schedule, F.lit(2), steps).alias("b"))
    whole = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] + p["b"]) / 2)
    start = F.struct((demand * whole).alias("left"), F.lit(0.0).alias("at"), F.lit(False).alias("done"))

    def step(state: Column, p: Column) -> Column:
        area = (p["a"] + p["b"]) / 2
        inside = ~state["done"] & (state["left"] <= area)
        # a x + (b - a) x^2 / 2 = left, in the form that also holds for a = b
        root = F.sqrt(F.greatest(p["a"] * p["a"] + 2 * (p["b"] - p["a"]) * state["left"], F.lit(0.0)))
        part = F.when(p["a"] + root > 0, 2 * state["left"] / (p["a"] + root)).otherwise(0.0)
        return F.struct(F.when(inside | state["done"], state["left"]).otherwise(state["left"] - area).alias("left"),
                        F.when(state["done"], state["at"]).when(inside, state["at"] + part)
                        .otherwise(state["at"] + 1.0).alias("at"), (state["done"] | inside).alias("done"))

    return F.least(F.aggregate(pairs, start, step)["at"] / steps, F.lit(1.0))


def training_positions(documents: DataFrame, schedules: DataFrame, size: Column, id_col: str = "doc_id",
                       source_col: str = "source", share: float = 1.5, max_repeats: float = 2.0,
                       seed: int = 17, ordered: bool = True) -> DataFrame:
    """One row per document, if ``ordered`` by its first position: ``document``
    (the whole row), ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``schedules`` has one row per source with ``source`` (null for documents
    without one) and ``schedule``, at least two weights of which one is
    positive. ``positions`` holds a moment in (0, 1] for every time that the
    document is read; it is empty for documents left out, which come last, and
    for those without words. ``taken`` is the number of its words read, repeats
    counted. Reruns agree: the order depends on ids and ``seed`` alone. Rows
    with equal ids are told apart by size only.
    """
    slot_count = F.lit(1) + F.floor(F.sqrt(F.col("n_rows").cast("double")))
    sized = documents.select(F.struct("*").alias("document"), F.col(id_col).alias("_id"),
                             F.col(source_col).cast("string").alias("_source"), size.alias("size"))
    key = F.xxhash64(F.lit(seed), F.col("_id").cast("string"))
    # a hot source is summed and numbered in as many slots as the root of its rows
    per_source = sized.groupBy("_source").agg(F.count("*").alias("n_rows"), F.sum("size").alias("source_size"))
    weighted = per_source.join(schedules.withColumnRenamed("source", "source_"),
                               F.col("_source").eqNullSafe(F.col("source_")))
    weight = F.aggregate(F.slice("schedule", 2, 1000000), F.lit(0.0), lambda s, x: s + x) + F.aggregate(
        F.slice(F.col("schedule"), F.lit(1), F.size("schedule") - 1), F.lit(0.0), lambda s, x: s + x)
    targets = source_targets(weighted.select(
        F.col("_source").alias("source"), F.col("source_size").alias("size"), "n_rows", "schedule",
        (weight / 2 / (F.size("schedule") - 1)).alias("weight")), share, max_repeats)
    top_slots = F.max(slot_count).alias("slots")
    slots = per_source.agg(top_slots)
    slotted = (sized.crossJoin(F.broadcast(slots))  # one row
               .withColumn("_slot", F.pmod(key, F.coalesce("slots", F.lit(1)))).drop("slots"))
    sums = slotted.groupBy("_source", "_slot").agg(F.sum("size").alias("slot_size"))
    before = F.sum("slot_size").over(Window.partitionBy("_source").orderBy("_slot")) - F.col("slot_size")
    offsets = (sums.select(F.col("_source").alias("s_"), F.col("_slot").alias("slot_"), before.alias("_before"))
               .join(targets, F.col("s_").eqNullSafe(F.col("source")))
               .select("s_", "slot_", "_before", F.col("size").alias("source_size"), "target", "schedule"))
    inside = Window.partitionBy("_source", "_slot").orderBy("_key", "_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (slotted.withColumn("_key", key).withColumn("_upto", F.sum("size").over(inside))
              .join(offsets, F.col("_source").eqNullSafe(F.col("s_")) & (F.col("_slot") == F.col("slot_")))
              .withColumn("_middle", F.col("_before") + F.col("_upto") - F.col("size") / 2))
    times = F.when(F.col("size") > 0, F.floor((F.col("target") - F.col("_middle")) / F.col("source_size")) + 1).otherwise(0)
    times = F.greatest(F.least(times, F.lit(int(max_repeats))), F.lit(0)).cast("int")
    rounds = F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>"))
    moment = lambda r: _moment((r * F.col("source_size") + F.col("_middle")) / F.col("target"), F.col("schedule"))
    placed = (placed.withColumn("positions", F.transform(rounds, moment)).withColumn("taken", times * F.col("size"))
              .select("document", "_id", "size", "source_size", "target", "taken", "positions"))
    if ordered:
        placed = placed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "_id")
    return placed.drop("_id")
