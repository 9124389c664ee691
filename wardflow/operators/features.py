"""Per-visit features and the readmission summaries built on them.

Aggregates run before joins (diagnoses and labs are reduced to one row per
visit, then joined on ``hadm_id``), so the wide feature table is assembled
from visit-grain inputs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import HIGH_RISK_PREFIXES, is_high_risk
from ..functions.sequence import earlier_count

# Right-closed bins of the high-risk diagnosis share: edges and labels.
SHARE_BIN_EDGES = [-0.01, 0.1, 0.3, 0.6, 1.01]
SHARE_BIN_LABELS = ["(-0.01,0.1]", "(0.1,0.3]", "(0.3,0.6]", "(0.6,1.01]"]


def diagnosis_features(visits: DataFrame, conditions: DataFrame, prefixes=None) -> DataFrame:
    """Per visit: diagnoses, distinct codes, high-risk share and any-high-risk flag.

    Visits without diagnoses get zeros.
    """
    hr = is_high_risk("icd_code", prefixes).cast("int")
    per_visit = (conditions.withColumn("_hr", hr).groupBy("hadm_id")
                 .agg(F.count(F.lit(1)).alias("n_diagnoses"),
                      F.countDistinct("icd_code").alias("n_distinct_diagnoses"),
                      (F.sum("_hr") / F.count(F.lit(1))).cast("double").alias("pct_high_risk_dx"),
                      F.max("_hr").alias("high_risk_dx_flag")))
    return (visits.select("hadm_id").join(per_visit, on="hadm_id", how="left")
            .select("hadm_id",
                    F.coalesce("n_diagnoses", F.lit(0)).cast("long").alias("n_diagnoses"),
                    F.coalesce("n_distinct_diagnoses", F.lit(0)).cast("long").alias("n_distinct_diagnoses"),
                    F.coalesce("pct_high_risk_dx", F.lit(0.0)).alias("pct_high_risk_dx"),
                    F.coalesce("high_risk_dx_flag", F.lit(0)).cast("int").alias("high_risk_dx_flag")))


def high_risk_family_counts(spark: SparkSession, conditions: DataFrame, prefixes=None) -> DataFrame:
    """Diagnosis rows, distinct codes and visits per high-risk family prefix,
    every prefix listed even when unmatched, plus 'none' for the rest."""
    prefixes = list(prefixes or HIGH_RISK_PREFIXES)
    family = F.lit("none")
    for p in reversed(prefixes):
        family = F.when(F.col("icd_code").startswith(p), F.lit(p)).otherwise(family)
    counts = (conditions.withColumn("family", F.coalesce(family, F.lit("none"))).groupBy("family")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.countDistinct("icd_code").alias("n_codes"),
                   F.countDistinct("hadm_id").alias("n_visits")))
    names = spark.createDataFrame([(p,) for p in prefixes + ["none"]], "family string")
    return (F.broadcast(names).join(counts, on="family", how="left")
            .select("family", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ["n_rows", "n_codes", "n_visits"]]))


def share_bin(c="pct_high_risk_dx") -> F.Column:
    x = F.col(c)
    out = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(SHARE_BIN_EDGES[:-1], SHARE_BIN_EDGES[1:], SHARE_BIN_LABELS))):
        out = F.when((x > F.lit(lo)) & (x <= F.lit(hi)), F.lit(label)).otherwise(out)
    return out


def rate_by_bucket(visit_features: DataFrame) -> DataFrame:
    """Readmission rate per right-closed bin of the high-risk share."""
    return (visit_features.withColumn("share_bin", share_bin())
            .filter(F.col("share_bin").isNotNull())
            .groupBy("share_bin")
            .agg(F.count(F.lit(1)).alias("n_visits"),
                 F.sum("readmit_30d").cast("long").alias("n_readmitted"))
            .withColumn("readmit_rate", F.col("n_readmitted") / F.col("n_visits")))


def rate_by_group(df: DataFrame, flag: str, group_col: str, labels: dict, total_label: str = "all",
                  pct: bool = True) -> DataFrame:
    """Count and rate of a 0/1 ``flag`` per group value plus an overall row.

    ``labels`` maps group values to output names. One aggregate with
    ``rollup``: the grouped rows and the total come from the same scan.
    """
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    agg = (df.rollup(group_col)
           .agg(F.count(F.lit(1)).alias("n_visits"), F.sum(flag).cast("long").alias("n_readmitted"),
                F.grouping(group_col).alias("_g")))
    name = F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(mapping[F.col(group_col)])
    rate = F.col("n_readmitted") / F.col("n_visits")
    return agg.select(name.alias("group"), "n_visits", "n_readmitted",
                      (rate * F.lit(100.0) if pct else rate).alias("readmit_pct" if pct else "readmit_rate"))


def count_prior_visits(visits: DataFrame) -> DataFrame:
    """Strictly earlier admissions of the same patient; tied admissions do
    not count each other (``rank() - 1``). A visit without an admit time has
    no earlier visit and is earlier than none."""
    counted = earlier_count(visits.select("hadm_id", "subject_id", "admit_time"), "subject_id", "admit_time",
                            "n_prior_admissions")
    return counted.select("hadm_id", "subject_id", "n_prior_admissions")


def top_lab_items(measurements: DataFrame, n: int = 20) -> DataFrame:
    """Items with the most numeric readings, ties by item id; ranks 1..n."""
    per_item = (measurements.filter(F.col("lab_itemid").isNotNull()).groupBy("lab_itemid")
                .agg(F.count("numeric_value").alias("n_numeric"), F.count(F.lit(1)).alias("n_total")))
    top = per_item.orderBy(F.col("n_numeric").desc(), F.col("lab_itemid").asc()).limit(n)
    w = Window.orderBy(F.col("n_numeric").desc(), F.col("lab_itemid").asc())
    # ``top`` holds at most n rows, so this un-partitioned window is bounded.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lab_itemid", "n_numeric", "n_total")


def lab_visit_counts(visits: DataFrame, measurements: DataFrame) -> DataFrame:
    per_visit = (measurements.groupBy("hadm_id")
                 .agg(F.count(F.lit(1)).alias("total_lab_count"),
                      F.countDistinct("lab_itemid").alias("distinct_lab_types")))
    return (visits.select("hadm_id").join(per_visit, on="hadm_id", how="left")
            .select("hadm_id",
                    F.coalesce("total_lab_count", F.lit(0)).cast("long").alias("total_lab_count"),
                    F.coalesce("distinct_lab_types", F.lit(0)).cast("long").alias("distinct_lab_types")))


def visit_item_aggregates(measurements: DataFrame) -> DataFrame:
    """Per visit and lab item (a null item is its own group): numeric
    readings, rows, and mean, minimum and maximum numeric value, in one
    aggregate. Top items, lab counts and wide lab features all derive from
    it, so the measurements need to be read only once."""
    return (measurements.groupBy("hadm_id", "lab_itemid")
            .agg(F.count("numeric_value").alias("n_numeric"), F.count(F.lit(1)).alias("n_total"),
                 F.avg("numeric_value").alias("lab_mean"), F.min("numeric_value").alias("lab_min"),
                 F.max("numeric_value").alias("lab_max")))


def top_item_stats(per: DataFrame, n: int = 20) -> DataFrame:
    """``lab_item_stats`` for the ``n`` items with most numeric readings,
    from the per-(visit, item) aggregates ``per`` of ``visit_item_aggregates``:
    the item totals that pick the top items and the statistics both come from
    it, so the measurements are read once when ``per`` is materialised."""
    top = top_items_from_aggregates(per, n).select("lab_itemid")
    return (per.join(F.broadcast(top), on="lab_itemid", how="left_semi")
            .select("hadm_id", "lab_itemid", "lab_mean", "lab_min", "lab_max"))


def top_items_from_aggregates(per: DataFrame, n: int = 20) -> DataFrame:
    """``top_lab_items`` computed from per-(visit, item) aggregates."""
    totals = (per.filter(F.col("lab_itemid").isNotNull()).groupBy("lab_itemid")
              .agg(F.sum("n_numeric").alias("n_numeric"), F.sum("n_total").alias("n_total")))
    top = totals.orderBy(F.col("n_numeric").desc(), F.col("lab_itemid").asc()).limit(n)
    w = Window.orderBy(F.col("n_numeric").desc(), F.col("lab_itemid").asc())
    # ``top`` holds at most n rows, so this un-partitioned window is bounded.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lab_itemid",
                      F.col("n_numeric").cast("long").alias("n_numeric"), F.col("n_total").cast("long").alias("n_total"))


def lab_counts_from_aggregates(visits: DataFrame, per: DataFrame) -> DataFrame:
    """``lab_visit_counts`` from per-(visit, item) aggregates: all readings,
    and distinct non-null items, per visit (0 without readings)."""
    per_visit = per.groupBy("hadm_id").agg(F.sum("n_total").alias("total_lab_count"),
                                           F.count("lab_itemid").alias("distinct_lab_types"))
    return (visits.select("hadm_id").join(per_visit, on="hadm_id", how="left")
            .select("hadm_id",
                    F.coalesce("total_lab_count", F.lit(0)).cast("long").alias("total_lab_count"),
                    F.coalesce("distinct_lab_types", F.lit(0)).cast("long").alias("distinct_lab_types")))


def lab_features_from_aggregates(per: DataFrame, item_ids: list) -> DataFrame:
    """``lab_feature_columns`` from per-(visit, item) aggregates: each
    (visit, item) group already holds the mean, minimum and maximum. They are gathered
    as one short map per visit, since a row of all columns for every group would
    be mostly empty."""
    if not item_ids:
        return per.select("hadm_id").distinct()
    found = F.collect_list(F.struct("lab_itemid", F.struct("lab_mean", "lab_min", "lab_max")))
    visits = per.filter(F.col("lab_itemid").isin(item_ids)).groupBy("hadm_id").agg(F.map_from_entries(found).alias("labs"))
    columns = []
    for item in item_ids:
        safe = "".join(ch if ch.isalnum() else "_" for ch in item)
        columns += [F.try_element_at("labs", F.lit(item))[f"lab_{stat}"].alias(f"lab_{safe}_{stat}") for stat in ("mean", "min", "max")]
    return visits.select("hadm_id", *columns)


def lab_item_stats(measurements: DataFrame, items: DataFrame) -> DataFrame:
    """Mean, min and max numeric value per visit and chosen item (long form).

    ``items`` is the top-n item list (n rows), joined as a broadcast.
    """
    chosen = measurements.join(F.broadcast(items.select("lab_itemid")), on="lab_itemid", how="left_semi")
    return (chosen.groupBy("hadm_id", "lab_itemid")
            .agg(F.avg("numeric_value").alias("lab_mean"),
                 F.min("numeric_value").alias("lab_min"),
                 F.max("numeric_value").alias("lab_max")))


def lab_feature_columns(measurements: DataFrame, item_ids: list) -> DataFrame:
    """Wide lab features: ``lab_<item>_{mean,min,max}`` per visit in one pass.

    ``item_ids`` is the fitted item list (a handful of strings), so the
    aggregate is a fixed set of conditional expressions.
    """
    aggs = []
    for item in item_ids:
        v = F.when(F.col("lab_itemid") == F.lit(item), F.col("numeric_value"))
        safe = "".join(ch if ch.isalnum() else "_" for ch in item)
        aggs += [F.avg(v).alias(f"lab_{safe}_mean"), F.min(v).alias(f"lab_{safe}_min"),
                 F.max(v).alias(f"lab_{safe}_max")]
    if not aggs:
        return measurements.select("hadm_id").distinct()
    return measurements.filter(F.col("lab_itemid").isin(item_ids)).groupBy("hadm_id").agg(*aggs)


def describe_codes(measurements: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary description per lab item seen in the measurements.

    A dictionary code matches item ``x`` when it is ``LAB//x`` or starts
    with ``LAB//x//``; both mean "the second '//' part of a LAB code is x",
    so the match is an equi-join on that part. The smallest code (then
    description, nulls last) wins; no match or an empty text gives
    'Lab item <x>'.
    """
    items = measurements.filter(F.col("lab_itemid").isNotNull()).select("lab_itemid").distinct()
    dict_items = (dictionary.filter(F.col("code").startswith("LAB//"))
                  .withColumn("lab_itemid", F.get(F.split(F.col("code"), "//", 3), 1))
                  .groupBy("lab_itemid")
                  .agg(F.min_by(F.col("description"),
                                F.struct("code", F.col("description").isNull(), "description")).alias("raw")))
    text = F.trim(F.col("raw"))
    return (items.join(dict_items, on="lab_itemid", how="left")
            .select("lab_itemid",
                    F.when(text.isNull() | (text == ""), F.concat(F.lit("Lab item "), F.col("lab_itemid")))
                    .otherwise(text).alias("description")))


def fanout_profile(child: DataFrame, key: str, relation: str) -> DataFrame:
    """Rows per parent key: count of parents, min, exact median, mean, max.

    Parents without children are absent.
    """
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(
        F.count(F.lit(1)).alias("n_parents"),
        F.min("c").cast("long").alias("min_count"),
        F.median("c").cast("double").alias("median_count"),
        F.avg("c").alias("mean_count"),
        F.max("c").cast("long").alias("max_count")).select(F.lit(relation).alias("relation"), "*")
