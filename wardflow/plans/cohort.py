"""Jobs over the event log: canonical tables, their profiles and the
per-visit features and readmission summaries.

Each job takes a session and the root folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import associations
from ..operators import events as ev
from ..operators import features as ft
from ..operators import outcomes as oc
from ..operators.pseudonyms import deidentify_events
from ..sources.tables import SCHEMAS, read_table, table_path
from .context import Cohort, reliable


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_log")


def tag_event_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Events, patients, linked events and time range per event kind."""
    return ev.event_kind_counts(_events(spark, root))


def extract_admissions(spark: SparkSession, root: str) -> DataFrame:
    """One admission row per visit from its first admission event."""
    return ev.extract_admissions(_events(spark, root))


def build_visits(spark: SparkSession, root: str) -> DataFrame:
    """Canonical visits with stay length, cleaned attributes and the 30-day label."""
    return Cohort(spark, root).visits


def build_persons(spark: SparkSession, root: str) -> DataFrame:
    """Canonical persons: gender, age at first admission, deceased flag."""
    return Cohort(spark, root).persons


def extract_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis rows that carry a visit id."""
    return ev.extract_conditions(_events(spark, root))


def extract_measurements(spark: SparkSession, root: str) -> DataFrame:
    """All lab rows with item and unit split out and a ``linked`` flag."""
    return ev.extract_measurements(_events(spark, root))


def flag_death_in_stay(spark: SparkSession, root: str) -> DataFrame:
    """Admitted-and-discharged visits with the earliest death and whether it fell in the stay."""
    spine = Cohort(spark, root).spine
    flagged = ev.flag_death_in_stay(ev.admitted_stays(spine), ev.earliest_deaths(spine))
    return flagged.select("hadm_id", "subject_id", "death_time", "died_in_stay")


def event_coverage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, patients, linkage and time range of all events and of lab events."""
    return ev.coverage_profile(_events(spark, root))


def visit_fanout_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of visits per patient, diagnoses per visit and labs per visit."""
    c = Cohort(spark, root)
    return (ft.fanout_profile(c.visits, "subject_id", "visits_per_subject")
            .unionByName(ft.fanout_profile(c.conditions, "hadm_id", "diagnoses_per_visit"))
            .unionByName(ft.fanout_profile(c.measurements(linked_only=True), "hadm_id", "labs_per_visit")))


def flag_high_risk_codes(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis rows, codes and visits per high-risk family prefix."""
    return ft.high_risk_family_counts(spark, ev.extract_conditions(_events(spark, root)))


def diagnosis_features(spark: SparkSession, root: str) -> DataFrame:
    """Per visit: diagnoses, distinct codes, high-risk share and flag."""
    c = Cohort(spark, root)
    return ft.diagnosis_features(c.visits, c.conditions)


def visits_with_diagnoses(c: Cohort) -> DataFrame:
    dx = ft.diagnosis_features(c.visits, c.conditions)
    return c.visits.join(dx, on="hadm_id", how="inner")


def readmission_by_high_risk_share(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate in four right-closed bins of the high-risk diagnosis share."""
    return ft.rate_by_bucket(visits_with_diagnoses(Cohort(spark, root)))


def readmission_rate_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Readmissions with and without any high-risk diagnosis, and overall."""
    vf = visits_with_diagnoses(Cohort(spark, root))
    return ft.rate_by_group(vf, "readmit_30d", "high_risk_dx_flag", {1: "severe", 0: "not_severe"})


def count_prior_visits(spark: SparkSession, root: str) -> DataFrame:
    """Strictly earlier admissions of the same patient, per visit."""
    return ft.count_prior_visits(Cohort(spark, root).visits)


def top_lab_items(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n lab items with the most numeric readings among linked labs."""
    return ft.top_lab_items(ev.extract_measurements(_events(spark, root), linked_only=True), n)


def lab_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per visit: lab readings and distinct lab items."""
    c = Cohort(spark, root)
    return ft.lab_visit_counts(c.visits, c.measurements(linked_only=True))


def lab_item_stats(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Per visit and top lab item: mean, min and max numeric value.

    The per-(visit, item) aggregate is checkpointed, so the event log is
    scanned once for both the choice of items and the statistics."""
    labs = ev.extract_measurements(_events(spark, root), linked_only=True)
    return ft.top_item_stats(reliable(ft.visit_item_aggregates(labs)), n)


def describe_lab_items(spark: SparkSession, root: str) -> DataFrame:
    """A dictionary description for every lab item seen."""
    labs = ev.extract_measurements(_events(spark, root))
    return ft.describe_codes(labs, read_table(spark, root, "code_dictionary"))


def lookup_unknown_visits(spark: SparkSession, root: str) -> DataFrame:
    """Predict and explain requests whose visit has no feature row."""
    from ..operators.serving import first_arrivals
    reqs = first_arrivals(read_table(spark, root, "prediction_requests"))
    reqs = reqs.filter(F.col("endpoint").isin("predict", "explain"))
    known = Cohort(spark, root).visits.select("hadm_id")
    return reqs.join(known, on="hadm_id", how="left_anti").select("request_id", "hadm_id", "endpoint")


def approx_lab_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of every lab item's numeric
    readings (linked or not), with the exact count.

    ``percentile_approx`` keeps a bounded sketch per item and merges sketches
    across partitions, so a hot item costs no more memory than a cold one;
    relative rank error is about 1 / accuracy.
    """
    labs = ev.extract_measurements(_events(spark, root)).filter(F.col("numeric_value").isNotNull())
    q = F.percentile_approx("numeric_value", [0.05, 0.5, 0.95], accuracy)
    return (labs.groupBy("lab_itemid").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("lab_itemid", F.col("n_values").cast("long"), F.col("q")[0].alias("p05"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")))


def approx_patients_per_code(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact events and approximate distinct patients per event code
    (HyperLogLog++ sketch, relative standard deviation ``rsd``)."""
    return (_events(spark, root).groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_events"), F.approx_count_distinct("subject_id", rsd).alias("n_subjects_approx")))


def time_to_readmission(spark: SparkSession, root: str) -> DataFrame:
    """Share of visits not yet followed by a readmission, per day since discharge, for
    severe, other and all visits. Deaths and the end of the log end the observation."""
    c = Cohort(spark, root)
    followed = oc.follow_up(c.visits, ev.extract_admissions(c.spine), ev.earliest_deaths(c.spine))
    severe = ft.diagnosis_features(c.visits, c.conditions).select("hadm_id", "high_risk_dx_flag")
    own = F.when(F.col("high_risk_dx_flag") == 1, "severe").otherwise("not_severe")
    grouped = followed.join(severe, "hadm_id").withColumn("group", F.explode(F.array(own, F.lit("all"))))
    return oc.share_free(grouped)


def deidentify_event_log(spark: SparkSession, root: str, secret: str = "wardflow") -> DataFrame:
    """A copy of the event log without real ids, dates or free text. A deployment
    passes a ``secret`` of its own and keeps it."""
    raw = spark.read.schema(SCHEMAS["event_log"]).parquet(table_path(root, "event_log"))  # readings as they are
    return deidentify_events(raw, secret).select("subject_id", "hadm_id", *[c for c in raw.columns if c not in ("subject_id", "hadm_id")])


def build_care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping stays of a patient joined into episodes, labelled for readmission.

    The label per visit looks only at the next admission, which misses readmissions
    after stays that overlap."""
    spine = Cohort(spark, root).spine
    return oc.care_episodes(ev.admitted_stays(spine), ev.earliest_deaths(spine))


def mine_comorbidities(spark: SparkSession, root: str, min_share: float = 0.01, min_visits: int = 30) -> DataFrame:
    """Sets of diagnosis categories that at least ``min_share`` of all visits, and
    ``min_visits`` visits, have together, and how much more often their patients return.

    A category is the first three characters of the code."""
    c = Cohort(spark, root)
    total = c.visits.agg(F.count("*").alias("n"), F.coalesce(F.sum("readmit_30d"), F.lit(0)).alias("returned")).first()
    category = F.substring("icd_code", 1, 3)
    baskets = reliable(c.conditions.filter("icd_code <> ''").join(c.visits.select("hadm_id", "readmit_30d"), "hadm_id")
                       .groupBy("hadm_id", "readmit_30d").agg(F.collect_set(category).alias("items")))
    fewest = max(min_visits, math.ceil(Decimal(str(min_share)) * total["n"]))
    sets = reliable(associations.frequent_sets(baskets, fewest))
    returned = associations.count_baskets(sets, baskets.filter("readmit_30d = 1")).withColumnRenamed("n", "n_readmitted")
    usual = F.lit(total["returned"] / max(total["n"], 1))
    return sets.join(returned, "items").select(
        F.col("items").alias("categories"), F.col("freq").alias("n_visits"), "n_readmitted",
        F.try_divide(F.col("n_readmitted") / F.col("freq"), usual).alias("lift"))
