"""Outcomes after discharge: time to readmission, admissions soon after one, and
episodes of care made of overlapping stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import days_between
from ..functions.sequence import earlier_maximum, nearest_value, next_value


def follow_up(visits: DataFrame, admissions: DataFrame, deaths: DataFrame) -> DataFrame:
    """``(hadm_id, day, readmitted)``: whole days from discharge until the patient's
    next admission, death or the last admission on record, whichever comes first.

    An admission counts on a tie. Visits followed for less than no time are left out.
    """
    admissions = admissions.filter("admit_time is not null").select("subject_id", "hadm_id", "admit_time")
    # the admission after each one, for discharges whose nearest later admission is their own
    following = nearest_value(admissions, "subject_id", "admit_time", ["hadm_id"], F.col("admit_time"), "then")
    rows = (following.select("subject_id", F.col("admit_time").alias("t"), F.lit(1).alias("kind"), "hadm_id",
                             F.struct("admit_time", "hadm_id", "then").alias("admission"))
            .unionByName(visits.filter("discharge_time is not null").select(
                "subject_id", F.col("discharge_time").alias("t"), F.lit(0).alias("kind"), "hadm_id"), allowMissingColumns=True))
    found = (nearest_value(rows, "subject_id", "t", ["kind", "hadm_id"], F.col("admission"), "next").filter("kind = 0")
             .withColumn("next_time", F.when(F.col("next.hadm_id") == F.col("hadm_id"), F.col("next.then"))
                         .otherwise(F.col("next.admit_time"))))
    last = admissions.agg(F.max("admit_time").alias("last_time"))  # one row
    end = F.least("next_time", "death_time", "last_time")
    return (found.join(deaths, "subject_id", "left").crossJoin(F.broadcast(last)).withColumn("end", end)
            .filter("end >= t")
            .select("hadm_id", F.floor(days_between("t", "end")).cast("int").alias("day"),
                    F.coalesce(F.col("next_time") == F.col("end"), F.lit(False)).alias("readmitted")))


def share_free(followed: DataFrame, group: str = "group") -> DataFrame:
    """Kaplan-Meier estimate per group: visits at risk, readmissions and the share
    still free of one, for every ``day`` with a readmission."""
    # one row per group and day from here on
    daily = followed.groupBy(group, "day").agg(F.count("*").alias("n"), F.count_if("readmitted").alias("n_readmitted"))
    later = Window.partitionBy(group).orderBy(F.desc("day"))
    until = Window.partitionBy(group).orderBy("day")
    free = F.product(1 - F.col("n_readmitted") / F.col("n_at_risk")).over(until.rowsBetween(Window.unboundedPreceding, 0))
    return (daily.withColumn("n_at_risk", F.sum("n").over(later)).filter("n_readmitted > 0")
            .select(group, "day", "n_at_risk", "n_readmitted", free.alias("share_free")))


def early_returns(visits: DataFrame, days: float = 30.0) -> DataFrame:
    """Admissions within ``days`` days, ends included, of the discharge of the nearest
    visit before that has one. ``visits`` has ``hadm_id, subject_id, admit_time,
    discharge_time``, the last null for open stays."""
    visits = visits.filter("admit_time is not null")
    left = F.when(F.col("discharge_time").isNotNull(), F.struct("hadm_id", "discharge_time"))
    found = nearest_value(visits, "subject_id", "admit_time", ["hadm_id"], left, "index", later=False)
    gap = days_between("index.discharge_time", "admit_time")
    return (found.select("hadm_id", "subject_id", "admit_time", F.col("index.hadm_id").alias("index_hadm_id"),
                         F.col("index.discharge_time").alias("index_discharge_time"), gap.alias("days_since_discharge"))
            .filter((F.col("days_since_discharge") >= 0) & (F.col("days_since_discharge") <= days)))


def care_episodes(stays: DataFrame, deaths: DataFrame, days: float = 30.0) -> DataFrame:
    """Stays of a patient that overlap, directly or through others, as one episode each,
    with ``readmit_30d`` = 1 if the next episode starts within ``days`` days of its end.

    Episodes during which the patient died are removed after labelling. Stays that lack
    a time or end before they start are left out.
    """
    order = ["subject_id", "admit_time", ["hadm_id"]]
    stays = stays.filter("discharge_time >= admit_time").select("subject_id", "hadm_id", "admit_time", "discharge_time")
    seen = earlier_maximum(stays, *order, "discharge_time", "left_by")
    opens = F.when(F.col("left_by").isNull() | (F.col("admit_time") > F.col("left_by")), F.col("admit_time"))
    placed = nearest_value(seen, *order, opens, "opened", later=False).withColumn("start_time", F.coalesce(opens, "opened"))
    visits = F.sort_array(F.collect_list(F.struct("admit_time", "hadm_id")))
    episodes = placed.groupBy("subject_id", "start_time").agg(
        F.max("discharge_time").alias("end_time"), visits["hadm_id"].alias("hadm_ids"), F.count("*").alias("n_visits"))
    soon = F.coalesce(days_between("end_time", "next_start") <= days, F.lit(False))
    return (next_value(episodes, "subject_id", "start_time", "end_time", "next_start").join(deaths, "subject_id", "left")
            .filter(~F.coalesce(F.col("death_time").between(F.col("start_time"), F.col("end_time")), F.lit(False)))
            .select("subject_id", "start_time", "end_time", "hadm_ids", "n_visits", soon.cast("int").alias("readmit_30d")))
