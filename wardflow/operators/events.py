"""Event log → canonical person, visit, condition and measurement tables.

The event log is one row per clinical event with a ``//``-joined ``code``.
Each extraction is a filter on the event kind plus one aggregate keyed by
visit or patient; ``min_by``/``max_by`` aggregates keep one whole row per key
and combine map-side, so a visit or patient with many events is reduced
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import code_part, days_between, event_kind
from ..functions.sequence import next_value

VISIT_ATTRIBUTES = ["insurance", "language", "marital_status", "race"]
# Event kinds that describe stays and patients rather than clinical content.
SPINE_KINDS = ["HOSPITAL_ADMISSION", "HOSPITAL_DISCHARGE", "MEDS_DEATH", "MEDS_BIRTH", "GENDER"]
CLEANED_CATEGORICALS = ["admission_type", "insurance", "language", "marital_status", "race"]


def tag_event_kind(events: DataFrame) -> DataFrame:
    """Add ``kind``: text before the first '/' for '//' codes, else the code."""
    return events.withColumn("kind", event_kind("code"))


def of_kind(events: DataFrame, kind: str) -> DataFrame:
    """Events of one kind. Every code of kind K starts with K, so the
    ``startswith`` test is pushed into the Parquet scan as a cheap pre-filter."""
    return events.filter(F.col("code").startswith(kind) & (event_kind("code") == F.lit(kind)))


def event_kind_counts(events: DataFrame) -> DataFrame:
    """Events, patients, visit-linked events and time range per event kind."""
    return (tag_event_kind(events)
            .groupBy("kind")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.countDistinct("subject_id").alias("n_subjects"),
                 F.count("hadm_id").alias("n_linked"),
                 F.min("time").alias("first_time"),
                 F.max("time").alias("last_time")))


def spine_events(events: DataFrame) -> DataFrame:
    """Admission, discharge, death, birth and gender events: everything the
    visit and person tables need, a small share of the log."""
    pre = F.lit(False)
    for k in SPINE_KINDS:
        pre = pre | F.col("code").startswith(k)
    return events.filter(pre & event_kind("code").isin(*SPINE_KINDS)).select(
        "subject_id", "time", "code", "hadm_id", *VISIT_ATTRIBUTES)


def admission_order():
    """What decides between several admission events of one visit; the smallest counts."""
    return F.struct(F.col("time").isNull().alias("undated"), "time", "code", *VISIT_ATTRIBUTES, "subject_id")


def extract_admissions(events: DataFrame) -> DataFrame:
    """One admission per visit: the earliest admission event of the visit.

    Order: time (nulls last), code, the four visit attributes (nulls
    first), then patient id: a total order, so the pick never depends on
    file order even when one visit id carries two patients.
    """
    adm = of_kind(events, "HOSPITAL_ADMISSION").filter(F.col("hadm_id").isNotNull())
    first = adm.groupBy("hadm_id").agg(F.min(admission_order()).alias("a"))
    return first.select(
        "hadm_id",
        F.col("a.subject_id").alias("subject_id"),
        F.col("a.time").alias("admit_time"),
        code_part("a.code", 2, 3).alias("admission_type"),
        code_part("a.code", 3, 3).alias("admission_location"),
        *[F.col(f"a.{c}").alias(c) for c in VISIT_ATTRIBUTES])


def first_discharges(events: DataFrame) -> DataFrame:
    """Earliest discharge time per visit."""
    return (of_kind(events, "HOSPITAL_DISCHARGE").filter(F.col("hadm_id").isNotNull())
            .groupBy("hadm_id").agg(F.min("time").alias("discharge_time")))


def earliest_deaths(events: DataFrame) -> DataFrame:
    """Earliest death time per patient; repeated death events collapse."""
    return of_kind(events, "MEDS_DEATH").groupBy("subject_id").agg(F.min("time").alias("death_time"))


def admitted_stays(events: DataFrame) -> DataFrame:
    """Admissions joined to their first discharge, with fractional ``los_days``.

    Open stays (no discharge) drop out.
    """
    adm = extract_admissions(events)
    dis = first_discharges(events)
    return (adm.join(dis, on="hadm_id", how="inner")
            .withColumn("los_days", days_between("admit_time", "discharge_time")))


def label_readmission(stays: DataFrame, days: float = 30.0) -> DataFrame:
    """``readmit_30d`` = 1 when the patient's next admission starts 0 to
    ``days`` days (both ends closed) after this discharge; the last visit is 0.

    Only the next admission counts: an overlapping next stay gives 0 even if
    a later one falls within the window.
    """
    # A stay without an admit time sorts last, as in SQL's default order. The
    # next admission comes from time-bucketed windows, so a patient with a
    # very long history is spread over many tasks.
    nxt = F.col("_next_admit")
    gap = days_between(F.col("discharge_time"), nxt)
    return (next_value(stays, "subject_id", "admit_time", "hadm_id", "_next_admit")
            .withColumn("readmit_30d", F.when(nxt.isNotNull() & (gap >= 0) & (gap <= F.lit(float(days))), F.lit(1))
                        .otherwise(F.lit(0)))
            .drop("_next_admit"))


def flag_death_in_stay(stays: DataFrame, deaths: DataFrame) -> DataFrame:
    """Add ``death_time`` (earliest per patient) and ``died_in_stay``:
    admit <= death <= discharge, false without a death."""
    return (stays.join(deaths, on="subject_id", how="left")
            .withColumn("died_in_stay", F.coalesce(
                (F.col("death_time") >= F.col("admit_time")) & (F.col("death_time") <= F.col("discharge_time")),
                F.lit(False))))


def clean_visit_attributes(visits: DataFrame) -> DataFrame:
    """Null categoricals become 'Unknown'; a null or non-positive stay is 0.1 days."""
    out = visits
    for c in CLEANED_CATEGORICALS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("Unknown")))
    return out.withColumn(
        "los_days", F.when(F.col("los_days").isNull() | (F.col("los_days") <= 0), F.lit(0.1)).otherwise(F.col("los_days")))


VISIT_COLUMNS = ["subject_id", "hadm_id", "admit_time", "discharge_time", "los_days", "admission_type",
                 "insurance", "language", "marital_status", "race", "readmit_30d"]


def build_visits(events: DataFrame, days: float = 30.0) -> DataFrame:
    """Canonical visit table.

    Labels are computed on all admitted stays; stays during which the patient
    died are removed afterwards, so they still count as the readmission of
    the stay before.
    """
    stays = label_readmission(admitted_stays(events), days)
    flagged = flag_death_in_stay(stays, earliest_deaths(events))
    return clean_visit_attributes(flagged.filter(~F.col("died_in_stay"))).select(*VISIT_COLUMNS)


PERSON_COLUMNS = ["subject_id", "gender", "age_at_first_admit", "is_deceased"]


def build_persons(events: DataFrame, max_age: float = 110.0) -> DataFrame:
    """Canonical person table.

    One pass over the patient-level events (gender, birth, death) grouped by
    patient, joined to each patient's first admitted stay. Patients without a
    gender event, birth or stay, or with an implausible age, drop out.
    """
    kind = event_kind("code")
    static = (events.filter(kind.isin("GENDER", "MEDS_BIRTH", "MEDS_DEATH"))
              .select("subject_id", kind.alias("kind"), "code", "time"))
    gender_text = F.when(F.col("code").startswith("GENDER//"), F.expr("substring(code, 9)"))
    per_patient = static.groupBy("subject_id").agg(
        F.max(F.col("kind") == "GENDER").alias("has_gender"),
        F.min(F.when(F.col("kind") == "GENDER", gender_text)).alias("gender"),
        F.min(F.when(F.col("kind") == "MEDS_BIRTH", F.col("time"))).alias("birth_time"),
        F.max(F.col("kind") == "MEDS_DEATH").alias("has_death"))
    first_admit = admitted_stays(events).groupBy("subject_id").agg(F.min("admit_time").alias("first_admit"))
    age = days_between("birth_time", "first_admit") / F.lit(365.25)
    return (per_patient.filter(F.col("has_gender"))
            .join(first_admit, on="subject_id", how="inner")
            .withColumn("age_at_first_admit", age)
            .filter((F.col("age_at_first_admit") > 0) & (F.col("age_at_first_admit") < F.lit(max_age)))
            .withColumn("is_deceased", F.when(F.col("has_death"), F.lit("yes")).otherwise(F.lit("no")))
            .select(*PERSON_COLUMNS))


CONDITION_COLUMNS = ["subject_id", "hadm_id", "icd_version", "icd_code", "dx_time"]


def extract_conditions(events: DataFrame) -> DataFrame:
    """Diagnosis rows with a visit id; repeats stay, codes are not normalised."""
    return (of_kind(events, "DIAGNOSIS").filter(F.col("hadm_id").isNotNull())
            .select("subject_id", "hadm_id",
                    code_part("code", 3, 4).alias("icd_version"),
                    code_part("code", 4, 4).alias("icd_code"),
                    F.col("time").alias("dx_time")))


MEASUREMENT_COLUMNS = ["subject_id", "hadm_id", "lab_itemid", "lab_unit", "lab_time", "numeric_value",
                       "text_value", "linked"]


def extract_measurements(events: DataFrame, linked_only: bool = False) -> DataFrame:
    """Lab rows split into item and unit; ``linked`` marks rows with a visit id."""
    value = F.col("numeric_value")
    out = (of_kind(events, "LAB")
           .select("subject_id", "hadm_id",
                   code_part("code", 2, 3).alias("lab_itemid"),
                   code_part("code", 3, 3).alias("lab_unit"),
                   F.col("time").alias("lab_time"),
                   F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value).alias("numeric_value"),
                   "text_value",
                   F.col("hadm_id").isNotNull().alias("linked")))
    return out.filter(F.col("linked")) if linked_only else out


def coverage_profile(events: DataFrame) -> DataFrame:
    """Rows, patients, visit linkage and time range, for all events and for labs.

    Both scopes come from one scan: each event is counted in 'all' and, when
    it is a lab event, also in 'lab'.
    """
    is_lab = event_kind("code") == F.lit("LAB")
    scoped = events.select(
        "subject_id", "hadm_id", "time",
        F.explode(F.when(is_lab, F.array(F.lit("all"), F.lit("lab"))).otherwise(F.array(F.lit("all")))).alias("scope"))
    return (scoped.groupBy("scope")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("subject_id").alias("n_subjects"),
                 F.count("hadm_id").alias("n_linked"),
                 F.min("time").alias("first_time"),
                 F.max("time").alias("last_time"))
            .withColumn("linked_share", F.col("n_linked") / F.col("n_rows"))
            .select("scope", "n_rows", "n_subjects", "n_linked", "linked_share", "first_time", "last_time"))
