"""Event-log extraction: labels, prior visits, death removal, code parsing."""

from helpers import EVENT_SCHEMA, day, ev

from wardflow.operators import events as E
from wardflow.operators import features as FT

# Every patient, stay and reading below is made up for the tests.


def _label_log(spark):
    rows = []
    stays = {  # patient: [(visit, admit, discharge)] in days from an origin
        1: [(11, 0, 2), (12, 32, 33), (13, 63.5, 64)],
        2: [(21, 0, 10), (22, 5, 6), (23, 12, 13)],
        3: [(31, 0, 1), (32, 1, 4)],
        4: [(41, 0, 1), (42, 0, 2), (43, 50, 51)],
    }
    for subject, visits in stays.items():
        rows.append(ev(subject, None, "GENDER//F"))
        rows.append(ev(subject, day(-20000), "MEDS_BIRTH"))
        for hadm, a, d in visits:
            rows.append(ev(subject, day(a), "HOSPITAL_ADMISSION//EMERGENCY//ER", hadm, insurance="Medicare"))
            rows.append(ev(subject, day(d), "HOSPITAL_DISCHARGE//HOME", hadm))
    rows.append(ev(3, day(3), "MEDS_DEATH"))
    rows.append(ev(3, day(3), "MEDS_DEATH"))  # a repeated death event
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_labels_prior_visits_and_death_removal(spark):
    events = _label_log(spark)
    visits = E.build_visits(events)
    got = {r["hadm_id"]: r["readmit_30d"] for r in visits.collect()}
    assert got == {11: 1, 12: 0, 13: 0, 21: 0, 22: 1, 23: 0, 31: 1, 41: 0, 42: 0, 43: 0}
    prior = {r["hadm_id"]: r["n_prior_admissions"] for r in FT.count_prior_visits(visits).collect()}
    assert prior == {11: 0, 12: 1, 13: 2, 21: 0, 22: 1, 23: 2, 31: 0, 41: 0, 42: 0, 43: 2}


def test_death_flag_does_not_duplicate_visits(spark):
    events = _label_log(spark)
    flagged = E.flag_death_in_stay(E.admitted_stays(events), E.earliest_deaths(events)).collect()
    assert len(flagged) == 11
    assert {r["hadm_id"] for r in flagged if r["died_in_stay"]} == {32}


def test_code_parsing_keeps_extra_parts_and_nulls_missing(spark):
    rows = [
        ev(1, day(0), "HOSPITAL_ADMISSION", 5),
        ev(1, day(1), "HOSPITAL_ADMISSION//URGENT//ER//EXTRA", 6),
        ev(1, day(1), "DIAGNOSIS//ICD//10", 6),
        ev(1, day(1), "DIAGNOSIS//ICD//10//I50//9", 6),
        ev(1, day(1), "LAB//714045", 6, value=float("nan")),
        ev(1, day(1), "LAB//714045//mg/dL//x", None, value=2.0),
    ]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    adm = {r["hadm_id"]: (r["admission_type"], r["admission_location"]) for r in E.extract_admissions(events).collect()}
    assert adm == {5: (None, None), 6: ("URGENT", "ER//EXTRA")}
    dx = sorted(((r["icd_version"], r["icd_code"]) for r in E.extract_conditions(events).collect()), key=str)
    assert dx == [("10", "I50//9"), ("10", None)]
    labs = sorted(E.extract_measurements(events).collect(), key=lambda r: r["linked"])
    assert [(r["lab_unit"], r["numeric_value"], r["linked"]) for r in labs] == [("mg/dL//x", 2.0, False), (None, None, True)]


def test_first_admission_uses_a_total_order(spark):
    rows = [
        ev(1, day(2), "HOSPITAL_ADMISSION//B//X", 7, insurance="Medicare"),
        ev(1, None, "HOSPITAL_ADMISSION//A//X", 7),
        ev(1, day(2), "HOSPITAL_ADMISSION//B//X", 7, insurance=None),
    ]
    got = E.extract_admissions(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert len(got) == 1 and got[0]["insurance"] is None and got[0]["admit_time"] == day(2)


def test_persons_require_gender_birth_and_plausible_age(spark):
    rows = [
        ev(1, None, "GENDER//M"), ev(1, day(-365.25 * 50), "MEDS_BIRTH"),
        ev(1, day(0), "HOSPITAL_ADMISSION//E//X", 1), ev(1, day(1), "HOSPITAL_DISCHARGE", 1),
        ev(2, day(-100), "MEDS_BIRTH"),  # no gender event
        ev(2, day(0), "HOSPITAL_ADMISSION//E//X", 2), ev(2, day(1), "HOSPITAL_DISCHARGE", 2),
        ev(3, None, "GENDER//F"), ev(3, day(-365.25 * 120), "MEDS_BIRTH"),  # implausible age
        ev(3, day(0), "HOSPITAL_ADMISSION//E//X", 3), ev(3, day(1), "HOSPITAL_DISCHARGE", 3),
        ev(1, day(5), "MEDS_DEATH"),
    ]
    got = E.build_persons(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert [(r["subject_id"], r["gender"], round(r["age_at_first_admit"], 6), r["is_deceased"]) for r in got] == [
        (1, "M", 50.0, "yes")]
