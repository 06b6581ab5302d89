"""Patient reports: directories, admissions, treatments per stay, readmissions and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sqltext import STAYS_CTE, trim_sql
from wardbook.functions.stays import (
    completed, distinct_stays, is_readmission, running_total_by_patient, seconds_between,
    stay_columns, with_previous_discharge,
)
from wardbook.functions.text import name_key, strip_ctl
from wardbook.operators.intervals import assign_to_stays
from wardbook.schema import Hospital

DEFAULT_START = "2031-07-01 00:00:00"
DEFAULT_END = "2031-09-30 23:59:59"


def employee_names(db: Hospital) -> DataFrame:
    """One employees row per employee_id (stored copies collapse)."""
    return db.employees.dropDuplicates(["employee_id"])


def selected_patients(db: Hospital, patient: int | str | None = None) -> DataFrame:
    """patient_id values chosen by last name (ignoring case and accents) or by default.

    The default is the patient with the most distinct admit_id values, lowest
    id on a tie: a global top-1, which Spark computes as a per-partition top-1
    followed by a merge, never a full sort.
    """
    if patient is None:
        counts = db.admissions.groupBy("patient_id").agg(F.count_distinct("admit_id").alias("n"))
        return counts.orderBy(F.desc("n"), "patient_id").limit(1).select("patient_id")
    return (db.patients.filter(name_key("lastname") == name_key(F.lit(str(patient))))
            .select("patient_id").distinct())


def for_patients(df: DataFrame, db: Hospital, patient: int | str | None) -> DataFrame:
    """Rows of ``df`` about the chosen patient(s).

    An id becomes a plain filter, which reaches the Parquet scan; a name or
    the default becomes a semi-join with the (small) set of chosen ids.
    """
    if isinstance(patient, int):
        return df.filter(F.col("patient_id") == F.lit(patient))
    return df.join(selected_patients(db, patient), "patient_id", "left_semi")


def _selected_patients_sql(param: str = "patient") -> str:
    return """chosen AS (
  SELECT patient_id FROM admissions GROUP BY patient_id
  ORDER BY count(DISTINCT admit_id) DESC, patient_id LIMIT 1
)"""


def patient_directory(db: Hospital) -> DataFrame:
    """Every patient with room, insurance and emergency contact details, values as stored."""
    ins = db.insurance.select("insurance_id", "insurance_policy", "insurance_company")
    con = db.emergency_contacts.select("emergency_contact_id", "contact_name", "contact_phone")
    return (db.patients.join(ins, "insurance_id", "left").join(con, "emergency_contact_id", "left")
            .select("patient_id", "firstname", "lastname", "room_number", "insurance_policy",
                    "insurance_company", "contact_name", "contact_phone"))


PATIENT_DIRECTORY_SQL = """SELECT p.patient_id, p.firstname, p.lastname, p.room_number,
  i.insurance_policy, i.insurance_company, c.contact_name, c.contact_phone
FROM patients p
LEFT JOIN insurance i ON i.insurance_id = p.insurance_id
LEFT JOIN emergency_contacts c ON c.emergency_contact_id = p.emergency_contact_id"""


def patient_listing(db: Hospital) -> DataFrame:
    """All patients with their insurance, contact and room references as stored."""
    return db.patients.select("patient_id", "firstname", "lastname", "insurance_id",
                              "emergency_contact_id", "room_number")


PATIENT_LISTING_SQL = """SELECT patient_id, firstname, lastname, insurance_id, emergency_contact_id, room_number
FROM patients"""


def current_patients(db: Hospital) -> DataFrame:
    """Patients with at least one open stay, once each."""
    open_stays = db.admissions.filter(F.col("discharge_date").isNull()).select("patient_id")
    return db.patients.join(open_stays, "patient_id", "left_semi").select("patient_id", "firstname", "lastname")


CURRENT_PATIENTS_SQL = """SELECT patient_id, firstname, lastname FROM patients
WHERE patient_id IN (SELECT patient_id FROM admissions WHERE discharge_date IS NULL)"""


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def discharged_between(db: Hospital, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Patients with a discharge inside [start, end] (a bare date means midnight)."""
    hits = db.admissions.filter(F.col("discharge_date").between(_ts(start), _ts(end))).select("patient_id")
    return db.patients.join(hits, "patient_id", "left_semi").select("patient_id", "firstname", "lastname")


DISCHARGED_BETWEEN_SQL = """SELECT patient_id, firstname, lastname FROM patients
WHERE patient_id IN (SELECT patient_id FROM admissions
  WHERE discharge_date BETWEEN TIMESTAMP '2031-07-01 00:00:00' AND TIMESTAMP '2031-09-30 23:59:59')"""


def admitted_between(db: Hospital, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Patients with an arrival inside [start, end] (a bare date means midnight)."""
    hits = db.admissions.filter(F.col("arrival_date").between(_ts(start), _ts(end))).select("patient_id")
    return db.patients.join(hits, "patient_id", "left_semi").select("patient_id", "firstname", "lastname")


ADMITTED_BETWEEN_SQL = """SELECT patient_id, firstname, lastname FROM patients
WHERE patient_id IN (SELECT patient_id FROM admissions
  WHERE arrival_date BETWEEN TIMESTAMP '2031-07-01 00:00:00' AND TIMESTAMP '2031-09-30 23:59:59')"""


def patient_admissions(db: Hospital, patient: int | str | None = None) -> DataFrame:
    """Every stay of the chosen patient(s) with its diagnosis as stored."""
    mine = for_patients(stay_columns(db.admissions, "initial_diagnosis"), db, patient)
    return distinct_stays(mine).select("admit_id", "patient_id", "arrival_date", "initial_diagnosis")


PATIENT_ADMISSIONS_SQL = f"""WITH {STAYS_CTE}, {_selected_patients_sql()}
SELECT admit_id, patient_id, arrival_date, initial_diagnosis FROM stays
WHERE patient_id IN (SELECT patient_id FROM chosen)"""


def treatments_by_stay(db: Hospital) -> DataFrame:
    """Every stored treatment with the stay it was given in (null if none holds it)."""
    stays = distinct_stays(stay_columns(db.admissions, "discharge_date"))
    treatments = db.treatments.select("treatment_id", "patient_id", "treated_at")
    held = assign_to_stays(treatments, stays, "treatment_id", "treated_at")
    return held.select("treatment_id", "patient_id", "admit_id")


_HELD_SQL = """held AS (
  SELECT t.treatment_id, t.patient_id, t.treatment_name, t.treated_at,
    arg_max(s.admit_id, (s.arrival_date, s.admit_id)) AS admit_id,
    max(s.arrival_date) AS arrival_date
  FROM (SELECT DISTINCT * FROM treatments) t
  LEFT JOIN stays s ON s.patient_id = t.patient_id AND s.arrival_date <= t.treated_at
    AND (s.discharge_date IS NULL OR t.treated_at <= s.discharge_date)
  GROUP BY t.treatment_id, t.patient_id, t.treatment_name, t.treated_at
)"""

TREATMENTS_BY_STAY_SQL = f"""WITH {STAYS_CTE}, {_HELD_SQL}
SELECT treatment_id, patient_id, admit_id FROM held"""


def patient_treatments(db: Hospital, patient: int | str | None = None) -> DataFrame:
    """The chosen patient's treatments grouped by stay: newest stay first, oldest treatment first.

    Treatments outside every stay come last with null admit_id and arrival_date.
    """
    stays = distinct_stays(for_patients(stay_columns(db.admissions, "discharge_date"), db, patient))
    treatments = for_patients(
        db.treatments.select("treatment_id", "patient_id", "treatment_name", "treated_at"), db, patient)
    held = assign_to_stays(treatments, stays, "treatment_id", "treated_at", keep=["treatment_name"])
    return (held.select("admit_id", "arrival_date", "treatment_id", "treatment_name", "treated_at")
            .orderBy(F.col("arrival_date").desc_nulls_last(), "treated_at", "treatment_id"))


PATIENT_TREATMENTS_SQL = f"""WITH {STAYS_CTE}, {_selected_patients_sql()}, {_HELD_SQL}
SELECT admit_id, arrival_date, treatment_id, treatment_name, treated_at FROM held
WHERE patient_id IN (SELECT patient_id FROM chosen)
ORDER BY arrival_date DESC NULLS LAST, treated_at, treatment_id"""


def patient_distinct_treatments(db: Hospital, patient: int | str | None = None) -> DataFrame:
    """Each treatment name of the chosen patient once, in order of first use."""
    mine = for_patients(db.treatments.select("patient_id", "treatment_id", "treatment_name", "treated_at"), db, patient)
    return (mine.groupBy(strip_ctl("treatment_name").alias("treatment_name"))
            .agg(F.min("treated_at").alias("first_treated_at"),
                 F.count_distinct("treatment_id").alias("n_given"))
            .orderBy("first_treated_at", "treatment_name"))


PATIENT_DISTINCT_TREATMENTS_SQL = f"""WITH {_selected_patients_sql()}
SELECT {trim_sql('treatment_name')} AS treatment_name, min(treated_at) AS first_treated_at,
  count(DISTINCT treatment_id) AS n_given
FROM treatments WHERE patient_id IN (SELECT patient_id FROM chosen)
GROUP BY 1 ORDER BY first_treated_at, treatment_name"""


def readmissions(db: Hospital, days: int = 30) -> DataFrame:
    """Stays that began 0 to ``days`` x 24 hours after the patient's previous discharge.

    The previous stay comes from a lag over the patient's stays in arrival
    order, so no self-join is needed. The doctor is the stay's admitting doctor.
    """
    stays = (with_previous_discharge(distinct_stays(stay_columns(db.admissions, "discharge_date", "initial_diagnosis",
                                                                 "employee_id")))
             .filter(is_readmission(days)))
    people = db.patients.select("patient_id", "firstname", "lastname")
    doctors = employee_names(db).select("employee_id", F.col("firstname").alias("doctor_firstname"),
                                        F.col("lastname").alias("doctor_lastname"))
    return (stays.join(people, "patient_id").join(doctors, "employee_id", "left")
            .select("admit_id", "patient_id", "firstname", "lastname", "initial_diagnosis",
                    "doctor_firstname", "doctor_lastname"))


_PREV_SQL = """ordered AS (
  SELECT *, lag(discharge_date) OVER (PARTITION BY patient_id ORDER BY arrival_date, admit_id) AS prev_discharge,
    lead(arrival_date) OVER (PARTITION BY patient_id ORDER BY arrival_date, admit_id) AS next_arrival
  FROM stays
)"""

READMISSIONS_SQL = f"""WITH {STAYS_CTE}, {_PREV_SQL},
emp AS (SELECT DISTINCT employee_id, firstname, lastname FROM employees)
SELECT o.admit_id, o.patient_id, p.firstname, p.lastname, o.initial_diagnosis,
  e.firstname AS doctor_firstname, e.lastname AS doctor_lastname
FROM ordered o JOIN patients p USING (patient_id)
LEFT JOIN emp e ON e.employee_id = o.employee_id
WHERE o.prev_discharge IS NOT NULL
  AND date_diff('second', o.prev_discharge, o.arrival_date) BETWEEN 0 AND 30 * 86400"""


def completed_stays(db: Hospital) -> DataFrame:
    """Discharged stays with the patient and the patient's primary doctor."""
    stays = completed(distinct_stays(stay_columns(db.admissions, "initial_diagnosis", "discharge_date")))
    people = db.patients.select("patient_id", "firstname", "lastname", "employee_id")
    doctors = employee_names(db).select("employee_id", F.col("firstname").alias("doctor_firstname"),
                                        F.col("lastname").alias("doctor_lastname"))
    return (stays.join(people, "patient_id").join(doctors, "employee_id")
            .select("admit_id", "patient_id", "firstname", "lastname", "initial_diagnosis",
                    "doctor_firstname", "doctor_lastname"))


COMPLETED_STAYS_SQL = f"""WITH {STAYS_CTE},
emp AS (SELECT DISTINCT employee_id, firstname, lastname FROM employees)
SELECT s.admit_id, s.patient_id, p.firstname, p.lastname, s.initial_diagnosis,
  e.firstname AS doctor_firstname, e.lastname AS doctor_lastname
FROM stays s JOIN patients p USING (patient_id) JOIN emp e ON e.employee_id = p.employee_id
WHERE s.discharge_date >= s.arrival_date"""


def admission_counts(db: Hospital) -> DataFrame:
    """Distinct stored admit_id values per patient; stays reloaded under new ids count again."""
    counts = db.admissions.groupBy("patient_id").agg(F.count_distinct("admit_id").alias("admissions"))
    return counts.join(db.patients.select("patient_id"), "patient_id").select("patient_id", "admissions")


ADMISSION_COUNTS_SQL = """SELECT a.patient_id, count(DISTINCT a.admit_id) AS admissions
FROM admissions a JOIN patients p USING (patient_id) GROUP BY a.patient_id"""


def admission_statistics(db: Hospital) -> DataFrame:
    """Per admitted patient: stays, mean stay length, and the longest, shortest and mean gap.

    A gap runs from a discharge to the next arrival and is negative when
    stays overlap; open stays count as admissions but have no length.
    """
    stays = with_previous_discharge(distinct_stays(stay_columns(db.admissions, "discharge_date")))
    length = seconds_between("arrival_date", "discharge_date")
    gap = F.col("gap_seconds")
    return (stays.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.avg(length).alias("avg_stay_seconds"),
                 F.max(gap).alias("max_gap_seconds"),
                 F.min(gap).alias("min_gap_seconds"),
                 F.avg(gap).alias("avg_gap_seconds")))


ADMISSION_STATISTICS_SQL = f"""WITH {STAYS_CTE}, {_PREV_SQL}
SELECT patient_id, count(*) AS admissions,
  avg(date_diff('second', arrival_date, discharge_date)) AS avg_stay_seconds,
  max(date_diff('second', prev_discharge, arrival_date)) AS max_gap_seconds,
  min(date_diff('second', prev_discharge, arrival_date)) AS min_gap_seconds,
  avg(date_diff('second', prev_discharge, arrival_date)) AS avg_gap_seconds
FROM ordered GROUP BY patient_id"""


def patient_timeline(db: Hospital) -> DataFrame:
    """One row per patient: stay ids in arrival order, treatment count and latest event.

    A patient's stay list is short, so collecting it per patient is bounded.
    """
    stays = distinct_stays(stay_columns(db.admissions, "discharge_date"))
    by_stays = (stays.groupBy("patient_id")
                .agg(F.array_sort(F.collect_list(F.struct("arrival_date", "admit_id"))).alias("_s"),
                     F.greatest(F.max("arrival_date"), F.max("discharge_date")).alias("_stay_last")))
    by_treat = (db.treatments.groupBy("patient_id")
                .agg(F.count_distinct("treatment_id").alias("treatments"),
                     F.max("treated_at").alias("_treat_last")))
    both = by_stays.join(by_treat, "patient_id", "full")
    return both.select(
        "patient_id",
        F.coalesce(F.transform("_s", lambda x: x["admit_id"]), F.array().cast("array<bigint>")).alias("stay_ids"),
        F.coalesce("treatments", F.lit(0)).cast("long").alias("treatments"),
        F.greatest("_stay_last", "_treat_last").alias("last_event"))


PATIENT_TIMELINE_SQL = f"""WITH {STAYS_CTE},
s AS (
  SELECT patient_id, list(admit_id ORDER BY arrival_date, admit_id) AS stay_ids,
    max(arrival_date) AS a, max(discharge_date) AS d
  FROM stays GROUP BY patient_id
),
t AS (SELECT patient_id, count(DISTINCT treatment_id) AS n, max(treated_at) AS tt FROM treatments GROUP BY patient_id),
ids AS (SELECT patient_id FROM s UNION SELECT patient_id FROM t)
SELECT ids.patient_id, coalesce(s.stay_ids, []::BIGINT[]) AS stay_ids, coalesce(t.n, 0) AS treatments,
  (SELECT max(x) FROM (VALUES (s.a), (s.d), (t.tt)) v(x)) AS last_event
FROM ids LEFT JOIN s USING (patient_id) LEFT JOIN t USING (patient_id)"""


def readmission_episodes(db: Hospital, days: int = 30) -> DataFrame:
    """Chain each patient's stays into episodes joined by readmissions within ``days``."""
    stays = with_previous_discharge(distinct_stays(stay_columns(db.admissions, "discharge_date")))
    starts = F.when(is_readmission(days), 0).otherwise(1)
    numbered = running_total_by_patient(stays, starts, "episode_no").withColumn(
        "episode_no", F.col("episode_no").cast("long"))
    order_key = F.struct("arrival_date", "admit_id")
    return (numbered.groupBy("patient_id", "episode_no")
            .agg(F.min(F.struct(order_key.alias("k"), F.col("admit_id").alias("id"))).alias("_first"),
                 F.max(F.struct(order_key.alias("k"), F.col("discharge_date").alias("d"))).alias("_last"),
                 F.count(F.lit(1)).alias("stays"),
                 F.min("arrival_date").alias("episode_start"))
            .select("patient_id", "episode_no", F.col("_first.id").alias("first_admit_id"), "stays",
                    "episode_start", F.col("_last.d").alias("episode_end")))


READMISSION_EPISODES_SQL = f"""WITH {STAYS_CTE}, {_PREV_SQL},
flagged AS (
  SELECT *, sum(CASE WHEN prev_discharge IS NOT NULL
      AND date_diff('second', prev_discharge, arrival_date) BETWEEN 0 AND 30 * 86400 THEN 0 ELSE 1 END)
    OVER (PARTITION BY patient_id ORDER BY arrival_date, admit_id ROWS UNBOUNDED PRECEDING) AS episode_no
  FROM ordered
)
SELECT patient_id, episode_no, arg_min(admit_id, (arrival_date, admit_id)) AS first_admit_id,
  count(*) AS stays, min(arrival_date) AS episode_start,
  arg_max_null(discharge_date, (arrival_date, admit_id)) AS episode_end
FROM flagged GROUP BY patient_id, episode_no"""


def first_treatment_delay(db: Hospital) -> DataFrame:
    """Per stay, the first treatment given in it and the minutes from arrival to it."""
    stays = distinct_stays(stay_columns(db.admissions, "discharge_date"))
    treatments = db.treatments.select("treatment_id", "patient_id", "treated_at")
    held = assign_to_stays(treatments, stays, "treatment_id", "treated_at")
    first = (held.filter(F.col("admit_id").isNotNull())
             .groupBy("admit_id").agg(F.min("treated_at").alias("first_treated_at")))
    return (stays.select("admit_id", "patient_id", "arrival_date").join(first, "admit_id", "left")
            .select("admit_id", "patient_id", "first_treated_at",
                    F.timestamp_diff("MINUTE", F.col("arrival_date"), F.col("first_treated_at"))
                    .alias("delay_minutes")))


FIRST_TREATMENT_DELAY_SQL = f"""WITH {STAYS_CTE}, {_HELD_SQL},
f AS (SELECT admit_id, min(treated_at) AS first_treated_at FROM held WHERE admit_id IS NOT NULL GROUP BY admit_id)
SELECT s.admit_id, s.patient_id, f.first_treated_at,
  date_diff('minute', s.arrival_date, f.first_treated_at) AS delay_minutes
FROM stays s LEFT JOIN f USING (admit_id)"""
