"""Diagnosis and treatment reports: frequencies, recency, monthly volumes and lengths of stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.sqltext import FACTS_CTE, STAYS_CTE, trim_sql
from wardbook.functions.stays import (
    completed, diagnosis, distinct_stays, distinct_treatments, known_diagnosis, seconds_between, stay_columns,
    treatment_facts,
)
from wardbook.functions.text import strip_ctl
from wardbook.plans.patients import employee_names
from wardbook.schema import Hospital

_DIAG = trim_sql("initial_diagnosis")


def _diagnosis_counts(db: Hospital) -> DataFrame:
    """Per known diagnosis: smallest admit_id, stays, open stays and latest arrival, in one aggregate."""
    stays = distinct_stays(stay_columns(db.admissions, "initial_diagnosis", "discharge_date")).filter(known_diagnosis())
    return (stays.groupBy(diagnosis().alias("initial_diagnosis"))
            .agg(F.min("admit_id").alias("diagnosis_id"),
                 F.count(F.lit(1)).alias("occurrences"),
                 F.count_if(F.col("discharge_date").isNull()).alias("open_stays"),
                 F.max("arrival_date").alias("last_seen"),
                 F.max(F.when(F.col("discharge_date").isNull(), F.col("arrival_date"))).alias("last_open")))


def diagnosis_frequency(db: Hospital) -> DataFrame:
    """Diagnoses by number of stays, most frequent first, with the smallest admit_id as a stable id."""
    return (_diagnosis_counts(db).select("diagnosis_id", "initial_diagnosis", "occurrences")
            .orderBy(F.desc("occurrences"), "initial_diagnosis", "diagnosis_id"))


DIAGNOSIS_FREQUENCY_SQL = f"""WITH {STAYS_CTE}
SELECT min(admit_id) AS diagnosis_id, {_DIAG} AS initial_diagnosis, count(*) AS occurrences
FROM stays WHERE {_DIAG} <> ''
GROUP BY 2 ORDER BY occurrences DESC, initial_diagnosis, diagnosis_id"""


def diagnosis_frequency_by_recency(db: Hospital) -> DataFrame:
    """Diagnosis frequencies with each one's latest arrival, newest first."""
    return (_diagnosis_counts(db).select("diagnosis_id", "initial_diagnosis", "occurrences", "last_seen")
            .orderBy(F.desc("last_seen"), F.desc("occurrences"), "initial_diagnosis"))


DIAGNOSIS_FREQUENCY_BY_RECENCY_SQL = f"""WITH {STAYS_CTE}
SELECT min(admit_id) AS diagnosis_id, {_DIAG} AS initial_diagnosis, count(*) AS occurrences,
  max(arrival_date) AS last_seen
FROM stays WHERE {_DIAG} <> ''
GROUP BY 2 ORDER BY last_seen DESC, occurrences DESC, initial_diagnosis"""


def current_diagnosis_frequency(db: Hospital) -> DataFrame:
    """Diagnoses of open stays by frequency; the id still spans all stays with that diagnosis."""
    return (_diagnosis_counts(db).filter(F.col("open_stays") > 0)
            .select("diagnosis_id", "initial_diagnosis", F.col("open_stays").alias("occurrences"))
            .orderBy(F.desc("occurrences"), "initial_diagnosis", "diagnosis_id"))


CURRENT_DIAGNOSIS_FREQUENCY_SQL = f"""WITH {STAYS_CTE}
SELECT min(admit_id) AS diagnosis_id, {_DIAG} AS initial_diagnosis,
  count(*) FILTER (WHERE discharge_date IS NULL) AS occurrences
FROM stays WHERE {_DIAG} <> ''
GROUP BY 2 HAVING count(*) FILTER (WHERE discharge_date IS NULL) > 0
ORDER BY occurrences DESC, initial_diagnosis, diagnosis_id"""


def current_diagnosis_frequency_by_recency(db: Hospital) -> DataFrame:
    """Diagnoses of open stays with counts and the latest arrival among those stays, newest first."""
    return (_diagnosis_counts(db).filter(F.col("open_stays") > 0)
            .select("diagnosis_id", "initial_diagnosis", F.col("open_stays").alias("occurrences"),
                    F.col("last_open").alias("last_seen"))
            .orderBy(F.desc("last_seen"), F.desc("occurrences"), "initial_diagnosis"))


CURRENT_DIAGNOSIS_FREQUENCY_BY_RECENCY_SQL = f"""WITH {STAYS_CTE}
SELECT min(admit_id) AS diagnosis_id, {_DIAG} AS initial_diagnosis,
  count(*) FILTER (WHERE discharge_date IS NULL) AS occurrences,
  max(arrival_date) FILTER (WHERE discharge_date IS NULL) AS last_seen
FROM stays WHERE {_DIAG} <> ''
GROUP BY 2 HAVING count(*) FILTER (WHERE discharge_date IS NULL) > 0
ORDER BY last_seen DESC, occurrences DESC, initial_diagnosis"""


def admitted_patient_ids(db: Hospital) -> DataFrame:
    """Distinct patient_id values with an open stay."""
    return db.admissions.filter(F.col("discharge_date").isNull()).select("patient_id").distinct()


def _current_treatment_counts(db: Hospital) -> DataFrame:
    """Count and latest time per name of the facts of admitted patients, with the name's smallest id in the whole table.

    Copies never change a smallest id, so only facts of admitted patients are compared with each other.
    Every task gets the ids of admitted patients, of whom there are no more than the hospital can hold;
    otherwise a join could sort all treatments.
    """
    name = strip_ctl("treatment_name")
    codes = db.treatments.groupBy(name.alias("_name")).agg(F.min("treatment_id").alias("treatment_code"))
    given = db.treatments.join(F.broadcast(admitted_patient_ids(db)), "patient_id", "left_semi")
    counts = treatment_facts(given).groupBy("treatment_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.max("treated_at").alias("last_seen"))
    return counts.join(codes, F.col("treatment_name").eqNullSafe(F.col("_name"))).drop("_name")


def current_treatment_frequency(db: Hospital) -> DataFrame:
    """Treatments of currently admitted patients (any of their stays) by frequency."""
    return (_current_treatment_counts(db).select("treatment_code", "treatment_name", "occurrences")
            .orderBy(F.desc("occurrences"), "treatment_name"))


_CURRENT_TREATMENTS_SQL = f"""WITH {FACTS_CTE},
adm AS (SELECT DISTINCT patient_id FROM admissions WHERE discharge_date IS NULL),
codes AS (SELECT treatment_name, min(treatment_id) AS treatment_code FROM facts GROUP BY 1),
counted AS (
  SELECT treatment_name, count(*) AS occurrences, max(treated_at) AS last_seen
  FROM facts WHERE patient_id IN (SELECT patient_id FROM adm) GROUP BY 1
)"""

CURRENT_TREATMENT_FREQUENCY_SQL = f"""{_CURRENT_TREATMENTS_SQL}
SELECT c.treatment_code, n.treatment_name, n.occurrences
FROM counted n JOIN codes c USING (treatment_name)
ORDER BY occurrences DESC, treatment_name"""


def treatment_frequency_by_recency(db: Hospital) -> DataFrame:
    """Current treatment frequencies with the latest time each was given, newest first."""
    return (_current_treatment_counts(db)
            .select("treatment_code", "treatment_name", "occurrences", "last_seen")
            .orderBy(F.desc("last_seen"), F.desc("occurrences"), "treatment_name"))


TREATMENT_FREQUENCY_BY_RECENCY_SQL = f"""{_CURRENT_TREATMENTS_SQL}
SELECT c.treatment_code, n.treatment_name, n.occurrences, n.last_seen
FROM counted n JOIN codes c USING (treatment_name)
ORDER BY last_seen DESC, occurrences DESC, treatment_name"""


def top_patient_diagnoses(db: Hospital) -> DataFrame:
    """Diagnoses of the patients tied for the most stays, least frequent first.

    The maximum is a scalar subquery, so no global sort or cross join is needed.
    """
    stays = distinct_stays(stay_columns(db.admissions, "initial_diagnosis"))
    per_patient = stays.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    top = per_patient.filter(F.col("n") == per_patient.agg(F.max("n")).scalar()).select("patient_id")
    return (stays.join(top, "patient_id", "left_semi").filter(F.col("initial_diagnosis").isNotNull())
            .groupBy(diagnosis().alias("initial_diagnosis")).agg(F.count(F.lit(1)).alias("occurrences"))
            .orderBy("occurrences", "initial_diagnosis"))


TOP_PATIENT_DIAGNOSES_SQL = f"""WITH {STAYS_CTE},
per AS (SELECT patient_id, count(*) AS n FROM stays GROUP BY 1),
top AS (SELECT patient_id FROM per WHERE n = (SELECT max(n) FROM per))
SELECT {_DIAG} AS initial_diagnosis, count(*) AS occurrences
FROM stays WHERE patient_id IN (SELECT patient_id FROM top) AND initial_diagnosis IS NOT NULL
GROUP BY 1 ORDER BY occurrences, initial_diagnosis"""


def treatment_parties(db: Hospital, treatment_id: int | None = None) -> DataFrame:
    """Who received one treatment and who ordered it (default: the smallest treatment_id)."""
    t = distinct_treatments(db.treatments)
    wanted = F.lit(treatment_id) if treatment_id is not None else t.agg(F.min("treatment_id")).scalar()
    one = t.filter(F.col("treatment_id") == wanted).select("treatment_id", "patient_id", "employee_id")
    people = db.patients.select("patient_id", F.col("firstname").alias("patient_firstname"),
                                F.col("lastname").alias("patient_lastname"))
    staff = employee_names(db).select("employee_id", F.col("firstname").alias("doctor_firstname"),
                                      F.col("lastname").alias("doctor_lastname"))
    return (one.join(people, "patient_id").join(staff, "employee_id")
            .select("treatment_id", "patient_firstname", "patient_lastname", "doctor_firstname",
                    "doctor_lastname"))


TREATMENT_PARTIES_SQL = """WITH emp AS (SELECT DISTINCT employee_id, firstname, lastname FROM employees)
SELECT DISTINCT t.treatment_id, p.firstname AS patient_firstname, p.lastname AS patient_lastname,
  e.firstname AS doctor_firstname, e.lastname AS doctor_lastname
FROM treatments t JOIN patients p USING (patient_id) JOIN emp e ON e.employee_id = t.employee_id
WHERE t.treatment_id = (SELECT min(treatment_id) FROM treatments)"""


def monthly_admissions(db: Hospital) -> DataFrame:
    """Stays per arrival month and trimmed diagnosis (null diagnoses form their own group)."""
    stays = distinct_stays(stay_columns(db.admissions, "initial_diagnosis"))
    month = F.trunc(F.to_date("arrival_date"), "month").alias("month")
    return stays.groupBy(month, diagnosis().alias("initial_diagnosis")).agg(F.count(F.lit(1)).alias("admissions"))


MONTHLY_ADMISSIONS_SQL = f"""WITH {STAYS_CTE}
SELECT date_trunc('month', arrival_date)::DATE AS month, {_DIAG} AS initial_diagnosis, count(*) AS admissions
FROM stays GROUP BY 1, 2"""


def _stay_hours() -> F.Column:
    return seconds_between("arrival_date", "discharge_date") / F.lit(3600.0)


def length_of_stay_by_diagnosis(db: Hospital) -> DataFrame:
    """Count, mean, exact median and maximum hours of completed stays per diagnosis.

    The exact median comes from value counts: stays collapse to one row per
    (diagnosis, minute-precise duration) before a window takes running counts,
    so even a diagnosis holding most stays sorts only its distinct durations.
    """
    stays = (completed(distinct_stays(stay_columns(db.admissions, "initial_diagnosis", "discharge_date")))
             .filter(F.col("initial_diagnosis").isNotNull()))
    values = (stays.groupBy(diagnosis().alias("initial_diagnosis"), _stay_hours().alias("h"))
              .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("initial_diagnosis").orderBy("h")
    ranked = (values.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("n", F.sum("c").over(Window.partitionBy("initial_diagnosis"))))
    lo_rank = F.floor((F.col("n") + 1) / 2)
    hi_rank = F.floor(F.col("n") / 2) + 1
    return (ranked.groupBy("initial_diagnosis")
            .agg(F.first("n").alias("stays"),
                 (F.sum(F.col("h") * F.col("c")) / F.sum("c")).alias("avg_hours"),
                 ((F.min(F.when(F.col("cum") >= lo_rank, F.col("h")))
                   + F.min(F.when(F.col("cum") >= hi_rank, F.col("h")))) / 2).alias("median_hours"),
                 F.max("h").alias("max_hours"))
            .select("initial_diagnosis", F.col("stays").cast("long"), "avg_hours", "median_hours", "max_hours"))


LENGTH_OF_STAY_BY_DIAGNOSIS_SQL = f"""WITH {STAYS_CTE}
SELECT {_DIAG} AS initial_diagnosis, count(*) AS stays,
  avg(date_diff('second', arrival_date, discharge_date) / 3600.0) AS avg_hours,
  median(date_diff('second', arrival_date, discharge_date) / 3600.0) AS median_hours,
  max(date_diff('second', arrival_date, discharge_date) / 3600.0) AS max_hours
FROM stays WHERE discharge_date >= arrival_date AND initial_diagnosis IS NOT NULL
GROUP BY 1"""


def insurer_stay_mix(db: Hospital) -> DataFrame:
    """Patients, stays and mean completed-stay hours per trimmed insurance company.

    Stays are summed per patient before they meet the company, so the
    company grouping (companies are few and skewed) only sees one row per patient.
    """
    stays = distinct_stays(stay_columns(db.admissions, "discharge_date"))
    done = F.col("discharge_date") >= F.col("arrival_date")
    per_patient = (stays.groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("n_stays"),
                        F.sum(F.when(done, _stay_hours())).alias("sum_hours"),
                        F.count_if(done).alias("n_done")))
    company = db.insurance.select("insurance_id", strip_ctl("insurance_company").alias("insurance_company"))
    patients = db.patients.select("patient_id", "insurance_id").join(company, "insurance_id", "left")
    joined = patients.join(per_patient, "patient_id", "left")
    return (joined.groupBy("insurance_company")
            .agg(F.count(F.lit(1)).alias("patients"),
                 F.coalesce(F.sum("n_stays"), F.lit(0)).cast("long").alias("stays"),
                 (F.sum("sum_hours") / F.sum("n_done")).alias("avg_stay_hours")))


INSURER_STAY_MIX_SQL = f"""WITH {STAYS_CTE},
pc AS (SELECT p.patient_id, {trim_sql('i.insurance_company')} AS insurance_company
       FROM patients p LEFT JOIN insurance i USING (insurance_id))
SELECT pc.insurance_company, count(DISTINCT pc.patient_id) AS patients, count(s.admit_id) AS stays,
  avg(CASE WHEN s.discharge_date >= s.arrival_date
      THEN date_diff('second', s.arrival_date, s.discharge_date) / 3600.0 END) AS avg_stay_hours
FROM pc LEFT JOIN stays s USING (patient_id)
GROUP BY 1"""
