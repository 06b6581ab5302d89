"""Staff reports: directory, doctors of frequent patients, what doctors diagnose and order, workloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.sqltext import FACTS_CTE, STAYS_CTE, trim_sql
from wardbook.functions.stays import (
    diagnosis, distinct_stays, distinct_treatments, seconds_between, stay_columns, treatment_facts,
    with_neighbours,
)
from wardbook.functions.text import name_key
from wardbook.plans.clinical import admitted_patient_ids
from wardbook.plans.patients import employee_names
from wardbook.schema import Hospital


def staff_directory(db: Hospital) -> DataFrame:
    """All staff by last name, then first name (binary order, nulls first), with their category."""
    return (employee_names(db).select("employee_id", "lastname", "firstname", "category")
            .orderBy(F.asc_nulls_first("lastname"), F.asc_nulls_first("firstname"), "employee_id"))


STAFF_DIRECTORY_SQL = """SELECT DISTINCT employee_id, lastname, firstname, category FROM employees
ORDER BY lastname NULLS FIRST, firstname NULLS FIRST, employee_id"""


def for_employees(df: DataFrame, db: Hospital, doctor: int | str, col: str = "employee_id") -> DataFrame:
    """Rows of ``df`` whose ``col`` is the chosen employee: by id (a filter that reaches the scan)
    or by last name ignoring case and accents (a semi-join with the few matching employees)."""
    if isinstance(doctor, int):
        return df.filter(F.col(col) == F.lit(doctor))
    chosen = (db.employees.filter(name_key("lastname") == name_key(F.lit(doctor)))
              .select(F.col("employee_id").alias(col)).distinct())
    return df.join(chosen, col, "left_semi")


def frequent_admission_doctors(db: Hospital, k: int = 4) -> DataFrame:
    """Primary doctors of patients with ``k`` stays arriving within one calendar year.

    A patient qualifies when the (k-1)-th next arrival after some arrival is
    at most one year later (29 February plus a year is 28 February).
    """
    qualifying = qualifying_patients(distinct_stays(stay_columns(db.admissions)), k)
    doctors = db.patients.join(qualifying, "patient_id", "left_semi").select("employee_id").distinct()
    return employee_names(db).join(doctors, "employee_id", "left_semi").select("employee_id", "firstname", "lastname")


def qualifying_patients(stays: DataFrame, k: int) -> DataFrame:
    """patient_id values with ``k`` stays whose arrivals fit in one calendar year.

    The (k-1)-th next arrival is found without a window over a patient's whole
    history: a bounded frame inside each (patient, arrival month) gives the
    next arrivals of the same month, and a table of every month's first k-1
    arrivals, looked up over the following twelve months, gives the rest.
    Every list involved holds at most k-1 values per month.
    """
    if k <= 1:
        return stays.select("patient_id").distinct()
    month = (F.year("arrival_date") * 12 + F.month("arrival_date")).alias("_mi")
    keyed = stays.select("patient_id", "admit_id", "arrival_date", month)
    in_month = Window.partitionBy("patient_id", "_mi").orderBy("arrival_date", "admit_id")
    local = keyed.withColumn("_later", F.collect_list("arrival_date").over(in_month.rowsBetween(1, k - 1)))
    firsts = (keyed.withColumn("_rn", F.row_number().over(in_month)).filter(F.col("_rn") <= k - 1)
              .groupBy("patient_id", "_mi").agg(F.array_sort(F.collect_list("arrival_date")).alias("_firsts")))
    next_year = Window.partitionBy("patient_id").orderBy("_mi").rangeBetween(1, 12)
    ahead = firsts.select("patient_id", "_mi",
                          F.array_sort(F.flatten(F.collect_list("_firsts").over(next_year))).alias("_ahead"))
    candidates = F.concat("_later", F.coalesce("_ahead", F.array().cast("array<timestamp_ntz>")))
    kth = F.get(candidates, k - 2)
    return (local.join(ahead, ["patient_id", "_mi"], "left")
            .filter(kth <= F.col("arrival_date") + F.expr("INTERVAL 1 YEAR"))
            .select("patient_id").distinct())


FREQUENT_ADMISSION_DOCTORS_SQL = f"""WITH {STAYS_CTE},
q AS (
  SELECT patient_id FROM (
    SELECT patient_id, arrival_date,
      lead(arrival_date, 3) OVER (PARTITION BY patient_id ORDER BY arrival_date, admit_id) AS later
    FROM stays) WHERE later <= arrival_date + INTERVAL 1 YEAR
)
SELECT DISTINCT employee_id, firstname, lastname FROM employees
WHERE employee_id IN (SELECT employee_id FROM patients WHERE patient_id IN (SELECT patient_id FROM q))"""


def _doctor_diagnosis_counts(db: Hospital, doctor: int | str) -> DataFrame:
    their_patients = for_employees(db.patients.select("patient_id", "employee_id"), db, doctor).select("patient_id")
    stays = distinct_stays(stay_columns(db.admissions, "initial_diagnosis")).join(their_patients, "patient_id",
                                                                                  "left_semi")
    return (stays.filter(F.col("initial_diagnosis").isNotNull())
            .groupBy(diagnosis().alias("initial_diagnosis")).agg(F.count(F.lit(1)).alias("occurrences"), F.max("arrival_date").alias("last_seen")))


def doctor_diagnoses(db: Hospital, doctor: int | str = 1) -> DataFrame:
    """Diagnoses of the stays of patients whose primary doctor is chosen, most frequent first."""
    return (_doctor_diagnosis_counts(db, doctor).select("initial_diagnosis", "occurrences")
            .orderBy(F.desc("occurrences"), "initial_diagnosis"))


def doctor_diagnoses_by_recency(db: Hospital, doctor: int | str = 1) -> DataFrame:
    """The same diagnoses with the latest arrival of each, newest first."""
    return (_doctor_diagnosis_counts(db, doctor)
            .orderBy(F.desc("last_seen"), F.desc("occurrences"), "initial_diagnosis"))


DOCTOR_DIAGNOSES_BY_RECENCY_SQL = f"""WITH {STAYS_CTE}
SELECT {trim_sql('initial_diagnosis')} AS initial_diagnosis, count(*) AS occurrences, max(arrival_date) AS last_seen
FROM stays WHERE initial_diagnosis IS NOT NULL
  AND patient_id IN (SELECT patient_id FROM patients WHERE employee_id = 1)
GROUP BY 1 ORDER BY last_seen DESC, occurrences DESC, initial_diagnosis"""


DOCTOR_DIAGNOSES_SQL = f"""WITH {STAYS_CTE}
SELECT {trim_sql('initial_diagnosis')} AS initial_diagnosis, count(*) AS occurrences
FROM stays WHERE initial_diagnosis IS NOT NULL
  AND patient_id IN (SELECT patient_id FROM patients WHERE employee_id = 1)
GROUP BY 1 ORDER BY occurrences DESC, initial_diagnosis"""


def _doctor_treatment_counts(db: Hospital, doctor: int | str) -> DataFrame:
    facts = treatment_facts(for_employees(db.treatments, db, doctor))
    return facts.groupBy("treatment_name").agg(F.count(F.lit(1)).alias("occurrences"),
                                               F.max("treated_at").alias("last_seen"))


def doctor_treatments(db: Hospital, doctor: int | str = 1) -> DataFrame:
    """Treatments the chosen employee ordered, most frequent first."""
    return (_doctor_treatment_counts(db, doctor).select("treatment_name", "occurrences")
            .orderBy(F.desc("occurrences"), "treatment_name"))


DOCTOR_TREATMENTS_SQL = f"""WITH {FACTS_CTE}
SELECT treatment_name, count(*) AS occurrences FROM facts WHERE employee_id = 1
GROUP BY 1 ORDER BY occurrences DESC, treatment_name"""


def doctor_treatments_by_recency(db: Hospital, doctor: int | str = 1) -> DataFrame:
    """Treatments the chosen employee ordered, with the latest time each was given, newest first."""
    return (_doctor_treatment_counts(db, doctor)
            .orderBy(F.desc("last_seen"), F.desc("occurrences"), "treatment_name"))


DOCTOR_TREATMENTS_BY_RECENCY_SQL = f"""WITH {FACTS_CTE}
SELECT treatment_name, count(*) AS occurrences, max(treated_at) AS last_seen FROM facts WHERE employee_id = 1
GROUP BY 1 ORDER BY last_seen DESC, occurrences DESC, treatment_name"""


def staff_treating_all_patients(db: Hospital) -> DataFrame:
    """Relational division: employees who treated every currently admitted patient.

    Distinct (employee, admitted patient) pairs are counted per employee and
    compared with the number of admitted patients, a scalar subquery. The
    pair de-duplication is a hash aggregate, so the busiest employee's rows
    are reduced map-side before any shuffle.
    """
    admitted = admitted_patient_ids(db)
    pairs = (db.treatments.filter(F.col("employee_id").isNotNull())
             .join(admitted, "patient_id", "left_semi")
             .select("employee_id", "patient_id").distinct())
    per_employee = pairs.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"))
    everyone = per_employee.filter(F.col("n") == admitted.agg(F.count(F.lit(1))).scalar())
    return employee_names(db).join(everyone, "employee_id", "left_semi").select("employee_id", "firstname", "lastname")


STAFF_TREATING_ALL_PATIENTS_SQL = """WITH adm AS (SELECT DISTINCT patient_id FROM admissions WHERE discharge_date IS NULL),
per AS (
  SELECT employee_id, count(DISTINCT patient_id) AS n FROM treatments
  WHERE employee_id IS NOT NULL AND patient_id IN (SELECT patient_id FROM adm) GROUP BY 1
)
SELECT DISTINCT e.employee_id, e.firstname, e.lastname FROM employees e JOIN per USING (employee_id)
WHERE per.n = (SELECT count(*) FROM adm)"""


def treating_staff(db: Hospital) -> DataFrame:
    """Employees who have ordered at least one treatment."""
    return (employee_names(db).join(db.treatments.select("employee_id").distinct(), "employee_id", "left_semi")
            .select("employee_id", "firstname", "lastname"))


TREATING_STAFF_SQL = """SELECT DISTINCT employee_id, firstname, lastname FROM employees
WHERE employee_id IN (SELECT employee_id FROM treatments)"""


def unassigned_treating_doctors(db: Hospital) -> DataFrame:
    """Doctors who ordered treatments for patients they are not assigned to, with a treatment count."""
    doctors = db.employees.filter(F.col("category") == "doctor").select("employee_id").distinct()
    pairs = (distinct_treatments(db.treatments).join(doctors, "employee_id", "left_semi")
             .groupBy("employee_id", "patient_id").agg(F.count(F.lit(1)).alias("treatments")))
    assigned = db.assigned_doctors.select("employee_id", "patient_id")
    return pairs.join(assigned, ["employee_id", "patient_id"], "left_anti")


UNASSIGNED_TREATING_DOCTORS_SQL = """SELECT t.employee_id, t.patient_id, count(DISTINCT t.treatment_id) AS treatments
FROM treatments t
WHERE t.employee_id IN (SELECT employee_id FROM employees WHERE category = 'doctor')
  AND NOT EXISTS (SELECT 1 FROM assigned_doctors a WHERE a.employee_id = t.employee_id AND a.patient_id = t.patient_id)
GROUP BY 1, 2"""


def employee_monthly_workload(db: Hospital) -> DataFrame:
    """Treatments ordered and distinct patients treated per employee and month.

    The distinct count is planned as two aggregations keyed first on
    (employee, month, patient), so the busiest employee is split across tasks.
    """
    facts = treatment_facts(db.treatments).filter(F.col("employee_id").isNotNull())
    month = F.trunc(F.to_date("treated_at"), "month").alias("month")
    return (facts.groupBy("employee_id", month)
            .agg(F.count(F.lit(1)).alias("treatments"), F.count_distinct("patient_id").alias("patients")))


EMPLOYEE_MONTHLY_WORKLOAD_SQL = f"""WITH {FACTS_CTE}
SELECT employee_id, date_trunc('month', treated_at)::DATE AS month, count(*) AS treatments,
  count(DISTINCT patient_id) AS patients
FROM facts WHERE employee_id IS NOT NULL GROUP BY 1, 2"""


def readmission_rate_by_doctor(db: Hospital, days: int = 30) -> DataFrame:
    """Share of each admitting doctor's discharges followed by a readmission within ``days``."""
    stays = distinct_stays(stay_columns(db.admissions, "discharge_date", "employee_id"))
    gap = seconds_between("discharge_date", "_next")
    index = (with_neighbours(stays).withColumnRenamed("next_arrival", "_next")
             .filter(F.col("discharge_date").isNotNull() & F.col("employee_id").isNotNull())
             .withColumn("_re", F.coalesce((gap >= 0) & (gap <= F.lit(days * 86400)), F.lit(False))))
    return (index.groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("discharges"), F.count_if("_re").alias("readmitted"))
            .withColumn("rate", F.col("readmitted") / F.col("discharges")))


READMISSION_RATE_BY_DOCTOR_SQL = f"""WITH {STAYS_CTE},
o AS (SELECT *, lead(arrival_date) OVER (PARTITION BY patient_id ORDER BY arrival_date, admit_id) AS nxt FROM stays)
SELECT employee_id, count(*) AS discharges,
  count(*) FILTER (WHERE date_diff('second', discharge_date, nxt) BETWEEN 0 AND 30 * 86400) AS readmitted,
  count(*) FILTER (WHERE date_diff('second', discharge_date, nxt) BETWEEN 0 AND 30 * 86400) / count(*) AS rate
FROM o WHERE discharge_date IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1"""
