"""Analysis tables that bring stays, their treatments and the staff involved together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sqltext import FACTS_CTE, STAYS_CTE, trim_sql
from wardbook.functions.stays import (
    diagnosis, distinct_stays, is_readmission, running_total_by_patient, seconds_between,
    stay_columns, treatment_facts, with_previous_discharge,
)
from wardbook.functions.text import strip_ctl
from wardbook.operators.intervals import assign_to_stays
from wardbook.schema import Hospital


def described_stays(db: Hospital, days: int = 30) -> DataFrame:
    """One row per stay with its number, length in hours, diagnosis, insurer and whether it is a readmission."""
    stays = distinct_stays(db.admissions)
    numbered = running_total_by_patient(with_previous_discharge(stays), F.lit(1), "stay_no")
    policies = db.insurance.select("insurance_id", F.nullif(strip_ctl("insurance_company"), F.lit("")).alias("insurance_company"))
    insurers = db.patients.join(policies, "insurance_id").select("patient_id", "insurance_company")
    seconds = seconds_between("arrival_date", "discharge_date")
    return numbered.join(insurers, "patient_id", "left").select(
        "admit_id", "patient_id", F.col("stay_no").cast("long").alias("stay_no"), "arrival_date", "discharge_date",
        F.when(seconds >= 0, seconds / 3600).alias("length_hours"),
        F.nullif(diagnosis(), F.lit("")).alias("initial_diagnosis"), "room_number", "employee_id", "insurance_company",
        is_readmission(days).alias("readmission"))


def stay_fact_table(db: Hospital, days: int = 30) -> DataFrame:
    """One wide row per stay: number, length, diagnosis, insurer, readmission, and counts of what was done by whom.

    ``length_hours`` is null for open stays and for those that end before they
    start; a stay without treatments has counts of 0.
    """
    held = assign_to_stays(treatment_facts(db.treatments), distinct_stays(db.admissions), "treatment_id", "treated_at",
                           keep=["employee_id", "treatment_type"])
    care = (held.filter(F.col("admit_id").isNotNull()).groupBy("admit_id")
            .agg(F.count_if(F.col("treatment_type") == "P").alias("procedures"),
                 F.count_if(F.col("treatment_type") == "M").alias("medications"),
                 F.count_distinct("employee_id").alias("treating_staff")))
    return described_stays(db, days).join(care, "admit_id", "left").fillna(0, ["procedures", "medications", "treating_staff"])


_HOLDER_SQL = """holder AS (
  SELECT t.treatment_id, arg_max(s.admit_id, (s.arrival_date, s.admit_id)) AS admit_id
  FROM (SELECT DISTINCT treatment_id, patient_id, treated_at FROM treatments) t
  JOIN stays s ON s.patient_id = t.patient_id AND s.arrival_date <= t.treated_at
    AND (s.discharge_date IS NULL OR t.treated_at <= s.discharge_date)
  GROUP BY t.treatment_id
)"""

STAY_FACT_TABLE_SQL = f"""WITH {STAYS_CTE}, {FACTS_CTE}, {_HOLDER_SQL},
care AS (
  SELECT admit_id, count(*) FILTER (WHERE treatment_type = 'P') AS procedures,
    count(*) FILTER (WHERE treatment_type = 'M') AS medications, count(DISTINCT employee_id) AS treating_staff
  FROM facts JOIN holder USING (treatment_id) GROUP BY admit_id
),
insurers AS (
  SELECT DISTINCT p.patient_id, nullif({trim_sql('i.insurance_company')}, '') AS insurance_company
  FROM patients p JOIN insurance i USING (insurance_id)
),
ordered AS (
  SELECT *, row_number() OVER w AS stay_no, lag(discharge_date) OVER w AS before
  FROM stays WINDOW w AS (PARTITION BY patient_id ORDER BY arrival_date, admit_id)
)
SELECT o.admit_id, o.patient_id, o.stay_no, o.arrival_date, o.discharge_date,
  CASE WHEN o.discharge_date >= o.arrival_date
    THEN date_diff('second', o.arrival_date, o.discharge_date) / 3600 END AS length_hours,
  nullif({trim_sql('o.initial_diagnosis')}, '') AS initial_diagnosis, o.room_number, o.employee_id, i.insurance_company,
  coalesce(date_diff('second', o.before, o.arrival_date) BETWEEN 0 AND 30 * 86400, false) AS readmission,
  coalesce(c.procedures, 0) AS procedures, coalesce(c.medications, 0) AS medications,
  coalesce(c.treating_staff, 0) AS treating_staff
FROM ordered o LEFT JOIN care c USING (admit_id) LEFT JOIN insurers i ON i.patient_id = o.patient_id"""


def diagnosis_treatment_profile(db: Hospital) -> DataFrame:
    """How common each treatment is among the stays of a diagnosis, and how that compares with all stays.

    A stay counts once per treatment name however often it was given, so
    repeated loads change nothing. Stays without a diagnosis count among all
    stays only. ``lift`` above 1 marks a treatment typical of the diagnosis.
    """
    stays = distinct_stays(stay_columns(db.admissions, "discharge_date", "initial_diagnosis"))
    named = stays.select("admit_id", F.nullif(diagnosis(), F.lit("")).alias("initial_diagnosis"))
    treatments = db.treatments.select("treatment_id", "patient_id", "treatment_name", "treated_at")
    held = assign_to_stays(treatments, stays, "treatment_id", "treated_at", keep=["treatment_name"])
    given = (held.filter(F.col("admit_id").isNotNull() & F.col("treatment_name").isNotNull())
             .select("admit_id", strip_ctl("treatment_name").alias("treatment_name")).distinct())
    pairs = given.join(named, "admit_id").groupBy("initial_diagnosis", "treatment_name").agg(F.count("admit_id").alias("stays"))
    treated = pairs.groupBy("treatment_name").agg(F.sum("stays").alias("_treated"))
    diagnosed = named.groupBy("initial_diagnosis").agg(F.count("admit_id").alias("_diagnosed"))
    everyone = named.agg(F.count("admit_id")).scalar()
    share = F.col("stays") / F.col("_diagnosed")
    return pairs.join(diagnosed, "initial_diagnosis").join(treated, "treatment_name").select(
        "initial_diagnosis", "treatment_name", "stays", share.alias("share"),
        (share / (F.col("_treated") / everyone)).alias("lift"))


DIAGNOSIS_TREATMENT_PROFILE_SQL = f"""WITH {STAYS_CTE}, {_HOLDER_SQL},
named AS (SELECT admit_id, {trim_sql('initial_diagnosis')} AS initial_diagnosis FROM stays),
given AS (
  SELECT DISTINCT h.admit_id, {trim_sql('t.treatment_name')} AS treatment_name
  FROM treatments t JOIN holder h USING (treatment_id) WHERE t.treatment_name IS NOT NULL
)
SELECT n.initial_diagnosis, g.treatment_name, count(*) AS stays,
  count(*) / (SELECT count(*) FROM named m WHERE m.initial_diagnosis = n.initial_diagnosis) AS share,
  count(*) / (SELECT count(*) FROM named m WHERE m.initial_diagnosis = n.initial_diagnosis)
    / ((SELECT count(*) FROM given a WHERE a.treatment_name = g.treatment_name) / (SELECT count(*) FROM named)) AS lift
FROM given g JOIN named n USING (admit_id) WHERE n.initial_diagnosis <> '' GROUP BY 1, 2"""


def treatment_assignment_audit(db: Hospital) -> DataFrame:
    """Per doctor and month, the share of their treatments that went to patients they are not assigned to.

    Treatments are counted per doctor, patient and month before they meet the
    assignments, so a busy doctor's rows are reduced first.
    """
    doctors = db.employees.filter(F.col("category") == "doctor").select("employee_id").distinct()
    facts = treatment_facts(db.treatments.join(doctors, "employee_id", "left_semi"))
    counts = (facts.groupBy("employee_id", "patient_id", F.trunc(F.to_date("treated_at"), "month").alias("month"))
              .agg(F.count("treatment_id").alias("treatments")))
    assigned = db.assigned_doctors.select("employee_id", "patient_id").distinct().withColumn("_assigned", F.lit(True))
    outside = F.when(F.col("_assigned").isNull(), F.col("treatments")).otherwise(0)
    return (counts.join(assigned, ["employee_id", "patient_id"], "left").groupBy("employee_id", "month")
            .agg(F.sum("treatments").alias("treatments"), F.sum(outside).alias("unassigned"))
            .withColumn("share", F.col("unassigned") / F.col("treatments")))


TREATMENT_ASSIGNMENT_AUDIT_SQL = f"""WITH {FACTS_CTE},
judged AS (
  SELECT employee_id, date_trunc('month', treated_at)::DATE AS month, EXISTS (
    SELECT 1 FROM assigned_doctors a WHERE a.patient_id = f.patient_id AND a.employee_id = f.employee_id) AS assigned
  FROM facts f WHERE employee_id IN (SELECT employee_id FROM employees WHERE category = 'doctor')
)
SELECT employee_id, month, count(*) AS treatments, count(*) FILTER (WHERE NOT assigned) AS unassigned,
  count(*) FILTER (WHERE NOT assigned) / count(*) AS share
FROM judged GROUP BY 1, 2"""


SUMMARY_LEVELS = ("month", "initial_diagnosis", "insurance_company")


def stay_summary_cube(db: Hospital, days: int = 30, log_sketch_size: int = 14) -> DataFrame:
    """Stays by month, diagnosis and insurer at every level of detail, from single groups to the whole hospital.

    Stays are read and grouped once, at the finest level. Coarser levels add
    these groups up; distinct patients, which can't be added, are kept as
    sketches of at most 2 ** ``log_sketch_size`` cells that merge without counting anybody twice.
    ``level`` names the columns a row is grouped by; null there is a group of its own.
    """
    month = F.trunc(F.to_date("arrival_date"), "month").alias("month")
    groups = described_stays(db, days).groupBy(month, *SUMMARY_LEVELS[1:]).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if("readmission").alias("readmissions"),
        F.sum("length_hours").alias("hours"), F.count("length_hours").alias("ended"),
        F.hll_sketch_agg("patient_id", log_sketch_size).alias("seen"))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in SUMMARY_LEVELS])
    return groups.cube(*SUMMARY_LEVELS).agg(
        level.alias("level"), F.sum("stays").alias("stays"), F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("patients"),
        F.sum("readmissions").alias("readmissions"), F.try_divide(F.sum("hours"), F.sum("ended")).alias("avg_length_hours"),
    ).select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *SUMMARY_LEVELS,
             "stays", "patients", "readmissions", "avg_length_hours")


#: The same with exact counts of patients.
STAY_SUMMARY_CUBE_SQL = f"""WITH facts AS ({STAY_FACT_TABLE_SQL}),
dated AS (SELECT *, date_trunc('month', arrival_date)::date AS month FROM facts)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
    CASE WHEN grouping(initial_diagnosis) = 0 THEN 'initial_diagnosis' END,
    CASE WHEN grouping(insurance_company) = 0 THEN 'insurance_company' END), ''), 'all') AS level,
  month, initial_diagnosis, insurance_company, count(*) AS stays, count(DISTINCT patient_id) AS patients,
  count(*) FILTER (WHERE readmission) AS readmissions, avg(length_hours) AS avg_length_hours
FROM dated GROUP BY CUBE (month, initial_diagnosis, insurance_company)"""
