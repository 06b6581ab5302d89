"""Rebuilding stored tables without the copies that repeated loads left."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.sqltext import name_key_sql, trim_sql
from wardbook.functions.text import name_key, strip_ctl
from wardbook.schema import Hospital
from wardbook.session import checkpoint_root
from wardbook.sources.tables import write_table


def _redirect(rows: DataFrame, column: str, replaced: DataFrame) -> DataFrame:
    """``column`` with ids of replaced records exchanged for the ids that stay."""
    ids = replaced.select(F.col("old_id").alias(column), "kept_id")
    return rows.join(ids, column, "left").withColumn(column, F.coalesce("kept_id", column)).drop("kept_id").select(*rows.columns)


def mark_copies(rows: DataFrame, id_col: str, same: list, known: str = "true") -> DataFrame:
    """Each row once, with the lowest id of the rows that agree in ``same`` (nulls equal) as ``_kept``.

    Rows for which the condition ``known`` fails agree with none. One sort brings copies and
    whole repeated rows together, so neither needs a hash table of all rows.
    """
    group = Window.partitionBy(*same, F.when(F.expr(known), 0).otherwise(F.col(id_col)))
    in_order = group.orderBy(id_col, *[c for c in rows.columns if c != id_col])
    row = F.struct(*rows.columns)
    marked = rows.select("*", F.min(id_col).over(in_order).alias("_kept"), F.lag(row).over(in_order).eqNullSafe(row).alias("_again"))
    return marked.filter("NOT _again").drop("_again")


def _split(rows: DataFrame, table: str, id_col: str, same: list, known: str = "true") -> tuple[DataFrame, DataFrame]:
    """The rows that stay, once each, and (table_name, old_id, kept_id) of the copies; see :func:`mark_copies`."""
    marked = mark_copies(rows, id_col, same, known).checkpoint()
    copies = marked.filter(F.col(id_col) > F.col("_kept")).select(
        F.lit(table).alias("table_name"), F.col(id_col).alias("old_id"), F.col("_kept").alias("kept_id")).distinct()
    return marked.filter(F.col(id_col) == F.col("_kept")).drop("_kept"), copies


def consolidate_stored_records(db: Hospital, target: str) -> DataFrame:
    """Write clean copies of five tables under ``target`` and return each id that is gone with the one that replaces it.

    People are one if their first and last names are equal ignoring case and
    accents. References follow the record that stays; then stays of one patient
    and arrival, and treatments with equal facts, are merged as well. The stored
    tables are not changed, and clean tables have nothing more to merge.
    """
    checkpoint_root(db.spark)
    names = [name_key("firstname"), name_key("lastname")]
    named = "firstname IS NOT NULL AND lastname IS NOT NULL"
    employees, old_employees = _split(db.employees, "employees", "employee_id", names, named)
    patients, old_patients = _split(_redirect(db.patients, "employee_id", old_employees), "patients", "patient_id", names, named)

    def follow(rows: DataFrame) -> DataFrame:
        return _redirect(_redirect(rows, "employee_id", old_employees), "patient_id", old_patients)

    admissions, old_stays = _split(follow(db.admissions), "admissions", "admit_id", ["patient_id", "arrival_date"])
    fact = ["patient_id", "employee_id", strip_ctl("treatment_name"), F.upper(strip_ctl("treatment_type")), "treated_at"]
    treatments, old_treatments = _split(follow(db.treatments), "treatments", "treatment_id", fact)
    clean = {"employees": employees, "patients": patients, "admissions": admissions, "treatments": treatments,
             "assigned_doctors": follow(db.assigned_doctors).distinct()}
    for table, rows in clean.items():
        write_table(rows, target, table)
    return reduce(DataFrame.unionByName, [old_employees, old_patients, old_stays, old_treatments])


def _people_sql(table: str, id_col: str) -> str:
    return f"""SELECT DISTINCT {id_col} AS old_id, CASE WHEN firstname IS NULL OR lastname IS NULL THEN {id_col}
    ELSE min({id_col}) OVER (PARTITION BY {name_key_sql('firstname')}, {name_key_sql('lastname')}) END AS kept_id
  FROM {table}"""


CONSOLIDATE_STORED_RECORDS_SQL = f"""WITH e AS ({_people_sql('employees', 'employee_id')}),
p AS ({_people_sql('patients', 'patient_id')}),
a AS (
  SELECT DISTINCT admit_id AS old_id, min(admit_id) OVER (PARTITION BY coalesce(p.kept_id, patient_id), arrival_date) AS kept_id
  FROM admissions LEFT JOIN p ON p.old_id = patient_id
),
t AS (
  SELECT DISTINCT treatment_id AS old_id, min(treatment_id) OVER (PARTITION BY coalesce(p.kept_id, patient_id),
    coalesce(e.kept_id, employee_id), {trim_sql('treatment_name')}, upper({trim_sql('treatment_type')}), treated_at) AS kept_id
  FROM treatments LEFT JOIN p ON p.old_id = patient_id LEFT JOIN e ON e.old_id = employee_id
)
SELECT 'employees' AS table_name, * FROM e WHERE old_id > kept_id
UNION ALL SELECT 'patients', * FROM p WHERE old_id > kept_id
UNION ALL SELECT 'admissions', * FROM a WHERE old_id > kept_id
UNION ALL SELECT 'treatments', * FROM t WHERE old_id > kept_id"""
