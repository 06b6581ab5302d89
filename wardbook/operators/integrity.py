"""Data-quality checks that re-state the schema's constraints as distributed jobs.

The stored tables were written by a loader that enforced nothing, so keys can
repeat or be null, references can dangle and strings can exceed the declared
width. Each check is an aggregation or an anti-join over whole tables and
returns one row per violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sqltext import STAYS_CTE, name_key_sql, trim_sql
from wardbook.functions.stays import distinct_stays, not_reversed, treatment_facts
from wardbook.functions.text import MAX_FIELD_LENGTH, name_key, strip_ctl
from wardbook.operators.intervals import outside_stays, overlapping_pairs
from wardbook.schema import TABLE_KEYS, TABLE_SCHEMAS, Hospital
from wardbook.sources.tables import write_table

# Child column -> parent table and key, as the schema declares them.
FOREIGN_KEYS = [
    ("patients", "room_number", "rooms", "room_number"),
    ("patients", "insurance_id", "insurance", "insurance_id"),
    ("patients", "emergency_contact_id", "emergency_contacts", "emergency_contact_id"),
    ("patients", "employee_id", "employees", "employee_id"),
    ("admissions", "patient_id", "patients", "patient_id"),
    ("admissions", "room_number", "rooms", "room_number"),
    ("admissions", "employee_id", "employees", "employee_id"),
    ("assigned_doctors", "patient_id", "patients", "patient_id"),
    ("assigned_doctors", "employee_id", "employees", "employee_id"),
    ("treatments", "patient_id", "patients", "patient_id"),
    ("treatments", "employee_id", "employees", "employee_id"),
]

LENGTH_CHECKED = ["employees", "patients", "admissions", "treatments", "insurance", "emergency_contacts"]


def _key_text(cols: tuple[str, ...]) -> F.Column:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_keys(db: Hospital) -> DataFrame:
    """Null or repeated primary keys, and last names shared by several ids (employees, patients)."""
    out = []
    for table, cols in TABLE_KEYS.items():
        df = db.table(table)
        null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        grouped = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.max(null_key.cast("int")).alias("_null")))
        bad = grouped.filter((F.col("n_rows") > 1) | (F.col("_null") == 1))
        out.append(bad.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"),
                              _key_text(cols).alias("key"), F.col("n_rows")))
    for table, id_col in (("employees", "employee_id"), ("patients", "patient_id")):
        df = db.table(table).filter(F.col("lastname").isNotNull())
        groups = (df.groupBy(name_key("lastname").alias("_k"))
                  .agg(F.count_distinct(id_col).alias("n_rows"), F.min(strip_ctl("lastname")).alias("key")))
        out.append(groups.filter(F.col("n_rows") > 1).select(
            F.lit(table).alias("table_name"), F.lit("unique_lastname").alias("constraint_name"), "key", "n_rows"))
    return _union(out)


def _check_keys_sql() -> str:
    parts = []
    for table, cols in TABLE_KEYS.items():
        key = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in cols)
        null_test = " OR ".join(f"{c} IS NULL" for c in cols)
        parts.append(f"""SELECT '{table}' AS table_name, 'primary_key' AS constraint_name, {key} AS key, count(*) AS n_rows
FROM {table} GROUP BY {', '.join(cols)} HAVING count(*) > 1 OR bool_or({null_test})""")
    for table, id_col in (("employees", "employee_id"), ("patients", "patient_id")):
        parts.append(f"""SELECT '{table}', 'unique_lastname', min({trim_sql('lastname')}), count(DISTINCT {id_col})
FROM {table} WHERE lastname IS NOT NULL GROUP BY {name_key_sql('lastname')} HAVING count(DISTINCT {id_col}) > 1""")
    return "\nUNION ALL\n".join(parts)


CHECK_KEYS_SQL = _check_keys_sql()


def check_foreign_keys(db: Hospital) -> DataFrame:
    """Non-null references whose parent row does not exist; -1 is a value like any other."""
    out = []
    for child, col, parent, key in FOREIGN_KEYS:
        refs = (db.table(child).filter(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("n_rows")))
        parents = db.table(parent).select(F.col(key).alias("_v"))
        missing = refs.join(parents, "_v", "left_anti")
        out.append(missing.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                  F.col("_v").cast("string").alias("key"), "n_rows"))
    return _union(out)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS key, count(*) AS n_rows
FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)
GROUP BY {col}""" for child, col, parent, key in FOREIGN_KEYS)


def _string_columns(table: str) -> list[str]:
    return [f.name for f in TABLE_SCHEMAS[table].fields if f.dataType.typeName() == "string"]


def check_lengths(db: Hospital, limit: int = MAX_FIELD_LENGTH) -> DataFrame:
    """Stored strings wider than the column width, counted in code points without trimming."""
    out = []
    for table in LENGTH_CHECKED:
        df = db.table(table)
        first = TABLE_SCHEMAS[table].fields[0].name
        cols = _string_columns(table)
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        long_values = (df.select(F.col(first).cast("string").alias("key"),
                                 F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, value)"))
                       .filter(F.length("value") > limit))
        out.append(long_values.select(F.lit(table).alias("table_name"), "column_name", "key",
                                      F.length("value").alias("length")).distinct())
    return _union(out)


CHECK_LENGTHS_SQL = "\nUNION\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({TABLE_SCHEMAS[t].fields[0].name} AS VARCHAR) AS key,
  CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > 45"""
    for t in LENGTH_CHECKED for c in _string_columns(t))


def duplicate_stays(db: Hospital) -> DataFrame:
    """(patient_id, arrival_date) pairs stored under more than one admit_id."""
    return (db.admissions.groupBy("patient_id", "arrival_date")
            .agg(F.count_distinct("admit_id").alias("n_ids"), F.min("admit_id").alias("first_admit_id"))
            .filter(F.col("n_ids") > 1))


DUPLICATE_STAYS_SQL = """SELECT patient_id, arrival_date, count(DISTINCT admit_id) AS n_ids, min(admit_id) AS first_admit_id
FROM admissions GROUP BY 1, 2 HAVING count(DISTINCT admit_id) > 1"""


def duplicate_treatments(db: Hospital) -> DataFrame:
    """Treatment facts stored under more than one treatment_id (nulls equal, names and types cleaned)."""
    name = strip_ctl("treatment_name").alias("treatment_name")
    ttype = F.upper(strip_ctl("treatment_type")).alias("treatment_type")
    return (db.treatments.groupBy("patient_id", "employee_id", name, ttype, "treated_at")
            .agg(F.count_distinct("treatment_id").alias("n_ids"), F.min("treatment_id").alias("first_treatment_id"))
            .filter(F.col("n_ids") > 1))


DUPLICATE_TREATMENTS_SQL = f"""SELECT patient_id, employee_id, {trim_sql('treatment_name')} AS treatment_name,
  upper({trim_sql('treatment_type')}) AS treatment_type, treated_at,
  count(DISTINCT treatment_id) AS n_ids, min(treatment_id) AS first_treatment_id
FROM treatments GROUP BY ALL HAVING count(DISTINCT treatment_id) > 1"""


def overlapping_stays(db: Hospital) -> DataFrame:
    """Pairs of one patient's stays whose intervals share more than an instant."""
    return overlapping_pairs(not_reversed(distinct_stays(db.admissions)))


OVERLAPPING_STAYS_SQL = f"""WITH {STAYS_CTE},
k AS (SELECT * FROM stays WHERE discharge_date IS NULL OR discharge_date >= arrival_date)
SELECT a.patient_id, a.admit_id, b.admit_id AS other_admit_id
FROM k a JOIN k b ON a.patient_id = b.patient_id AND a.admit_id < b.admit_id
WHERE (b.discharge_date IS NULL OR a.arrival_date < b.discharge_date)
  AND (a.discharge_date IS NULL OR b.arrival_date < a.discharge_date)"""


def treatments_outside_stays(db: Hospital) -> DataFrame:
    """Treatments given when their patient had no stay (including patients with no stays)."""
    treatments = db.treatments.select("treatment_id", "patient_id", "treated_at")
    return outside_stays(treatments, db.admissions, "treated_at").distinct()


TREATMENTS_OUTSIDE_STAYS_SQL = """SELECT DISTINCT t.treatment_id, t.patient_id, t.treated_at FROM treatments t
WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.patient_id = t.patient_id AND a.arrival_date <= t.treated_at
  AND (a.discharge_date IS NULL OR t.treated_at <= a.discharge_date))"""


QUARANTINED_TABLES = ["employees", "patients", "admissions", "treatments", "assigned_doctors", "insurance",
                      "emergency_contacts"]


def _row_key(table: str) -> F.Column:
    """A row's key as text: its first column (both key columns for assigned_doctors), null as 'null'."""
    return _key_text(TABLE_KEYS[table])


def quarantine_reasons(db: Hospital) -> DataFrame:
    """(table_name, key, reasons) for every stored row that breaks a key, reference or width rule."""
    keys = check_keys(db)
    key_hits = keys.filter(F.col("constraint_name") == "primary_key").select("table_name", "key", F.col("constraint_name").alias("reason"))
    out = [key_hits]
    for table, id_col in (("employees", "employee_id"), ("patients", "patient_id")):
        named = db.table(table).filter(F.col("lastname").isNotNull()).withColumn("_k", name_key("lastname"))
        shared = (named.groupBy("_k").agg(F.count_distinct(id_col).alias("_n"))
                  .filter(F.col("_n") > 1).select("_k"))
        members = named.join(shared, "_k", "left_semi")
        out.append(members.select(F.lit(table).alias("table_name"), F.col(id_col).cast("string").alias("key"),
                                  F.lit("unique_lastname").alias("reason")))
    for child, col, parent, key in FOREIGN_KEYS:
        if child not in QUARANTINED_TABLES:
            continue
        parents = db.table(parent).select(F.col(key).alias(col))
        orphans = db.table(child).filter(F.col(col).isNotNull()).join(parents, col, "left_anti")
        out.append(orphans.select(F.lit(child).alias("table_name"), _row_key(child).alias("key"),
                                  F.lit(col).alias("reason")))
    for table in LENGTH_CHECKED:
        for c in _string_columns(table):
            wide = db.table(table).filter(F.length(c) > MAX_FIELD_LENGTH)
            out.append(wide.select(F.lit(table).alias("table_name"), _row_key(table).alias("key"),
                                   F.lit(c).alias("reason")))
    hits = _union(out).distinct()
    return (hits.groupBy("table_name", "key")
            .agg(F.array_join(F.array_sort(F.collect_set("reason")), ",").alias("reasons")))


def quarantine_invalid_rows(db: Hospital, reasons: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Each stored table as (clean rows, quarantined rows with all columns and their reasons).

    ``reasons`` comes from :func:`quarantine_reasons`; store it first, since every
    table reads it. A row is quarantined when its table and key value are
    reported, so clean plus quarantined rows equal the table, repeats included.
    """
    split = {}
    for table in QUARANTINED_TABLES:
        flagged = reasons.filter(F.col("table_name") == table).select(F.col("key").alias("_qkey"), "reasons")
        keyed = db.table(table).withColumn("_qkey", _row_key(table))
        split[table] = (keyed.join(flagged, "_qkey", "left_anti").drop("_qkey"), keyed.join(flagged, "_qkey").drop("_qkey"))
    return split


def quarantine_to(db: Hospital, target: str) -> DataFrame:
    """Split the tables of ``db`` into ``target``/clean/TABLE and ``target``/quarantine/TABLE."""
    quarantine_reasons(db).write.parquet(target + "/reasons")
    reasons = db.spark.read.schema("table_name string, key string, reasons string").parquet(target + "/reasons")
    for table, (clean, quarantined) in quarantine_invalid_rows(db, reasons).items():
        write_table(clean, target + "/clean", table, mode="overwrite")
        quarantined.write.parquet(f"{target}/quarantine/{table}")
    return reasons
