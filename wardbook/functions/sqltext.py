"""Fragments for the DuckDB statements that state, independently of Spark, what a report returns.

Each report module keeps such a statement beside its code; the test suite
runs it over the same Parquet tables and compares the results.
"""


def trim_sql(expr: str) -> str:
    """Trim U+0000 to U+0020 from both ends, as the Spark side does."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def name_key_sql(expr: str) -> str:
    """Last-name matching key: trimmed, lower-cased, accents removed."""
    return f"strip_accents(lower({trim_sql(expr)}))"


# Stays: one row per (patient_id, arrival_date), keeping the lowest admit_id.
STAYS_CTE = """stays AS (
  SELECT * FROM (SELECT DISTINCT * FROM admissions)
  QUALIFY row_number() OVER (PARTITION BY patient_id, arrival_date ORDER BY admit_id) = 1
)"""

# Treatment facts: lowest treatment_id per equal cleaned fact, nulls equal.
FACTS_CTE = f"""facts AS (
  SELECT min(treatment_id) AS treatment_id, patient_id, employee_id,
         {trim_sql('treatment_name')} AS treatment_name,
         upper({trim_sql('treatment_type')}) AS treatment_type, treated_at
  FROM treatments GROUP BY ALL
)"""
