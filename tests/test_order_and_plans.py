"""Row order of sorted reports, and plan shape: no Python UDFs and no Cartesian products."""

from __future__ import annotations

import os

import pytest

from tests.helpers import duck, rows_of, sql_rows
from wardbook import jobs
from wardbook.operators.consolidate import mark_copies
from wardbook.plans import clinical, patients, staff

ORDERED = [
    ("patient_treatments", patients.PATIENT_TREATMENTS_SQL),
    ("patient_distinct_treatments", patients.PATIENT_DISTINCT_TREATMENTS_SQL),
    ("diagnosis_frequency", clinical.DIAGNOSIS_FREQUENCY_SQL),
    ("diagnosis_frequency_by_recency", clinical.DIAGNOSIS_FREQUENCY_BY_RECENCY_SQL),
    ("current_diagnosis_frequency_by_recency", clinical.CURRENT_DIAGNOSIS_FREQUENCY_BY_RECENCY_SQL),
    ("doctor_diagnoses_by_recency", staff.DOCTOR_DIAGNOSES_BY_RECENCY_SQL),
    ("current_diagnosis_frequency", clinical.CURRENT_DIAGNOSIS_FREQUENCY_SQL),
    ("current_treatment_frequency", clinical.CURRENT_TREATMENT_FREQUENCY_SQL),
    ("treatment_frequency_by_recency", clinical.TREATMENT_FREQUENCY_BY_RECENCY_SQL),
    ("top_patient_diagnoses", clinical.TOP_PATIENT_DIAGNOSES_SQL),
    ("staff_directory", staff.STAFF_DIRECTORY_SQL),
    ("doctor_diagnoses", staff.DOCTOR_DIAGNOSES_SQL),
    ("doctor_treatments", staff.DOCTOR_TREATMENTS_SQL),
    ("doctor_treatments_by_recency", staff.DOCTOR_TREATMENTS_BY_RECENCY_SQL),
]


@pytest.mark.parametrize("name,sql", ORDERED, ids=[o[0] for o in ORDERED])
def test_rows_come_back_in_report_order(spark, data_dir, name, sql):
    folder = os.path.join(data_dir, "sf0.001")
    _, expected = sql_rows(duck(folder), sql)
    assert rows_of(getattr(jobs, name)(spark, folder)) == expected


REPORTS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
           and n not in {"full_feed_load", "export_parquet_tables", "quarantine_invalid_rows", "readmission_risk_model",
                         "shared_contact_households", "DataFrame", "SparkSession", "Feeds", "Hospital", "read_feed",
                         "scratch_folder"}]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_late_lines_split_each_feed_line_once(spark, data_dir):
    plan = jobs.late_feed_lines(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line#") == 2  # the person feed's and the treatment feed's


@pytest.mark.parametrize("name", ["current_treatment_frequency", "treatment_frequency_by_recency"])
def test_only_treatments_of_admitted_patients_are_searched_for_copies(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan[plan.index("treated_at#", plan.index("Aggregate")):]
    assert "Join LeftSemi" in grouped and "Join LeftOuter" not in plan


@pytest.mark.parametrize("name", ["current_treatment_frequency", "treatment_frequency_by_recency"])
def test_treatments_are_never_sorted_to_find_admitted_patients(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in next(line for line in plan.splitlines() if "Join LeftSemi" in line)


def test_copies_are_found_with_one_sort(spark):
    """Invented rows: a whole repeated row, two ids of one stay, and nulls that are equal."""
    rows = spark.createDataFrame([(1, 5, None), (1, 5, None), (2, 5, None), (3, 5, "x"), (4, None, "x"), (6, None, "x")],
                                 "id long, patient long, room string")
    marked = mark_copies(rows, "id", ["patient", "room"])
    assert sorted(marked.select("id", "_kept").collect()) == [(1, 1), (2, 1), (3, 3), (4, 4), (6, 4)]
    plan = marked._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan
