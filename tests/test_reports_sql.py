"""Every report and check against an independently written DuckDB statement over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.helpers import duck, rows_of, same_multiset, sql_rows
from wardbook import jobs
from wardbook.operators import approx, consolidate, contacts, households, integrity, load
from wardbook.plans import analysis, clinical, patients, rooms, staff, survival
from wardbook.sources import feeds

CASES = [
    ("room_domain", rooms.ROOM_DOMAIN_SQL),
    ("occupied_rooms", rooms.OCCUPIED_ROOMS_SQL),
    ("unoccupied_rooms", rooms.UNOCCUPIED_ROOMS_SQL),
    ("room_census", rooms.ROOM_CENSUS_SQL),
    ("open_stay_aging", rooms.OPEN_STAY_AGING_SQL),
    ("daily_census", rooms.DAILY_CENSUS_SQL),
    ("room_utilization", rooms.ROOM_UTILIZATION_SQL),
    ("patient_directory", patients.PATIENT_DIRECTORY_SQL),
    ("patient_listing", patients.PATIENT_LISTING_SQL),
    ("current_patients", patients.CURRENT_PATIENTS_SQL),
    ("discharged_between", patients.DISCHARGED_BETWEEN_SQL),
    ("admitted_between", patients.ADMITTED_BETWEEN_SQL),
    ("patient_admissions", patients.PATIENT_ADMISSIONS_SQL),
    ("patient_treatments", patients.PATIENT_TREATMENTS_SQL),
    ("patient_distinct_treatments", patients.PATIENT_DISTINCT_TREATMENTS_SQL),
    ("treatments_by_stay", patients.TREATMENTS_BY_STAY_SQL),
    ("readmissions", patients.READMISSIONS_SQL),
    ("completed_stays", patients.COMPLETED_STAYS_SQL),
    ("admission_counts", patients.ADMISSION_COUNTS_SQL),
    ("admission_statistics", patients.ADMISSION_STATISTICS_SQL),
    ("patient_timeline", patients.PATIENT_TIMELINE_SQL),
    ("readmission_episodes", patients.READMISSION_EPISODES_SQL),
    ("first_treatment_delay", patients.FIRST_TREATMENT_DELAY_SQL),
    ("diagnosis_frequency", clinical.DIAGNOSIS_FREQUENCY_SQL),
    ("diagnosis_frequency_by_recency", clinical.DIAGNOSIS_FREQUENCY_BY_RECENCY_SQL),
    ("current_diagnosis_frequency_by_recency", clinical.CURRENT_DIAGNOSIS_FREQUENCY_BY_RECENCY_SQL),
    ("doctor_diagnoses_by_recency", staff.DOCTOR_DIAGNOSES_BY_RECENCY_SQL),
    ("current_diagnosis_frequency", clinical.CURRENT_DIAGNOSIS_FREQUENCY_SQL),
    ("current_treatment_frequency", clinical.CURRENT_TREATMENT_FREQUENCY_SQL),
    ("treatment_frequency_by_recency", clinical.TREATMENT_FREQUENCY_BY_RECENCY_SQL),
    ("top_patient_diagnoses", clinical.TOP_PATIENT_DIAGNOSES_SQL),
    ("treatment_parties", clinical.TREATMENT_PARTIES_SQL),
    ("monthly_admissions", clinical.MONTHLY_ADMISSIONS_SQL),
    ("length_of_stay_by_diagnosis", clinical.LENGTH_OF_STAY_BY_DIAGNOSIS_SQL),
    ("insurer_stay_mix", clinical.INSURER_STAY_MIX_SQL),
    ("staff_directory", staff.STAFF_DIRECTORY_SQL),
    ("frequent_admission_doctors", staff.FREQUENT_ADMISSION_DOCTORS_SQL),
    ("doctor_diagnoses", staff.DOCTOR_DIAGNOSES_SQL),
    ("doctor_treatments", staff.DOCTOR_TREATMENTS_SQL),
    ("doctor_treatments_by_recency", staff.DOCTOR_TREATMENTS_BY_RECENCY_SQL),
    ("staff_treating_all_patients", staff.STAFF_TREATING_ALL_PATIENTS_SQL),
    ("treating_staff", staff.TREATING_STAFF_SQL),
    ("unassigned_treating_doctors", staff.UNASSIGNED_TREATING_DOCTORS_SQL),
    ("employee_monthly_workload", staff.EMPLOYEE_MONTHLY_WORKLOAD_SQL),
    ("readmission_rate_by_doctor", staff.READMISSION_RATE_BY_DOCTOR_SQL),
    ("parse_person_feed", feeds.PARSE_PERSON_FEED_SQL),
    ("parse_assignment_feed", feeds.PARSE_ASSIGNMENT_FEED_SQL),
    ("parse_treatment_feed", feeds.PARSE_TREATMENT_FEED_SQL),
    ("route_person_records", feeds.ROUTE_PERSON_RECORDS_SQL),
    ("assign_surrogate_keys", feeds.ASSIGN_SURROGATE_KEYS_SQL),
    ("late_feed_lines", feeds.LATE_FEED_LINES_SQL),
    ("load_employees", load.LOAD_EMPLOYEES_SQL),
    ("load_patients", load.LOAD_PATIENTS_SQL),
    ("load_admissions", load.LOAD_ADMISSIONS_SQL),
    ("load_rejects", load.LOAD_REJECTS_SQL),
    ("check_keys", integrity.CHECK_KEYS_SQL),
    ("check_foreign_keys", integrity.CHECK_FOREIGN_KEYS_SQL),
    ("check_lengths", integrity.CHECK_LENGTHS_SQL),
    ("duplicate_stays", integrity.DUPLICATE_STAYS_SQL),
    ("duplicate_treatments", integrity.DUPLICATE_TREATMENTS_SQL),
    ("overlapping_stays", integrity.OVERLAPPING_STAYS_SQL),
    ("treatments_outside_stays", integrity.TREATMENTS_OUTSIDE_STAYS_SQL),
    ("trace_room_contacts", contacts.ROOM_CONTACTS_SQL),
    ("approx_treatment_heavy_hitters", approx.APPROX_TREATMENT_HEAVY_HITTERS_SQL),
    ("shared_contact_households", households.SHARED_CONTACT_HOUSEHOLDS_SQL),
    ("stay_fact_table", analysis.STAY_FACT_TABLE_SQL),
    ("diagnosis_treatment_profile", analysis.DIAGNOSIS_TREATMENT_PROFILE_SQL),
    ("treatment_assignment_audit", analysis.TREATMENT_ASSIGNMENT_AUDIT_SQL),
    ("consolidate_stored_records", consolidate.CONSOLIDATE_STORED_RECORDS_SQL),
    ("stay_length_survival", survival.STAY_LENGTH_SURVIVAL_SQL),
    ("delivery_completeness", feeds.DELIVERY_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, sql):
    folder = os.path.join(data_dir, scale)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = sql_rows(duck(folder), sql)
    assert df.columns == cols
    assert same_multiset(rows_of(df), expected)
