"""Runnable jobs: each takes a Spark session and a folder of tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the
stored tables (``<folder>/<table>.parquet``) or the delivery's feeds from the
folder with declared schemas and runs one operator with its default
parameters. Nothing is collected; the caller decides what action to run.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans import analysis, clinical, patients, patterns, rooms, staff, survival
from wardbook.operators import approx as _approx
from wardbook.operators import consolidate as _consolidate
from wardbook.operators import contacts as _contacts
from wardbook.operators import daily as _daily
from wardbook.operators import history as _history
from wardbook.operators import households as _households
from wardbook.operators import risk as _risk
from wardbook.operators import integrity as _integrity
from wardbook.operators import load as _load
from wardbook.operators import names as _names
from wardbook.operators import research as _research
from wardbook.schema import Feeds, Hospital, read_feed
from wardbook.session import scratch_folder
from wardbook.sources import feeds as _feeds
from wardbook.sources import tables as _tables


def _db(spark: SparkSession, folder: str) -> Hospital:
    return Hospital.read(spark, folder)


# Rooms
def room_domain(spark: SparkSession, folder: str) -> DataFrame:
    return rooms.room_domain(_db(spark, folder))


def occupied_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return rooms.occupied_rooms(_db(spark, folder))


def unoccupied_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return rooms.unoccupied_rooms(_db(spark, folder))


def room_census(spark: SparkSession, folder: str) -> DataFrame:
    return rooms.room_census(_db(spark, folder))


def open_stay_aging(spark: SparkSession, folder: str) -> DataFrame:
    return rooms.open_stay_aging(_db(spark, folder))


def daily_census(spark: SparkSession, folder: str) -> DataFrame:
    return rooms.daily_census(_db(spark, folder))


def room_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return rooms.room_utilization(_db(spark, folder))


# Patients
def patient_directory(spark: SparkSession, folder: str) -> DataFrame:
    return patients.patient_directory(_db(spark, folder))


def patient_listing(spark: SparkSession, folder: str) -> DataFrame:
    return patients.patient_listing(_db(spark, folder))


def current_patients(spark: SparkSession, folder: str) -> DataFrame:
    return patients.current_patients(_db(spark, folder))


def discharged_between(spark: SparkSession, folder: str) -> DataFrame:
    return patients.discharged_between(_db(spark, folder))


def admitted_between(spark: SparkSession, folder: str) -> DataFrame:
    return patients.admitted_between(_db(spark, folder))


def patient_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return patients.patient_admissions(_db(spark, folder))


def patient_treatments(spark: SparkSession, folder: str) -> DataFrame:
    return patients.patient_treatments(_db(spark, folder))


def patient_distinct_treatments(spark: SparkSession, folder: str) -> DataFrame:
    return patients.patient_distinct_treatments(_db(spark, folder))


def treatments_by_stay(spark: SparkSession, folder: str) -> DataFrame:
    return patients.treatments_by_stay(_db(spark, folder))


def readmissions(spark: SparkSession, folder: str) -> DataFrame:
    return patients.readmissions(_db(spark, folder))


def completed_stays(spark: SparkSession, folder: str) -> DataFrame:
    return patients.completed_stays(_db(spark, folder))


def admission_counts(spark: SparkSession, folder: str) -> DataFrame:
    return patients.admission_counts(_db(spark, folder))


def admission_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return patients.admission_statistics(_db(spark, folder))


def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return patients.patient_timeline(_db(spark, folder))


def readmission_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return patients.readmission_episodes(_db(spark, folder))


def first_treatment_delay(spark: SparkSession, folder: str) -> DataFrame:
    return patients.first_treatment_delay(_db(spark, folder))


# Diagnoses and treatments
def diagnosis_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.diagnosis_frequency(_db(spark, folder))


def diagnosis_frequency_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.diagnosis_frequency_by_recency(_db(spark, folder))


def current_diagnosis_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.current_diagnosis_frequency(_db(spark, folder))


def current_treatment_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.current_treatment_frequency(_db(spark, folder))


def treatment_frequency_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.treatment_frequency_by_recency(_db(spark, folder))


def top_patient_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.top_patient_diagnoses(_db(spark, folder))


def treatment_parties(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.treatment_parties(_db(spark, folder))


def monthly_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.monthly_admissions(_db(spark, folder))


def length_of_stay_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.length_of_stay_by_diagnosis(_db(spark, folder))


def insurer_stay_mix(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.insurer_stay_mix(_db(spark, folder))


# Staff
def staff_directory(spark: SparkSession, folder: str) -> DataFrame:
    return staff.staff_directory(_db(spark, folder))


def frequent_admission_doctors(spark: SparkSession, folder: str) -> DataFrame:
    return staff.frequent_admission_doctors(_db(spark, folder))


def current_diagnosis_frequency_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.current_diagnosis_frequency_by_recency(_db(spark, folder))


def doctor_diagnoses_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    return staff.doctor_diagnoses_by_recency(_db(spark, folder))


def doctor_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return staff.doctor_diagnoses(_db(spark, folder))


def doctor_treatments(spark: SparkSession, folder: str) -> DataFrame:
    return staff.doctor_treatments(_db(spark, folder))


def doctor_treatments_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    return staff.doctor_treatments_by_recency(_db(spark, folder))


def staff_treating_all_patients(spark: SparkSession, folder: str) -> DataFrame:
    return staff.staff_treating_all_patients(_db(spark, folder))


def treating_staff(spark: SparkSession, folder: str) -> DataFrame:
    return staff.treating_staff(_db(spark, folder))


def unassigned_treating_doctors(spark: SparkSession, folder: str) -> DataFrame:
    return staff.unassigned_treating_doctors(_db(spark, folder))


def employee_monthly_workload(spark: SparkSession, folder: str) -> DataFrame:
    return staff.employee_monthly_workload(_db(spark, folder))


def readmission_rate_by_doctor(spark: SparkSession, folder: str) -> DataFrame:
    return staff.readmission_rate_by_doctor(_db(spark, folder))


# Feeds and loading ---------------------------------------------------------------


def _delivery(spark: SparkSession, folder: str) -> Feeds:
    return Feeds.read(spark, folder)


def parse_person_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _feeds.parse_person_feed(read_feed(spark, folder, "person_feed"))


def parse_assignment_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _feeds.parse_assignment_feed(read_feed(spark, folder, "assignment_feed"))


def parse_treatment_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _feeds.parse_treatment_feed(read_feed(spark, folder, "treatment_feed"))


def route_person_records(spark: SparkSession, folder: str) -> DataFrame:
    return _feeds.route_person_records(read_feed(spark, folder, "person_feed"))


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _feeds.assign_surrogate_keys(read_feed(spark, folder, "treatment_feed"))


def late_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _feeds.late_feed_lines(read_feed(spark, folder, "person_feed"), read_feed(spark, folder, "treatment_feed"))


def load_employees(spark: SparkSession, folder: str) -> DataFrame:
    return _load.DeliveryLoad(_delivery(spark, folder)).employees


def load_patients(spark: SparkSession, folder: str) -> DataFrame:
    return _load.DeliveryLoad(_delivery(spark, folder)).patients


def load_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return _load.DeliveryLoad(_delivery(spark, folder)).admissions


def load_emergency_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return _load.DeliveryLoad(_delivery(spark, folder)).emergency_contacts


def load_insurance(spark: SparkSession, folder: str) -> DataFrame:
    return _load.DeliveryLoad(_delivery(spark, folder)).insurance


def load_assigned_doctors(spark: SparkSession, folder: str) -> DataFrame:
    return _load.DeliveryLoad(_delivery(spark, folder)).assigned_doctors


def load_treatments(spark: SparkSession, folder: str) -> DataFrame:
    return _load.DeliveryLoad(_delivery(spark, folder)).treatments


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _load.DeliveryLoad(_delivery(spark, folder)).rejects


def resolve_lastnames(spark: SparkSession, folder: str) -> DataFrame:
    return _load.resolve_lastnames(_delivery(spark, folder), _db(spark, folder))


def name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return _load.name_conflicts(read_feed(spark, folder, "person_feed"), _db(spark, folder))


def full_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's delivery into fresh tables under the session's checkpoint folder."""
    target = scratch_folder(spark, "full-feed-load")
    return _load.full_feed_load(_delivery(spark, folder), _db(spark, folder).rooms, target)


def export_parquet_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the folder's eight tables to a fresh store under the checkpoint folder and read them back."""
    return _tables.export_parquet_tables(_db(spark, folder), scratch_folder(spark, "export"))


# Analysis tables -----------------------------------------------------------------
def stay_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.stay_fact_table(_db(spark, folder))


def diagnosis_treatment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.diagnosis_treatment_profile(_db(spark, folder))


def treatment_assignment_audit(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.treatment_assignment_audit(_db(spark, folder))


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return _feeds.delivery_completeness(*[read_feed(spark, folder, f) for f in ("person_feed", "assignment_feed", "treatment_feed")])


# Integrity -----------------------------------------------------------------------
def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _integrity.check_keys(_db(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _integrity.check_foreign_keys(_db(spark, folder))


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return _integrity.check_lengths(_db(spark, folder))


def duplicate_stays(spark: SparkSession, folder: str) -> DataFrame:
    return _integrity.duplicate_stays(_db(spark, folder))


def duplicate_treatments(spark: SparkSession, folder: str) -> DataFrame:
    return _integrity.duplicate_treatments(_db(spark, folder))


def overlapping_stays(spark: SparkSession, folder: str) -> DataFrame:
    return _integrity.overlapping_stays(_db(spark, folder))


def treatments_outside_stays(spark: SparkSession, folder: str) -> DataFrame:
    return _integrity.treatments_outside_stays(_db(spark, folder))


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean rows and quarantined rows (with reasons) per table; return keys and reasons of the latter."""
    return _integrity.quarantine_to(_db(spark, folder), scratch_folder(spark, "quarantine"))


def consolidate_stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean copies of the stored tables to a new folder; return the ids that others replace."""
    return _consolidate.consolidate_stored_records(_db(spark, folder), scratch_folder(spark, "consolidated"))


# Sketches, graphs and models -----------------------------------------------------


def approx_distinct_patients_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    return _approx.approx_distinct_patients_per_employee(_db(spark, folder))


def approx_treatment_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return _approx.approx_treatment_heavy_hitters(_db(spark, folder))


def approx_length_of_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return _approx.approx_length_of_stay_quantiles(_db(spark, folder))


def shared_contact_households(spark: SparkSession, folder: str) -> DataFrame:
    return _households.shared_contact_households(_db(spark, folder))


def readmission_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return _risk.readmission_risk_model(_db(spark, folder))


def readmission_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return _risk.readmission_model_evaluation(_db(spark, folder))


# Published reports ---------------------------------------------------------------
PUBLISHED = (
    rooms.occupied_rooms, rooms.unoccupied_rooms, rooms.room_census, patients.patient_directory, patients.current_patients,
    patients.discharged_between, patients.admitted_between, patients.patient_admissions, patients.patient_treatments,
    patients.readmissions, patients.admission_statistics, clinical.diagnosis_frequency, clinical.current_diagnosis_frequency,
    clinical.current_treatment_frequency, clinical.top_patient_diagnoses, clinical.treatment_parties, staff.staff_directory,
    staff.frequent_admission_doctors, staff.doctor_diagnoses, staff.doctor_treatments, staff.staff_treating_all_patients,
)


def refresh_report_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Write every standard report in full and publish it as ``report_NAME``; return the rows of each.

    Each run writes to a new folder and then points the views at it, so readers
    keep the last complete tables while a run is under way, and a repeated run
    replaces them.
    """
    db, root = _db(spark, folder), scratch_folder(spark, "reports")
    for report in PUBLISHED:
        report(db).write.parquet(f"{root}/{report.__name__}")
    rows = []
    for name in (report.__name__ for report in PUBLISHED):
        spark.sql(f"CREATE OR REPLACE VIEW report_{name} AS SELECT * FROM parquet.`{root}/{name}`")
        rows.append((name, spark.table(f"report_{name}").count()))
    return spark.createDataFrame(rows, "report string, n_rows bigint")


# Patterns over time ----------------------------------------------------------------


def suggest_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _names.suggest_name_matches(_delivery(spark, folder), _db(spark, folder))


def stay_length_survival(spark: SparkSession, folder: str) -> DataFrame:
    return survival.stay_length_survival(_db(spark, folder))


def patient_record_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history.patient_record_history(read_feed(spark, folder, "person_feed"))


def stay_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.stay_summary_cube(_db(spark, folder))


def treatments_given_together(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.treatments_given_together(_db(spark, folder))


def treatment_pathways(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.treatment_pathways(_db(spark, folder))


def treatment_surges(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.treatment_surges(_db(spark, folder))


def trace_room_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return _contacts.trace_room_contacts(_db(spark, folder))


# Copies and loads by day -------------------------------------------------------------


def export_research_copy(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write the research copy to a new folder. Without a secret each copy gets one of its own, which nobody keeps."""
    return _research.export_research_copy(_db(spark, folder), scratch_folder(spark, "research-copy"), secret or secrets.token_hex(32))


def load_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    return _daily.load_daily_files(_delivery(spark, folder), _db(spark, folder), scratch_folder(spark, "daily-load"))
