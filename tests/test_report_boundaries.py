"""Boundary rules of the reports, on hand-written rows. All people, rooms and dates are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from wardbook.operators.consolidate import consolidate_stored_records
from wardbook.plans import patients, rooms, staff
from wardbook.schema import TABLE_SCHEMAS, Hospital
from wardbook.sources.tables import read_table


def at(day: str, time: str = "08:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {time}")


EMPLOYEES = [(1, "Ilse", "Varga", "doctor"), (1, "Ilse", "Varga", "doctor"), (2, "Nora", "Öst", "nurse"), (3, "Jo", "Brandt", "doctor")]
PATIENTS = [(10, "Ada", "Quell", 1, 1, 1, 1), (11, "Cy", "Moss", 2, 2, 2, 3), (12, "Eve", "Lund", 3, 3, 3, 2), (13, "Bo", "QUÉLL", None, 4, 4, None)]
ADMISSIONS = [
    # Readmitted at once, after exactly 30 days, and after 30 days and a minute.
    (1, 10, "Asthma", at("2031-01-01"), at("2031-01-02"), 1, 1),
    (2, 10, "Asthma", at("2031-01-02"), at("2031-01-03"), 1, None),
    (3, 10, "Flu", at("2031-02-02"), at("2031-02-03"), 1, 1),
    (4, 10, "Flu", at("2031-03-05", "08:01"), at("2031-03-06"), 1, 1),
    # The same stay again under a new id changes nothing.
    (9, 10, "Flu", at("2031-03-05", "08:01"), at("2031-03-06"), 1, 1),
    # Four arrivals within exactly one year.
    (20, 11, "Burn", at("2030-03-01"), at("2030-03-02"), 2, 3),
    (21, 11, "Burn", at("2030-06-01"), at("2030-06-02"), 2, 3),
    (22, 11, "Burn", at("2030-09-01"), at("2030-09-02"), 2, 3),
    (23, 11, "Burn", at("2031-03-01"), None, 2, 3),
    # Four arrivals within one year and a minute; the second begins before the first ends.
    (30, 12, None, at("2030-03-01"), at("2030-04-02"), 3, 2),
    (31, 12, None, at("2030-04-01"), at("2030-06-02"), 3, 2),
    (32, 12, None, at("2030-09-01"), at("2030-09-02"), 3, 2),
    (33, 12, None, at("2031-03-01", "08:01"), None, 3, 2),
]
TREATMENTS = [
    (100, 10, 1, "Spirometry", "P", at("2031-01-02")),  # the moment one stay ends and the next begins
    (100, 10, 1, "Spirometry", "P", at("2031-01-02")),
    (101, 10, 1, "Oxygen", "M", at("2031-01-01", "07:59")),
    (102, 11, 2, "Dressing", "P", at("2031-05-01")),
    (103, 12, 2, "Dressing", "P", at("2031-05-01")),
    (104, 11, 3, "Dressing", "P", at("2031-05-01")),
]


@pytest.fixture(scope="module")
def hospital(spark) -> Hospital:
    rows = {"employees": EMPLOYEES, "patients": PATIENTS, "admissions": ADMISSIONS, "treatments": TREATMENTS,
            "rooms": [(1,), (2,), (3,), (4,)]}
    return Hospital(spark, None, {t: spark.createDataFrame(rows.get(t, []), s) for t, s in TABLE_SCHEMAS.items()})


def test_readmission_includes_day_thirty_and_the_moment_of_discharge(hospital):
    found = sorted(tuple(r) for r in patients.readmissions(hospital).collect())
    assert found == [(2, 10, "Ada", "Quell", "Asthma", None, None), (3, 10, "Ada", "Quell", "Flu", "Ilse", "Varga")]


def test_statistics_count_open_stays_and_negative_gaps(hospital):
    rows = {r.patient_id: tuple(r)[1:] for r in patients.admission_statistics(hospital).collect()}
    day = 86400
    assert set(rows) == {10, 11, 12}
    assert rows[10][0] == 4 and rows[10][2:4] == (30 * day + 60, 0)
    assert rows[11] == (4, day, 180 * day, 91 * day, pytest.approx((91 + 91 + 180) * day / 3))
    assert rows[12][0] == 4 and rows[12][3] == -day


def test_a_treatment_between_two_stays_belongs_to_the_later(hospital):
    rows = [tuple(r) for r in patients.patient_treatments(hospital, patient=10).collect()]
    assert rows == [(2, at("2031-01-02"), 100, "Spirometry", at("2031-01-02")),
                    (None, None, 101, "Oxygen", at("2031-01-01", "07:59"))]


def test_patients_and_doctors_are_chosen_by_name_without_case_or_accents(hospital):
    assert {r.admit_id for r in patients.patient_admissions(hospital, patient="quell").collect()} == {1, 2, 3, 4}
    assert [tuple(r) for r in staff.doctor_treatments(hospital, doctor="OST").collect()] == [("Dressing", 2)]


def test_four_arrivals_must_fit_in_one_year(hospital):
    assert [tuple(r) for r in staff.frequent_admission_doctors(hospital).collect()] == [(1, "Ilse", "Varga"), (3, "Jo", "Brandt")]


def test_only_staff_who_treated_every_admitted_patient(hospital):
    assert [tuple(r) for r in staff.staff_treating_all_patients(hospital).collect()] == [(2, "Nora", "Öst")]


def test_rooms_without_an_open_stay_are_free(hospital):
    assert sorted(r.room_number for r in rooms.unoccupied_rooms(hospital).collect()) == [1, 4]


def test_merged_people_bring_their_stays_together(spark, hospital, scratch):
    people = [(20, "ILSE", " várga", "doctor"), (21, None, "Varga", "doctor")]
    again = [(14, "ada", "QUELL", 1, 9, 9, 20)]
    stays = [(40, 14, "Asthma", at("2031-01-01"), at("2031-01-02"), 1, 20), (41, 14, "Asthma", at("2031-07-01"), None, 1, 20)]
    given = [(110, 14, 20, " spirometry", "P", at("2031-01-02")), (111, 14, 20, " Spirometry", "p ", at("2031-01-02"))]
    added = {"employees": people, "patients": again, "admissions": stays, "treatments": given, "assigned_doctors": [(14, 20), (10, 1)]}
    tables = {t: hospital.table(t).unionByName(spark.createDataFrame(rows, TABLE_SCHEMAS[t])) for t, rows in added.items()}
    gone = consolidate_stored_records(Hospital(spark, None, tables), f"{scratch}/clean")
    assert sorted(map(tuple, gone.collect())) == [
        ("admissions", 9, 4), ("admissions", 40, 1), ("employees", 20, 1), ("patients", 14, 10), ("treatments", 111, 100)]
    clean = {t: read_table(spark, f"{scratch}/clean", t) for t in added}
    assert [tuple(r) for r in clean["assigned_doctors"].collect()] == [(10, 1)]
    assert [(r.patient_id, r.employee_id) for r in clean["admissions"].where("admit_id = 41").collect()] == [(10, 1)]
    assert clean["employees"].count() == 4
    assert consolidate_stored_records(Hospital(spark, None, clean), f"{scratch}/again").count() == 0
