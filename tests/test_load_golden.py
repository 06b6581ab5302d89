"""Golden tests of the delivery loader on small invented feeds.

All names, phones and policies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, rows_of, same_multiset, sql_rows
from wardbook.functions.keys import number_in_order
from wardbook.operators import load
from wardbook.operators.load import DeliveryLoad
from wardbook.schema import FEED_SCHEMA, Feeds

from tests.golden_feeds import ASSIGN, F1, F2, PERSON, TREAT


@pytest.fixture()
def delivery(spark) -> Feeds:
    return Feeds(*(spark.createDataFrame(rows, FEED_SCHEMA) for rows in (PERSON, ASSIGN, TREAT)))


def test_employees_first_line_per_name_wins(delivery):
    got = rows_of(DeliveryLoad(delivery).employees.orderBy("employee_id"))
    assert got == [(1, "Ilse", "Varga", "doctor"), (2, "Nora", "Öst", "nurse")]


def test_patients_contacts_and_policies_from_first_accepted_line(delivery):
    d = DeliveryLoad(delivery)
    assert rows_of(d.patients.orderBy("patient_id")) == [
        (1, "Ada", "Quell", 4, 1, 1, 1),
        (2, "Cy", "Moss", 7, 2, 2, -1),  # the first line names an unknown doctor
        (3, "Eve", "Lund", 9, 3, 3, 1),
    ]
    assert rows_of(d.emergency_contacts.orderBy("emergency_contact_id")) == [
        (1, "Rob Quell", "+999 0000 000001"), (2, "Di Moss", "+999 0000 000002"), (3, "Al Lund", "+999 0000 000003")]
    assert rows_of(d.insurance.orderBy("insurance_id")) == [
        (1, "POL-1", "Acme Cover"), (2, "POL-2", "Acme Cover"), (3, "POL-3", "Acme Cover")]


def test_admissions_keep_returning_and_open_stays(delivery):
    got = rows_of(DeliveryLoad(delivery).admissions.orderBy("admit_id"))
    assert got == [
        (1, 1, "Asthma", dt.datetime(2031, 1, 1, 8), dt.datetime(2031, 1, 3, 10), 4, 1),
        (2, 1, "Asthma", dt.datetime(2031, 2, 1, 8), None, 5, 1),
        (3, 2, "Flu", dt.datetime(2031, 1, 5, 9), dt.datetime(2031, 1, 6, 9), 7, -1),
        (4, 3, "Asthma", dt.datetime(2032, 2, 29, 10), None, 9, 1),
    ]


def test_bridge_and_treatments(delivery):
    d = DeliveryLoad(delivery)
    assert sorted(rows_of(d.assigned_doctors)) == [(1, 1), (2, 2)]
    assert rows_of(d.treatments.orderBy("treatment_id")) == [
        (1, 1, 1, "Spirometry", "P", dt.datetime(2031, 1, 1, 9)),
        (2, 2, 2, "Oseltamivir", "M", dt.datetime(2031, 1, 5, 10)),
    ]


def test_every_non_blank_line_gets_exactly_one_reason_or_is_accepted(delivery):
    d = DeliveryLoad(delivery)
    reasons = {(r.feed_file, r.line_no): r.reason for r in d.rejects.collect()}
    assert len(reasons) == d.rejects.count()
    assert reasons == {
        (F1, 4): "duplicate", (F1, 5): "unknown_tag", (F1, 8): "name_conflict", (F2, 1): "duplicate",
        (F1, 10): "malformed", (F1, 11): "malformed", (F2, 2): "duplicate", (F2, 3): "malformed",
        (F2, 4): "too_long",
        ("site001/assign_20310101.txt", 2): "duplicate", ("site001/assign_20310101.txt", 3): "unknown_employee",
        ("site001/assign_20310101.txt", 4): "unknown_patient", ("site001/assign_20310101.txt", 5): "malformed",
        ("site001/treat_20310101.txt", 2): "duplicate", ("site001/treat_20310101.txt", 3): "malformed",
        ("site001/treat_20310101.txt", 4): "malformed", ("site001/treat_20310101.txt", 5): "malformed",
        ("site001/treat_20310101.txt", 7): "unknown_patient", ("site001/treat_20310101.txt", 8): "unknown_employee",
    }
    non_blank = len([p for p in PERSON if p[2].strip()]) + len(ASSIGN) + len(TREAT)
    accepted = (d.employees.count() + d.admissions.count() + 2 + d.treatments.count())
    assert accepted + len(reasons) == non_blank


def test_loader_agrees_with_sql_on_invented_feeds(spark, delivery, scratch):
    delivery.person.write.parquet(f"{scratch}/person_feed.parquet")
    delivery.assignment.write.parquet(f"{scratch}/assignment_feed.parquet")
    delivery.treatment.write.parquet(f"{scratch}/treatment_feed.parquet")
    spark.createDataFrame([(4,), (5,), (7,)], "room_number bigint").write.parquet(f"{scratch}/rooms.parquet")
    con = duck(scratch)
    d = DeliveryLoad(delivery)
    for df, sql in [(d.employees, load.LOAD_EMPLOYEES_SQL), (d.patients, load.LOAD_PATIENTS_SQL),
                    (d.admissions, load.LOAD_ADMISSIONS_SQL), (d.treatments, load.LOAD_TREATMENTS_SQL),
                    (d.assigned_doctors, load.LOAD_ASSIGNED_DOCTORS_SQL), (d.rejects, load.LOAD_REJECTS_SQL)]:
        cols, expected = sql_rows(con, sql)
        assert df.columns == cols
        assert same_multiset(rows_of(df), expected)


@pytest.mark.parametrize("partitions,bucket_rows", [(1, 1000), (3, 7), (13, 1)])
def test_numbering_does_not_depend_on_partitioning(spark, partitions, bucket_rows):
    rows = [(f"site{n % 5:03d}/treat_2031010{n % 3}.txt", n, f"line {n}") for n in range(1, 400)]
    df = spark.createDataFrame(rows, FEED_SCHEMA).repartition(partitions)
    got = number_in_order(df, ["feed_file", "line_no"], "seq", bucket_rows=bucket_rows)
    expected = sorted(rows, key=lambda r: (r[0], r[1]))
    assert [(r.feed_file, r.line_no) for r in got.orderBy("seq").collect()] == [(r[0], r[1]) for r in expected]
    assert [r.seq for r in got.orderBy("seq").collect()] == list(range(1, len(rows) + 1))


def test_hot_feed_file_is_spread_over_tasks(spark):
    """One file holding most lines still numbers correctly when cut into many buckets."""
    rows = [("site000/treat_20310101.txt", n, "x") for n in range(1, 3000)] + [("site001/a.txt", 1, "y")]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    got = number_in_order(df, ["feed_file", "line_no"], "seq", bucket_rows=100)
    per_line = {(r.feed_file, r.line_no): r.seq for r in got.collect()}
    assert per_line[("site000/treat_20310101.txt", 2999)] == 2999
    assert per_line[("site001/a.txt", 1)] == 3000
    assert got.select(F.countDistinct("seq")).first()[0] == 3000
