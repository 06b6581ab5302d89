"""Reading delivery files, matching names and finding late lines, on small invented feeds."""

from __future__ import annotations

import os

import pytest

from tests.helpers import rows_of
from wardbook.operators.load import name_conflicts, resolve_lastnames
from wardbook.schema import FEED_SCHEMA, TABLE_SCHEMAS, Feeds, Hospital
from wardbook.sources.feeds import late_feed_lines, read_feed_text, scan_feed_files


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_every_line_keeps_its_number_however_files_are_cut(spark, scratch, small_splits):
    long_file = [f" line {i} é" if i % 7 else "" for i in range(1, 400)]
    _write(f"{scratch}/in/site001/person_20310101.txt", "".join(line + "\n" for line in long_file))
    _write(f"{scratch}/in/site 2+3%/mixed.txt", "a\r\nb\rc\n\r\n d ")
    _write(f"{scratch}/in/site 2+3%/empty.txt", "")
    assert spark.read.text(f"{scratch}/in/site001").rdd.getNumPartitions() > 10
    lines = read_feed_text(spark, f"{scratch}/in")
    expected = [("site001/person_20310101.txt", i, line) for i, line in enumerate(long_file, 1)]
    expected += [("site 2+3%/mixed.txt", i, line) for i, line in enumerate(["a", "b", "c", "", " d "], 1)]
    assert sorted(rows_of(lines)) == sorted(expected)


def test_a_delivery_of_files_is_read_feed_by_feed(spark, scratch):
    for feed in ("person", "assignment", "treatment"):
        _write(f"{scratch}/{feed}/site001/{feed}.txt", f"{feed} line\n")
    assert sorted(rows_of(scan_feed_files(spark, f"file://{scratch}/"))) == [
        (feed, f"site001/{feed}.txt", 1, f"{feed} line") for feed in ("assignment", "person", "treatment")]


# Made-up people. "Öst" is stored three times, once in capitals without the accent.
PATIENTS = [(9, "Nora", "Öst", None, 9, 9, -1), (4, " nora\t", "OST", None, 4, 4, -1), (7, "Ada", "Quell", None, 7, 7, -1)]
EMPLOYEES = [(3, "Ilse", "Varga", "doctor"), (2, "Bo", "öst ", "nurse")]


@pytest.fixture()
def stored(spark) -> Hospital:
    return Hospital(spark, None, {"patients": spark.createDataFrame(PATIENTS, TABLE_SCHEMAS["patients"]),
                                  "employees": spark.createDataFrame(EMPLOYEES, TABLE_SCHEMAS["employees"])})


def test_last_names_resolve_to_the_lowest_id_ignoring_case_and_accents(spark, stored):
    stay = "P, Nora, ost, 4, Al Ost, +999 0000 000001, POL-1, Acme Cover, VARGA, Flu, 2031-1-1 08:00, null"
    person = spark.createDataFrame([("p", 1, stay), ("p", 2, "D, Ilse, Nobody,,,,,,,,,,")], FEED_SCHEMA)
    assignment = spark.createDataFrame([("a", 1, "Ghost, Öst")], FEED_SCHEMA)
    treatment = spark.createDataFrame([("t", 1, "quéll, Quell, P, Spirometry, 2031-01-01 09:00")], FEED_SCHEMA)
    got = {(r.feed, r.line_no, r.role, r.lastname): r.resolved_id
           for r in resolve_lastnames(Feeds(person, assignment, treatment), stored).collect()}
    assert got == {
        ("person", 1, "patient", "ost"): 4, ("person", 1, "employee", "VARGA"): 3, ("person", 2, "employee", "Nobody"): None,
        ("assignment", 1, "patient", "Ghost"): None, ("assignment", 1, "employee", "Öst"): 2,
        ("treatment", 1, "patient", "quéll"): 7, ("treatment", 1, "employee", "Quell"): None}


def test_name_conflicts_compare_with_the_patient_of_the_lowest_id(spark, stored):
    line = "P, {}, {}, 4, Al Ost, +999 0000 000001, POL-1, Acme Cover, Varga, Flu, 2031-1-1 08:00, null"
    feed = spark.createDataFrame([("p", 1, line.format("NORA", "ost")), ("p", 2, line.format("Nina", "Öst")),
                                  ("p", 3, line.format("Nina", "Unknown")), ("p", 4, line.format("Bea", "QUELL"))], FEED_SCHEMA)
    assert sorted(rows_of(name_conflicts(feed, stored))) == [("p", 2, 4, "Nina", "nora"), ("p", 4, 7, "Bea", "Ada")]


def test_files_without_a_day_in_their_name_are_not_late(spark):
    line = "Quell, Varga, P, Spirometry, 2031-01-01 09:00"
    treatment = spark.createDataFrame([("upload.txt", 1, line), ("site001/treat_99999999.txt", 1, line),
                                       ("site001/treat_20310102.txt", 1, line), ("site001/treat_20310105.txt", 1, line)], FEED_SCHEMA)
    late = late_feed_lines(treatment.limit(0), treatment)
    assert [(r.feed_file, r.lateness_days) for r in late.collect()] == [("site001/treat_20310105.txt", 4)]
