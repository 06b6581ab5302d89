"""Lines that name people not yet known wait for them. All people and lines are made up."""

from __future__ import annotations

from datetime import date

from wardbook.operators.daily import load_daily_files
from wardbook.schema import FEED_SCHEMA, TABLE_SCHEMAS, Feeds, Hospital

STAY = "P, Al, {}, 5, Cy Alm, +999 0000 000001, POL-1, Acme Cover, Nobody, Flu, 2031-01-01 08:00, null"
PERSON = [("a/person_20310102.txt", 1, STAY.format("Alm")), ("b/person_20310104.txt", 1, "D, Bo, Berg,,,,,,,,,,"),
          ("b/person_20310105.txt", 1, STAY.format("ALM")), ("upload.txt", 1, STAY.format("Moss")),
          ("a/person_20310101.txt", 1, "P, Al, Alm, 5, broken")]
ASSIGN = [("a/assign_20310101.txt", 1, "Älm, Berg"), ("a/assign_20310101.txt", 2, "Alm, Öst"), ("a/assign_20310101.txt", 3, "Quell, Ost"),
          ("a/assign_20310101.txt", 4, "Moss, Ost"), ("a/assign_20310106.txt", 1, "alm, BERG "), ("a/assign_20310106.txt", 2, "Alm"),
          ("upload.txt", 1, "Quell, Ost")]
TREAT = [("b/treat_20310103.txt", 1, "Quell, Berg, P, X, 2031-01-01 10:05"), ("b/treat_20310103.txt", 2, "Quell, Berg, P, X, 2031-01-01 10:05")]


def frame(spark, table: str, *rows):
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS[table])


def test_lines_wait_for_the_people_they_name(spark, scratch):
    tables = {t: frame(spark, t) for t in TABLE_SCHEMAS}
    tables["patients"] = frame(spark, "patients", (40, "Ada", "QUELL", 3, 40, 40, 7))
    tables["employees"] = frame(spark, "employees", (7, "Nora", "Ost", "nurse"))
    feeds = Feeds(*(spark.createDataFrame(rows, FEED_SCHEMA) for rows in (PERSON, ASSIGN, TREAT)))
    found = {(r.feed, r.file_day.day, r.line_no): (r.loaded_day, r.waited_days)
             for r in load_daily_files(feeds, Hospital(spark, None, tables), scratch + "/run").collect()}
    january = lambda d: date(2031, 1, d)
    assert found == {
        ("assignment", 1, 1): (january(4), 3), ("assignment", 1, 2): (january(2), 1), ("assignment", 1, 3): (january(1), 0),
        ("assignment", 1, 4): (None, None), ("assignment", 6, 1): (january(6), 0),
        ("treatment", 3, 1): (january(4), 1), ("treatment", 3, 2): (january(4), 1)}
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{scratch}/run/{name}").collect()]
    assert sorted(read("assigned_doctors")) == [(40, 7, january(1)), (41, 7, january(2)), (41, 8, january(4))]
    assert [(*r[:4], r[-1]) for r in read("treatments")] == [(40, 8, "P", "X", january(4))]
    assert len(read("waiting")) == 1
