"""Contact tracing on an outbreak worked out by hand. All stays are made up."""

from __future__ import annotations

from datetime import datetime

from wardbook.operators.contacts import trace_room_contacts
from wardbook.schema import ADMISSIONS, Hospital


def day(number: int, hour: int = 8) -> datetime:
    return datetime(2030, 3, number, hour)


STAYS = [  # patient, diagnosis, arrival, discharge, room
    (1, " GASTROenteritis\t", day(3), day(6), 1),
    (2, "Flu", day(1), day(5), 1),  # there before the ill one
    (3, "Flu", day(5), day(8), 1),  # touches 2, meets 1
    (4, "Flu", day(7), day(9), 1),  # meets 3 only
    (5, "Flu", day(9), day(10), 1),  # arrives as 4 leaves
    (6, "Flu", day(1), day(2), 1),  # left too early
    (4, "Flu", day(20), None, 2),  # carries it to another room
    (7, "Flu", day(1), None, 2), (8, None, day(1), day(20), 2),  # 8 leaves as 4 arrives
    (9, "Flu", day(21), day(21), 2),  # no length
    (10, "gastroenteritis", day(4), day(4), None),  # exposed, but meets nobody
    (11, "Flu", day(4), day(3), 1),  # ends before it starts
    (12, "gastroenteritis", datetime(2031, 1, 1), None, 2),  # at the end of the period
    (13, "Flu", datetime(2031, 1, 2), None, 2),
]


def test_exposure_spreads_forward_in_time_only(spark):
    rows = [(i, p, text, a, d, room, 1) for i, (p, text, a, d, room) in enumerate(STAYS)]
    rows += [rows[0], (90, *rows[0][1:])]  # one stay stored three times
    db = Hospital(spark, tables={"admissions": spark.createDataFrame(rows, ADMISSIONS)})
    found = {r.patient_id: (r.exposed_at, r.index_case) for r in trace_room_contacts(db).collect()}
    assert found == {1: (day(3), True), 2: (day(3), False), 3: (day(5), False), 4: (day(7), False), 7: (day(20), False), 10: (day(4), True)}
    later = {r.patient_id: r.exposed_at for r in trace_room_contacts(db, end="2031-02-01 00:00").collect()}
    assert {p: later[p] for p in found} == {p: at for p, (at, _) in found.items()} and later.keys() - found.keys() == {12, 13}
    assert trace_room_contacts(db, diagnosis="Burns").count() == 0
