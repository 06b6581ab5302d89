"""Stay survival against a curve worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from wardbook.plans.survival import stay_length_survival
from wardbook.schema import ADMISSIONS, Hospital

START = datetime(2031, 9, 1, 8)


def test_open_stays_leave_without_a_discharge(spark):
    """Lengths 2, 3 (open), 5, 5 and 9 days: 4/5 remain after day 2, then 1/3 of those after day 5, then none."""
    as_of = START + timedelta(days=10)
    stays = [(0, 2), (7, None), (0, 5), (1, 5), (0, 9)]
    rows = [(i, i, " Flu\t", START + timedelta(days=first), None if days is None else START + timedelta(days=first + days, hours=3), 1, 1)
            for i, (first, days) in enumerate(stays)]
    rows += [
        rows[0],  # a stay loaded twice
        (90, 0, "Flu", rows[0][3], None, 1, 1),  # the same stay under a later number
        (91, 91, "Flu", as_of + timedelta(days=1), None, 1, 1),  # not yet begun
        (92, 92, "Flu", START, START - timedelta(days=1), 1, 1),  # ends before it starts
        (93, 93, " ", START, as_of, 1, 1), (94, 94, None, START, as_of, 1, 1),
        (95, 95, "Burns", START, as_of + timedelta(days=1), 1, 1),  # still open at the time of the report
    ]
    db = Hospital(spark, tables={"admissions": spark.createDataFrame(rows, ADMISSIONS)})
    found = stay_length_survival(db, as_of=str(as_of)).orderBy("day").collect()
    assert [tuple(r)[:4] for r in found] == [("Flu", 2, 5, 1), ("Flu", 5, 3, 2), ("Flu", 9, 1, 1)]
    assert [r.still_in for r in found] == pytest.approx([4 / 5, 4 / 15, 0])
