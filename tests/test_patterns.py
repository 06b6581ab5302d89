"""Treatment patterns, record periods and the summary cube against brute force, planted cases and exact SQL."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, product
from statistics import fmean, pstdev

import numpy as np
import pytest

from tests.golden_feeds import F1, F2
from tests.helpers import duck, rows_of, same_multiset, sql_rows
from wardbook import jobs
from wardbook.operators.history import patient_record_history
from wardbook.plans import patterns
from wardbook.plans.analysis import STAY_SUMMARY_CUBE_SQL
from wardbook.schema import ADMISSIONS, FEED_SCHEMA, TREATMENTS, Hospital

START = datetime(2031, 1, 1)
#: Invented treatments of eight stays as (hour, name); the last two stays have none.
CARE = [
    [(1, "A"), (2, "B"), (3, "A"), (4, "C")],
    [(1, "A"), (1, "B"), (2, "C")],
    [(1, "B"), (2, "A"), (3, "A")],
    [(1, "A "), (2, "A"), (3, "B"), (3, "C")],
    [(5, "C"), (6, "a"), (7, "B")],
    [(1, "A"), (2, "C"), (3, "B")],
    [], [],
]


@pytest.fixture(scope="module")
def cared_for(spark) -> Hospital:
    stays = [(i, i, "Flu", START, START + timedelta(days=1), 1, 1) for i in range(len(CARE))]
    given = [(i, 1, name, "M", START + timedelta(hours=hour)) for i, care in enumerate(CARE) for hour, name in care]
    given.append((0, 1, "B", "M", START + timedelta(days=9)))  # outside the stay
    rows = [(n, *row) for n, row in enumerate(given + given[:5])]  # some were loaded twice
    return Hospital(spark, tables={"admissions": spark.createDataFrame(stays + stays[:2], ADMISSIONS),
                                   "treatments": spark.createDataFrame(rows, TREATMENTS)})


@pytest.mark.parametrize("share", [0.25, 0.375, 0.5])
def test_combinations_equal_brute_force(cared_for, share):
    held = [{name.strip() for _, name in care} for care in CARE]
    names = sorted(set().union(*held))
    having = {c: sum(set(c) <= stay for stay in held) for n in range(1, 5) for c in combinations(names, n)}
    expected = {}
    for c, stays in having.items():
        for name in c if len(c) > 1 and stays / len(CARE) >= share else ():
            given = tuple(x for x in c if x != name)
            expected[given, name] = (stays, stays / having[given], stays / having[given] / (having[name,] / len(CARE)))
    found = {(tuple(r.given), r.treatment_name): (r.stays, r.confidence, r.lift)
             for r in patterns.treatments_given_together(cared_for, share).collect()}
    assert expected and found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_combinations_of_more_names_than_a_word_has_bits(spark):
    """Invented stays: a few of 130 names, from all parts of their order, are given in the same two of four."""
    groups = [range(0, 130, 65), range(62, 66), range(127, 130)]
    stays = [(i, i, "Flu", START, None, 1, 1) for i in range(4)]
    given = [(i, 1, f"N{n:03}", "M", START + timedelta(hours=n)) for n in range(130) for i in ((0, 1) if any(n in g for g in groups) else (2,))]
    tables = {"admissions": spark.createDataFrame(stays, ADMISSIONS),
              "treatments": spark.createDataFrame([(n, *row) for n, row in enumerate(given + given[-130:])], TREATMENTS)}
    found = patterns.treatments_given_together(Hospital(spark, tables=tables), 0.5).collect()
    names = {f"N{n:03}" for g in groups for n in g}
    sets = {frozenset([*r.given, r.treatment_name]) for r in found}
    assert len(sets) == 2 ** len(names) - len(names) - 1 and set().union(*sets) == names
    assert all((r.stays, r.confidence, r.lift) == (2, 1, 2) for r in found)
    nobody = Hospital(spark, tables=tables | {"admissions": spark.createDataFrame([], ADMISSIONS)})
    assert patterns.treatments_given_together(nobody).count() == 0


@pytest.mark.parametrize("share", [0.25, 0.5])
def test_pathways_equal_brute_force(cared_for, share):
    followed = Counter()
    for care in CARE:
        moments = [[n.strip() for h, n in care if h == hour] for hour in sorted({h for h, _ in care})]
        followed.update({p for n in range(2, len(moments) + 1) for chosen in combinations(moments, n) for p in product(*chosen)})
    expected = {p: n for p, n in followed.items() if n / len(CARE) >= share}
    found = patterns.treatment_pathways(cared_for, share).collect()
    assert expected and {tuple(r.pathway): r.stays for r in found} == expected and len(found) == len(expected)
    assert all(r.share == r.stays / len(CARE) for r in found)


def test_simultaneous_treatments_add_no_work_to_pathways(spark):
    """Invented stays with 40 treatments at one time, whose 2 ** 40 sets are frequent, and one treatment before and after."""
    stays = [(i, i, "Flu", START, None, 1, 1) for i in range(3)]
    care = [(1, "First"), *[(2, f"N{n:02}") for n in range(40)], (3, "Last")]
    given = [(i, 1, name, "M", START + timedelta(hours=hour)) for i in range(3) for hour, name in care]
    db = Hospital(spark, tables={"admissions": spark.createDataFrame(stays, ADMISSIONS),
                                 "treatments": spark.createDataFrame([(n, *row) for n, row in enumerate(given)], TREATMENTS)})
    found = {tuple(r.pathway) for r in patterns.treatment_pathways(db, 0.9).collect()}
    middle = {name for hour, name in care if hour == 2}
    assert found == {("First", "Last")} | {p for m in middle for p in (("First", m), (m, "Last"), ("First", m, "Last"))}


def slow_surges(counts: list[int]) -> list[tuple[int, int, int, int]]:
    level, run, found = 0.0, [], []
    for day in range(28, len(counts) + 1):
        if day < len(counts):
            before = counts[day - 28:day]
            level = round(max(0.0, level + (counts[day] - fmean(before)) / max(pstdev(before), 1) - 0.5), 9)
        if day < len(counts) and level > 0:
            run.append((day, level))
            continue
        if run and max(s for _, s in run) >= 5:
            peak = max(run, key=lambda x: (x[1], -x[0]))[0]
            found.append((run[0][0], next(d for d, s in run if s >= 5), peak, sum(counts[run[0][0]:peak + 1])))
        run = []
    return found


def test_surges_equal_brute_force():
    rng = np.random.default_rng(5)
    total = 0
    for days in [29, 30, 60, 400, 400]:
        counts = rng.poisson(4, days)
        counts[days * 2 // 3:days * 2 // 3 + 6] += 9
        counts[-1] += 40
        found = list(patterns.find_surges(counts))
        assert found == slow_surges(counts.tolist())
        total += len(found)
    assert total > 5
    assert list(patterns.find_surges(np.full(100, 7))) == []


def test_planted_surge_and_flat_counts(spark):
    """Made-up treatments: one name twice a day throughout, one once a day but six times on three days."""
    rows = [(day, name, i) for day in range(60) for name, n in (("Flat", 2), (" Surging", 6 if 40 <= day < 43 else 1)) for i in range(n)]
    table = [(i, p, 1, name, "M", START + timedelta(days=day, hours=3)) for i, (day, name, p) in enumerate(rows)]
    table += [(i + 1000, *row[1:]) for i, row in enumerate(table)]
    db = Hospital(spark, tables={"treatments": spark.createDataFrame(table, TREATMENTS)})
    found = patterns.treatment_surges(db).collect()
    day = lambda n: date(2031, 1, 1) + timedelta(days=n)
    assert [tuple(r)[:4] for r in found] == [("Surging", day(40), day(41), day(42))] and found[0].treatments == 18
    nothing = Hospital(spark, tables={"treatments": spark.createDataFrame([], TREATMENTS)})
    assert patterns.treatment_surges(nothing).count() == 0


def test_periods_of_unchanged_records(spark):
    """Invented stays over three months: a room kept, changed and returned to, and a doctor spelt in two ways."""
    stay = lambda first, room, doctor, when: f"P, {first}, Moss, {room}, Di Moss, +999 0000 000002, POL-2, Acme Cover, {doctor}, Flu, {when}, null"
    lines = [(F1, 1, stay("Cy", 7, "Öst", "2031-1-5 09:00")), (F1, 2, stay("Cy", 7, "ost", "2031-1-9 09:00")),
             (F1, 3, stay("Cy", 7, "OST", "2031-2-2 09:00")), (F1, 4, stay("Cy", 8, "Öst", "2031-2-3 09:00")),
             (F1, 5, stay("Al", 9, "Öst", "2031-2-4 09:00")), (F2, 1, stay("Cy", 7, "Ost", "2031-3-1 09:00")),
             (F2, 2, stay("Cy", 6, "Ost", "2031-3-1 09:00"))]
    found = patient_record_history(spark.createDataFrame(lines, FEED_SCHEMA)).orderBy("valid_from").collect()
    at = lambda month, day: datetime(2031, month, day, 9)
    assert [(r.valid_from, r.valid_to, r.room_number, r.doctor_lastname, r.stays) for r in found] == [
        (at(1, 5), at(2, 3), 7, "Öst", 3), (at(2, 3), at(3, 1), 8, "Öst", 1), (at(3, 1), None, 7, "Ost", 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_periods_cover_all_stays(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    periods = jobs.patient_record_history(spark, folder).collect()
    assert sum(r.stays for r in periods) == jobs.load_admissions(spark, folder).count()
    assert all(r.valid_to is None or r.valid_from < r.valid_to for r in periods)
    assert Counter(r.patient_id for r in periods if r.valid_to is None) == dict.fromkeys({r.patient_id for r in periods}, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cube_matches_exact_counts(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    cube = jobs.stay_summary_cube(spark, folder)
    columns, expected = sql_rows(duck(folder), STAY_SUMMARY_CUBE_SQL)
    assert cube.columns == columns
    at = columns.index("patients")
    found = rows_of(cube)
    without = lambda rows: [row[:at] + row[at + 1:] for row in rows]
    assert same_multiset(without(found), without(expected))
    exact = {row[:at]: row[at] for row in expected}
    assert all(abs(row[at] - exact[row[:at]]) <= max(1, 0.05 * exact[row[:at]]) for row in found)
