"""Interval operators against brute force on invented stays, including month-spanning and open stays."""

from __future__ import annotations

import datetime as dt
import random

from wardbook.operators.intervals import assign_to_stays, overlapping_pairs

BASE = dt.datetime(2030, 12, 20)


def _stays(seed: int):
    rnd = random.Random(seed)
    rows, admit = [], 0
    for patient in range(1, 25):
        for _ in range(rnd.randint(0, 6)):
            admit += 1
            start = BASE + dt.timedelta(minutes=rnd.randint(0, 200 * 24 * 60))
            kind = rnd.random()
            if kind < 0.15:
                end = None
            elif kind < 0.25:
                end = start + dt.timedelta(days=rnd.randint(40, 120))  # spans several months
            elif kind < 0.3:
                end = start  # zero length
            else:
                end = start + dt.timedelta(minutes=rnd.randint(1, 20 * 24 * 60))
            rows.append((admit, patient, start, end))
    return rows


def _events(seed: int, stays):
    rnd = random.Random(seed + 1)
    rows = []
    for i in range(1, 600):
        patient = rnd.randint(1, 26)
        mine = [s for s in stays if s[1] == patient]
        if mine and rnd.random() < 0.3:
            s = rnd.choice(mine)
            t = rnd.choice([s[2], s[3] or s[2]])  # exactly on a boundary
        else:
            t = BASE + dt.timedelta(minutes=rnd.randint(0, 230 * 24 * 60))
        rows.append((i, patient, t))
    return rows


def test_assign_to_stays_matches_brute_force(spark):
    for seed in range(3):
        stays = _stays(seed)
        events = _events(seed, stays)
        sdf = spark.createDataFrame(stays, "admit_id bigint, patient_id bigint, arrival_date timestamp_ntz, "
                                           "discharge_date timestamp_ntz")
        edf = spark.createDataFrame(events, "event_id bigint, patient_id bigint, t timestamp_ntz")
        got = {r.event_id: r.admit_id for r in assign_to_stays(edf, sdf, "event_id", "t").collect()}
        for eid, pid, t in events:
            holders = [s for s in stays if s[1] == pid and s[2] <= t and (s[3] is None or t <= s[3])]
            best = max(holders, key=lambda s: (s[2], s[0]))[0] if holders else None
            assert got[eid] == best, (seed, eid)


def test_events_are_neither_sorted_nor_multiplied_to_find_their_stay(spark):
    stays = spark.createDataFrame(_stays(1), "admit_id bigint, patient_id bigint, arrival_date timestamp_ntz, discharge_date timestamp_ntz")
    events = spark.createDataFrame([(*e, "note") for e in _events(1, _stays(1))], "event_id bigint, patient_id bigint, t timestamp_ntz, name string")
    twice = assign_to_stays(events.union(events), stays, "event_id", "t", ["name"])
    assert twice.count() == events.count()
    plan = twice._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_overlapping_pairs_matches_brute_force(spark):
    for seed in range(3):
        stays = [s for s in _stays(seed) if s[3] is None or s[3] >= s[2]]
        sdf = spark.createDataFrame(stays, "admit_id bigint, patient_id bigint, arrival_date timestamp_ntz, "
                                           "discharge_date timestamp_ntz")
        got = sorted(tuple(r) for r in overlapping_pairs(sdf).collect())
        expected = []
        for a in stays:
            for b in stays:
                if a[1] == b[1] and a[0] < b[0]:
                    a_end = a[3] or dt.datetime.max
                    b_end = b[3] or dt.datetime.max
                    if a[2] < b_end and b[2] < a_end:
                        expected.append((a[1], a[0], b[0]))
        assert got == sorted(expected), seed


def test_neighbours_and_running_totals_match_brute_force(spark):
    from pyspark.sql import functions as F

    from wardbook.functions.stays import running_total_by_patient, with_neighbours

    stays = _stays(7) + [(900 + i, 99, BASE + dt.timedelta(days=i // 3, hours=i), None) for i in range(40)]
    sdf = spark.createDataFrame(stays, "admit_id bigint, patient_id bigint, arrival_date timestamp_ntz, "
                                       "discharge_date timestamp_ntz")
    got = {r.admit_id: r for r in running_total_by_patient(with_neighbours(sdf), F.lit(1), "n").collect()}
    by_patient = {}
    for s in stays:
        by_patient.setdefault(s[1], []).append(s)
    for mine in by_patient.values():
        mine.sort(key=lambda s: (s[2], s[0]))
        for i, s in enumerate(mine):
            row = got[s[0]]
            assert row.prev_discharge == (mine[i - 1][3] if i else None)
            assert row.next_arrival == (mine[i + 1][2] if i + 1 < len(mine) else None)
            assert row.n == i + 1


def test_k_stays_within_a_year_matches_brute_force(spark):
    from wardbook.plans.staff import qualifying_patients

    rnd = random.Random(3)
    rows, admit = [], 0
    for patient in range(1, 60):
        t = dt.datetime(2030, 1, 1) + dt.timedelta(days=rnd.randint(0, 30))
        for _ in range(rnd.randint(1, 9)):
            admit += 1
            rows.append((admit, patient, t))
            t += dt.timedelta(days=rnd.choice([1, 20, 40, 90, 130, 200, 365, 366]), minutes=rnd.randint(0, 90))
    rows.append((10_000, 500, dt.datetime(2032, 2, 29, 10)))  # leap day: one year later is 2033-02-28
    rows.append((10_001, 500, dt.datetime(2033, 2, 28, 10)))
    df = spark.createDataFrame(rows, "admit_id bigint, patient_id bigint, arrival_date timestamp_ntz")
    for k in (1, 2, 3, 4):
        got = {r.patient_id for r in qualifying_patients(df, k).collect()}
        expected = set()
        for p in {r[1] for r in rows}:
            times = sorted(r[2] for r in rows if r[1] == p)
            for i in range(len(times) - k + 1):
                start = times[i]
                try:
                    limit = start.replace(year=start.year + 1)
                except ValueError:
                    limit = start.replace(year=start.year + 1, day=28)
                if times[i + k - 1] <= limit:
                    expected.add(p)
        assert got == expected, k
