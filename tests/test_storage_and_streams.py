"""Parquet round trips, the incremental merge and the streaming loads on the invented delivery."""

from __future__ import annotations

import os
import time
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.golden_feeds import ASSIGN, PERSON, TREAT
from tests.helpers import rows_of, same_multiset
from wardbook import jobs
from wardbook.operators.integrity import QUARANTINED_TABLES, quarantine_to
from wardbook.operators import load
from wardbook.operators.load import DeliveryLoad, incremental_load
from wardbook.schema import FEED_SCHEMA, TABLE_SCHEMAS, Feeds, Hospital
from wardbook.sources.tables import export_parquet_tables, read_store, read_table, same_rows, write_table
from wardbook.sources import tables
from wardbook.streaming import feeds as streams

EXPECTED_FIRST_RUN = {"employees": 2, "patients": 3, "emergency_contacts": 3, "insurance": 3, "admissions": 4,
                      "assigned_doctors": 2, "treatments": 2}


@pytest.fixture()
def delivery(spark) -> Feeds:
    return Feeds(*(spark.createDataFrame(rows, FEED_SCHEMA) for rows in (PERSON, ASSIGN, TREAT)))


def test_export_round_trip_keeps_every_row(spark, data_dir, scratch):
    db = Hospital.read(spark, os.path.join(data_dir, "odd"))
    counts = {r.table_name: (r.rows_in, r.rows_out) for r in export_parquet_tables(db, scratch).collect()}
    assert set(counts) == set(TABLE_SCHEMAS)
    assert all(a == b for a, b in counts.values())
    for table in TABLE_SCHEMAS:
        back = read_table(spark, scratch, table)
        assert back.schema == TABLE_SCHEMAS[table]
        assert same_rows(db.table(table), back).count() == 0


def test_incremental_load_adds_once_then_nothing(spark, delivery, scratch):
    first = {r.table_name: r.n_added for r in incremental_load(delivery, scratch).collect()}
    assert first == EXPECTED_FIRST_RUN
    second = {r.table_name: r.n_added for r in incremental_load(delivery, scratch).collect()}
    assert second == {t: 0 for t in EXPECTED_FIRST_RUN}
    full = DeliveryLoad(delivery)
    store = read_store(spark, scratch)
    for table, df in full.tables().items():
        assert same_rows(df, store.table(table)).count() == 0, table


def test_restart_after_a_partial_run_converges(spark, delivery, scratch):
    partial = DeliveryLoad(delivery)
    write_table(partial.employees, scratch, "employees")  # the run stopped after its first table
    resumed = {r.table_name: r.n_added for r in incremental_load(delivery, scratch).collect()}
    assert resumed["employees"] == 0 and resumed["treatments"] == 2
    store = read_store(spark, scratch)
    for table, df in DeliveryLoad(delivery).tables().items():
        assert same_rows(df, store.table(table)).count() == 0, table


def test_a_load_stopped_after_every_table_equals_an_uninterrupted_one(spark, delivery, scratch, monkeypatch):
    incremental_load(delivery, f"{scratch}/whole")
    appended = []

    def write_then_stop(df, root, table, mode="append"):
        write_table(df, root, table, mode)
        if root.endswith("stopped") and mode == "append":
            appended.append(table)
            raise InterruptedError(table)

    monkeypatch.setattr(tables, "write_table", write_then_stop)
    for _ in EXPECTED_FIRST_RUN:
        with pytest.raises(InterruptedError):
            incremental_load(delivery, f"{scratch}/stopped")
    assert sorted(appended) == sorted(EXPECTED_FIRST_RUN)
    assert all(r.n_added == 0 for r in incremental_load(delivery, f"{scratch}/stopped").collect())
    for table in EXPECTED_FIRST_RUN:
        assert same_rows(*[read_table(spark, f"{scratch}/{run}", table) for run in ("whole", "stopped")]).count() == 0
    assert same_rows(*[spark.read.parquet(f"{scratch}/{run}/rejects") for run in ("whole", "stopped")]).count() == 0


def test_a_stopped_delivery_is_finished_before_the_next_one(spark, delivery, scratch, monkeypatch):
    """One delivery stops after its plan is written; another is loaded; then the first is started again."""
    stay = "P, Ola, Berg, 4, Al Berg, +999 0000 000009, POL-9, Acme Cover, Varga, Flu, 2031-1-1 08:00, null"  # made up
    other = Feeds(spark.createDataFrame([("site002/person_20310103.txt", 1, stay)], FEED_SCHEMA),
                  delivery.assignment.limit(0), delivery.treatment.limit(0))

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(load, "take_over", stop)
        with pytest.raises(InterruptedError):
            incremental_load(delivery, scratch)
    assert read_table(spark, scratch, "patients").count() == 0
    added = {r.table_name: r.n_added for r in incremental_load(other, scratch).collect()}
    assert added["patients"] == 1 and added["admissions"] == 1
    assert all(r.n_added == 0 for r in incremental_load(delivery, scratch).collect())
    people = read_table(spark, scratch, "patients")
    assert [(r.patient_id, r.lastname) for r in people.orderBy("patient_id").collect()] == [
        (1, "Quell"), (2, "Moss"), (3, "Lund"), (4, "Berg")]
    assert read_table(spark, scratch, "treatments").count() == EXPECTED_FIRST_RUN["treatments"]


def test_clean_and_quarantined_rows_make_up_each_table(spark, data_dir, scratch):
    db = Hospital.read(spark, os.path.join(data_dir, "odd"))
    reasons = quarantine_to(db, scratch)
    assert reasons.count() > 0
    for table in QUARANTINED_TABLES:
        quarantined = spark.read.parquet(f"{scratch}/quarantine/{table}")
        assert quarantined.filter("reasons IS NULL OR reasons = ''").count() == 0
        rows = read_table(spark, f"{scratch}/clean", table).unionByName(quarantined.drop("reasons"))
        assert same_rows(rows, db.table(table).select(*rows.columns)).count() == 0


def test_incremental_load_matches_stored_people_and_continues_ids(spark, delivery, scratch):
    # A store that already knows one patient and one doctor (made-up rows).
    write_table(spark.createDataFrame([(7, "Ilse", "varga", "doctor")], TABLE_SCHEMAS["employees"]), scratch, "employees")
    write_table(spark.createDataFrame([(40, "Ada", "QUELL", 3, 40, 40, 7)], TABLE_SCHEMAS["patients"]), scratch,
                "patients")
    added = {r.table_name: r.n_added for r in incremental_load(delivery, scratch).collect()}
    assert added["employees"] == 1 and added["patients"] == 2
    store = read_store(spark, scratch)
    ids = sorted(r.patient_id for r in store.patients.collect())
    assert ids == [40, 41, 42]
    quell_stays = store.admissions.filter("patient_id = 40").count()
    assert quell_stays == 2


def _land(folder: str, groups: list[list[tuple]], name: str, start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    stamp = time.time() - 1000
    schema = pa.schema([("feed_file", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
    for i, rows in enumerate(groups, start=start):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path)
        os.utime(path, (stamp + i, stamp + i))


@pytest.mark.parametrize("cut", [1, 3, 8])
def test_streaming_load_equals_batch_load(spark, delivery, scratch, cut):
    groups = [TREAT[i:i + cut] for i in range(0, len(TREAT), cut)]
    _land(f"{scratch}/landing", groups, "treat")
    got = streams.streaming_feed_load(spark, f"{scratch}/landing", delivery.person, f"{scratch}/store",
                                      f"{scratch}/ckpt", max_files_per_trigger=1)
    assert rows_of(got.orderBy("treatment_id")) == rows_of(DeliveryLoad(delivery).treatments.orderBy("treatment_id"))


def test_streaming_load_survives_restart(spark, delivery, scratch):
    _land(f"{scratch}/landing", [TREAT[:3], TREAT[3:5]], "treat")
    streams.streaming_feed_load(spark, f"{scratch}/landing", delivery.person, f"{scratch}/store", f"{scratch}/ckpt")
    _land(f"{scratch}/landing", [TREAT[5:]], "treat", start=2)
    got = streams.streaming_feed_load(spark, f"{scratch}/landing", delivery.person, f"{scratch}/store",
                                      f"{scratch}/ckpt")
    assert rows_of(got.orderBy("treatment_id")) == rows_of(DeliveryLoad(delivery).treatments.orderBy("treatment_id"))


def test_streaming_counts_count_nothing_twice(spark, delivery, scratch):
    _land(f"{scratch}/landing", [TREAT[:4]], "treat")
    streams.streaming_treatment_counts(spark, f"{scratch}/landing", delivery.person, f"{scratch}/counts",
                                       f"{scratch}/ckpt")
    _land(f"{scratch}/landing", [TREAT[4:], TREAT], "treat", start=1)  # the second file repeats every line
    got = streams.streaming_treatment_counts(spark, f"{scratch}/landing", delivery.person, f"{scratch}/counts",
                                             f"{scratch}/ckpt")
    expected = (DeliveryLoad(delivery).treatments.groupBy("treatment_name").count()
                .withColumnRenamed("count", "occurrences"))
    assert same_multiset(rows_of(got), rows_of(expected))


def test_streaming_room_occupancy_matches_batch(spark, delivery, scratch):
    """However the feed is cut, in any order, and after a restart that repeats lines."""
    expected = [(5, 1, datetime(2031, 2, 1, 8)), (9, 1, datetime(2032, 2, 29, 10))]
    cuts = {"whole": [PERSON], "parts": [PERSON[:6], PERSON[6:12], PERSON[12:]], "backwards": [PERSON[8:], PERSON[3:8], PERSON[:8]]}
    for name, parts in cuts.items():
        folders = [f"{scratch}/{name}/{f}" for f in ("landing", "stays", "ckpt")]
        _land(folders[0], parts[:1], "person")
        streams.streaming_room_occupancy(spark, *folders, max_files_per_trigger=1)
        _land(folders[0], parts[1:], "person", start=1)
        got = streams.streaming_room_occupancy(spark, *folders, max_files_per_trigger=1)
        assert sorted(rows_of(got)) == expected


def test_a_replayed_streaming_batch_keeps_its_ids(spark, delivery, scratch, monkeypatch):
    """The stream stops between planning a batch and finishing it, and after half of its rows were stored."""
    _land(f"{scratch}/landing", [TREAT[:5], TREAT[5:]], "treat")
    run = lambda: streams.streaming_feed_load(spark, f"{scratch}/landing", delivery.person, f"{scratch}/store",
                                              f"{scratch}/ckpt")

    def half(planned, store, table):
        write_table(planned.orderBy(planned.treatment_id.desc()).limit(1), store, table)
        raise InterruptedError(table)

    with monkeypatch.context() as patch:
        patch.setattr(streams, "take_over", half)
        with pytest.raises(Exception, match="InterruptedError"):
            run()
    assert read_table(spark, f"{scratch}/store", "treatments").count() == 1
    assert same_multiset(rows_of(run()), rows_of(DeliveryLoad(delivery).treatments))


# Made-up people and treatment lines: two in one hour, one of them delivered twice, one line of an unknown
# patient, later ones, and one four days late.
HOURLY_PEOPLE = [("site001/person_20310101.txt", 1, "D, Bo, Berg,,,,,,,,,,"),
                 ("site001/person_20310101.txt", 2,
                  "P, Al, Alm, 5, Cy Alm, +999 0000 000001, POL-1, Acme Cover, Berg, Flu, 2031-01-01 08:00, null")]
HOURLY_LINES = [("site001/treat_20310101.txt", 1, "Alm, Berg, P, X, 2031-01-01 10:05"),
                ("site001/treat_20310101.txt", 2, "Alm, Berg, P, X, 2031-01-01 10:55"),
                ("site001/treat_20310101.txt", 3, "ALM, Berg, P, X, 2031-01-01 10:55"),
                ("site001/treat_20310101.txt", 4, "Ghost, Berg, P, X, 2031-01-01 10:56"),
                ("site001/treat_20310102.txt", 1, "Alm, Berg, M, Y, 2031-01-03 12:00"),
                ("site001/treat_20310104.txt", 1, "Alm, Berg, M, Y, 2031-01-05 09:00"),
                ("site001/treat_20310105.txt", 1, "Alm, Berg, M, Y, 2031-01-01 11:30")]


def test_windowed_counts_publish_the_last_hours_and_drop_stragglers(spark, scratch):
    _land(f"{scratch}/landing", [[line] for line in HOURLY_LINES], "treat")
    got = streams.windowed_treatment_counts(
        spark, f"{scratch}/landing", spark.createDataFrame(HOURLY_PEOPLE, FEED_SCHEMA), f"{scratch}/hourly",
        f"{scratch}/ckpt", lateness="1 day", max_files_per_trigger=1)
    hours = {(r.window_start.isoformat(), r.treatments) for r in got.collect()}
    assert hours == {("2031-01-01T10:00:00", 2), ("2031-01-03T12:00:00", 1), ("2031-01-05T09:00:00", 1)}


def test_published_reports_hold_their_rows_and_are_replaced(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    for _ in range(2):
        counts = {r.report: r.n_rows for r in jobs.refresh_report_catalogue(spark, folder).collect()}
        assert len(counts) == 21
        for name in ("readmissions", "room_census", "staff_treating_all_patients"):
            expected = rows_of(getattr(jobs, name)(spark, folder))
            assert counts[name] == len(expected)
            assert same_multiset(rows_of(spark.table(f"report_{name}")), expected)
