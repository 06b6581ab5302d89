"""Interval joins between events and stays, and overlap detection between stays.

Spark has no interval join, and an equi-join on patient_id alone would pair
every event of a patient with every stay of that patient. Instead stays are
cut into calendar-month buckets and joined on (patient_id, month), so each
event meets only the stays that touch its month and a patient with a very long
history spreads over many join keys. An open stay reaches to the latest event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def _months_between(start: str, end: str) -> Column:
    return F.explode(F.sequence(_month(F.col(start)), _month(F.col(end)), F.expr("INTERVAL 1 MONTH")))


def _stays_by_month(stays: DataFrame, events: DataFrame, time_col: str) -> DataFrame:
    """Stays once per calendar month ``_m`` that they touch; an open stay ends with the latest event."""
    latest = events.agg(F.max(time_col)).scalar()
    ended = stays.select(F.col("patient_id").alias("_patient"), F.col("admit_id").alias("_admit"),
                         F.col("arrival_date").alias("_arrival"), F.coalesce("discharge_date", latest).alias("_end"))
    return ended.filter(F.col("_end") >= F.col("_arrival")).select("*", _months_between("_arrival", "_end").alias("_m"))


def with_stay(events: DataFrame, stays: DataFrame, time_col: str) -> DataFrame:
    """Add ``admit_id`` and ``arrival_date`` of the stay of each event's patient that holds its time, and the event's ``_month``.

    Each event meets one row, the list of its patient's stays in that month, so
    no event is multiplied and the choice between stays needs no grouping.
    """
    listed = (_stays_by_month(stays, events, time_col).groupBy("_patient", "_m")
              .agg(F.collect_list(F.struct("_arrival", "_admit", "_end")).alias("_stays")))
    t = F.col(time_col)
    holders = F.filter("_stays", lambda s: (s["_arrival"] <= t) & (t <= s["_end"]))
    return (events.withColumn("_month", _month(t))
            .join(listed, (F.col("patient_id") == F.col("_patient")) & (F.col("_month") == F.col("_m")), "left")
            .select(*events.columns, "_month", F.array_max(holders).alias("_stay"))
            .select(*events.columns, "_month", F.col("_stay._admit").alias("admit_id"), F.col("_stay._arrival").alias("arrival_date")))


def assign_to_stays(events: DataFrame, stays: DataFrame, event_id: str, time_col: str,
                    keep: list[str] | None = None) -> DataFrame:
    """Attach to each event the stay of its patient that holds its time.

    A stay holds time t when arrival_date <= t <= discharge_date (an open stay
    has no end). When several hold it, the latest arrival_date, then the
    highest admit_id, wins. Events held by no stay keep null admit_id and
    arrival_date. ``events`` needs ``event_id``, patient_id and ``time_col``;
    ``keep`` lists further event columns to carry through. Repeated rows of one
    event come back as one; they are compared where the join by patient and month put them.
    """
    cols = ["patient_id", time_col, *[c for c in (keep or []) if c not in (event_id, "patient_id", time_col)]]
    held = with_stay(events.select(event_id, *cols), stays, time_col)
    copy = F.row_number().over(Window.partitionBy("patient_id", "_month", event_id).orderBy(time_col))
    return held.withColumn("_copy", copy).filter("_copy = 1").drop("_copy", "_month")


def outside_stays(events: DataFrame, stays: DataFrame, time_col: str) -> DataFrame:
    """The events whose time no stay of their patient holds."""
    t = F.col(time_col)
    return events.join(_stays_by_month(stays, events, time_col),
                       (F.col("patient_id") == F.col("_patient")) & (_month(t) == F.col("_m"))
                       & (F.col("_arrival") <= t) & (t <= F.col("_end")), "left_anti")


def overlapping_pairs(stays: DataFrame) -> DataFrame:
    """Pairs (admit_id < other_admit_id) of one patient's stays that share more than an instant.

    Each must arrive strictly before the other's discharge; an open stay has
    no discharge. Closed pairs are found in month buckets and reported only
    in the month where their overlap begins, so no pair appears twice and no
    distinct step is needed.
    """
    st = stays.select("admit_id", "patient_id", "arrival_date", "discharge_date")
    closed = (st.filter(F.col("discharge_date").isNotNull())
              .select("*", _months_between("arrival_date", "discharge_date").alias("_m")))
    a = closed.alias("a")
    b = closed.alias("b")
    both_closed = (a.join(b, (F.col("a.patient_id") == F.col("b.patient_id")) & (F.col("a._m") == F.col("b._m"))
                          & (F.col("a.admit_id") < F.col("b.admit_id")))
                   .filter((F.col("a.arrival_date") < F.col("b.discharge_date"))
                           & (F.col("b.arrival_date") < F.col("a.discharge_date"))
                           & (F.col("a._m") == _month(F.greatest("a.arrival_date", "b.arrival_date"))))
                   .select(F.col("a.patient_id").alias("patient_id"), F.col("a.admit_id").alias("admit_id"),
                           F.col("b.admit_id").alias("other_admit_id")))

    o = st.filter(F.col("discharge_date").isNull()).alias("o")
    s = st.alias("s")
    with_open = (o.join(s, (F.col("o.patient_id") == F.col("s.patient_id"))
                        & (F.col("o.admit_id") != F.col("s.admit_id")))
                 .filter(F.col("s.discharge_date").isNull() | (F.col("o.arrival_date") < F.col("s.discharge_date")))
                 # two open stays meet twice, once from each side: keep one
                 .filter(F.col("s.discharge_date").isNotNull() | (F.col("o.admit_id") < F.col("s.admit_id")))
                 .select(F.col("o.patient_id").alias("patient_id"),
                         F.least("o.admit_id", "s.admit_id").alias("admit_id"),
                         F.greatest("o.admit_id", "s.admit_id").alias("other_admit_id")))
    return both_closed.unionByName(with_open)
