"""Tracing an outbreak through shared rooms.

Pairs of room mates grow with the square of a room's stays, so none are formed.
A room is cut into episodes instead: stretches of time in which somebody is
always there and each occupant meets the next. From the moment an exposed patient
is present, everybody who is in the room during the rest of the episode meets an
exposed one, so an episode needs only that moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.sqltext import STAYS_CTE, trim_sql
from wardbook.functions.stays import distinct_stays, not_reversed, stay_columns
from wardbook.functions.text import strip_ctl
from wardbook.schema import Hospital
from wardbook.session import checkpoint_root


def _largest_before(stays: DataFrame, value: str, out: str) -> DataFrame:
    """Add the largest ``value`` of the room's earlier stays.

    The window runs per room and day of arrival; what earlier days bring comes from
    a table with one row per such day, so no window holds all stays of a room.
    """
    within = Window.partitionBy("room_number", "_day").orderBy("arrival_date", "admit_id").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("room_number").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = stays.groupBy("room_number", "_day").agg(F.max(value).alias("_top"))
    carried = days.select("room_number", "_day", F.max("_top").over(before).alias("_carried"))
    return (stays.withColumn("_inside", F.max(value).over(within)).join(carried, ["room_number", "_day"])
            .withColumn(out, F.greatest("_inside", "_carried")).drop("_inside", "_carried"))


def room_episodes(stays: DataFrame, end: Column) -> DataFrame:
    """Each stay's room, times up to ``end`` and the arrival that began its episode; stays without length meet nobody."""
    timed = stays.select("admit_id", "patient_id", "room_number", "arrival_date", F.to_date("arrival_date").alias("_day"),
                         F.least(F.coalesce("discharge_date", end), end).alias("leaves"))
    timed = timed.filter(F.col("room_number").isNotNull() & (F.col("arrival_date") < F.col("leaves")))
    alone = F.col("_left").isNull() | (F.col("_left") <= F.col("arrival_date"))
    begun = _largest_before(timed, "leaves", "_left").withColumn("_begins", F.when(alone, F.col("arrival_date")))
    return _largest_before(begun, "_begins", "_began").select(
        "patient_id", "room_number", "arrival_date", "leaves", F.coalesce("_begins", "_began").alias("episode"))


def trace_room_contacts(db: Hospital, diagnosis: str = "Gastroenteritis", start: str = "2030-01-01 00:00",
                        end: str = "2031-01-01 00:00") -> DataFrame:
    """Everyone who shared a room, directly or through others, with patients admitted for ``diagnosis``.

    Those admitted for it from ``start`` and before ``end`` are exposed from their first
    such arrival. Whoever is in a room together with an exposed patient is exposed from
    that moment on, in all later rooms too. One row per exposed patient with the
    earliest moment. Every round follows only patients whose moment has just become earlier.
    """
    checkpoint_root(db.spark)
    since, until = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    stays = not_reversed(distinct_stays(stay_columns(db.admissions, "discharge_date", "room_number", "initial_diagnosis")))
    ill = F.lower(strip_ctl("initial_diagnosis")) == F.lower(strip_ctl(F.lit(diagnosis)))
    index = (stays.filter(ill & (F.col("arrival_date") >= since) & (F.col("arrival_date") < until))
             .groupBy("patient_id").agg(F.min("arrival_date").alias("exposed_at"), F.lit(True).alias("index_case"))
             .checkpoint())
    later = stays.filter(F.col("discharge_date").isNull() | (F.col("discharge_date") > since))
    present = room_episodes(later, until).checkpoint()
    exposed = fresh = index
    while not fresh.isEmpty():
        met = F.greatest("arrival_date", "exposed_at")
        reached = (present.join(fresh.select("patient_id", "exposed_at"), "patient_id").filter(met < F.col("leaves"))
                   .groupBy("room_number", "episode").agg(F.min(met).alias("exposed_at")))
        contacts = (present.join(reached, ["room_number", "episode"]).filter(met < F.col("leaves"))
                    .groupBy("patient_id").agg(F.min(met).alias("exposed_at")))
        known = exposed.select("patient_id", F.col("exposed_at").alias("_known"))
        fresh = (contacts.join(known, "patient_id", "left").filter(F.col("_known").isNull() | (F.col("exposed_at") < F.col("_known")))
                 .select("patient_id", "exposed_at", F.lit(False).alias("index_case")).checkpoint())
        exposed = (exposed.unionByName(fresh).groupBy("patient_id")
                   .agg(F.min("exposed_at").alias("exposed_at"), F.max("index_case").alias("index_case")).checkpoint())
    return exposed


ROOM_CONTACTS_SQL = f"""WITH RECURSIVE {STAYS_CTE},
valid AS (SELECT * FROM stays WHERE discharge_date IS NULL OR discharge_date >= arrival_date),
cases AS (
  SELECT patient_id, min(arrival_date) AS exposed_at FROM valid
  WHERE lower({trim_sql('initial_diagnosis')}) = 'gastroenteritis'
    AND arrival_date >= TIMESTAMP '2030-01-01' AND arrival_date < TIMESTAMP '2031-01-01'
  GROUP BY patient_id
),
shared AS (
  SELECT a.patient_id AS source, b.patient_id AS target, greatest(a.arrival_date, b.arrival_date) AS begins,
    least(coalesce(a.discharge_date, TIMESTAMP '2031-01-01'), coalesce(b.discharge_date, TIMESTAMP '2031-01-01'),
          TIMESTAMP '2031-01-01') AS ends
  FROM valid a JOIN valid b ON a.room_number = b.room_number AND a.patient_id <> b.patient_id
),
reached AS (
  SELECT patient_id, exposed_at FROM cases
  UNION
  SELECT s.target, greatest(s.begins, r.exposed_at) FROM reached r JOIN shared s ON s.source = r.patient_id
  WHERE greatest(s.begins, r.exposed_at) < s.ends
)
SELECT patient_id, min(exposed_at) AS exposed_at, patient_id IN (SELECT patient_id FROM cases) AS index_case
FROM reached GROUP BY patient_id"""
