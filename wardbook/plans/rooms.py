"""Room reports: who occupies which room, which rooms are free, and how busy rooms are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.sqltext import STAYS_CTE
from wardbook.functions.stays import distinct_stays, not_reversed, stay_columns
from wardbook.schema import Hospital


def room_domain(db: Hospital) -> DataFrame:
    """The hospital's rooms, once each."""
    return db.rooms.select("room_number").filter(F.col("room_number").isNotNull()).distinct()


ROOM_DOMAIN_SQL = "SELECT DISTINCT room_number FROM rooms WHERE room_number IS NOT NULL"


def occupied_rooms(db: Hospital) -> DataFrame:
    """One row per open stay with a room: the stay's room, the patient's name, the arrival.

    Two open stays in one room give two rows; the room is the stay's, not the
    patient's first room.
    """
    open_stays = distinct_stays(stay_columns(db.admissions, "discharge_date", "room_number")).filter(
        F.col("discharge_date").isNull() & F.col("room_number").isNotNull())
    people = db.patients.select("patient_id", "firstname", "lastname")
    return (open_stays.join(people, "patient_id")
            .select("admit_id", "room_number", "firstname", "lastname", "arrival_date"))


OCCUPIED_ROOMS_SQL = f"""WITH {STAYS_CTE}
SELECT s.admit_id, s.room_number, p.firstname, p.lastname, s.arrival_date
FROM stays s JOIN patients p USING (patient_id)
WHERE s.discharge_date IS NULL AND s.room_number IS NOT NULL"""


def unoccupied_rooms(db: Hospital) -> DataFrame:
    """Rooms of the rooms table that no open stay occupies."""
    taken = occupied_rooms(db).select("room_number")
    return room_domain(db).join(taken, "room_number", "left_anti")


UNOCCUPIED_ROOMS_SQL = f"""WITH {STAYS_CTE},
occupied AS (
  SELECT s.room_number FROM stays s JOIN patients p USING (patient_id)
  WHERE s.discharge_date IS NULL AND s.room_number IS NOT NULL
)
SELECT DISTINCT room_number FROM rooms
WHERE room_number IS NOT NULL AND room_number NOT IN (SELECT room_number FROM occupied)"""


def room_census(db: Hospital) -> DataFrame:
    """Every room with its occupants, or a single empty row for a free room.

    Rooms that only stays name (missing from the rooms table) still appear
    through their occupants.
    """
    occupied = occupied_rooms(db).select("room_number", "admit_id", "firstname", "lastname",
                                         "arrival_date")
    free = unoccupied_rooms(db)
    return occupied.unionByName(free, allowMissingColumns=True)


ROOM_CENSUS_SQL = f"""WITH {STAYS_CTE},
occupied AS (
  SELECT s.room_number, s.admit_id, p.firstname, p.lastname, s.arrival_date
  FROM stays s JOIN patients p USING (patient_id)
  WHERE s.discharge_date IS NULL AND s.room_number IS NOT NULL
)
SELECT * FROM occupied
UNION ALL
SELECT DISTINCT room_number, NULL::BIGINT, NULL, NULL, NULL::TIMESTAMP FROM rooms
WHERE room_number IS NOT NULL AND room_number NOT IN (SELECT room_number FROM occupied)"""


def open_stay_aging(db: Hospital, as_of: str = "2031-10-01 00:00") -> DataFrame:
    """Open stays with whole 24-hour periods since arrival (floor; negative if arrival is later)."""
    ref = F.lit(as_of).cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", F.col("arrival_date"), ref)
    days = F.floor(secs / F.lit(86400)).cast("long")
    return (db.admissions.filter(F.col("discharge_date").isNull())
            .dropDuplicates(["admit_id"])
            .select("admit_id", "patient_id", "room_number", "arrival_date", days.alias("days_open")))


OPEN_STAY_AGING_SQL = """SELECT DISTINCT admit_id, patient_id, room_number, arrival_date,
  floor(date_diff('second', arrival_date, TIMESTAMP '2031-10-01 00:00:00') / 86400)::BIGINT AS days_open
FROM admissions WHERE discharge_date IS NULL"""


def daily_census(db: Hospital) -> DataFrame:
    """Midnight census per calendar day, with that day's arrivals and discharges.

    The census at the midnight ending day D is the number of arrivals up to D
    minus the number of discharges up to D, so it is a running sum over a
    calendar table with one row per day. That table is bounded by the number
    of days spanned, not by the data, so its single ordered window is cheap.
    """
    stays = not_reversed(distinct_stays(stay_columns(db.admissions, "discharge_date")))
    arrive_day = F.to_date("arrival_date")
    leave_day = F.to_date("discharge_date")
    arrivals = stays.groupBy(arrive_day.alias("census_date")).agg(F.count(F.lit(1)).alias("arrivals"))
    discharges = (stays.filter(F.col("discharge_date").isNotNull())
                  .groupBy(leave_day.alias("census_date")).agg(F.count(F.lit(1)).alias("discharges")))
    span = stays.agg(F.min(arrive_day).alias("lo"), F.max(arrive_day).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("census_date"))
    # Every discharge day that can lower a reported census lies inside the
    # calendar, so the running sum over calendar days is exact.
    flow = (days.join(arrivals, "census_date", "left").join(discharges, "census_date", "left")
            .select("census_date",
                    F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
                    F.coalesce("discharges", F.lit(0)).cast("long").alias("discharges")))
    running = Window.orderBy("census_date").rowsBetween(Window.unboundedPreceding, 0)
    census = F.sum(F.col("arrivals") - F.col("discharges")).over(running).cast("long")
    return flow.select("census_date", census.alias("census"), "arrivals", "discharges")


DAILY_CENSUS_SQL = f"""WITH {STAYS_CTE},
kept AS (SELECT * FROM stays WHERE discharge_date IS NULL OR discharge_date >= arrival_date),
days AS (
  SELECT unnest(generate_series(min(arrival_date)::DATE, max(arrival_date)::DATE, INTERVAL 1 DAY))::DATE AS census_date
  FROM kept
)
SELECT d.census_date,
  (SELECT count(*) FROM kept k WHERE k.arrival_date < d.census_date + INTERVAL 1 DAY
     AND (k.discharge_date IS NULL OR k.discharge_date >= d.census_date + INTERVAL 1 DAY)) AS census,
  (SELECT count(*) FROM kept k WHERE k.arrival_date::DATE = d.census_date) AS arrivals,
  (SELECT count(*) FROM kept k WHERE k.discharge_date::DATE = d.census_date) AS discharges
FROM days d"""


def room_utilization(db: Hospital, start: str = "2031-07-01 00:00",
                     end: str = "2031-10-01 00:00") -> DataFrame:
    """Share of the half-open period [start, end) each room was occupied.

    Overlapping stays count once. Stays are clipped to the period and cut at
    day boundaries, so the interval union runs per (room, day): a busy room
    spreads over as many groups as the period has days instead of landing in
    one task.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    period_minutes = F.timestamp_diff("MINUTE", lo, hi)
    stays = (not_reversed(distinct_stays(stay_columns(db.admissions, "discharge_date", "room_number")))
             .filter(F.col("room_number").isNotNull()))
    clipped = (stays
               .select("room_number",
                       F.greatest("arrival_date", lo).alias("s"),
                       F.least(F.coalesce("discharge_date", hi), hi).alias("e"))
               .filter(F.col("s") < F.col("e")))
    per_room_stays = clipped.groupBy("room_number").agg(F.count(F.lit(1)).alias("stays"))
    day = F.explode(F.sequence(F.to_date("s"), F.to_date(F.col("e") - F.expr("INTERVAL 1 MICROSECOND"))))
    pieces = (clipped.select("room_number", "s", "e", day.alias("day"))
              .select("room_number", "day",
                      F.greatest("s", F.col("day").cast("timestamp_ntz")).alias("s"),
                      F.least("e", F.date_add("day", 1).cast("timestamp_ntz")).alias("e")))
    w = Window.partitionBy("room_number", "day").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    # A piece starts a new island when it begins after everything before it has ended.
    islands = (pieces.withColumn("reach", reach)
               .withColumn("new", F.when(F.col("reach").isNull() | (F.col("s") > F.col("reach")), 1).otherwise(0))
               .withColumn("island", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    spans = (islands.groupBy("room_number", "day", "island")
             .agg(F.min("s").alias("s"), F.max("e").alias("e")))
    minutes = (spans.groupBy("room_number")
               .agg(F.sum(F.timestamp_diff("MINUTE", F.col("s"), F.col("e"))).alias("occupied_minutes")))
    rooms = room_domain(db)
    return (rooms.join(per_room_stays, "room_number", "left").join(minutes, "room_number", "left")
            .select("room_number",
                    F.coalesce("stays", F.lit(0)).cast("long").alias("stays"),
                    F.coalesce("occupied_minutes", F.lit(0)).cast("long").alias("occupied_minutes"))
            .withColumn("utilization", F.col("occupied_minutes") / period_minutes.cast("double")))


ROOM_UTILIZATION_SQL = f"""WITH {STAYS_CTE},
clipped AS (
  SELECT room_number,
    greatest(arrival_date, TIMESTAMP '2031-07-01 00:00:00') AS s,
    least(coalesce(discharge_date, TIMESTAMP '2031-10-01 00:00:00'), TIMESTAMP '2031-10-01 00:00:00') AS e
  FROM stays
  WHERE room_number IS NOT NULL AND (discharge_date IS NULL OR discharge_date >= arrival_date)
),
live AS (SELECT * FROM clipped WHERE s < e),
minutes AS (
  SELECT unnest(generate_series(TIMESTAMP '2031-07-01 00:00:00', TIMESTAMP '2031-10-01 00:00:00' - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS m
),
busy AS (
  SELECT l.room_number, count(DISTINCT m.m) AS occupied_minutes
  FROM live l JOIN minutes m ON m.m >= l.s AND m.m < l.e
  GROUP BY l.room_number
)
SELECT r.room_number,
  (SELECT count(*) FROM live l WHERE l.room_number = r.room_number) AS stays,
  coalesce(b.occupied_minutes, 0) AS occupied_minutes,
  coalesce(b.occupied_minutes, 0) / 132480.0 AS utilization
FROM (SELECT DISTINCT room_number FROM rooms WHERE room_number IS NOT NULL) r
LEFT JOIN busy b USING (room_number)"""
