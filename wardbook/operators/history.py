"""Periods in which a patient's room, doctor and insurance policy stayed the same."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.text import name_key
from wardbook.operators.load import DeliveryLoad
from wardbook.schema import Feeds

RECORD = ("room_number", "doctor_lastname", "insurance_policy", "insurance_company")


def merge_equal_neighbours(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Join successive periods of one key whose records are equal; the first one's spelling stays."""
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    compared = lambda c, value: name_key(value) if c == "doctor_lastname" else value
    same = reduce(and_, [compared(c, F.col(c)).eqNullSafe(compared(c, F.lag(c).over(in_order))) for c in RECORD])
    starts = (F.row_number().over(in_order) == 1) | ~same
    numbered = periods.withColumn("_starts", starts.cast("long")).withColumn("_period", F.sum("_starts").over(in_order))
    first = F.min_by(F.struct(*RECORD), "valid_from").alias("_record")
    merged = numbered.groupBy(*keys, "_period").agg(F.min("valid_from").alias("valid_from"), first, F.sum("stays").alias("stays"))
    return merged.select(*keys, "valid_from", "_record.*", "stays")


def patient_record_history(person_feed: DataFrame) -> DataFrame:
    """One row per period in which a patient's accepted stay lines give the same room, doctor and policy.

    A period lasts until the next one begins; the last has no end. Doctors are
    compared ignoring case and accents. Lines are merged within calendar
    months first, so a long history reaches the patient's own window as few rows.
    """
    nothing = person_feed.limit(0)
    lines = DeliveryLoad(Feeds(person_feed, nothing, nothing)).accepted_stay_lines
    single = lines.select("patient_id", F.trunc(F.to_date("arrival_date"), "month").alias("_month"),
                          F.col("arrival_date").alias("valid_from"), *RECORD, F.lit(1).cast("long").alias("stays"))
    periods = merge_equal_neighbours(merge_equal_neighbours(single, ["patient_id", "_month"]), ["patient_id"])
    until = F.lead("valid_from").over(Window.partitionBy("patient_id").orderBy("valid_from"))
    return periods.select("patient_id", "valid_from", until.alias("valid_to"), *RECORD, "stays")
