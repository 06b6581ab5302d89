"""Loading a delivery by the days of its files.

A treatment or assignment may name people whose own lines come in a later
file. Such a line waits. It loads on the latest of three days: its own, the
patient's first and the employee's first. So all days load in one pass, without a
job for each, and with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import name_key
from wardbook.operators.load import DeliveryLoad, name_index
from wardbook.schema import Feeds, Hospital
from wardbook.session import checkpoint_root
from wardbook.sources.feeds import STAFF_CATEGORIES, STAY_TAG, file_day, parse_assignment_feed, parse_treatment_feed

_LINE = ["feed", "feed_file", "line_no", "file_day"]


def _known_from(load: DeliveryLoad, people: DataFrame, stored: DataFrame, id_col: str, tags: list[str]) -> DataFrame:
    """Key, id and first day of everyone in ``people``; who is stored already has no first day."""
    lines = load.person.filter(F.col("problem").isNull() & F.col("tag").isin(*tags))
    first = lines.groupBy(name_key("lastname").alias("_key")).agg(F.min(file_day()).alias("_day"))
    new = first.join(name_index(stored, id_col), "_key", "left_anti")
    return people.select("_key", id_col).join(new, "_key", "left")


def load_daily_files(feeds: Feeds, stored: Hospital, target: str) -> DataFrame:
    """Every valid assignment and treatment line with the day on which it loads, and how long it waited.

    All sites' files of one day load together. Files whose name tells no day are set
    aside. Below the new folder ``target``, ``assigned_doctors`` and ``treatments`` hold what the
    loaded lines say, once each with its first day, and ``waiting`` the lines that name somebody who never came.
    """
    checkpoint_root(stored.spark)
    dated = Feeds(*(feed.filter(file_day().isNotNull()) for feed in (feeds.person, feeds.assignment, feeds.treatment)))
    load = DeliveryLoad(dated, stored=stored)
    patients = _known_from(load, load.patient_index, stored.patients, "patient_id", [STAY_TAG]).checkpoint()
    employees = _known_from(load, load.employee_index, stored.employees, "employee_id", list(STAFF_CATEGORIES)).checkpoint()

    assignments = parse_assignment_feed(dated.assignment).withColumnRenamed("doctor_lastname", "employee_lastname").withColumn("feed", F.lit("assignment"))
    treatments = parse_treatment_feed(dated.treatment).withColumn("feed", F.lit("treatment"))
    lines = assignments.unionByName(treatments, allowMissingColumns=True).filter("problem IS NULL").withColumn("file_day", file_day())
    who = patients.select(F.col("_key").alias("_patient"), "patient_id", F.col("_day").alias("_patient_day"))
    by_whom = employees.select(F.col("_key").alias("_employee"), "employee_id", F.col("_day").alias("_employee_day"))
    known = F.col("patient_id").isNotNull() & F.col("employee_id").isNotNull()
    placed = (lines.join(who, name_key("patient_lastname") == F.col("_patient"), "left")
              .join(by_whom, name_key("employee_lastname") == F.col("_employee"), "left")
              .withColumn("loaded_day", F.when(known, F.greatest("file_day", "_patient_day", "_employee_day")))
              .drop("_patient", "_employee", "_patient_day", "_employee_day", "problem").checkpoint())

    first_day = F.min("loaded_day").alias("loaded_day")
    loaded = placed.filter("loaded_day IS NOT NULL")
    fact = ["patient_id", "employee_id", "treatment_type", "treatment_name", "treated_at"]
    loaded.filter("feed = 'assignment'").groupBy("patient_id", "employee_id").agg(first_day).write.parquet(f"{target}/assigned_doctors")
    loaded.filter("feed = 'treatment'").groupBy(*fact).agg(first_day).write.parquet(f"{target}/treatments")
    placed.filter("loaded_day IS NULL").drop("patient_id", "employee_id", "loaded_day").write.parquet(f"{target}/waiting")
    return placed.select(*_LINE, "loaded_day", F.date_diff("loaded_day", "file_day").alias("waited_days"))
