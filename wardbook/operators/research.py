"""A copy of stays and treatments for research that does not tell who the patients are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.stays import diagnosis, distinct_stays, known_diagnosis, running_total_by_patient, stay_columns
from wardbook.functions.text import strip_ctl
from wardbook.operators.intervals import assign_to_stays
from wardbook.schema import Hospital

#: Dates move back by 1 to this many days.
LONGEST_SHIFT = 3650


def keyed_digest(secret: str, kind: str, number: str) -> Column:
    """64 hex digits that stand for a number; without the secret they can't be computed from it. Null stays null."""
    inner = F.sha2(F.concat(F.lit(f"{secret}\n{kind}\n"), F.col(number).cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}\n"), inner), 256)


def moved(time: str, secret: str) -> Column:
    """A time moved back by the patient's own number of whole days."""
    drawn = F.conv(F.substring(keyed_digest(secret, "days", "patient_id"), 1, 12), 16, 10).cast("long")
    return F.timestamp_add("DAY", -(drawn % LONGEST_SHIFT + 1), F.col(time))


def export_research_copy(db: Hospital, target: str, secret: str, k: int = 5) -> DataFrame:
    """Write the tables ``stays`` and ``treatments`` below the new folder ``target``; return the stays.

    Patients and stays get keys that depend on ``secret``: copies made with one secret
    can be joined, others can't. All times of a patient move by the same number of
    days, so lengths and gaps stay true. A diagnosis that fewer than ``k`` patients have is
    left out. A treatment outside every stay has no stay_key. Rows are sorted by their
    new keys, so their order tells nothing either. Spark's plans and event logs show the
    secret: keep them from those who get the copy.
    """
    stays = distinct_stays(stay_columns(db.admissions, "discharge_date", "initial_diagnosis"))
    patient, stay = keyed_digest(secret, "patient", "patient_id"), keyed_digest(secret, "stay", "admit_id")

    given = db.treatments.select("treatment_id", "patient_id", "treatment_name", "treatment_type", "treated_at")
    held = assign_to_stays(given, stays.drop("initial_diagnosis"), "treatment_id", "treated_at", ["treatment_name", "treatment_type"])
    (held.select(patient.alias("patient_key"), stay.alias("stay_key"), strip_ctl("treatment_name").alias("treatment_name"),
                 F.upper(strip_ctl("treatment_type")).alias("treatment_type"), moved("treated_at", secret).alias("treated_at"))
     .sortWithinPartitions("patient_key", "treated_at").write.parquet(f"{target}/treatments"))
    counts = (db.spark.read.parquet(f"{target}/treatments").filter("stay_key IS NOT NULL")
              .groupBy("stay_key").agg(F.count(F.lit(1)).alias("treatments")))

    named = stays.withColumn("initial_diagnosis", F.when(known_diagnosis(), diagnosis()))
    common = (named.filter("initial_diagnosis IS NOT NULL").select("initial_diagnosis", "patient_id").distinct()
              .groupBy("initial_diagnosis").count().filter(F.col("count") >= k)
              .select("initial_diagnosis", F.col("initial_diagnosis").alias("_common")))
    numbered = running_total_by_patient(named, F.lit(1).cast("long"), "stay_no").join(common, "initial_diagnosis", "left")
    copy = numbered.select(
        stay.alias("stay_key"), patient.alias("patient_key"), "stay_no", moved("arrival_date", secret).alias("arrival"),
        moved("discharge_date", secret).alias("discharge"),
        F.timestamp_diff("MINUTE", F.col("arrival_date"), F.col("discharge_date")).alias("length_minutes"),
        F.col("_common").alias("initial_diagnosis"))
    copy = copy.join(counts, "stay_key", "left").fillna(0, "treatments")
    copy.sortWithinPartitions("stay_key").write.parquet(f"{target}/stays")
    return db.spark.read.schema(copy.schema).parquet(f"{target}/stays")
