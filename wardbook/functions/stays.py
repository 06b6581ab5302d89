"""Cleaned views of stays and treatments that every report starts from.

Stored tables may hold whole repeated rows and the same stay or treatment
loaded again under a new id. These helpers remove both with one hash
aggregation each, so the partial (map-side) aggregate absorbs hot keys before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.text import strip_ctl

_STAY_COLS = ["admit_id", "patient_id", "initial_diagnosis", "arrival_date", "discharge_date",
              "room_number", "employee_id"]
_TREATMENT_COLS = ["treatment_id", "patient_id", "employee_id", "treatment_name",
                   "treatment_type", "treated_at"]


def distinct_stays(admissions: DataFrame) -> DataFrame:
    """One row per stay: the lowest admit_id per (patient_id, arrival_date).

    Whole repeated rows share an admit_id and collapse too. Taking the minimum
    of a struct led by admit_id keeps the rest of that row without a window.
    Only the columns of the input are carried, so a caller that selects the
    columns it needs first lets the scan read just those.
    """
    cols = [c for c in _STAY_COLS if c in admissions.columns]
    rest = [c for c in cols if c not in ("patient_id", "arrival_date")]
    best = admissions.groupBy("patient_id", "arrival_date").agg(F.min(F.struct(*rest)).alias("_s"))
    return best.select(*[F.col(f"_s.{c}").alias(c) if c in rest else F.col(c) for c in cols])


def stay_columns(admissions: DataFrame, *extra: str) -> DataFrame:
    """The stay key columns plus ``extra``: the projection to apply before :func:`distinct_stays`."""
    keep = ["admit_id", "patient_id", "arrival_date", *[c for c in extra if c not in ("admit_id", "patient_id",
                                                                                      "arrival_date")]]
    return admissions.select(*keep)


def completed(stays: DataFrame) -> DataFrame:
    """Stays with a discharge that is not before arrival."""
    return stays.filter(F.col("discharge_date") >= F.col("arrival_date"))


def not_reversed(stays: DataFrame) -> DataFrame:
    """Stays that do not end before they start; open stays are kept."""
    return stays.filter(F.col("discharge_date").isNull() | (F.col("discharge_date") >= F.col("arrival_date")))


def distinct_treatments(treatments: DataFrame) -> DataFrame:
    """One row per treatment_id (rows sharing an id are copies)."""
    return treatments.dropDuplicates(["treatment_id"])


def treatment_facts(treatments: DataFrame) -> DataFrame:
    """One row per treatment fact, keeping its lowest treatment_id.

    A fact is (patient_id, employee_id, trimmed name, trimmed upper-cased type,
    treated_at); grouping treats nulls as equal. Name and type come back cleaned.
    """
    name = strip_ctl("treatment_name").alias("treatment_name")
    ttype = F.upper(strip_ctl("treatment_type")).alias("treatment_type")
    return (treatments
            .groupBy("patient_id", "employee_id", name, ttype, "treated_at")
            .agg(F.min("treatment_id").alias("treatment_id"))
            .select(*_TREATMENT_COLS))


def diagnosis(c: str = "initial_diagnosis") -> Column:
    """A diagnosis is its trimmed text, case kept."""
    return strip_ctl(c)


def known_diagnosis(c: str = "initial_diagnosis") -> Column:
    """True for a diagnosis that is neither null nor empty after trimming."""
    return F.coalesce(diagnosis(c) != F.lit(""), F.lit(False))


def patient_order() -> Window:
    """A patient's stays in arrival order, admit_id breaking ties."""
    return Window.partitionBy("patient_id").orderBy("arrival_date", "admit_id")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end (both timestamp_ntz)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def _month_of(c: str) -> Column:
    return F.trunc(F.to_date(c), "month")


def with_neighbours(stays: DataFrame) -> DataFrame:
    """Add the previous stay's discharge (``prev_discharge``) and the next stay's arrival (``next_arrival``).

    Neighbours follow the patient's stays in arrival order (admit_id breaking
    ties). The window runs per (patient, arrival month), so one patient with a
    very long history is spread over many partitions; the first and last stay
    of each month take their outside neighbour from a per-patient table of
    month summaries, which holds one row per month with stays.
    """
    keyed = stays.withColumn("_m", _month_of("arrival_date"))
    w = Window.partitionBy("patient_id", "_m").orderBy("arrival_date", "admit_id")
    local = (keyed.withColumn("_prev_in", F.lag("discharge_date").over(w))
             .withColumn("_next_in", F.lead("arrival_date").over(w))
             .withColumn("_pos", F.row_number().over(w))
             .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy("patient_id", "_m"))))
    months = (keyed.groupBy("patient_id", "_m")
              .agg(F.max(F.struct("arrival_date", "admit_id", "discharge_date")).alias("_last"),
                   F.min(F.struct("arrival_date", "admit_id")).alias("_first")))
    by_month = Window.partitionBy("patient_id").orderBy("_m")
    edges = months.select("patient_id", "_m",
                          F.lag("_last").over(by_month)["discharge_date"].alias("_prev_out"),
                          F.lead("_first").over(by_month)["arrival_date"].alias("_next_out"))
    joined = local.join(edges, ["patient_id", "_m"])
    return (joined
            .withColumn("prev_discharge", F.when(F.col("_pos") == 1, F.col("_prev_out")).otherwise(F.col("_prev_in")))
            .withColumn("next_arrival",
                        F.when(F.col("_pos") == F.col("_cnt"), F.col("_next_out")).otherwise(F.col("_next_in")))
            .drop("_m", "_prev_in", "_next_in", "_pos", "_cnt", "_prev_out", "_next_out"))


def with_previous_discharge(stays: DataFrame) -> DataFrame:
    """Add the previous stay's discharge and the gap from it to this arrival, in seconds."""
    return (with_neighbours(stays).drop("next_arrival")
            .withColumn("gap_seconds", seconds_between("prev_discharge", "arrival_date")))


def running_total_by_patient(df: DataFrame, value: Column | str, out: str) -> DataFrame:
    """Running sum of ``value`` over each patient's stays in arrival order, current stay included.

    Summed per (patient, arrival month) first, then as a prefix over the
    patient's months, so no window holds a patient's whole history.
    """
    v = F.col(value) if isinstance(value, str) else value
    keyed = df.withColumn("_m", _month_of("arrival_date")).withColumn("_v", v)
    w = Window.partitionBy("patient_id", "_m").orderBy("arrival_date", "admit_id")
    local = keyed.withColumn("_in", F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    totals = keyed.groupBy("patient_id", "_m").agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy("patient_id").orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("patient_id", "_m", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_carry"))
    return (local.join(carried, ["patient_id", "_m"])
            .withColumn(out, F.col("_carry") + F.col("_in"))
            .drop("_m", "_v", "_in", "_carry"))


def is_readmission(days: int = 30) -> Column:
    """Arrival lies 0 to ``days`` x 24 hours after the previous discharge, inclusive."""
    gap = F.col("gap_seconds")
    return F.coalesce((gap >= 0) & (gap <= F.lit(days * 24 * 3600)), F.lit(False))
