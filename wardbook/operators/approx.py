"""Approximate aggregates: distinct patients per employee, heavy-hitter treatments, stay-length quantiles.

All three are mergeable, fixed-size summaries built by partial aggregation,
so a hot key (the busiest nurse, the commonest treatment) is summarised
map-side and only summaries cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sqltext import trim_sql
from wardbook.functions.stays import completed, diagnosis, distinct_stays, seconds_between
from wardbook.functions.text import strip_ctl
from wardbook.schema import Hospital

# HyperLogLog register count is 2^16: about 0.4% relative standard error, and
# small counts stay exact because the sketch keeps distinct coupons until it fills.
DISTINCT_LG_K = 16

# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_patients_per_employee(db: Hospital, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct patients per employee from a mergeable HyperLogLog sketch."""
    return (db.treatments.filter(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_k)).alias("patients")))


def approx_treatment_heavy_hitters(db: Hospital, share: float = 0.01) -> DataFrame:
    """Treatment names holding at least ``share`` of all treatment rows, with their counts.

    Counting is a hash aggregate whose map-side partial counts already shrink
    each partition to one row per name, so the counts are exact at the cost
    of a sketch; the total is a scalar subquery over the same scan.
    """
    names = db.treatments.select(strip_ctl("treatment_name").alias("treatment_name"))
    counts = names.groupBy("treatment_name").agg(F.count(F.lit(1)).alias("occurrences"))
    total = db.treatments.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("occurrences") >= total * F.lit(share))


APPROX_TREATMENT_HEAVY_HITTERS_SQL = f"""SELECT {trim_sql('treatment_name')} AS treatment_name, count(*) AS occurrences
FROM treatments GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM treatments)"""


def approx_length_of_stay_quantiles(db: Hospital, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of completed-stay hours per diagnosis, with exact counts."""
    stays = completed(distinct_stays(db.admissions)).filter(F.col("initial_diagnosis").isNotNull())
    hours = seconds_between("arrival_date", "discharge_date") / F.lit(3600.0)
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (stays.groupBy(diagnosis().alias("initial_diagnosis"))
            .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
            .select("initial_diagnosis", "stays", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")))
