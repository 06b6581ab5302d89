"""How long patients stay, with open stays counted as unfinished."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.sqltext import STAYS_CTE, trim_sql
from wardbook.functions.stays import diagnosis, distinct_stays, known_diagnosis, not_reversed, stay_columns
from wardbook.schema import Hospital


def stay_length_survival(db: Hospital, as_of: str = "2031-10-01 00:00:00") -> DataFrame:
    """Share of stays per diagnosis that last longer than each number of days (Kaplan-Meier estimate).

    A stay still open at ``as_of`` counts among those at risk up to its present
    length and then leaves without a discharge. Stays are counted per diagnosis
    and day before any are put in order, so the windows hold days, not stays.
    Stays that arrive after ``as_of`` or end before they start are left out, as are blank diagnoses.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    stays = not_reversed(distinct_stays(stay_columns(db.admissions, "initial_diagnosis", "discharge_date")))
    left = F.coalesce(F.col("discharge_date") <= now, F.lit(False))
    end = F.when(left, F.col("discharge_date")).otherwise(now)
    days = (stays.filter(known_diagnosis() & (F.col("arrival_date") <= now))
            .groupBy(diagnosis().alias("initial_diagnosis"), F.timestamp_diff("DAY", F.col("arrival_date"), end).alias("day"))
            .agg(F.count(F.lit(1)).alias("stays"), F.count_if(left).alias("discharged")))
    by_day = Window.partitionBy("initial_diagnosis").orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("stays").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    remaining = F.product(1 - F.col("discharged") / F.col("at_risk"))
    return (at_risk.withColumn("still_in", remaining.over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
            .filter(F.col("discharged") > 0).select("initial_diagnosis", "day", "at_risk", "discharged", "still_in"))


STAY_LENGTH_SURVIVAL_SQL = f"""WITH {STAYS_CTE},
lengths AS (
  SELECT {trim_sql('initial_diagnosis')} AS initial_diagnosis,
    coalesce(discharge_date <= TIMESTAMP '2031-10-01', false) AS gone,
    date_sub('second', arrival_date, least(discharge_date, TIMESTAMP '2031-10-01')) // 86400 AS day
  FROM stays WHERE arrival_date <= TIMESTAMP '2031-10-01' AND (discharge_date IS NULL OR discharge_date >= arrival_date)
),
steps AS (
  SELECT a.initial_diagnosis, a.day, (SELECT count(*) FROM lengths b
      WHERE b.initial_diagnosis = a.initial_diagnosis AND b.day >= a.day) AS at_risk, count(*) AS discharged
  FROM lengths a WHERE gone AND initial_diagnosis <> '' GROUP BY ALL
)
SELECT *, product(1 - discharged / at_risk) OVER (PARTITION BY initial_diagnosis ORDER BY day) AS still_in FROM steps"""
