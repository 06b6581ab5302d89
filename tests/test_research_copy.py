"""The research copy keeps lengths, gaps and counts, and none of the stored identities."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wardbook.operators.research import export_research_copy
from wardbook.plans.patients import treatments_by_stay
from wardbook.schema import Hospital


def test_copies_agree_with_the_stored_stays_and_differ_by_secret(spark, data_dir, scratch):
    db = Hospital.read(spark, os.path.join(data_dir, "odd"))
    copies = [export_research_copy(db, f"{scratch}/{i}", secret, k=3) for i, secret in enumerate(("made up", "made up", "another"))]
    rows = [sorted(map(tuple, c.collect()), key=repr) for c in copies]
    keys = [{r[0] for r in copy} | {r[1] for r in copy} for copy in rows]
    assert rows[0] == rows[1] and not keys[0] & keys[2]

    copy = copies[0].toPandas()
    stored = db.admissions.groupBy("patient_id", "arrival_date").agg(
        F.min(F.struct("admit_id", "discharge_date", "initial_diagnosis")).alias("s")).select("patient_id", "arrival_date", "s.*").toPandas()
    assert len(copy) == len(stored) == copy.stay_key.nunique() and copy.patient_key.nunique() == stored.patient_id.nunique()
    gaps = lambda frame, person, time: sorted(str(sorted(times - times.min())) for _, times in frame.groupby(person)[time])
    assert gaps(copy, "patient_key", "arrival") == gaps(stored, "patient_id", "arrival_date")
    for _, stays in copy.groupby("patient_key"):
        ordered = stays.sort_values("stay_no")
        assert list(ordered.stay_no) == list(range(1, len(stays) + 1)) and ordered.arrival.is_monotonic_increasing
    minutes = (stored.discharge_date - stored.arrival_date).dt.total_seconds().dropna() / 60
    assert sorted(copy.length_minutes.dropna()) == sorted(minutes)
    assert copy.dropna(subset="initial_diagnosis").groupby("initial_diagnosis").patient_key.nunique().min() >= 3
    assert copy.treatments.sum() == treatments_by_stay(db).filter("admit_id IS NOT NULL").count()

    treatments = spark.read.parquet(f"{scratch}/0/treatments")
    assert treatments.columns == ["patient_key", "stay_key", "treatment_name", "treatment_type", "treated_at"]
    assert treatments.count() == db.treatments.select("treatment_id").distinct().count()
    within = treatments.join(copies[0], "stay_key")
    assert within.filter("treated_at < arrival OR treated_at > discharge").count() == 0
