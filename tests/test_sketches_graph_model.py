"""Households against brute force, sketch error bounds, and the readmission model on planted signal."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from wardbook.operators.approx import (
    approx_distinct_patients_per_employee, approx_length_of_stay_quantiles, approx_treatment_heavy_hitters,
)
from wardbook.functions.stays import distinct_stays
from wardbook.operators.households import connected_components
from wardbook.operators.risk import held_out_auc, readmission_model_evaluation, readmission_risk_model, score_quality
from wardbook.schema import TABLE_SCHEMAS, Hospital


def test_components_match_brute_force_with_a_hot_link(spark):
    rnd = random.Random(5)
    edges = [(p, f"phone:{rnd.randint(0, 60)}") for p in range(1, 200)]
    edges += [(p, "phone:shared") for p in range(1, 200, 3)]  # one value held by a third of patients
    edges += [(p, f"policy:{p // 2}") for p in range(200, 260)]
    got = {r.patient_id: r.component for r in connected_components(
        spark.createDataFrame(edges, "patient_id bigint, link string")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_link = {}
    for p, link in edges:
        by_link.setdefault(link, []).append(p)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for p, _ in edges:
        groups.setdefault(find(p), set()).add(p)
    for members in groups.values():
        assert {got[p] for p in members} == {min(members)}


def test_distinct_patient_sketch_within_bounds(spark, data_dir):
    db = Hospital.read(spark, os.path.join(data_dir, "sf0.01"))
    est = approx_distinct_patients_per_employee(db)
    exact = (db.treatments.filter(F.col("employee_id").isNotNull()).groupBy("employee_id")
             .agg(F.count_distinct("patient_id").alias("exact")))
    for r in est.join(exact, "employee_id").collect():
        if r.exact < 100:
            assert r.patients == r.exact
        assert abs(r.patients - r.exact) <= 0.05 * r.exact


def test_heavy_hitters_keep_every_heavy_name(spark, data_dir):
    db = Hospital.read(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.treatment_name: r.occurrences for r in approx_treatment_heavy_hitters(db).collect()}
    n = db.treatments.count()
    exact = {r.name: r.c for r in db.treatments.groupBy(F.trim("treatment_name").alias("name"))
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    for name, c in exact.items():
        if c >= 0.015 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - exact[name]) <= 0.005 * n


def test_stay_length_quantiles_within_rank_bounds(spark, data_dir):
    db = Hospital.read(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.initial_diagnosis: r for r in approx_length_of_stay_quantiles(db).collect()}
    stays = (distinct_stays(db.admissions)
             .filter((F.col("discharge_date") >= F.col("arrival_date")) & F.col("initial_diagnosis").isNotNull()))
    rows = stays.select(F.regexp_replace("initial_diagnosis", r"^[\x00-\x20]+|[\x00-\x20]+$", "").alias("d"),
                        ((F.unix_timestamp(F.col("discharge_date").cast("timestamp"))
                          - F.unix_timestamp(F.col("arrival_date").cast("timestamp"))) / 3600.0).alias("h")).collect()
    per = {}
    for r in rows:
        per.setdefault(r.d, []).append(r.h)
    for d, values in per.items():
        values.sort()
        n = len(values)
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, got[d].p50_hours), (0.9, got[d].p90_hours)):
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo - tol <= q * n <= hi + tol, (d, q)


def planted_stays(spark) -> Hospital:
    """Made-up stays where one diagnosis is followed by a quick readmission far more often."""
    rnd = random.Random(11)
    rows, admit = [], 0
    for patient in range(1, 1500):
        t = dt.datetime(2030, 1, 1) + dt.timedelta(days=rnd.randint(0, 300))
        for _ in range(rnd.randint(1, 4)):
            admit += 1
            risky = rnd.random() < 0.4
            out = t + dt.timedelta(days=rnd.randint(1, 6))
            rows.append((admit, patient, "Relapse" if risky else "Checkup", t, out, 1, 1))
            gap = rnd.randint(2, 20) if (risky and rnd.random() < 0.8) else rnd.randint(45, 200)
            t = out + dt.timedelta(days=gap)
    return Hospital(spark, None, {"admissions": spark.createDataFrame(rows, TABLE_SCHEMAS["admissions"]),
                                  "treatments": spark.createDataFrame([], TABLE_SCHEMAS["treatments"])})


def test_model_finds_planted_signal_on_held_out_patients(spark):
    db = planted_stays(spark)
    scored = readmission_risk_model(db).cache()
    assert scored.count() == db.admissions.count()
    latest = max(r.arrival_date for r in db.admissions.collect())
    open_outcome = db.admissions.filter(F.col("discharge_date") > F.lit(latest - dt.timedelta(days=30))).count()
    assert scored.filter("readmitted IS NULL").count() == open_outcome > 0
    assert held_out_auc(scored) > 0.7


def test_evaluation_ranks_and_calibrates_later_stays(spark):
    rows = {(r.scope, r.initial_diagnosis): r for r in
            readmission_model_evaluation(planted_stays(spark), split="2030-10-01 00:00").collect()}
    assert set(rows) == {("all", None), ("diagnosis", "Relapse"), ("diagnosis", "Checkup")}
    overall, parts = rows.pop(("all", None)), rows.values()
    assert overall.auc > 0.7 and overall.stays == sum(r.stays for r in parts)
    assert abs(overall.mean_score - sum(r.stays * r.mean_score for r in parts) / overall.stays) < 1e-9
    assert rows["diagnosis", "Relapse"].mean_score > 2 * rows["diagnosis", "Checkup"].mean_score


def test_auc_equals_the_share_of_ordered_pairs(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), float(rnd.random() < 0.3), rnd.randint(0, 30) / 100000) for _ in range(400)]
    rows += [("only", 0.0, 0.5)]
    got = {(r.scope, r.initial_diagnosis): r.auc for r in score_quality(
        spark.createDataFrame(rows, "initial_diagnosis string, label double, risk_score double")).collect()}
    groups = {("diagnosis", d): [r for r in rows if r[0] == d] for d in ("a", "b", "only", None)} | {("all", None): rows}
    assert set(got) == set(groups)
    for key, members in groups.items():
        pairs = [(x[2] > y[2]) + (x[2] == y[2]) / 2 for x in members if x[1] for y in members if not y[1]]
        assert got[key] == (None if not pairs else sum(pairs) / len(pairs)) or abs(got[key] - sum(pairs) / len(pairs)) < 1e-9
