"""A 30-day readmission risk score per discharged stay, learned with Spark ML.

Each discharged stay becomes one row: its diagnosis (hashed to a fixed number
of columns, so no list of all diagnoses is needed), length of stay, how many stays and readmissions the patient had before,
the gap since the previous discharge, and how many treatments the stay
received. The label is whether the patient's next stay arrived 0 to 30 x 24
hours after this discharge; it is null while that time is not yet over in the
data, and such stays are scored but not learned from. Features use nothing dated
after the discharge. Patients are split into training and held-out
sets by a hash of patient_id, so every stay of a patient lands on one side
and the split is the same on every run. Logistic regression trains with
distributed gradient aggregation; scoring is a plain projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.stays import (
    diagnosis, distinct_stays, known_diagnosis, running_total_by_patient, seconds_between,
    stay_columns, with_neighbours,
)
from wardbook.operators.intervals import assign_to_stays
from wardbook.schema import Hospital

NUMERIC_FEATURES = ["log_stay_hours", "prior_stays", "prior_readmissions", "log_gap_days", "first_stay",
                    "treatments_in_stay"]
HELD_OUT_BUCKETS = 2  # of 10: about a fifth of patients are held out
UNKNOWN_DIAGNOSIS = "(unknown)"  # category for stays without a diagnosis
DIAGNOSIS_COLUMNS = 4096
SCORE_RANGES = 10_000  # scores are ranked within ranges of this fineness, so no ranking runs in one task


def stay_features(db: Hospital, days: int = 30) -> DataFrame:
    """One row per discharged stay with model features, the readmission label and the split flag."""
    stays = distinct_stays(stay_columns(db.admissions, "initial_diagnosis", "discharge_date"))
    seq = (with_neighbours(stays).withColumnRenamed("prev_discharge", "_prev").withColumnRenamed("next_arrival", "_next")
           .withColumn("_gap_in", seconds_between("_prev", "arrival_date"))
           .withColumn("_gap_out", seconds_between("discharge_date", "_next")))
    window_days = F.lit(days * 86400)
    readmit_in = F.coalesce((F.col("_gap_in") >= 0) & (F.col("_gap_in") <= window_days), F.lit(False)).cast("int")
    latest = F.lit(db.admissions.agg(F.max("arrival_date")).first()[0]).cast("timestamp_ntz")
    label = F.when(seconds_between("discharge_date", latest) >= window_days,
                   F.coalesce((F.col("_gap_out") >= 0) & (F.col("_gap_out") <= window_days), F.lit(False)))
    seq = running_total_by_patient(seq.withColumn("_re_in", readmit_in), "_re_in", "_re_total")
    seq = running_total_by_patient(seq, F.lit(1), "_stay_no")
    seq = (seq.withColumn("prior_stays", (F.col("_stay_no") - 1).cast("double"))
           .withColumn("prior_readmissions", (F.col("_re_total") - F.col("_re_in")).cast("double"))
           .withColumn("label", label.cast("double")))
    treatments = db.treatments.select("treatment_id", "patient_id", "treated_at")
    held = assign_to_stays(treatments, stays, "treatment_id", "treated_at")
    per_stay = (held.filter(F.col("admit_id").isNotNull())
                .groupBy("admit_id").agg(F.count(F.lit(1)).cast("double").alias("treatments_in_stay")))
    hours = seconds_between("arrival_date", "discharge_date") / F.lit(3600.0)
    gap_days = F.when(F.col("_prev") <= F.col("discharge_date"), F.col("_gap_in") / F.lit(86400.0))
    features = (seq.filter(F.col("discharge_date").isNotNull())
                .join(per_stay, "admit_id", "left")
                .select("admit_id", "patient_id", "discharge_date",
                        (F.col("discharge_date") >= F.col("arrival_date")).alias("_in_order"),
                        F.when(known_diagnosis(), diagnosis()).otherwise(F.lit(UNKNOWN_DIAGNOSIS)).alias("diagnosis"),
                        F.log1p(hours).alias("log_stay_hours"), "prior_stays", "prior_readmissions",
                        F.when(gap_days.isNull(), F.lit(0.0)).otherwise(F.log1p(F.greatest(gap_days, F.lit(0.0))))
                        .alias("log_gap_days"),
                        gap_days.isNull().cast("double").alias("first_stay"),
                        F.coalesce("treatments_in_stay", F.lit(0.0)).alias("treatments_in_stay"),
                        "label",
                        (F.pmod(F.xxhash64("patient_id"), F.lit(10)) < HELD_OUT_BUCKETS).alias("held_out")))
    # A stay that ends before it starts has no usable history at its discharge.
    usable = {c: F.when(F.col("_in_order"), F.col(c)).otherwise(F.lit(0.0)) for c in NUMERIC_FEATURES}
    return features.withColumns(usable).drop("_in_order")


def _pipeline() -> Pipeline:
    hashed = FeatureHasher(inputCols=["diagnosis"], outputCol="diagnosis_vec", numFeatures=DIAGNOSIS_COLUMNS)
    assemble = VectorAssembler(inputCols=["diagnosis_vec", *NUMERIC_FEATURES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                               elasticNetParam=0.0, standardization=True, family="binomial")
    return Pipeline(stages=[hashed, assemble, model])


def fit_readmission_model(features: DataFrame) -> PipelineModel:
    """Fit on the stays given whose outcome is known."""
    return _pipeline().fit(features.filter(F.col("label").isNotNull()))


def _score(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).withColumn("risk_score", vector_to_array("probability")[1])


def readmission_risk_model(db: Hospital, days: int = 30) -> DataFrame:
    """Risk score for every discharged stay from a model fitted on the training patients."""
    features = stay_features(db, days).checkpoint(eager=True)
    scored = _score(fit_readmission_model(features.filter(~F.col("held_out"))), features)
    return scored.select("admit_id", "patient_id", F.col("label").cast("boolean").alias("readmitted"),
                         "risk_score", "held_out")


def readmission_model_evaluation(db: Hospital, split: str = "2031-01-01 00:00", days: int = 30) -> DataFrame:
    """Ranking quality and calibration on stays discharged from ``split`` on, overall and by diagnosis.

    The model is fitted anew on stays whose outcome was known at ``split``.
    """
    features = stay_features(db, days).filter(F.col("label").isNotNull()).checkpoint(eager=True)
    at = F.lit(split).cast("timestamp_ntz")
    model = fit_readmission_model(features.filter(seconds_between("discharge_date", at) >= days * 86400))
    scored = _score(model, features.filter(F.col("discharge_date") >= at))
    return score_quality(scored.select(F.nullif("diagnosis", F.lit(UNKNOWN_DIAGNOSIS)).alias("initial_diagnosis"),
                                       "label", "risk_score"))


def score_quality(scored: DataFrame) -> DataFrame:
    """Counts, rates, mean score and exact AUC (ties half) from (initial_diagnosis, label, risk_score).

    One row per diagnosis (scope ``diagnosis``) and one over all (scope ``all``).
    AUC counts, for each score of readmitted stays, the others with a lower one.
    """
    scopes = F.array(F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("initial_diagnosis")),
                     F.struct(F.lit("diagnosis").alias("scope"), "initial_diagnosis"))
    group = F.coalesce(F.concat("scope", F.lit(":"), "initial_diagnosis"), "scope")
    counts = (scored.select("label", "risk_score", F.inline(scopes)).withColumn("_group", group)
              .groupBy("_group", "scope", "initial_diagnosis", "risk_score")
              .agg(F.count_if(F.col("label") == 1).alias("_yes"), F.count_if(F.col("label") == 0).alias("_no"))
              .withColumn("_range", F.floor(F.col("risk_score") * SCORE_RANGES)))
    earlier = (Window.unboundedPreceding, -1)
    in_range = Window.partitionBy("_group", "_range").orderBy("risk_score").rowsBetween(*earlier)
    ranges = Window.partitionBy("_group").orderBy("_range").rowsBetween(*earlier)
    below = counts.groupBy("_group", "_range").agg(F.sum("_no").alias("_n")).select(
        "_group", "_range", F.coalesce(F.sum("_n").over(ranges), F.lit(0)).alias("_below"))
    lower = F.col("_below") + F.coalesce(F.col("_in_range"), F.lit(0)) + F.col("_no") / 2
    ranked = counts.withColumn("_in_range", F.sum("_no").over(in_range)).join(below, ["_group", "_range"])
    stays, yes, no = F.sum(F.col("_yes") + F.col("_no")), F.sum("_yes"), F.sum("_no")
    return ranked.groupBy("_group", "scope", "initial_diagnosis").agg(
        stays.alias("stays"), yes.alias("readmitted"), (yes / stays).alias("observed_rate"),
        (F.sum(F.col("risk_score") * (F.col("_yes") + F.col("_no"))) / stays).alias("mean_score"),
        F.try_divide(F.sum(F.col("_yes") * lower), yes.cast("double") * no).alias("auc")).drop("_group")


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on held-out patients for a scored frame from :func:`readmission_risk_model`."""
    held = scored.filter(F.col("held_out") & F.col("readmitted").isNotNull()).select(F.col("readmitted").cast("double").alias("label"),
                                                   F.col("risk_score").alias("raw"))
    return BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                         metricName="areaUnderROC").evaluate(held)
