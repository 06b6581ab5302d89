"""Households: patients linked by a shared emergency phone or insurance policy, transitively.

Connected components by label propagation over the bipartite graph of
patients and link values (phones and policies). Each round takes, per link
value, the smallest label of its patients and hands it back to them, then
shortcuts labels by pointer jumping so long chains converge in few rounds.
No pairs of patients are ever formed, so a phone shared by a third of all
patients costs one aggregate group, not a quadratic join. Labels are
checkpointed every round to keep the plan short and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sqltext import trim_sql
from wardbook.functions.text import strip_ctl
from wardbook.schema import Hospital
from wardbook.session import checkpoint_root


def patient_links(db: Hospital) -> DataFrame:
    """(patient_id, link) for every trimmed, non-empty contact phone and insurance policy."""
    phones = (db.patients.select("patient_id", "emergency_contact_id")
              .join(db.emergency_contacts.select("emergency_contact_id", "contact_phone"), "emergency_contact_id")
              .select("patient_id", F.concat(F.lit("phone:"), strip_ctl("contact_phone")).alias("link"),
                      strip_ctl("contact_phone").alias("_v")))
    policies = (db.patients.select("patient_id", "insurance_id")
                .join(db.insurance.select("insurance_id", "insurance_policy"), "insurance_id")
                .select("patient_id", F.concat(F.lit("policy:"), strip_ctl("insurance_policy")).alias("link"),
                        strip_ctl("insurance_policy").alias("_v")))
    both = phones.unionByName(policies)
    return both.filter(F.col("_v").isNotNull() & (F.col("_v") != "")).select("patient_id", "link").distinct()


def connected_components(edges: DataFrame, node: str = "patient_id", link: str = "link") -> DataFrame:
    """(node, component) where component is the smallest node id reachable through shared links."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.select(node, link).checkpoint(eager=True)
    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint(eager=True)
    while True:
        per_link = edges.join(labels, node).groupBy(link).agg(F.min("label").alias("label"))
        pulled = edges.join(per_link, link).groupBy(node).agg(F.min("label").alias("label"))
        merged = (labels.unionByName(pulled).groupBy(node).agg(F.min("label").alias("label")))
        # Pointer jumping: adopt the label of your label.
        parent = merged.select(F.col(node).alias("label"), F.col("label").alias("_grand"))
        jumped = (merged.join(parent, "label", "left")
                  .select(node, F.least("label", F.coalesce("_grand", "label")).alias("label"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), node)
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def shared_contact_households(db: Hospital) -> DataFrame:
    """Patients in households of two or more, with the household's smallest patient_id and size."""
    comp = connected_components(patient_links(db))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes.filter(F.col("size") >= 2), "component")
            .select("patient_id", F.col("component").alias("household_id"), "size"))


SHARED_CONTACT_HOUSEHOLDS_SQL = f"""WITH RECURSIVE edges AS (
  SELECT DISTINCT patient_id, link FROM (
    SELECT p.patient_id, 'phone:' || {trim_sql('c.contact_phone')} AS link, {trim_sql('c.contact_phone')} AS v
    FROM patients p JOIN emergency_contacts c USING (emergency_contact_id)
    UNION ALL
    SELECT p.patient_id, 'policy:' || {trim_sql('i.insurance_policy')}, {trim_sql('i.insurance_policy')}
    FROM patients p JOIN insurance i USING (insurance_id)
  ) WHERE v IS NOT NULL AND v <> ''
),
pairs AS (SELECT DISTINCT a.patient_id AS src, b.patient_id AS dst FROM edges a JOIN edges b USING (link)),
reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst
)
SELECT src AS patient_id, min(dst) AS household_id, count(DISTINCT dst) AS size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2"""
