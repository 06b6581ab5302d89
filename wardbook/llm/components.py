"""Connected components of a graph held as an edge table.

Every node keeps the smallest node id it knows of. In each round it takes the
smallest label among its neighbours and then the label of its label, so
labels travel in doubling steps. Only aggregates with a partial step and
inner joins touch the edges, so a node with very many links is reduced before
it is shuffled and Spark may split its partition. Labels are written to the
shared checkpoint folder each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.frames import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest id reachable.

    Self-links and repeated links are allowed; rows with a null end are left out. No edges give no rows.
    """
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    both = stage(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        seen = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("seen"))
        nearer = labels.join(seen, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "seen").alias("next"))
        parents = labels.select(F.col("node").alias("next"), F.col("component").alias("above"))
        moved = stage(nearer.join(parents, "next").select("node", "before", F.least("next", "above").alias("component")),
                      "labels")
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels
