"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.sources.catalog import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is linked to, directly or through others.

    ``edges`` has the columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for every node that has an edge.

    In each round a node takes the smallest label among its neighbours and then
    that label's own label, so the rounds grow with the logarithm of the longest
    chain.  Labels are written to the shared checkpoint folder each round, which
    cuts the lineage and survives lost executors.
    """
    spark = edges.sparkSession
    folder = f"{checkpoint_root(spark)}/components-{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    one_way = edges.where(F.col("a") != F.col("b")).select("a", "b")
    links = written(one_way.union(one_way.select("b", "a")).distinct(), "links")
    labels = written(links.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "0")
    number = 0
    while True:
        number += 1
        near = links.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near")
        )
        lowered = labels.join(near, "node").select(
            "node", F.least("component", "near").alias("via"), F.col("component").alias("before")
        )
        jumped = lowered.join(labels.select(F.col("node").alias("via"), F.col("component").alias("further")), "via", "left")
        component = F.least("via", F.coalesce("further", "via"))
        labels = written(jumped.select("node", component.alias("component"), (component < F.col("before")).alias("moved")), str(number))
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")
        labels = labels.drop("moved")
