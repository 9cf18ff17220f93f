"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.tables import stored


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (columns a, b: long).

    ``component`` is the smallest node id that links lead to. Every round,
    each node takes the smallest label among its neighbours and its label's
    own label, so that long chains halve; the work ends when no label changes.
    Links may repeat, run either way or join a node to itself; an empty table
    has no components. Groups are combined before the shuffle, so a node with
    very many neighbours stays cheap.
    """
    both = stored(spark, links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(spark, both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        own = labels.where("node != component").selectExpr("node AS a", "component AS b")
        edges = both.union(own).union(own.select("b", "a"))
        heard = edges.join(labels.withColumnRenamed("node", "b"), "b").selectExpr("a AS node", "component")
        labels = stored(spark, labels.union(heard).groupBy("node").agg(F.min("component").alias("component")), "labels")
