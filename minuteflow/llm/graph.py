"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minuteflow.llm.text import stored


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of `edges` (a, b: long).

    Alternates two steps until nothing changes: every node points its larger neighbours, then itself
    and its smaller neighbours, at its smallest neighbour.  Edges never grow in number, chains shrink
    by half per round, and each round is a stored table.  Nodes without an edge do not appear.
    """
    spark = edges.sparkSession

    def point(links: DataFrame, large: bool) -> DataFrame:
        least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        both = links.join(least, "u")
        if large:
            return both.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return (both.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .unionByName(least.where("u <> m").select("u", F.col("m").alias("v"))))

    now = stored(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    mark = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == mark:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        mark = state
        around = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        star = point(around, True).where("u <> v").distinct()
        now = stored(spark, point(star, False).distinct(), "links")
