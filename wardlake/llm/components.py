"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.session import run_folder


def connected(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(node, component) of every node in the links (a, b); a component is named by its smallest node.

    ``known`` holds the result for earlier links, which then needn't be given again.

    Each turn, a node takes the smallest name among its neighbours' and its
    own, and then the name that this name itself has by now, so that long
    chains close in few turns.  The table of names is stored after each turn.
    """
    spark = links.sparkSession

    def stored(table: DataFrame) -> DataFrame:
        folder = run_folder(spark, "components")
        table.write.parquet(folder)
        return spark.read.parquet(folder)

    links = links.select("a", "b")
    if known is not None:
        links = links.union(known.select("node", "component"))
    both = stored(links.union(links.select("b", "a")).distinct())
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component")))
    while True:
        offered = both.join(names.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component", F.lit(None).cast("long").alias("before"))
        own = names.select("node", "component", F.col("component").alias("before"))
        lower = own.union(offered).groupBy("node").agg(F.min("component").alias("near"), F.max("before").alias("before"))
        heads = names.select(F.col("node").alias("near"), F.col("component").alias("far"))
        new = stored(lower.join(heads, "near", "left").select("node", F.least("near", "far").alias("component"), "before"))
        names = new.drop("before")
        if new.where("component <> before").isEmpty():
            return names
