"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillticker.llm.storage import settled


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where component is
    the smallest node that can be reached.

    Alternates between linking every node's larger neighbours and its smaller
    ones to the smallest node around it, until only stars are left.  The
    number of rounds grows with the logarithm of the graph's size.
    """
    links = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct())
    state = None
    while True:
        both = links.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        links = settled(wide.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .union(least.select("a", "least")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(links.select("b", "b").distinct())
        state = now


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups``, as ``components`` returns them, after more links (a, b)."""
    a, b = groups.toDF("a", "_a"), groups.toDF("b", "_b")
    between = components(links.join(a, "a", "left").join(b, "b", "left")
                         .select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")))
    between = between.toDF("component", "_whole")
    every = groups.union(between.select("component", "component")).distinct()
    return settled(every.join(between, "component", "left")
                   .select("node", F.coalesce("_whole", "component").alias("component")))
