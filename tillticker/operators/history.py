"""Every published state of a per-group top-k ranking over running totals.

A ranking is published for each (group, commit interval) in which the
group changed.  Each member's total is a step function of time: constant
from one of its change intervals to the next.  Those steps are laid over
a binary segment tree on the interval axis: a step covering intervals
[a, b) is stored in the O(log T) tree nodes that tile [a, b) exactly, and
each node keeps only its own top k steps.  The top k at interval x is
then the top k of the nodes on the path from x's leaf to the root, since
every step alive at x sits in exactly one of them.  All of it is joins,
aggregates and window group limits; no group is ever compared with all
of its members over all of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillticker.session import reuse


def _levels(span: int) -> int:
    return max(1, int(span - 1).bit_length() + 1)


def ranking_history(deltas: DataFrame, group: str, item: str, value: str, interval: str,
                    k: int = 5) -> DataFrame:
    """Top ``k`` items per group as of the end of each interval in which the
    group changed.

    ``deltas`` holds one row per (group, item, interval) with the item's
    change of ``value`` in that interval (intervals are integers).  An
    item belongs to one group.  Returns (group, interval, rank, item,
    value) for ranks 1..k, ordered by value descending, ties to the
    smaller item.
    """
    deltas = reuse(deltas)
    bounds = deltas.agg(F.min(interval).alias("lo"), F.max(interval).alias("hi")).first()
    if bounds["lo"] is None:
        return deltas.sparkSession.createDataFrame(
            [], f"{group} string, {interval} long, rank int, {item} string, {value} long")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    levels = _levels(hi - lo + 1)
    end = hi - lo + 1

    by_item = Window.partitionBy(item).orderBy("_x")
    steps = (deltas.withColumn("_x", (F.col(interval) - F.lit(lo)).cast("long"))
             .withColumn("_total", F.sum(value).over(by_item.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_next", F.coalesce(F.lead("_x").over(by_item), F.lit(end).cast("long"))))

    # Canonical tiling of [a, b): at level h the nodes fully inside are
    # j in [ceil(a / 2^h), floor(b / 2^h) - 1]; a node belongs to the
    # tiling when its parent is not fully inside.  Only the two end nodes
    # of each level can qualify.
    per_level = (steps.select(group, item, F.col("_total").alias(value), "_x", "_next",
                              F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("_h"))
                 .withColumn("_jl", F.expr("shiftright(_x + shiftleft(1L, _h) - 1, _h)"))
                 .withColumn("_jr", F.expr("shiftright(_next, _h) - 1")))
    ends = per_level.select(group, item, value, "_h", "_jl", "_jr",
                            F.explode(F.array_distinct(F.array("_jl", "_jr"))).alias("_j"))
    parent_inside = (F.expr("2 * shiftright(_j, 1)") >= F.col("_jl")) & \
                    (F.expr("2 * shiftright(_j, 1) + 1") <= F.col("_jr"))
    placed = (ends.where((F.col("_j") >= F.col("_jl")) & (F.col("_j") <= F.col("_jr")) & ~parent_inside)
              .select(group, item, value, "_h", "_j"))
    node_rank = Window.partitionBy(group, "_h", "_j").orderBy(F.col(value).desc(), F.col(item).asc())
    node_top = (placed.withColumn("_r", F.row_number().over(node_rank))
                .where(F.col("_r") <= k).drop("_r"))

    queries = deltas.select(group, (F.col(interval) - F.lit(lo)).cast("long").alias("_x")).distinct()
    paths = (queries.select(group, "_x", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("_h"))
             .withColumn("_j", F.expr("shiftright(_x, _h)")))
    candidates = paths.join(node_top, [group, "_h", "_j"], "inner")
    rank = Window.partitionBy(group, "_x").orderBy(F.col(value).desc(), F.col(item).asc())
    return (candidates.withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= k)
            .select(group, (F.col("_x") + F.lit(lo)).alias(interval), F.col("rank").cast("int").alias("rank"),
                    item, value))
