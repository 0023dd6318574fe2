"""Mixing sources to target weights by weighted fair queueing.

Documents of a source are shuffled and given virtual finish times: the
source's words up to and including the document, divided by the source's
target.  Ordered by finish time, all sources advance in step, each at the
pace of its target, and the mix is the front of that order up to the total
budget.  A source whose target exceeds its size goes through its documents
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillticker.llm.ranks import CHUNK_ROWS, shuffled, totals_before
from tillticker.llm.storage import settled, text_of

WORD = r"[^\x20\x09-\x0D]+"


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Gives the distinct values of ``source``, by code point and null last,
    the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source").distinct().select(
        "source", F.element_at(pattern, (place % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int) -> DataFrame:
    """Shares ``budget_share`` times all words among the sources by weight.

    No target exceeds ``max_repeats`` times its source's size; what is cut
    off there goes to the other sources by weight.  Sources fill up in order
    of size per weight, so the level at which the rest stop follows from sums
    over that order.  A source without a weight gets nothing.
    """
    known = sizes.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left") \
        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    limit = F.when(F.col("weight") > 0, F.col("source_size") * float(max_repeats)).otherwise(F.lit(0.0))
    ratio = F.when(F.col("weight") > 0, F.col("_limit") / F.col("weight")).otherwise(F.lit(0.0))
    order = Window.orderBy("_ratio", "source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (known.withColumn("_limit", limit).withColumn("_ratio", ratio)
            .withColumn("_budget", budget_share * F.sum("source_size").over(everything))
            .withColumn("_level", (F.col("_budget") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                        / F.nullif(F.sum("weight").over(onward), F.lit(0.0)))
            .withColumn("_full", F.coalesce(F.col("_level") >= F.col("_ratio"), F.lit(True)))
            # Levels fall from the first source that isn't full, where the rest stop.
            .withColumn("_level", F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("_full"), F.col("_limit"))
                    .otherwise(F.col("_level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: DataFrame, budget_share: float = 1.0, max_repeats: int = 1,
                seed: int = 20) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has doc_id, text and source; ``weights`` has source and weight.
    Returns doc_id, size (words), source, source_size, target and taken.  A
    document is taken whole as often as the mix reaches it, except the last
    one, which is cut where the budget ends.  Null and empty texts have size 0
    and are never taken; a null source is a source of its own; repeated rows
    count as documents of their own; an empty table gives an empty result.
    """
    rows = settled(docs.select("doc_id", "source", word_count().alias("size"),
                               F.monotonically_increasing_id().alias("_row")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = settled(source_targets(sizes, weights, budget_share, max_repeats)
                      .withColumn("_source", F.monotonically_increasing_id()))
    rows = settled(rows.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
                   .drop("_s").withColumn("_order", shuffled("doc_id", seed)))
    placed = totals_before(rows, "_source", "_order", "_row", F.col("size"), "_done")
    # One queue entry for each pass over the source.  Equal spans of virtual
    # time hold about the same number of words, so they make even ranges.
    spans = rows.count() // CHUNK_ROWS + 1
    finish = (F.col("_pass") * F.col("source_size") + F.col("_done") + F.col("size")) / F.col("target")
    queue = (placed.where("size > 0 and target > 0")
             .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
             .select("_row", "size", finish.alias("_finish"))
             .withColumn("_span", F.least(F.floor(F.col("_finish") * spans), F.lit(2 * spans))))
    budget = targets.agg(F.coalesce(F.floor(F.sum("target") + 1e-6), F.lit(0))).first()[0]
    earlier = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    bases = (queue.groupBy("_span").agg(F.sum("size").alias("_sum"))
             .select("_span", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base")))
    within = Window.partitionBy("_span").orderBy("_finish", "_row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_base") + F.coalesce(F.sum("size").over(within), F.lit(0))
    taken = (queue.join(bases.where(F.col("_base") < budget), "_span")
             .withColumn("_taken", F.greatest(F.lit(0), F.least(F.col("size"), F.lit(budget) - start)))
             .groupBy("_row").agg(F.sum("_taken").alias("taken")))
    return rows.join(taken, "_row", "left").select(
        "doc_id", "size", "source", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
