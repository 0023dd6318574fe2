"""Share-volume aggregates and per-industry rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillticker.operators.tables import arrival
from tillticker.schemas import ARRIVAL_ORDER


def share_volumes(trades: DataFrame) -> DataFrame:
    """A trade as its share-volume record: symbol, shares, industry."""
    return trades.select("record_offset", "symbol", "shares", "industry")


def volume_by_symbol(trades: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Total shares per symbol over all time, buys and sells alike, as a
    64-bit sum, with the industry of the symbol's first record.

    Both aggregates combine map-side, so a hot symbol costs one partial
    row per map task in the shuffle.
    """
    return (trades.where(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.sum(F.col("shares").cast("long")).alias("shares"),
                 F.min_by(F.col("industry"), arrival(order)).alias("industry")))


def volume_by_industry(symbol_totals: DataFrame) -> DataFrame:
    """Regroup symbol totals by each symbol's first industry.

    Recomputing from the current symbol totals is what a retracting
    table aggregate converges to: a symbol's changed total moves within its
    industry instead of being counted twice.
    """
    return (symbol_totals.where(F.col("industry").isNotNull())
            .groupBy("industry")
            .agg(F.count("*").alias("symbols"), F.sum("shares").alias("shares")))


def reduce_by_first(trades: DataFrame, key: str = "symbol",
                    keep: Sequence[str] = ("sector", "industry", "customerId", "sharePrice",
                                           "transactionTimestamp", "purchase"),
                    summed: str = "shares",
                    order: Sequence[str] = ARRIVAL_ORDER,
                    column_order: Sequence[str] | None = None) -> DataFrame:
    """Merge all records of a key into one: the first record's fields
    (nulls included) with ``summed`` added up as a 64-bit sum."""
    first = F.min_by(F.struct(*[F.col(c) for c in keep]), arrival(order))
    out = (trades.where(F.col(key).isNotNull())
           .groupBy(key)
           .agg(first.alias("_first"), F.sum(F.col(summed).cast("long")).alias(summed)))
    return out.select(key, *[F.col(summed) if c == summed else F.col(f"_first.{c}").alias(c)
                             for c in column_order or [*keep, summed]])


def top_k_per_group(df: DataFrame, group: str, value: str, item: str, k: int = 5,
                    ascending: bool = False) -> DataFrame:
    """Rank ``item`` by ``value`` within each ``group``, keeping ranks 1..k.

    Ties go to the smaller item in code-point order, so the ranking is
    exact and deterministic.  The rank filter is planned as a window group
    limit: each map task keeps only its own top k per group before the
    shuffle, so a large group never reaches one task whole.
    """
    by_value = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(group).orderBy(by_value, F.col(item).asc())
    return (df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int").alias("rank"), item, value))


def top_symbols(symbol_totals: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` symbols by total shares per (non-null) industry."""
    return top_k_per_group(symbol_totals.where(F.col("industry").isNotNull()),
                           "industry", "shares", "symbol", k)


def leaderboard_text(ranked: DataFrame, group: str = "industry", rank: str = "rank",
                     item: str = "symbol", value: str = "shares",
                     extra_group: Sequence[str] = ()) -> DataFrame:
    """Render ranked rows as '0) CC: 1,234 1) D: 5' per group.

    Ranks are printed from 0, totals with comma thousands separators,
    entries joined by single spaces.  Each group holds at most k rows, so
    the collected list is bounded.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(rank), F.col(item), F.col(value))))
    text = F.array_join(
        F.transform(entries, lambda e: F.concat(
            (e[rank] - 1).cast("string"), F.lit(") "), e[item], F.lit(": "),
            F.format_number(e[value], 0))),
        " ")
    return ranked.groupBy(group, *extra_group).agg(text.alias("leaderboard"))
