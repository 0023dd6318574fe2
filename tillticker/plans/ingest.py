"""Raw message ingestion: one pass over landed JSON decodes purchases and
trades and sets aside every record that cannot be decoded, with a reason.
Also the JSON encoding of purchases for the outbound topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillticker.plans.retail import expensive, masked, purchases
from tillticker.schemas import PURCHASE_COLUMNS, TRADE_COLUMNS
from tillticker.sources import json_codec as jc
from tillticker.sources.logs import read_log

PURCHASE_TOPIC = "retail_purchases"
TRADE_TOPIC = "market_trades"
_FIELDS = list(dict.fromkeys(PURCHASE_COLUMNS + TRADE_COLUMNS))

PURCHASE_OUT = ["record_offset", "record_ts", *PURCHASE_COLUMNS]
TRADE_OUT = ["record_offset", "record_ts", "record_key", *TRADE_COLUMNS]


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per landed record: segments landed twice repeat whole rows
    under the same offset, so the offset identifies a record."""
    return raw.dropDuplicates(["record_offset"])


def decode_messages(raw: DataFrame) -> DataFrame:
    """Decode purchase and trade messages in one pass.

    Returns the typed purchase and trade columns side by side plus
    ``reason``: null for an accepted record, else a short label of why it
    was rejected.  Purchases need a readable purchaseDate; a trade's time
    may be absent but not unreadable.
    """
    parsed = jc.parse_object(F.col("value"), _FIELDS)
    d = raw.withColumn("_p", parsed)
    p = lambda c: F.col("_p")[c]
    is_obj = jc.is_json_object(F.col("value"), F.col("_p"))
    quantity, bad_q = jc.number(p("quantity"), "int", 0)
    price, bad_p = jc.number(p("price"), "double", 0.0)
    shares, bad_s = jc.number(p("shares"), "int", 0)
    share_price, bad_sp = jc.number(p("sharePrice"), "double", 0.0)
    pdate = jc.any_time(p("purchaseDate"))
    tts = jc.zoned_time(p("transactionTimestamp"))
    is_purchase = F.col("topic") == F.lit(PURCHASE_TOPIC)
    is_trade = F.col("topic") == F.lit(TRADE_TOPIC)
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(~is_obj, F.lit("not a complete JSON object"))
              .when(is_purchase & (bad_q | bad_p), F.lit("numeric field is not a number"))
              .when(is_purchase & p("purchaseDate").isNull(), F.lit("missing purchaseDate"))
              .when(is_purchase & pdate.isNull(), F.lit("unreadable purchaseDate"))
              .when(is_trade & (bad_s | bad_sp), F.lit("numeric field is not a number"))
              .when(is_trade & p("transactionTimestamp").isNotNull() & tts.isNull(),
                    F.lit("unreadable transactionTimestamp"))
              .when(~(is_purchase | is_trade), F.lit("unknown topic")))
    strings = [c for c in _FIELDS if c not in ("quantity", "price", "purchaseDate", "shares",
                                                "sharePrice", "transactionTimestamp", "purchase")]
    return d.select(
        "record_offset", "record_partition", "record_ts", "topic", "record_key", "value",
        *[p(c).alias(c) for c in strings],
        quantity.alias("quantity"), price.alias("price"), pdate.alias("purchaseDate"),
        shares.alias("shares"), share_price.alias("sharePrice"),
        tts.alias("transactionTimestamp"), jc.flag(p("purchase")).alias("purchase"),
        reason.alias("reason"))


def decoded(spark: SparkSession, source_dir: str, *topics: str) -> DataFrame:
    """Landed raw messages of ``topics`` (all when none are named), one per
    record, decoded with reject reasons."""
    raw = read_log(spark, source_dir, "inbound_messages")
    return decode_messages(distinct_records(raw.where(F.col("topic").isin(*topics)) if topics else raw))


def accepted_purchases(dec: DataFrame) -> DataFrame:
    """Purchases that decoded, in the typed purchase layout."""
    return dec.where((F.col("topic") == PURCHASE_TOPIC) & F.col("reason").isNull()).select(*PURCHASE_OUT)


def accepted_trades(dec: DataFrame) -> DataFrame:
    """Trades that decoded, in the typed trade layout."""
    return dec.where((F.col("topic") == TRADE_TOPIC) & F.col("reason").isNull()).select(*TRADE_OUT)


def rejects(dec: DataFrame) -> DataFrame:
    """Purchase and trade messages that did not decode, with the reason."""
    return (dec.where(F.col("topic").isin(PURCHASE_TOPIC, TRADE_TOPIC) & F.col("reason").isNotNull())
            .select("record_offset", "topic", "value", "reason"))


def purchase_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed purchases decoded from raw JSON messages."""
    return accepted_purchases(decoded(spark, source_dir, PURCHASE_TOPIC))


def trade_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed trades decoded from raw JSON messages."""
    return accepted_trades(decoded(spark, source_dir, TRADE_TOPIC))


def message_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw purchase and trade messages that could not be decoded."""
    return rejects(decoded(spark, source_dir, PURCHASE_TOPIC, TRADE_TOPIC))


def strict(dec: DataFrame) -> DataFrame:
    """Fail the job on the first rejected record instead of setting it aside."""
    return dec.withColumn("reason", F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("rejected record_offset "), F.col("record_offset").cast("string"),
                               F.lit(": "), F.col("reason")))))


def encode_purchase_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked purchases as JSON objects, null fields left out."""
    return masked(purchases(spark, source_dir)).select(
        "record_offset", jc.to_json_object(PURCHASE_COLUMNS).alias("json"))


def keyed_records(df: DataFrame) -> DataFrame:
    """Records as the topic sink takes them: 8-byte key, JSON value."""
    return df.select("record_offset", jc.long_key_bytes("record_key").alias("key"),
                     jc.to_json_object(PURCHASE_COLUMNS).alias("value"))


def write_keyed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expensive purchases keyed by purchase time, ready for the topic."""
    return keyed_records(expensive(masked(purchases(spark, source_dir))))
