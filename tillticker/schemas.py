"""Declared schemas of the landed logs.

Every log row is an envelope (where and when the record landed) followed
by the decoded payload.  Schemas are fixed and applied on read; nothing is
inferred from the data.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

ENVELOPE = [
    StructField("record_offset", LongType()),
    StructField("record_partition", IntegerType()),
    StructField("record_ts", TimestampType()),
]

# Arrival order of records: across partitions by broker time, then by
# partition and position.  record_offset is unique per log, so this is a
# total order.
ARRIVAL_ORDER = ("record_ts", "record_partition", "record_offset")

PURCHASE_FIELDS = [
    StructField("firstName", StringType()),
    StructField("lastName", StringType()),
    StructField("customerId", StringType()),
    StructField("creditCardNumber", StringType()),
    StructField("itemPurchased", StringType()),
    StructField("department", StringType()),
    StructField("employeeId", StringType()),
    StructField("quantity", IntegerType()),
    StructField("price", DoubleType()),
    StructField("purchaseDate", TimestampType()),
    StructField("zipCode", StringType()),
    StructField("storeId", StringType()),
]
PURCHASE = StructType(PURCHASE_FIELDS)
PURCHASE_COLUMNS = [f.name for f in PURCHASE_FIELDS]

TRADE_FIELDS = [
    StructField("symbol", StringType()),
    StructField("sector", StringType()),
    StructField("industry", StringType()),
    StructField("customerId", StringType()),
    StructField("shares", IntegerType()),
    StructField("sharePrice", DoubleType()),
    StructField("transactionTimestamp", TimestampType()),
    StructField("purchase", BooleanType()),
]
TRADE = StructType(TRADE_FIELDS)
TRADE_COLUMNS = [f.name for f in TRADE_FIELDS]

TICK = StructType([StructField("price", DoubleType()),
                   StructField("symbol", StringType())])

BEER_FIELDS = [
    StructField("currency", StringType()),
    StructField("totalSale", DoubleType()),
    StructField("numberCases", IntegerType()),
    StructField("beerType", StringType()),
]
BEER_CURRENCIES = ("EURO", "DOLLAR", "POUND")

KEYED = [StructField("record_key", StringType())]
TEXT_FIELDS = [StructField("topic", StringType()),
               StructField("record_key", StringType()),
               StructField("value", StringType())]

LOG_SCHEMAS: dict[str, StructType] = {
    "purchase_log": StructType(ENVELOPE + PURCHASE_FIELDS),
    "trade_log": StructType(ENVELOPE + KEYED + TRADE_FIELDS),
    "ticker_updates": StructType(ENVELOPE + KEYED + [StructField("tick", TICK)]),
    "news_items": StructType(ENVELOPE + KEYED + [StructField("headline", StringType())]),
    "beer_orders": StructType(ENVELOPE + BEER_FIELDS),
    "text_records": StructType(ENVELOPE + TEXT_FIELDS),
    "inbound_messages": StructType(ENVELOPE + TEXT_FIELDS),
}
