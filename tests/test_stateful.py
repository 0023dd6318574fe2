"""The caller-supplied stateful map against one window over the whole key."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillticker.operators.stateful import stateful_map
from tillticker.plans.retail import _reward_totals


@pytest.mark.parametrize("slice_seconds", [7, 60, None])
def test_running_totals_across_slices(spark, slice_seconds):
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(400):
        cust = None if i % 13 == 0 else ("house" if i % 3 else f"c{i % 9}")
        rows.append((base + dt.timedelta(seconds=i // 2), i % 2, i, cust, (i * 7) % 23 - 5))
    df = spark.createDataFrame(rows, "record_ts timestamp, record_partition int, record_offset long, "
                                     "customerId string, rewardsPoints long")
    got = stateful_map(df, "customerId", _reward_totals,
                       "record_offset long, customerId string, rewardsPoints long, totalRewardPoints long",
                       "customerId string, total long", slice_seconds=slice_seconds, partitions=3)
    w = Window.partitionBy("customerId").orderBy("record_ts", "record_partition", "record_offset")
    want = df.select("record_offset", F.sum("rewardsPoints").over(
        w.rowsBetween(Window.unboundedPreceding, 0)).alias("t"))
    assert {r[0]: r[1] for r in got.select("record_offset", "totalRewardPoints").collect()} == \
        {r[0]: r[1] for r in want.collect()}


def test_stream_form_keeps_state_across_batches(spark, scratch):
    # Defined here so it is shipped to Python workers by value.
    def _running(key, rows, state):
        total = int(state[0]) if state else 0
        running = rows["rewardsPoints"].astype("int64").cumsum() + total
        return rows[["record_offset"]].assign(totalRewardPoints=running), (int(running.iloc[-1]),)

    from tillticker.operators.stateful import stateful_map_stream
    from tillticker.streaming.runner import drain, start_files
    base = dt.datetime(2026, 3, 2)
    schema = "record_ts timestamp, record_partition int, record_offset long, customerId string, rewardsPoints long"
    landing = f"{scratch}/landing"
    batches = [[(base, 0, 1, "a", 5), (base, 0, 2, "b", 1)], [(base, 0, 3, "a", -2), (base, 0, 4, None, 7)],
               [(base, 0, 5, "a", 4), (base, 0, 6, None, 1)]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    out = stateful_map_stream(stream, "customerId", _running, "record_offset long, totalRewardPoints long",
                              "total long")
    drain(start_files(out, f"{scratch}/out", f"{scratch}/ckpt"), 300)
    got = {r[0]: r[1] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {1: 5, 2: 1, 3: 3, 4: 7, 5: 7, 6: 8}
