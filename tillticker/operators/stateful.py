"""Caller-supplied per-key state over records in arrival order.

On a stream the caller writes ``fn(key, rows, state) -> (out, state)`` for
one key's rows of a micro-batch, run by ``applyInPandasWithState``; the
state lives in the state store between micro-batches.

On a table the caller writes a vectorized ``fn(rows, states) -> (out,
states)`` over many keys at once, so the per-key cost of a Python call is
paid per Arrow batch instead.  The records are cut into consecutive time
slices; each slice meets the state left by the previous one in the same
hash partition, so no call ever sees more than one slice of a key, and the
state between slices is an ordinary (checkpointed) DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StructField, StructType,
                               _parse_datatype_string)

from tillticker.schemas import ARRIVAL_ORDER
from tillticker.session import checkpoint_root

StateFn = Callable[[tuple, pd.DataFrame, "tuple | None"], "tuple[pd.DataFrame, tuple | None]"]
BatchStateFn = Callable[[pd.DataFrame, pd.DataFrame], "tuple[pd.DataFrame, pd.DataFrame]"]
# Stands for a null key where pandas needs a comparable value.
_NULL_KEY = "\u0000null"


def _struct(schema) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def stateful_map_stream(df: DataFrame, key: str, fn: StateFn, output_schema, state_schema,
                        order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Streaming form: append the rows ``fn`` returns per key and batch."""
    order = list(order)

    def call(k, pdfs, state):
        rows = pd.concat(list(pdfs), ignore_index=True).sort_values(order, kind="stable", ignore_index=True)
        out, new_state = fn(k, rows, state.get if state.exists else None)
        if new_state is None:
            if state.exists:
                state.remove()
        else:
            state.update(tuple(new_state))
        yield out

    return df.groupBy(key).applyInPandasWithState(
        call, _struct(output_schema), _struct(state_schema), "append", GroupStateTimeout.NoTimeout)


def stateful_map(df: DataFrame, key: str, fn: BatchStateFn, output_schema, state_schema,
                 order: Sequence[str] = ARRIVAL_ORDER, slice_rows: int = 10_000_000,
                 slice_seconds: int | None = None, partitions: int | None = None) -> DataFrame:
    """Table form: run a vectorized caller function over consecutive time
    slices, carrying each key's state from slice to slice.

    ``fn(rows, states) -> (out, new_states)`` receives many keys at once:
    ``rows`` sorted by key and arrival order, ``states`` the previous state
    rows (key plus state columns) of those keys that have one.  It returns
    output rows and the new state rows of the keys it saw; keys it did not
    see keep their state.  Rows are hash-partitioned by key and sorted
    within partitions, and a partition is handed over in Arrow batches cut
    at key boundaries, so one call holds whole keys but never a whole
    partition.  Slices are ``slice_seconds`` wide or, by default, sized for
    about ``slice_rows`` records, bounding what a hot key brings to one
    call.  Each slice is checkpointed, so its state is computed once.
    """
    spark = df.sparkSession
    checkpoint_root(spark)  # fails early when no shared checkpoint folder is set
    out_schema, st_schema = _struct(output_schema), _struct(state_schema)
    t0 = order[0]
    bounds = df.agg(F.min(t0).alias("lo"), F.max(t0).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], out_schema)
    if slice_seconds:
        step = dt.timedelta(seconds=slice_seconds)
    else:
        slices = max(1, -(-int(bounds["n"]) // int(slice_rows)))
        step = (bounds["hi"] - bounds["lo"]) / slices + dt.timedelta(microseconds=1)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_fields = [f for f in df.schema.fields]
    st_fields = [f for f in st_schema.fields if f.name != key]
    st_names = [f.name for f in st_fields]
    tagged = StructType([StructField(f.name, f.dataType, True) for f in row_fields]
                        + [StructField(f.name, f.dataType, True) for f in st_fields]
                        + [StructField("_tag", IntegerType(), False), StructField("_kh", LongType(), True)])
    result = StructType(list(out_schema.fields)
                        + [StructField(f"_state_{c}", f.dataType, True) for c, f in zip(st_names, st_fields)]
                        + [StructField("_state_key", df.schema[key].dataType, True),
                           StructField("_is_state", BooleanType(), False)])
    out_cols = out_schema.fieldNames()
    row_cols = [f.name for f in row_fields]

    def run(chunk: pd.DataFrame) -> pd.DataFrame:
        recs = chunk[chunk["_tag"] == 1][row_cols].reset_index(drop=True)
        prev = chunk[chunk["_tag"] == 0][[key, *st_names]].reset_index(drop=True)
        if len(recs):
            out, new = fn(recs, prev)
            seen = set(recs[key].fillna(_NULL_KEY).tolist())
            kept = prev[~prev[key].fillna(_NULL_KEY).isin(seen)]
            states = pd.concat([new[[key, *st_names]], kept], ignore_index=True)
        else:
            out, states = pd.DataFrame(columns=out_cols), prev
        out = out.reindex(columns=out_cols).reset_index(drop=True)
        n, m = len(out), len(states)
        frame = {c: list(out[c]) + [None] * m for c in out_cols}
        for c in st_names:
            frame[f"_state_{c}"] = [None] * n + list(states[c])
        frame["_state_key"] = [None] * n + list(states[key])
        frame["_is_state"] = [False] * n + [True] * m
        return pd.DataFrame(frame)

    def per_partition(batches):
        carry = None
        for batch in batches:
            data = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            if not len(data):
                continue
            last = data["_kh"].iloc[-1]
            done = data[data["_kh"] != last]
            carry = data[data["_kh"] == last]
            if len(done):
                yield run(done)
        if carry is not None and len(carry):
            yield run(carry)

    state_df = spark.createDataFrame([], StructType(
        [StructField(key, df.schema[key].dataType, True)] + st_fields))
    outputs = []
    lo = bounds["lo"]
    while lo <= bounds["hi"]:
        hi = lo + step
        recs = df.where((F.col(t0) >= F.lit(lo)) & (F.col(t0) < F.lit(hi)))
        both = (recs.select(*row_cols, *[F.lit(None).cast(f.dataType).alias(f.name) for f in st_fields],
                            F.lit(1).alias("_tag"))
                .unionByName(state_df.select(
                    *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != key else F.col(key)
                      for f in row_fields],
                    *st_names, F.lit(0).alias("_tag")))
                .withColumn("_kh", F.xxhash64(key)))
        ordered = both.repartition(n_parts, key).sortWithinPartitions("_kh", key, "_tag", *order)
        res = ordered.mapInPandas(per_partition, result).checkpoint(eager=True)
        outputs.append(res.where(~F.col("_is_state")).select(*out_cols))
        state_df = res.where(F.col("_is_state")).select(
            F.col("_state_key").alias(key), *[F.col(f"_state_{c}").alias(c) for c in st_names])
        lo = hi
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out
