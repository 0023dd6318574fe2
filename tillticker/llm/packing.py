"""Packing token sequences of many lengths into as few fixed-size ones as it
can, by best fit over a histogram of lengths.

The plan works on counts: "so many sequences take three pieces of length 300
at offset 124".  It is as small as the number of different lengths allows,
whatever the number of documents.  Pieces then take their planned slots by
their rank among the pieces of the same length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillticker.llm.ranks import shuffled, totals_before
from tillticker.llm.storage import text_of
from tillticker.llm.tokens import TextEncoder, text_blocks

CAPACITY = 1024
PLAN_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids with ``end_id`` after them, as pieces of at most
    ``capacity`` ids: doc_id, piece, start, length, ids (little-endian
    unsigned 32-bit).

    Only longer documents are cut.  Their first piece is the short one, if
    any.  A null text counts as empty and is one piece of the end id.
    """
    def encode(batches):
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            for at, n in text_blocks(batch.column("text")):
                ids, counts = encoder.encode(batch.column("text").slice(at, n))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                short = counts - (pieces - 1) * capacity
                start = np.where(piece > 0, short[doc] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, short[doc])
                ends = np.cumsum(length)
                data = ids.tobytes()
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(at, n).take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids": pa.array([data[4 * (e - k):4 * e] for e, k in zip(ends.tolist(), length.tolist())],
                                    pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary")


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Slots for ``counts[length]`` pieces of each length, longest first, each
    into the sequence with the least room that still holds it.

    A row (see PLAN_SCHEMA) places the pieces of a length with ranks from
    first_rank up to end_rank: per_sequence of them, side by side from
    first_offset, in each sequence from first_sequence on.
    """
    plan, used = [], 0
    groups: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, sequences)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((r for r in groups if r >= length), default=capacity)
            first, n = groups[room].pop() if room in groups else (used, left)
            if room in groups and not groups[room]:
                del groups[room]
            fit = room // length
            filled = min(n, left // fit)
            each = fit if filled else left
            filled = filled or 1
            plan.append((length, rank, rank + filled * each, first, each, capacity - room))
            rank, left = rank + filled * each, left - filled * each
            if room - each * length:
                groups.setdefault(room - each * length, []).append((first, filled))
            if first == used:
                used += filled
            elif n > filled:
                groups.setdefault(room, []).append((first + filled, n - filled))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, seed: int = 7) -> DataFrame:
    """Adds sequence_id and offset to rows with doc_id, piece and length.

    Other columns stay as they are.  ``pieces`` is read several times, so it
    should be settled or a written table.  Lengths are from 1 to ``capacity``.
    Repeated rows are pieces of their own; no rows give no sequences.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # a row for each length
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), PLAN_SCHEMA)
    ranked = totals_before(pieces.withColumn("_order", shuffled("doc_id", seed)), "length", "_order", "piece",
                           F.lit(1), "_rank")
    slot = F.col("_rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), "length").where("_rank >= first_rank and _rank < end_rank")
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(slot / F.col("per_sequence")))
            .withColumn("offset", F.col("first_offset") + slot % F.col("per_sequence") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))
