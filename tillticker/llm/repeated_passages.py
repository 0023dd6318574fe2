"""Removal of byte strings that occur more than once anywhere in a corpus.

A string of ``length`` bytes has an anchor: the shorter string in it with the
smallest hash.  Equal strings have equal anchors at the same place, so the
start positions of a text fall into runs of neighbours with one anchor, and
only runs that share an anchor can hold equal strings.  Runs whose whole
bytes are equal need no further look.  The others, at the edges of copied
passages, are brought together by anchor.  There the suffixes that begin at
their positions are merge-sorted by the hash of their first ``length`` bytes,
taken from prefix hashes; a binary search on the same hashes finds how far two
neighbours in that order agree, and their bytes are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillticker.llm.bytescan import PrefixHashes, joined_bytes
from tillticker.llm.storage import text_of, written
from tillticker.llm.tokens import text_blocks

LENGTH = 400
ANCHOR_BYTES = 64
CROWD = 20_000      # different runs at an anchor that one task compares; beyond, strings are counted as rows
_PLACE_BITS = 31    # no text has 2^31 bytes


def anchored_runs(texts: pa.Array, length: int, anchor_bytes: int):
    """(text, first, starts, anchor, content) of every run: arrays of the text's
    number, the run's first start in the text, how many starts it has, the
    anchor's hash, and a hash of all the bytes that its strings cover."""
    data, bounds = joined_bytes(texts)
    width = length - anchor_bytes + 1
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 5
    hashes = PrefixHashes(data)
    grams = np.arange(len(data) - anchor_bytes + 1)
    found = hashes.of(grams, grams + anchor_bytes)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    best, size = (found & ~low) | grams.astype(np.uint64), 1
    while size * 2 <= width:
        best, size = np.minimum(best[:-size], best[size:]), size * 2
    best = np.minimum(best[:len(data) - length + 1], best[width - size:])
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    starts = np.arange(len(best))
    starts = starts[starts + length <= bounds[text[starts] + 1]]
    if not len(starts):
        return [np.zeros(0, np.int64)] * 5
    anchor, text = (best[starts] & low).astype(np.int64), text[starts]
    edge = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    first, text, anchor = starts[edge], text[edge], anchor[edge]
    count = np.diff(np.concatenate([edge, [len(starts)]]))
    content = hashes.of(first, first + count + length - 1)
    return text, first - bounds[text], count, found[anchor].view(np.int64), content.view(np.int64)


def _common(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes from ``a`` and from ``b`` on agree, up to ``most``."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def repeated_starts(runs: list[bytes], length: int) -> list[np.ndarray]:
    """For each run the starts whose string also begins elsewhere among ``runs``."""
    data = np.frombuffer(b"".join(runs), np.uint8)
    ends = np.cumsum([len(r) for r in runs])
    begins = ends - [len(r) for r in runs]
    counts = ends - begins - length + 1
    owner = np.repeat(np.arange(len(runs)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
    hashes = PrefixHashes(data)
    keys = hashes.of(starts, starts + length)
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    repeated = np.zeros(len(starts), bool)
    # A pair whose predecessors are also a pair belongs to the same agreement.
    a, b = order[same], order[same + 1]
    partner = np.full(len(starts) + 1, -2)
    partner[a] = b
    inner = (a > 0) & (partner[a - 1] == b - 1) & (owner[a - 1] == owner[a]) & (owner[b - 1] == owner[b])
    a, b = a[~inner], b[~inner]
    agreed = _common(hashes, starts[a], starts[b], np.minimum(ends[owner[a]] - starts[a], ends[owner[b]] - starts[b]))
    raw = data.tobytes()
    for i, j, x, y, n in zip(a.tolist(), b.tolist(), starts[a].tolist(), starts[b].tolist(), agreed.tolist()):
        if n >= length and raw[x:x + n] == raw[y:y + n]:
            repeated[i:i + n - length + 1] = repeated[j:j + n - length + 1] = True
    return [np.flatnonzero(part) for part in np.split(repeated, np.cumsum(counts)[:-1])]


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted starts as spans of neighbouring ones: (first, end of the last string)."""
    gap = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.concatenate([[0], gap + 1])], starts[np.concatenate([gap, [len(starts) - 1]])] + length


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES,
                   crowd: int = CROWD) -> DataFrame:
    """Each document without the bytes that a repeated string covers.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept (the remaining bytes, in order).  A string counts as repeated when
    it also begins anywhere else, in the same document too.  Null texts count
    as empty, and texts shorter than ``length`` stay whole.  doc_id must be
    unique.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))

    def find(batches):
        for batch in batches:
            for at, n in text_blocks(batch.column("text")):
                text, *rest = anchored_runs(batch.column("text").slice(at, n), length, anchor_bytes)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(at, n).take(pa.array(text)),
                                       **dict(zip(("first", "starts", "anchor", "content"), rest))})

    def cut(batches):
        """The bytes of a document's wanted runs; at crowded anchors a row for each string."""
        for batch in batches:
            for doc, text, runs in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                       batch.column("runs").to_pylist()):
                if not runs:
                    continue
                data = text.cast(pa.binary()).as_py()
                rows = []
                for run in runs:
                    part = data[run["first"]:run["first"] + run["starts"] + length - 1]
                    if run["crowded"]:
                        at = np.arange(run["starts"])
                        keys = PrefixHashes(np.frombuffer(part, np.uint8)).of(at, at + length).view(np.int64)
                        rows += [(k, doc, run["first"] + i, None) for i, k in enumerate(keys.tolist())]
                    else:
                        rows.append((run["anchor"], doc, run["first"], part))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["key", "doc_id", "first", "data"])

    def compare(batches):
        """Repeated spans from runs sorted by anchor; a block ends where an anchor does."""
        def spans(held):
            rows = [(doc, first + a, first + b)
                    for (_, doc, first, _), found in zip(held, repeated_starts([h[3] for h in held], length))
                    if len(found) for a, b in zip(*(s.tolist() for s in _spans(found, length)))]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([],) * 3)],
                                              ["doc_id", "start", "end"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "first", "data"))):
                if size > 2 << 20 and row[0] != held[-1][0]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield spans(held)

    def strip(batches):
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                        batch.column("spans").to_pylist()):
                data = text.cast(pa.binary()).as_py()
                kept, at, removed = [], 0, 0
                end = None
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if end is None or span[0] > end:
                        removed += 1
                        kept.append(data[at:span[0]])
                        end = span[1]
                    end = at = max(end, span[1])
                kept = b"".join([*kept, data[at:]])
                rows.append((doc, len(data), len(data) - len(kept), removed, kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                *[pa.int64()] * 4, pa.binary()))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    runs = written(texts.mapInArrow(find, "doc_id long, first long, starts long, anchor long, content long"))
    contents = runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"),
                                                     F.min(F.struct("doc_id", "first", "starts")).alias("one"))
    shared = (contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.max("copies").alias("most"))
              .where("contents > 1 or most > 1"))
    contents = written(contents.join(shared.drop("most"), "anchor"))
    whole = runs.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"]) \
        .select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("starts") + length - 1).alias("end"))
    wanted = (contents.where("contents > 1")
              .select("one.*", "anchor", (F.col("contents") > crowd).alias("crowded"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("first", "starts", "anchor", "crowded")).alias("runs")))
    parts = texts.join(wanted, "doc_id", "left").mapInArrow(cut, "key long, doc_id long, first long, data binary")
    edges = (parts.where("data is not null").repartition("key").sortWithinPartitions("key")
             .mapInArrow(compare, "doc_id long, start long, end long"))
    spans = whole.union(edges)
    if not contents.where(F.col("contents") > crowd).isEmpty():
        strings = parts.where("data is null")
        again = strings.groupBy("key").count().where("count > 1").select("key")
        spans = spans.union(strings.join(again, "key").select("doc_id", "first", F.col("first") + length))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
