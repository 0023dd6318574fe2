"""Near duplicates by the Jaccard similarity of word shingles.

All sets are ordered alike, rare shingles first.  Two sets as similar as the
threshold must then share a shingle among the first few of each, so only
these prefixes are joined.  Sizes and positions rule out most of the pairs
that meet there, and the rest are verified on their texts, once per pair.

Documents with equal sets are one node from the start.  Where many nodes meet
at one shingle, each is first compared with the few that have the least of
their own before it: the likeliest to be similar to all others.  Then only
nodes that these links leave in different groups are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillticker.llm.bytescan import mixed, shingle_sets
from tillticker.llm.components import components, merged
from tillticker.llm.storage import settled, text_of, written
from tillticker.llm.tokens import text_blocks

CENTRES = 4
SKETCH_BITS = 512
LARGE, LARGE_BITS = 512, 4096  # sets of so many shingles have a second, finer sketch
FREQUENT = 200_000       # shingles known to be frequent; the order of all others is arbitrary but the same everywhere
_BUNDLE = 2_000_000      # shingles counted at a time in a task
_TEXT_BYTES = 1 << 20    # text cut into shingles at a time, which takes many times its size in memory


def _set_id(shingles: np.ndarray) -> int:
    return int(mixed(mixed(shingles ^ np.uint64(0xA5)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> list[int]:
    """For each of ``bits`` parts of all shingles, whether the set has an odd
    number of them.  Two sets differ in at least as many shingles as bits."""
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _sets(batches, words):
    for batch in batches:
        for at, n in text_blocks(batch.column("text"), _TEXT_BYTES):
            yield batch.column("doc_id").slice(at, n), shingle_sets(batch.column("text").slice(at, n), words)


def frequent_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of the corpus, sorted, and how many documents
    have them: at most FREQUENT, from counts over all documents."""
    def count(batches):
        held, size = [], 0

        def often():
            every = np.sort(np.concatenate(held))
            edges = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1], [True]]))
            values, counts = every[edges[:-1]], np.diff(edges)
            often = counts > 1
            return pa.record_batch({"shingle": values[often].view(np.int64), "n": counts[often]})

        for _, sets in _sets(batches, words):
            held, size = held + sets, size + sum(map(len, sets))
            if size > _BUNDLE:
                yield often()
                held, size = [], 0
        if held:
            yield often()

    top = (texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    values = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], top["n"].to_numpy(np.int64)[order]


def _rare_first(shingles, frequent, counts):
    if not len(frequent):
        return shingles
    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
    known = np.where(frequent[at] == shingles, counts[at], 0)
    return shingles[np.argsort(known, kind="stable")] if known.any() else shingles


def _may_link(size_a, size_b, place_a, place_b, percent) -> Column | np.ndarray:
    """Whether two sets can be similar enough, by their sizes and by how much
    follows a shared shingle at these places."""
    after_a, after_b = size_a - place_a, size_b - place_b
    needed = percent * (size_a + size_b)
    return ((100 * size_a >= percent * size_b) & (100 * size_b >= percent * size_a)
            & ((100 + percent) * after_a >= needed) & ((100 + percent) * after_b >= needed))


def _meetings(batches, percent, centres):
    """From postings sorted by shingle, repeated ones side by side: a row (a, b)
    for each node and the first nodes at the same shingle, and the postings
    themselves, without b, of shingles at which more nodes meet than that covers."""
    names = ["shingle", "node", "size", "place"]
    head, seen = None, 0  # the first postings of the last shingle, and how many it has had
    latest = None
    for batch in batches:
        columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
        if not len(columns[0]):
            continue
        shingle, node = columns[:2]
        fresh = np.concatenate([[latest != (shingle[0], node[0])],
                                (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])])
        latest = shingle[-1], node[-1]
        columns = [c[fresh] for c in columns]
        if not len(columns[0]):
            continue
        carried = 0
        if head is not None and head[0][0] == columns[0][0]:
            carried = len(head[0])
            columns = [np.concatenate([h, c]) for h, c in zip(head, columns)]
        shingle, node, size, place = columns
        new = np.concatenate([[True], shingle[1:] != shingle[:-1]])
        start = np.flatnonzero(new)[np.cumsum(new) - 1]
        index = np.arange(len(shingle)) - start
        if carried:
            index[(start == 0) & (np.arange(len(shingle)) >= carried)] += seen - carried
        fresh = np.arange(len(shingle)) >= carried
        pairs = []
        for k in range(centres):
            x = np.flatnonzero(fresh & (index > k))
            y = start[x] + k
            x, y = (v[_may_link(size[x], size[y], place[x], place[y], percent)] for v in (x, y))
            pairs.append(np.stack([np.minimum(node[x], node[y]), np.maximum(node[x], node[y])], 1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        # A shingle is crowded from its (centres + 2)th node on; then its first ones count too.
        crowded = fresh & (index > centres)
        first = np.flatnonzero(index == centres + 1)
        first = first[fresh[first]]
        crowded = np.concatenate([np.flatnonzero(crowded), *[start[first] + k for k in range(centres + 1)]])
        yield pa.record_batch({
            "a": np.concatenate([pairs[:, 0], node[crowded]]),
            "b": pa.array(np.concatenate([pairs[:, 1], node[crowded]]),
                          mask=np.arange(len(pairs) + len(crowded)) >= len(pairs)),
            **{n: np.concatenate([np.zeros(len(pairs), c.dtype), c[crowded]])
               for n, c in zip(("shingle", "size", "place"), (shingle, size, place))}})
        last = start[-1]
        seen = int(index[-1]) + 1
        head = [c[last:last + centres + 1].copy() for c in columns]


def _size_step(size) -> Column:
    return F.floor(32 * F.log(size)).cast("int")


def _look_ups(placed: DataFrame, taken: DataFrame, percent: int) -> DataFrame:
    """The steps of size at which each node outside its shingle's largest group looks
    for others: those that its own size and place allow and that another group has taken."""
    size, place, step = F.col("size"), F.col("place"), F.col("step")
    least, most = percent * size / 100, (100 * size - (100 + percent) * place) / percent
    elsewhere = (F.col("one") != F.col("component")) | (F.col("other") != F.col("component"))
    return (placed.where((F.col("component") != F.col("largest")) & (least <= most)).join(taken, "shingle")
            .where(step.between(_size_step(least), _size_step(most)) & elsewhere).drop("one", "other"))


def _taken_steps(placed: DataFrame) -> DataFrame:
    """The steps of size that each shingle's nodes have, with two of the groups there if there are more than one."""
    return (placed.groupBy("shingle", _size_step(F.col("size")).alias("step"))
            .agg(F.min("component").alias("one"), F.max("component").alias("other")))


def _apart(crowded: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes in different groups that meet at a crowded
    shingle and may link there.

    One of the two is outside the shingle's largest group, so only such nodes
    look for others, and only among the sizes that their own place allows and
    at which another group has nodes.  Sketches rule out most pairs whose sets
    differ too much elsewhere.
    """
    placed = settled(crowded.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    largest = (placed.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    size, place = F.col("size"), F.col("place")
    taken = _taken_steps(placed)
    placed = placed.join(largest, "shingle").join(sketches, "node")
    others = placed.select("shingle", _size_step(size).alias("step"),
                           *[F.col(c).alias(f"{c}_b") for c in ("node", "size", "place", "component", "sketch")])
    differ = sum((F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i))))
                  for i in range(SKETCH_BITS // 64)), F.lit(0))
    return (_look_ups(placed, taken, percent).join(others, ["shingle", "step"])
            .where((F.col("component") != F.col("component_b"))
                   & _may_link(size, F.col("size_b"), place, F.col("place_b"), percent)
                   & ((100 + percent) * differ <= (100 - percent) * (size + F.col("size_b"))))
            .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct())


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their sketches don't rule out."""
    def close(sketch):
        differ = F.aggregate(F.zip_with(f"{sketch}_a", f"{sketch}_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                             F.lit(0), lambda total, n: total + n)
        return F.coalesce((100 + percent) * differ <= (100 - percent) * (F.col("size_a") + F.col("size_b")), F.lit(True))

    side = lambda c: sketches.toDF(c, *[f"{name}_{c}" for name in sketches.columns[1:]])
    return pairs.join(side("a"), "a").join(side("b"), "b").where(close("sketch") & close("fine")).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, first: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; ``first`` names a document of each node."""
    def verify(batches):
        for batch in batches:
            keep = []
            for at, n in text_blocks(batch.column("text_a"), _TEXT_BYTES):
                left, right = (shingle_sets(batch.column(c).slice(at, n), words) for c in ("text_a", "text_b"))
                for a, b in zip(left, right):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.record_batch({c: batch.column(c).filter(pa.array(keep, pa.bool_())) for c in ("a", "b")})

    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = written(texts.join(first.join(wanted, "node"), "doc_id").select("node", "text"))
    side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b") \
        .mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, centres: int = CENTRES) -> DataFrame:
    """The groups of documents that links of ``percent`` Jaccard similarity connect.

    Returns doc_id, n_shingles (size of the document's set) and component_id
    (the smallest doc_id of its group) for each row.  Null texts and texts
    without words have no shingles and are linked with nothing.  Repeated
    rows are linked with each other.  An empty table gives an empty result.
    ``centres`` is how many documents at a shingle all others there are first
    compared with; it changes the work, not the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    frequent, counts = frequent_shingles(texts, words)

    def describe(batches):
        for ids, sets in _sets(batches, words):
            yield pa.record_batch({"doc_id": ids, "n_shingles": pa.array(list(map(len, sets)), pa.int64()),
                                   "node": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                                   "sketch": pa.array(list(map(_sketch, sets)), pa.list_(pa.int64())),
                                   "fine": pa.array([_sketch(s, LARGE_BITS) if len(s) >= LARGE else None for s in sets],
                                                    pa.list_(pa.int64()))})

    def postings(batches):
        met = set()  # equal sets of a task are posted once
        for _, sets in _sets(batches, words):
            shingles, nodes, sizes = [], [], []
            for found in sets:
                if len(found) and (node := _set_id(found)) not in met:
                    met.add(node)
                    shingles.append(_rare_first(found, frequent, counts)[:len(found) + percent * -len(found) // 100 + 1])
                    nodes.append(node)
                    sizes.append(len(found))
            if nodes:
                n = np.array(list(map(len, shingles)))
                yield pa.record_batch({
                    "shingle": np.concatenate(shingles).view(np.int64), "node": np.repeat(np.array(nodes, np.int64), n),
                    "size": np.repeat(np.array(sizes, np.int32), n),
                    "place": (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)).astype(np.int32)})

    members = settled(texts.mapInArrow(describe, "doc_id long, n_shingles long, node long, sketch array<long>, fine array<long>"))
    met = settled(texts.mapInArrow(postings, "shingle long, node long, size int, place int")
                  .repartition("shingle").sortWithinPartitions("shingle", F.col("place") / F.col("size"), "node")
                  .mapInArrow(lambda batches: _meetings(batches, percent, centres),
                              "a long, b long, shingle long, size int, place int"))
    crowded = met.where("b is null").select(F.col("a").alias("node"), "shingle", "size", "place")
    first = members.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sketches = (members.join(first, ["node", "doc_id"])
                .select("node", F.col("n_shingles").alias("size"), "sketch", "fine").dropDuplicates(["node"]))
    pairs = settled(_plausible(met.where("b is not null").select("a", "b").distinct(), sketches, percent))
    links = settled(_verified(pairs, texts, first, words, percent))
    groups = components(links)

    rest = _apart(crowded, groups, sketches.select("node", "sketch"), percent).join(pairs, ["a", "b"], "left_anti")
    rest = settled(_plausible(rest, sketches, percent))
    found = settled(_verified(rest, texts, first, words, percent))
    if not found.isEmpty():
        groups = merged(groups, found)

    smallest = members.join(groups, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(smallest, "component").select("node", "component_id")
    named = named.union(first.join(groups, "node", "left_anti").select("node", "doc_id"))
    return members.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
