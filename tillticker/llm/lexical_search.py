"""The best-matching documents of a corpus for each of many items, such as
passages of benchmarks, by the terms they share.

Items and documents each form a hierarchy of groups.  A group of documents
holds, for each term, the most that the term adds to any score in it; a group
of items holds the terms of any of them.  Their product bounds the scores of
all pairs of the two groups.  Where it is below the weakest k-th score that the
items have so far, no pair needs a look, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillticker.llm.plain_words import plain_words
from tillticker.llm.storage import settled, text_of, written

BLOCK_TERMS = 200_000   # terms of the items that are searched for together, repeats counted
WIDTH = 8               # groups or rows in a group of the next level
TABLE_CELLS = 8 << 20   # of the largest table of maxima in a task
FIRST_SHARE = 32        # one of so many documents is searched first, for bounds of the rest
LENGTH_SHARE = 90       # percent of a document's length that counts against its scores


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms (all terms of the text with repeats), and for the terms of the
    ``vocabulary``: their numbers (terms) and how often each occurs (counts)."""
    def read(batches):
        known = vocabulary.keys()
        for batch in batches:
            sizes, terms, counts, bounds = [], [], [], [0]
            for text in batch.column("text").cast(pa.large_binary()):
                words = plain_words(text.as_py())
                found = Counter(filter(known.__contains__, words))
                sizes.append(len(words))
                terms += [vocabulary[w] for w in found]
                counts += found.values()
                bounds.append(len(terms))
            offsets = pa.array(bounds, pa.int32())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_terms": pa.array(sizes, pa.int64()),
                "terms": pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                "counts": pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        read, "doc_id long, n_terms long, terms array<int>, counts array<long>")


class Items:
    """Items by their terms, similar ones next to each other, and their hierarchy.
    ``held`` says how many documents hold each term."""

    def __init__(self, terms: list[list[int]], held: np.ndarray):
        self.by_frequency = np.argsort(np.argsort(-held, kind="stable"))  # the rank of each term
        order = sorted(range(len(terms)), key=lambda i: sorted(self.by_frequency[terms[i]].tolist()))
        self.number = np.array(order)
        self.holds = np.zeros((len(terms), len(held)), bool)
        for row, i in enumerate(order):
            self.holds[row, terms[i]] = True
        self.levels = [self.holds]
        while len(self.levels[-1]) > WIDTH:
            self.levels.append(_grouped(self.levels[-1]))


def _grouped(rows: np.ndarray) -> np.ndarray:
    """Coordinate maxima of every WIDTH rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), WIDTH), axis=0)


class Best:
    """The k best documents of each item so far."""

    def __init__(self, bounds: np.ndarray, k: int):
        self.k, self.bounds = k, bounds.copy()  # scores below the bound can't be among the best
        self.scores = np.zeros((len(bounds), k), np.int64)
        self.docs = np.full((len(bounds), k), np.iinfo(np.int64).max)

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        chosen = np.flatnonzero((scores > 0) & (scores >= self.bounds[item]))
        if len(chosen):
            scores = np.concatenate([self.scores[item], scores[chosen]])
            docs = np.concatenate([self.docs[item], docs[chosen]])
            order = np.lexsort((docs, -scores))[:self.k]
            self.scores[item], self.docs[item] = scores[order], docs[order]
            self.bounds[item] = max(self.bounds[item], self.scores[item, -1])


def search_block(items: Items, best: Best, docs: np.ndarray, owner: np.ndarray, terms: np.ndarray,
                 values: np.ndarray) -> None:
    """Brings ``best`` up to date with ``docs``.  Document ``owner[i]`` gains ``values[i]``
    from term ``terms[i]``; owners rise."""
    leaves = -(-len(docs) // WIDTH)
    top = np.zeros((leaves, items.holds.shape[1]))  # scores stay far below 2^53, so they are exact
    np.maximum.at(top, (owner // WIDTH, terms), values)
    levels = [top]
    while len(levels[-1]) > WIDTH:
        levels.append(_grouped(levels[-1]))
    starts = np.searchsorted(owner, np.arange(0, len(docs) + WIDTH, WIDTH))

    def visit(item_level: int, group: int, doc_level: int, nodes: np.ndarray) -> None:
        span = WIDTH ** item_level
        rows = slice(group * span, min((group + 1) * span, len(items.holds)))
        held = np.flatnonzero(items.levels[item_level][group])
        most = levels[doc_level][np.ix_(nodes, held)].sum(axis=1)
        order = np.argsort(-most, kind="stable")
        order = order[(most[order] > 0) & (most[order] >= best.bounds[rows].min())]
        nodes, most = nodes[order], most[order]
        if not len(nodes):
            return
        if not doc_level and not item_level:
            for at in range(0, len(nodes), WIDTH):
                if most[at] >= best.bounds[group]:
                    score(group, nodes[at:at + WIDTH])
            return
        if doc_level:
            doc_level -= 1
            nodes = (nodes[:, None] * WIDTH + np.arange(WIDTH)).ravel()
            nodes = nodes[nodes < len(levels[doc_level])]
        if item_level:
            for child in range(group * WIDTH, min((group + 1) * WIDTH, len(items.levels[item_level - 1]))):
                visit(item_level - 1, child, doc_level, nodes)
        else:
            visit(0, group, doc_level, nodes)

    def score(item: int, nodes: np.ndarray) -> None:
        places = np.concatenate([np.arange(starts[n], starts[n + 1]) for n in nodes.tolist()])
        places = places[items.holds[item, terms[places]]]
        found, where = np.unique(owner[places], return_inverse=True)
        best.add(item, np.bincount(where, values[places], len(found)).astype(np.int64), docs[found])

    for group in range(len(items.levels[-1])):
        visit(len(items.levels) - 1, group, len(levels) - 1, np.arange(len(levels[-1])))


def _search(vectors: DataFrame, items: Items, bounds: np.ndarray, weights: np.ndarray, documents: int, total: int,
            k: int) -> DataFrame:
    """(item, doc_id, score): each partition's best documents for each item, by number."""
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast((items, bounds, weights))
    size = max(WIDTH, min(1 << 14, TABLE_CELLS * WIDTH // max(1, len(weights))))

    def search(batches):
        items, bounds, weights = shared.value
        best = Best(bounds, k)
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                lengths = part.column("n_terms").to_numpy()
                counts = np.diff(part.column("terms").offsets.to_numpy())
                terms = part.column("terms").flatten().to_numpy()
                often = part.column("counts").flatten().to_numpy()
                owner = np.repeat(np.arange(len(lengths)), counts)
                penalty = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // max(1, total)
                values = weights[terms] * (1_000_000_000 * often // (1000 * often + 8 * penalty[owner]))
                # Documents that share frequent terms, such as those of one language, become neighbours.
                least = np.full(len(lengths), len(weights))
                np.minimum.at(least, owner, items.by_frequency[terms])
                order = np.lexsort((lengths, least))
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                sort = np.argsort(place[owner], kind="stable")
                if len(sort):
                    search_block(items, best, part.column("doc_id").to_numpy()[order], place[owner][sort], terms[sort],
                                 values[sort])
        row, column = np.nonzero(best.scores)
        yield pa.record_batch({"item": pa.array(items.number[row], pa.int64()), "doc_id": pa.array(best.docs[row, column]),
                               "score": pa.array(best.scores[row, column])})

    return vectors.mapInArrow(search, "item long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _blocks(items: DataFrame, limit: int):
    """The items as (ids, terms of each), a bounded number of terms at a time."""
    ids, terms, size = [], [], 0
    for row in items.select("item_id", text_of().alias("text")).toLocalIterator():
        found = set(plain_words(row.text.encode()))
        if ids and size + len(found) > limit:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(row.item_id)
        terms.append(found)
        size += len(found)
    if ids:
        yield ids, terms


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` documents with the highest
    scores for each of the ``items`` (item_id, text), equal scores by doc_id.

    Terms are letters, digits and characters beyond ASCII, A-Z in lower case.
    Each term that an item shares with a document adds the more the rarer it
    is in the corpus and the more often the document has it for its length.
    Only documents with a score above 0 are listed.  Null and empty texts
    match nothing.  A repeated row is an item, or a document, of its own.
    """
    spark, result = docs.sparkSession, None
    schema = items.select("item_id").schema.add("item", "long")
    for ids, terms in _blocks(items, BLOCK_TERMS):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*terms)))}
        vectors = written(term_vectors(docs, numbers))
        documents, total = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = np.zeros(len(numbers), np.int64)
        for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = count  # a row for each term of the block
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        hierarchy = Items([[numbers[t] for t in found] for found in terms], held)
        first = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0
        search = lambda rows, bounds: _search(rows, hierarchy, bounds, weights, documents, total, k)
        early = settled(_ranked(search(vectors.where(first), np.zeros(len(ids), np.int64)), k))
        bounds = np.zeros(len(ids), np.int64)
        for item, score in early.where(F.col("rank") == k).select("item", "score").collect():
            bounds[item] = score
        later = search(vectors.where(~first), bounds[hierarchy.number])
        found = _ranked(early.drop("rank").unionByName(later), k)
        named = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], schema)
        block = found.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")
        result = block if result is None else result.unionByName(block)
    if result is None:
        return spark.createDataFrame([], items.select("item_id").schema.add("rank", "integer").add("doc_id", "long")
                                     .add("score", "long"))
    return result
