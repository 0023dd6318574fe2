"""Toxicity scores from a linear classifier over character n-grams.

The presence of an n-gram counts with its naive Bayes log-count ratio, the
log of how much more often toxic documents have it than others do; logistic
regression then weighs these scaled features.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillticker.llm.bytescan import distinct, mixed
from tillticker.llm.storage import text_of, written
from tillticker.llm.tokens import text_blocks

SIZES = (4, 5, 6)              # characters in an n-gram
BITS = 20                      # n-grams are told apart by this many bits of their hashes
LABELLED = {1: 5_000, 0: 8_000}  # most labelled documents to learn from, by label
LEAST_DOCUMENTS = 4            # in which an n-gram must occur to be a feature
LEAST_ERRORS = 3               # standard errors by which a feature's log-count ratio differs from 0
TEXT_BYTES = 1 << 18           # of text whose n-grams are taken at a time
FITTED_TOGETHER = 1 << 20      # n-grams of labelled documents that a step of the fit looks at
LEAST_STEPS, LEAST_ROUNDS = 150, 8  # of the fit, and how often it looks at each document
EMPTY_SHARE = 0.05             # weight of an empty text, which counts as harmless, among all examples


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-cased texts, and the text of each; none crosses texts."""
    texts = texts.to_pylist()
    texts = [" " + t.lower() + " " for t in texts]
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    chars[np.isin(chars, np.array([9, 10, 11, 12, 13], np.uint64))] = 32
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    hashes, owners = [], []
    rolled = np.zeros(len(chars), np.uint64)
    for n in range(1, max(SIZES) + 1):
        whole = len(chars) - n + 1
        if whole <= 0:
            break
        rolled = rolled[:whole] * np.uint64(0x100000001B3) + chars[n - 1:]
        if n in SIZES:
            inside = owner[:whole] == owner[n - 1:]
            hashes.append((mixed(rolled[inside] + np.uint64(n)) >> np.uint64(64 - BITS)).astype(np.uint32))
            owners.append(owner[:whole][inside])
    if not hashes:
        return np.zeros(0, np.uint32), np.zeros(0, np.int32)
    return np.concatenate(hashes), np.concatenate(owners)


def _distinct_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of each text, and the text of each."""
    hashes, owner = _grams(texts)
    keys = distinct((owner.astype(np.int64) << BITS) | hashes)
    return keys & ((1 << BITS) - 1), keys >> BITS


def _fit(grams: np.ndarray, sizes: np.ndarray, labels: np.ndarray, importance: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of all hashed n-grams, and the intercept at the end.  ``grams`` has
    the n-grams with a ratio of one document after another, in random order of
    documents, and ``sizes`` how many each document holds."""
    features = np.flatnonzero(ratios)
    place = np.zeros(len(ratios), np.int32)
    place[features] = np.arange(len(features))
    grams, scale = place[grams], ratios[features]
    ends = np.cumsum(sizes)
    cuts = [0, *np.flatnonzero(np.diff(ends // FITTED_TOGETHER)).tolist(), len(sizes)]
    parts = [(slice(a, b), slice(ends[a] - sizes[a], ends[b - 1])) for a, b in zip(cuts, cuts[1:]) if a < b]
    rounds = max(LEAST_ROUNDS, -(-LEAST_STEPS // len(parts)))
    weights, bias, step = np.zeros(len(features)), 0.0, 0
    moment, speed = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for rows, places in parts * rounds:  # Adam on the mean log loss with a small ridge
        step += 1
        at, owner = grams[places], np.repeat(np.arange(rows.stop - rows.start), sizes[rows])
        total = np.bincount(owner, (weights * scale)[at], minlength=rows.stop - rows.start) + bias
        share = importance[rows] / importance[rows].sum()
        error = share * (_chance(total) - labels[rows])
        slope = np.bincount(at, error[owner], minlength=len(features)) * scale + 1e-4 * weights
        slope = np.append(slope, error.sum() + EMPTY_SHARE * _chance(bias))
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope ** 2
        change = 0.03 * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    model = np.zeros(len(ratios) + 1, np.float32)
    model[features], model[-1] = weights * scale, bias
    return model


def _chance(total):
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def log_count_ratios(texts: DataFrame) -> np.ndarray:
    """The naive Bayes ratio of each hashed n-gram over ``texts`` (text, toxic),
    0 for n-grams that are rare or whose ratio may be chance."""
    def count(batches):
        found = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for at, n in text_blocks(batch.column("text"), TEXT_BYTES):
                grams, owner = _distinct_grams(batch.column("text").slice(at, n))
                found += np.bincount(grams + (toxic[at:at + n][owner] << BITS), minlength=2 << BITS).reshape(2, -1)
        grams = np.flatnonzero(found.any(axis=0))
        yield pa.record_batch({"gram": pa.array(grams), "toxic": pa.array(found[1, grams]), "other": pa.array(found[0, grams])})

    sizes = {r[0]: r[1] for r in texts.groupBy("toxic").count().collect()}
    ratio = (F.log((F.col("toxic") + 1) / (sizes.get(1, 0) + 2)) - F.log((F.col("other") + 1) / (sizes.get(0, 0) + 2)))
    features = (texts.select("text", F.col("toxic").cast("long")).mapInArrow(count, "gram long, toxic long, other long")
                .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
                .where(F.col("toxic") + F.col("other") >= LEAST_DOCUMENTS)
                .select("gram", ratio.alias("ratio"), F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1)).alias("error"))
                .where(F.abs("ratio") >= LEAST_ERRORS * F.col("error")).select("gram", "ratio").collect())  # 2^BITS at most
    ratios = np.zeros(1 << BITS)
    for gram, value in features:
        ratios[gram] = value
    return ratios


def train(docs: DataFrame, labels: DataFrame, most: dict[int, int] | None = None) -> np.ndarray:
    """The classifier for ``docs`` (doc_id, text), learned from ``labels``
    (doc_id, toxic: 0 or 1).

    Learns from at most ``most`` labelled documents of each label, chosen by a
    hash of doc_id; the intercept follows the shares of all labels.  Null
    labels are left out.  Without both labels every score is 0.
    """
    most = most or LABELLED
    labels = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    shares = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    model = np.zeros((1 << BITS) + 1, np.float32)
    model[-1] = -np.inf
    if len(shares) < 2:
        return model
    chosen = None
    for label, limit in most.items():
        part = labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        chosen = part if chosen is None else chosen.union(part)
    weight = {label: n / min(n, most[label]) for label, n in shares.items()}
    # The chosen ids are a few thousand, whatever the size of the corpus.
    texts = written(docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
                    .join(F.broadcast(chosen), "doc_id").repartition(4, "doc_id"))
    ratios = log_count_ratios(texts)

    def features(batches):
        for batch in batches:
            for at, n in text_blocks(batch.column("text"), TEXT_BYTES):
                grams, owner = _distinct_grams(batch.column("text").slice(at, n))
                known = ratios[grams] != 0
                bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[known], minlength=n))]).astype(np.int32)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(at, n), "toxic": batch.column("toxic").slice(at, n),
                                       "grams": pa.ListArray.from_arrays(pa.array(bounds), pa.array(grams[known].astype(np.int32)))})

    def learn(batches):
        tables = list(batches)
        if tables:
            rows = pa.Table.from_batches(tables).combine_chunks()
            marks = rows["toxic"].to_numpy()
            grams = rows["grams"].chunk(0)
            fitted = _fit(grams.flatten().to_numpy(), np.diff(grams.offsets.to_numpy()), marks,
                          np.where(marks == 1, weight[1], weight[0]), ratios)
            yield pa.record_batch({"model": pa.array([fitted.tobytes()], pa.binary())})

    found = (texts.mapInArrow(features, "doc_id long, toxic int, grams array<int>").repartition(1)
             .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").mapInArrow(learn, "model binary").collect())
    return np.frombuffer(found[0][0], np.float32) if found else model


def toxicity(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``docs`` with the column ``toxicity``: from 0 to 1, higher for texts more
    like those labelled toxic.

    Whole texts count.  Null and empty texts get the score of a text
    without any telling n-gram, which is low.  Other columns stay as they are, but for one
    of the same name, which is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            weights = shared.value
            totals = []
            texts = batch.column(batch.num_columns - 1)
            for at, n in text_blocks(texts, TEXT_BYTES):
                hashes, owner = _grams(texts.slice(at, n))
                telling = weights[hashes] != 0
                keys = distinct((owner[telling].astype(np.int64) << BITS) | hashes[telling])
                totals.append(np.bincount(keys >> BITS, weights[keys & ((1 << BITS) - 1)], minlength=n))
            with np.errstate(over="ignore"):
                scores = 1 / (1 + np.exp(-(np.concatenate(totals or [np.zeros(0)]) + float(weights[-1]))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())],
                                             [*batch.schema.names[:-1], "toxicity"])

    columns = [c for c in docs.columns if c != "toxicity"]
    schema = docs.select(*columns).schema.add("toxicity", "double")
    return docs.select(*columns, text_of().alias("_scored_text")).mapInArrow(score, schema)


def held_out(column: str = "doc_id") -> Column:
    """A repeatable quarter of all documents, kept from learning."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2
