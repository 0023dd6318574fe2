"""Runs of words that repeat with a fixed period, such as a line said over and
over, and texts with only the first period of each run.

A run with period q shows as a diagonal: each word equals the one q words
before it, at least 3 q times in a row.  So lags from 2^k to 2^(k+1) - 1 need a
look only at every 2^k-th word, where three looks in a row must agree for a
lag to become active.  The match length of an active lag then grows word by
word to both sides, and a diagonal that ends long enough is a run.  Lags that
are multiples of a run's own period are passed over while they lie in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillticker.llm.storage import text_of

LEAST_WORDS = 6
LEAST_PERIODS = 4


def _agreeing(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch of places around ``at`` whose words equal those ``lag`` before."""
    end, step = at + 1, 16
    while end < len(words):
        differ = np.flatnonzero(words[end:end + step] != words[end - lag:min(end + step, len(words)) - lag])
        if len(differ):
            end += int(differ[0])
            break
        end, step = min(end + step, len(words)), step * 4
    start, step = at, 16
    while start > lag:
        low = max(lag, start - step)
        differ = np.flatnonzero(words[low:start] != words[low - lag:start - lag])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, step * 4
    return start, end


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a text's word numbers, by start and period.

    A run is a stretch with smallest period q, as long as it goes, of at least
    LEAST_WORDS words and LEAST_PERIODS periods.
    """
    n, runs = len(words), {}
    covering = np.zeros((n, 3), np.int64) if n >= LEAST_WORDS else None  # start, end and period of a run at each place
    step = 1
    while step * LEAST_PERIODS <= n and n >= LEAST_WORDS:
        blocks = np.concatenate([np.full(step - 1, -1, words.dtype), words])
        looks = words[step::step]
        equal = blocks[:len(looks) * step].reshape(-1, step) == looks[:, None]
        thrice = equal[:-2] & equal[1:-1] & equal[2:]
        if thrice.any():
            # Looks that agree in a row may belong to several diagonals, one after another.
            border = np.zeros((1, step), bool)
            edges = np.diff(np.concatenate([border, thrice, border]).astype(np.int8), axis=0).T
            column, first = np.nonzero(edges == 1)
            last = np.nonzero(edges == -1)[1]
            for lag, at, until in sorted(zip((2 * step - 1 - column).tolist(), ((first + 1) * step).tolist(),
                                             (last * step).tolist())):
                while at <= until:
                    start, end, period = covering[at].tolist()
                    if not (period and lag % period == 0 and start <= at - lag):
                        start, end = _agreeing(words, at, lag)
                        start -= lag
                        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * lag) and (start, end) not in runs:
                            runs[start, end] = lag
                            covering[start:end] = start, end, lag
                    at = -(-end // step) * step
        step *= 2
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start, length and period in words) and collapsed:
    the words that stay, with a space between them, when each run keeps only
    its first period.

    Words are what white space parts.  Null and empty texts have no runs and
    collapse to an empty text.  Repeated rows each give a row.
    """
    def find(batches):
        for batch in batches:
            ids, counts, found, texts, size = [], [], [], [], 0

            def made():
                kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
                runs = [[{"start": a, "length": n, "period": q} for a, n, q in part] for part in found]
                return pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(counts, pa.int64()),
                                        "runs": pa.array(runs, kind), "collapsed": pa.array(texts, pa.string())})

            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary())):
                words = text.as_py().split()
                numbers: dict[bytes, int] = {}
                coded = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32)
                runs = word_runs(coded)
                ids.append(doc)
                counts.append(len(words))
                found.append(runs)
                if runs:
                    stays = np.ones(len(words), bool)
                    for start, length, period in runs:
                        stays[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                texts.append(b" ".join(words).decode())
                size += len(texts[-1])
                if size > 8 << 20:
                    yield made()
                    ids, counts, found, texts, size = [], [], [], [], 0
            if ids:
                yield made()

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """``periodic_runs`` in one narrow row per document: doc_id, n_runs, the
    longest run's start, length, period and exponent_milli (thousandths of
    periods; the first of equally long ones), and digests of all runs and of
    the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
                    F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
