"""Licences in texts, found by templates of their wording.

A template's mandatory words, optional regions and replaceable ones are
compiled into an automaton over words.  It accepts a stretch of a text only if
all mandatory words are there as written, whatever stands in the replaceable
regions.  The longest mandatory phrase of a template must occur in a text
before its automaton is tried, and only near that phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillticker.llm.license_texts import PHRASES, TEMPLATES
from tillticker.llm.plain_words import plain_words
from tillticker.llm.storage import text_of

_MARK = re.compile(r"\[\[|\]\]|<<[^<>]*?(\d+)-(\d+)>>")


class Template:
    """The automaton of a template's wording.

    State ``i`` goes on to the states ``words[i][word]`` with a word, to
    ``anything[i]`` with any word, and to ``skips[i]`` without one.
    """

    def __init__(self, markup: str):
        self.words: list[dict[bytes, int]] = [{}]
        self.anything: list[int | None] = [None]
        self.skips: list[list[int]] = [[]]
        open_regions, phrases, phrase = [], [], []
        for part, low, high in self._parts(markup):
            here = len(self.words) - 1
            if part == "[[":
                open_regions.append(here)
            elif part == "]]":
                self.skips[open_regions.pop()].append(here)
            elif low is not None:
                ends = []
                for count in range(int(high)):
                    if count >= int(low):
                        ends.append(here + count)
                    self.anything[here + count] = self._state()
                for state in ends:
                    self.skips[state].append(len(self.words) - 1)
            else:
                self.words[here][part] = self._state()
            if low is None and part not in ("[[", "]]") and not open_regions:
                phrase.append(part)
            else:
                phrases.append((phrase, here))
                phrase = []
        phrases.append((phrase, len(self.words) - 1))
        if open_regions:
            raise ValueError(f"a region is not closed: {markup}")
        # No more words than states can come before the phrase.
        anchor, end = max(phrases, key=lambda p: (len(p[0]), p[1]))
        if not anchor:
            raise ValueError(f"a template needs mandatory words: {markup}")
        self.anchor, self.most_before = b" %s " % b" ".join(anchor), end - len(anchor)
        self.last = len(self.words) - 1

    @staticmethod
    def _parts(markup: str):
        at = 0
        for mark in _MARK.finditer(markup):
            yield from ((word, None, None) for word in plain_words(markup[at:mark.start()].encode()))
            yield (mark[0] if mark[1] is None else "", mark[1], mark[2])
            at = mark.end()
        yield from ((word, None, None) for word in plain_words(markup[at:].encode()))

    def _state(self) -> int:
        self.words.append({})
        self.anything.append(None)
        self.skips.append([])
        return len(self.words) - 1

    def _reached(self, states: Iterable[int]) -> set[int]:
        found, todo = set(), list(states)
        while todo:
            state = todo.pop()
            if state not in found:
                found.add(state)
                todo += self.skips[state]
        return found

    def end_of_match(self, words: list[bytes], at: int) -> int | None:
        """Where the longest accepted stretch that begins ``at`` ends."""
        states, end = self._reached([0]), None
        while states:
            if self.last in states:
                end = at
            if at == len(words):
                break
            states = self._reached({to for s in states for to in (self.words[s].get(words[at]), self.anything[s])
                                    if to is not None})
            at += 1
        return end

    def matches(self, words: list[bytes], line: bytes) -> list[tuple[int, int]]:
        """(start, end) of all accepted stretches, the longest from each start,
        that lie in no other.  ``line`` has the words with a space around each."""
        found, at, place, tried, counted = [], line.find(self.anchor), 0, 0, 0
        while at >= 0:
            place += line.count(b" ", counted, at)
            counted = at
            for start in range(max(tried, place - self.most_before), place + 1):
                end = self.end_of_match(words, start)
                if end is not None and end > start and (not found or end > found[-1][1]):
                    found.append((start, end))
            tried = max(tried, place + 1)
            at = line.find(self.anchor, at + 1)
        return found


def licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
             templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """doc_id, n_words, named (label and start of every place where a phrase
    stands), worded (label, start and end of every stretch that a template
    accepts) and covered (words in any of them).

    Words are letters, digits and characters beyond ASCII; places count words
    from 0.  Phrases name a licence, templates hold its wording.  Null and
    empty texts have no words.  Repeated rows each give a row.
    """
    named = [(label, Template(phrase)) for phrase, label in (PHRASES if phrases is None else phrases).items()]
    worded = [(label, Template(markup)) for label, markup in (TEMPLATES if templates is None else templates)]
    place = [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]

    def scan(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.large_binary()):
                words = plain_words(text.as_py())
                line = b" %s " % b" ".join(words)
                found = [[{"label": label, "start": a, "end": b} for label, template in kind if template.anchor in line
                          for a, b in template.matches(words, line)] for kind in (named, worded)]
                covered = 0
                if found[0] or found[1]:
                    inside = np.zeros(len(words), bool)
                    for match in found[0] + found[1]:
                        inside[match["start"]:match["end"]] = True
                    covered = int(inside.sum())
                rows.append((len(words), *found, covered))
            if rows:
                counts, names, wordings, covered = zip(*rows)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                    "named": pa.array(names, pa.list_(pa.struct(place))),
                    "worded": pa.array(wordings, pa.list_(pa.struct(place))), "covered": pa.array(covered, pa.int64())})

    places = "array<struct<label string, start long, end long>>"
    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        scan, f"doc_id long, n_words long, named {places}, worded {places}, covered long")


def license_labels(found: DataFrame) -> DataFrame:
    """``licenses`` in one narrow row per document: doc_id, n_words, n_base,
    first_word and last_word of the phrases, their labels and all labels
    (distinct, sorted, joined by commas), and score, the share of the words
    that are licence wording."""
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("named", lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("named")).alias("base_labels"),
        labels(F.concat("named", "worded")).alias("labels"),
        (F.col("covered") / F.greatest("n_words", F.lit(1))).alias("score"))
