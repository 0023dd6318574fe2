"""Periodic runs, licence wording and ranked search, against plain Python.
All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillticker.llm import lexical_search, license_scan, license_texts, periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LICENCE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def runs_of(words):
    """Every period and every stretch, one after another."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = q
        while start < len(words):
            end = start
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start + q >= max(6, 4 * q) and end > start:
                found.setdefault((start - q, end), q)
            start = max(end, start) + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def repeating(rng, letters):
    words = []
    for _ in range(rng.randrange(1, 6)):
        part = [rng.choice(letters) for _ in range(rng.randrange(1, 8))]
        words += part * rng.randrange(1, 8) + part[:rng.randrange(len(part))]
        words += [rng.choice(letters) for _ in range(rng.randrange(5))]
    return words


def test_runs_match_every_period(frame):
    rng = random.Random(11)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "ä b ä b " * 5, "x " * 3000, "a b c " * 900 + "d"]
    texts += [rng.choice(" \n").join(repeating(rng, "ab" if i % 2 else "abcdefgh")) for i in range(600)]
    rows = periodic_runs.run_digests(periodic_runs.periodic_runs(frame(list(enumerate(texts)) + [(3, "a")]))).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = WORD.findall(texts[row.doc_id] or "")
        runs = runs_of(words)
        assert row.n_runs == len(runs), (row, words[:60])
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == (start, length, period)
        assert row.exponent_milli == (length and 1000 * length // period)
        dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        lines = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_runs_of_long_texts_take_time_in_proportion():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 50, 1_000_000)
    words[200_000:500_000] = np.tile(words[200_000:203_000], 100)
    assert (200_000, 3000) in {(a, q) for a, n, q in periodic_runs.word_runs(words.astype(np.int32)) if n > 299_999}


def test_licence_phrases_stand_in_consecutive_words(frame):
    texts = [None, "", "under the MIT License", "Under the\nMIT-license, or under the mit license2", "CC BY-NC 4.0; cc by nc",
             "apache license version 2 apache license, Version 2.0", "under the mit é license", "under the mit license " * 3000]
    found = {r.doc_id: r for r in license_scan.license_labels(license_scan.licenses(frame(list(enumerate(texts))))).collect()}
    for i, text in enumerate(texts):
        words, row = LICENCE_WORD.findall(lower(text)), found[i]
        places = [(at, label) for phrase, label in license_texts.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(places)[0], max(places)[0]) if places else row.first_word is None
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_templates_accept_their_mandatory_wording_only(frame):
    templates = [("notice", "copies [[of it]] may be kept by <<holder 1-3>> without [[any [[other]]]] fee")]
    accepted = ["Copies may be kept by Ann without fee", "copies of it may be kept by Ann B C without any fee",
                "x copies may be\n kept by the firm without any other fee. y"]
    rejected = ["copies may be kept by without fee", "copies may be kept by a b c d without fee", "copies may kept by a without fee",
                "copies of may be kept by a without fee", "copies may be kept by a without other fee", "", None]
    rows = license_scan.licenses(frame(list(enumerate(accepted + rejected))), {}, templates).collect()
    assert [r.doc_id for r in sorted(rows) if r.worded] == list(range(len(accepted)))
    assert [(p.start, p.end) for r in rows if r.doc_id == 2 for p in r.worded] == [(1, 12)]
    with pytest.raises(ValueError):
        license_scan.Template("[[only optional]]")


def ranking(texts, item, k=10):
    """Scores of every text for one item."""
    terms_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    docs = {i: Counter(terms_of(text)) for i, text in texts}
    sizes = {i: sum(terms.values()) for i, terms in docs.items()}
    count, total = sum(1 for n in sizes.values() if n), sum(sizes.values())
    scores = Counter()
    for term in set(terms_of(item)):
        having = [i for i, terms in docs.items() if term in terms]
        weight = math.floor(1000 * math.log((2 * count + 2) / (2 * len(having) + 1)))
        for i in having:
            m = 10 + 90 * sizes[i] * count // total
            scores[i] += weight * (1_000_000_000 * docs[i][term] // (1000 * docs[i][term] + 8 * m))
    best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:k]
    return [(rank, i, -s) for rank, (s, i) in enumerate(best, 1)]


@pytest.mark.parametrize("block", [10**6, 60])
def test_search_matches_scoring_every_document(spark, frame, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    rng = random.Random(13)
    prose = lambda n: " ".join(f"W{min(int(rng.expovariate(0.02)), 900)}" for _ in range(n))
    texts = [(i, prose(rng.randrange(1, 200))) for i in range(700)]
    texts += [(1000 + i, texts[i % 3][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "? !"), (2003, "w1 " * 9000)]
    items = [(i, prose(rng.randrange(1, 60))) for i in range(40)] + [(50, texts[1][1]), (51, None), (52, ""), (53, "unheardof")]
    found = {}
    rows = lexical_search.best_documents(frame(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    for row in sorted(rows):
        found.setdefault(row.item_id, []).append((row.rank, row.doc_id, row.score))
    assert found == {i: wanted for i, item in items if (wanted := ranking(texts, item or ""))}


def test_empty_tables_have_no_runs_licences_or_matches(spark, frame):
    docs, items = frame([]), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert periodic_runs.periodic_runs(docs).count() == license_scan.licenses(docs).count() == 0
    assert lexical_search.best_documents(docs, items).count() == 0
    assert lexical_search.best_documents(frame([(1, "a b")]), items.limit(0)).count() == 0
