"""Near duplicates, repeated passages, quality rules, toxicity and secrets,
against plain Python or held-out rows.  All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillticker.llm import near_duplicates, quality, repeated_passages, secret_scan, toxicity
from tillticker.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, words, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


def groups_of(pairs, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {n: top(n) for n in nodes}


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    wanted = groups_of(pairs, {n for p in pairs for n in p})
    assert found == {n: wanted[n] for n in wanted if any(n in p and p[0] != p[1] for p in pairs)}


def test_nodes_look_only_at_sizes_that_another_group_has(spark):
    columns = "shingle long, node long, size int, place int, component long, largest long"
    placed = spark.createDataFrame([(1, 10, 100, 0, 10, 10), (1, 11, 101, 0, 10, 10), (1, 20, 102, 0, 20, 10),
                                    (1, 30, 900, 0, 30, 10), (1, 31, 905, 0, 30, 10)], columns)
    looks = near_duplicates._look_ups(placed, near_duplicates._taken_steps(placed), 80).collect()
    # Node 20 may meet 10 and 11; nothing but their own group is near 30 and 31.
    assert {r.node for r in looks} == {20} and len(looks) <= 2


@pytest.mark.parametrize("centres", [4, 1])
def test_near_duplicates_match_all_pairs(frame, centres):
    rng = random.Random(1)
    base = prose(rng, 120)
    texts = [None, "", " \n", "one two", "ONE two", "a b c d e", "A b C d e", "x " * 9000]
    texts += [" ".join(prose(rng, 60)) for _ in range(30)]
    texts += [" ".join(w if rng.random() > 0.025 else "edit%d" % rng.randrange(10**6) for w in base) for _ in range(60)]
    texts += [" ".join(base[:40] + prose(rng, 15)) for _ in range(12)] + [" ".join(base)] * 8
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = groups_of(links, sets)
    assert len(set(wanted.values())) < len(texts) - 30
    rows = near_duplicates.near_duplicates(frame(list(enumerate(texts))), centres=centres).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), wanted[i]) for i in sets}


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_repeated_passages_match_every_string(frame, crowd):
    rng = random.Random(2)
    length = 40
    passage = " ".join(prose(rng, 40))
    texts = [None, "", "short", "ab" * 100, passage, passage]
    texts += ["é".join(prose(rng, 5)) + passage[k:k + 90] + " ".join(prose(rng, 12)) for k in range(0, 120, 7)]
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(
        frame(list(enumerate(texts))), length, anchor_bytes=12, crowd=crowd).collect()}
    for i, text in enumerate(raw):
        gone = [False] * len(text)
        for s in range(len(text) - length + 1):
            if count[text[s:s + length]] > 1:
                gone[s:s + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        row = rows[i]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(text), sum(gone), spans, kept)


def test_text_measures_match_plain_python(frame):
    rng = random.Random(4)
    texts = [None, "", "a b", "a b a b a b", "x\nx\n\n \nx y\nx", "#$ é|<b>\n" * 5, "a a a a", "a b c d a b c"]
    texts += [" ".join(prose(rng, 80, 5)) for _ in range(10)]
    rows = {r.doc_id: r for r in quality.text_measures(frame(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words, places = WORD.findall(text or ""), defaultdict(list)
        for j in range(len(words) - 2):
            places[tuple(words[j:j + 3])].append(j)
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        repeated = {k for found in places.values() if len(found) > 1 for j in found for k in (j, j + 1, j + 2)}
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_cutoffs_spare_good_documents(spark, frame):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(1600):
        junk = i % 4 == 0
        words = [w + "#$%" if junk else w for w in prose(rng, 60)]
        rows.append((i, " ".join(words), "en" if i // 4 % 2 else None))
        labels.append((i, int(not junk)))
    rows.append((5000, None, "en"))
    docs = frame(rows)
    verdict = {r.doc_id: r.kept for r in quality.quality(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), stratum="source").collect()}
    good = [i for i, label in labels if label]
    assert sum(verdict[i] for i in good) >= 0.98 * len(good)
    assert not any(verdict[i] for i, label in labels if not label) and not verdict[5000]
    free = quality.quality(docs, spark.createDataFrame([], "doc_id long, quality int"), stratum="source")
    assert free.where("kept").count() == 1600


def test_cutoffs_use_every_labelled_document(spark):
    # 1.8 % of good documents have symbols; only a large number of them proves that this is below 2 %.
    measures = spark.range(200_000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(100).alias("n_words"), F.lit(10).alias("n_lines"),
        F.when(F.col("id") % 1000 < 18, 50).otherwise(0).alias("n_symbols"), F.lit(0).alias("n_dup_lines"),
        F.lit(0).alias("n_repeat_words"), F.lit(400).alias("word_chars"))
    labels = measures.select("doc_id", F.lit(1).alias("quality"))
    cutoffs = {r.rule: r.cutoff for r in quality.fit_cutoffs(measures, labels, "lang").collect()}
    assert cutoffs["symbols"] == pytest.approx(1 / quality.CUTOFFS)


def test_chance_of_few_rejections_is_binomial(spark):
    from math import comb
    row = spark.createDataFrame([(3, 100)], "k int, n int").select(quality._chance_of_so_few("k", "n", 0.1)).first()
    assert row[0] == pytest.approx(sum(comb(100, i) * 0.1 ** i * 0.9 ** (100 - i) for i in range(4)))


def test_rules_together_spare_good_documents(spark):
    # Each rule would reject 1.2 % of good documents, other ones each time.
    outlier = lambda number, high, low: F.when(F.pmod(F.xxhash64("id", F.lit(number)), F.lit(250)) < 3, high).otherwise(low)
    measures = spark.range(100_000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(100).alias("n_words"), F.lit(10).alias("n_lines"),
        outlier(1, 50, 0).alias("n_symbols"), outlier(2, 5, 0).alias("n_dup_lines"),
        outlier(3, 30, 0).alias("n_repeat_words"), outlier(4, 1500, 400).alias("word_chars"))
    cutoffs = {r.rule: r.cutoff for r in quality.fit_cutoffs(
        measures, measures.select("doc_id", F.lit(1).alias("quality")), "lang").collect()}
    lost = " or ".join(f"{share} > {cutoffs[rule]}" for rule, (share, _) in quality.RULES.items() if rule in cutoffs)
    assert lost and measures.where(lost).count() <= 2000


def test_toxic_words_are_learned(spark, frame):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = prose(rng, 40, 400)
        if i % 5 == 0:
            words[7] = words[21] = rng.choice(["grumblefoot", "grumblehead", "grumbler"])
        rows.append((i, " ".join(words), None))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(450)] + [(451, None)], "doc_id long, toxic int")
    docs = frame(rows + [(9000, None, None), (9001, "", None)])
    model = toxicity.train(docs, labels)
    scored = toxicity.toxicity(docs, model)
    assert scored.columns == [*docs.columns, "toxicity"]
    scores = {r.doc_id: r.toxicity for r in scored.collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(450, 600))
    assert 0 <= scores[9000] == scores[9001] < 0.3
    unlabelled = toxicity.toxicity(docs, toxicity.train(docs, labels.limit(0)))
    assert unlabelled.where("toxicity > 0").count() == 0


def test_forest_tells_secrets_from_digests(spark, frame):
    digest = lambda i: hashlib.sha1(b"%d" % i).hexdigest()
    make = lambda i: (f'set token = "{digest(i)}"', 1) if i % 2 else (f"see commit {digest(i)}", 0)
    findings = spark.createDataFrame([make(i) for i in range(400)] + [(None, 1), ("no finding", 0)],
                                     "text string, secret int")
    model = secret_scan.train(findings, ["commit", "token"], trees=10)
    docs = frame([(i, "some words before\n" + make(i)[0] + " and after", None) for i in range(1000, 1040)]
                 + [(1, None, None), (2, "", None), (3, "plain words only", None)])
    found = secret_scan.secrets(docs, model, ["commit", "token"]).collect()
    assert {r.doc_id for r in found} == {i for i in range(1000, 1040) if i % 2}
    assert all(r.value_sha256 == hashlib.sha256(digest(r.doc_id).encode()).hexdigest() and r.place == 6 for r in found)


def test_secrets_inside_a_word_are_candidates(frame):
    # The credentials are made up for the test.
    key = hashlib.sha1(b"made up").hexdigest()
    texts = {f"token={key}&user=bob": key, f'{{"api_key":"{key}","env":"prod"}}': key,
             f"postgres://app:{key}@db.internal:5432/main": key, "postgres://app:tulip@db:1/x": "tulip",
             "password=hunter2;": "hunter2", 'the password: "correcthorse", he said': "correcthorse",
             f'"{key}==","next"': key + "==", f"{key}.{key[::-1]}.x": key, f"x,{key[::-1]},{key},y": key}
    found = defaultdict(set)
    for row in secret_scan.candidates(frame(list(enumerate(texts))), "doc_id").collect():
        found[row.doc_id].add(row.value)
    assert [i for i, value in enumerate(texts.values()) if value not in found[i]] == []
    assert secret_scan.candidates(frame([(1, "plain words and hunter2 only")]), "doc_id").count() == 0


def test_empty_tables(frame):
    docs = frame([])
    for result in (near_duplicates.near_duplicates(docs), repeated_passages.remove_repeats(docs),
                   quality.text_measures(docs), secret_scan.candidates(docs, "doc_id")):
        assert result.count() == 0
