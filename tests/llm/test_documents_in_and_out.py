"""Mixing, packing, token files, exact duplicates and archives against plain Python."""

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillticker.llm import exact_duplicates, mixing, packing, queries, token_files, warc
from tillticker.llm.tokens import TextEncoder, default_tokenizer

# Made-up texts with odd white space, marks and repeats.
ODD = ["a  b", "a   b  ", "x\n  b", " \n \n b　 c  d", "  lead", "tab\t \t x", "", None, "it's  '  s", " ",
       "<|endoftext|> a", "foo.\nBar b.\n c,,\nd e\n\nf \ng", " \na. .", "a\n", "don't, (ab) x_ a_b.", "ß É  x",
       "word " * 3000, "same text", "same text", "same text"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd_documents(frame):
    return frame([(i, text, ["web", "books", None][i % 3]) for i, text in enumerate(ODD)])


@pytest.fixture(scope="module")
def whole_tokenizer():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_are_those_of_the_uncut_text(whole_tokenizer):
    rng = random.Random(3)
    marks = [*"ab 'stmdrevl\t\n\n   .,#12", "\u00a0", "\u3000", "\x1c", "\r\n", "é", "中", "½", "'re", "<|endoftext|>", "\0"]
    texts = [t or "" for t in ODD] + ["a\tb\tc\n\n"]
    texts += ["".join(rng.choices(marks, k=rng.randint(0, 25))) for _ in range(20_000)]
    ids, counts = TextEncoder(Path(default_tokenizer()).read_text()).encode(pa.array(texts))
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [whole_tokenizer(t) for t in texts]


def test_pieces_fill_sequences_without_gaps(odd_documents, whole_tokenizer):
    pieces = packing.token_pieces(odd_documents, Path(default_tokenizer()).read_text(), 2).cache()
    rows = packing.pack(pieces).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
    for taken in sequences.values():
        at = 0
        for offset, length in sorted(taken):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    for i, text in enumerate(ODD):
        parts = sorted(documents[i])
        assert [p for p, _, _ in parts] == list(range(len(parts)))
        assert np.frombuffer(b"".join(b for _, _, b in parts), "<u4").tolist() == [*whole_tokenizer(text), 2]


def test_plan_holds_every_length_and_is_close_to_full():
    counts = {n: (n * 7919) % 400 for n in range(1, 1025)}
    plan = packing.best_fit_plan({k: v for k, v in counts.items() if v})
    placed, used = Counter(), Counter()
    for length, first, end, sequence, per, _ in plan:
        assert placed[length] == first
        placed[length] = end
        for rank in range(end - first):
            used[sequence + rank // per] += length
    assert placed == Counter({k: v for k, v in counts.items() if v})
    assert max(used.values()) <= 1024
    assert len(used) <= 1.01 * sum(used.values()) / 1024 + 1
    assert packing.best_fit_plan({}) == []


def test_token_files_round_trip(spark, odd_documents, whole_tokenizer, scratch):
    token_files.write_token_files(odd_documents, Path(default_tokenizer()).read_text(), 0, scratch + "/ids")
    files = token_files.read_token_files(spark, scratch + "/ids")
    at = 0
    for r in token_files.token_digests(files).orderBy("doc_id").collect():
        ids = [*whole_tokenizer(ODD[r.doc_id]), 0]
        assert (r.start, r.n_tokens) == (at, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    assert files.where("doc_id = 3").count() == 1


def test_mix_follows_targets(spark, frame):
    rows = [(i, "w " * (1 + i % 50), ["a", "b", "c", None][i % 4 if i % 8 else 0]) for i in range(4000)]
    docs = frame(rows + [(9998, None, "a"), (9999, " \n", None)])
    weights = mixing.repeating_weights(docs, (3, 1, 2))
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3.0, "b": 1.0, "c": 2.0, None: 3.0}
    mix = mixing.mix_sources(docs, weights, 1.5, 2).collect()
    size, target, taken = Counter(), {}, Counter()
    for r in mix:
        assert r.taken <= 2 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    # Water level by bisection.
    total, weight = sum(size.values()), {"a": 3, "b": 1, "c": 2, None: 3}
    low, high = 0.0, float(total)
    for _ in range(100):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * size[s], level * weight[s]) for s in size) < 1.5 * total else (low, level)
    for s in size:
        assert target[s] == pytest.approx(min(2 * size[s], low * weight[s]), rel=1e-6)
        assert abs(taken[s] - target[s]) <= 100
    assert sum(taken.values()) == int(sum(target.values()) + 1e-6)
    again = mixing.mix_sources(docs.repartition(7), weights, 1.5, 2)
    assert {(r.doc_id, r.taken) for r in again.collect()} == {(r.doc_id, r.taken) for r in mix}


def test_equal_texts_share_the_largest_id(odd_documents):
    rows = {r.doc_id: r for r in exact_duplicates.exact_duplicates(odd_documents, capacity=2).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(ODD):
        groups[text or ""].append(i)
    for text, ids in groups.items():
        for i in ids:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(ids), len(ids), i == max(ids))
            assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_texts_that_share_a_hash_are_told_apart(odd_documents, scratch):
    index = exact_duplicates.build_index(odd_documents, scratch + "/index", text_hash=F.length("text") % 3)
    assert index.count() == len({t or "" for t in ODD})
    assert index.agg(F.sum("group_size")).first()[0] == len(ODD)


def test_full_buckets_split_by_prefix():
    loads = {slot: 10 for slot in range(16)}
    directory = exact_duplicates.split_buckets(loads, 4, 40)
    assert len({bucket for _, bucket in directory}) == 4
    assert all(len({s >> 2 for s, b in directory if b == bucket}) == 1 for _, bucket in directory)


PAGES = [(4, "http://a/\r\n x", "<p>ä</p>"), (2, None, "<p>ä</p>"), (7, "http://b", None), (9, "http://c", ""),
         (11, "http://d", "WARC/1.1\r\n\r\n\x1f\x8b" + "x" * 70000), (13, "http://e", "<p>ä</p>")]


def test_archives_hold_each_payload_once(spark, scratch):
    pages = spark.createDataFrame([p + (None,) for p in PAGES], "page_id long, url string, html string, digest string")
    warc.write_archives(pages.coalesce(1), scratch + "/warc")
    rows = {r.record_id: r for r in warc.read_archives(spark, scratch + "/warc").collect()}
    assert len(rows) == len(PAGES)
    first = {}
    for page, _, html in sorted(PAGES, key=lambda p: p[0]):
        payload = (html or "").encode()
        row = rows[f"<urn:page:{page}>"]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in first:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", f"<urn:page:{first[payload]}>", None)
        else:
            first[payload] = page
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)


@pytest.mark.parametrize("plain", [False, True])
def test_damaged_archives_give_all_whole_records(plain):
    # Archives damaged on purpose for this test: a flipped byte, a cut end.
    records = [warc._record(i, "http://x", b"page %d" % i * 50, "D", None, "2026-01-01T00:00:00Z") for i in range(6)]
    members = records if plain else [gzip.compress(r) for r in records]
    starts = np.cumsum([0, *map(len, members)])
    data = bytearray(b"".join(members))
    data[starts[2] - 60] ^= 255
    data = bytes(data[:-9])
    found = list(warc.salvage(data))
    assert [f["warc-record-id"] for _, _, f in found if f] == [f"<urn:page:{i}>" for i in (0, 2, 3, 4)]
    assert [(a, b) for a, b, f in found if f is None] == [(starts[1], starts[2]), (starts[5], len(data))]
    assert list(warc.salvage(b"")) == []


def test_empty_tables_give_empty_results(spark, frame, scratch):
    docs = frame([])
    assert mixing.mix_sources(docs, mixing.repeating_weights(docs, (1,))).count() == 0
    assert packing.pack(packing.token_pieces(docs, Path(default_tokenizer()).read_text(), 2)).count() == 0
    assert exact_duplicates.exact_duplicates(docs).count() == 0
    token_files.write_token_files(docs, Path(default_tokenizer()).read_text(), 0, scratch + "/ids")
    assert token_files.token_digests(token_files.read_token_files(spark, scratch + "/ids")).count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/warc")
    assert warc.read_archives(spark, scratch + "/warc").count() == 0


@pytest.mark.parametrize("query", [queries.mix_sources, queries.write_token_ids, queries.find_exact_duplicates])
def test_queries_return_every_document(spark, small_documents, query):
    ids = spark.read.parquet(os.path.join(small_documents, "documents.parquet")).select("doc_id")
    found = query(spark, small_documents).select("doc_id")
    assert found.count() == ids.count() and found.exceptAll(ids).count() == 0


def test_a_gzip_member_can_hold_several_records():
    records = [warc._record(i, "http://x", b"page %d" % i * 50, "D", None, "2026-01-01T00:00:00Z") for i in range(3)]
    # The bytes between the records are damaged on purpose.
    data = gzip.compress(records[0] + records[1] + b"damaged" + records[2])
    assert [(start, end, f and f["warc-record-id"]) for start, end, f in warc.salvage(data)] == [
        (0, len(data), name) for name in ("<urn:page:0>", "<urn:page:1>", None, "<urn:page:2>")]


def test_large_archives_are_unpacked_once():
    records = [warc._record(i, "http://x", b"page %d" % i * 50, "D", None, "2026-01-01T00:00:00Z") for i in range(4000)]
    data = b"".join(gzip.compress(r, 1) for r in records) * 20
    handed = []
    unpack = zlib.decompressobj

    class Counted:
        def __init__(self, bits):
            self.unpacker = unpack(bits)

        def __getattr__(self, name):
            return getattr(self.unpacker, name)

        def decompress(self, part):
            handed.append(len(part))
            return self.unpacker.decompress(part)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc.zlib, "decompressobj", Counted)
        assert sum(f is not None for _, _, f in warc.salvage(data)) == 80_000
    assert sum(handed) <= 80_000 * warc.PACKED_BYTES
