"""Token ids of whole texts, for vocabularies in the `tokenizers` JSON format
with byte-level pre-tokenization.

The library takes most of its time to cut texts into words and to encode the
same words again.  Here the texts of a block are cut at once, by the kinds of
their characters, and the library encodes each different word of a task once.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillticker.llm.bytescan import joined_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK_BYTES = 4 << 20    # text encoded at a time
KNOWN_WORDS = 300_000    # beyond that many, words met only once are forgotten
CUTTING_RULE = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
OTHER, LETTER, NUMBER, SPACE, UNKNOWN = range(5)  # kinds of characters


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES):
    """Slices (start, length) of about ``limit`` bytes, one text at least."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield start, stop - start
        start = stop


class CharacterKinds:
    """The kind of each code point, as the library's own patterns see it.  It is
    asked only about those that occur."""

    def __init__(self):
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split
        self._patterns = {kind: Split(Regex(pattern), "removed", invert=True)
                          for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+"))}
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)

    def of(self, chars: np.ndarray) -> np.ndarray:
        kinds = self._kinds[chars]
        unknown = np.unique(chars[kinds == UNKNOWN])
        for at in range(0, len(unknown), 1000):
            points = unknown[at:at + 1000]
            self._kinds[points] = OTHER
            for kind, pattern in self._patterns.items():
                for _, (start, end) in pattern.pre_tokenize_str("".join(map(chr, points.tolist()))):
                    self._kinds[points[start:end]] = kind
        return self._kinds[chars] if len(unknown) else kinds


def word_starts(chars: np.ndarray, kind: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the words of byte-level vocabularies begin in ``chars``, code points
    with their kinds, of texts that begin at ``starts``.

    A word is a run of one kind with at most one space before it, or an
    ending such as 's or 'll.  White space before a word is one of its own
    but for the last character.
    """
    n = len(chars)
    white = kind == SPACE
    first = np.zeros(n + 3, bool)
    first[starts[starts < n]] = True
    first[n] = True
    last_of_run = np.ones(n, bool)  # white space with a word after it
    last_of_run[:-1] = ~white[1:]
    last_of_run &= ~first[1:n + 1]
    cut = first[:n].copy()
    cut[1:] |= np.where(white[1:], ~white[:-1] | last_of_run[1:], (kind[1:] != kind[:-1]) & (chars[:-1] != 32))
    marks = np.flatnonzero(cut & (chars == ord("'")))
    following = np.concatenate([chars, np.zeros(2, chars.dtype)])
    one, two = following[marks + 1], following[marks + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[marks + 1]
    long = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= ~first[marks + 1] & ~first[marks + 2]
    cut = np.append(cut, [True] * 3)
    cut[marks[short | long] + 1] = False
    cut[marks[short] + 2] = True
    cut[marks[long] + 3] = True
    return np.flatnonzero(cut[:n])


class TextEncoder:
    """Encodes arrays of texts as the library encodes each of them.  A task
    should make one and keep it, as it remembers recurring words."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

        settings = json.loads(tokenizer_json)
        self._whole = Tokenizer.from_str(tokenizer_json)
        rule = settings["pre_tokenizer"] or {}
        self._cuttable = settings["normalizer"] is None and CUTTING_RULE.items() <= rule.items()
        # Texts with a special token or a zero byte are left to the library.
        self._uncut = "|".join(["\\x00", *(re.escape(t["content"]) for t in settings["added_tokens"])])
        if self._cuttable:
            self._kinds = CharacterKinds()
            self._words = Tokenizer(self._whole.model)
            self._words.pre_tokenizer = Sequence([Split("\0", "isolated"), ByteLevel(add_prefix_space=False, use_regex=False)])
            self._zero, = self._words.encode("\0").ids
        self._known = pa.array([], pa.string())
        self._ids, self._sizes, self._met_again = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) of a block of non-null texts, and each text's count."""
        if not self._cuttable:
            return self._encode_whole(texts)
        uncut = pc.match_substring_regex(texts, self._uncut)
        words, counts = self._cut(pc.if_else(uncut, "", texts))
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        places, ids, sizes = self._look_up(coded.dictionary)
        offsets = (np.cumsum(sizes) - sizes)[places]
        taken = sizes[places][codes]
        ends = np.cumsum(taken)
        found = ids[np.arange(int(taken.sum())) + np.repeat(offsets[codes] - (ends - taken), taken)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        counts = np.diff(bounds)
        uncut = np.flatnonzero(uncut.to_numpy(zero_copy_only=False))
        if len(uncut):
            pieces = np.split(found, bounds[1:-1])
            whole, sizes = self._encode_whole(texts.take(pa.array(uncut)))
            for i, ids in zip(uncut, np.split(whole, np.cumsum(sizes)[:-1])):
                pieces[i] = ids
            found, counts[uncut] = np.concatenate(pieces), sizes
        return found, counts

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.array(e.ids, np.uint32)
                 for e in self._whole.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.concatenate(parts or [np.zeros(0, np.uint32)]), np.fromiter(map(len, parts), np.int64, len(parts))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in a row, and how many each text has."""
        data, bounds = joined_bytes(texts)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        first_bytes = np.flatnonzero((data & 0xC0) != 0x80)
        starts = np.searchsorted(first_bytes, bounds)
        words = word_starts(chars, self._kinds.of(chars), starts[:-1])
        offsets = np.append(first_bytes[words], len(data))
        kind = pa.string() if len(data) < 1 << 31 else pa.large_string()
        offsets = offsets.astype(np.int32 if kind == pa.string() else np.int64)
        found = pa.Array.from_buffers(kind, len(words), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return found, np.diff(np.searchsorted(words, starts))

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place of each of different ``words`` among the known ones, and those ones' ids and sizes."""
        words = words.cast(pa.string())
        places = pc.index_in(words, value_set=self._known)
        missing = pc.is_null(places)
        new = words.filter(missing)
        places = places.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        missing = missing.to_numpy(zero_copy_only=False)
        self._met_again[places[~missing]] = True
        places[missing] = len(self._known) + np.arange(len(new))
        new_ids, new_sizes = self._encode_words(new)
        ids, sizes = np.concatenate([self._ids, new_ids]), np.concatenate([self._sizes, new_sizes])
        self._known = pa.concat_arrays([self._known, new])
        self._met_again = np.append(self._met_again, np.zeros(len(new), bool))
        self._ids, self._sizes = ids, sizes
        if len(self._known) > KNOWN_WORDS:
            kept = self._met_again
            self._known, self._ids, self._sizes = self._known.filter(pa.array(kept)), ids[np.repeat(kept, sizes)], sizes[kept]
            self._met_again = np.zeros(len(self._known), bool)
        return places, ids, sizes

    def _encode_words(self, words: pa.Array, together: int = 512) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, encoded many at a time with zero bytes between them."""
        bounds = pa.array(np.append(np.arange(0, len(words), together), len(words)).astype(np.int32))
        lines = pc.binary_join(pa.ListArray.from_arrays(bounds, words), "\0").to_pylist() if len(words) else []
        ids = []
        for line in self._words.encode_batch_fast(lines, add_special_tokens=False):
            ids += [np.array(line.ids, np.uint32), np.array([self._zero], np.uint32)]
        ids = np.concatenate(ids or [np.zeros(0, np.uint32)])
        ends = np.flatnonzero(ids == self._zero)
        return ids[ids != self._zero], np.diff(ends, prepend=-1) - 1
