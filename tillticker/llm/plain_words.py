"""Words of letters, digits and all characters beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

import pyarrow as pa

# Each byte as it stands in a word, or a space for those that part words.
FOLDED = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(FOLDED).split()


def texts_of(column: pa.Array):
    """The texts of an Arrow column as UTF-8 bytes, one at a time."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py()
