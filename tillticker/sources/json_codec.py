"""Decode landed JSON text into typed records, and encode records as JSON.

Decoding follows the producers' conventions: unknown fields are ignored,
missing strings are null, missing numbers are 0 and missing flags false,
numbers may arrive quoted, and times arrive either as ISO-8601 with a zone
or as English text such as 'Mar 5, 2026 9:22:55 PM' (read as UTC).  A
record that cannot be decoded is not dropped silently: it gets a reject
reason and goes to a quarantine output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillticker.functions.times import to_millis

CORRUPT = "_corrupt_record"

# ISO-8601 date-time with seconds optional fraction and a zone ('Z' or an
# offset).
ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# English date-time as written by the producers' default formatter.
ENGLISH_PATTERN = "MMM d, yyyy h:mm:ss a"
ENGLISH_SHAPE = r"^[A-Z][a-z]{2} \d{1,2}, \d{4} \d{1,2}:\d{2}:\d{2} [AP]M$"


def text_schema(fields: Sequence[str]) -> StructType:
    """All fields read as text; typing happens after, so a quoted number and
    a bad number can be told apart."""
    return StructType([StructField(f, StringType()) for f in fields] + [StructField(CORRUPT, StringType())])


def parse_object(value: Column, fields: Sequence[str]) -> Column:
    """Parse JSON object text into a struct of text fields (plus the corrupt
    marker)."""
    return F.from_json(value, text_schema(fields),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when the text is one complete JSON object and nothing else."""
    t = F.regexp_replace(value, r"^\s+|\s+$", "")
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))
    return (value.isNotNull() & parsed.isNotNull() & parsed[CORRUPT].isNull()
            & t.startswith("{") & t.endswith("}") & alone)


def number(text: Column, type_: str, default) -> tuple[Column, Column]:
    """(value, bad): the typed number with its default when absent, and
    whether the text is present but not a number.  Whole values such as
    '2.0' are numbers of an integer type too."""
    plain = F.when(text.rlike(NUMBER), text)
    typed = plain.try_cast(type_)
    if type_ in ("int", "long", "bigint"):
        exact = plain.try_cast("decimal(38,10)")
        typed = F.when(exact == F.floor(exact), exact.try_cast(type_))
    return F.coalesce(typed, F.lit(default).cast(type_)), text.isNotNull() & typed.isNull()


def flag(text: Column) -> Column:
    """True only for the text 'true' in any case; absent gives false."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))


def zoned_time(text: Column) -> Column:
    """ISO-8601 text with a zone as a timestamp at whole milliseconds, else
    null."""
    iso = F.when(text.rlike(ISO_ZONED), F.try_to_timestamp(text))
    return to_millis(iso)


def english_time(text: Column) -> Column:
    """'Mar 5, 2026 9:22:55 PM' read as UTC, else null."""
    with_zone = F.concat(text, F.lit(" +0000"))
    parsed = F.when(text.rlike(ENGLISH_SHAPE),
                    F.try_to_timestamp(with_zone, F.lit(ENGLISH_PATTERN + " Z")))
    return to_millis(parsed)


def any_time(text: Column) -> Column:
    """A purchase time in either accepted form, at milliseconds, else null."""
    return F.coalesce(zoned_time(text), english_time(text))


# Output options of purchase JSON: UTC times with three fraction digits.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC",
                "ignoreNullFields": "true"}


def to_json_object(cols: Sequence[str]) -> Column:
    """One JSON object of ``cols``; null fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def long_key_bytes(key) -> Column:
    """A 64-bit key as its 8-byte big-endian two's-complement form."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.isNotNull(), F.unhex(F.lpad(F.hex(k), 16, "0")))
