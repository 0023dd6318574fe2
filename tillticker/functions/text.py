"""Text expressions: card masking, case mapping, labels and log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What a masked card shows in place of each hidden group.
MASK = "xxxx"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_card(card) -> Column:
    """Hide a card number.

    The text is split on '-'.  With fewer than four parts the whole card
    becomes 'xxxx'; otherwise it becomes 'xxxx-xxxx-xxxx-' followed by the
    fourth part as it is, and any later parts are dropped.  A null card
    stays null.  Masking a masked card changes nothing.
    """
    card = _col(card)
    parts = F.split(card, "-", -1)
    return (F.when(card.isNull(), F.lit(None).cast("string"))
            .when(F.size(parts) < 4, F.lit(MASK))
            .otherwise(F.concat(F.lit(f"{MASK}-{MASK}-{MASK}-"), F.get(parts, 3))))


def shout(value) -> Column:
    """Upper-case by the full Unicode mapping ('ß' gives 'SS')."""
    return F.upper(_col(value))


def with_length(value) -> Column:
    """'ada' becomes 'ada (3)': the length counts code points."""
    value = _col(value)
    return F.concat(value, F.lit(" ("), F.char_length(value).cast("string"), F.lit(")"))


def _text_or_null(c) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def labelled_line(label: str, key, value) -> Column:
    """A console line '[label]: key, value'; nulls print as 'null'."""
    return F.concat(F.lit(f"[{label}]: "), _text_or_null(key), F.lit(", "), _text_or_null(value))


def tap_line(name: str, key, value) -> Column:
    """A log line '--[name] Key: [k], Value: [v]'; nulls print as 'null'."""
    return F.concat(F.lit(f"--[{name}] Key: ["), _text_or_null(key),
                    F.lit("], Value: ["), _text_or_null(value), F.lit("]"))


def dept_is(department, name: str) -> Column:
    """True when the department equals ``name`` ignoring letter case only;
    spaces and accents still count."""
    return F.lower(_col(department)) == F.lit(name.lower())
