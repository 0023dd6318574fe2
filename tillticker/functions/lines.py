"""The line that a feed prints for each of its records.

Feeds keep it beside the record, in a column ``line`` of their output, so each
record has its line exactly once, and none passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillticker.functions.text import labelled_line, tap_line
from tillticker.sources.json_codec import to_json_object


def printed(label: str, key, columns: Sequence[str], tap: bool = False) -> Column:
    """``columns`` as one value (JSON if there are several) in a console line, or in a
    log line with ``tap``.  Without a key it prints as 'null'."""
    value = to_json_object(columns) if len(columns) > 1 else F.col(columns[0])
    return (tap_line if tap else labelled_line)(label, F.lit(None) if key is None else key, value).alias("line")
