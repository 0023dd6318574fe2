"""Jobs over plain-text topics: shouting, family-name lengths, keyed news
lines, console and log lines, and caller-supplied value mappings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillticker.functions.text import labelled_line, shout, tap_line, with_length
from tillticker.functions.times import is_valid_time
from tillticker.sources.logs import read_log

# Console label of the shouting feed and log name of the family-name feed.
SHOUT_LABEL = "Yelling app"
FAMILY_PRINTER = "print-fam"


def topic_records(spark: SparkSession, source_dir: str, topic: str) -> DataFrame:
    """Records of one plain-text topic."""
    return read_log(spark, source_dir, "text_records").where(F.col("topic") == F.lit(topic))


def fail_on_invalid_time(df: DataFrame, ts="record_ts", offset="record_offset") -> DataFrame:
    """``df``, or a job failure naming the record when a broker time lies
    before 1970-01-01 UTC.  The check is a filter, so it runs whatever
    columns are read."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    bad = ~is_valid_time(ts)
    message = F.concat(F.lit("invalid record time at record_offset "),
                       F.col(offset).cast("string"), F.lit(": "), ts.cast("string"))
    return df.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def uppercase_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shouts upper-cased by the full Unicode mapping, key kept; the job
    stops on a record with an invalid broker time."""
    r = fail_on_invalid_time(topic_records(spark, source_dir, "shouts"))
    return r.select("record_offset", "record_key", shout("value").alias("value"))


def family_names_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Family names with their length appended: 'ada (3)'."""
    return topic_records(spark, source_dir, "family_names").select(
        "record_offset", with_length("value").alias("value"))


def text_feeds(records: DataFrame) -> DataFrame:
    """The shouting feed (``uppercase``) and the family-name feed (``names``) from one
    pass over a table or stream of text records, each record with its printed line."""
    shouted = F.col("topic") == "shouts"
    both = records.where(F.col("topic").isin("shouts", "family_names"))
    checked = fail_on_invalid_time(both, F.when(shouted, F.col("record_ts")))
    value = F.when(shouted, shout("value")).otherwise(with_length("value"))
    line = F.when(shouted, labelled_line(SHOUT_LABEL, "record_key", "value")).otherwise(
        tap_line(FAMILY_PRINTER, "record_key", "value"))
    feed = F.when(shouted, "uppercase").otherwise("names")
    return (checked.select("record_offset", "topic", feed.alias("feed"), "record_key", value.alias("value"))
            .select("record_offset", "feed", "record_key", "value", line.alias("line")))


def labelled_print_lines(spark: SparkSession, source_dir: str, topic: str = "shouts",
                         label: str = SHOUT_LABEL) -> DataFrame:
    """Console lines '[label]: key, value' of one topic's records."""
    return topic_records(spark, source_dir, topic).select(
        "record_offset", labelled_line(label, "record_key", "value").alias("line"))


def tap_log_lines(spark: SparkSession, source_dir: str, topic: str = "family_names",
                  name: str = FAMILY_PRINTER) -> DataFrame:
    """Log lines '--[name] Key: [k], Value: [v]' of one topic's records."""
    return topic_records(spark, source_dir, topic).select(
        "record_offset", tap_line(name, "record_key", "value").alias("line"))


def tap(df: DataFrame, name: str, key: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Pass ``df`` on unchanged and give its log lines beside it.

    The passed-on rows also carry a named observation (rows seen, null
    keys), readable from the query's progress on streams or from an
    ``Observation`` in batch, so a tap costs no extra pass over the data.
    """
    observed = df.observe(name, F.count(F.lit(1)).alias("rows"),
                          F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"))
    return observed, df.select(tap_line(name, key, value).alias("line"))


def split_key_value(value="value", sep: str = ":") -> list[Column]:
    """Key before the first ``sep`` and text after it, as written."""
    v = F.col(value) if isinstance(value, str) else value
    pos = F.instr(v, sep)
    return [F.when(pos > 0, F.substring(v, F.lit(1), pos - 1)).alias("news_key"),
            F.when(pos > 0, F.substring(v, pos + len(sep), F.lit(2_147_483_647))).alias("news_text")]


def news_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All keyed news lines split at the first colon; ``news_key`` is null
    where the line has no colon (those are set aside)."""
    return topic_records(spark, source_dir, "news_lines").select(
        "record_offset", "value", *split_key_value())


def news_line_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed news lines split into industry key and text."""
    return (news_lines(spark, source_dir).where(F.col("news_key").isNotNull())
            .select("record_offset", "news_key", "news_text"))


def news_line_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """News lines set aside by ``news_line_ingest``: no key separator, or
    no text at all.  Together the two cover every news line once."""
    return (news_lines(spark, source_dir).where(F.col("news_key").isNull())
            .select("record_offset", "value"))


def map_values(df: DataFrame, fn: Callable, value: str = "value", out: str | None = None,
               return_type: str = "string", vectorized: bool = False) -> DataFrame:
    """Apply a caller's function to each value, keeping the key and every
    other column.

    ``fn`` is a Column -> Column function, which stays in the JVM, or with
    ``vectorized`` a pandas Series -> Series function, which runs as an
    Arrow-batched pandas UDF.
    """
    mapped = F.pandas_udf(fn, return_type) if vectorized else fn
    return df.withColumn(out or value, mapped(F.col(value)))


def custom_value_map(spark: SparkSession, source_dir: str, fn: Callable | None = None) -> DataFrame:
    """Every text record with its value mapped by ``fn`` (by default the
    name-with-length rendering), key kept."""
    fn = fn or with_length
    return map_values(read_log(spark, source_dir, "text_records"), fn).select(
        "record_offset", "topic", "record_key", "value")
