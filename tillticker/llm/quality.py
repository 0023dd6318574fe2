"""Quality rules whose cutoffs come with a guarantee against losing good documents.

A rule rejects documents in which some share, such as that of repeated words,
exceeds a cutoff.  Half of the labelled good documents of a stratum suggest ever
stricter sets of cutoffs, one for each rule.  The other half tests the sets, the
loosest first: were the true rate of good documents that any of the rules rejects
above the allowed one, so few rejections would be seen with a probability of at
most ``error``, divided by the number of strata.  The first set that fails ends
the tests of a stratum, so their number needs no further correction, and the last
set that passed is used.  A stratum with too few labels gets none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillticker.llm.mixing import WORD
from tillticker.llm.storage import settled, text_of

SYMBOLS = "#*$%&|<>"
CUTOFFS = 24   # candidates of each rule
LEVELS = 20    # sets of cutoffs that are tested at most
# Shares that speak against a document, and the highest cutoff tried for each.
RULES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", 1.0),
    "duplicate_lines": ("n_dup_lines / greatest(n_lines, 1)", 1.0),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.5),
    "long_words": ("word_chars / greatest(n_words, 1) / 20", 1.0),
}


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once for all its uses."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _with_equal_neighbour(ordered: Column, key) -> Column:
    """The elements of a sorted array that share ``key`` with one next to them."""
    return F.filter(ordered, lambda v, i: ((i > 0) & (key(F.get(ordered, i - 1)) == key(v)))
                    | F.coalesce(key(F.get(ordered, i + 1)) == key(v), F.lit(False)))


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""
    place = F.lit((1 << 31) - 1)
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))

    def count(hashes):
        # Sorted by 33 bits of the hash with the place behind them, equal windows
        # are neighbours; the few found are then compared by the whole hash.
        packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(-1 << 31)).bitwiseOR(i.cast("long"))))
        likely = _let(packed, lambda s: _with_equal_neighbour(s, lambda v: F.shiftright(v, 31)))
        whole = F.array_sort(F.transform(likely, lambda v: F.struct(
            F.get(hashes, v.bitwiseAND(place).cast("int")).alias("hash"), v.bitwiseAND(place).alias("place"))))
        sure = _let(whole, lambda s: _with_equal_neighbour(s, lambda v: v["hash"]))
        places = F.sort_array(F.transform(sure, lambda v: v["place"]))
        start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            (a["words"] + F.least(F.lit(3), p - a["last"])).alias("words"), p.alias("last")), lambda a: a["words"])

    return _let(windows, count)


def text_measures(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id and ``keep`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines
    and n_repeat_words of the whole text.

    n_lines counts the lines with a word, n_dup_lines those of them that equal
    an earlier one, and n_repeat_words the words in three-word windows that
    occur twice or more in the text.  Null texts count as empty.
    """
    text = docs.select("doc_id", *keep, text_of().alias("_text"))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(WORD))
    counts = _let(F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    different = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                               (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = (F.size(F.split("_text", "[" + SYMBOLS + "]", -1)) - 1).cast("long")
    # Exploding arrays of one keeps the structs from being computed for each field.
    return (text.select("doc_id", *keep, symbols.alias("n_symbols"), F.array(F.struct(counts.alias("c"), different.alias("d"))).alias("_m"))
            .select("doc_id", *keep, "n_symbols", F.explode("_m").alias("_m"))
            .select("doc_id", *keep, "n_symbols", "_m.c.*", "_m.d.*"))


def _chance_of_so_few(rejected: str, good: str, rate: float) -> Column:
    """The binomial probability of at most ``rejected`` of ``good`` at ``rate``,
    summed in logarithms."""
    odds = rate / (1 - rate)
    return F.expr(
        f"exp(aggregate(sequence(0, cast({rejected} as int)), "
        f"named_struct('t', {good} * ln(1D - {rate}D), 's', cast('-Infinity' as double)), (a, k) -> named_struct("
        f"'t', a.t + ln(greatest({good} - k, 1) / (k + 1D) * {odds!r}D), "
        f"'s', greatest(a.s, a.t) + ln(exp(a.s - greatest(a.s, a.t)) + exp(a.t - greatest(a.s, a.t)))), a -> a.s))")


def fit_cutoffs(measures: DataFrame, labels: DataFrame, stratum: str, allowed: float = 0.02,
                error: float = 0.05) -> DataFrame:
    """(stratum, rule, cutoff): the strictest cutoffs that together reject at most
    the share ``allowed`` of a stratum's good documents.

    ``labels`` has doc_id and quality (1: good).  This holds for all strata at
    once with probability 1 - ``error``.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long")).distinct()
    steps = [F.least(F.ceil(F.expr(share).cast("double") / top * CUTOFFS), F.lit(CUTOFFS + 1)).alias(name)
             for name, (share, top) in RULES.items()]  # the first cutoff that lets the document pass
    good = measures.join(good, "doc_id").select(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                                                (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("tests"), *steps)
    counts = settled(good.groupBy("stratum", "tests", *RULES).count())  # (CUTOFFS + 1) ^ 4 rows a stratum at most

    # The strictest cutoff of each rule that rejects no more than a level's share of the first half.
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("step")) for name in RULES]))
    found = (counts.where("not tests").select("stratum", "count", each.alias("s"))
             .groupBy("stratum", "s.rule", "s.step").agg(F.sum("count").alias("count"))
             .groupBy("stratum", "rule").agg(F.collect_list(F.struct("step", "count")).alias("steps"))
             .withColumn("good", F.expr("aggregate(steps, 0L, (a, s) -> a + s.count)"))
             .withColumn("rejected", F.expr(f"transform(sequence(1, {CUTOFFS + 1}), cut -> "
                                            "aggregate(filter(steps, s -> s.step > cut), 0L, (a, s) -> a + s.count))"))
             .withColumn("cuts", F.expr(f"transform(sequence(0, {LEVELS}), level -> 1 + size(filter(rejected, "
                                        f"r -> r > good * {allowed!r}D * level / {LEVELS})))")))
    sets = settled(found.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cuts"))).alias("cuts")))

    # How many documents of the second half each set rejects.
    rejects = " or ".join(f"{name} > cuts['{name}'][level]" for name in RULES)
    tested = (counts.where("tests").join(sets, "stratum")
              .select("stratum", "count", F.posexplode(F.expr(f"transform(sequence(0, {LEVELS}), level -> {rejects})"))
                      .alias("level", "rejects"))
              .groupBy("stratum", "level").agg(F.sum("count").alias("good"),
                                               F.sum(F.expr("if(rejects, count, 0)")).alias("rejected"))
              .withColumn("strata", F.count("*").over(Window.partitionBy()) / (LEVELS + 1))
              .withColumn("passed", (F.col("rejected") <= F.col("good") * allowed)
                          & (_chance_of_so_few(f"least(rejected, good * {allowed!r}D)", "good", allowed)
                             <= F.lit(error) / F.col("strata"))))
    passed = (tested.groupBy("stratum")
              .agg(F.coalesce(F.min(F.when(~F.col("passed"), F.col("level"))), F.lit(LEVELS + 1)).alias("failed"))
              .where("failed > 0"))
    tops = F.create_map(*[F.lit(v) for name, (_, top) in RULES.items() for v in (name, top)])
    return (passed.join(sets, "stratum").select("stratum", "failed", F.explode("cuts").alias("rule", "cuts"))
            .withColumn("cut", F.expr("cuts[failed - 1]")).where(F.col("cut") <= CUTOFFS)
            .select("stratum", "rule", (F.col("cut") / CUTOFFS * tops[F.col("rule")]).alias("cutoff")))


def quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", least_words: int = 50,
            most_repeated_percent: int = 50, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """Each document's measures, and whether it is kept.

    Two fixed rules come first (base_failed): too few words, or too many of
    them in repeated windows.  Documents that pass are held against the fitted
    cutoffs of their stratum.  A null stratum is one of its own.  Empty tables
    of labels fit no cutoff, so only the fixed rules count.
    """
    measures = settled(text_measures(docs, stratum).withColumn("doc_id", F.col("doc_id").cast("long")).withColumn(
        "base_failed", (F.col("n_words") < least_words)
        | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))))
    cutoffs = fit_cutoffs(measures.where("not base_failed"), labels, stratum, allowed, error) \
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    exceeded = F.lit(False)
    for name, (share, _) in RULES.items():
        exceeded = exceeded | F.coalesce(F.expr(share) > F.col("cutoffs")[name], F.lit(False))
    return (measures.withColumn("stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
            .join(settled(cutoffs), "stratum", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~exceeded).alias("kept")))
