"""Secrets in texts: candidates by form, then a random forest that removes the
false ones.

Every run of token characters in a word is a candidate if it is long and has
a digit, or if a telling name such as "password" or the login of an address
comes before it.  Order numbers, digests, file names and plain words have that
form too, so a forest learned from labelled findings decides: on length,
character transitions, how much of the candidate is made of dictionary words,
whether it is part of a path or address, and what stands before it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillticker.llm.mixing import WORD
from tillticker.llm.storage import text_of

LEAST_LENGTH = 16
LEAST_NAMED = 4     # for a value after a telling name
# What lies between two runs, the run with its padding, and an @ behind it.  An
# equals sign before a further value is no padding.
RUN = (r"(?s)\G(.*?)([A-Za-z0-9_+/\-]{%d,}+(?:={1,2}(?!=*[\"']?[A-Za-z0-9_+/\-]))?)(?=(@?))" % LEAST_NAMED)
RUNS_BEFORE = 4     # runs of the same word that count as standing before a value
DICTIONARY_WORDS = 400
TELLING = "key|token|secret|passw|pwd|auth|bearer|credential"
LOGIN = "://[^/@]*:"
HARMLESS = "sha|commit|digest|checksum|md5|order|invoice|isbn|phone|card|account|uuid|build|version|file"
FEATURES = ("length", "digits", "capitals", "transitions", "different", "covered", "in_path", "assigned", "telling",
            "named", "login", "vowels", "harmless")


def frequent_words(docs: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four to eight lower-case letters in all texts."""
    words = F.explode(F.regexp_extract_all(text_of(), F.lit(r"\b[a-z]{4,8}\b"), F.lit(0)))
    return [r[0] for r in docs.select(words.alias("word")).groupBy("word").count()
            .orderBy(F.desc("count"), "word").limit(most).collect()]


def candidates(docs: DataFrame, *keep: str) -> DataFrame:
    """A row for each candidate: ``keep``, place (number of the word in the
    text), value, lead (what the word has shortly before the value), before
    (the end of the two words before it) and login (whether it is the password
    in an address).  A word can have several."""
    def runs(word: Column, before: Column, place: Column) -> Column:
        part = lambda group: F.regexp_extract_all(word, F.lit(RUN), F.lit(group))
        parts = F.struct(part(0).alias("whole"), part(1).alias("gap"), part(2).alias("value"), part(3).alias("at"))

        def row(found: Column, value: Column, i: Column) -> Column:
            first = F.greatest(i - RUNS_BEFORE, F.lit(0))
            lead = F.concat(F.array_join(F.slice(found["whole"], first + 1, i - first), ""), F.get(found["gap"], i))
            return F.struct(place.alias("place"), value.alias("value"), lead.alias("lead"), before.alias("before"),
                            ((F.get(found["at"], i) == "@") & lead.rlike(LOGIN + "$")).alias("login"))
        return F.element_at(F.transform(F.array(parts), lambda found: F.transform(
            found["value"], lambda value, i: row(found, value, i))), 1)

    def look(text: Column) -> Column:
        words, telling = text["words"], text["telling"]

        def of_word(word: Column, i: Column) -> Column:
            named = F.get(telling, i) | F.get(telling, i - 1) | F.get(telling, i - 2)
            before = F.right(F.array_join(F.slice(words, F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2))), " "), F.lit(80))
            return F.when(((F.length(word) >= LEAST_LENGTH) & word.rlike("[0-9]"))
                          | ((F.length(word) >= LEAST_NAMED) & named), runs(word, before, i))
        return F.flatten(F.filter(F.transform(words, of_word), lambda found: found.isNotNull()))

    words = F.regexp_extract_all(text_of(), F.lit(WORD), F.lit(0))
    telling = lambda words: F.transform(words, lambda word: word.rlike(f"(?i){TELLING}|{LOGIN}"))
    texts = F.transform(F.array(words), lambda words: F.struct(words.alias("words"), telling(words).alias("telling")))
    found = F.element_at(F.transform(texts, look), 1)
    return (docs.select(*keep, F.explode(found).alias("_found")).select(*keep, "_found.*")
            .where(((F.length("value") >= LEAST_LENGTH) & F.col("value").rlike("[0-9]")) | F.col("login")
                   | F.concat_ws(" ", "before", "lead").rlike(f"(?i){TELLING}")))


def _with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    value, length = F.col("value"), F.length("value").cast("double")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    listed = "|".join(dictionary) or "(?!)"
    features = {
        "length": length,
        "digits": count("[0-9]"),
        "capitals": count("[A-Z]"),
        "transitions": count("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "different": F.size(F.array_distinct(F.split(value, ""))) / length,
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), listed, "")) / length,
        "in_path": (F.col("lead").rlike(r"[/\\@.]") | value.rlike("/.*/")).cast("double"),
        "assigned": (F.col("lead").rlike("[=:]") | F.col("before").rlike("[=:]$")).cast("double"),
        "telling": F.concat_ws(" ", "before", "lead").rlike(f"(?i){TELLING}").cast("double"),
        # The telling name stands right before the value.
        "named": F.concat_ws(" ", "before", "lead").rlike(rf"(?i)(?:{TELLING})[\w\-]*[^A-Za-z0-9]*$").cast("double"),
        "login": F.col("login").cast("double"),
        "vowels": count("(?i)[aeiou]"),
        "harmless": F.concat_ws(" ", "before", "lead").rlike(f"(?i){HARMLESS}").cast("double"),
    }
    return found.withColumns({f"f_{name}": column for name, column in features.items()})


def train(findings: DataFrame, dictionary: list[str], trees: int = 40, depth: int = 8) -> PipelineModel:
    """The forest for ``findings``: text (a finding with what stands around it) and
    secret (1, or 0 for a false finding).  Where the text has other candidates
    too, the column finding tells which one is meant (it is in that one).  Rows without a candidate
    are left out."""
    labelled = [name for name in ("secret", "finding") if name in findings.columns]
    found = candidates(findings.where("secret in (0, 1)"), *labelled)
    rows = _with_features(found.where(F.col("value").contains(F.col("finding"))) if "finding" in labelled else found, dictionary)
    assembler = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="f_all")
    forest = RandomForestClassifier(featuresCol="f_all", labelCol="secret", numTrees=trees, maxDepth=depth, seed=11,
                                    rawPredictionCol="f_raw", probabilityCol="f_chance", predictionCol="f_class")
    return Pipeline(stages=[assembler, forest]).fit(rows.withColumn("secret", F.col("secret").cast("double")))


def secrets(docs: DataFrame, model: PipelineModel, dictionary: list[str], least_chance: float = 0.5) -> DataFrame:
    """The secrets of all texts: doc_id, place (number of the word), length,
    value_sha256 and chance.

    A word with several secrets gives a row for each.  The secret itself is not returned.  Null and empty texts have none; a
    repeated row gives its findings again.
    """
    scored = model.transform(_with_features(candidates(docs, "doc_id"), dictionary))
    return (scored.withColumn("chance", vector_to_array("f_chance")[1]).where(F.col("chance") >= least_chance)
            .select("doc_id", "place", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
                    "chance"))
