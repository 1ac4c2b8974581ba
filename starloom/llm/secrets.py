"""Secret scanning: credentials in texts, told apart from harmless strings by a random forest.

What follows a word that announces a secret (``password: ...``, ``api_key=...``,
``Bearer ...``) is a candidate whatever its length and signs, and so is any run
of at least sixteen key-like characters with a digit. Hashes, ids, paths, numbers
and ordinary words look alike, so each candidate is described by
its length, its changes between letters and digits, how much of it is made of
ordinary words, whether it is part of a path, and the words around it. A random
forest trained on labelled findings decides. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.texts import sampled, saved

LONG_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
#: Words that announce a secret, and words that announce a harmless string.
SECRET_WORDS = "key|token|secret|passw|pwd|auth|credential|bearer|private"
HARMLESS_WORDS = "hash|commit|sha|md5|checksum|digest|uuid|guid|version|build|order|card|number|phone|revision|etag"
#: A name such as ``api_key`` with its sign, up to which a word is no part of the secret.
NAMED = rf"(?i)(?:{SECRET_WORDS})[a-z0-9_.-]*[\"']?[=:]+"
#: The end of what stands before an announced secret.
ANNOUNCED = rf"(?i)(?:(?:{SECRET_WORDS})[a-z0-9_.-]*[\"']? ?[=:]+|\bbearer|authorization[\"']?: ?basic) $"
#: Ordinary words of identifiers and file names.
DICTIONARY = ("user|name|file|data|image|test|example|sample|default|config|page|index|item|value|main|class|type|list|"
              "report|product|service|version|build|release|public|static|assets|content|table|model|order|session")
FEATURES = ["length", "digit_rate", "upper_rate", "sign_rate", "switch_rate", "distinct_rate", "dictionary_rate", "hexadecimal",
            "in_path", "assigned", "quoted", "near_secret", "near_harmless"]
TREES, DEPTH = 20, 6
#: Labelled findings trained on, at most.
TRAINING_ROWS = 50_000


def candidates(texts: DataFrame) -> DataFrame:
    """One row per candidate: all columns but ``text``, and ``word`` (its position), ``value``, ``before``, ``around``.

    An announced secret ends with its word, without quotes, brackets and stops
    around it. NULL and empty texts have no candidates.
    """
    keep = [c for c in texts.columns if c != "text"]
    named = rf"(?i)(?:{SECRET_WORDS})[a-z0-9_.-]*[\"']?\s*[=:]|\bbearer\s"
    words = texts.where(F.col("text").rlike(f"{LONG_RUN}|{named}")).select(*keep, F.split("text", r"\s+").alias("_words"))
    near = lambda i, shift: F.coalesce(F.get("_words", i + shift), F.lit(""))
    announced = lambda i: F.concat_ws(" ", near(i, -2), near(i, -1), F.lit("")).rlike(ANNOUNCED)
    at = F.filter(F.sequence(F.lit(0), F.size("_words") - 1),
                  lambda i: near(i, 0).rlike(f"{LONG_RUN}|{NAMED}") | announced(i))
    word = lambda shift: near(F.col("_at"), shift)
    # A word at a text's start has no word before it; get() gives NULL for positions outside the array.
    found = words.select(*keep, "_words", F.explode(at).alias("_at")).select(
        *keep, F.col("_at").alias("word"), word(0).alias("whole"),
        F.concat_ws(" ", word(-2), word(-1)).alias("before"), word(1).alias("after"), announced(F.col("_at")).alias("_told"))
    rest = F.regexp_replace("whole", rf"^.*?{NAMED}", "")
    quoted = F.regexp_extract(rest, r"^[\"']([^\"']+)[\"']", 1)
    bare = F.regexp_extract(F.regexp_replace(rest, r"&[A-Za-z_]+=.*$", ""), r"^[\"'`(\[{<]*(.*?)[\"'`)\]}>,;.]*$", 1)
    told = F.when(F.col("_told") | (rest != F.col("whole")), F.when(quoted != "", quoted).otherwise(bare))
    found = found.withColumn("_told", F.when(told.rlike("[A-Za-z0-9]") & ~told.rlike("(?i)^(bearer|basic)$"), told))
    others = F.when(F.col("_told").isNull(), F.col("whole")).otherwise(F.replace("whole", "_told", F.lit(" ")))
    values = F.array_union(F.array_compact(F.array("_told")), F.regexp_extract_all(others, F.lit(LONG_RUN), F.lit(0)))
    return found.select("*", F.explode(values).alias("value")).drop("_told")


def with_features(found: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` of each candidate."""
    size = F.length("value")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    lead = F.lower(F.concat_ws(" ", "before", F.split_part("whole", "value", F.lit(1))))
    says = lambda text, words: text.rlike(words).cast("double")
    return found.withColumns({
        "length": F.least(size, F.lit(200)).cast("double"), "digit_rate": share("[0-9]"), "upper_rate": share("[A-Z]"),
        "sign_rate": share("[^A-Za-z0-9]"),
        "switch_rate": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
        "distinct_rate": F.size(F.array_distinct(F.split("value", ""))) / size,
        "dictionary_rate": 1 - F.length(F.regexp_replace(F.lower("value"), DICTIONARY, "")) / size,
        "hexadecimal": says(F.lower("value"), "^[0-9a-f]+$"),
        "in_path": says(F.col("whole"), r"://|/.*/|\.[a-z]{2,4}\b"),
        "assigned": says(lead, r"[=:]\s*[\"']?$"), "quoted": says(F.col("whole"), "[\"']"),
        "near_secret": says(lead, SECRET_WORDS), "near_harmless": says(lead, HARMLESS_WORDS)})


def train(findings: DataFrame) -> PipelineModel:
    """A forest from labelled findings: ``text`` around one candidate, and ``secret`` (1 or 0)."""
    rows = with_features(candidates(findings.select("text", "secret").where("secret is not null")))
    forest = RandomForestClassifier(labelCol="secret", numTrees=TREES, maxDepth=DEPTH, seed=7)
    rows = sampled(saved(rows, "secret-findings"), TRAINING_ROWS, "before", "value", "after")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def find_secrets(docs: DataFrame, model: PipelineModel, least: float | Column = 0.5) -> DataFrame:
    """Every candidate in ``docs``: its place, length and fingerprint, its score, and whether it is a ``secret``.

    The value itself is not returned. A value found several times has a row for each place.
    """
    scored = model.transform(with_features(candidates(docs.select("doc_id", "text"))))
    return scored.select(
        "doc_id", "word", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"),
        vector_to_array("probability")[1].alias("score")).withColumn("secret", F.col("score") >= least)
