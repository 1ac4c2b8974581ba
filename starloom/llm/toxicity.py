"""Toxicity scores from boosted trees over a few dense features of a text.

A lexicon of insults is learned from labelled documents: words and word stems
that occur in far more toxic than clean texts. Each text is then described by
how dense those words are, how close they stand to a second person ("you are
..."), and by its rates of capitals, punctuation and disguised words such as
``st*pid``. Gradient-boosted trees turn that into a score, and an isotonic
regression turns the score into the probability that a text is toxic.

The lexicon, the trees and the calibration each learn from labelled documents
of their own, so none of them trusts what another has merely memorised.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import mixed, per_text, sampled, saved, slices, split, text_bytes
from starloom.sources.tables import TableSet

#: Labelled documents learned from, at most.
TRAINING_ROWS = 30_000
#: A lexicon entry's least number of toxic texts, and the least log odds it has even two standard errors lower.
LEAST_TEXTS, LEAST_ODDS = 3, 0.7
#: Word stems compared, in bytes.
STEMS = (5, 6, 7, 8, 9)
NEAR_WORDS = 5
SECOND_PERSON = ("you your yours yourself ur u du dich dir dein deine ihr euch sie ihnen tu te toi ton ta vous votre "
                 "tú ti tus usted ustedes vosotros os").split()

SEPARATORS = b" \t\n\x0b\x0c\r"
EDGES = b".,;:!?\"'()[]|"
FEATURES = ["hits", "hit_rate", "weight_rate", "top_weight", "near_second_person", "upper_rate", "mark_rate",
            "disguised_rate"]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_kind = lambda test: np.array([test(chr(b)) if b < 128 else False for b in range(256)])
_UPPER, _DIGIT, _LETTER = _kind(str.isupper), _kind(str.isdigit), _kind(str.isalpha)
_LETTER[128:] = True
_MARK = _kind(lambda c: c.isprintable() and not c.isalnum() and c != " ")


def _entries(words) -> list[np.ndarray]:
    """Hashes under which each word may be in the lexicon: itself and its stems."""
    return [words.hashes] + [words.prefix_hashes(n) ^ np.uint64(n) for n in STEMS]


def learn_lexicon(texts: DataFrame) -> list[tuple[int, float]]:
    """All (hash, weight) entries that ``text`` and ``toxic`` columns show to be insults.

    Their number is bounded by the labelled texts learned from.
    """
    def count(batches):
        for batch in batches:
            for part, column in slices(batch):
                words = split(column, SEPARATORS + EDGES, _LOWER)
                toxic = part.column(1).to_numpy(zero_copy_only=False).astype(bool)
                entries, owner = np.concatenate(_entries(words)), np.tile(words.text_of, 1 + len(STEMS))
                once = np.unique(mixed(entries + owner.astype(np.uint64)), return_index=True)[1]  # per text
                keys, place = np.unique(entries[once], return_inverse=True)
                bad = np.bincount(place, toxic[owner[once]], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(bad), pa.array(np.bincount(place, minlength=len(keys)) - bad)],
                    names=["entry", "bad", "good"])

    sums = texts.agg(F.sum("toxic"), F.count("toxic")).first()
    bad, good = sums[0] or 0, sums[1] - (sums[0] or 0)
    odds = lambda part, whole: F.log((F.col(part) + 0.5) / (F.lit(whole) - F.col(part) + 0.5))
    weight = odds("bad", bad) - odds("good", good)
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    found = (texts.select("text", "toxic").mapInArrow(count, "entry long, bad long, good long")
             .groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where(F.col("bad") >= LEAST_TEXTS)
             .select("entry", weight.alias("weight"), (weight - 2 * error).alias("least"))
             .where(F.col("least") >= LEAST_ODDS))
    return [(r.entry, r.weight) for r in found.collect()]


def text_features(texts: pa.Array, keys: np.ndarray, weights: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """The ``FEATURES`` of each text. ``keys`` is sorted and not empty."""
    words = split(texts, SEPARATORS + EDGES, _LOWER)
    raw, offsets = text_bytes(texts)
    weight = np.zeros(len(words.starts))
    near = np.zeros(1 << 16, bool)
    near[keys >> np.uint64(48)] = True
    for entry in _entries(words):
        maybe = np.flatnonzero(near[entry >> np.uint64(48)])
        place = np.minimum(np.searchsorted(keys, entry[maybe]), len(keys) - 1)
        found = np.where(keys[place] == entry[maybe], weights[place], 0)
        weight[maybe] = np.maximum(weight[maybe], found)
    owner, hit, n = words.text_of, weight > 0, len(texts)
    count = np.maximum(np.diff(words.first), 1)
    hits = np.bincount(owner[hit], minlength=n)
    top = np.zeros(n)
    np.maximum.at(top, owner[hit], weight[hit])

    person = np.flatnonzero(np.isin(words.hashes, second))
    at = np.flatnonzero(hit)
    close = np.zeros(len(at), bool)
    if len(person) and len(at):
        for side in (-1, 0):
            other = person[np.clip(np.searchsorted(person, at) + side, 0, len(person) - 1)]
            close |= (abs(other - at) <= NEAR_WORDS) & (owner[other] == owner[at])

    # A word is disguised if a digit or sign stands between its letters.
    letters, spaces = _LETTER[raw], np.isin(raw, list(SEPARATORS))
    middle = np.zeros(len(raw), bool)
    middle[1:-1] = letters[:-2] & letters[2:] & ~letters[1:-1] & ~spaces[1:-1]
    size = np.maximum(np.diff(offsets), 1)
    return [hits, hits / count, np.bincount(owner, weight, n) / count, top,
            np.bincount(owner[at[close]], minlength=n), per_text(_UPPER[raw], offsets) / size,
            per_text(_MARK[raw], offsets) / size, per_text(middle, offsets) / count]


def with_features(docs: DataFrame, lexicon: list[tuple[int, float]]) -> DataFrame:
    """``doc_id`` and the ``FEATURES`` of every whole text."""
    entries = sorted((k % (1 << 64), w) for k, w in lexicon) or [(0, 0.0)]
    keys, weights = np.array([k for k, _ in entries], np.uint64), np.array([w for _, w in entries])

    def run(batches):
        second = split(pa.array(SECOND_PERSON), SEPARATORS).hashes
        for batch in batches:
            for part, texts in slices(batch):
                columns = text_features(texts, keys, weights, second)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), *(pa.array(c, pa.float64()) for c in columns)],
                    names=["doc_id", *FEATURES])

    schema = ", ".join(["doc_id long", *(f"{f} double" for f in FEATURES)])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of all learning: a fifth of the ids, by their checksum."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5 == 0


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Every document's probability of being toxic, learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    NULL and empty texts are scored like any text without words. If the labels
    do not hold both kinds, every score is the share of toxic ones, or 0.
    """
    marks = sampled(labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).where(~held_out())
                    .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), training_rows, "doc_id")
    marks = marks.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(10)))
    known = saved(docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id"), "toxicity-training")
    lexicon = learn_lexicon(known.where("fold < 5"))
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = saved(with_features(known, lexicon).join(F.broadcast(marks), "doc_id"), "toxicity-examples")
    kinds = [examples.where(part).agg(F.countDistinct("toxic")).first()[0] for part in ("fold in (5, 6, 7)", "fold > 7")]
    rows = with_features(docs, lexicon)
    if min(kinds) < 2:
        share = examples.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        return rows.withColumn("score", F.lit(float(share)))
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=7).fit(
        features.transform(examples.where("fold in (5, 6, 7)")))
    raw = lambda df: trees.transform(features.transform(df)).withColumn(
        "raw", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(
        raw(examples.where("fold > 7")))
    return isotonic.transform(raw(rows)).withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score and verdict of every document."""
    tables = TableSet(spark, tables_dir)
    return score_toxicity(tables["documents"], tables["labels"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
