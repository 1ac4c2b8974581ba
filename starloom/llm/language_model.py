"""Quality classifier: perplexity under interpolated Kneser-Ney models of trusted text.

Two models judge a text, and junk for either is rejected.

The word model counts all words of trusted text and all pairs of neighbouring
words, so it grows with that text. Its tables are sharded by n-gram. Each
document sends its own n-grams, counted, to those shards, is joined with their
values there, and gets back the sum. The most frequent n-grams are sent to every task
instead. New words all have the same small chance.

The spelling model tells new words made of ordinary letters from junk such as
lines of signs, shouting or stuttering. It counts 4-grams of symbols. A symbol is
a byte of text folded into 64 classes (letters, one class for capitals, signs,
parts of accented letters), and a word repeated for the third time in a row
becomes a symbol of its own. Its alphabet bounds its table whatever the size of
the corpus, so every task can hold it and score whole texts without moving them.

Each language's limits come from quantiles of trusted documents that the counts
have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import ASCII_SPACE, Pieces, bounded_broadcast, freeing_shuffles, per_text, saved, slices, split
from starloom.sources.fs import passing_folder
from starloom.sources.tables import TableSet

ORDER, BITS = 4, 6
SIGNS = b".,;:!?'\"-()|$%&#*<>=@/"
REPEATED = 63
#: Trusted ids broadcast at most; more of them are joined by shuffling.
BROADCAST_IDS = 4_000_000
#: Symbols of average text added to each document, so that a few odd letters do not condemn a short one.
PRIOR_SYMBOLS = 150
#: The same for the word model, in words.
PRIOR_WORDS = 30
#: The word model's n-grams are moved in this many rounds (a power of 2), each with its share of them.
ROUNDS = 4
#: Every task holds the values of so many n-grams at most, the most frequent ones.
COMMON_GRAMS = 1_000_000
#: Bits that tell which other n-grams the model may have. With many more n-grams than bits they exclude few.
MARKS = 1 << 28
#: Stands before the first and after the last word of each text.
MARK = 0x5A17
#: A limit lies this many times the distance from the median to the 95 % quantile above the median.
SPREAD = 4.0
#: Languages with fewer trusted documents use the limit of all languages together.
LEAST_DOCUMENTS = 20


def _classes() -> np.ndarray:
    table = np.full(256, 62, np.uint32)
    table[97:123] = np.arange(26)
    table[65:91] = 26
    table[48:58] = 27
    table[list(ASCII_SPACE)] = 28
    table[list(SIGNS)] = 29 + np.arange(len(SIGNS))
    table[0x80:0xC0] = 52 + np.arange(64) % 8
    table[0xC0:0xE0], table[0xE0:] = 60, 61
    return table


CLASSES = _classes()


def neighbours(words: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word and each text's ``MARK``, as hashes, with what stands before it and the number of its text.

    A mark is preceded by its text's last word, so everything stands once before and once behind.
    """
    texts = np.arange(len(words.first) - 1)
    word = np.insert(words.hashes, words.first[:-1], np.uint64(MARK))
    before = np.roll(word, 1)
    before[words.first[:-1] + texts] = word[words.first[1:] + texts]
    return before.view(np.int64), word.view(np.int64), np.insert(words.text_of, words.first[:-1], texts)


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each two neighbours; :func:`_pair_column` gives the same."""
    before = before.view(np.uint64)
    return ((before << np.uint64(1)) | (before >> np.uint64(63))).view(np.int64) ^ word


def _pair_column() -> Column:
    turned = F.shiftleft("before", 1).bitwiseOR(F.call_function("shiftrightunsigned", F.col("before"), F.lit(63)))
    return turned.bitwiseXOR(F.col("word")).alias("gram")


def count_pairs(texts: DataFrame, numbers: tuple[int, ...] = tuple(range(ROUNDS))) -> DataFrame:
    """How often (``n``) each ``word`` follows ``before`` in all whole texts, for the pairs of some rounds."""
    def run(batches):
        for batch in batches:
            for _, column in slices(batch):
                before, word, _ = neighbours(split(column, ASCII_SPACE))
                grams_ = pair_key(before, word)
                mine = np.flatnonzero(np.isin(grams_ & (ROUNDS - 1), numbers))
                _, at, n = np.unique(grams_[mine], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (before[mine][at], word[mine][at], n)],
                                                 names=["before", "word", "n"])

    return (texts.select("text").mapInArrow(run, "before long, word long, n long")
            .groupBy("before", "word").agg(F.sum("n").alias("n")))


@dataclass
class WordModel:
    """Values of known words and pairs: common ones as two arrays, rare ones as a table of ``gram``, ``round`` and ``value``.

    ``marks`` has a bit set for every rare one, so that n-grams the model surely lacks need not be looked up.
    """

    common: tuple[np.ndarray, np.ndarray]
    rare: DataFrame
    marks: np.ndarray


def _least_common(counts: list[DataFrame], most: int) -> int:
    """The least count ``n`` for which at most ``most`` rows have as large a one."""
    sizes = reduce(DataFrame.unionAll, [c.select(F.least("n", F.lit(10_000)).alias("n")) for c in counts])
    least, held = 10_001, 0
    for n, rows in sizes.groupBy("n").count().orderBy(F.desc("n")).collect():
        held += rows
        if held > most:
            break
        least = n
    return least


def _marked(grams_: DataFrame) -> np.ndarray:
    """A bitmap with the bit of each ``gram`` set."""
    bit = F.shiftright("gram", 8).bitwiseAND(MARKS - 1) + 1
    parts = grams_.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow()
    marks = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"]):
        marks[part - 1] = np.frombuffer(bits.as_buffer(), np.uint8)
    return marks.ravel()


def word_model(pairs: DataFrame, common: int = COMMON_GRAMS) -> tuple[WordModel, float]:
    """The values of all known words and pairs, and the log probability of a new word.

    A text's log probability is the latter for each word and its mark, plus the
    values of all its words and pairs. A word's value holds its own chance (in how
    many different contexts it occurs) and, as each word is also a context once,
    the weight it leaves to words that never followed it. A pair's value is what it
    gains by having been seen. The most frequent n-grams, ``common`` at most, are
    told from the others.
    """
    once, twice, kinds = pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), F.count(F.lit(1))).first()
    less = min(max(once / max(1, once + 2 * twice), 0.1), 0.9)
    followed = pairs.groupBy(F.col("before").alias("_word")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("followers"))
    words = saved(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("contexts")).join(followed, F.col("word") == F.col("_word"))
                  .select("word", "contexts", "followers", "n"), "known-words")
    every = kinds + words.count() + 1
    chance = (F.col("contexts") + 1) / F.lit(every)
    left = F.lit(less) * F.col("followers")

    def values(some: Column) -> DataFrame:
        single = words.where(some).select(F.col("word").alias("gram"), F.log((F.col("contexts") + 1) * left / F.col("n")).alias("value"))
        seen = (pairs.where(some).join(words.select("word", "contexts"), "word")
                .join(words.select(F.col("word").alias("before"), "followers"), "before")
                .select(_pair_column(), F.log1p((F.col("n") - less) / (left * chance)).alias("value")))
        return single.unionAll(seen)

    with freeing_shuffles(pairs.sparkSession):
        least = _least_common([words, pairs], common)
        often = values(F.col("n") >= least).toArrow()
        # Written once, so that the rounds of looking them up need neither the pairs nor the joins behind the values.
        rare = saved((values(F.col("n") < least).where(F.col("gram").bitwiseAND(ROUNDS - 1) == k).select(
            "gram", F.lit(k).alias("round"), F.col("value").cast("float")) for k in range(ROUNDS)), "rare-values")
        marks = _marked(rare)
    return WordModel((often["gram"].to_numpy(), often["value"].to_numpy()), rare, marks), -float(np.log(every))


def word_surprise(docs: DataFrame, model: WordModel) -> DataFrame:
    """The summed ``value`` of each text's known words and pairs, by ``text_key``.

    Each text's n-grams are counted and joined with the model. Common ones would be most of what is moved, and much of
    it to a few tasks, so every task adds up their values itself. The rare ones are joined in rounds, each with its
    share of them. Equal texts have one key; their sums are divided by their number.
    """
    grams_, values = model.common
    order = np.argsort(grams_)
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.append(grams_[order], np.int64(2**63 - 1)), np.append(values[order], 0.0), model.marks))
    texts = docs.select(text_key(), "text")

    def grams_of(number: int):
        def run(batches):
            common, values, marks = shared.value
            for batch in batches:
                for part, column in slices(batch):
                    before, word, text = neighbours(split(column, ASCII_SPACE))
                    own, text = np.concatenate([word, pair_key(before, word)]), np.concatenate([text, text])
                    mine = np.flatnonzero((own & (ROUNDS - 1)) == number)
                    mine = mine[np.argsort(own[mine])]
                    own, text = own[mine], text[mine]
                    at = np.searchsorted(common, own)
                    held, bit = common[at] == own, (own >> 8) & (MARKS - 1)
                    sums = np.bincount(text[held], values[at[held]], len(column))
                    rest = np.flatnonzero(~held & ((marks[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1))
                    rest = rest[np.lexsort((own[rest], text[rest]))]
                    own, text = own[rest], text[rest]
                    at = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (text[1:] != text[:-1])])[:len(own)])
                    keys = part.column(0)
                    # One row per rare n-gram, and one per text, 0 times, with the sum of its common ones.
                    yield pa.RecordBatch.from_arrays(
                        [pa.concat_arrays([keys.take(pa.array(text[at])), keys]), pa.concat_arrays([pa.array(own[at]), keys]),
                         pa.array(np.concatenate([np.diff(at, append=len(own)), np.zeros(len(keys), np.int64)])),
                         pa.array(np.concatenate([np.zeros(len(at)), sums]))], names=["text_key", "gram", "times", "common"])
        return run

    value = F.col("common") + F.col("times") * F.coalesce("value", F.lit(0.0))
    rounds = (texts.mapInArrow(grams_of(k), "text_key long, gram long, times long, common double")
              .join(model.rare.where(F.col("round") == k).select("gram", "value"), "gram", "left")
              .groupBy("text_key").agg((F.sum(value) / F.count_if(F.col("times") == 0)).alias("value"))
              for k in range(ROUNDS))
    return saved(rounds, "word-surprise").groupBy("text_key").agg(F.sum("value").alias("value"))


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def grams(words: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The 4-gram ending at each byte, as one number, and whether it lies within one text."""
    symbols, n = CLASSES[words.data], len(words.data)
    h, text = words.hashes, words.text_of
    again = np.flatnonzero((h[2:] == h[1:-1]) & (h[1:-1] == h[:-2]) & (text[2:] == text[:-2])) + 2
    cover = np.zeros(n + 1, np.int8)
    cover[words.starts[again]] += 1
    cover[words.ends[again]] -= 1
    symbols[np.cumsum(cover[:-1], dtype=np.int8) > 0] = REPEATED
    out = np.zeros(n, np.uint32)
    for back in range(ORDER):
        out[back:] |= symbols[:n - back] << np.uint32(BITS * back)
    inside = np.ones(n, bool)
    for back in range(ORDER - 1):
        starts = words.offsets[:-1] + back
        inside[starts[starts < np.minimum(words.offsets[1:], n)]] = False
    return out, inside


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n`` over all whole texts; each task sends each of its n-grams once."""
    def run(batches):
        table = np.zeros(1 << (BITS * ORDER), np.uint32)
        for batch in batches:
            for _, column in slices(batch):
                found, inside = grams(split(column, ASCII_SPACE))
                keys, n = np.unique(found[inside], return_counts=True)
                table[keys] += n.astype(np.uint32)
        keys = np.flatnonzero(table)
        for at in range(0, len(keys), 1 << 16):
            part = keys[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(table[part].astype(np.int64))], names=["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame) -> pd.DataFrame:
    """Discounted shares of n-grams and weights of contexts for every order, as (order, kind, gram, value).

    Orders below the highest count in how many different contexts an n-gram
    occurs. The three discounts of an order follow from how many n-grams occur
    once to four times.
    """
    tables = []
    for order in range(ORDER, 0, -1):
        times = [F.sum(F.when(F.col("n") == k, 1).otherwise(0)) for k in range(1, 5)]
        n1, n2, n3, n4 = (max(1, x or 0) for x in counts.agg(*times).first())
        rate = n1 / (n1 + 2 * n2)
        less = [min(max(k - (k + 1) * rate * b / a, 0.1), k - 0.1)
                for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discount = F.when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1]).otherwise(less[2])
        grams_ = counts.withColumns({"context": F.shiftright("gram", BITS), "less": discount})
        contexts = grams_.groupBy("context").agg(F.sum("n").alias("total"), F.sum("less").alias("freed"))
        shares = grams_.join(contexts, "context").select(
            F.lit(order).alias("order"), F.lit(0).alias("kind"), "gram",
            ((F.col("n") - F.col("less")) / F.col("total")).alias("value"))
        weights = contexts.select(F.lit(order), F.lit(1), "context", F.col("freed") / F.col("total"))
        tables.append(shares.unionAll(weights).toPandas())
        shorter = F.col("gram").bitwiseAND((1 << (BITS * (order - 1))) - 1)
        counts = saved(counts.groupBy(shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")), "shorter-grams")
    return pd.concat(tables)


def surprise_table(model: pd.DataFrame) -> np.ndarray:
    """Minus the log probability of every possible 4-gram's last symbol, seen or not."""
    size = 1 << BITS
    chance = np.full(size, 1 / size, np.float32)
    for order in range(1, ORDER + 1):
        own = model[model["order"] == order]
        shares, contexts = own[own["kind"] == 0], own[own["kind"] == 1]
        weights = np.ones(size ** (order - 1), np.float32)
        weights[contexts["gram"].to_numpy(np.int64)] = contexts["value"].to_numpy(np.float32)
        if order > 1:  # an n-gram falls back on the one without its first symbol
            chance = weights.reshape(size, -1, 1) * chance.reshape(1, -1, size)
        else:
            chance = weights * chance
        chance = chance.ravel()
        chance[shares["gram"].to_numpy(np.int64)] += shares["value"].to_numpy(np.float32)
    np.log(chance, out=chance)
    return np.negative(chance, out=chance)


class Scorer:
    """Scores texts in one task, with the table built from the model when first used."""

    def __init__(self, shared):
        self.table = surprise_table(shared.value)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's total surprise, the number of symbols it is summed over, and its number of words."""
        words = split(texts, ASCII_SPACE)
        found, inside = grams(words)
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
        running = np.concatenate([[0.0], np.cumsum(np.where(inside, self.table[found], 0), dtype=np.float64)])
        return running[offsets[1:]] - running[offsets[:-1]], per_text(inside, offsets), np.diff(words.first)


def surprise(docs: DataFrame, shared) -> DataFrame:
    """``doc_id``, ``lang``, ``text_key``, ``words``, and the ``total`` surprise over the ``symbols`` of every whole text."""
    def run(batches):
        score = Scorer(shared)
        for batch in batches:
            for part, texts in slices(batch):
                total, symbols, words = score(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), *part.columns[1:3], *map(pa.array, (total, symbols, words))],
                    names=["doc_id", "lang", "text_key", "total", "symbols", "words"])

    return docs.select("doc_id", "lang", text_key(), "text").mapInArrow(
        run, "doc_id long, lang string, text_key long, total double, symbols long, words long")


def _limit(mean: str) -> Column:
    middle, high = F.percentile_approx(mean, 0.5, 10_000), F.percentile_approx(mean, 0.95, 10_000)
    return middle + SPREAD * F.greatest(high - middle, F.lit(0.02))


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Every document's ``perplexity`` (per word) and ``spelling`` (per symbol), their limits, and whether it is ``kept``.

    ``trusted`` holds the ``doc_id`` of documents known to be good. Four fifths
    of them are counted, the others set their language's limits. Texts without
    enough words (NULL and empty ones too) have about average values and are kept.
    A missing language counts as one of its own. Without trusted documents all are
    kept.
    """
    ids = (trusted.select("doc_id").where("doc_id is not null").distinct()
           .withColumn("counted", F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0))
    ids = bounded_broadcast(ids, BROADCAST_IDS)
    known = docs.select("doc_id", "text").join(ids, "doc_id").where("counted")
    shared = docs.sparkSession.sparkContext.broadcast(kneser_ney(saved(count_grams(known), "gram-counts")))
    with passing_folder(docs.sparkSession, "word-pairs") as folder:
        model, new_word = word_model(saved((count_pairs(known, (k, k + 1)).sortWithinPartitions("before")
                                            for k in range(0, ROUNDS, 2)), "word-pairs", folder))
    scored = saved(surprise(docs, shared).join(word_surprise(docs, model), "text_key", "left").withColumn(
        "word_total", -F.lit(new_word) * (F.col("words") + 1) - F.coalesce("value", F.lit(0.0))), "surprise")

    seen = scored.join(ids, "doc_id").where("not counted and symbols > 0")
    sums = seen.agg(*(F.sum(c) for c in ("total", "symbols", "word_total")), F.sum(F.col("words") + 1)).first()
    usual = sums[0] / sums[1] if sums[1] else float(np.log(1 << BITS))
    usual_word = sums[2] / sums[3] if sums[3] else -new_word
    means = {"spelt": (F.col("total") + usual * PRIOR_SYMBOLS) / (F.col("symbols") + PRIOR_SYMBOLS),
             "worded": (F.col("word_total") + usual_word * PRIOR_WORDS) / (F.col("words") + 1 + PRIOR_WORDS)}
    seen = seen.withColumns(means)
    every = seen.agg(_limit("worded"), _limit("spelt")).first()
    limits = (seen.groupBy("lang").agg(_limit("worded").alias("most"), _limit("spelt").alias("most_spelt"),
                                       F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_DOCUMENTS))
    limits = F.broadcast(limits.select(F.col("lang").alias("of"), "most", "most_spelt"))  # one row per language
    limit = lambda own, common: F.exp(F.coalesce(own, F.lit(common), F.lit(float("inf"))))
    return scored.withColumns(means).join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", F.exp("worded").alias("perplexity"), limit("most", every[0]).alias("limit"),
        F.exp("spelt").alias("spelling"), limit("most_spelt", every[1]).alias("spelling_limit")).withColumn(
        "kept", (F.col("perplexity") <= F.col("limit")) & (F.col("spelling") <= F.col("spelling_limit")))


def quality_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of every document, trusting those labelled as good."""
    tables = TableSet(spark, tables_dir)
    return judge(tables["documents"], tables["labels"].where("quality = 1"))
