"""Quality rules: base limits on a text's words, then an isolation forest on rule statistics.

The base rules reject very short texts and texts made mostly of repeated
passages. What passes is scored by an isolation forest: trees that split random
statistics at random values. Unusual documents are cut off after few splits, so
a short mean path means an anomaly. Each tree's splits come from a few documents
of its own, drawn from all of them, as the method has it. How many documents end
in each leaf is then counted over the whole corpus, and the score above which a
document is rejected is set on all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import ASCII_SPACE, mixed, per_text, sampled, saved, slices, split, windows
from starloom.sources.tables import TableSet

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

TREES = 100
#: Small subsamples keep a common kind of junk from forming a dense cluster that looks ordinary.
TREE_ROWS = 64
#: Decimals of an anomaly score, so that the labelled documents' scores can be counted by value.
SCORE_DECIMALS = 5
#: Share of accepted labelled documents that the threshold may cost at most.
MAX_LOSS = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
FEATURES = ["symbol_rate", "mark_rate", "upper_rate", "word_length"]


def _mask(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SPACE, _SYMBOL, _CONTINUED = _mask(ASCII_SPACE), _mask(SYMBOLS), _mask(bytes(range(0x80, 0xC0)))
_UPPER = _mask(bytes(range(65, 91)))
_MARK = _mask(bytes(b for b in range(33, 127) if not chr(b).isalnum()))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text."""
    words, lines = split(texts, ASCII_SPACE), split(texts, b"\n")
    data, offsets = words.data, words.offsets
    out = {"n_words": np.diff(words.first), "word_chars": per_text(~(_SPACE | _CONTINUED)[data], offsets)}
    for name, table in (("n_symbols", _SYMBOL), ("n_upper", _UPPER), ("n_marks", _MARK)):
        out[name] = per_text(table[data], offsets)

    text = lines.text_of.astype(np.uint64)
    solid = np.concatenate([[0], np.cumsum(~_SPACE[data])])
    with_word = solid[lines.ends] > solid[lines.starts]
    own = mixed(lines.hashes + text * np.uint64(0x9E3779B97F4A7C15))[with_word]
    _, firsts = np.unique(own, return_index=True)
    later = np.ones(len(own), bool)
    later[firsts] = False
    out["n_dup_lines"] = np.bincount(text[with_word][later].astype(np.int64), minlength=len(texts))

    text = words.text_of.astype(np.uint64)
    hashes, at = windows(words, REPEAT_WINDOW)
    own = mixed(hashes + text[at] * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    repeated = np.zeros(len(own), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.subtract.at(cover, at[repeated] + REPEAT_WINDOW, 1)
    out["n_repeat_words"] = per_text(np.cumsum(cover[:-1]) > 0, words.first)
    return out


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every whole text; a NULL text has no words."""
    def run(batches):
        for batch in batches:
            for part, texts in slices(batch):
                counts = text_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                    names=["doc_id", *COUNTS])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_features(stats: DataFrame) -> DataFrame:
    """Add the ``FEATURES``: rates that do not depend on a text's length."""
    rate = lambda part, whole: (F.col(part) / F.greatest(F.col(whole), F.lit(1))).cast("double")
    return stats.withColumns({
        "symbol_rate": rate("n_symbols", "word_chars"), "mark_rate": rate("n_marks", "word_chars"),
        "upper_rate": rate("n_upper", "word_chars"), "word_length": rate("word_chars", "n_words")})


def base_failed(stats: DataFrame) -> F.Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


class IsolationForest:
    """Random split trees stored as arrays; children of node i are 2i + 1 and 2i + 2."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7):
        random = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(2, tree_rows)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.feature = np.full((trees, nodes), -1, np.int8)
        self.value = np.zeros((trees, nodes))
        self.path = np.zeros((trees, nodes))
        self.tree_rows, self.usual = tree_rows, self.expected(tree_rows)
        order = random.permutation(len(rows))
        for tree in range(trees if len(rows) else 0):
            own = order[np.arange(tree * tree_rows, (tree + 1) * tree_rows) % len(rows)]
            self._grow(tree, 0, 0, rows[own], random)

    @staticmethod
    def expected(n: float) -> float:
        """Mean path of an unsuccessful search among n rows; between 1 and 3 rows it is interpolated."""
        if n <= 3:
            return float(np.interp(n, [1, 2, 3], [0.0, 1.0, 2 * (np.log(2) + np.euler_gamma) - 4 / 3]))
        return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, random: np.random.Generator) -> None:
        spread = np.flatnonzero(rows.max(0) > rows.min(0)) if len(rows) > 1 else []
        if depth == self.depth or not len(spread):
            self.path[tree, node] = depth + self.expected(len(rows))
            return
        f = random.choice(spread)
        cut = random.uniform(rows[:, f].min(), rows[:, f].max())
        self.feature[tree, node], self.value[tree, node] = f, cut
        left = rows[:, f] <= cut
        self._grow(tree, 2 * node + 1, depth + 1, rows[left], random)
        self._grow(tree, 2 * node + 2, depth + 1, rows[~left], random)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """The leaf that each row ends in, tree by tree."""
        everyone = np.arange(len(rows))
        for feature, value in zip(self.feature, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                step = 2 * node + 1 + (rows[everyone, f] > value[node])
                node = np.where(f >= 0, step, node)
            yield node

    def leaf_counts(self, rows: np.ndarray) -> np.ndarray:
        """How many rows end in each node, as (tree, node)."""
        return np.stack([np.bincount(leaf, minlength=self.path.shape[1]) for leaf in self.leaves(rows)])

    def weigh(self, counts: np.ndarray) -> None:
        """Set the leaves' path lengths by their share of all rows instead of their share of the tree's own."""
        shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
        for tree, node in np.argwhere(self.feature < 0):
            depth = int(np.log2(node + 1))
            self.path[tree, node] = depth + self.expected(shares[tree, node] * self.tree_rows)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; about 0.5 and below is ordinary."""
        total = np.zeros(len(rows))
        for path, leaf in zip(self.path, self.leaves(rows)):
            total += path[leaf]
        return np.round(2.0 ** (-total / len(self.feature) / max(self.usual, 1e-9)), SCORE_DECIMALS)


def _threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score that best separates rejected from accepted documents, losing at most ``MAX_LOSS`` of these.

    ``scores`` ascend; ``good`` and ``bad`` count the accepted and rejected documents with each.
    """
    if not good.sum():
        return float("inf")
    lost, caught = good.sum() - np.cumsum(good), bad.sum() - np.cumsum(bad)
    least = int(np.argmax(lost <= MAX_LOSS * (good.sum() - 1)))
    if not bad.sum():
        return float(scores[least])
    right = (caught / bad.sum() - lost / good.sum())[least:]
    best = np.flatnonzero(right == right.max())
    return float(scores[least + best[len(best) // 2]])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES])


def grow_forest(judged: DataFrame) -> IsolationForest:
    """A forest whose trees draw their rows from all of ``judged`` and whose leaves are weighed by all of it."""
    drawn = sampled(judged.select("doc_id", *FEATURES), TREES * TREE_ROWS, "doc_id", *FEATURES)
    forest = IsolationForest(drawn.select(*FEATURES).toPandas().to_numpy(float).reshape(-1, len(FEATURES)))
    shared = judged.sparkSession.sparkContext.broadcast(forest)

    def count(batches):
        total = sum(shared.value.leaf_counts(_matrix(batch)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            tree, node = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(node), pa.array(total[tree, node])],
                                             names=["tree", "node", "n"])

    found = (judged.select(*FEATURES).mapInArrow(count, "tree long, node long, n long")
             .groupBy("tree", "node").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(forest.path.shape)
    counts[found["tree"].to_numpy(np.int64), found["node"].to_numpy(np.int64)] = found["n"]
    forest.weigh(counts)
    return forest


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's rule statistics, anomaly score and verdict.

    ``labels`` holds ``doc_id`` and ``quality`` (1 accepted, 0 rejected). Without
    usable labels only the base rules reject. NULL and empty texts fail the base
    rules. Repeated rows are each judged on their own.
    """
    stats = saved(with_features(rule_statistics(docs)), "rule-statistics")
    rows = stats.withColumn("base_failed", base_failed(stats))
    shared = docs.sparkSession.sparkContext.broadcast(grow_forest(rows.where("not base_failed")))

    def score(batches):
        for batch in batches:
            yield batch.append_column("anomaly", pa.array(shared.value.score(_matrix(batch))))

    schema = ", ".join([*(f"{n} {t}" for n, t in rows.dtypes), "anomaly double"])
    scored = rows.mapInArrow(score, schema)
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = (scored.where("not base_failed").join(marks, "doc_id").groupBy("anomaly")
             .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad"))
             .toPandas().sort_values("anomaly"))
    threshold = _threshold(*(known[c].to_numpy() for c in ("anomaly", "good", "bad")))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= F.lit(threshold)))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and the keep-or-reject verdict of every document."""
    tables = TableSet(spark, tables_dir)
    return apply_rules(tables["documents"], tables["labels"]).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "anomaly")
