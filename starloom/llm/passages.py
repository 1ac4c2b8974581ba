"""Fuzzy passage search: long stretches of text that stand, with small edits, earlier in the corpus.

Winnowed six-word seeds of each text are joined with the seed's first occurrence
in the corpus. As a common fragment first stood in some other text, several
neighbouring seeds together are joined with their own first occurrence as well.
The matches between two texts are chained: each match continues
the best chain that ends a few words before it in both texts, where every word
skipped costs something; a Fenwick tree of the chains in reach gives the best. Each chain is then aligned word by word, between its
seeds and beyond its ends, and reported if it is long and similar enough.
"""

from __future__ import annotations

from bisect import bisect_left
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import ASCII_SPACE, NAMELESS, bounded_broadcast, row_id, run_hashes, saved, slices, split, windows
from starloom.sources.tables import TableSet

SEED_WORDS = 6
#: One seed in any this many neighbouring six-word windows: equal stretches of 13 words always share one.
SEED_WINDOW = 8
#: Neighbouring seeds that form one more key, and of how many such keys in a row one is used.
GROUP_SEEDS, GROUP_WINDOW = 4, 5
#: Skipped words that end a chain, the cost of one, and the worth of a seed.
GAP_WORDS, GAP_COST, SEED_WORTH = 50, 0.1, 6.0
#: Least words of a passage (somewhat under 50, as edited ends can be lost), and its least share of equal words.
LEAST_WORDS, LEAST_ALIKE = 42, 0.8
#: Words compared before and after a chain, beside as many as the chain is long.
MARGIN = 32
BROADCAST_IDS = 4_000_000


def seed_groups(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of seeds that open a group, and the hashes of the groups; ``text`` ascends."""
    n = len(hashes) - GROUP_SEEDS + 1
    if n <= 0:
        return np.zeros(0, np.int64), hashes[:0]
    keys = run_hashes(hashes, np.arange(n), np.arange(n) + GROUP_SEEDS)
    whole = np.flatnonzero(text[:n] == text[GROUP_SEEDS - 1:])
    if len(whole) < GROUP_WINDOW:
        return whole, keys[whole]
    near = np.lib.stride_tricks.sliding_window_view(keys[whole], GROUP_WINDOW)
    least = near.argmin(1) + np.arange(len(near))
    inside = text[whole[:len(near)]] == text[whole[GROUP_WINDOW - 1:]]
    # A text with fewer groups has no window of its own; all its groups are used.
    few = np.bincount(text[whole])[text[whole]] < GROUP_WINDOW
    picked = whole[np.union1d(least[inside], np.flatnonzero(few))]
    return picked, keys[picked]


def seeds(docs: DataFrame) -> DataFrame:
    """``seed``, ``doc_id`` and the seed's word position ``at``, for every whole text; groups of seeds count as seeds."""
    def run(batches):
        for batch in batches:
            for part, texts in slices(batch):
                words = split(texts, ASCII_SPACE)
                hashes, start = windows(words, SEED_WORDS)
                ends = np.searchsorted(words.text_of[start], np.arange(len(texts) + 1))
                picked = []
                for a, b in zip(ends, ends[1:]):
                    if b - a > SEED_WINDOW:
                        near = np.lib.stride_tricks.sliding_window_view(hashes[a:b], SEED_WINDOW)
                        picked.append(np.unique(near.argmin(1) + np.arange(len(near))) + a)
                    elif b > a:
                        picked.append(np.array([a + hashes[a:b].argmin()]))
                at = np.concatenate(picked) if picked else np.zeros(0, np.int64)
                first, keys = seed_groups(hashes[at], words.text_of[start[at]])
                keys, at = np.concatenate([hashes[at], keys]), np.concatenate([at, at[first]])
                text = words.text_of[start[at]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), part.column(0).cast(pa.int64()).take(pa.array(text)),
                     pa.array((start[at] - words.first[text]).astype(np.int32))], names=["seed", "doc_id", "at"])

    return docs.select("doc_id", "text").mapInArrow(run, "seed long, doc_id long, at int")


class BestWithin:
    """A Fenwick tree of maxima over places from 1 on, whose entries can also be taken out again."""

    NONE = (float("-inf"), -1)

    def __init__(self, size: int):
        self.at, self.best = [self.NONE] * (size + 1), [self.NONE] * (size + 1)

    def put(self, place: int, entry: tuple[float, int]) -> None:
        self.at[place] = entry
        while place < len(self.at):
            best, step, low = self.at[place], 1, place & -place
            while step < low:
                best = max(best, self.best[place - step])
                step *= 2
            self.best[place] = best
            place += low

    def among(self, first: int, last: int) -> tuple[float, int]:
        """The largest entry at the places ``first`` to ``last``."""
        best = self.NONE
        while last >= first:
            below = last - (last & -last)
            if below >= first - 1:
                best, last = max(best, self.best[last]), below
            else:
                best, last = max(best, self.at[last]), last - 1
        return best


def chain_links(own: list[tuple[int, int]], other: list[tuple[int, int]], worth: list[float]) -> list[int]:
    """For each link, the link that its chain ends with.

    A link has a first and last match in both texts; ``own`` ascends. It continues the chain worth most after the cost
    of the words between, among those that end at most ``GAP_WORDS`` before it in both texts. Only links within that
    reach are in the tree, so a long passage further up never hides a nearer one.
    """
    worth, before = list(worth), [-1] * len(own)
    by_end = sorted(range(len(own)), key=lambda i: own[i][1])
    ends = sorted((last, i) for i, (_, last) in enumerate(other))
    place = {i: k for k, (_, i) in enumerate(ends, 1)}
    tree, put, out = BestWithin(len(own)), 0, 0
    for i, ((here, _), (there, _)) in enumerate(zip(own, other)):
        while own[by_end[put]][1] < here:
            j = by_end[put]
            tree.put(place[j], (worth[j] + GAP_COST * (own[j][1] + other[j][1]), j))
            put += 1
        while out < put and own[by_end[out]][1] < here - GAP_WORDS:
            tree.put(place[by_end[out]], tree.NONE)
            out += 1
        value, j = tree.among(bisect_left(ends, (there - GAP_WORDS,)) + 1, bisect_left(ends, (there,)))
        gain = value - GAP_COST * (here + there)
        if gain > 0:
            worth[i], before[i] = worth[i] + gain, j
    chain = [-1] * len(own)
    for end in sorted(range(len(own)), key=lambda i: -worth[i]):
        i = end
        while i >= 0 and chain[i] < 0:
            chain[i], i = end, before[i]
    return chain


def chains(pair: np.ndarray, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The matches of many pairs of texts, as indexes ordered by chain, and where in them each chain begins.

    Neighbouring matches in step with each other are one link from the start, so copies cost little.
    """
    order = np.lexsort((other, own, pair))
    p, x, y = (np.diff(v[order]) for v in (pair, own, other))
    order = order[np.concatenate([[True], (p != 0) | (x != 0) | (y != 0)])]
    pair, own, other = pair[order].astype(np.int64), own[order].astype(np.int64), other[order].astype(np.int64)
    step = np.diff(own)
    first = np.flatnonzero(np.concatenate(
        [[True], (np.diff(pair) != 0) | (step != np.diff(other)) | (step > GAP_WORDS)]))
    last = np.append(first[1:], len(own)) - 1
    # Links further apart than a chain can skip are told apart here; pairs of texts lie further apart than that.
    begin, end = (pair[first] << 32) + own[first], np.maximum.accumulate((pair[first] << 32) + own[last])
    groups = np.concatenate([[0], np.flatnonzero(begin[1:] - end[:-1] > GAP_WORDS) + 1, [len(first)]])
    worth = SEED_WORTH * (last - first + 1) - 2 * GAP_COST * (own[last] - own[first])
    chain = np.arange(len(first))
    for a, b in zip(groups[:-1], groups[1:]):
        if b - a > 1:
            f, l = first[a:b], last[a:b]
            chain[a:b] = a + np.array(chain_links(list(zip(own[f].tolist(), own[l].tolist())),
                                                  list(zip(other[f].tolist(), other[l].tolist())), worth[a:b].tolist()))
    chain = np.repeat(chain, last - first + 1)
    by_chain = np.argsort(chain, kind="stable")
    return order[by_chain], np.flatnonzero(np.concatenate([[True], np.diff(chain[by_chain]) != 0]))


def _chain_rows(batches):
    """One row per chain, with the stretch of both texts to compare: the chain, and as much again and a margin around."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column(2)
        pair = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        own, other = (v.to_numpy(zero_copy_only=False) for v in lists.flatten().flatten())
        order, first = chains(pair, own, other)
        pair, own, other = pair[order], own[order], other[order]
        size = np.diff(np.append(first, len(own)))
        last = first + size - 1
        margin = MARGIN + own[last] - own[first]
        lead = np.minimum(margin, np.minimum(own[first], other[first]))
        ends = pa.array(np.append(first, len(own)).astype(np.int32))
        within = [pa.ListArray.from_arrays(ends, pa.array((v - np.repeat(v[first] - lead, size)).astype(np.int32)))
                  for v in (own, other)]
        numbers = [n for v in (own, other) for n in (v[first] - lead, v[last] - v[first] + lead + margin + SEED_WORDS)]
        texts = pa.array(pair[first])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(texts), batch.column(1).take(texts), *(pa.array(n.astype(np.int32)) for n in numbers),
             *within], names=["doc_id", "source_id", "start", "size", "source_start", "source_size", "own", "other"])


def _reach(a: list[int], b: list[int]) -> tuple[int, int]:
    """How far two stretches go on alike from their beginnings, over single replaced words; and the equal words."""
    reach = equal = 0
    for i, (x, y) in enumerate(zip(a, b)):
        if x == y:
            equal += 1
            reach = i + 1
        elif a[i + 1:i + 4] != b[i + 1:i + 4] or i + 3 >= min(len(a), len(b)):
            break
    return reach, equal


def align(a: list[int], b: list[int], own: list[int], other: list[int]) -> tuple[int, int, int, int, int]:
    """The passage around a chain: its start and end in both texts, and its number of equal words."""
    before, equal = _reach(a[:own[0]][::-1], b[:other[0]][::-1])
    i, j = own[0], other[0]
    for x, y in zip(own, other):
        if a[i:x] == b[j:y]:
            equal += max(0, x - i)
        elif x > i and y > j:
            blocks = SequenceMatcher(None, a[i:x], b[j:y], autojunk=False).get_matching_blocks()
            equal += sum(m.size for m in blocks)
        step = max(0, min(x + SEED_WORDS - max(i, x), y + SEED_WORDS - max(j, y)))
        equal += step
        i, j = max(i, x + SEED_WORDS), max(j, y + SEED_WORDS)
    after, more = _reach(a[i:], b[j:])
    return own[0] - before, i + after, other[0] - before, j + after, equal + more


def _in_step(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each chain, comparing word by word in step with its first match: where the passage starts and ends, its equal
    words, and whether all matches of the chain are in step."""
    a, b, own, other = (batch.column(c) for c in ("a", "b", "own", "other"))
    lists = lambda column: np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
    starts = [lists(x) for x in (a, b)]
    size = np.minimum(*(np.diff(s) for s in starts))
    # Three places between texts, equal to nothing, so that no look ahead reaches the next text.
    begin = np.concatenate([[0], np.cumsum(size + 3)])[:-1] + 3
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    left, right = (x.flatten().to_numpy(zero_copy_only=False)[np.repeat(s[:-1], size) + step]
                   for x, s in zip((a, b), starts))
    same = np.zeros(size.sum() + 3 * len(size) + 6, bool)
    same[np.repeat(begin, size) + step] = left == right
    # A passage goes on over a replaced word if three equal ones follow.
    ahead, behind = same.copy(), same.copy()
    ahead[:-3] |= same[1:-2] & same[2:-1] & same[3:]
    behind[3:] |= same[2:-1] & same[1:-2] & same[:-3]
    matches = lists(own)
    here, there = (x.flatten().to_numpy(zero_copy_only=False) for x in (own, other))
    apart = np.concatenate([[0], np.cumsum(here != there)])
    stop = np.flatnonzero(~ahead)
    first = np.flatnonzero(~behind)
    first = first[np.searchsorted(first, begin + here[matches[:-1]]) - 1] + 1
    end = stop[np.searchsorted(stop, begin + here[matches[1:] - 1] + SEED_WORDS)]
    equal = np.concatenate([[0], np.cumsum(same)])
    return first - begin, end - begin, equal[end] - equal[first], apart[matches[1:]] == apart[matches[:-1]]


def _passage_rows(batches):
    names = ["doc_id", "start", "words", "source_id", "source_start", "source_words", "alike"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
    for batch in batches:
        if not batch.num_rows:
            continue
        first, end, equal, straight = _in_step(batch)
        size = end - first
        good = straight & (size >= LEAST_WORDS) & (equal >= LEAST_ALIKE * size)
        found, at = batch.filter(pa.array(good)), lambda c: found.column(c).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip((
            at("doc_id"), at("start") + first[good], size[good], at("source_id"), at("source_start") + first[good],
            size[good], equal[good] / np.maximum(size[good], 1)), kinds)], names=names)
        # Other chains of several matches have words put in or left out between them.
        several = batch.column("own").value_lengths().to_numpy(zero_copy_only=False) > 1
        rows = []
        for doc, source, start, source_start, own, other, a, b in zip(
                *(c.to_pylist() for c in batch.filter(pa.array(several & ~good)).columns)):
            first, end, from_first, from_end, equal = align(a, b, own, other)
            size = max(end - first, from_end - from_first)
            if end - first >= LEAST_WORDS and equal >= LEAST_ALIKE * size:
                rows.append((doc, start + first, end - first, source, source_start + from_first, from_end - from_first,
                             min(1.0, equal / size)))
        columns = zip(*rows) if rows else [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _word_lists(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the 32-bit hashes of all its words."""
    def run(batches):
        for batch in batches:
            for part, texts in slices(batch):
                words = split(texts, ASCII_SPACE)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.ListArray.from_arrays(
                        pa.array(words.first.astype(np.int32)), pa.array(words.hashes.astype(np.uint32).view(np.int32)))],
                    names=["doc_id", "hashes"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, hashes array<int>")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage that repeats an earlier one: ``doc_id``, ``start`` and ``words`` of the passage, the
    ``source_id``, ``source_start`` and ``source_words`` it repeats, and the share of words that are ``alike``.

    Positions count words from 0. Earlier means a smaller ``doc_id``, or further
    up in the same text; texts without an id come last, and equal ones count as
    one. NULL, empty and short texts have no passages.
    """
    docs = docs.select(row_id().alias("doc_id"), "text")
    every = saved(seeds(docs), "seeds")
    # Written, so that both sides of the join come straight from a shuffle and Spark can split a very common seed.
    first = saved(every.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").drop("n"), "repeated-seeds")
    # Within one text, matches closer than a passage are stutter, not a passage repeated.
    later = (F.col("doc_id") > F.col("first.doc_id")) | (F.col("at") >= F.col("first.at") + LEAST_WORDS)
    matches = every.join(first, "seed").where(later).select(
        "doc_id", F.col("first.doc_id").alias("source_id"), "at", F.col("first.at").alias("from"))
    found = saved(matches.groupBy("doc_id", "source_id").agg(F.collect_list(F.struct("at", "from")).alias("matches"))
                  .mapInArrow(_chain_rows, "doc_id long, source_id long, start int, size int, source_start int, "
                              "source_size int, own array<int>, other array<int>"), "chains")
    wanted = found.select(F.explode(F.array("doc_id", "source_id")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(bounded_broadcast(wanted, BROADCAST_IDS), "doc_id", "left_semi")
    words = saved(_word_lists(texts), "word-lists")
    stretch = lambda start, size: F.slice("hashes", F.col(start) + 1, F.col(size))
    both = (found.join(words, "doc_id").withColumn("a", stretch("start", "size")).drop("hashes")
            .join(words.withColumnRenamed("doc_id", "source_id"), "source_id")
            .withColumn("b", stretch("source_start", "source_size")))
    found = both.select("doc_id", "source_id", "start", "source_start", "own", "other", "a", "b").mapInArrow(
        _passage_rows, "doc_id long, start int, words int, source_id long, source_start int, source_words int, "
        "alike double")
    return found.withColumns({c: F.when(F.col(c) < NAMELESS, F.col(c)) for c in ("doc_id", "source_id")})


def passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of the documents that repeat an earlier passage, edited or not."""
    return repeated_passages(TableSet(spark, tables_dir)["documents"])
