"""Line deduplication: delete runs of lines that already stand earlier in the corpus.

Each text becomes a sequence of line hashes. From every line, the shortest run
down and the shortest run up that have enough words to be deleted are its keys.
So each line of a repeated run lies in a key's run that repeats too. Each key is
joined with its first occurrence only, however often it repeats. From there the
match grows up and down as long as the lines agree, and the run is deleted from
the later text.

The first occurrence of a line is never deleted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import ASCII_SPACE, row_id, run_hashes, saved, slices, split
from starloom.sources.tables import TableSet

#: Words that a repeated run needs to be deleted.
RUN_WORDS = 25


def _line_arrays(texts: pa.Array):
    """Per text with a word: the hashes of its lines that hold words, their word counts and positions."""
    lines, words = split(texts, b"\n"), split(texts, ASCII_SPACE)
    count = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    breaks = np.concatenate([[0], np.cumsum(lines.data == 10)])
    number = breaks[lines.starts] - breaks[lines.offsets[lines.text_of]]
    for a, b in zip(lines.first, lines.first[1:]):
        solid = np.flatnonzero(count[a:b]) + a
        yield lines.hashes[solid].view(np.int64), count[solid], number[solid]


def _keys(hashes: np.ndarray, words: np.ndarray, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and hash of the shortest runs with ``run_words`` words, down from each line and up from each."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + run_words)
    starts = np.searchsorted(total, total[1:] - run_words, "right") - 1
    down, up = np.flatnonzero(ends < len(total)), np.flatnonzero(starts >= 0)
    up = up[ends[starts[up]] != up + 1]  # the others are the same runs
    first, end = np.concatenate([down, starts[up]]), np.concatenate([ends[down], up + 1])
    return first, run_hashes(hashes.view(np.uint64), first, end).view(np.int64)


def line_table(docs: DataFrame, run_words: int) -> DataFrame:
    """One row per text with a word: line ``hashes``, ``words`` and ``numbers``, and the ``keys`` with their first lines, ``marks``."""
    def run(batches):
        for batch in batches:
            for part, texts in slices(batch):
                rows = []
                for i, (hashes, words, numbers) in zip(part.column(0).to_pylist(), _line_arrays(texts)):
                    if len(hashes):
                        rows.append((i, hashes, words, numbers, *_keys(hashes, words, run_words)))
                ids, *columns = zip(*rows) if rows else [[]] * 6
                kinds = [pa.int64(), *[pa.int32()] * 3, pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), *(pa.array([np.asarray(v, k.to_pandas_dtype()) for v in c], pa.list_(k))
                                                  for c, k in zip(columns, kinds))],
                    names=["doc_id", "hashes", "words", "numbers", "marks", "keys"])

    return docs.select(row_id().alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, hashes array<long>, words array<int>, numbers array<int>, marks array<int>, keys array<long>")


def _grow(batches, run_words: int):
    """From aligned line hashes, the line numbers of agreeing runs with enough words."""
    for batch in batches:
        out = []
        for own, other, words, numbers in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
            # Hashes beyond the other text's ends are NULL and agree with nothing.
            same = np.array([a == b for a, b in zip(own, other)] + [False])
            edges = np.flatnonzero(np.diff(np.concatenate([[False], same]).astype(np.int8)))
            runs = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if sum(words[a:b]) >= run_words]
            out.append([n for a, b in runs for n in numbers[a:b]])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.int32()))],
                                         names=["doc_id", "repeated"])


def repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id`` and the numbers (from 0) of its ``repeated`` lines, for documents that have any.

    A document without an id is listed under its ``row_id``.
    """
    lines = saved(line_table(docs, run_words), "line-hashes")
    marks = lines.select("doc_id", F.size("hashes").alias("n"), F.inline(F.arrays_zip("marks", "keys"))).select(
        "doc_id", "n", F.col("marks").alias("at"), F.col("keys").alias("key"))
    first = marks.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("copies"))
    matches = marks.join(first.where("copies > 1"), "key").where(F.struct("doc_id", "at") > F.col("first")).select(
        "doc_id", "n", F.col("first.doc_id").alias("source"), (F.col("first.at") - F.col("at")).alias("shift")).distinct()

    # Line i of the text stands beside line i + shift of the source; only that stretch of the source travels on.
    sources = lines.select(F.col("doc_id").alias("source"), F.col("hashes").alias("all"))
    beside = F.transform(F.sequence(F.lit(1), "n"), lambda i: F.when(i + F.col("shift") > 0, F.get(
        "all", i + F.col("shift") - 1)))
    aligned = matches.join(sources, "source").select("doc_id", beside.alias("other"))
    pairs = lines.join(aligned, "doc_id").select("doc_id", "hashes", "other", "words", "numbers")
    return (pairs.mapInArrow(lambda batches: _grow(batches, run_words), "doc_id long, repeated array<int>")
            .where(F.size("repeated") > 0).groupBy("doc_id")
            .agg(F.array_distinct(F.flatten(F.collect_list("repeated"))).alias("repeated")))


def dedup_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` without the repeated lines in ``text``; every row stays and all other columns are unchanged.

    A text made only of repeated lines becomes empty. NULL and empty texts are
    unchanged. Rows that share a ``doc_id`` are taken for copies of one row. Texts
    without an id come after all others; equal ones count as one row.
    """
    found = repeated_lines(docs, run_words).select(F.col("doc_id").alias("_of"), F.col("repeated").alias("_repeated"))
    numbered = F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(line.alias("line"), i.alias("at")))
    left = F.filter(numbered, lambda x: ~F.array_contains("_repeated", x["at"]))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(left["line"], "\n"))
    return docs.join(found, row_id() == F.col("_of"), "left").withColumn("text", text).select(*docs.columns)


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with later repeated runs of lines removed."""
    return dedup_lines(TableSet(spark, tables_dir)["documents"]).select("doc_id", "text")
