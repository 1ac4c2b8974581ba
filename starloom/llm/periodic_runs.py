"""Periodic runs: stretches of words that go on repeating with one period, short or long.

A text that stutters repeats one word; one that a crawler caught in a loop may
repeat thousands. Periods are searched by octave, from one power of two to the
next. For each octave a text is cut into tiles that are several times as long as
its periods and overlap so far that every run, or a long stretch of it, lies
whole in one of them. Hashes tell which tiles can hold a run. Only those leave
the task that read the text, and they are dealt evenly over all tasks. Only texts
that have such tiles are moved to meet their runs; all others stay where they lie.

Each tile is solved by itself: at each boundary inside it, Z-functions to both
sides tell for every period how far the words repeat. As a tile's ends may cut a
run off, the fragments of one text and period meet again and are stitched where
they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from starloom.llm.texts import ASCII_SPACE, Pieces, run_hasher, saved, slices, split

#: A run has at least this many words, and this many times its period.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: The first octave has all periods below twice this number; each later one starts at twice the start of the one before.
FIRST_OCTAVE = 8
#: Words of a tile before its overlap: at least so many, and so many times its octave's start.
TILE_WORDS, TILE_TIMES = 1024, 16
#: The overlap, which holds three periods, in times the octave's start.
OVERLAP_TIMES = 6
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _tile(octave: int) -> tuple[int, int]:
    """Words from one tile's start to the next, and words of overlap."""
    return max(TILE_WORDS, TILE_TIMES * octave), OVERLAP_TIMES * octave


def promising_tiles(words: Pieces) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each octave the texts and tile numbers in which some words stand again one period later.

    A run of period q covers a boundary (a multiple of the octave's start) and the block of words from there, and the
    same block q words later. So each block needs comparing with those of the two boundaries before it only.
    """
    length, text, run_hashes = np.diff(words.first), words.text_of, run_hasher(words.hashes)
    at, octave = np.arange(len(text)), FIRST_OCTAVE
    while True:
        at = at[length[text[at]] >= LEAST_TIMES * octave]
        if not len(at):
            return
        step, overlap = _tile(octave)
        at_ = at[at + octave <= words.first[text[at] + 1]]
        place = at_ - words.first[text[at_]]
        own, found = run_hashes(at_, at_ + octave), []
        for back in (0, octave) if octave == FIRST_OCTAVE else (octave,):
            period = place % octave + back
            usable = (place >= period) & (period > 0)
            period = period[usable]
            start = at_[usable] - period
            same = own[usable] == run_hashes(start, start + octave)
            start, period = start[same], period[same]
            owner = text[start]
            start = start - words.first[owner]
            number = start // step
            # The overlap of the tile before may hold it too.
            before = (number > 0) & (start % step + period + octave <= overlap)
            found += [np.stack([owner, number]), np.stack([owner[before], number[before] - 1])]
        tiles = np.unique(np.concatenate(found, 1), axis=1)
        if tiles.shape[1]:
            yield octave, tiles[0], tiles[1]
        octave *= 2


def block_names(words: np.ndarray) -> list[np.ndarray]:
    """A number for the block of 1, 2, 4, ... words from each place; equal numbers stand for equal blocks."""
    names = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while (size := 1 << len(names)) <= len(words):
        last, half = names[-1], size // 2
        names.append(np.unique(last[:-half] * len(words) + last[half:], return_inverse=True)[1])
    return names


def z_function(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
    """How many words from places ``a`` are equal to those from the later places ``b``, onwards (1) or backwards (-1)."""
    equal, n = np.zeros(np.broadcast(a, b).shape, np.int64), len(names[0])
    for level in range(len(names) - 1, -1, -1):
        size, name = 1 << level, names[level]
        shift = equal if way > 0 else -equal - size
        x, y = a + shift, b + shift
        inside = (x >= 0) & (y + size <= n)
        equal += size * (inside & (name[np.where(inside, x, 0)] == name[np.where(inside, y, 0)]))
    return equal


def tile_runs(words: np.ndarray, octave: int) -> np.ndarray:
    """Rows of (start, end, period) of the runs in a tile whose smallest period lies in the octave."""
    names = block_names(words)
    periods = np.arange(1, 2 * octave)
    boundary = np.arange(0, len(words) - 1, octave)[:, None]
    inside = boundary + periods < len(words)
    later = np.where(inside, boundary + periods, boundary)
    onwards = np.where(inside, z_function(names, boundary, later, 1), 0)
    start = boundary - z_function(names, boundary, later, -1)
    end = later + onwards
    long = inside & (end - start >= np.maximum(LEAST_WORDS, LEAST_TIMES * periods))
    if octave > FIRST_OCTAVE:
        long[:, :octave - 1] = False
    for i in np.flatnonzero(long.any(1)):
        # Multiples of a shorter period, as far as the words repeat with it, are no periods of their own.
        for period in np.flatnonzero(onwards[i] >= periods) + 1:
            if not period or onwards[i, period - 1] < 0:
                continue
            reach = min(period + onwards[i, period - 1], 2 * octave - 1)
            long[i, 2 * period - 1:reach:period] = False
            onwards[i, 2 * period - 1:reach:period] = -1
    i, q = np.nonzero(long)
    return np.unique(np.stack([start[i, q], end[i, q], periods[q]], 1), axis=0)


def _tile_rows(batches):
    """From ``key`` and ``text``, the tiles that may hold a run, with the hashes of their words."""
    for batch in batches:
        for part, texts in slices(batch):
            words = split(texts, ASCII_SPACE)
            for octave, text, number in promising_tiles(words):
                step, overlap = _tile(octave)
                start = words.first[text] + number * step
                size = np.minimum(start + step + overlap, words.first[text + 1]) - start
                ends = np.concatenate([[0], np.cumsum(size)])
                within = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), pa.array(np.full(len(text), octave)), pa.array(number * step),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(words.hashes[within].view(np.int64)))],
                    names=["key", "octave", "start", "words"])


def _with_promise(batches):
    """Each row with whether its text has tiles that may hold a run."""
    for batch in batches:
        for part, texts in slices(batch):
            promising = np.zeros(len(texts), bool)
            for _, text, _ in promising_tiles(split(texts, ASCII_SPACE)):
                promising[text] = True
            yield part.append_column("_promising", pa.array(promising))


def _fragment_rows(batches):
    for batch in batches:
        keys, rows = [], [np.zeros((0, 3), np.int64)]
        for i, (octave, start) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2)))):
            found = tile_runs(batch.column(3)[i].values.to_numpy(), octave)
            keys += [i] * len(found)
            rows.append(found + np.array([start, start, 0]))
        start, end, period = np.concatenate(rows).T
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keys, pa.int64())), *map(pa.array, (period, start, end))],
                                         names=["key", "period", "start", "end"])


def _runs_by_text(texts: DataFrame) -> DataFrame:
    """``key`` and the ``runs`` of each different text that has any, by start and period."""
    tiles = (texts.mapInArrow(_tile_rows, "key string, octave long, start long, words array<long>")
             # Copies of a text have the same tiles; one of each stays, and all are dealt out.
             .dropDuplicates(["key", "octave", "start"]))
    fragments = saved(tiles.mapInArrow(_fragment_rows, "key string, period long, start long, end long"), "run-fragments")
    in_order = Window.partitionBy("key", "period").orderBy("start", "end")
    so_far = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Two runs of one period share fewer words than the period; fragments of one run share more.
    opens = F.coalesce(F.col("start") + F.col("period") > so_far, F.lit(True))
    stitched = (fragments.withColumn("_run", opens.cast("int")).withColumn("_run", F.sum("_run").over(in_order))
                .groupBy("key", "period", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return saved(stitched.groupBy("key").agg(F.array_sort(F.collect_list(run)).cast(RUNS).alias("runs")), "runs")


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with its periodic ``runs``: first word (from 0), length in words, and smallest period.

    A run's words equal those one period later. It has at least ``LEAST_WORDS`` words and ``LEAST_TIMES`` periods, and no
    neighbouring word continues it. NULL, empty and short texts have no runs, which is an empty array. Rows that repeat
    each have their runs. A column named ``runs`` is replaced.
    """
    key, none = F.md5(F.coalesce("text", F.lit(""))), F.array().cast(RUNS)
    columns = [c for c in docs.columns if c != "runs"]
    docs = docs.select(*columns)
    # Written, so that texts are searched once, and all that follows reads only those it needs.
    docs = saved(docs.mapInArrow(_with_promise, StructType([*docs.schema.fields, StructField("_promising", BooleanType())])),
                 "promising-texts")
    some = docs.where("_promising")
    found = _runs_by_text(some.select(key.alias("key"), "text")).withColumnsRenamed({"key": "_key", "runs": "_runs"})
    return docs.where("not _promising").select(*columns, none.alias("runs")).unionAll(
        some.join(found, key == F.col("_key"), "left").select(*columns, F.coalesce("_runs", none).alias("runs")))


def _collapsed(batches):
    for batch in batches:
        place = batch.schema.get_field_index("text")
        out = []
        for text, runs in zip(batch.column(place).to_pylist(), batch.column(batch.schema.get_field_index("runs")).to_pylist()):
            words = (text or "").encode().split()
            if runs:
                drop = np.zeros(len(words) + 1, np.int64)
                for run in runs:
                    drop[run["start"] + run["period"]] += 1
                    drop[run["start"] + run["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(drop)[:-1] == 0)]
            out.append(b" ".join(words).decode())
        yield batch.set_column(place, batch.schema.field(place), pa.array(out, batch.schema.field(place).type))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (of ``with_runs``) with only the first period of each run left in ``text``, its words joined by one space.

    A word that any run repeats goes, even if another run begins with it. A NULL text becomes empty.
    """
    return docs.mapInArrow(_collapsed, docs.schema)
