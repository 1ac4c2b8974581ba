"""Benchmark decontamination: find and remove test passages that leaked into training texts.

Benchmark items are normalised to lower-case words and cut into windows of ten
words (a shorter item is one window). The hashes of those windows go to every
task; each task slides the same windows over its texts, looks them up, and
confirms each hit by comparing the words themselves.

The window set is broadcast in blocks of at most ``block_bytes`` of item text.
A larger benchmark is scanned block by block and the hits of a text united, so
memory stays bounded and nothing is left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.texts import Pieces, slices, split, windows
from starloom.sources.tables import TableSet

#: Everything in ASCII but digits and letters separates words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
SCAN_SCHEMA = "doc_id long, text string, n_words long, hit_words array<int>, items array<string>"


class WindowSet:
    """Windows of benchmark items by length: hash -> (words, ids of the items holding them)."""

    def __init__(self, items: list[tuple], window: int):
        words = split(pa.array([t or "" for _, t in items], pa.string()), SEPARATORS, LOWER)
        counts = np.diff(words.first)
        self.by_size: dict[int, dict[int, tuple[bytes, set]]] = {}
        for size in sorted({min(int(c), window) for c in counts if c}):
            found: dict[int, tuple[bytes, set]] = defaultdict(lambda: (b"", set()))
            hashes, at = windows(words, size)
            owner = words.text_of[at]
            full = (counts[owner] == size) | (size == window)
            for h, i, o in zip(hashes[full].tolist(), at[full].tolist(), owner[full].tolist()):
                item = items[o][0]
                found[h] = (window_text(words, i, size), found[h][1] | {None if item is None else str(item)})
            self.by_size[size] = dict(found)
        self.keys = {size: np.array(sorted(found), np.uint64) for size, found in self.by_size.items()}

    def hits(self, words: Pieces) -> Iterator[tuple[int, int, set]]:
        """(first word, window size, item ids) of each confirmed window in the texts."""
        for size, keys in self.keys.items():
            hashes, at = windows(words, size)
            if not len(hashes) or not len(keys):
                continue
            near = np.zeros(1 << 20, bool)
            near[keys >> np.uint64(44)] = True
            maybe = np.flatnonzero(near[hashes >> np.uint64(44)])
            place = np.minimum(np.searchsorted(keys, hashes[maybe]), len(keys) - 1)
            maybe = maybe[keys[place] == hashes[maybe]]
            for h, i in zip(hashes[maybe].tolist(), at[maybe].tolist()):
                text, items = self.by_size[size][h]
                if window_text(words, i, size) == text:
                    yield i, size, items


def window_text(words: Pieces, first: int, size: int) -> bytes:
    """The normalised words of one window, joined by spaces."""
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[first:first + size],
                                                                 words.ends[first:first + size]))


def _scan_texts(texts: pa.Array, wanted: WindowSet) -> tuple[Pieces, np.ndarray, list[set]]:
    """The texts' words, which of them lie in a hit window, and the items found in each text."""
    words = split(texts, SEPARATORS, LOWER)
    hit = np.zeros(len(words.starts), bool)
    items: list[set] = [set() for _ in range(len(texts))]
    for first, size, found in wanted.hits(words):
        hit[first:first + size] = True
        items[int(np.searchsorted(words.first, first, "right")) - 1] |= found
    return words, hit, items


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    """Benchmark items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def _each_block(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int,
                handle: Callable[[pa.RecordBatch, pa.Array, WindowSet], pa.RecordBatch],
                schema: str | StructType) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """One step per benchmark block, applying ``handle`` to slices of documents with the block's windows."""
    for items in _blocks(benchmark, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches, shared=shared):
            wanted = WindowSet(shared.value, window)
            for batch in batches:
                for part, texts in slices(batch):
                    yield handle(part, texts, wanted)

        yield lambda rows, run=run: rows.mapInArrow(run, schema)


def _report(part: pa.RecordBatch, texts: pa.Array, wanted: WindowSet) -> pa.RecordBatch:
    """The rows with the hits of one block added to those of the blocks before."""
    words, hit, items = _scan_texts(texts, wanted)
    for i, (before, known) in enumerate(zip(part.column("hit_words").to_pylist(), part.column("items").to_pylist())):
        hit[words.first[i] + np.array(before, np.int64)] = True
        items[i] |= set(known)
    hits = [np.flatnonzero(hit[a:b]).astype(np.int32) for a, b in zip(words.first, words.first[1:])]
    return pa.RecordBatch.from_arrays([
        part.column("doc_id"), part.column("text"), pa.array(np.diff(words.first), pa.int64()),
        pa.array(hits, pa.list_(pa.int32())),
        pa.array([sorted(i for i in x if i is not None) for x in items], pa.list_(pa.string())),
    ], names=["doc_id", "text", "n_words", "hit_words", "items"])


def _without_spans(part: pa.RecordBatch, texts: pa.Array, wanted: WindowSet) -> pa.RecordBatch:
    words, hit, _ = _scan_texts(texts, wanted)
    place = part.schema.get_field_index("text")
    column = part.column(place).to_pylist()
    for i in np.unique(words.text_of[hit]):
        a, b = words.first[i], words.first[i + 1]
        raw, base = column[i].encode(), words.offsets[i]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]])))
        keep, at = [], 0
        for x, y in zip(edges[::2], edges[1::2]):
            keep.append(raw[at:words.starts[a + x] - base])
            at = words.ends[a + y - 1] - base
        column[i] = b"".join([*keep, raw[at:]]).decode()
    return part.set_column(place, part.schema.field(place), pa.array(column, part.schema.field(place).type))


def _without_documents(part: pa.RecordBatch, texts: pa.Array, wanted: WindowSet) -> pa.RecordBatch:
    words, hit, _ = _scan_texts(texts, wanted)
    return part.filter(pa.array(np.bincount(words.text_of[hit], minlength=len(texts)) == 0))


def scan(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: its number of words, the positions of words in leaked windows, and the items leaked.

    A NULL or empty text has no words and no hits; repeated benchmark rows count
    once; an item without an id marks words but is not listed. An empty
    benchmark gives no hits.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"))
    for step in _each_block(docs, benchmark, window, block_bytes, _report, SCAN_SCHEMA):
        rows = step(rows)
    return rows.drop("text")


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with every leaked passage cut out of its text; all other columns are unchanged."""
    for step in _each_block(docs, benchmark, window, block_bytes, _without_spans, docs.schema):
        docs = step(docs)
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without any leaked passage, unchanged."""
    for step in _each_block(docs, benchmark, window, block_bytes, _without_documents, docs.schema):
        docs = step(docs)
    return docs


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items leaked into it."""
    tables = TableSet(spark, tables_dir)
    found = scan(tables["documents"], tables["benchmark"])
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
