"""Words, lines and windows of whole text columns as numpy arrays.

Functions running inside Arrow tasks see a column of texts as one byte buffer.
Splitting and hashing work on that buffer, so no Python loop runs per word.
Hashes are the same in every process, which lets them meet in a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import run_folder

ASCII_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text handled at once; a single longer text is still handled whole.
SLICE_BYTES = 1 << 20
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows go to Python in batches of about so many bytes. Spark's own limit holds whole batches many times as large in memory.
BATCH_BYTES, BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

_BASE = 0x9E3779B97F4A7C15
_ODD = np.random.default_rng(11).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Pieces:
    """Words (or lines) of several texts: byte ranges in ``data``, hashes, and each text's first piece."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    running: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each piece; a shorter piece counts whole."""
        ends = np.minimum(self.starts + size, self.ends)
        inverse = _power_tables(len(self.running))[1]
        return mixed((self.running[ends] - self.running[self.starts]) * inverse[self.starts])


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of a batch of about ``SLICE_BYTES`` each, with their texts; NULL becomes an empty text."""
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(text)), "")
    total = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1024)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def split(texts: pa.Array, separators: bytes, fold: np.ndarray | None = None) -> Pieces:
    """Maximal runs of bytes outside ``separators`` in each text; ``fold`` maps bytes before hashing.

    Separators are ASCII, so cutting between bytes never cuts a character.
    """
    data, offsets = text_bytes(texts)
    if fold is not None:
        data = fold[data]
    n = len(data)
    between = np.zeros(256, bool)
    between[list(separators)] = True
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= between[data[:-1]]
    finishes = inside.copy()
    finishes[:-1] &= between[data[1:]]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    power, inverse = _power_tables(n + 1)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=running[1:])
    hashes = mixed((running[ends] - running[starts]) * inverse[starts])
    return Pieces(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets), running)


def windows(pieces: Pieces, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive pieces of one text, and each window's first piece."""
    h, n = pieces.hashes, len(pieces.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out += h[i:n + i] * _ODD[i]
    text = pieces.text_of
    at = np.flatnonzero(text[:n] == text[size - 1:])
    return mixed(out[at]), at


def run_hasher(hashes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes runs of consecutive pieces, from some ``starts`` to before some ``ends``."""
    power, inverse = _power_tables(len(hashes) + 1)
    running = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=running[1:])
    return lambda starts, ends: mixed((running[ends] - running[starts]) * inverse[starts])


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of consecutive pieces, from ``starts`` to before ``ends``."""
    return run_hasher(hashes)(starts, ends)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of a per-byte (or per-piece) array over each text."""
    running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return running[offsets[1:]] - running[offsets[:-1]]


#: Ids from here on stand for texts without one.
NAMELESS = 1 << 62


def row_id() -> Column:
    """``doc_id``, or for a row without one a number made from its text, above all ids; equal texts share it."""
    made = F.call_function("shiftrightunsigned", F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(2)) + F.lit(NAMELESS)
    return F.coalesce("doc_id", made)


def sampled(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """At most ``rows`` rows, those with the least hash of ``keys``: random, bounded and the same on every run.

    Only hashes below a limit that lets through about twice as many rows are sorted, so what moves does not grow
    with the number of tasks.
    """
    through = min(1.0, (2 * rows + 100) / max(1, df.count()))
    low = df if through == 1 else df.where(F.xxhash64(*keys) < int(-2**63 + through * 2**64))
    return low.orderBy(F.xxhash64(*keys), *keys).limit(rows)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, what a query has shuffled is deleted as soon as the query ends, and Python gets small batches."""
    own = {FREE_SHUFFLES: "true", BATCH_BYTES: BATCH}
    before = {k: spark.conf.get(k, None) for k in own}
    for k, v in own.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def saved(df: DataFrame | Iterable[DataFrame], name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so later steps survive lost executors.

    Several frames with the same columns are written one after another and read back as one. Nothing reads the shuffles
    behind a written frame again, so they are on disk for one frame at a time only. ``folder`` is a folder to write in
    instead of a new one.
    """
    path = None
    for part in [df] if isinstance(df, DataFrame) else df:
        spark, schema = part.sparkSession, part.schema
        path = path or f"{folder or run_folder(spark, name)}/{uuid.uuid4().hex[:8]}"
        with freeing_shuffles(spark):
            part.write.mode("append").option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def bounded_broadcast(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``most_rows`` rows; larger sides are left to shuffle."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
