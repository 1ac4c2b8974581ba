"""An insert-only star on plain Parquet that survives failed and repeated runs.

A :class:`Warehouse` has a writable ``root`` and, optionally, a read-only
``seed``: a folder of tables (``<seed>/<name>.parquet``) that the warehouse
starts from, such as a published snapshot. The seed is never written.

Each write lands in its own folder under ``<root>/<table>/``::

    <root>/<table>/gen-<g>/seg-<segment>-<attempt>/part-*.parquet

- A *segment* is one logical write, named by the caller (for a load, the batch
  it belongs to). Every attempt at it writes a fresh folder; an attempt counts
  once Spark has committed it (``_SUCCESS`` is present), and only the first
  committed attempt of a segment is read. Writing a segment again after a crash
  or on a rerun is therefore a no-op for readers, never a duplicate, and no
  folder is ever deleted or overwritten.
- A *generation* is one complete version of the table. Generation 0 is the seed
  plus its appended segments; :meth:`Warehouse.replace` starts a new generation
  holding the whole new table, which readers switch to as soon as it commits.

Nothing is ever removed: superseded generations and abandoned attempts stay on
storage for audit until an operator archives them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schema import TABLES
from starloom.sources import fs


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None,
                 schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self.schemas = {name: spec.schema for name, spec in TABLES.items()}
        self.schemas.update(schemas or {})

    # -- layout -----------------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _generations(self, name: str) -> list[int]:
        return sorted(int(d[4:]) for d in fs.list_dirs(self.spark, self._table_dir(name))
                      if d.startswith("gen-"))

    def _committed_segments(self, name: str, gen: int, segment: str | None = None) -> dict[str, str]:
        """Segment name -> path of its first committed attempt, from one listing of commit markers.

        With ``segment`` only that one's folders are looked into, however many others there are.
        """
        gen_dir = f"{self._table_dir(name)}/gen-{gen:05d}"
        only = "*" if segment is None else re.sub(r"([\[\]{}*?\\])", r"\\\1", segment)
        markers = sorted(fs.glob(self.spark, f"{gen_dir}/seg-{only}~*/_SUCCESS"))
        found: dict[str, str] = {}
        for marker in markers:
            folder = marker[: -len("/_SUCCESS")]
            segment, _, _attempt = folder.rsplit("/", 1)[1][4:].rpartition("~")
            found.setdefault(segment, f"{gen_dir}/{folder.rsplit('/', 1)[1]}")
        return found

    def current_generation(self, name: str) -> int:
        """The newest generation with a committed segment; 0 when there is none."""
        for gen in reversed(self._generations(name)):
            folder = f"{self._table_dir(name)}/gen-{gen:05d}"
            # The first committed folder settles it.
            if gen == 0 or any(fs.exists(self.spark, f"{folder}/{d}/_SUCCESS") for d in fs.list_dirs(self.spark, folder)):
                return gen
        return 0

    def _paths(self, name: str, exclude_segment: str | None = None) -> list[str]:
        gen = self.current_generation(name)
        paths = []
        if gen == 0 and self.seed and fs.exists(self.spark, f"{self.seed}/{name}.parquet"):
            paths.append(f"{self.seed}/{name}.parquet")
        paths.extend(p for s, p in self._committed_segments(name, gen).items() if s != exclude_segment)
        return paths

    # -- reading ----------------------------------------------------------------
    def schema(self, name: str) -> T.StructType:
        return self.schemas[name]

    def read(self, name: str, exclude_segment: str | None = None) -> DataFrame:
        """The table as it stands: seed or latest generation, plus committed segments.

        ``exclude_segment`` leaves one segment out, giving the table as it was
        before that write: a retried load computes against the same state as
        its first attempt.
        """
        schema = self.schema(name)
        paths = self._paths(name, exclude_segment)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_seed(self, name: str) -> DataFrame:
        """The table as the warehouse started with it; empty without a seed."""
        path = f"{self.seed}/{name}.parquet"
        if not self.seed or not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(path)

    def has_segment(self, name: str, segment: str) -> bool:
        """Whether a segment was ever committed, also before the table was compacted or replaced."""
        return any(self._committed_segments(name, gen, segment) for gen in self._generations(name))

    def find_segment(self, name: str, segment: str) -> DataFrame | None:
        """A segment's rows from the newest generation that has it, current or not."""
        for gen in reversed(self._generations(name)):
            path = self._committed_segments(name, gen, segment).get(segment)
            if path is not None:
                return self.spark.read.schema(self.schema(name)).parquet(path)
        return None

    def _every_segment(self, name: str) -> dict[str, str]:
        """Segment name -> path over all generations."""
        return {s: p for gen in self._generations(name) for s, p in self._committed_segments(name, gen).items()}

    def segments(self, name: str, prefix: str = "") -> list[str]:
        """Names of all segments ever committed that begin with ``prefix``."""
        return [s for s in self._every_segment(name) if s.startswith(prefix)]

    def read_segments(self, name: str, segments: list[str]) -> DataFrame:
        """The rows of several segments in one read; segments never committed are left out."""
        found = self._every_segment(name)
        paths = [found[s] for s in segments if s in found]
        if not paths:
            return self.spark.createDataFrame([], self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(*paths)

    # -- writing ----------------------------------------------------------------
    def _attempt_dir(self, name: str, gen: int, segment: str) -> str:
        if "~" in segment or "/" in segment:
            raise ValueError(f"segment names may not contain '~' or '/': {segment!r}")
        return f"{self._table_dir(name)}/gen-{gen:05d}/seg-{segment}~{uuid.uuid4().hex[:12]}"

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` in the table's shape; an omitted column takes its declared default, or NULL if it may be NULL."""
        spec = TABLES.get(name)
        omitted = [f for f in self.schema(name).fields if f.name not in df.columns] if spec else []
        missing = {spec.surrogate_key, *spec.required} & {f.name for f in omitted} if spec else None
        if missing:
            raise ValueError(f"{name} needs a value for {sorted(missing)}")
        df = df.withColumns({f.name: F.lit(spec.defaults.get(f.name)) for f in omitted})
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in self.schema(name).fields])

    def append(self, name: str, df: DataFrame, segment: str | None = None) -> bool:
        """Add ``df`` to the table as one segment; returns False when it was already committed."""
        segment = segment or uuid.uuid4().hex
        if self.has_segment(name, segment):
            return False
        gen = self.current_generation(name)
        self._conform(name, df).write.mode("errorifexists").parquet(self._attempt_dir(name, gen, segment))
        return True

    def replace(self, name: str, df: DataFrame, segment: str = "full") -> None:
        """Write ``df`` as a new generation: readers see the whole new table once it commits."""
        gen = max(self._generations(name), default=0) + 1
        self._conform(name, df).write.mode("errorifexists").parquet(self._attempt_dir(name, gen, segment))

    def compact(self, name: str) -> None:
        """Rewrite the table's many small segments as one new generation; readers switch once it commits."""
        self.replace(name, self.read(name), segment="compacted")

    def create_tables(self, names: list[str] | None = None) -> None:
        """Declare the tables: each missing one gets a committed, empty first segment with its schema."""
        for name in names or list(TABLES):
            if not self._paths(name):
                self.append(name, self.spark.createDataFrame([], self.schema(name)), segment="declared")

    def truncate(self, name: str) -> None:
        """Make the table empty by committing a new, empty generation; no rows are written."""
        gen = max(self._generations(name), default=0) + 1
        fs.touch(self.spark, f"{self._attempt_dir(name, gen, 'empty')}/_SUCCESS")
