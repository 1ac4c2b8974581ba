"""Staging a day's feed files and running the daily warehouse refresh and the backfill.

The refresh follows the warehouse's daily flow: empty staging, stage the day's
files, load the six dimensions, then the fact. Every write is a named segment of
the :class:`~starloom.sources.warehouse.Warehouse`, and the per-table insert
counts and the set-aside lines are written before the rows they describe, so a
run that stops anywhere can be resumed under the same ``run_id`` without
inserting anything twice or losing its counts.

A run's lines are staged once: resuming it reads what it staged, even if more
lines have landed since, and takes dimension ids from the rows it has already
written, so facts keep pointing at the right rows.

The backfill loads every business day of the feed in order. A large day is a
step of its own; small ones share a step, as starting a load would take longer
than the load (:mod:`starloom.plans.loads` guarantees the same result as loading
them one by one). The days of a step are written down before it starts. A restart first
finishes the planned steps and then plans the days that are in none, wherever in
the calendar they lie.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import business_day
from starloom.plans.loads import (
    DAY, REJECTS_SCHEMA, REJECTS_TABLE, LoadResult, fact_candidates, load_dimension, load_facts,
    with_batch_day,
)
from starloom.schema import DIMENSIONS, FACT_KEYS, SALES_BY_LINE, SALES_FACT, STAGING_SCHEMA, STAGING_TABLE
from starloom.sources.csv import counted, read_feed_csv, read_landed_csv
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COUNTS_TABLE = "load_counts"
PLAN_TABLE = "load_plan"
STEPS_TABLE = "load_steps"
#: Business days and feed lines loaded per backfill step, at most; a single day may hold more lines.
STEP_DAYS = 180
STEP_LINES = 5_000_000
SKIPPED_TABLE = "load_skipped"
CONFLICTS_TABLE = "payment_conflicts"
SKIPPED_SCHEMA = T.StructType([
    T.StructField("business_day", T.DateType()),
    T.StructField("skipped_as_loaded", T.LongType()),
])
CONFLICTS_SCHEMA = T.StructType([
    T.StructField("PaymentType", T.StringType()),
    T.StructField("feed_providers", T.ArrayType(T.StringType())),
    T.StructField("stored_provider", T.StringType()),
    T.StructField("lines", T.LongType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("business_day", T.DateType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_inserted", T.LongType()),
])
STEPS_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("business_day", T.DateType()),
])
# Load order: dimensions before the fact.
LOAD_ORDER = [spec.name for spec in DIMENSIONS] + [SALES_FACT.name]


def open_warehouse(spark, root: str, seed: str | None = None) -> Warehouse:
    """A warehouse with the staging, counts, rejects and step tables registered."""
    return Warehouse(spark, root, seed, schemas={
        STAGING_TABLE: STAGING_SCHEMA, COUNTS_TABLE: COUNTS_SCHEMA, REJECTS_TABLE: REJECTS_SCHEMA,
        SALES_BY_LINE.name: SALES_BY_LINE.schema,
        PLAN_TABLE: STEPS_SCHEMA, STEPS_TABLE: STEPS_SCHEMA, SKIPPED_TABLE: SKIPPED_SCHEMA, CONFLICTS_TABLE: CONFLICTS_SCHEMA})


def lines_by_day(feed: DataFrame) -> dict[dt.date, int]:
    """Business days named by the feed's files, ascending (one per calendar day), with their number of lines."""
    rows = feed.groupBy(business_day("SourceFile").alias("d")).count().where("d IS NOT NULL").collect()
    return {r["d"]: r["count"] for r in sorted(rows)}


def feed_days(feed: DataFrame) -> list[dt.date]:
    """Distinct business days named by the feed's files, ascending."""
    return list(lines_by_day(feed))


def group_days(lines: dict[dt.date, int], step_days: int, step_lines: int) -> list[list[dt.date]]:
    """Days in order, in groups of at most ``step_days`` days and ``step_lines`` lines; a larger day stands alone."""
    steps, held = [], 0
    for day, n in lines.items():
        if not steps or len(steps[-1]) == step_days or held + n > step_lines:
            steps.append([])
            held = 0
        steps[-1].append(day)
        held += n
    return steps


def latest_day(feed: DataFrame) -> dt.date | None:
    return feed.select(F.max(business_day("SourceFile"))).first()[0]


def day_filter(days: list[dt.date]) -> F.Column:
    """Lines whose file belongs to one of ``days``."""
    return business_day("SourceFile").isin(days)


def files_of_days(feed: DataFrame, days: list[dt.date]) -> list[str]:
    """Names of the feed files of ``days``: a distinct over one column, bounded by files per day."""
    return sorted(r[0] for r in feed.select("SourceFile").distinct().where(day_filter(days)).collect())


def lines_of_days(feed: DataFrame, days: list[dt.date]) -> DataFrame:
    """The feed lines of ``days``, filtered by file name so the scan skips other days' row groups.

    ``SourceFile IN (...)`` is pushed to the Parquet reader (as a value set or,
    for long lists, a min-max range, which daily file names keep tight); the
    business-day test is kept as well, so the result is exact either way.
    """
    files = files_of_days(feed, days)
    return feed.where(F.col("SourceFile").isin(files) & day_filter(days))


def stage_batch(warehouse: Warehouse, feed: DataFrame, days: list[dt.date], segment: str = "full") -> int:
    """Replace staging with the feed lines of ``days``, unchanged; write nothing for an empty batch.

    Returns the number of staged rows. Staging is emptied first in either case.
    """
    batch = lines_of_days(feed, days).select(*[F.col(f.name).cast(f.dataType) for f in STAGING_SCHEMA.fields])
    if batch.isEmpty():
        warehouse.truncate(STAGING_TABLE)
        log.info("staged 0 rows for %s", days)
        return 0
    warehouse.replace(STAGING_TABLE, batch, segment)
    staged = warehouse.read(STAGING_TABLE).count()
    log.info("staged %d rows for %s..%s", staged, days[0], days[-1])
    return staged


def staged_batch(warehouse: Warehouse, feed: DataFrame, days: list[dt.date], segment: str) -> DataFrame | None:
    """The lines staged for ``segment``, staging them unless an earlier attempt did; None for an empty batch."""
    if warehouse.find_segment(STAGING_TABLE, segment) is None and stage_batch(warehouse, feed, days, segment) == 0:
        return None
    return warehouse.find_segment(STAGING_TABLE, segment)


def _counts_frame(spark, result: LoadResult, days: list[dt.date]) -> DataFrame:
    """(business_day, table_name, rows_inserted) for every day of the batch, zeros included."""
    day_rows = spark.createDataFrame([(d,) for d in days], "business_day date")
    per_day = result.counts_by_day().withColumnRenamed(DAY, "business_day")
    return (day_rows.join(per_day, "business_day", "left")
            .select("business_day", F.lit(result.table).alias("table_name"),
                    F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted")))


def _write_result(warehouse: Warehouse, result: LoadResult, segment: str, days: list[dt.date]) -> None:
    """Counts, rejects and findings first (concurrently), then the rows, each at most once per segment."""
    spark = warehouse.spark
    if warehouse.has_segment(result.table, segment):
        return
    side = f"{segment}.{result.table}"
    writes = [(COUNTS_TABLE, lambda: _counts_frame(spark, result, days)),
              (REJECTS_TABLE, lambda: result.rejects)]
    if result.conflicts is not None:
        writes.append((CONFLICTS_TABLE, lambda: result.conflicts))
    if result.skipped is not None:
        writes.append((SKIPPED_TABLE, lambda: result.skipped.groupBy(F.col(DAY).alias("business_day")).agg(
            F.count(F.lit(1)).alias("skipped_as_loaded"))))
    pending = [(table, frame) for table, frame in writes if not warehouse.has_segment(table, side)]
    with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
        list(pool.map(lambda w: warehouse.append(w[0], w[1](), side), pending))
    warehouse.append(result.table, result.new_rows.drop(DAY), segment)
    log.info("%s: segment %s written", result.table, segment)


def load_batch(warehouse: Warehouse, batch: DataFrame, segment: str, days: list[dt.date],
               basis: str = "unit", null_safe: bool = False, parallel: int = 6) -> dict[str, LoadResult]:
    """Load a tagged batch (lines with ``batch_day``) into the six dimensions, then the fact.

    The six dimension loads are independent of each other, so they run as
    concurrent Spark jobs (``parallel`` at a time); the fact load starts once
    all of them are written.
    """
    before = {spec.name: warehouse.read(spec.name, exclude_segment=segment) for spec in DIMENSIONS}

    def load_one(spec) -> LoadResult:
        result = load_dimension(batch, before[spec.name], spec)
        _write_result(warehouse, result, segment, days)
        # An earlier attempt may have written these rows with ids of its own: those are the ones facts must use.
        written = warehouse.find_segment(spec.name, segment)
        if len(days) <= 1:
            return replace(result, new_rows=with_batch_day(written, F.lit(days[0]) if days else None))
        key = spec.natural_key[0]
        return replace(result, new_rows=written.join(result.new_rows.select(key, DAY), key, "left"))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = dict(zip([s.name for s in DIMENSIONS], pool.map(load_one, DIMENSIONS)))
    candidates = fact_candidates(batch, before, {n: r.new_rows for n, r in results.items()}, basis)
    candidates = candidates.checkpoint(eager=True)
    fact = load_facts(candidates, warehouse.read(SALES_FACT.name, exclude_segment=segment), len(days) > 1,
                      null_safe=null_safe)
    _write_result(warehouse, fact, segment, days)
    results[SALES_FACT.name] = fact
    return results


def segment_counts(warehouse: Warehouse, segment: str) -> DataFrame:
    """The insert counts recorded for one load segment, per business day and table."""
    return warehouse.read_segments(COUNTS_TABLE, [f"{segment}.{t}" for t in LOAD_ORDER])


def daily_refresh(warehouse: Warehouse, feed: DataFrame, day: dt.date | None = None,
                  run_id: str | None = None, basis: str = "unit", null_safe: bool = False) -> DataFrame:
    """Load one business day end to end; returns ``(table_name, rows_inserted)`` for the seven tables.

    ``day`` defaults to the latest business day in the feed. Pass the ``run_id``
    of a run that stopped to finish it; a new ``run_id`` loads the day again
    (which adds no dimension rows, only facts with a NULL key).
    """
    spark = warehouse.spark
    day = day or latest_day(feed)
    run_id = run_id or uuid.uuid4().hex[:12]
    segment = f"{day.isoformat()}_{run_id}"
    batch = staged_batch(warehouse, feed, [day], segment) if day else None
    zeros = spark.createDataFrame([(t, 0) for t in LOAD_ORDER], "table_name string, rows_inserted bigint")
    if batch is None:
        return zeros
    batch = batch.withColumn(DAY, F.lit(day).cast("date"))
    load_batch(warehouse, batch, segment, [day], basis, null_safe)
    counts = segment_counts(warehouse, segment).groupBy("table_name").agg(
        F.sum("rows_inserted").cast("long").alias("rows_inserted"))
    return zeros.select("table_name").join(counts, "table_name", "left").select(
        "table_name", F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"))


def load_csv_folder(warehouse: Warehouse, folder: str, segment: str | None = None) -> int:
    """Stage all CSV sales files under ``folder`` and load them as one batch; returns the staged row count.

    Missing warehouse tables are created first, so this also sets up a new installation. The load is named after the
    folder's files unless ``segment`` names it: loading the same files again adds nothing, other folders add theirs.
    """
    warehouse.create_tables()
    if segment is None:
        files = sorted(read_feed_csv(warehouse.spark, folder).inputFiles())
        segment = "csv-" + hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]
    if warehouse.find_segment(STAGING_TABLE, segment) is None:
        warehouse.replace(STAGING_TABLE, read_landed_csv(warehouse.spark, folder), segment)
    batch = warehouse.find_segment(STAGING_TABLE, segment)
    staged = counted(batch, f"lines staged from {folder}")
    load_batch(warehouse, with_batch_day(batch), segment, [])
    return staged


def facts_by_natural_key(warehouse: Warehouse) -> DataFrame:
    """The loaded facts with each surrogate key replaced by its dimension's natural key."""
    facts = warehouse.read(SALES_FACT.name)
    for key, spec, feed_column in FACT_KEYS:
        names = warehouse.read(spec.name).select(key, F.col(spec.natural_key[0]).alias(feed_column))
        facts = facts.join(names, key, "left")
    return facts.select(*[c for _, _, c in FACT_KEYS], "QuantitySold", "TotalSales", "DiscountAmount", "NetSales")


def _steps(warehouse: Warehouse, table: str) -> dict[str, list[dt.date]]:
    """The business days of each step in the plan or among the completed steps."""
    steps: dict[str, list[dt.date]] = {}
    for r in warehouse.read(table).orderBy("business_day").collect():
        steps.setdefault(r.step, []).append(r.business_day)
    return steps


def completed_days(warehouse: Warehouse) -> set[dt.date]:
    """Business days of every completed backfill step."""
    return {d for days in _steps(warehouse, STEPS_TABLE).values() for d in days}


def plan_steps(warehouse: Warehouse, feed: DataFrame, step_days: int, step_lines: int) -> dict[str, list[dt.date]]:
    """Unfinished steps in order: those planned earlier, then new ones for days that are in no plan."""
    planned, done = _steps(warehouse, PLAN_TABLE), _steps(warehouse, STEPS_TABLE)
    known = {d for days in planned.values() for d in days}
    new = {d: n for d, n in lines_by_day(feed).items() if d not in known}
    for days in group_days(new, step_days, step_lines):
        step = f"backfill-{len(planned):05d}-{days[0].isoformat()}"
        warehouse.append(PLAN_TABLE, _step_rows(warehouse, step, days), step)
        planned[step] = days
    return {step: days for step, days in sorted(planned.items()) if step not in done}


def _step_rows(warehouse: Warehouse, step: str, days: list[dt.date]) -> DataFrame:
    return warehouse.spark.createDataFrame([(step, d) for d in days], STEPS_SCHEMA)


def backfill(warehouse: Warehouse, feed: DataFrame, step_days: int = STEP_DAYS, max_steps: int | None = None,
             basis: str = "unit", null_safe: bool = False, step_lines: int = STEP_LINES) -> DataFrame:
    """Load every business day of ``feed`` in ascending order, resuming after a stop.

    Up to ``step_days`` business days with ``step_lines`` lines are loaded
    together, and recorded as soon as their facts are written, so a stop repeats
    at most one large day. ``max_steps`` stops early, as a stopped job would. Returns ``(business_day, table_name, rows_inserted)``
    for every completed day.
    """
    for step, days in list(plan_steps(warehouse, feed, step_days, step_lines).items())[:max_steps]:
        batch = staged_batch(warehouse, feed, days, step)
        load_batch(warehouse, batch.withColumn(DAY, business_day("SourceFile")), step, days, basis, null_safe)
        warehouse.append(STEPS_TABLE, _step_rows(warehouse, step, days), step)
        log.info("backfill step %s done", step)
    return backfill_report(warehouse)


def backfill_report(warehouse: Warehouse) -> DataFrame:
    """Rows inserted per completed business day and table."""
    return warehouse.read_segments(
        COUNTS_TABLE, [f"{step}.{t}" for step in _steps(warehouse, STEPS_TABLE) for t in LOAD_ORDER])
