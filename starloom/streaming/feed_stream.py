"""Streaming jobs: staging log, deduplication, running aggregates and continuous loads.

Each job has two forms. ``run_*`` processes every file landed so far
(``availableNow``) and returns when done; called again after more files land,
with the same folders, it resumes from its checkpoint. ``start_*`` starts the
same query continuously (a micro-batch every ``every``) and returns the
running :class:`~pyspark.sql.streaming.StreamingQuery`.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import money, quantity
from starloom.plans.loads import with_batch_day
from starloom.plans.refresh import _write_result, load_batch, open_warehouse
from starloom.plans.loads import load_dimension
from starloom.schema import CUSTOMER_DIM, LANDED_COLUMNS, LANDED_SCHEMA, SALES_FACT, STAGING_COLUMNS
from starloom.sources.warehouse import Warehouse


def read_landed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream with the declared landed schema (sub-folders included)."""
    reader = (spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true")
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(writer, every: str) -> StreamingQuery:
    return writer.trigger(processingTime=every).start()


# -- staging log ------------------------------------------------------------------------

def run_feed_to_staging(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Append every newly landed line, unchanged, to the staging log at ``log_dir``.

    The file sink commits each micro-batch in its own metadata log together
    with the checkpoint, so across any number of restarts each landed row is
    in the log exactly once.
    """
    _run(_staging_writer(spark, landing_dir, log_dir, checkpoint_dir, max_files_per_trigger))


def start_feed_to_staging(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str,
                          every: str = "1 minute") -> StreamingQuery:
    """:func:`run_feed_to_staging`, running continuously."""
    return _start(_staging_writer(spark, landing_dir, log_dir, checkpoint_dir), every)


def _staging_writer(spark, landing_dir, log_dir, checkpoint_dir, max_files_per_trigger=None):
    stream = read_landed(spark, landing_dir, max_files_per_trigger).select(*LANDED_COLUMNS)
    return (stream.writeStream.format("parquet").option("path", log_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append"))


def read_staging_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(log_dir)


# -- deduplication -----------------------------------------------------------------------

DEDUPED_TABLE = "deduped_feed_lines"
#: Lines with copies that every task may hold at once; more of them are joined by shuffling.
BROADCAST_COPIES = 1_000_000


def run_dedup_feed_lines(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str,
                         window_days: int = 14, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the first landing of each file line; drop copies landing within ``window_days`` of it.

    A copy landing later than that is kept as a new first landing. Each
    micro-batch is compared with the lines kept up to ``window_days`` around it
    and appended to the warehouse at ``root``; no line is too late to be kept.
    Returns all lines kept so far.
    """
    wh, writer = _dedup_writer(spark, landing_dir, root, checkpoint_dir, window_days, max_files_per_trigger)
    _run(writer)
    return wh.read(DEDUPED_TABLE)


def start_dedup_feed_lines(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str,
                           window_days: int = 14, every: str = "1 minute") -> StreamingQuery:
    """:func:`run_dedup_feed_lines`, running continuously."""
    return _start(_dedup_writer(spark, landing_dir, root, checkpoint_dir, window_days)[1], every)


def first_landings(lines: DataFrame, kept: DataFrame, window_days: int) -> DataFrame:
    """The rows of ``lines`` that are no copy of a kept line, or of each other, within ``window_days``.

    Copies are found from landing times alone. Lines without any are passed on where they lie, so only the others are
    moved and compared whole.
    """
    line, window = ["SourceFile", "LineNo"], F.make_dt_interval(F.lit(window_days))
    landed = lines.groupBy(*line).agg(F.array_sort(F.collect_set("IngestedAt")).alias("landed"),
                                      F.count(F.lit(1)).alias("rows"))
    before = kept.groupBy(*line).agg(F.collect_set("IngestedAt").alias("before"))
    known = F.coalesce("before", F.array().cast("array<timestamp_ntz>"))

    def keep(times, at):
        copy = F.exists(times, lambda t: (at <= t + window) & (t <= at + window))
        return F.when(copy, times).otherwise(F.array_append(times, at))

    fresh = F.array_except(F.aggregate("landed", known, keep), known)
    copied = (landed.join(before, line, "left").withColumn("fresh", fresh).where(F.size("fresh") < F.col("rows"))
              .select(*[F.col(c).alias(f"_{c}") for c in line], "fresh").checkpoint())
    if copied.count() <= BROADCAST_COPIES:
        copied = F.broadcast(copied)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in line]
    rest = [c for c in LANDED_COLUMNS if c not in (*line, "IngestedAt")]
    firsts = (lines.join(copied, same).where(F.array_contains("fresh", F.col("IngestedAt")))
              .groupBy(*line, "IngestedAt").agg(F.min(F.struct(*rest)).alias("row"))
              .select(*line, "IngestedAt", "row.*").select(*LANDED_COLUMNS))
    return lines.join(copied, same, "left_anti").select(*LANDED_COLUMNS).unionAll(firsts)


def _dedup_writer(spark, landing_dir, root, checkpoint_dir, window_days, max_files_per_trigger=None):
    wh = Warehouse(spark, root, schemas={DEDUPED_TABLE: LANDED_SCHEMA})
    window = dt.timedelta(days=window_days)

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        segment = f"{_stream_id(checkpoint_dir)}-{batch_id}"
        earliest, latest = batch.agg(F.min("IngestedAt"), F.max("IngestedAt")).first()
        if earliest is None:
            return
        near = wh.read(DEDUPED_TABLE, exclude_segment=segment).where(
            F.col("IngestedAt").between(F.lit(str(earliest - window)).cast("timestamp_ntz"),
                                        F.lit(str(latest + window)).cast("timestamp_ntz")))
        wh.append(DEDUPED_TABLE, first_landings(batch, near, window_days), segment=segment)

    stream = read_landed(spark, landing_dir, max_files_per_trigger)
    return wh, stream.writeStream.foreachBatch(keep_first).option("checkpointLocation", checkpoint_dir)


# -- running aggregates into versioned updates ---------------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("PurchaseDate", T.DateType()), T.StructField("lines", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("net_sales", T.DecimalType(20, 2)),
    T.StructField("batch_id", T.LongType())])
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("SourceFile", T.StringType()),
    T.StructField("StoreName", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def _stream_id(checkpoint_dir: str) -> str:
    """Names a stream by its checkpoint, since each new checkpoint counts its batches from 0 again."""
    return f"stream-{hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:12]}"


def _updates_sink(spark: SparkSession, root: str, table: str, schema: T.StructType, checkpoint_dir: str):
    wh = Warehouse(spark, root, schemas={table: schema})

    def write(batch: DataFrame, batch_id: int) -> None:
        wh.append(table, batch.withColumn("batch_id", F.lit(batch_id).cast("long")), segment=f"{_stream_id(checkpoint_dir)}-{batch_id}")
    return write


def _own_updates(wh: Warehouse, table: str, checkpoint_dir: str) -> DataFrame:
    """The updates written under one checkpoint.

    A stream that starts with a new checkpoint counts all landed lines again, so its updates replace those written
    under an earlier one instead of adding to them.
    """
    return wh.read_segments(table, wh.segments(table, f"{_stream_id(checkpoint_dir)}-"))


def daily_net_sales(spark: SparkSession, root: str, checkpoint_dir: str) -> DataFrame:
    """The current totals per purchase date of the stream with this checkpoint."""
    wh = Warehouse(spark, root, schemas={"daily_net_sales_updates": DAILY_SCHEMA})
    return latest_versions(_own_updates(wh, "daily_net_sales_updates", checkpoint_dir), "PurchaseDate")


def hourly_landing_counts(spark: SparkSession, root: str, checkpoint_dir: str) -> DataFrame:
    """The current counts per hour of landing time of the stream with this checkpoint."""
    wh = Warehouse(spark, root, schemas={"hourly_landing_updates": HOURLY_SCHEMA})
    return hourly_counts(_own_updates(wh, "hourly_landing_updates", checkpoint_dir))


def latest_versions(updates: DataFrame, key: str) -> DataFrame:
    """The newest version of each key from a table of per-batch updates."""
    cols = [c for c in updates.columns if c not in (key, "batch_id")]
    newest = F.max(F.struct("batch_id", *cols)).alias("_v")
    return updates.groupBy(key).agg(newest).select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def run_daily_net_sales(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str,
                        max_late_days: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Net sales and quantity per purchase date, updated as lines land; returns the current totals.

    A line counts when it landed at most ``max_late_days`` days after its
    purchase date. Each micro-batch appends the dates it changed, tagged with
    its batch id; the totals are the newest version of each date. The state is
    one row per purchase date, so it is bounded by the calendar, not the feed.
    """
    _run(_daily_writer(spark, landing_dir, root, checkpoint_dir, max_late_days, max_files_per_trigger))
    return daily_net_sales(spark, root, checkpoint_dir)


def start_daily_net_sales(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str,
                          max_late_days: int = 30, every: str = "1 minute") -> StreamingQuery:
    """:func:`run_daily_net_sales`, running continuously; read totals with :func:`daily_net_sales`."""
    return _start(_daily_writer(spark, landing_dir, root, checkpoint_dir, max_late_days), every)


def _daily_writer(spark, landing_dir, root, checkpoint_dir, max_late_days, max_files_per_trigger=None):
    stream = read_landed(spark, landing_dir, max_files_per_trigger)
    accepted = stream.where(F.col("PurchaseDate").isNotNull()
                            & (F.datediff(F.to_date("IngestedAt"), F.col("PurchaseDate")) <= max_late_days))
    totals = accepted.groupBy("PurchaseDate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(quantity("QuantitySold")).cast("long").alias("quantity"),
        F.coalesce(F.sum(money("NetSales")), F.lit(0)).cast("decimal(20,2)").alias("net_sales"))
    write = _updates_sink(spark, root, "daily_net_sales_updates", DAILY_SCHEMA, checkpoint_dir)
    return totals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).outputMode("update")


def run_hourly_landing_counts(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines, files and stores landed per clock hour of landing time, as stored; returns the current counts.

    Each micro-batch appends its lines per hour, file and store. Nothing is kept
    between batches, and an hour never closes, however late its lines arrive.
    """
    _run(_hourly_writer(spark, landing_dir, root, checkpoint_dir, max_files_per_trigger))
    return hourly_landing_counts(spark, root, checkpoint_dir)


def start_hourly_landing_counts(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str,
                                every: str = "1 minute") -> StreamingQuery:
    """:func:`run_hourly_landing_counts`, running continuously; read counts with :func:`hourly_landing_counts`."""
    return _start(_hourly_writer(spark, landing_dir, root, checkpoint_dir), every)


def hourly_counts(updates: DataFrame) -> DataFrame:
    """Counts per hour from the appended lines per hour, file and store."""
    return updates.groupBy("window_start").agg(
        F.sum("lines").alias("lines"), F.countDistinct("SourceFile").alias("files"),
        F.countDistinct("StoreName").alias("stores"))


def _hourly_writer(spark, landing_dir, root, checkpoint_dir, max_files_per_trigger=None):
    write = _updates_sink(spark, root, "hourly_landing_updates", HOURLY_SCHEMA, checkpoint_dir)
    # Cutting the hour from the text form keeps it as stored, whatever the session's time zone.
    hour = F.concat(F.substring(F.col("IngestedAt").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")

    def count(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(hour.alias("window_start"), "SourceFile", "StoreName").agg(
            F.count(F.lit(1)).alias("lines")), batch_id)

    stream = read_landed(spark, landing_dir, max_files_per_trigger)
    return stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir)


# -- continuous loads -------------------------------------------------------------------------

def run_new_customers(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Insert each newly landed Email missing from the customer dimension; returns the dimension.

    Every micro-batch is an insert-only load written as the warehouse segment
    of its batch id: a batch replayed after a restart finds its segment
    committed and inserts nothing again.
    """
    _run(_customers_writer(spark, landing_dir, warehouse, checkpoint_dir, max_files_per_trigger))
    return warehouse.read(CUSTOMER_DIM.name)


def start_new_customers(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                        every: str = "1 minute") -> StreamingQuery:
    """:func:`run_new_customers`, running continuously."""
    return _start(_customers_writer(spark, landing_dir, warehouse, checkpoint_dir), every)


def _customers_writer(spark, landing_dir, warehouse, checkpoint_dir, max_files_per_trigger=None):
    def load(batch: DataFrame, batch_id: int) -> None:
        segment = f"{_stream_id(checkpoint_dir)}-{batch_id}"
        staged = with_batch_day(batch.select(*STAGING_COLUMNS))
        existing = warehouse.read(CUSTOMER_DIM.name, exclude_segment=segment)
        _write_result(warehouse, load_dimension(staged, existing, CUSTOMER_DIM), segment, [])

    stream = read_landed(spark, landing_dir, max_files_per_trigger)
    return stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)


def run_fact_load(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Load each micro-batch of landed lines into the six dimensions and the fact; returns the fact.

    A micro-batch is loaded like a daily batch (dimensions first, then facts
    not loaded before), as the warehouse segment of its batch id.
    """
    _run(_facts_writer(spark, landing_dir, warehouse, checkpoint_dir, max_files_per_trigger))
    return warehouse.read(SALES_FACT.name)


def start_fact_load(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                    every: str = "5 minutes") -> StreamingQuery:
    """:func:`run_fact_load`, running continuously."""
    return _start(_facts_writer(spark, landing_dir, warehouse, checkpoint_dir), every)


def _facts_writer(spark, landing_dir, warehouse, checkpoint_dir, max_files_per_trigger=None):
    def load(batch: DataFrame, batch_id: int) -> None:
        staged = with_batch_day(batch.select(*STAGING_COLUMNS)).checkpoint(eager=True)
        load_batch(warehouse, staged, f"{_stream_id(checkpoint_dir)}-{batch_id}", [])

    stream = read_landed(spark, landing_dir, max_files_per_trigger)
    return stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)


__all__ = [
    "read_landed", "read_staging_log", "first_landings", "latest_versions", "open_warehouse",
    "daily_net_sales", "hourly_landing_counts",
    "run_feed_to_staging", "run_dedup_feed_lines", "run_daily_net_sales", "run_hourly_landing_counts",
    "run_new_customers", "run_fact_load",
    "start_feed_to_staging", "start_dedup_feed_lines", "start_daily_net_sales", "start_hourly_landing_counts",
    "start_new_customers", "start_fact_load",
]
