"""Headed CSV feed files: read by position with the declared 30-field schema, and write.

Header names are ignored and fields are taken by position. A date or int field
whose text does not parse reads as NULL, a short line is padded with NULLs and
extra fields are dropped. Text round-trips exactly: quotes are doubled inside
quoted fields, surrounding spaces are kept, line breaks inside a field are
allowed, and an empty text (written ``""``) stays distinct from NULL (written
as nothing).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.schema import FEED_COLUMNS, FEED_SCHEMA, LANDED_COLUMNS

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


# Reading: a field with nothing in it is NULL, a quoted empty field is empty text. The
# NUL character stands for "nothing" so that the two never compare equal.
READ_OPTIONS = {"nullValue": "\u0000", "emptyValue": "", "enforceSchema": "true", "recursiveFileLookup": "true"}
# Writing: NULL as nothing, empty text as "".
WRITE_OPTIONS = {"nullValue": "", "emptyValue": '""', "quoteAll": "false"}


def read_feed_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Typed rows of the headed CSV feed files under ``path`` (sub-folders included)."""
    opts = {**CSV_OPTIONS, **READ_OPTIONS, **options}
    return spark.read.schema(FEED_SCHEMA).options(**opts).csv(path)


def read_landed_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """The CSV feed files under ``path`` as landed lines, ready for staging and loading.

    ``SourceFile`` is the file's name (or its folder's, if Spark wrote the file
    as a folder of parts), ``LineNo`` counts the lines of a file from 1, and
    ``IngestedAt`` is the file's modification time in UTC.

    A field may hold line breaks, which makes one task read each file from its
    beginning. If no field does, ``line_breaks=False`` lets many tasks share a
    large file.
    """
    name = F.regexp_extract(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))),
                            r"([^/=]+)(?:/part-[^/]*)?$", 1)
    seconds = F.unix_micros("_metadata.file_modification_time") / 1_000_000
    landed = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    lines = read_feed_csv(spark, path, multiLine=str(line_breaks).lower()).select(
        "*", name.alias("SourceFile"), F.col("_metadata.file_path").alias("_path"), landed.alias("IngestedAt"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"))
    # Each block of a file is read by one task, so its lines have consecutive ids; the blocks before it come first.
    blocks = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", (F.col("_first") - F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).alias("_first"))
    # One row per block is little however many lines there are, so the lines stay where they are read.
    return (lines.join(F.broadcast(blocks), ["_path", "_block"]).withColumn("LineNo", (F.col("_id") - F.col("_first") + 1).cast("int"))
            .select(*LANDED_COLUMNS))


def write_feed_csv(feed: DataFrame, folder: str, by: str = "SourceFile", **options: str) -> None:
    """Write the 30 source fields as one headed CSV file per ``by`` value, in ``folder/<by>=<value>/``."""
    opts = {**CSV_OPTIONS, **WRITE_OPTIONS, **options}
    (feed.select(by, *FEED_COLUMNS).repartition(by)
     .write.partitionBy(by).options(**opts).csv(folder))


def counted(df: DataFrame, what: str) -> int:
    """Count ``df`` and log the figure."""
    n = df.count()
    log.info("%s: %d rows", what, n)
    return n


__all__ = ["read_feed_csv", "read_landed_csv", "write_feed_csv", "counted", "CSV_OPTIONS"]
