"""Sharding: spread documents over a fixed number of shards with equal bytes, tokens and rows.

Equal texts form a group and stay together. Placing every group by itself would
not scale, so small groups are hashed into a fixed number of cells; a large one
has a cell of its own, or several if no shard can hold it without growing larger
than the others. The driver then packs the cells, largest first: each goes where
its (bytes, tokens, rows) vector has the highest dot product with the capacity a
shard has left. The driver sees only the cells' totals, whose number does not
grow with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.texts import saved
from starloom.sources.tables import TableSet

SHARDS = 16
#: Cells that small groups are hashed into.
CELLS = 16_384
#: A group holding more than this part of a shard has cells of its own; if it must be split, its cells are this small.
LARGE_PART = 1 / 16
#: Shards may be fuller by this part of a shard than with more groups split.
UNEVEN = 0.01
MEASURES = ["size", "tokens", "rows"]


def pack(cells: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each cell, given one row of (bytes, tokens, rows) per cell."""
    left = np.ones((shards, cells.shape[1]))
    share = cells / np.maximum(cells.sum(0), 1) * shards
    shard = np.zeros(len(cells), np.int64)
    for i in np.argsort(-share.max(1), kind="stable"):
        shard[i] = np.argmax(left @ share[i])
        left[shard[i]] -= share[i]
    return shard


def split_groups(large: np.ndarray, small: np.ndarray, shards: int) -> np.ndarray:
    """Into how many cells each large group is dealt: one, unless that leaves the shards uneven.

    Both tables have one row of (bytes, tokens, rows) per group or cell. Groups
    beyond a whole shard are split first, then smaller and smaller ones, until
    the packed shards are as even as with all of them split.
    """
    even = np.maximum(large.sum(0) + small.sum(0), 1) / shards
    part = (large / even).max(1)

    def dealt(whole: float) -> tuple[np.ndarray, float]:
        cells = np.where(part > whole, np.ceil(part / LARGE_PART), 1).astype(int)
        sizes = np.concatenate([np.repeat(large / cells[:, None], cells, 0), small])
        shard = pack(sizes, shards)
        return cells, max((np.bincount(shard, column, shards) / full).max() for column, full in zip(sizes.T, even))

    limits = [0.5 ** i for i in range(int(np.log2(1 / LARGE_PART)))]
    split, least = dealt(LARGE_PART)
    for cells, fullest in map(dealt, limits):
        if fullest <= least + UNEVEN:
            return cells
    return split


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every document's ``shard`` (from 0) and its ``slot`` there (from 0, without gaps).

    ``size`` is the text's length in UTF-8 bytes plus one; a NULL text counts as
    empty. Equal texts share a shard unless the shards would be uneven with
    their group in one piece. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    spaces = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        (spaces + 1).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
        F.xxhash64(text).alias("group")), "shard-sizes")

    totals = rows.agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES)).first()
    limits = {m: max(1.0, totals[m] * LARGE_PART / shards) for m in MEASURES}
    sums = [F.sum(m).alias(m) for m in MEASURES]
    groups = rows.groupBy("group").agg(*sums).withColumn(
        "large", F.greatest(*(F.col(m) / F.lit(limits[m]) for m in MEASURES)) > 1)
    # At most shards / LARGE_PART groups exceed the limit of each measure, which bounds the large ones.
    packed = groups.groupBy("large", F.when(F.col("large"), F.col("group")).otherwise(
        F.pmod("group", F.lit(CELLS))).alias("group")).agg(*sums).orderBy("large", "group").toPandas()
    own, sizes = packed["large"].to_numpy(bool), packed[MEASURES].to_numpy(float)
    parts = split_groups(sizes[own], sizes[~own], shards)
    large = docs.sparkSession.createDataFrame(
        [(int(g), int(p)) for g, p in zip(packed["group"][own], parts)], "group long, parts long")
    dealt = F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), "parts"))
    rows = rows.join(F.broadcast(large), "group", "left").withColumn(
        "cell", F.when(F.col("parts").isNull(), F.pmod("group", F.lit(CELLS))).otherwise(dealt))

    cells = rows.groupBy("cell").agg(*(F.sum(m).alias(m) for m in MEASURES)).orderBy("cell").toPandas()
    cells["shard"] = pack(cells[MEASURES].to_numpy(float), shards)
    cells["first"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    placed = docs.sparkSession.createDataFrame(
        [tuple(map(int, x)) for x in cells[["cell", "shard", "first"]].to_numpy()], "cell long, shard int, first long")
    place = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32"))
    return rows.join(F.broadcast(placed), "cell").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + place - 1).alias("slot"))


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size."""
    return shard_documents(TableSet(spark, tables_dir)["documents"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
