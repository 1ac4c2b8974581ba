"""N-gram Jaccard join: documents whose sets of five-word shingles are at least 80 % alike.

Documents with the same shingles are copies; one text stands for all. Each
text gets a MinHash signature, and texts that agree on one of its bands share a
bucket. Each text is first compared with one text of each of its buckets, which
connects most near copies however many there are. Where a bucket still holds texts
that are not connected, each of them then meets all others there, so whether two
texts are found never depends on a third. Large buckets are dealt into blocks.

This first comparison is judged step by step on more and more signature values.
A pair is dropped once the chance that its similarity reaches the threshold,
given the matches so far, falls below a tolerance. Texts that belong together by
then are compared again, each with each, on their exact sets.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.llm.texts import ASCII_SPACE, bounded_broadcast, mixed, saved, slices, split, windows
from starloom.operators.components import connected_components
from starloom.session import ensure_checkpoint_dir
from starloom.sources.tables import TableSet

WORDS = 5
THRESHOLD = 0.8
#: At the threshold, a pair shares none of the bands with probability (1 - 0.8 ** 6) ** 40 = 5e-6.
BANDS, ROWS = 40, 6
#: Signature values compared per step, and the chance below which a pair is dropped.
STEP, TOLERANCE = 40, 1e-6
BROADCAST_IDS = 4_000_000
#: Texts in a part of a group that is compared in blocks: about the first number, and never many more than the second.
PART_TEXTS = 100, 1000
#: Shingles in such a part, about.
PART_SHINGLES = 2_000_000

_SEEDS = np.random.default_rng(23).integers(1 << 62, size=(2, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle, one without words has none."""
    words = split(texts, ASCII_SPACE)
    hashes, at = windows(words, WORDS)
    owner = words.text_of[at]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        short = mixed(np.cumsum(own * np.uint64(3) + mixed(own[::-1]))[-1:]) if a == b and len(own) else hashes[:0]
        out.append(np.unique(hashes[a:b]) if b > a else short)
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    best = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at:at + 2048, None] * _SEEDS[0] + _SEEDS[1]
        np.minimum(best, part.min(0), out=best)
    return mixed(best)


def digest(shingles: np.ndarray) -> int:
    """One number that stands for a set of shingles; 0 for none."""
    return int(mixed(np.cumsum(mixed(shingles))[-1:] + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else 0


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, a ``digest`` of its shingles, its ``bands`` and the 16-bit ``signature`` values."""
    def run(batches):
        odd = np.arange(1, 2 * ROWS, 2, dtype=np.uint64)
        for batch in batches:
            for part, texts in slices(batch):
                rows, seen = [], {}
                for shingles in shingle_sets(texts):
                    key = shingles.tobytes()
                    if key not in seen:
                        values = signature(shingles)
                        bands = mixed((values.reshape(BANDS, ROWS) * odd).sum(1) + np.arange(BANDS, dtype=np.uint64))
                        seen[key] = digest(shingles), bands.view(np.int64), values.astype(np.uint16).tobytes()
                    rows.append(seen[key])
                digests, bands, values = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(digests, pa.int64()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(values, pa.binary())],
                    names=["doc_id", "digest", "bands", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, digest long, bands array<long>, signature binary")


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values out of ``compared`` that keep a pair alive.

    With every similarity equally likely beforehand, the chance of reaching the
    threshold is that of at most as many successes in ``compared + 1`` trials.
    """
    chance = 0.0
    for matches in range(compared + 1):
        n = compared + 1
        chance += comb(n, matches) * threshold ** matches * (1 - threshold) ** (n - matches)
        if chance >= tolerance:
            return matches
    return compared


def spanning_links(n: int, alike) -> np.ndarray:
    """For each of ``n`` texts one that it is linked to, or itself; together they connect all that are connected.

    ``alike(i, others)`` selects those of ``others`` that are similar to ``i``.
    """
    parent, left = np.arange(n), np.ones(n, bool)
    for start in range(n):
        queue = [start] if left[start] else []
        left[start] = False
        while queue:
            i, others = queue.pop(), np.flatnonzero(left)
            if not len(others):
                return parent
            new = alike(i, others)
            left[new], parent[new] = False, i
            queue.extend(new)
    return parent


def dealt(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` (of a ``group`` and a ``node``) in blocks ``low``, ``high`` in which every two of a group meet.

    ``groups`` has the number of ``parts`` each group is dealt into; a block holds two parts, or one alone.
    """
    part = F.pmod(F.xxhash64("node", F.lit("part")), "parts").cast("int")
    return (rows.join(groups, "group").withColumn("part", part)
            .withColumn("_beside", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "_beside"), "high": F.greatest("part", "_beside")})
            .drop("parts", "_beside"))


def parts(n) -> Column:
    """Parts for a group of ``n`` texts: small ones that share out the work, few enough not to repeat texts too often."""
    return F.greatest(F.least(F.ceil(n / PART_TEXTS[0]), F.lit(8)), F.ceil(n / PART_TEXTS[1])).cast("int")


def surviving(a: np.ndarray, b: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """The rows in which two tables of signatures agree often enough at every step."""
    rows, matches = np.arange(len(b)), np.zeros(len(b), np.int64)
    for end, enough in least.items():
        matches += (a[rows, end - STEP:end] == b[rows, end - STEP:end]).sum(1)
        rows, matches = rows[matches >= enough], matches[matches >= enough]
    return rows


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _links_to_hubs(rows: DataFrame, signatures: DataFrame, least: dict[int, int]) -> DataFrame:
    """Links of texts to the first text of each bucket they are in, where the signatures allow it."""
    def run(batches):
        for batch in batches:
            if len(batch):
                kept = pa.array(surviving(_signatures(batch.column(2)), _signatures(batch.column(3)), least))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(kept), batch.column(1).take(kept)], names=["a", "b"])

    hubs = saved(rows.groupBy("group").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                 .where("hub < last").drop("last"), "bucket-hubs")
    pairs = rows.join(hubs, "group").where("node <> hub").select("node", "hub").distinct()
    return (pairs.join(signatures, "node").withColumnRenamed("signature", "own")
            .join(signatures.withColumnRenamed("node", "hub"), "hub").select("node", "hub", "own", "signature")
            .mapInArrow(run, "a long, b long"))


def _open_blocks(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Lists of texts that share a bucket and are not all connected yet.

    The texts connected with a bucket's first one are many, if its texts are near copies, and the others few. Each other
    text meets all texts of the bucket; those already connected need not meet each other.
    """
    rows = rows.join(classes, "node", "left").select("group", "node", F.coalesce("component", "node").alias("component"))
    other = F.col("component") != F.col("main")
    main = rows.groupBy("group").agg(F.min(F.struct("node", "component"))["component"].alias("main"),
                                     F.min("component").alias("low"), F.max("component").alias("high"))
    rows = saved(rows.join(main.where("low < high").select("group", "main"), "group").select(
        "group", "node", other.alias("other")), "open-buckets")
    blocks_of = lambda n: F.ceil(n / PART_TEXTS[1]).cast("int")
    parts_ = saved(rows.groupBy("group").agg(blocks_of(F.count_if(~F.col("other"))).alias("mains"),
                                             blocks_of(F.count_if("other")).alias("parts")), "open-parts")
    others = dealt(rows.where("other").select("group", "node"), parts_.select("group", "parts")).select(
        "group", F.lit(True).alias("among"), "low", "high", "node")
    mine, theirs = F.when(F.col("other"), F.col("parts")).otherwise(F.col("mains")), F.when(
        F.col("other"), F.col("mains")).otherwise(F.col("parts"))
    beside = (rows.join(parts_, "group").withColumns({"mine": F.pmod(F.xxhash64("node", F.lit("part")), mine).cast("int"),
                                                      "theirs": F.explode(F.sequence(F.lit(0), theirs - 1))})
              .select("group", F.lit(False).alias("among"), F.when(F.col("other"), F.col("theirs")).otherwise(F.col("mine")).alias("low"),
                      F.when(F.col("other"), F.col("mine")).otherwise(F.col("theirs")).alias("high"), "node"))
    return others.unionAll(beside).groupBy("group", "among", "low", "high").agg(
        F.array_sort(F.collect_list("node")).alias("nodes")).where(F.size("nodes") > 1).select("nodes").distinct()


def likely_links(texts: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links (``a``, ``b``) that connect all texts whose signatures are alike enough in a common bucket."""
    least = {end: least_matches(end, threshold, tolerance) for end in range(STEP, BANDS * ROWS + 1, STEP)}

    def run(batches):
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                nodes, values = members.values.field("node").to_numpy(), _signatures(members.values.field("signature"))
                parent = spanning_links(len(nodes), lambda i, others: others[surviving(
                    np.broadcast_to(values[i], (len(others), values.shape[1])), values[others], least)])
                linked = np.flatnonzero(parent != np.arange(len(nodes)))
                a.append(nodes[linked])
                b.append(nodes[parent[linked]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], names=["a", "b"])

    rows = texts.select(F.col("digest").alias("node"), F.explode("bands").alias("group"))
    signatures = texts.select(F.col("digest").alias("node"), "signature")
    first = saved(_links_to_hubs(rows, signatures, least), "links-to-hubs")
    # Similar texts share many buckets; those with the same texts are compared once.
    blocks = _open_blocks(rows, saved(connected_components(first, "a", "b"), "hub-classes"))
    members = saved(blocks.select(F.xxhash64("nodes").alias("block"), F.explode("nodes").alias("node")), "shared-buckets")
    return first.unionAll(members.join(signatures, "node").groupBy("block")
                          .agg(F.collect_list(F.struct("node", "signature")).alias("members")).select("members")
                          .mapInArrow(run, "a long, b long")).distinct()


def common(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each two of the sets have in common."""
    values, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = n > 1
    shared = often[column]
    owner, column = owner[shared], (np.cumsum(often) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float64)
    for at in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((len(sets), min(4096, int(often.sum()) - at)), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        both += has @ has.T
    return both


def verified(classes: DataFrame, texts: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Compare each two texts of a class exactly.

    A row has a text ``a``, one ``b`` it is linked to (or itself), which together connect all that are connected, and
    the number of documents ``similar`` to it in its block; each two texts count in one block only.
    """
    def sets(batches):
        for batch in batches:
            for part, column in slices(batch):
                found = shingle_sets(column)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([digest(s) for s in found], pa.int64()),
                     pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], names=["node", "shingles"])

    def run(batches):
        for batch in batches:
            out = []
            for members in batch.column(0):
                nodes, first = np.unique(members.values.field("node").to_numpy(), return_index=True)
                part = members.values.field("part").to_numpy()[first]
                shingles = members.values.field("shingles")
                shingles = [shingles[int(i)].values.to_numpy() for i in first]
                size, both = np.array([len(s) for s in shingles]), common(shingles)
                alike = both >= threshold * (size[:, None] + size - both)
                # Texts of one part meet in a block of their own.
                alike &= (part[:, None] != part) if part.min() < part.max() else ~np.eye(len(part), dtype=bool)
                parent = spanning_links(len(nodes), lambda i, others: others[alike[i, others]])
                similar = alike @ members.values.field("copies").to_numpy()[first]
                linked = np.flatnonzero(similar)
                out.append((nodes[linked], nodes[parent[linked]], similar[linked]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)],
                                                 names=["a", "b", "similar"])

    wanted = texts.join(classes, F.col("digest") == F.col("node")).select("doc_id")
    whole = docs.select("doc_id", "text").join(bounded_broadcast(wanted, BROADCAST_IDS), "doc_id", "left_semi")
    # Texts that only stand in documents without an id cannot be selected by it.
    whole = whole.select("text").unionByName(docs.where("doc_id is null").select("text").distinct())
    found = saved(whole.mapInArrow(sets, "node long, shingles array<long>"), "shingle-sets")
    known = texts.select(F.col("digest").alias("node"), "copies").join(classes.withColumnRenamed("component", "group"), "node")
    rows = found.join(known, "node")
    groups = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("shingles")).alias("size")).select(
        "group", F.greatest(parts(F.col("n")), F.ceil(F.col("size") / PART_SHINGLES).cast("int")).alias("parts"))
    return (dealt(rows, groups).groupBy("group", "low", "high")
            .agg(F.collect_list(F.struct("node", "part", "copies", "shingles")).alias("members")).select("members")
            .where(F.size("members") > 1).mapInArrow(run, "a long, b long, similar long"))


def _classified(docs: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """The columns of ``similar_documents``, each text's ``digest``, and whether its class is ``nameless``: without any id."""
    ensure_checkpoint_dir(docs.sparkSession)
    everyone = saved(sketches(docs), "sketches")
    texts = saved(everyone.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("bands", "signature")).alias("sketch"),
        F.count(F.lit(1)).alias("copies")).select("digest", "copies", "doc_id", "sketch.*"), "distinct-texts")

    likely = saved(likely_links(texts, threshold, tolerance), "likely-links")
    links = saved(verified(saved(connected_components(likely, "a", "b"), "likely-classes"), texts, docs, threshold), "links")
    classes = saved(connected_components(links, "a", "b"), "components")

    linked = links.groupBy(F.col("a").alias("of")).agg(F.sum("similar").alias("similar"))
    texts = (texts.select("digest", "copies", "doc_id")
             .join(classes, F.col("digest") == F.col("node"), "left").join(linked, F.col("digest") == F.col("of"), "left")
             .select("digest", F.coalesce("component", "digest").alias("component"), "copies", "doc_id",
                     (F.col("copies") - 1 + F.coalesce("similar", F.lit(0))).alias("links")))
    sizes = texts.groupBy("component").agg(F.coalesce(F.min("doc_id"), "component").alias("class_id"),
                                             F.min("doc_id").isNull().alias("nameless"),
                                             F.sum("copies").alias("class_size"))
    return everyone.select("doc_id", "digest").join(
        texts.drop("doc_id").join(sizes, "component"), "digest")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """Every document's ``class_id`` (the least ``doc_id`` it is linked to, directly or through others),
    its class's ``class_size`` and its number of ``links``.

    Links are the copies of a document and all documents with similar texts.
    NULL, empty and blank texts have no shingles and count as copies of each other.
    A class in which no document has an id gets a number made from one of its texts.
    """
    return _classified(docs, threshold, tolerance).select("doc_id", "class_id", "class_size", "links")


def _with_digest(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([digest(s) for s in shingle_sets(texts)], pa.int64())],
                    names=[*part.schema.names, "_digest"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("_digest", LongType())]))


def one_per_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with only one document, the one with the least id, of each class of similar ones.

    Of a class in which no document has an id, any one stays.
    """
    spare = _classified(docs, threshold, TOLERANCE).where("doc_id is null or doc_id <> class_id").select(
        "doc_id", "digest", "class_id", "nameless")
    spare = saved(spare, "similar-documents")
    named = docs.where("doc_id is not null").join(bounded_broadcast(
        spare.where("doc_id is not null").select("doc_id"), BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)
    classes = spare.where("doc_id is null and nameless").select(
        F.col("digest").alias("_digest"), F.col("class_id").alias("_class")).distinct()
    nameless = _with_digest(docs.where("doc_id is null")).join(bounded_broadcast(classes, BROADCAST_IDS), "_digest")
    return named.unionByName(nameless.dropDuplicates(["_class"]).select(*docs.columns))


def ngram_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return similar_documents(TableSet(spark, tables_dir)["documents"])
