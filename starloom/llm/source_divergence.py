"""Source divergence audit: how differently the sources of a language use its words.

Each term's counts become one row: the sources that use it, in a fixed order,
with their counts. Many rows are alike or begin alike, so the rows of a language
form a frequent-pattern tree. Sorted rows list that tree depth first: a node is
a stretch of rows that agree up to one source, and its multiplicity is the
number of terms in that stretch.

The divergence of two sources is first summed as if neither used any term. The
tree then supplies what each pair of counts changes in that sum, once for each
node and ancestor, however many terms share the path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.texts import bounded_broadcast, saved, slices, split
from starloom.sources.tables import TableSet

#: Everything in ASCII but letters separates terms; only A-Z are lower-cased.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Documents of a language that a term must stand in to be compared.
LEAST_DOCUMENTS = 3
#: Shares are whole numbers out of about this many, so that all sums are exact.
SCALE = 1_000_000_000
#: Terms reported for each source.
TOP_TERMS = 200
#: Parts of a source's terms that are ranked by themselves first.
TERM_PARTS = 64
#: Counts of a table that are compared at once.
BLOCK_COUNTS = 1 << 20
BROADCAST_SOURCES = 1_000_000

#: The same result, summed over every term for every two sources.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS in_lang FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
uses AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
counts AS (SELECT lang, source, term, in_lang, coalesce(n, 0) AS n
           FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)),
shares AS (
  SELECT *, 1 + 1000000000::HUGEINT * (n + 1)
              // (sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p,
            1 + 1000000000::HUGEINT * (in_lang + 1)
              // (sum(n) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang, source)) AS usual
  FROM counts),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  WHERE x.term IS NULL OR y.term IS NOT NULL GROUP BY ALL),
every AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, (p - usual) * (p - usual) // usual FROM shares WHERE n > 0 AND p > usual)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM every QUALIFY part = 'pair' OR rank <= 200
"""


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, how often it stands there (``n``) and in how many ``documents``."""
    def run(batches):
        for batch in batches:
            for part, texts in slices(batch):
                words = split(texts, SEPARATORS, LOWER)
                if len(words.starts):
                    yield _counted(part, words)

    return (docs.select("lang", "source", "text")
            .mapInArrow(run, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def _counted(part: pa.RecordBatch, words) -> pa.RecordBatch:
    """Each term of some texts once for each language and source."""
    # One array holds the terms and, between them, what separates them.
    edges = np.append(np.stack([words.starts, words.ends], 1).ravel(), words.ends[-1]).astype(np.int64)
    both = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(words.data))
    terms = both.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
    size = len(terms.dictionary)
    lang, source = (part.column(i).dictionary_encode() for i in range(2))
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()

    in_text, n = np.unique(words.text_of * size + terms.indices.to_numpy(), return_counts=True)
    keys, place = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
    group, term = keys // size, keys % size
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(group // len(source.dictionary))),
         source.dictionary.take(pa.array(group % len(source.dictionary))),
         terms.dictionary.take(pa.array(term)).cast(pa.string()),
         pa.array(np.bincount(place, n).astype(np.int64)), pa.array(np.bincount(place))],
        names=["lang", "source", "term", "n", "documents"])


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a source, from 1; decimals keep large counts exact."""
    whole = lambda x: x.cast("decimal(20,0)")
    return 1 + F.floor(F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * whole(count + 1), whole(total + terms)))


def excess(p: Column, q: Column) -> Column:
    """How far share ``p`` lies from ``q``, measured against ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def tree_changes(shares: np.ndarray, unused: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """What pairs of used terms change in the divergence of each source (row) from each other one (column).

    ``shares`` has a row of shares for each distinct combination, in sorted order, ``unused`` the share of a term that
    a source lacks, and ``terms`` how many terms have the combination.
    """
    changes = np.zeros((len(unused), len(unused)), np.int64)
    differs = np.ones(shares.shape, bool)
    differs[1:] = np.logical_or.accumulate(shares[1:] != shares[:-1], axis=1)
    for h in range(1, len(unused)):
        nodes = np.flatnonzero(differs[:, h])
        many = np.add.reduceat(terms, nodes)
        used = shares[nodes, h] != unused[h]
        nodes, many = nodes[used], many[used, None]
        own, above, no, none = shares[nodes, h][:, None], shares[nodes, :h], unused[h], unused[:h]
        # An ancestor that lacks the term has its unused share, which changes nothing.
        changes[:h, h] = (many * (_excess(above, own) - _excess(above, no) - _excess(none, own) + _excess(none, no))).sum(0)
        changes[h, :h] = (many * (_excess(own, above) - _excess(no, above) - _excess(own, none) + _excess(no, none))).sum(0)
    return changes


def _tree_rows(batches):
    """``tree_changes`` of sorted rows (``lang``, ``uses``, ``terms``), as rows for each pair of source numbers."""
    for batch in batches:
        lang = batch.column(0).dictionary_encode()
        uses, terms = batch.column(1), batch.column(2).to_numpy()
        offsets = uses.offsets.to_numpy() - uses.offsets[0].as_py()
        number, share_, unused = (uses.flatten().field(k).to_numpy() for k in range(3))
        codes = lang.indices.to_numpy()
        start, most = 0, max(1, BLOCK_COUNTS // max(1, len(np.unique(number))))
        while start < len(batch):
            stop = min(start + most, start + int(np.argmax(np.append(codes[start:] != codes[start], True))))
            a, b = offsets[start], offsets[stop]
            columns, first, place = np.unique(number[a:b], return_index=True, return_inverse=True)
            none = unused[a:b][first]
            table = np.tile(none, (stop - start, 1))
            table[np.repeat(np.arange(stop - start), np.diff(offsets[start:stop + 1])), place] = share_[a:b]
            changes = tree_changes(table, none, terms[start:stop])
            source, other = np.nonzero(changes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.dictionary[int(codes[start])].as_py()] * len(source), pa.string()),
                 pa.array(columns[source]), pa.array(columns[other]), pa.array(changes[source, other])],
                names=["lang", "number", "other", "value"])
            start = stop


def _used_terms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sources of each language, and every kept term of each source, with their shares."""
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_term = (term_counts(docs).groupBy("lang", "term")
               .agg(F.sum("documents").alias("documents"), F.sum("n").alias("in_lang"),
                    F.collect_list(F.struct("source", "n")).alias("uses"))
               .where(F.col("documents") >= LEAST_DOCUMENTS))
    counts = saved(by_term.select("lang", "term", "in_lang", F.inline("uses")), "term-counts")

    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = counts.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    of_lang, zero = Window.partitionBy("lang"), F.lit(0).cast("long")
    sources = (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(kept, "lang", "left")
               .select("lang", "source", F.coalesce("total", zero).alias("total"), F.coalesce("terms", zero).alias("terms"))
               # Sources with many terms come first, so that more rows begin alike.
               .withColumns({"number": F.row_number().over(of_lang.orderBy(F.desc("total"), "source")),
                             "lang_total": F.sum("total").over(of_lang)})
               .withColumn("unused", F.when(F.col("terms") > 0, share(zero, F.col("total"), F.col("terms")))))
    sources = saved(sources, "sources")
    terms = counts.join(bounded_broadcast(sources, BROADCAST_SOURCES), ["lang", "source"]).select(
        "lang", "source", "term", "number", "unused", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("usual"))
    return sources, saved(terms, "term-shares")


def _source_pairs(sources: DataFrame, terms: DataFrame) -> DataFrame:
    """The divergence of each source from each other one of its language."""
    rows = (terms.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "share", "unused"))).alias("uses"))
            .groupBy("lang", "uses").agg(F.count(F.lit(1)).alias("terms")))
    tree = saved(rows, "term-rows").orderBy("lang", "uses").mapInArrow(
        _tree_rows, "lang string, number int, other int, value long")

    others = bounded_broadcast(sources.select("lang", F.col("number").alias("other"), F.col("unused").alias("_theirs")),
                               BROADCAST_SOURCES)
    beside = lambda rows: rows.join(others, "lang").where("number <> other")
    mine, theirs, used, n = F.col("unused"), F.col("_theirs"), F.col("share"), F.col("n")
    none = beside(sources).select("lang", "number", "other",
                                  F.coalesce(F.col("terms") * excess(mine, theirs), F.lit(0)).alias("value"))
    single = beside(terms.groupBy("lang", "number", "unused", "share").agg(F.count(F.lit(1)).alias("n")))
    single = single.select("lang", F.inline(F.array(
        F.struct("number", "other", (n * (excess(used, theirs) - excess(mine, theirs))).alias("value")),
        F.struct(F.col("other").alias("number"), F.col("number").alias("other"),
                 (n * (excess(theirs, used) - excess(theirs, mine))).alias("value")))))
    return none.unionAll(single).unionAll(tree).groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))


def _top_terms(terms: DataFrame, most: int) -> DataFrame:
    """The terms that each source uses most beyond what is usual in its language, ranked."""
    rows = terms.where("share > usual").select(
        "lang", "source", F.col("term").alias("item"), excess(F.col("share"), F.col("usual")).alias("value"),
        F.pmod(F.xxhash64("term"), F.lit(TERM_PARTS)).alias("_part"))
    order = [F.desc("value"), "item"]
    # A source may hold a third of all terms: its parts are ranked first, and only their highest terms meet.
    in_part = F.row_number().over(Window.partitionBy("lang", "source", "_part").orderBy(*order))
    rows = rows.withColumn("_rank", in_part).where(F.col("_rank") <= most).drop("_rank", "_part")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= most)


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    Rows of ``part`` 'pair' give each ``source`` every other source of its ``lang`` as ``item``, with the divergence as
    ``value``; rows of ``part`` 'term' its ``top_terms`` most overused terms. ``rank`` counts from the highest value,
    equal values by ``item``. A missing text, language or source counts as ''. A language without a term in
    ``LEAST_DOCUMENTS`` documents has pairs of divergence 0. An empty table gives no rows.
    """
    sources, terms = _used_terms(docs)
    names = bounded_broadcast(sources.select("lang", "number", "source"), BROADCAST_SOURCES)
    pairs = (_source_pairs(sources, terms).join(names, ["lang", "number"])
             .join(names.select("lang", F.col("number").alias("other"), F.col("source").alias("item")), ["lang", "other"])
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).unionAll(_top_terms(terms, top_terms).select(*columns("term")))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the documents differ in their use of words."""
    return source_divergence(TableSet(spark, tables_dir)["documents"])
