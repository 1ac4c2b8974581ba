"""Document fingerprints that tell which paragraphs two versions differ in.

A text's paragraphs become 64-bit digests, and each digest is added to three
cells of a small table, an invertible Bloom lookup table. A cell holds a count
and two exclusive-or sums. Subtracting the tables of two versions cancels every
paragraph they share. A cell left with a single digest gives it away; taking that
out of its other cells frees further ones, until all differing paragraphs are
recovered.

A small table recovers few differences. Where it fails, the digests are spread
over eight new tables by more of their bits, and so on for each that fails again,
until everything is recovered. Close versions need their fingerprints only.

Everything is a column expression; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits that choose a cell; a table has three parts of so many cells, and a digest lies in one cell of each.
CELL_BITS = 3
CELLS = 1 << CELL_BITS
#: Passes over a table; each takes out all digests that stand alone.
PASSES = 6
#: Bits that spread the digests of a failed table over new ones, and how often that is done at most. By then all bits
#: but those of the cells were used, so that no two digests are left together.
SPLIT_BITS, LEVELS = 3, 19
PARTS = 1 << SPLIT_BITS
#: Paragraphs end with a line; long ones also with a sentence.
PARAGRAPH_END = r"\n|(?<=[.!?])\s"

_FOUND = "array<struct<digest: bigint, n: int>>"
_PAIRS = "array<struct<a: array<bigint>, b: array<bigint>>>"


def paragraphs(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; none for a NULL or blank text."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: F.trim(p) != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _cells() -> Column:
    """Each cell's place: the bits of a digest that decide on it, and the value they must have there."""
    return F.array(*(F.struct(F.lit((CELLS - 1) << CELL_BITS * part).cast("long").alias("bits"),
                              F.lit(i << CELL_BITS * part).cast("long").alias("value"))
                     for part in range(3) for i in range(CELLS)))


def table(digests: Column) -> Column:
    """The cells of a table with these digests: their number ``n``, and the sums ``digest`` and ``check``."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("digest"), F.lit(0).alias("check"))
    return F.transform(_cells(), lambda cell: F.aggregate(
        F.filter(digests, lambda d: d.bitwiseAND(cell["bits"]) == cell["value"]), empty, lambda c, d: _changed(c, d, F.lit(1))))


def _changed(cell: Column, digest: Column, n: Column) -> Column:
    return F.struct((cell["n"] + n).alias("n"), cell["digest"].bitwiseXOR(digest).alias("digest"),
                    cell["check"].bitwiseXOR(F.hash(digest)).alias("check"))


def subtract(a: Column, b: Column) -> Column:
    """The table of what only one of two versions holds; counts are negative for the second."""
    return F.zip_with(a, b, lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["digest"].bitwiseXOR(y["digest"]).alias("digest"),
        x["check"].bitwiseXOR(y["check"]).alias("check")))


def peel(cells: Column) -> Column:
    """The digests ``found`` in a table, each with its count ``n``, and the ``cells`` that are left."""
    def without(cells, digests):
        return F.zip_with(cells, _cells(), lambda c, cell: F.aggregate(
            F.filter(digests, lambda d: d["digest"].bitwiseAND(cell["bits"]) == cell["value"]), c,
            lambda x, d: _changed(x, d["digest"], -d["n"])))

    def one_pass(state, _):
        alone = F.array_distinct(F.transform(
            F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.hash(c["digest"]) == c["check"])),
            lambda c: F.struct(c["digest"].alias("digest"), c["n"].alias("n"))))
        return F.transform(F.array(alone), lambda out: F.when(F.size(out) == 0, state).otherwise(F.struct(
            without(state["cells"], out).alias("cells"), F.concat(state["found"], out).alias("found"))))[0]

    start = F.struct(cells.alias("cells"), F.array().cast(_FOUND).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PASSES)), start, one_pass)


def _solved(state: Column) -> Column:
    return F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0) & (c["check"] == 0))


def differences(a: Column, b: Column, a_table: Column, b_table: Column) -> Column:
    """The digests that only one of two versions has, with ``n`` 1 for the first version and -1 for the second.

    Takes the digests of both versions' paragraphs and their tables.
    """
    def spread(pair, level):
        shift = 64 - SPLIT_BITS * level
        place = lambda k: F.call_function("shiftleft", k.cast("long"), shift)
        places = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)),
                             lambda k: F.struct(place(F.lit(PARTS - 1)).alias("bits"), place(k).alias("value")))
        part = lambda digests, own: F.filter(digests, lambda d: d.bitwiseAND(own["bits"]) == own["value"])
        return F.transform(places, lambda own: F.struct(part(pair["a"], own).alias("a"), part(pair["b"], own).alias("b")))

    def tried(pair):
        peeled = F.array(peel(subtract(table(pair["a"]), table(pair["b"]))))
        return F.transform(peeled, lambda s: F.when(_solved(s), F.struct(F.array().cast(_PAIRS).alias("failed"), s["found"].alias("found")))
                           .otherwise(F.struct(F.array(pair).cast(_PAIRS).alias("failed"), F.array().cast(_FOUND).alias("found"))))[0]

    def one_level(state, level):
        pairs = F.flatten(F.transform(state["failed"], lambda p: spread(p, level)))
        return F.when(F.size(state["failed"]) == 0, state).otherwise(F.transform(
            F.array(F.transform(pairs, tried)), lambda all_: F.struct(
                F.flatten(all_["failed"]).alias("failed"),
                F.concat(state["found"], F.flatten(all_["found"])).alias("found")))[0])

    def larger(_):
        start = F.struct(F.array(F.struct(a.alias("a"), b.alias("b"))).cast(_PAIRS).alias("failed"),
                         F.array().cast(_FOUND).alias("found"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), start, one_level)["found"]

    first = F.transform(F.array(peel(subtract(a_table, b_table))), lambda s: F.when(_solved(s), s["found"]).otherwise(larger(s)))
    return first[0]


def likeness(a: Column, b: Column, a_table: Column, b_table: Column) -> Column:
    """The share of both versions' paragraphs that they have in common: 1 for equal texts, 0 for nothing shared."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, F.lit(1.0)).otherwise(1 - F.size(differences(a, b, a_table, b_table)) / both)


def as_text(cells: Column) -> Column:
    """A table as a short string; equal texts have equal strings."""
    wide = lambda x, size: F.lpad(F.hex(x), size, "0")
    low = lambda x: x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
    return F.base64(F.unhex(F.array_join(F.transform(
        cells, lambda c: F.concat(wide(low(c["n"]), 8), wide(c["digest"], 16), wide(low(c["check"]), 8))), "")))
