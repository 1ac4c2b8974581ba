"""Recovered paragraph digests against plain set differences."""

import random

from pyspark.sql import functions as F

from starloom.llm.fingerprints import as_text, differences, likeness, paragraphs, table


def compared(spark, pairs):
    docs = spark.createDataFrame(pairs, "a string, b string").repartition(4)
    docs = docs.select("a", "b", paragraphs(F.col("a")).alias("x"), paragraphs(F.col("b")).alias("y"))
    docs = docs.withColumns({"tx": table(F.col("x")), "ty": table(F.col("y"))})
    args = [F.col(c) for c in ("x", "y", "tx", "ty")]
    return docs.select("a", "b", "x", "y", differences(*args).alias("found"), likeness(*args).alias("likeness"),
                       as_text(F.col("tx")).alias("fa"), as_text(F.col("ty")).alias("fb")).collect()


def test_recovers_exactly_the_differing_paragraphs(spark):
    pick, pairs = random.Random(4), []
    for _ in range(300):
        both, a, b = ([f"Paragraph {pick.random()}." for _ in range(pick.choice(size))]
                      for size in ([0, 5, 60], [0, 1, 3, 9, 40], [0, 1, 2, 12, 300]))
        pairs.append(("\n".join(both + a), " ".join(b + both)))
    for row in compared(spark, pairs):
        x, y = set(row.x), set(row.y)
        assert sorted((d.digest, d.n) for d in row.found) == sorted([(d, 1) for d in x - y] + [(d, -1) for d in y - x])
        if x or y:
            assert abs(row.likeness - 2 * len(x & y) / (len(x) + len(y))) < 1e-12


def test_odd_texts(spark):
    rows = compared(spark, [(None, ""), (" \n ", None), ("one", "one"), ("one\none", "one"), ("one", None), ("é. ü!", "ü!\né.")])
    assert {(r.a, r.b): r.likeness for r in rows} == {
        (None, ""): 1, (" \n ", None): 1, ("one", "one"): 1, ("one\none", "one"): 1, ("one", None): 0, ("é. ü!", "ü!\né."): 1}
    assert all((r.fa == r.fb) == (r.likeness == 1) for r in rows)
