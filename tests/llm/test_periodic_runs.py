"""Periodic runs against a search over every period, on small texts made up here."""

import random

import numpy as np

from starloom.llm.periodic_runs import block_names, collapse_runs, tile_runs, with_runs, z_function


def all_runs(words):
    """(start, length, smallest period) of every run, by comparing the words for each period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                end, first = i + period, start
                start = None
                if end - first >= max(24, 3 * period):
                    found.setdefault((first, end - first), period)
    return sorted((*place, period) for place, period in found.items())


def left(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(seed):
    """Words with a few loops of any period, some inside others."""
    pick = random.Random(seed)
    words = [pick.choice("abc") if seed % 3 else str(pick.random()) for _ in range(pick.choice([5, 30, 200, 3000]))]
    for _ in range(pick.randint(0, 3)):
        at = pick.randrange(len(words))
        period, times = pick.choice([1, 2, 7, 15, 16, 17, 64, 300, 700]), pick.randint(2, 6)
        words[at:at] = (words[at:at + period] * times)[:pick.randint(1, period * times)]
    return words


def test_runs_equal_a_search_over_all_periods(spark):
    texts = {i: made_up(i) for i in range(150)} | {200: ["x"] * 9000, 201: (["x"] * 900 + ["y"]) * 7, 202: list("ab" * 11) + ["a"]}
    rows = [(i, "\n ".join(words), i, None) for i, words in texts.items()] + [(7, " ".join(texts[7]), 0, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, runs string").repartition(5)
    found = collapse_runs(with_runs(docs)).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = all_runs(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == expected, row.doc_id
        assert row.text == left(texts[row.doc_id], expected)
    assert sum(len(r.runs) > 0 for r in found) > 60


def test_z_function():
    words = np.array([1, 2, 1, 2, 1, 3, 1, 2, 1, 2])
    names = block_names(words)
    a, b = np.array([0, 0, 0, 5]), np.array([2, 6, 5, 9])
    assert z_function(names, a, b, 1).tolist() == [3, 4, 0, 0]
    assert z_function(names, a + 1, b + 1, -1).tolist() == [1, 1, 0, 0]
    assert tile_runs(np.array([4, 5] * 20), 8).tolist() == [[0, 40, 2]]


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    rows = spark.createDataFrame([(1, None, "en"), (None, "", None), (None, "a " * 30, None), (2, " \n", "en")], schema)
    found = {(r.doc_id, r.text): [tuple(x) for x in r.runs] for r in collapse_runs(with_runs(rows)).collect()}
    assert found == {(1, ""): [], (None, ""): [], (None, "a"): [(0, 30, 1)], (2, ""): []}
    assert with_runs(spark.createDataFrame([], schema)).count() == 0


def test_texts_without_runs_are_not_moved(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    texts = [" ".join(made_up(0)[:5]) + f" {i}" for i in range(60)] + ["x " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = with_runs(docs).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [(r.doc_id, len(r.runs)) for r in found] == [(i, int(i == 60)) for i in range(61)]
