"""Divergence of sources against sums over every term and every two sources."""

import numpy as np
import pytest

from starloom.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence, source_divergence_job, tree_changes
from tests.compare import duck

SCHEMA = "doc_id long, text string, lang string, source string, number int, value double"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_result_equals_sums_over_all_terms(spark, request, folder):
    tables = request.getfixturevalue(folder)
    columns, expected = duck(tables, SOURCE_DIVERGENCE_SQL, {"documents": f"{tables}/documents.parquet"})
    found = source_divergence_job(spark, tables)
    assert found.columns == columns
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_shared_paths_count_for_all_their_terms():
    unused, rng = np.array([3, 5, 2, 4]), np.random.default_rng(5)
    rows = np.where(rng.random((60, 4)) < 0.5, unused, unused + rng.integers(1, 3, (60, 4)))
    rows, terms = np.unique(rows, axis=0, return_counts=True)
    excess = lambda p, q: (p - q) ** 2 // q
    expected = np.zeros((4, 4), int)
    for row, n in zip(rows, terms):
        for g in range(4):
            for h in set(range(4)) - {g}:
                p, q, no, none = row[g], row[h], unused[g], unused[h]
                expected[g, h] += n * (excess(p, q) - excess(p, none) - excess(no, q) + excess(no, none))
    assert (tree_changes(rows, unused, terms) == expected).all()


def test_odd_rows(spark):
    odd = [(1, None, "en", "a"), (2, "", None, None), (3, "12 34", "en", "b"), (None, "Ab ab", "en", "a"),
           (4, "AB", "en", "c"), (4, "ab x", "en", "c"), (5, "é É", "", "b"), (5, "é É", "", "b"), (6, "é", None, None)]
    rows = source_divergence(spark.createDataFrame([(*r, 1, 0.5) for r in odd], SCHEMA)).collect()
    terms = {(r.lang, r.source, r.item) for r in rows if r.part == "term"}
    assert terms == set()  # in each language only one term stands in three documents, so all shares are equal
    assert sorted((r.lang, r.source, r.item, r.value) for r in rows) == [
        ("", "", "b", 0), ("", "b", "", 0), ("en", "a", "b", 0), ("en", "a", "c", 0), ("en", "b", "a", 0),
        ("en", "b", "c", 0), ("en", "c", "a", 0), ("en", "c", "b", 0)]
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
