"""Sales kept by feed line: corrections, repeats and the order of merges, on lines made up here."""

import datetime as dt

from starloom.plans.line_facts import merge_lines
from starloom.schema import SALES_BY_LINE


def lines(spark, *rows):
    """Resolved lines with a file, line number, landing hour and quantity."""
    values = [(None, 1, None, None, None, None, None, q, None, None, None, f, n, dt.datetime(2026, 1, 1, hour))
              for f, n, hour, q in rows]
    return spark.createDataFrame(values, SALES_BY_LINE.schema)


def quantities(sales):
    return {(r.SourceFile, r.LineNo): r.QuantitySold for r in sales.collect()}


def test_lines_sent_again_correct_their_sale_under_its_id(spark):
    none = lines(spark)
    first = merge_lines(none, lines(spark, ("a", 1, 1, 5), ("a", 2, 1, 5), ("a", 2, 1, 5))).checkpoint()
    again = merge_lines(first, lines(spark, ("a", 1, 3, 7), ("a", 2, 0, 9), ("b", 1, 2, 1))).checkpoint()
    assert quantities(again) == {("a", 1): 7, ("a", 2): 5, ("b", 1): 1}
    ids = [{(r.SourceFile, r.LineNo): r.SalesID for r in sales.collect()} for sales in (first, again)]
    assert ids[0].items() <= ids[1].items() and sorted(ids[1].values()) == [1, 2, 3]


def test_merges_in_any_order_and_again_give_the_same_sales(spark):
    old, new = lines(spark, ("a", 1, 1, 5), ("a", 2, 4, 6)), lines(spark, ("a", 1, 2, 8), ("a", 2, 3, 9))
    one = merge_lines(merge_lines(lines(spark), old), new)
    other = merge_lines(merge_lines(merge_lines(lines(spark), new), old), new)
    assert quantities(one) == quantities(other) == {("a", 1): 8, ("a", 2): 6}
