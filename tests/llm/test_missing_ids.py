"""Copies without an id, or with the same one, neither hide repeats nor get lost; all texts are made up."""

from starloom.llm import decontaminate, line_dedup, passages


def line(name, n=30):
    return " ".join(f"{name}{i}" for i in range(n))


def test_repeated_lines_are_found_beside_a_copy_without_an_id(spark):
    rows = [(None, f"{line('a')}\nx"), (3, f"{line('a')}\nthree"), (5, f"{line('a')}\nfive"), (None, "alone"), (None, None)]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == [
        (0, ""), (0, "alone"), (0, "x"), (3, rows[1][1]), (5, "five")]


def test_repeated_passages_are_found_beside_a_copy_without_an_id(spark):
    rows = [(None, f"{line('a', 60)} x"), (3, f"{line('a', 60)} three"), (5, f"{line('a', 60)} five")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.source_id, r.start, r.words) for r in found) == [(0, 3, 0, 60), (5, 3, 0, 60)]


def test_block_size_changes_no_row_of_the_benchmark_scan(spark):
    docs = spark.createDataFrame([(1, line("a")), (1, line("b")), (None, line("a") + " " + line("b")), (None, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([("i", line("a", 12)), ("k", line("b", 15)), ("l", line("a", 15))], "item_id string, text string")
    whole, blocks = (sorted(map(str, decontaminate.scan(docs, benchmark, block_bytes=size).collect())) for size in (1 << 20, 1))
    assert len(whole) == 4 and whole == blocks
