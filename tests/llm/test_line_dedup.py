"""Repeated runs of short lines that also repeat in other company, on texts made up here."""

from starloom.llm import line_dedup


def test_a_run_is_found_though_its_parts_stand_earlier_elsewhere(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(10)) for name in "abc")
    texts = {1: f"{a}\n{b}\none", 2: f"two\n{b}\n{c}", 5: f"{a}\n{b}\n{c}\nfive", 9: f"nine\n{a}\n{b}\n{c}\nend"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()} == texts | {9: "nine\nend"}


def test_the_last_line_of_a_run_is_found_though_the_rest_stands_earlier(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 20), ("b", 5), ("c", 3)))
    texts = {1: f"{a}\n{b}\none", 5: f"five\n{a}\n{b}\n{c}", 9: f"{a}\n{b}\n{c}\nend"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()} == {
        1: texts[1], 5: f"five\n{c}", 9: "end"}
