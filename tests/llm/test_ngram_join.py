"""Similar documents in groups where chance or size could hide a link, on texts made up here."""

from starloom.llm import ngram_join


def text(*stretches):
    """Made-up words: each stretch is a name and a number of words."""
    return " ".join(f"{name}{i}" for name, n in stretches for i in range(n))


def test_similar_texts_meet_among_central_texts_that_resemble_neither(spark):
    family = [(i, text(("core", 1000), (f"own{i}x", 126))) for i in range(300)]  # 79.8 % alike
    pair = [(i, text(("core", 1000), (f"own{i}x", 124))) for i in (500, 501)]  # 80.1 % alike, with the family 79.9 %
    docs = spark.createDataFrame(family + pair, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in ngram_join.similar_documents(docs).collect()}
    assert found == {i: i for i in range(300)} | {500: 500, 501: 500}


def test_links_count_all_similar_texts(spark):
    near = [(i, text(("core", 1000), (f"own{i}x", 60))) for i in range(250)]  # 88 % alike
    docs = spark.createDataFrame(near + [(250, near[0][1])], "doc_id long, text string")
    assert {(r.class_id, r.class_size, r.links) for r in ngram_join.similar_documents(docs).collect()} == {(0, 251, 250)}


def test_documents_without_an_id_belong_to_the_class_of_their_text(spark):
    near, copied, other = (text(("core", 200), (name, 5)) for name in ("a", "b", "c"))
    alone = text(("alone", 50))
    docs = spark.createDataFrame([(None, copied), (4, copied), (3, copied), (5, near), (None, other), (None, alone),
                                  (None, alone)], "doc_id long, text string")
    found = ngram_join.similar_documents(docs).collect()
    assert len(found) == 7 and all(r.class_id is not None for r in found)
    assert sorted((r.doc_id or 0, r.links) for r in found if r.class_id == 3) == [(0, 4), (0, 4), (3, 4), (4, 4), (5, 4)]
    assert [(r.class_size, r.links) for r in found if r.class_id != 3] == [(2, 1), (2, 1)]
    assert sorted((r.doc_id or 0, r.text) for r in ngram_join.one_per_class(docs).collect()) == [(0, alone), (3, copied)]
