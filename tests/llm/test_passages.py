"""Edited passages that are easily missed, on texts made up here."""

import random

import numpy as np

from starloom.llm import passages


def test_a_second_passage_is_chained_after_a_much_longer_one():
    own = np.concatenate([np.arange(0, 500, 5), np.arange(700, 760, 10)])
    other = np.concatenate([np.arange(0, 500, 5), np.arange(900, 966, 11)])
    order, first = passages.chains(np.zeros(len(own)), own, other)
    assert sorted(np.diff([*first, len(order)])) == [6, 100]


def test_chains_are_worth_as_much_as_the_best_of_all():
    pick = random.Random(5)
    for _ in range(200):
        own = sorted((a, a + pick.randint(0, 9)) for a in pick.sample(range(150), 25))
        other = [(b, b + last - first) for (first, last), b in zip(own, pick.choices(range(150), k=25))]
        skipped = lambda j, i: (own[i][0] - own[j][1], other[i][0] - other[j][1])
        worth = []
        for i in range(25):
            worth.append(6 + max([0.0] + [worth[j] - passages.GAP_COST * sum(skipped(j, i)) for j in range(i)
                                          if all(0 < n <= passages.GAP_WORDS for n in skipped(j, i))]))
        ends = passages.chain_links(own, other, [6.0] * 25)
        found = [[i for i in range(25) if ends[i] == end] for end in set(ends)]
        values = [6 * len(c) - passages.GAP_COST * sum(sum(skipped(*ji)) for ji in zip(c, c[1:])) for c in found]
        assert abs(max(values) - max(worth)) < 1e-6


def test_passages_with_every_fourteenth_word_replaced_are_found(spark):
    rows = []
    for i in range(200):
        passage = [f"p{i}w{j}" for j in range(55)]
        edited = [f"new{i}w{j}" if j % 14 == 13 else word for j, word in enumerate(passage)]
        for doc, stretch in ((i, passage), (1000 + i, edited)):
            rows.append((doc, " ".join([f"a{doc}w{j}" for j in range(60)] + stretch + [f"b{doc}w{j}" for j in range(60)])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(1000 + i, i) for i in range(200)}


def test_passages_are_found_though_their_fragments_stand_earlier_elsewhere(spark):
    shared = [f"w{i}" for i in range(300)]
    fragments = [(i, " ".join([f"own{i}x{k}" for k in range(30)] + shared[i * 10:i * 10 + 20])) for i in range(29)]
    copies = [(i, " ".join([f"new{i}x{k}" for k in range(40)] + shared + [f"end{i}"])) for i in (100, 200)]
    found = passages.repeated_passages(spark.createDataFrame(fragments + copies, "doc_id long, text string"))
    assert [(r.doc_id, r.start, r.words) for r in found.where("source_id = 100").collect()] == [(200, 40, 300)]
