"""Each corpus operator against a brute-force version or an exact property, on small texts made up here."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import (decontaminate, language_model, line_dedup, ngram_join, passages, quality_rules, secrets,
                          sentencepieces, sharding, toxicity)
from starloom.llm.texts import FREE_SHUFFLES, sampled, saved
from starloom.sources.fs import exists, passing_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, cell int, component string"


def words(n, seed):
    """Made-up words without meaning."""
    pick = random.Random(seed)
    return ["".join(pick.choice(["ba", "no", "ti", "re", "su", "mel"]) for _ in range(pick.randint(1, 4)))
            for _ in range(n)]


PASSAGE = " ".join(words(60, "passage"))
TEXTS = {
    0: None, 1: "", 2: " \n\n ", 3: "one", 4: "a b\ta  b \n", 5: "Ünï çödé 中文 😀 \x00 end",
    6: " ".join(words(30_000, "long")), 7: " ".join(words(120, 7)), 8: " ".join(words(120, 7)),
    9: " ".join(words(120, 7)[:-3] + ["other", "last", "words"]), 10: "x " * 300, 11: "z" * 5_000,
    12: " ".join(words(80, 12)) + " " + PASSAGE + " tail", 13: " ".join(words(90, 13)) + "\n" + PASSAGE,
    14: "\n".join(["first line of " + " ".join(words(20, 14)), "second " + " ".join(words(20, 15)), "own line"]),
    15: "\n".join(["intro", "first line of " + " ".join(words(20, 14)), "second " + " ".join(words(20, 15)), "end"]),
    16: "", 17: None,
}


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", None, i, 0.5, 1, "c") for i, t in TEXTS.items()],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, (i + 1) % 2) for i in range(18)] + [(None, 1, None), (7, None, 1)],
                                 "doc_id long, quality int, toxic int")


def test_rule_counts_match_their_definitions(docs, labels):
    for row in quality_rules.apply_rules(docs, labels).collect():
        text = TEXTS[row.doc_id] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        repeated = {g for g in set(grams) if grams.count(g) > 1} if len(grams) < 1000 else set()
        inside = {i + k for i, g in enumerate(grams) if g in repeated for k in range(8)}
        assert (row.n_words, row.word_chars) == (len(own), sum(map(len, own)))
        assert row.n_repeat_words == len(inside) or row.doc_id == 6
        assert row.base_failed == (len(own) < 20 or 100 * row.n_repeat_words > 30 * len(own))
        assert not (row.base_failed and row.kept)


def test_forest_finds_the_outlier():
    rows = np.random.default_rng(1).normal(size=(500, 2))
    forest = quality_rules.IsolationForest(rows)
    assert forest.score(np.array([[9.0, 9.0]]))[0] > forest.score(rows).max() - 0.05 > forest.score(np.zeros((1, 2)))[0]


def test_forest_is_weighed_by_every_document(spark):
    rows = np.random.default_rng(2).normal(size=(9_000, 4)).round(3)
    table = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)],
                                  ["doc_id", *quality_rules.FEATURES]).repartition(3)
    forest = quality_rules.grow_forest(table)
    counts = forest.leaf_counts(rows)
    assert (counts.sum(1) == len(rows)).all()
    tree, node = np.argwhere(counts > 0).T
    paths = [int(np.log2(n + 1)) + forest.expected(counts[t, n] / len(rows) * quality_rules.TREE_ROWS)
             for t, n in zip(tree, node)]
    assert np.allclose(forest.path[tree, node], paths)


def test_threshold_is_set_on_every_labelled_document():
    """The best cut over all scores, found by trying each."""
    pick = np.random.default_rng(3)
    for bads in (0, 40):
        good, bad = pick.normal(0.4, 0.05, 3_000).round(3), pick.normal(0.5, 0.05, bads).round(3)
        scores = np.unique(np.concatenate([good, bad]))
        cut = quality_rules._threshold(scores, *(np.array([(x == s).sum() for s in scores]) for x in (good, bad)))
        least = np.quantile(good, 1 - quality_rules.MAX_LOSS, method="higher")
        gain = lambda c: (bad > c).mean() - (good > c).mean() if bads else -abs(c - least)
        assert cut >= least and np.isclose(gain(cut), max(gain(c) for c in scores if c >= least))
    assert quality_rules._threshold(np.zeros(0), np.zeros(0), np.zeros(0)) == float("inf")


def test_classifier_keeps_prose_and_rejects_junk(spark):
    good = [(i, " ".join(words(150, i)) + ".", "en") for i in range(60)]
    # Made-up junk: signs after every word, and one word over and over.
    junk = [(100, "%% ".join(words(150, 100)), "en"), (101, "mel " * 200, "en"), (102, None, "en"), (103, "", None)]
    judged = language_model.judge(spark.createDataFrame(good + junk, "doc_id long, text string, lang string"),
                                  spark.createDataFrame([(i,) for i in range(50)], "doc_id long"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {100, 101}


def test_surprise_is_a_distribution(docs):
    model = language_model.kneser_ney(language_model.count_grams(docs).checkpoint())
    chances = np.exp(-language_model.surprise_table(model)).reshape(-1, 64).sum(1)
    assert np.allclose(chances, 1, atol=1e-4)


def with_shuffled_words():
    """Made-up texts that say 300 words in one order from different starts, and number 100 with its words shuffled."""
    order = words(300, "order")
    texts = [(order + order)[i * 5:i * 5 + 150] for i in range(60)]
    return [(i, " ".join(t), "en") for i, t in enumerate(texts)] + [
        (100, " ".join(random.Random(5).sample(texts[55], 150)), "en")]


def test_classifier_rejects_shuffled_words(spark):
    judged = language_model.judge(spark.createDataFrame(with_shuffled_words(), "doc_id long, text string, lang string"),
                                  spark.createDataFrame([(i,) for i in range(50)], "doc_id long"))
    assert [r.doc_id for r in judged.where("perplexity > limit").collect()] == [100]
    assert [r.doc_id for r in judged.where("not kept").collect()] == [100]


def test_pipeline_drops_shuffled_words(spark, tmp_path):
    """With and without an id."""
    texts = with_shuffled_words()
    docs = spark.createDataFrame(texts + [(None, *texts[-1][1:])], "doc_id long, text string, lang string")
    spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.reject_junk(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_word_model_scores_texts_by_their_word_pairs(spark):
    """Against Kneser-Ney written out over the same words."""
    known = ["a b c a b", "b a b c", "c c a", ""]
    asked = ["a b new c", "c b a", "new", None, "a b new c", "b a b c"]
    pairs = Counter(p for t in known for p in zip(["|", *t.split()], [*t.split(), "|"]))
    once, twice = (sum(n == k for n in pairs.values()) for k in (1, 2))
    less, vocabulary = min(max(once / (once + 2 * twice), 0.1), 0.9), {w for _, w in pairs}

    def chance(before, word):
        single = (sum(w == word for _, w in pairs) + 1) / (len(pairs) + len(vocabulary) + 1)
        after = [n for (b, _), n in pairs.items() if b == before]
        if not after:
            return single
        return max(pairs[before, word] - less, 0) / sum(after) + less * len(after) / sum(after) * single

    assert all(np.isclose(sum(chance(b, w) for w in [*vocabulary, "new"]), 1) for b in vocabulary)
    model, new_word = language_model.word_model(
        language_model.count_pairs(spark.createDataFrame([(t,) for t in known], "text string")))
    table = spark.createDataFrame([(t,) for t in asked], "text string")
    found = dict(table.select("text", language_model.text_key()).join(
        language_model.word_surprise(table, model), "text_key").select("text", "value").collect())
    for text in asked:
        own = (text or "").split()
        right = sum(np.log(chance(b, w)) for b, w in zip(["|", *own], [*own, "|"]))
        assert np.isclose(found[text] + new_word * (len(own) + 1), right)


@pytest.mark.parametrize("common", [0, 5])
def test_rare_ngrams_are_joined_with_the_model(spark, common):
    """Whether every task holds all n-grams, some or none, texts score alike."""
    table = spark.createDataFrame([(" ".join(words(80, i)),) for i in [*range(12), 3]] + [("",), (None,)], "text string")
    pairs = language_model.count_pairs(table.limit(6)).checkpoint()
    score = lambda model: dict(language_model.word_surprise(table, model[0]).collect())
    every, some = language_model.word_model(pairs), language_model.word_model(pairs, common)
    assert len(every[0].common[0]) > 5 >= len(some[0].common[0]) and every[0].rare.isEmpty()
    right, found = score(every), score(some)
    assert right.keys() == found.keys() and all(np.isclose(found[k], right[k]) for k in right)


def test_saved_frames_leave_no_shuffles_behind(spark, tmp_path):
    """Several frames are read back as one, and the session's own setting stays."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    parts = [spark.range(k, 9, 3).groupBy("id").count() for k in range(3)]
    assert sorted(r.id for r in saved(iter(parts), "parts").collect()) == list(range(9))
    assert spark.conf.get(FREE_SHUFFLES, None) == before


def test_saved_frames_give_python_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(9000).select(F.repeat(F.lit("x"), F.lit(2000)).alias("text")).coalesce(1)
    found = [r["size"] for r in saved(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) > 18_000_000 and max(found) < 6_000_000


def test_passing_folder_is_deleted(spark):
    with passing_folder(spark, "numbers") as folder:
        assert saved(spark.range(5), "numbers", folder).count() == 5 and exists(spark, folder)
    assert not exists(spark, folder)


def test_short_and_long_words_are_merged_alike():
    with open(sentencepieces.default_model(), "rb") as f:
        tokenizer = sentencepieces.MergeTokenizer(f.read())
    for word in ["\u2581", *("\u2581" + w for w in ["x", "aaaaaaa", "Ünïçödé😀", *words(300, "merge")])]:
        assert tokenizer._merge_short(word) == tokenizer._merge_long(word)


def test_toxicity_is_learned_from_other_documents(spark):
    insult = ["made", "up", "grunzel", "snorfik"]  # invented insults
    rows = [(i, " ".join(words(40, i) + (["you", insult[2 + i % 4 // 2]] if i % 2 else [])), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    right = scored.where(toxicity.held_out()).join(table.select("doc_id", "toxic"), "doc_id").select(
        F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95


def test_toxicity_without_both_labels_is_constant(docs, labels):
    assert {r.score for r in toxicity.score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}


def test_tokens_equal_the_library_and_decode_back(docs):
    path = sentencepieces.default_model()
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in sentencepieces.decode(sentencepieces.encode(docs, path), path).collect():
        assert list(row.ids) == library.encode(TEXTS[row.doc_id] or "")
        assert row.text == library.decode(list(row.ids)) == (TEXTS[row.doc_id] or "")


def test_similar_documents_form_classes(docs):
    found = {r.doc_id: r for r in ngram_join.similar_documents(docs).collect()}
    assert len(found) == len(TEXTS)
    assert {i for i, r in found.items() if r.class_id == 7} == {7, 8, 9}
    assert {i for i, r in found.items() if r.class_id == 0} == {0, 1, 2, 16, 17}  # no words: copies of each other
    assert found[7].links == 2 and found[3].links == 0


def test_pruning_keeps_likely_pairs():
    assert ngram_join.least_matches(40, 0.8, 1e-6) < 0.8 * 40 < 40
    assert ngram_join.least_matches(240, 0.8, 1e-6) > 0.6 * 240


def test_repeated_runs_of_lines_go_from_the_later_text(docs):
    left = line_dedup.dedup_lines(docs)
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[15] == "intro\nend" and texts[14] == TEXTS[14] and texts[8] == "" and texts[7] == TEXTS[7]
    assert texts[0] is None and texts[2] == TEXTS[2] and texts[13].startswith(TEXTS[13][:50])


@pytest.mark.parametrize("shards", [1, 4])
def test_shards_are_even_and_slots_have_no_gaps(docs, shards):
    rows = sharding.shard_documents(docs, shards).collect()
    assert len(rows) == len(TEXTS)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))


def test_equal_texts_share_a_shard_where_it_stays_even(spark):
    group = lambda name, n: [f"{name} " * 12] * n
    texts = [" ".join(words(12, i)) for i in range(3000)] + group("half", 500) + group("small", 90) + group("huge", 2500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(docs, 4).collect()
    shards = {}
    for row in rows:
        shards.setdefault(texts[row.doc_id].split()[0] if row.doc_id >= 3000 else "", set()).add(row.shard)
    assert len(shards["half"]) == len(shards["small"]) == 1 < len(shards["huge"])
    sizes = np.bincount([r.shard for r in rows], [r.size for r in rows])
    assert sizes.max() < 1.05 * sizes.mean()


def test_groups_are_split_only_for_even_shards():
    small = np.ones((4000, 3))
    assert list(sharding.split_groups(np.full((3, 3), 900.0), small, 4)) == [1, 1, 1]
    assert sharding.split_groups(np.full((5, 3), 1700.0), small, 4).min() > 1  # two of them would share a shard


def test_samples_are_bounded_and_repeatable(spark):
    rows = spark.range(5000, numPartitions=7)
    taken = [r.id for r in sampled(rows, 100, "id").collect()]
    assert len(taken) == 100 and taken == [r.id for r in rows.orderBy(F.xxhash64("id")).limit(100).collect()]
    assert sampled(rows, 9000, "id").count() == 5000 and sampled(rows.where("false"), 5, "id").count() == 0


def test_packing_balances_all_measures():
    cells = np.random.default_rng(3).integers(1, 100, size=(4000, 3)).astype(float)
    shard = sharding.pack(cells, 16)
    sums = np.array([cells[shard == s].sum(0) for s in range(16)])
    assert (sums.max(0) / sums.min(0)).max() < 1.02


def test_passage_is_found_in_the_middle_of_other_texts(docs):
    found = [r for r in passages.repeated_passages(docs).collect() if r.doc_id == 13]
    assert [(r.source_id, r.start, r.words, r.source_start) for r in found] == [(12, 90, 60, 80)]


def test_secrets_are_told_from_harmless_strings(spark):
    digest = lambda i: f"{random.Random(i).getrandbits(160):040x}"
    # Made-up credentials and commits.
    rows = [(i, f'see token = "{digest(i)}" here' if i % 2 else f"see commit {digest(i)} here", i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, secret int")
    model = secrets.train(table.where("doc_id < 100"))
    found = secrets.find_secrets(table.where("doc_id >= 100").select("doc_id", "text"), model).collect()
    assert len(found) == 100 and all(r.secret == bool(r.doc_id % 2) and r.n_chars == 40 for r in found)


def test_announced_secrets_are_candidates_without_their_names(spark):
    # Made-up credentials.
    texts = {1: "see api_key=Ab3dEf6hIj9k here", 2: 'my password: "Tr0ub4dor&3", ok', 3: "token = abcdefghijklmnopqrstuvwxyz.",
             4: "Authorization: Bearer q7.x", 5: 'call https://example.com/?secret=s3cr&user=5', 6: '{"password":"hi-5","n":1}',
             7: "plain words only", 8: None, 9: "", 10: "password:", 11: "id 0123456789abcdef0123 twice 0123456789abcdef0123"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {}
    for row in secrets.candidates(table).orderBy("doc_id", "word").collect():
        found.setdefault(row.doc_id, []).append(row.value)
    assert found == {1: ["Ab3dEf6hIj9k"], 2: ["Tr0ub4dor&3"], 3: ["abcdefghijklmnopqrstuvwxyz"], 4: ["q7.x"], 5: ["s3cr"],
                     6: ["hi-5"], 11: ["0123456789abcdef0123"] * 2}
    assert secrets.candidates(table.where("false")).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_leaked_passages_are_found_and_removed(spark, docs, block_bytes):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (1, PASSAGE.upper()), (2, "one"), (3, None), (None, "")],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.scan(docs, items, block_bytes=block_bytes).collect()}
    assert {i: (len(r.hit_words), r["items"]) for i, r in found.items() if r.hit_words} == {
        3: (1, ["2"]), 12: (60, ["1"]), 13: (60, ["1"])}
    clean = {r.doc_id: r.text for r in decontaminate.remove_spans(docs, items, block_bytes=block_bytes).collect()}
    assert clean[12] == TEXTS[12].replace(PASSAGE, "") and clean[7] == TEXTS[7] and clean[0] is None
    assert decontaminate.drop_contaminated(docs, items, block_bytes=block_bytes).count() == len(TEXTS) - 3


def test_empty_tables_give_empty_results(docs, labels):
    none = docs.where("false")
    path = sentencepieces.default_model()
    for result in (quality_rules.apply_rules(none, labels), language_model.judge(none, labels.select("doc_id")),
                   toxicity.score_toxicity(none, labels), sentencepieces.token_round_trip(none, path),
                   ngram_join.similar_documents(none), line_dedup.dedup_lines(none), sharding.shard_documents(none),
                   passages.repeated_passages(none), decontaminate.scan(none, none.selectExpr("doc_id item_id", "text"))):
        assert result.count() == 0


def test_pipeline_runs_over_the_odd_table(spark, odd):
    rows = corpus_pipeline.run(spark, odd)
    assert rows.columns == ["doc_id", "ids"] and 0 < rows.count() < spark.read.parquet(
        os.path.join(odd, "documents.parquet")).count()
