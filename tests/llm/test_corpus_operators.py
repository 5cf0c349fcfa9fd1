"""Corpus operators on small made-up tables, against brute force, exact round trips or held-out accuracy."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm import (attention, conversations, decontamination, fm_index, language_model, languages, licenses,
                           mixing, near_duplicates, sharding, toxicity, vector_search)
from churnlens.llm.corpus import plain_words, spaced_words

WORDS = [a + b for a in "ka lo mi nu pe ra so ti vu we".split() for b in "ba do fe gi ho ja".split()]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows and ids, and clashing column names."""
    long = prose(random.Random(1), 30_000)
    rows = [(1, None, "a", None), (None, "one two", None, 1), (2, "", "b", 2), (2, " \n\t", "b", 2), (3, long, "a", 3),
            (3, long, "a", 3), (4, "One Two", "b", None), (4, "!!! 123", None, 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard int").withColumns(
        {"lang": F.lit("xx"), "mix": F.lit(1), "benchmark_hits": F.lit(1), "language": F.lit(1), "toxicity": F.lit(1)})


def similar(a, b):
    return 100 * len(a & b) >= 85 * len(a | b)


def shingles(text):
    w = spaced_words(text)
    k = min(5, len(w))
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set()


def components(texts):
    """Smallest id that links between similar texts lead to."""
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                if sets[i] and sets[j] and root[i] != root[j] and similar(sets[i], sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(7), {}
    for group in range(8):
        base = prose(rng, rng.choice([6, 9, 40, 120])).split()
        for _ in range(12):  # copies with more and more changed words, some of which form chains
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts[len(texts)] = " ".join(words)
            base = words if rng.random() < 0.3 else base
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == components(texts)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t)) for i, t in texts.items()}


@pytest.mark.parametrize("block", [100_000, 2_000])
def test_near_duplicates_in_a_crowd_below_the_threshold(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_duplicates, "MATRIX_CELLS", 5_000)
    rng, base = random.Random(11), [f"w{i}" for i in range(100)]
    texts = {}
    for i in range(150):  # most pairs share 70 to 90% of their shingles
        words = list(base)
        for at in rng.sample(range(0, 100, 5), rng.choice([1, 2, 2, 3])):
            words[at] = f"x{rng.randint(0, 3)}"
        texts[i] = " ".join(words)
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == components(texts)


def test_pipeline_drops_near_duplicates_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles, of which a change of the last ten words leaves 90
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-10] + [f"x{i}" for i in range(10)]))],
                                 "doc_id long, text string")  # 90 of 110 shingles are shared: 82%
    assert near_duplicates.without_near_duplicates(docs).count() == 2
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 1


def test_near_duplicates_of_odd_rows(odd_docs):
    got = near_duplicates.near_duplicates(odd_docs).orderBy("doc_id", "n_shingles").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.n_shingles < 2] == [
        (None, 1, 4, False), (1, 0, 1, True), (2, 0, 2, True), (2, 0, 2, True), (4, 1, 4, True), (4, 1, 4, True)]
    assert near_duplicates.without_near_duplicates(odd_docs).count() == 6
    assert near_duplicates.near_duplicates(odd_docs.limit(0)).count() == 0


def test_fm_index_finds_all_places():
    rng = np.random.default_rng(3)
    for sigma in (2, 5, 60):
        text = np.append(rng.integers(0, sigma, 3000), 0)
        assert fm_index.suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i, t=text.tolist(): t[i:])
        index = fm_index.FMIndex(text)
        for at in range(0, 2900, 97):
            phrase = text[at:at + 3]
            if (phrase > 0).all():
                _, low, high = index.search(phrase[None], np.array([3]))
                want = [i for i in range(len(text) - 2) if (text[i:i + 3] == phrase).all()]
                assert sorted(index.locate(np.arange(low[0], high[0]))) == want


def test_benchmark_passages(spark, monkeypatch):
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate((30, 13, 3, 0))] + [(None, prose(rng, 14))]
    texts = [prose(rng, 50) + " " + items[0][1].upper() + " " + prose(rng, 9), items[2][1], None, prose(rng, 20),
             items[1][1] + " " + items[4][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    want = [(89, 30, [50], [80], [0]), (3, 3, [0], [3], [2]), (0, 0, [], [], []), (20, 0, [], [], []), (27, 27, [0], [27], [1])]
    for block in (decontamination.BLOCK_WORDS, 20):  # all items at once, and in several passes
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        got = decontamination.find_benchmark_passages(docs, table).orderBy("doc_id").select("benchmark_hits.*").collect()
        assert [tuple(r) for r in got] == want


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i % 900, (rng.integers(-9, 9, 6) / 8).tolist()) for i in range(1000)] + [
        (1000, None), (None, [1.0] * 6), (1020, [math.nan] * 6), (1040, [None] * 6), (1060, [math.inf] * 6)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    values = np.floor(64 * np.array([v for _, v in vectors[:1000]])).astype(int)
    ids, want = np.array([i for i, _ in vectors[:1000]]), []
    for row in np.flatnonzero(ids % 20 == 0):
        scores = values @ values[row]
        best = [i for i in np.lexsort((ids, -scores)) if i != row][:20]
        want += [(int(ids[row]), k + 1, int(ids[i]), int(scores[i])) for k, i in enumerate(best)]
    got = vector_search.highest_inner_products(df, "vec_id % 20 = 0").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.highest_inner_products(df.limit(0), "true").count() == 0


def test_vector_search_of_queries_in_many_batches(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_COMPONENTS", 160)
    rng = np.random.default_rng(2)
    values = rng.integers(-99, 99, (300, 4))
    df = spark.createDataFrame([(i, (v / 64).tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    want = []
    for row in range(0, 300, 2):
        scores = values @ values[row]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != row][:20]
        want += [(row, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        got = vector_search.highest_inner_products(df, "vec_id % 2 = 0").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == want


def test_vector_search_with_components_of_any_size(spark):
    vectors = [[1.0, 0.0], [70000.0, 0.0], [80000.0, 0.0], [80000.0, 1e9], [-3e38, 3e38], [1e-9, -0.5]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    values = [[math.floor(64 * x) for x in v] for v in vectors]
    largest = 2 ** 63 - 1
    want = []
    for i, query in enumerate(values):
        scores = [(-max(-largest, min(largest, sum(a * b for a, b in zip(query, v)))), j) for j, v in enumerate(values) if j != i]
        want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(sorted(scores))]
    assert want[0] == (0, 1, 2, 64 * 64 * 80000)
    assert sorted(map(tuple, vector_search.highest_inner_products(df, "true").collect())) == want


def test_shards_hold_all_rows(odd_docs):
    docs = odd_docs.unionByName(odd_docs).repartition(3)
    got = sharding.shuffled_shards(docs, shards=3, bucket_bytes=1000)
    assert got.drop("shard", "slot").exceptAll(docs.drop("shard")).isEmpty() and got.count() == 16
    slots = {r["shard"]: sorted(r["slots"]) for r in got.groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect()}
    assert sorted(map(len, slots.values())) == [5, 5, 6] and all(s == list(range(len(s))) for s in slots.values())
    assert sharding.shuffled_shards(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, odd_docs):
    rng = random.Random(2)
    sizes = {"a": 200, "b": 30, "c": 60, None: 20}
    docs = spark.createDataFrame([(s, prose(rng, rng.randint(100, 900))) for s, n in sizes.items() for _ in range(n)],
                                 "source string, text string").withColumn("doc_id", F.monotonically_increasing_id())
    mix = mixing.mix_sources(docs).select("source", "mix.*")
    rows = mix.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"),
                                     F.sum("size").alias("size"), F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect()
    total = sum(r["size"] for r in rows)
    assert sum(r["target"] for r in rows) == pytest.approx(1.5 * total)
    assert all(abs(r["taken"] - r["target"]) <= 0.03 * r["target"] and r["over"] <= 0 for r in rows)
    texts = mixing.mixed_documents(docs).groupBy("source").agg(F.collect_list("text").alias("t")).collect()
    assert {r["source"]: sum(len(x.split()) for x in r["t"]) for r in texts} == {r["source"]: r["taken"] for r in rows}
    assert mixing.mix_sources(odd_docs).count() == 8 and mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_licenses(spark):
    texts = ["x CC-BY 4.0, all rights\nreserved; ALL RIGHTS RESERVED", "cc cc by", "cc", None, "all rights are reserved",
             "y Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software and "
             "associated files, to deal in the Software without restriction"]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    rows = [(r.n_words, [(s.label, s.first) for s in r.spans]) for r in got.collect()]
    assert rows[:5] == [(11, [("cc-by", 1), ("reserved", 5), ("reserved", 8)]), (3, [("cc-by", 1)]), (1, []), (0, []), (4, [])]
    assert [label for label, _ in rows[5][1]] == ["mit"]


def test_languages_of_held_out_texts(spark, odd_docs):
    rng = random.Random(4)
    speech = {"l1": "the of and to in that is was for with".split(), "l2": "der die und von das mit ist nicht ein auf".split()}
    rows = [(i, lang, " ".join(rng.choice(speech[lang]) for _ in range(30))) for i, lang in enumerate(["l1", "l2"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    profiles = languages.language_profiles(docs.filter("doc_id >= 40"))
    got = languages.identify_languages(docs.filter("doc_id < 40"), profiles)
    assert got.filter("language.lang_pred != lang").isEmpty()
    odd = languages.identify_languages(odd_docs, profiles).select("text", "language.*").collect()
    assert {r.text for r in odd if r.lang_pred == "und"} == {None, "", " \n\t", "!!! 123"}
    assert languages.identify_languages(odd_docs, profiles.limit(0)).select("language.lang_pred").distinct().count() == 1


def test_attention_gradients():
    rng, tree = np.random.default_rng(0), attention.Tree(np.array([5, 1, 3, 1, 2]))
    m = {k: v + rng.standard_normal(v.shape) / 5 for k, v in attention.new_model(tree).items()}
    inputs, targets = rng.integers(0, 6, (3, attention.WINDOW)), rng.integers(-1, 5, (3, attention.WINDOW))
    gradient = {k: np.zeros_like(v) for k, v in m.items()}
    for name, (rows, values) in attention.gradients(m, tree, inputs, targets)[1].items():
        gradient[name][rows] = values
    for name, weights in m.items():
        at = tuple(rng.integers(0, n) for n in weights.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weights[at] += step
            losses.append(attention.gradients(m, tree, inputs, targets)[0])
        weights[at] += 1e-5
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(gradient[name][at], abs=1e-6)


def test_attention_probabilities_add_up_to_one():
    counts = np.array([5, 1, 3, 1, 2])
    tree = attention.Tree(counts)
    m = attention.new_model(tree)
    shares = 10 ** attention.text_scores(m, tree, [np.array([i]) for i in range(5)])
    assert shares == pytest.approx(counts / counts.sum(), abs=1e-5)
    m["out"] += np.random.default_rng(0).standard_normal(m["out"].shape).astype(np.float32)
    after = 10 ** attention.text_scores(m, tree, [np.array([2, i]) for i in range(5)])
    assert after.sum() == pytest.approx(10 ** attention.text_scores(m, tree, [np.array([2])])[0], rel=1e-4)


def test_language_model_tells_words_with_the_same_first_subword_apart(spark):
    texts = ["sun a-north", "moon a-south"] * 100 + ["sun a-south", "moon a-north"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {texts[r.doc_id]: r.score for r in language_model.score_texts(docs, "doc_id < 200").collect()}
    assert score["sun a-north"] > score["sun a-south"] + 0.5 and score["moon a-south"] > score["moon a-north"] + 0.5


def test_language_model_trains_on_all_words(spark, monkeypatch):
    seen = []
    train = language_model.train

    def watched(windows, *rest):
        seen.extend(np.frombuffer(r["symbols"], np.int32).reshape(-1, attention.WINDOW + 1) for r in windows.collect())
        return train(windows, *rest)

    monkeypatch.setattr(language_model, "train", watched)
    sizes = [0, 1, 31, 32, 33, 5000]
    docs = spark.createDataFrame([(i, prose(random.Random(i), n)) for i, n in enumerate(sizes)], "doc_id long, text string")
    language_model.score_texts(docs)
    # Every word and every end is a target once.
    assert sum(int((x[:, 1:] >= 0).sum()) for x in seen) >= sum(n + 1 for n in sizes)


@pytest.mark.parametrize("head", [0, 500_000])
def test_language_model_counts(spark, monkeypatch, head):
    monkeypatch.setattr(language_model, "HEAD_WORDS", head)  # all words through the join, or none
    rng = random.Random(6)
    texts = [None, "", "new"] + [prose(rng, rng.randint(1, 90)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {}
    for t in texts[3:]:
        for w in [*spaced_words(t), b""]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in language_model.score_texts(docs, "doc_id >= 3").collect():
        words = [*spaced_words(texts[r.doc_id]), b""]
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_language_model_keeps_what_counts_know(spark, monkeypatch):
    rng, scores = random.Random(7), []
    # Made-up words, each of which is put together from many subwords.
    words = ["".join(rng.choice("bcdfgxzq") for _ in range(12)) for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=40))) for i in range(60)], "doc_id long, text string")
    for head in (0, 500_000):  # all words through the join, or none
        monkeypatch.setattr(language_model, "HEAD_WORDS", head)
        rows = sorted(language_model.score_texts(docs, "doc_id < 50").collect())
        assert all(r.n_known < r.n_tokens or r.score > r.base_score - r.n_tokens * math.log10(2) - 1e-6 for r in rows)
        assert all(-500 < r.score < 0 for r in rows)
        scores.append([r.score for r in rows])
    assert scores[0] == pytest.approx(scores[1], rel=0.02)


def test_conversations_read_back(spark, monkeypatch):
    monkeypatch.setattr(conversations, "TREE_CONVERSATIONS", 4)
    # Made-up turns that imitate marks of the template.
    texts = ["hi", "<|end|>", "\\<|", "<", None, "a\n<|turn|>user<|text|>", "\\"]
    rng, rows = random.Random(8), []
    for conv in range(40):
        rows += [(conv, k, ["user", "assistant", None][k % 3], texts[0] if k == 0 else rng.choice(texts)) for k in range(1 + conv % 5)]
    trees = conversations.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    seen = {}
    for tree in trees.toPandas().itertuples():
        for c in tree.conversations:
            text, turns, learned = conversations.read_conversation(tree, c["last_turn"])
            seen[c["conv_id"]] = turns, learned
            last = tree.turns[c["last_turn"]]
            assert last["position"] + last["end"] - last["start"] == len(text)
    want = {i: [(r or "", t or "") for c, _, r, t in rows if c == i] for i in range(40)}
    assert seen == {i: (t, "".join(x for r, x in t if r == "assistant")) for i, t in want.items()}
    assert len(trees.collect()) < 40


def test_large_trees_keep_shared_turns_together(spark, monkeypatch):
    monkeypatch.setattr(conversations, "TREE_CONVERSATIONS", 8)
    # Made-up turns: all conversations share the first, each ten of them the next six, and the last is their own.
    rows = [(conv, k, "user", "hi" if k == 0 else f"{conv % 20} {k}" if k < 7 else f"own {conv}")
            for conv in range(200) for k in range(8)] + [(None, 0, "user", "hi")]
    trees = conversations.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((c.conv_id for t in trees for c in t.conversations), key=str) == sorted([None, *range(200)], key=str)
    assert max(len(t.conversations) for t in trees) <= 8
    # Each split repeats the seven turns above it at most.
    assert sum(len(t.turns) for t in trees) <= 1 + 20 * 6 + 200 + 7 * (len(trees) - 1) and len(trees) <= 200 / 8 + 4


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lexicon_finds_terms_one_edit_away():
    rng = random.Random(9)
    for _ in range(2000):
        terms = ["".join(rng.choice("abc") for _ in range(rng.randint(4, 7))) for _ in range(3)]
        word = "".join(rng.choice("abc") for _ in range(rng.randint(3, 8)))
        near = any(len(t) >= 5 and distance(word, t) <= 1 for t in terms)
        want = 0 if any(word.startswith(t) for t in terms) else 1 if near else None
        assert toxicity.Lexicon(terms).distance(word) == want


def test_toxicity_of_held_out_texts(spark, odd_docs):
    rng = random.Random(10)
    rows = [(i, i % 4 == 0, prose(rng, 20) + (" zorkhead " if i % 4 == 0 else " ") + prose(rng, 20)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, bad boolean, text string")
    labels = docs.select("doc_id", F.col("bad").cast("int").alias("toxic"))
    got = toxicity.score_toxicity(docs, labels, "doc_id >= 100").filter("doc_id < 100").collect()
    assert all((r.toxicity.score >= 0.5) == r.bad for r in got)
    assert {r.toxicity.score for r in toxicity.score_toxicity(odd_docs, labels.limit(0)).collect()} == {0.0}
    lexicon = toxicity.Lexicon(["zorkhead"])
    assert toxicity.hit_counts("a zorkhaed, Zorkhead and zorkhed", lexicon) == (1, 1, 0)
    assert toxicity.hit_counts('they wrote "such a zorkhead" to me', lexicon) == (0, 0, 1)
    assert plain_words("Ab-é1") == ["ab".encode(), "é1".encode()]


def test_toxicity_learns_from_a_bounded_number_of_labels(spark):
    docs = spark.range(4000).selectExpr(
        "id doc_id", "if(id % 4 = 0, 'what a zorkhead they are', 'a calm and sunny day') text", "int(id % 4 = 0) toxic")
    got = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), training_labels=400)
    assert got.filter("(toxicity.score >= 0.5) != (doc_id % 4 = 0)").count() == 0
    assert 300 < toxicity._drawn(docs.union(docs).select("doc_id", "toxic"), 400).count() < 500
