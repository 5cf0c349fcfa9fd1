"""Ranked search, collocations and quality against brute force and held-out labels, on small made-up tables."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import collocations, languages, quality, ranked_search

WORDS = [a + b for a in "ka lo mi nu pe ra so ti vu we".split() for b in "ba do fe gi ho ja".split()]


def prose(rng, n, words=WORDS):
    """Words of which the first are far more frequent."""
    return " ".join(words[min(int(rng.expovariate(0.15)), len(words) - 1)] for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows and ids, and clashing column names."""
    rng = random.Random(1)
    rows = [(1, None, "a"), (None, prose(rng, 50), None), (2, "", "a"), (2, " \n\t", "a"), (3, prose(rng, 40_000), None),
            (4, "Kaba, kaba; KABA!", "a"), (4, "Kaba, kaba; KABA!", "a"), (5, "é É ß 1", "b")]
    rows += [(i, prose(rng, rng.randint(1, 200)).replace("lo", "LO", 1), rng.choice(["a", "b", None])) for i in range(6, 300)]
    rows += [(i, "the same text every time lodo kaba", "b") for i in range(300, 340)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(
        {c: F.lit(1) for c in ("item_id", "score", "rank", "n", "w1", "quality_score")})


def best_documents(docs, items, top):
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    words = lambda text: [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
                          for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    texts = [(i, Counter(words(t))) for i, t in docs if i is not None and words(t)]
    n, total = len(texts), sum(sum(t.values()) for _, t in texts)
    df = Counter(w for _, t in texts for w in t)
    found = []
    for item, text in items:
        rows = []
        for doc_id, tf in texts:
            m = 100 - 25 + 25 * sum(tf.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * tf[w] // (1000 * tf[w] + 12 * m))
                        for w in words(text) if w in tf)
            rows.append((-score, doc_id))
        found += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(rows)[:top]) if s < 0]
    return found


@pytest.mark.parametrize("bucket, block", [(4096, 5_000_000), (16, 300)])
def test_ranked_search_equals_brute_force(spark, odd_docs, monkeypatch, bucket, block):
    monkeypatch.setattr(ranked_search, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(ranked_search, "BLOCK_CHARACTERS", block)
    rng = random.Random(3)
    items = [(i, prose(rng, n)) for i, n in enumerate((1, 3, 12, 40, 40))] + [
        (5, None), (6, ""), (7, "kaba KABA kaba unknown"), (7, "É"), (None, "lodo"), (8, "the same text")]
    got = ranked_search.rank_documents(odd_docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = best_documents([(r.doc_id, r.text) for r in odd_docs.collect()], items, 20)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_ranked_search_of_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "kaba")], "item_id string, text string")
    assert ranked_search.rank_documents(odd_docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(odd_docs, items.limit(0)).count() == 0


def strongest_phrases(docs, least, top):
    """The same phrases by counting all of them in dictionaries."""
    counts, totals, want = {}, Counter(), []
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        rows = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in longer):
                continue
            score, k = min((math.floor(Fraction(2_000_000 * a, f[p[:k]] + f[p[k:]])), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s)
                 for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return want


@pytest.mark.parametrize("chunk, pointers, bits, top", [(1_000_000, 1_000_000, 1 << 27, 2000), (500, 300, 1 << 15, 20)])
def test_collocations_equal_brute_force(spark, odd_docs, monkeypatch, chunk, pointers, bits, top):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(collocations, "TASK_POINTERS", pointers)  # equal phrases are cut apart by the borders of tasks
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    monkeypatch.setattr(collocations, "HELD_WORDS", chunk)
    rng = random.Random(4)
    more = [(i, "a b\tc d. " * 40 + "Ä  b" + prose(rng, 30, WORDS[:9]).replace(" ", "; ", 3), None) for i in range(5)]
    docs = odd_docs.select("doc_id", "text", "lang").union(spark.createDataFrame(more, "doc_id long, text string, lang string"))
    docs = docs.withColumn("n", F.lit("clash")).repartition(3)
    want = strongest_phrases([(r.lang, r.text) for r in docs.collect()], 30, top)
    assert len({w[0] for w in want}) == 3 and len(want) > 50
    assert sorted(map(tuple, collocations.mine_collocations(docs, top=top).collect())) == sorted(want)


def test_collocations_of_few_words(odd_docs):
    assert collocations.mine_collocations(odd_docs.limit(0)).count() == 0
    assert collocations.mine_collocations(odd_docs.filter("doc_id < 3")).count() == 0


def test_scores_of_collocations_beyond_64_bits(spark):
    row = spark.sql("select (2000000 * cast(a as decimal(20))) div (cast(l as decimal(20)) + r) s "
                    "from values (8000000000000000000L, 8000000000000000001L, 9000000000000000000L) t(a, l, r)").first()
    assert row.s == 2_000_000 * 8 * 10 ** 18 // (8 * 10 ** 18 + 1 + 9 * 10 ** 18)


def test_equal_parts_count_all_phrases():
    rng = np.random.default_rng(5)
    words = [rng.integers(0, 4, 500) for _ in range(4)]
    for i in range(1, 4):  # a pointer that has ended goes on as ended
        words[i] = np.where((words[i] == 3) | (words[i - 1] == -1), -1, words[i])
    weights = rng.integers(1, 5, 500)
    want = Counter()
    for row, n in zip(zip(*words), weights):
        for k in range(1, 5):
            if row[k - 1] >= 0:
                want[row[:k]] += n
    got = {tuple(int(w[at]) for w in words[:k]): n for at, k, n in collocations.equal_parts(words, weights, 25, np.array([], int))}
    assert got == {p: n for p, n in want.items() if n >= 25} and len(got) < len(want)


def test_quality_of_held_out_texts(spark, odd_docs):
    rng = random.Random(6)
    spoil = [str.upper, lambda t: t.replace(" ", "## "), lambda t: " ".join(t.split()[:1] * 40), lambda t: t]
    rows = [(i, int(i % 4 == 3), spoil[i % 4](prose(rng, rng.randint(20, 90)))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, good int, text string")
    labels = docs.select("doc_id", F.col("good").alias("quality"))
    got = quality.score_quality(docs, labels, "doc_id >= 200").filter("doc_id < 200").collect()
    assert sum((r.quality_score >= 0.7) == r.good for r in got) >= 195
    few = quality.score_quality(docs, labels.union(labels), voters=150)
    assert few.filter("(quality_score >= 0.7) = (good = 1)").count() >= 570
    odd = quality.score_quality(odd_docs, labels.union(spark.sql("select null, null")))
    scores = [r.quality_score for r in odd.collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert {r.quality_score for r in quality.score_quality(odd_docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(odd_docs.limit(0), labels).count() == 0


def test_votes_equal_brute_force():
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(5, 80)) + rng.choice(["", "!!", " | 7"]) * rng.randint(0, 9) for _ in range(80)]
    described, labels = np.array([quality.describe(t) for t in texts]), np.array([i % 3 > 0 for i in range(80)])
    voters = quality.Voters(described[:60], labels[:60])
    for row, vote in zip(voters.latent(described[60:]), voters.votes(described[60:])):
        near = sorted(((float(row @ v), int(y)) for v, y in zip(voters.vectors, labels)), reverse=True)[:quality.NEIGHBOURS]
        weights = [math.exp(quality.SHARPNESS * (s - near[0][0])) for s, _ in near]
        assert vote == pytest.approx(sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights))


def test_language_profiles_do_not_depend_on_runs(spark, odd_docs, monkeypatch):
    docs = odd_docs.union(odd_docs.limit(1).withColumns({"text": F.lit("Σ..ΑΣ -- x" * 200), "lang": F.lit("a")}))
    want = Counter()
    for r in docs.collect():
        text = " " + "".join(c if c.isalpha() else " " for c in (r.text or "").lower()) + " "
        text = re.sub(" +", " ", text)
        if r.lang and text != " ":
            want.update((r.lang, text[i:i + n]) for n in (1, 2, 3) for i in range(len(text) - n + 1))
    for run, held, batch in ((1 << 20, 1 << 22, 10_000), (50, 100, 7)):
        monkeypatch.setattr(languages, "RUN_LETTERS", run)
        monkeypatch.setattr(languages, "HELD_GRAMS", held)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        try:
            got = docs.filter("lang is not null").select("lang", "text").mapInPandas(
                languages._count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect()
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        text = lambda gram: "".join(chr(gram >> s & 0x1FFFFF) for s in (42, 21, 0) if gram >> s & 0x1FFFFF)
        assert {(r.lang, text(r.gram)): r.n for r in got} == want
        assert languages.identify_languages(docs, languages.language_profiles(docs)).filter(
            "doc_id = 3 and language.lang_pred = 'und'").isEmpty()
