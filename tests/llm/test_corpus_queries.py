"""Columns that the corpus queries return, and the whole pipeline, on small made-up tables."""

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from churnlens.llm import decontamination, licenses, near_duplicates, sharding
from churnlens.llm.corpus import plain_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"en": "etaoins", "fi": "akjuyvl"}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents in two languages, with copies, benchmark passages, license phrases and odd rows."""
    rng, path = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    items = [(i, prose(rng, "en", n)) for i, n in ((3, 20), (20, 13), (100, 4), (7, 0))]
    texts = [(prose(rng, lang, 300), lang) for lang in ("en", "fi") * 30]
    texts += [(f"{prose(rng, 'en', 400)}, ({items[1][1].upper()})! {prose(rng, 'en', 200)}", "en"),  # few benchmark words
              (f"{prose(rng, 'en', 30)} {items[0][1]} {items[2][1]}", "en"), (items[2][1], None), (items[1][1][:-3], "en"),
              ("Code under CC-BY; the GNU General\nPublic License. All rights reserved, all rights reserved", "en"),
              (None, "en"), ("", None), ("123 !?", None), (texts[0][0], "en"), (texts[0][0] + " tail", None)]
    docs = [(i, t, lang, random.Random(i).choice(["a", "b", None]), len(t or "")) for i, (t, lang) in enumerate(texts)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, docs, items


def hits(text, items):
    """Places of the words in any window of the items, and the items found."""
    words, places, found = plain_words(text), set(), set()
    for item_id, item in items:
        other = plain_words(item)
        k = min(13, len(other))
        windows = {tuple(other[i:i + k]) for i in range(len(other) - k + 1)} if k else set()
        for i in range(len(words) - k + 1):
            if tuple(words[i:i + k]) in windows:
                places |= set(range(i, i + k))
                found.add(item_id)
    return len(words), places, found


def test_benchmark_overlap_equals_brute_force(spark, tables):
    path, docs, items = tables
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.documents_benchmark_overlap(spark, path).collect()}
    assert len(got) == len(docs) and sum(r[-1] for r in got.values()) == 2
    for doc_id, text, *_ in docs:
        n, places, found = hits(text, items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert got[doc_id] == (n, len(places), len(found), digest, len(places) > 0 and 20 * len(places) >= n)


def test_license_scan_equals_brute_force(spark, tables):
    path, docs, _ = tables
    got = {r.doc_id: r for r in licenses.documents_license_scan(spark, path).collect()}
    for doc_id, text, *_ in docs:
        words = [w.decode() for w in plain_words(text)]
        found = sorted((i, label) for label, phrase in licenses.PHRASES for i in range(len(words))
                       if words[i:i + len(phrase.split())] == phrase.split())
        row = got[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(found))
        assert (row.first_word, row.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in found})) and 0 <= row.score <= 1
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) or not found
    assert max(r.n_base for r in got.values()) == 4


def test_shards_carry_size_and_checksum(spark, tables):
    path, docs, _ = tables
    got = {r.doc_id: r for r in sharding.documents_shards(spark, path).collect()}
    assert {i: (r["size"], r.text_crc32) for i, r in got.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in docs}
    slots = {}
    for r in got.values():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(16)) and len({len(s) for s in slots.values()}) <= 2


def test_near_duplicates_keep_one_of_each_group(spark, tables):
    path, docs, _ = tables
    got = {r.doc_id: r for r in near_duplicates.documents_near_duplicates(spark, path).collect()}
    assert {i for i, r in got.items() if not r.kept} == {docs[-2][0], docs[-1][0]} and got[docs[-1][0]].component_id == 0


def test_passages_are_cut_out_of_kept_documents(spark, tables):
    path, docs, items = tables
    before = {d[0]: d[1] for d in docs}
    kept = corpus_pipeline.drop_contaminated(spark, spark.read.parquet(f"{path}/documents.parquet"), path).collect()
    assert len(kept) == len(docs) - 2
    changed = [r for r in kept if r.text != before[r.doc_id]]
    assert [r.doc_id for r in changed] == [60] and changed[0].n_chars == len(changed[0].text)
    assert changed[0].text == re.sub(re.escape(items[1][1].upper()), "", before[60]) and "()!" in changed[0].text


def test_pipeline_returns_what_every_stage_keeps(spark, tables, tmp_path):
    path, docs, items = tables
    rows = corpus_pipeline.run(spark, path).collect()
    ids = {r.doc_id for r in rows}
    texts = {i: t for i, t, *_ in docs}
    # No letters; contaminated; copies of document 0, of which one stays.
    gone = {i for i, t in texts.items() if not re.search("[A-Za-z]", t or "")} | {61, 62} | {len(docs) - 2, len(docs) - 1}
    assert ids <= set(texts) - gone and len(ids) > 40
    assert not any(hits(r.text, items)[1] for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
