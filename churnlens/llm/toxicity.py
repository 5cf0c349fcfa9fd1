"""Toxicity of documents from a learned lexicon, found also where its terms are misspelled.

The lexicon holds the words and word beginnings that set toxic training documents apart. It is a trie,
which is walked together with the Levenshtein automaton of a document's word, so one pass over the
trie's matching branches finds the terms that begin the word or are one edit away from it. The words
and marks around a hit tell a quotation or a report about the term from its use. The counts of hits of
each kind give the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.corpus import MEMO_WORDS, id_fold, plain_words, stored, table

#: Labels that are learned from, about; of more, a random part is drawn. It is broadcast, so no text is shuffled.
TRAINING_LABELS = 50_000
#: A term occurs in this share of the toxic documents at least, and is so many times as frequent there.
MIN_SHARE, MIN_RATIO = 0.01, 20.0
MIN_TERM_LETTERS, MAX_TERM_LETTERS = 4, 12
#: Shorter terms have too many neighbours to be recognised when misspelled.
MIN_MISSPELLED_LETTERS = 5
#: Words around a hit that can mark it as reported speech, and how many of them are looked at.
REPORTING_WORDS = {b"said", b"says", b"called", b"calling", b"quote", b"quoted", b"word", b"term", b"wrote", b"means"}
WINDOW_WORDS = 4
_QUOTES = [("\"", "\""), ("“", "”"), ("«", "»"), ("„", "“"), ("‘", "’")]

_PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Lexicon:
    """Trie of terms that a Levenshtein automaton can be intersected with."""

    def __init__(self, terms: Collection[str]):
        self.root: dict = {}
        self.terms, self.lengths = set(terms), sorted({len(t) for t in terms})
        # One edit of a longer term leaves its first two letters or its last three alone, and adds or
        # takes one letter at most. Other words need no walk.
        self.near = {(part, len(t) + d) for t in terms if len(t) >= MIN_MISSPELLED_LETTERS
                     for part in (t[:2], t[-3:]) for d in (-1, 0, 1)}
        for term in terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        self.memo: dict[bytes, int] = {}

    def distance(self, word: str) -> int | None:
        """0 if a term begins `word`, 1 if `word` is one edit away from a longer term, else None.

        The automaton's state is a pair of bit sets: the places in `word` that can be reached with
        no edit and with one. Without an accepted path the walk ends at the first hopeless letter.
        """
        if any(word[:n] in self.terms for n in self.lengths):
            return 0
        if (word[:2], len(word)) not in self.near and (word[-3:], len(word)) not in self.near:
            return None
        places = {c: sum(1 << i for i, x in enumerate(word) if x == c) for c in set(word)}
        end, best = 1 << len(word), None
        stack = [(self.root, 1, 0b10)]
        while stack:
            node, exact, edited = stack.pop()
            if "" in node:
                if exact:
                    return 0
                if edited & end and len(node[""]) >= MIN_MISSPELLED_LETTERS:
                    best = 1
            for letter, child in node.items():
                if letter:
                    at = places.get(letter, 0)
                    next_exact = (exact & at) << 1
                    # After one edit: a match, a changed or a missing letter of the term, or one too many.
                    next_edited = ((edited & at) << 1) | exact | (exact << 1) | (next_exact << 1)
                    next_edited &= 2 * end - 1
                    if next_exact or next_edited:
                        stack.append((child, next_exact, next_edited))
        return best

    def of(self, word: bytes) -> int:
        """2 for a term, 1 for a misspelled one, 0 for other words."""
        kind = self.memo.get(word)
        if kind is None:
            if len(self.memo) >= MEMO_WORDS:
                self.memo.clear()
            distance = self.distance(word.decode()) if len(word) >= MIN_TERM_LETTERS - 1 else None
            kind = self.memo[word] = 0 if distance is None else 2 - distance
        return kind


def is_reported(text: str, words: list[tuple[int, int]], hit: int) -> bool:
    """Whether quotation marks enclose the hit or a reporting word precedes it, within the window."""
    start, end = words[hit]
    left, right = words[max(0, hit - WINDOW_WORDS)][0], words[min(len(words) - 1, hit + WINDOW_WORDS)][1]
    before, after = text[max(0, left - 1):start], text[end:right + 1]
    if any(before.count(a) % 2 == 1 if a == b else before.rfind(a) > before.rfind(b) for a, b in _QUOTES if b in after):
        return True
    return any(text[a:b].lower().encode() in REPORTING_WORDS for a, b in words[max(0, hit - WINDOW_WORDS):hit])


def hit_counts(text: str | None, lexicon: Lexicon) -> tuple[int, int, int]:
    """Terms, misspelled terms and reported ones of either kind in a text."""
    kinds = [lexicon.of(w) for w in plain_words(text)]
    if not any(kinds):
        return 0, 0, 0
    words = [m.span() for m in _PLAIN_WORD.finditer(text)]
    exact = misspelled = reported = 0
    for i, kind in enumerate(kinds):
        if kind:
            if is_reported(text, words, i):
                reported += 1
            elif kind == 2:
                exact += 1
            else:
                misspelled += 1
    return exact, misspelled, reported


def beginnings(text: str | None) -> set[str]:
    """Distinct words of a text and their beginnings, within the lengths of terms."""
    words = {w.decode() for w in plain_words(text) if len(w) >= MIN_TERM_LETTERS}
    return {w[:n] for w in words for n in range(MIN_TERM_LETTERS, min(len(w), MAX_TERM_LETTERS) + 1)}


def _documents_with(texts: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """(term, n): the number of texts with a word that begins so, for all terms or some."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(beginnings(text) if among is None else beginnings(text) & among)
                if len(counts) > MEMO_WORDS:
                    yield pd.DataFrame(list(counts.items()), columns=["term", "n"])
                    counts.clear()
        yield pd.DataFrame(list(counts.items()), columns=["term", "n"])

    return texts.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn_lexicon(docs: DataFrame) -> list[str]:
    """Words and beginnings whose share among documents with `toxic` 1 is far higher than among those
    with 0. A document counts once for each. Empty if one of the labels is missing.

    Only what a fixed share of the toxic documents has comes to the driver, which bounds it. Of terms
    that begin each other, the shortest telling one stands for all, drawn out while it loses nothing.
    """
    n = {r["toxic"]: r["n"] for r in docs.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not n.get(0) or not n.get(1):
        return []
    frequent = _documents_with(docs.filter("toxic = 1")).filter(F.col("n") >= max(2.0, MIN_SHARE * n[1]))
    toxic = {r["term"]: r["n"] for r in frequent.collect()}
    clean = {r["term"]: r["n"] for r in _documents_with(docs.filter("toxic = 0"), frozenset(toxic)).collect()}
    telling = {t for t, k in toxic.items()
               if (k + 0.5) / (n[1] + 1) >= MIN_RATIO * (clean.get(t, 0) + 0.5) / (n[0] + 1)}
    longer: dict[str, list[str]] = {}
    for term in telling:
        longer.setdefault(term[:-1], []).append(term)
    lexicon = []
    for term in sorted(t for t in telling if not any(t[:i] in telling for i in range(MIN_TERM_LETTERS, len(t)))):
        while (full := [t for t in longer.get(term, []) if toxic[t] == toxic[term]]):
            term = full[0]
        lexicon.append(term)
    return lexicon


def _fit(cells: pd.DataFrame) -> np.ndarray:
    """Logistic regression on counted cells of hits, by Newton's method with a small ridge."""
    x, n, positive = _inputs(cells), cells["n"].to_numpy(float), cells["toxic"].to_numpy(float)
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + ridge,
                               x.T @ (positive - n * p) - ridge @ weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _inputs(cells: pd.DataFrame) -> np.ndarray:
    hits = cells[["exact", "misspelled", "reported"]].to_numpy(float)
    return np.column_stack((np.ones(len(cells)), hits > 0, np.log1p(hits)))


def _drawn(labels: DataFrame, most: int) -> DataFrame:
    """The labels (`doc_id`, `toxic`), each once; if there are more than `most`, a part of about that size that
    the ids decide."""
    labels = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")).distinct()
    share = min(1.0, most / max(1, labels.count()))
    return labels.filter(F.abs(F.xxhash64("doc_id") / 2.0 ** 63) <= share)


def score_toxicity(docs: DataFrame, labels: DataFrame, trains_on: str = "true",
                   training_labels: int = TRAINING_LABELS) -> DataFrame:
    """`docs` with a struct column `toxicity`: `exact`, `misspelled`, `reported` (hits of each kind)
    and `score` (0 to 1).

    Learns from the rows of `docs` that fulfil the SQL condition `trains_on` and have a label (`doc_id`,
    `toxic` 0 or 1) that isn't null, of which about `training_labels` are drawn if there are more; a document
    with both labels counts with each. Null, empty and very short texts have no hits and get the score of
    other texts without hits. Without labels every score is 0. A column that is called `toxicity` already is replaced.
    """
    labels = F.broadcast(_drawn(labels, training_labels))
    training = stored(docs.filter(trains_on).select("doc_id", "text").join(labels, "doc_id").drop("doc_id"), "labelled")
    lexicon = docs.sparkSession.sparkContext.broadcast(Lexicon(learn_lexicon(training)))

    @F.pandas_udf("exact int, misspelled int, reported int")
    def hits(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([hit_counts(t, lexicon.value) for t in texts], columns=["exact", "misspelled", "reported"])

    cells = (training.select("toxic", hits("text").alias("h")).groupBy("h")
             .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).select("h.*", "n", "toxic").toPandas())
    score = F.lit(0.0)
    if len(cells):
        w = [float(x) for x in _fit(cells)]
        kinds = [F.col(f"toxicity.{k}") for k in ("exact", "misspelled", "reported")]
        margin = F.lit(w[0])
        for kind, there, amount in zip(kinds, w[1:4], w[4:]):
            margin = margin + (kind > 0).cast("double") * there + F.log1p(kind.cast("double")) * amount
        score = 1 / (1 + F.exp(-margin))
    return docs.withColumn("toxicity", hits("text")).withColumn(
        "toxicity", F.struct("toxicity.exact", "toxicity.misspelled", "toxicity.reported", score.alias("score")))


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", id_fold() == 0)
    scored = score_toxicity(docs, table(spark, data_dir, "labels"), "not held_out")
    return scored.select("doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"))
