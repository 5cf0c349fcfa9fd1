"""Language of a document by rank-order profiles of letter n-grams.

A language's profile ranks its most frequent n-grams of one to three letters, counted over all its
training documents. A document ranks its own in the same way; its distance to a profile is the sum of
the rank differences, where an n-gram that the profile lacks counts as a whole profile's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.corpus import added_counts, id_fold, table

PROFILE_SIZE = 300
UNKNOWN = "und"
_SPACE = 0x20
#: N-grams are counted in a dense table if it has at most so many cells.
_DENSE_CELLS = 1 << 22
#: Characters whose n-grams are counted at once, and distinct n-grams whose sums a task holds.
RUN_LETTERS, HELD_GRAMS = 1 << 18, 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_runs(text: str | None) -> Iterator[tuple[np.ndarray, int]]:
    """Code points in lower case, with one space for each run of other characters and at both ends, in runs of
    bounded length. The number of points that a run repeats from the one before goes with it. None without letters."""
    text = (text or "").lower()
    if not any(map(str.isalpha, text)):
        return
    last, repeated = np.array([_SPACE]), 0
    for start in range(0, len(text), RUN_LETTERS):
        run = np.frombuffer(text[start:start + RUN_LETTERS].encode("utf-32-le"), np.uint32)
        end = [_SPACE] if start + RUN_LETTERS >= len(text) else []
        points = np.concatenate((last, np.where(_letters()[run], run, _SPACE), end)).astype(np.int64)
        points = points[np.concatenate(([True], (points[1:] != _SPACE) | (points[:-1] != _SPACE)))]
        yield points, repeated
        last = points[-2:]
        repeated = len(last)


def ngram_counts(points: np.ndarray, repeated: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, ascending, and their counts, without those that end in the
    first `repeated` points. An n-gram is a number with 21 bits a character."""
    there = np.bincount(points) > 0
    alphabet = np.flatnonzero(there)
    size = len(alphabet) + 1
    one = np.cumsum(there)[points]
    two = one[:-1] * size + one[1:]
    three = two[:-1] * size + one[2:]
    grams = np.concatenate((one[repeated:], two[max(0, repeated - 1):], three[max(0, repeated - 2):]))
    if size ** 3 <= max(_DENSE_CELLS, len(grams)):
        table_ = np.bincount(grams)
        grams = np.flatnonzero(table_)
        counts = table_[grams]
    else:
        grams, counts = np.unique(grams, return_counts=True)
    points_of = np.concatenate(([0], alphabet))
    high, middle, low = grams // size ** 2, grams // size % size, grams % size
    return (points_of[high] << 42) | (points_of[middle] << 21) | points_of[low], counts


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams; ties go to the smaller."""
    if len(grams) > PROFILE_SIZE:
        enough = counts >= np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        grams, counts = grams[enough], counts[enough]
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


class _Counts:
    """N-grams of the texts of one language."""

    def __init__(self) -> None:
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.grams, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, text: str | None) -> None:
        for points, repeated in letter_runs(text):
            if repeated:
                self._add(points, repeated)
            else:
                self.waiting.append(points)
                self.n_waiting += len(points)
            if self.n_waiting >= RUN_LETTERS:
                self.count()

    def count(self) -> int:
        if self.waiting:
            self._add(np.concatenate(self.waiting))
            self.waiting, self.n_waiting = [], 0
        return len(self.grams)

    def _add(self, points: np.ndarray, repeated: int = 0) -> None:
        self.grams, self.counts = added_counts([(self.grams, self.counts), ngram_counts(points, repeated)])

    def frame(self, lang: str) -> pd.DataFrame:
        self.count()
        grams, counts = self.grams, self.counts
        # Two spaces in a row stand only between texts.
        both, mask = _SPACE << 21 | _SPACE, (1 << 42) - 1
        inside = (grams & mask != both) & (grams >> 21 != both)
        return pd.DataFrame({"lang": lang, "gram": grams[inside], "n": counts[inside]})


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[str, _Counts] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held.setdefault(lang, _Counts()).add(text)
        if sum(c.count() for c in held.values()) > HELD_GRAMS:
            yield from (c.frame(lang) for lang, c in held.items())
            held = {}
    yield from (c.frame(lang) for lang, c in held.items())


def language_profiles(docs: DataFrame) -> DataFrame:
    """(lang, gram, rank) of the most frequent n-grams in the texts of each `lang` that isn't null."""
    counts = docs.filter("lang is not null").select("lang", "text").mapInPandas(_count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order) - 1)
            .filter(F.col("rank") < PROFILE_SIZE).select("lang", "gram", "rank"))


def identify_languages(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """`docs` with a struct column `language`: `lang_pred` and `score` (0 to 1, higher: closer).

    A text without letters, also a null one, is `und` with score 0, and so is every text if there are
    no profiles. Equal distances go to the first language in code point order. A column that is called
    `language` already is replaced. The profiles, a few hundred rows for each language, are broadcast.
    """
    rows = profiles.toPandas()
    langs = sorted(rows["lang"].unique())
    known = np.unique(rows["gram"].to_numpy(np.int64))
    ranks = np.full((len(langs), len(known) + 1), -1)
    ranks[rows["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(np.int64),
          np.searchsorted(known, rows["gram"].to_numpy(np.int64))] = rows["rank"]

    def language(text: str | None) -> tuple[str, float]:
        runs = [ngram_counts(*run) for run in letter_runs(text)]
        if not runs or not langs:
            return UNKNOWN, 0.0
        grams = _ranked(*added_counts(runs))
        at = np.searchsorted(known, grams)
        at = np.where(np.append(known, -1)[at] == grams, at, len(known))
        theirs = ranks[:, at]
        distance = np.where(theirs < 0, PROFILE_SIZE, np.abs(theirs - np.arange(len(grams)))).sum(axis=1)
        best = int(distance.argmin())
        return langs[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(grams))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([language(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("language", identify("text"))


def documents_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the four fifths of them that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", id_fold() == 0)
    found = identify_languages(docs.drop("lang"), language_profiles(docs.filter("not held_out")))
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score")
