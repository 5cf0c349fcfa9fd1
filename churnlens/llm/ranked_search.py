"""Documents that match search texts best, by their rare and frequent terms.

A document is a vector that holds the impact of each search term in it. Vectors are ordered by length and cut
into buckets. A search text skips a bucket if even the longest vector in it is too short, by the Cauchy-Schwarz
inequality, to reach the results found so far. Inside a bucket, the coordinates with the largest products are
summed first, and what a document can still gain from the others is bounded by the rest of its length. Only
documents that can still compete are scored in full, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.corpus import plain_words, stored, table

TOP = 20
#: Characters of the search texts that are looked for at once, which bounds what is broadcast.
BLOCK_CHARACTERS = 5_000_000
BUCKET_ROWS = 4096
#: Coordinates of a search text that are summed before documents are filtered.
FIRST_TERMS = 6

_VECTOR = "doc_id long, terms binary, values binary"


def impact(tf: np.ndarray, words: int, documents: int, all_words: int) -> np.ndarray:
    """Saturating impact of a term with `tf` occurrences in a document of `words` terms, which is held against the
    mean length of documents."""
    m = 100 - 25 + 25 * words * documents // all_words
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


def weight(df: int, documents: int) -> int:
    """Weight of a term that `df` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))


class Searches:
    """Search texts as counts of numbered terms."""

    def __init__(self, texts: list[tuple[object, str | None]]):
        self.numbers: dict[bytes, int] = {}
        self.items, self.terms, self.counts = [], [], []
        for item, text in texts:
            counts = Counter(self.numbers.setdefault(w, len(self.numbers)) for w in plain_words(text))
            self.items.append(item)
            self.terms.append(np.fromiter(counts.keys(), np.int64, len(counts)))
            self.counts.append(np.fromiter(counts.values(), np.int64, len(counts)))


class Bucket:
    """Impact vectors in falling order of length, also by coordinate."""

    def __init__(self, ids: np.ndarray, terms: list[np.ndarray], values: list[np.ndarray], n_terms: int):
        self.ids = ids
        self.sizes = np.array([len(t) for t in terms], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms, self.values = np.concatenate(terms), np.concatenate(values)
        rows = np.repeat(np.arange(len(ids)), self.sizes)
        self.squares = np.bincount(rows, self.values.astype(float) ** 2, len(ids))
        order = np.argsort(self.terms, kind="stable")
        self.by_term = np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        self.term_rows, self.term_values = rows[order], self.values[order]

    def competitors(self, terms: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
        """Rows that may score `least` or more."""
        length = math.sqrt((counts.astype(float) ** 2).sum())
        if length * math.sqrt(self.squares.max()) * (1 + 1e-9) < least:
            return np.empty(0, np.int64)
        spans = [slice(self.by_term[t], self.by_term[t + 1]) for t in terms]
        most = np.array([c * self.term_values[s].max(initial=0) for c, s in zip(counts, spans)])
        order = np.argsort(-most)
        first, others = order[:FIRST_TERMS], order[FIRST_TERMS:]
        partial, used = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for i in first:
            rows, values = self.term_rows[spans[i]], self.term_values[spans[i]].astype(float)
            partial[rows] += counts[i] * values
            used[rows] += values ** 2
        rest = math.sqrt((counts[others].astype(float) ** 2).sum()) * np.sqrt(np.maximum(self.squares - used, 0))
        return np.flatnonzero((partial + np.minimum(rest, most[others].sum())) * (1 + 1e-9) + 1 >= least)

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products of some rows with a query that has a count for every term."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        sums = np.concatenate(([0], np.cumsum(query[self.terms[at]] * self.values[at])))
        return sums[ends] - sums[ends - sizes]


def _search(searches: Searches, top: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(searches.items)
        query = np.zeros(len(searches.numbers), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BUCKET_ROWS):
                rows = batch[start:start + BUCKET_ROWS]
                bucket = Bucket(rows["doc_id"].to_numpy(np.int64), [np.frombuffer(x, np.int64) for x in rows["terms"]],
                                [np.frombuffer(x, np.int64) for x in rows["values"]], len(query))
                for i, (terms, counts) in enumerate(zip(searches.terms, searches.counts)):
                    ids, scores = best[i]
                    found = bucket.competitors(terms, counts, scores[-1] if len(scores) == top else 1)
                    if len(found):
                        query[terms] = counts
                        new = bucket.scores(found, query)
                        query[terms] = 0
                        ids, scores = np.append(ids, bucket.ids[found][new > 0]), np.append(scores, new[new > 0])
                        order = np.lexsort((ids, -scores))[:top]
                        best[i] = ids[order], scores[order]
        for i, (ids, scores) in enumerate(best):
            yield pd.DataFrame({"search": i, "doc_id": ids, "score": scores})
    return search


def _occurrences(docs: DataFrame, searches: Searches) -> DataFrame:
    """(doc_id, words, terms, tf) of each document with words: the search terms in it and how often they occur."""
    numbers = docs.sparkSession.sparkContext.broadcast(searches.numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = numbers.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = plain_words(text)
                if words:
                    found = Counter(map(number, words))
                    found.pop(None, None)
                    rows.append((doc_id, len(words), list(found.keys()), list(found.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "words", "terms", "tf"])

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInPandas(
        count, "doc_id long, words long, terms array<int>, tf array<int>")


def _search_block(docs: DataFrame, searches: Searches, top: int) -> DataFrame:
    """(search, doc_id, score) of the best documents of each task for each search text."""
    spark = docs.sparkSession
    found = stored(_occurrences(docs, searches), "occurrences")
    documents, all_words = found.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    weights = np.zeros(len(searches.numbers), np.int64)
    for term, df in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = weight(df, documents)
    weights = spark.sparkContext.broadcast(weights)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, words, terms, tf in batch.itertuples(index=False):
                terms = np.asarray(terms, np.int64)
                values = weights.value[terms] * impact(np.asarray(tf, np.int64), words, documents, all_words)
                rows.append((doc_id, terms.tobytes(), values.tobytes(), math.sqrt((values.astype(float) ** 2).sum())))
            yield pd.DataFrame(rows, columns=["doc_id", "terms", "values", "length"])

    # Many copies of a text have one length, so the id takes part in dealing them out.
    ordered = (found.filter(F.size("terms") > 0).mapInPandas(vectors, f"{_VECTOR}, length double")
               .repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"), "doc_id"))
    return ordered.drop("length").mapInPandas(_search(searches, top), "search int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the documents (`doc_id`, `text`) with the highest scores above 0 for each row
    of `items` (`item_id`, `text`); equal scores go by doc_id.

    A null or empty text has no terms: such an item finds nothing, such a document is neither found nor counted.
    Documents without an id take no part. Repeated documents are found each for itself, repeated items give their
    results each for itself. Other columns are ignored. Items are searched in blocks of bounded size, and all
    documents are read for each block.
    """
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS + 1
    numbered = stored(items.select("item_id", "text", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))
                                   .alias("block")), "items")
    results = []
    for block in range(blocks):
        rows = numbered.filter(F.col("block") == block).select("item_id", "text").collect()
        searches = Searches([(r["item_id"], r["text"]) for r in rows])
        found = _search_block(docs, searches, top)
        best = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
        names = docs.sparkSession.createDataFrame(list(enumerate(searches.items)),
                                                  f"search int, item_id {dict(items.dtypes)['item_id']}")
        results.append(ranked.join(F.broadcast(names), "search").select("item_id", "rank", "doc_id", "score"))
    result = results[0]
    for more in results[1:]:
        result = result.unionByName(more)
    return result


def documents_ranked_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each item of `benchmark` best."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
