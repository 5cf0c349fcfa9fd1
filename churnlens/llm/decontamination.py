"""Passages of benchmark items inside training documents, by an FM-index of each shard of documents.

A phrase is a window of consecutive item words; a shorter item is one phrase. Every task indexes its
documents shard by shard, searches all phrases backwards, locates the occurrences and merges them
into word spans. Only runs of words that items use, at least as long as the shortest phrase, enter an
index, because no occurrence can lie elsewhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.corpus import plain_words, stored, table
from churnlens.llm.fm_index import FMIndex

WINDOW_WORDS = 13
#: Words of one index; a longer document has an index of its own.
SHARD_WORDS = 1_000_000
#: Words of the items that are searched at once, which bounds what is broadcast.
BLOCK_WORDS = 1_000_000

HITS = "n_words long, n_hit long, starts array<long>, ends array<long>, item_ids array<long>"


class Phrases:
    """Distinct windows of some items, and the items of each."""

    def __init__(self, items: Iterable[tuple[int | None, list[bytes]]]):
        self.ids: dict[bytes, int] = {}
        owners = defaultdict(set)
        for item_id, words in items:
            symbols = [self.ids.setdefault(w, len(self.ids) + 1) for w in words]
            for i in range(max(1, len(symbols) - WINDOW_WORDS + 1) if symbols else 0):
                owners[tuple(symbols[i:i + WINDOW_WORDS])].add(item_id)
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.symbols = np.array([(0,) * (WINDOW_WORDS - len(p)) + p for p in owners], np.int64).reshape(-1, WINDOW_WORDS)
        self.owners = [sorted(x for x in o if x is not None) for o in owners.values()]


def occurrences(texts: list[list[bytes]], phrases: Phrases) -> Iterator[tuple[int, int, int, int]]:
    """(text, first word, word after the last, phrase) of every occurrence."""
    if not len(phrases.lengths):
        return
    sizes = np.array([len(t) + 1 for t in texts])
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    symbols = np.zeros(offsets[-1] + 1, np.int64)
    for words, at in zip(texts, offsets):
        symbols[at:at + len(words)] = np.fromiter(map(phrases.ids.get, words, repeat(0)), np.int64, len(words))
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (symbols != 0).view(np.int8)))))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= phrases.lengths.min()
    starts, ends = starts[long_enough], ends[long_enough] + 1  # with the separator that follows
    if not len(starts):
        return
    lengths = ends - starts
    places = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
    index = FMIndex(symbols[places])
    found, low, high = index.search(phrases.symbols, phrases.lengths)
    which = np.repeat(found, high - low)
    rows = np.repeat(low - np.concatenate(([0], np.cumsum(high - low)[:-1])), high - low) + np.arange(len(which))
    at = places[index.locate(rows)]
    text = np.searchsorted(offsets, at, "right") - 1
    first = at - offsets[text]
    yield from zip(text.tolist(), first.tolist(), (first + phrases.lengths[which]).tolist(), which.tolist())


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _shards(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    shard, size = [], 0
    for text in texts:
        words = plain_words(text)
        if shard and size + len(words) > SHARD_WORDS:
            yield shard
            shard, size = [], 0
        shard.append(words)
        size += len(words)
    yield shard


def _scan(phrases):
    """Column function from a text and its hits so far to its hits with these phrases."""

    @F.pandas_udf(HITS)
    def scan(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows, known = [], phrases.value
        for shard in _shards(texts):
            spans, owners = defaultdict(list), defaultdict(set)
            for text, start, end, phrase in occurrences(shard, known):
                spans[text].append((start, end))
                owners[text].update(known.owners[phrase])
            for i, words in enumerate(shard):
                old = before.iloc[len(rows)] if before["n_hit"].iat[len(rows)] > 0 else None
                if old is not None:
                    spans[i].extend(zip(old["starts"], old["ends"]))
                    owners[i].update(old["item_ids"])
                hit = merged(spans[i]) if i in spans else []
                rows.append((len(words), sum(e - s for s, e in hit), [s for s, _ in hit], [e for _, e in hit],
                             sorted(owners[i]) if i in owners else []))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "starts", "ends", "item_ids"])

    # Spark searches again for each use of a result that it takes for a repeatable one.
    return scan.asNondeterministic()


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        words = plain_words(text)
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item_id, words))
        size += len(words)
    yield block


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` with a column `benchmark_hits`: `n_words`, `n_hit` (words inside any occurrence),
    `starts` and `ends` (merged word spans, end excluded) and `item_ids` (items found, ascending).

    A null or empty text has no words and no hits, and an item without words is never found. Items
    that repeat an id count as one; an item without an id marks words but isn't listed. All columns
    of `docs` stay, but for one that is called `benchmark_hits` already.
    """
    docs = docs.withColumn("benchmark_hits", F.expr(
        "named_struct('n_words', 0L, 'n_hit', 0L, 'starts', array(0L), 'ends', array(0L), 'item_ids', array(0L))"))
    for i, block in enumerate(_blocks(items)):
        if i:
            docs = stored(docs, "passages")
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases(block))
        docs = docs.withColumn("benchmark_hits", _scan(phrases)("text", "benchmark_hits"))
    return docs


#: A word after all that stands between it and the one before. Each match starts where the last has ended, so a long
#: run of other characters is read once.
_TOKEN = r"\G[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LAST_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+$"


def without_passages(found: DataFrame) -> DataFrame:
    """What `find_benchmark_passages` returned, with the text of every passage cut out and all other text as it was.
    Null texts stay null. Words that only meet by the cut aren't searched again."""
    tokens = F.regexp_extract_all("text", F.lit(_TOKEN), F.lit(0))
    starts, ends = F.col("benchmark_hits.starts"), F.col("benchmark_hits.ends")

    def left(token: Column, at: Column) -> Column:
        inside = F.exists(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda s: (s["start"] <= at) & (at < s["end"]))
        return F.when(F.array_contains(starts, at.cast("long")), F.regexp_replace(token, _LAST_WORD, "")).when(inside, "").otherwise(token)

    rest = F.substr("text", F.length(F.array_join(tokens, "")) + 1)
    cut = F.concat(F.array_join(F.transform(tokens, left), ""), rest)
    return found.withColumn("text", F.when(F.col("benchmark_hits.n_hit") > 0, cut).otherwise(F.col("text")))


#: A document is contaminated if at least one word in twenty lies in a benchmark passage.
CONTAMINATED = "benchmark_hits.n_hit > 0 and 20 * benchmark_hits.n_hit >= benchmark_hits.n_words"


def documents_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in `benchmark` items, and a digest of the items' ids."""
    found = find_benchmark_passages(table(spark, data_dir, "documents").select("doc_id", "text"),
                                    table(spark, data_dir, "benchmark"))
    ids = F.expr("array_join(array_sort(cast(benchmark_hits.item_ids as array<string>)), ',')")
    return found.select("doc_id", "benchmark_hits.n_words", "benchmark_hits.n_hit",
                        F.size("benchmark_hits.item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"))
