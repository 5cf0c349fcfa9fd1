"""Phrases whose words occur together far more often than apart.

Every place in a text is a pointer to the words that follow it. Pointers are dealt over tasks by their
leading words, and each task sorts its own by a multikey quicksort: a pivot word splits them into less, equal
and greater ones, and the equal ones go on with the next word. The weight of an equal part is the count of its
phrase; a part below the least count is abandoned at once, with all phrases in it.

Before that, hashes are counted: of words and pairs, then of triples whose pairs are frequent, then of four words
whose triples are. So only pointers to frequent phrases travel.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.corpus import WordHashes, added_counts, mixed, stored, table

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one that holds it has this percentage of its count.
ABSORBED_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"
#: Words that a task holds at once, and pointers that it sorts at once.
CHUNK_WORDS, TASK_POINTERS = 200_000, 1_000_000
#: Distinct words whose counts a task adds up before it passes them on.
HELD_WORDS = 200_000
#: Bits of the filter of frequent hashes, whatever the size of the corpus; more bits let fewer others pass. A power of two.
FILTER_BITS = 1 << 27
#: Hashes are counted in equal parts of their range, with one for about so many characters of text.
PART_CHARS = 1 << 24

_BREAK = b"."
#: Turns the marks that end a piece, line ends among them, into one mark.
_MARKS = bytes(_BREAK[0] if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


def pieces(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, and a break at the end of each piece."""
    data = (text or "").encode().lower().translate(_MARKS) + _BREAK
    return data.replace(_BREAK, b" . ").split()


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """(lang, words) of many texts of a language together."""
    held: dict[str, list[bytes]] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words = held.setdefault(lang, [])
            words += pieces(text)
            if len(words) >= CHUNK_WORDS:
                yield lang, held.pop(lang)
        while sum(map(len, held.values())) >= CHUNK_WORDS:
            lang = max(held, key=lambda x: len(held[x]))
            yield lang, held.pop(lang)
    yield from held.items()


def _following(values: np.ndarray, n: int) -> np.ndarray:
    """Each place's value `n` places later; 0 behind the end."""
    return np.append(values[n:], np.zeros(min(n, len(values)), values.dtype))


class _Hashes:
    """Hashes of the phrases at every place of a chunk, and 0 where one would hold a break."""

    def __init__(self) -> None:
        self.words = WordHashes()

    def of(self, lang: str, words: list[bytes], longest: int) -> Iterator[np.ndarray]:
        word = self.words.of(words, len(words))
        is_word = word != np.uint64(self.words[_BREAK])
        inside, phrase = is_word, word + np.uint64(self.words[b"lang " + lang.encode()])
        yield np.where(inside, mixed(phrase), 0)
        for n in range(1, longest):
            inside = inside & _following(is_word, n)
            phrase = mixed(phrase) + _following(word, n)
            yield np.where(inside, mixed(phrase), 0)


def _leading(hashes: np.ndarray, values: int, skipped: int = 1) -> np.ndarray:
    """The leading bits of 64-bit hashes that tell `values` apart, a power of two, after those that tell `skipped`."""
    return (hashes << np.uint64(skipped.bit_length() - 1)) >> np.uint64(65 - values.bit_length())


def _may_be_frequent(phrase: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bit = _leading(phrase, 8 * len(bits)).view(np.int64)
    return (phrase > 0) & (bits[bit >> 3] >> (bit & 7) & 1 > 0)


def _parts(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, list[slice]]:
    """The parts of the range of hashes that have any, and the places of theirs. `hashes` ascend."""
    found, first = np.unique(_leading(hashes, parts), return_index=True)
    return found.astype(np.int64), [slice(i, j) for i, j in zip(first, np.append(first[1:], len(hashes)))]


def _packed(hashes: np.ndarray, counts: np.ndarray, parts: int) -> pd.DataFrame:
    """A row for each part: 32 bits of each of its hashes, and their counts."""
    found, places = _parts(hashes, parts)
    rest, counts = _leading(hashes, 1 << 32, parts).astype(np.uint32), counts.astype(np.uint32)
    return pd.DataFrame({"part": found, "hashes": [rest[at].tobytes() for at in places],
                         "counts": [counts[at].tobytes() for at in places]})


def _counter(size: int, bits, parts: int):
    """Function that counts the hashes of all phrases of `size` words whose parts may be frequent; for pairs, of all
    pairs and words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, none = _Hashes(), (np.empty(0, np.uint64), np.empty(0, np.int64))
        singles = none
        for lang, words in _chunks(batches):
            *_, shorter, phrases = hashes.of(lang, words, size)
            if size == 2:
                # Words come again in later chunks, most pairs don't.
                singles = added_counts([singles, np.unique(shorter[shorter > 0], return_counts=True)])
            else:
                known = _may_be_frequent(shorter, bits.value)
                phrases = phrases[known & _following(known, 1)]
            yield _packed(*np.unique(phrases[phrases > 0], return_counts=True), parts)
            if len(singles[0]) >= HELD_WORDS:
                yield _packed(*singles, parts)
                singles = none
        yield _packed(*singles, parts)
    return count


def _marked(least: int, bits: int):
    """Function that adds up the counts of a part, and marks the frequent hashes in its `bits` bits of the filter."""
    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = (np.frombuffer(b"".join(rows[c]), np.uint32) for c in ("hashes", "counts"))
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        frequent = hashes[first][np.add.reduceat(counts[order], first, dtype=np.int64) >= least]
        marks = np.zeros(bits, bool)
        marks[_leading(frequent.astype(np.uint64) << np.uint64(32), bits).view(np.int64)] = True
        return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [np.packbits(marks, bitorder="little").tobytes()]})
    return mark


def _frequent_hashes(docs: DataFrame, least: int, parts: int) -> np.ndarray:
    """Bytes of a bit set that holds the hash of every phrase of one to four words with at least `least` occurrences."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for size in range(2, LONGEST + 1):
        known = docs.sparkSession.sparkContext.broadcast(bits)
        counts = docs.mapInPandas(_counter(size, known, parts), "part long, hashes binary, counts binary")
        found = counts.groupBy("part").applyInPandas(_marked(least, FILTER_BITS // parts), "part long, bits binary").collect()
        bits = bits.copy()
        for row in found:
            part = np.frombuffer(row["bits"], np.uint8)
            bits[row["part"] * len(part):][:len(part)] |= part
    return bits


def _pointers(docs: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """(lang, w1 to w4, n): words from a place on while they may be frequent, and the number of places with these words.

    Pointers travel in compressed blocks, dealt by the hashes of their words.
    """
    bits = docs.sparkSession.sparkContext.broadcast(frequent)

    def point(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for lang, words in _chunks(batches):
            phrases = list(hashes.of(lang, words, LONGEST))
            goes_on = np.ones(len(words), bool)
            length = np.zeros(len(words), np.int64)
            for found in phrases:
                goes_on = goes_on & _may_be_frequent(found, bits.value)
                length += goes_on
            keys = np.choose(length, [np.zeros_like(phrases[0]), *phrases])
            places = np.flatnonzero(phrases[0] > 0)
            keys, first, counts = np.unique(keys[places], return_index=True, return_counts=True)
            first, counts = places[first], counts.astype(np.uint32)
            texts = [b" ".join(words[at:at + n]) for at, n in zip(first.tolist(), length[first].tolist())]
            part, blocks = _parts(keys, parts)
            yield pd.DataFrame({"lang": lang, "part": part, "counts": [counts[at].tobytes() for at in blocks],
                                "phrases": [zlib.compress(b"\n".join(texts[at]), 1) for at in blocks]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        held = Counter()
        for phrases, counts in zip(rows["phrases"], rows["counts"]):
            for phrase, n in zip(zlib.decompress(phrases).split(b"\n"), np.frombuffer(counts, np.uint32).tolist()):
                held[phrase] += n
        lang = rows["lang"].iloc[0]
        words = ((phrase.split(), n) for phrase, n in held.items())
        return pd.DataFrame([(lang, *w, *[None] * (LONGEST - len(w)), n) for w, n in words], columns=["lang", *_WORDS, "n"])

    blocks = docs.mapInPandas(point, "lang string, part long, counts binary, phrases binary")
    return blocks.groupBy("lang", "part").applyInPandas(add, f"lang string, {', '.join(w + ' binary' for w in _WORDS)}, n long")


def equal_parts(words: list[np.ndarray], weights: np.ndarray, least: int, keep: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(a pointer, length, weight) of each phrase with at least `least` occurrences, by multikey quicksort.

    `words` holds the numbers of the first, second, ... word of every pointer, with -1 behind the last. Phrases
    of the pointers `keep` are given whatever their weight.
    """
    limits = weights.copy()
    limits[keep] += least
    parts = [(np.arange(len(weights)), 0)] if len(weights) else []
    while parts:
        pointers, depth = parts.pop()
        keys = words[depth][pointers]
        pivot = keys[len(keys) // 2]
        for side in (keys < pivot, keys > pivot):
            part = pointers[side]
            if limits[part].sum() >= least:
                parts.append((part, depth))
        equal = pointers[keys == pivot]
        if pivot >= 0 and limits[equal].sum() >= least:
            yield equal[0], depth + 1, weights[equal].sum()
            if depth + 1 < len(words):
                parts.append((equal, depth + 1))


def _sort(least: int):
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["lang", *_WORDS, "n"]), *batches], ignore_index=True)
        if rows.empty:
            return
        numbers = [pd.factorize(rows[c], sort=True)[0] for c in ("lang", *_WORDS)]
        # The phrases of the first and the last pointer may go on in other tasks.
        ends = []
        for end in (np.min, np.max):
            at = np.arange(len(rows))
            for column in numbers:
                at = at[column[at] == end(column[at])]
            ends.append(at[0])
        found = np.array([*equal_parts(numbers, rows["n"].to_numpy(np.int64), least, np.unique(ends))], np.int64)
        texts = rows[_WORDS].to_numpy()
        yield pd.DataFrame({
            "lang": rows["lang"].to_numpy()[found[:, 0]], "size": found[:, 1] - 1,
            "phrase": [b" ".join(texts[i, :n - 1]).decode() for i, n, _ in found], "n": found[:, 2]})
    return sort


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, size, phrase, n) of all phrases of one to four words with at least `least` occurrences, the words
    joined by spaces. The empty phrase, of size 0, stands for all words of its language.

    Parts that end at the border of a task are added up, so a phrase of any weight can be dealt over many tasks.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = min(2 << (chars // PART_CHARS).bit_length(), FILTER_BITS // 8)
    pointers = stored(_pointers(docs, _frequent_hashes(docs, least, parts), parts), "pointers")
    tasks = pointers.count() // TASK_POINTERS + 1
    parts = pointers.repartitionByRange(tasks, "lang", *_WORDS).mapInPandas(
        _sort(least), "lang string, size int, phrase string, n long")
    return parts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _part(first: Column, n: Column) -> Column:
    return F.array_join(F.slice("words", first, n), " ")


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of each language by how far the count `a` of a
    phrase reaches the counts `l` and `r` of its parts, at the cut where it does so least.

    Null texts count as empty, and a null `lang` as `und`. Repeated rows count each time; other columns are
    ignored. A phrase goes if a longer one with nearly its count holds it. Equal scores go by `a`, then by phrase
    in byte order. An empty table gives no phrases.
    """
    phrases = stored(frequent_phrases(docs, least), "phrases").withColumn("words", F.split("phrase", " "))
    candidates = phrases.filter("size > 1").withColumnRenamed("n", "a")
    # Counts of the parts at every cut. Each part is frequent, as the phrase is.
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"),
        _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    counts = phrases.filter("size > 0")
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("(2000000 * cast(a as decimal(20))) div (cast(l as decimal(20)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Phrases inside longer ones, with the largest count of these.
    inside = (candidates.filter("size > 2").withColumn("k", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)))
              .groupBy("lang", _part(F.col("start"), F.col("k")).alias("phrase")).agg(F.max("a").alias("longer")))
    absorbed = F.expr(f"100 * cast(longer as decimal(20)) >= {ABSORBED_PERCENT} * cast(a as decimal(20))")
    left = weakest.join(inside, ["lang", "phrase"], "left").filter(~F.coalesce(absorbed, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    totals = phrases.filter("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def documents_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of `documents`."""
    return mine_collocations(table(spark, data_dir, "documents"))
