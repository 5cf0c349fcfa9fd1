"""Log probability of documents under causal self-attention over subwords, and under word counts.

A text is the sequence of all subwords of its words, and an end. The attention model gives the probability
of each from those before it. Training is data parallel: training documents are cut into windows that cover
all their subwords, each task trains on its own, and the weights are averaged.

The subwords of a word multiply to its probability under attention. Attention knows how unusual words are built,
counts know the usual ones, so the score of a word that the training texts have is the mean of both probabilities.

Counts of frequent words, at most HEAD_WORDS, are broadcast. All other words are joined to their counts.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.attention import LEARNING_RATE, STEP_WINDOWS, WINDOW, Training, Tree, new_model, symbol_scores, windows_of
from churnlens.llm.corpus import MEMO_WORDS, id_fold, spaced_words, stored, table

HEAD_WORDS = 500_000
#: Short rounds of training, after which the tasks' weights are averaged, before the one over all windows. The steps of
#: a task in a short round are the fewest of the last one too.
SHORT_ROUNDS, STEPS = 2, 100
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the tokenizer of these ranks parts a text before it looks for subwords.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of the weights that are averaged on their own.
PARTS = 256
#: The end of a text counts as a word; no word is empty.
END = b""


class Vocabulary:
    """Hashes of the words that a task meets. The words have numbers; when there are too many of them, it
    starts again."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.hashes = array("q")

    def _add(self, word: bytes) -> int:
        self.hashes.append(xxhash.xxh3_64_intdigest(word) - (1 << 63))
        number = self.numbers[word] = len(self.numbers)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the words."""
        known, add = self.numbers.get, self._add
        return np.array([n if (n := known(w)) is not None else add(w) for w in words], np.int64)

    def hash_array(self) -> np.ndarray:
        """Hashes of all numbers."""
        return np.frombuffer(self.hashes, np.int64).copy()

    def full(self) -> bool:
        return len(self.numbers) > MEMO_WORDS

    def clear(self) -> None:
        self.numbers.clear()
        self.hashes = array("q")


def _tokens(text: str | None) -> list[bytes]:
    return [*spaced_words(text), END]


class Subwords:
    """Symbols of texts: the tokenizer's ids of the words, in lower case and each after a space, and an end."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = len(ranks)
        self.sizes = np.ones(self.end + 1, np.int64)  # bytes; one for the end
        self.sizes[list(ranks.values())] = [len(piece) for piece in ranks]

    def of(self, text: str | None) -> np.ndarray:
        words = b"".join(b" " + word for word in spaced_words(text)).decode()
        return np.array([*self.encoding.encode_ordinary(words), self.end], np.int32)

    def first_of_words(self, symbols: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Where the symbols of each of the words, the last of which is the end, begin in those of their text."""
        return np.searchsorted(np.cumsum(self.sizes[symbols]), np.cumsum([0] + [len(w) + 1 for w in words[:-1]]), "right")


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): the hash and count of each word of all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, counts = Vocabulary(), Counter()

        def counted() -> pd.DataFrame:
            at = vocabulary.of(list(counts))
            return pd.DataFrame({"word": vocabulary.hash_array()[at], "n": list(counts.values())})

        for batch in batches:
            for text in batch["text"]:
                counts.update(_tokens(text))
            if len(counts) > MEMO_WORDS:
                yield counted()
                counts.clear()
                vocabulary.clear()
        if counts:
            yield counted()

    counts = texts.select("text").mapInPandas(count, "word long, n long")
    return stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")


class Model:
    """What a task needs to score texts: counts, the tree of subwords and the attention weights."""

    def __init__(self, tokens: int, words: int, tree: Tree, weights: dict[str, np.ndarray]):
        """`tokens` and `words`: all and distinct words of the training texts."""
        self.tokens, self.size = tokens, np.log10(tokens + 0.5 * (words + 1))
        self.tree, self.weights = tree, weights
        self.head, self.head_counts = np.empty(0, np.int64), np.empty(0, np.int64)


def _windows(texts: DataFrame, ranks) -> DataFrame:
    """The windows of subwords that cover each text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = Subwords(ranks.value)
        for batch in batches:
            yield pd.DataFrame({"symbols": [
                windows_of(np.append(np.int32(subwords.end + 1), subwords.of(text))).tobytes() for text in batch["text"]]})

    return stored(texts.select("text").mapInPandas(cut, "symbols binary"), "windows")


def _read(batch: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(batch["symbols"]), np.int32).reshape(-1, WINDOW + 1)


def _tree(windows: DataFrame, symbols: int) -> Tree:
    """The tree of all subwords and the end, by their counts in the windows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(symbols, np.int64)
        for batch in batches:
            targets = _read(batch)[:, 1:]
            counts += np.bincount(targets[targets >= 0], minlength=symbols)
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"symbol": found, "n": counts[found]})

    found = windows.mapInPandas(count, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n")).toPandas()
    return Tree(np.bincount(found["symbol"].astype(int), found["n"], symbols) + 0.5)


def _average(parts: pd.DataFrame) -> pd.DataFrame:
    values = np.zeros(len(parts["weights"].iloc[0]) // 4)
    for weights, n in zip(parts["weights"], parts["n"]):
        values += np.frombuffer(weights, np.float32) * (n / parts["n"].sum())
    return pd.DataFrame({"part": parts["part"].iloc[:1], "weights": [values.astype(np.float32).tobytes()]})


def train(windows: DataFrame, tree: Tree, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Weights after rounds in which each task trains on its windows and the results are averaged by their numbers of
    windows. Some short rounds bring the tasks onto one way; the last one passes over all windows."""
    names, shapes = list(weights), [w.shape for w in weights.values()]
    paths = windows.sparkSession.sparkContext.broadcast(tree)
    for turn in range(SHORT_ROUNDS + 1):
        start = windows.sparkSession.sparkContext.broadcast(weights)

        def one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            training, n = Training(start.value, paths.value, LEARNING_RATE / 2 ** turn), 0
            first = np.empty((0, WINDOW + 1), np.int32)
            for batch in batches:
                symbols = _read(batch)
                n += len(symbols)
                first = np.concatenate((first, symbols[:STEPS * STEP_WINDOWS - len(first)]))
                if turn == SHORT_ROUNDS:
                    training.learn(symbols)
                elif len(first) == STEPS * STEP_WINDOWS:
                    break
            while n and training.steps < STEPS:
                training.learn(first)
            if n:
                parts = np.array_split(np.concatenate([training.m[k].ravel() for k in names]), PARTS)
                yield pd.DataFrame({"part": range(PARTS), "weights": [p.tobytes() for p in parts], "n": n})

        parts = windows.mapInPandas(one, "part int, weights binary, n long").groupBy("part").applyInPandas(
            _average, "part int, weights binary").toPandas()
        if not len(parts):
            return weights
        flat = np.frombuffer(b"".join(parts.sort_values("part")["weights"]), np.float32)
        own = np.split(flat, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
        weights = {k: p.reshape(s) for k, p, s in zip(names, own, shapes)}
    return weights


def mean_log(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log10 of the means of probabilities that are given by their logarithms."""
    return np.logaddexp2(a * np.log2(10), b * np.log2(10)) / np.log2(10) - np.log10(2)


def _score(ranks, model):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, subwords, m = Vocabulary(), Subwords(ranks.value), model.value
        known = np.empty(0, np.int64)  # counts of the vocabulary's words
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = batch.iloc[i:i + 256]
                words = [_tokens(text) for text in rows["text"]]
                texts, symbols = [vocabulary.of(w) for w in words], [subwords.of(text) for text in rows["text"]]
                new, hashes = np.concatenate(texts), vocabulary.hash_array()
                lengths = np.array([len(t) for t in texts])
                owner = np.repeat(np.arange(len(texts)), lengths)
                fresh = slice(len(known), None)
                at = np.minimum(np.searchsorted(m.head, hashes[fresh]), max(0, len(m.head) - 1))
                found = np.where(m.head[at] == hashes[fresh], m.head_counts[at], 0) if len(m.head) else 0 * hashes[fresh]
                known = np.concatenate((known, found))
                counts = known[new]
                logs = np.where(counts > 0, np.log10(counts + 0.5), 0)
                rare = counts == 0
                before = np.cumsum([0] + [len(s) for s in symbols[:-1]])
                starts = np.concatenate([n + subwords.first_of_words(s, w) for n, s, w in zip(before, symbols, words)])
                attention = np.add.reduceat(symbol_scores(m.weights, m.tree, symbols), starts)
                parts = np.cumsum(np.bincount(owner[rare], minlength=len(texts)))[:-1]
                yield pd.DataFrame({
                    "row": rows["row"].to_numpy(), "doc_id": rows["doc_id"].to_numpy(), "n_tokens": lengths,
                    "known": np.bincount(owner, counts > 0, len(texts)).astype(np.int64),
                    "logs": np.bincount(owner, logs, len(texts)),
                    "score": np.bincount(owner, np.where(rare, 0, mean_log(attention, np.log10(counts + 0.5) - m.size)), len(texts)),
                    "rare": np.split(hashes[new][rare], parts), "attention": np.split(attention[rare], parts)})
                if vocabulary.full():
                    vocabulary.clear()
                    known = np.empty(0, np.int64)

    return score


def score_texts(docs: DataFrame, trains_on: str = "true", tokenizer_dir: str | None = None) -> DataFrame:
    """`doc_id`, `n_tokens`, `n_known` (tokens that the training texts have), `train_tokens`, `base_score`
    (log10 probability from smoothed word counts) and `score` (that from attention over all subwords of the
    same words and, for words that the training texts have, from both) for each row of `docs`.

    Learns from the rows that fulfil the SQL condition `trains_on`. Tokens are the words and one end, so a
    null or empty text has one. Repeated rows stay apart; other columns are ignored. Without training
    texts the counts are those of a single end. `tokenizer_dir` holds the subword ranks and is
    TOKENIZER_DIR if not given.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        ranks = spark.sparkContext.broadcast({base64.b64decode(a): int(b) for a, b in map(bytes.split, f)})
    training = docs.filter(trains_on).select("text")
    words = count_words(training)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    windows = _windows(training, ranks)
    tree = _tree(windows, len(ranks.value) + 1)
    model = Model(total["n"], total["words"], tree, train(windows, tree, new_model(tree)))

    level = F.floor(F.log2("n")).alias("level")
    levels, least, head = words.groupBy(level).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect(), None, 0
    for r in levels:
        head += r["words"]
        if head > HEAD_WORDS:
            break
        least = 2 ** r["level"]
    frequent = F.col("n") >= (least if least is not None else float("inf"))
    rows = words.filter(frequent).select("word", "n").toPandas().sort_values("word")
    model.head, model.head_counts = rows["word"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)

    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        _score(ranks, spark.sparkContext.broadcast(model)),
        "row long, doc_id long, n_tokens long, known long, logs double, score double, rare array<long>, attention array<double>"),
                    "scored")
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), "attention")))
    rare = rare.join(words.filter(~frequent).select("word", "n"), "word", "left")
    # The larger probability stays outside the logarithm, so the smaller one cannot become nothing.
    a, b = F.col("attention"), F.log10(F.col("n") + 0.5) - float(model.size)
    both = F.greatest(a, b) + F.log10((1 + F.pow(F.lit(10.0), -F.abs(a - b))) / 2)
    rare = rare.groupBy("row").agg(F.count("n").alias("rare_known"),
                                   F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
                                   F.sum(F.coalesce(both, a - math.log10(2))).alias("rare_score"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare", "attention").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(model.size)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def documents_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from the four fifths of them that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", id_fold() == 1)
    scores = score_texts(docs, "not held_out")
    return scores.select("doc_id", (id_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
