"""Quality of documents by the votes of their nearest labelled neighbours.

A text is described by how often its kinds of characters follow each other and by how soon its words come
again. The singular vectors of the labelled texts' descriptions span a latent space. There, every document is
compared with all labelled ones, block by block, and the closest vote with the weight of their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.corpus import id_fold, table

#: Labelled documents that vote, about; of more, a random part is drawn. They are broadcast.
VOTERS = 8_000
#: Length of a latent vector, and the neighbours that are asked.
DIMENSIONS, NEIGHBOURS = 32, 15
#: How fast a neighbour's weight falls with its distance.
SHARPNESS = 20.0
#: Documents that are compared with the labelled ones at once.
BLOCK_ROWS = 512
#: Kinds of ASCII characters beside letters, digits and other symbols.
_KINDS = [" \t", "\n\r\x0b\x0c", ".", ",", "!?", ";:", "'\"()[]{}-"]
_LOWER, _UPPER, _DIGIT, _SYMBOL, _SPECIAL = range(5)
_N_KINDS = _SPECIAL + len(_KINDS)
_NEWLINE = _SPECIAL + 1
#: Distances between a word and its last occurrence, in powers of two; 0: it is new.
_GAPS = 12


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte >= 0x80 or char.islower():
        return _LOWER
    found = [i for i, chars in enumerate(_KINDS) if char in chars]
    return _SPECIAL + found[0] if found else _UPPER if char.isupper() else _DIGIT if char.isdigit() else _SYMBOL


_KIND_OF = np.array([_kind(b) for b in range(256)])


def describe(text: str | None) -> np.ndarray:
    """Square roots of the shares of all runs of three kinds of characters and of all distances between equal words."""
    data = (text or "").encode()
    kinds = np.concatenate(([_NEWLINE], _KIND_OF[np.frombuffer(data, np.uint8)], [_NEWLINE]))
    runs = np.bincount((kinds[:-2] * _N_KINDS + kinds[1:-1]) * _N_KINDS + kinds[2:], minlength=_N_KINDS ** 3)
    words = data.lower().split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    order = np.argsort(hashes, kind="stable")
    again = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    gaps = np.zeros(len(words), np.int64)
    gaps[order[again + 1]] = np.minimum(np.log2(order[again + 1] - order[again]).astype(np.int64) + 1, _GAPS - 1)
    return np.concatenate([np.sqrt(n / max(1, n.sum())) for n in (runs, np.bincount(gaps, minlength=_GAPS))])


class Voters:
    """Labelled texts in the latent space that they span."""

    def __init__(self, descriptions: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(float)
        self.mean = descriptions.mean(axis=0)
        centred = descriptions - self.mean
        # The eigenvectors of the products of terms are the singular vectors.
        self.axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :DIMENSIONS]
        self.vectors = self.latent(descriptions)

    def latent(self, descriptions: np.ndarray) -> np.ndarray:
        vectors = (descriptions - self.mean) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def votes(self, descriptions: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the closest neighbours of each text."""
        cosines = self.latent(descriptions) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        closest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(cosines, closest, 1)
        weights = np.exp(SHARPNESS * (near - near.max(axis=1, keepdims=True)))
        return np.clip((weights * self.labels[closest]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def _drawn(labels: DataFrame, most: int) -> DataFrame:
    """The labels (`doc_id`, `quality`), each once; if there are more than `most`, a part of about that size that
    the ids decide."""
    labels = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("int")).distinct()
    share = min(1.0, most / max(1, labels.count()))
    return labels.filter(F.abs(F.xxhash64("doc_id") / 2.0 ** 63) <= share)


def _describe_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"quality": batch["quality"], "description": [
            describe(t).astype(np.float32).tobytes() for t in batch["text"]]})


def score_quality(docs: DataFrame, labels: DataFrame, trains_on: str = "true", voters: int = VOTERS) -> DataFrame:
    """`docs` with a column `quality_score`: 0 to 1, higher for texts like those with `quality` 1.

    Learns from the rows of `docs` that fulfil the SQL condition `trains_on` and have a label (`doc_id`,
    `quality` 0 or 1) that isn't null, of which about `voters` are drawn if there are more; a document with both
    labels votes with each, and a repeated one once for each row. Null texts count as empty ones, which are scored
    like all others. Without labels every score is 0.5. An empty table stays empty, and a column that is called
    `quality_score` already is replaced.
    """
    labelled = docs.filter(trains_on).select("doc_id", "text").join(F.broadcast(_drawn(labels, voters)), "doc_id")
    rows = labelled.select("quality", "text").mapInPandas(_describe_all, "quality int, description binary").toPandas()
    if rows.empty:
        return docs.withColumn("quality_score", F.lit(0.5))
    descriptions = np.frombuffer(b"".join(rows["description"]), np.float32).reshape(len(rows), -1)
    known = docs.sparkSession.sparkContext.broadcast(Voters(descriptions, rows["quality"].to_numpy()))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [texts[i:i + BLOCK_ROWS] for i in range(0, len(texts), BLOCK_ROWS)]
        votes = [known.value.votes(np.array([describe(t) for t in block])) for block in blocks]
        return pd.Series(np.concatenate([*votes, np.empty(0)]))

    return docs.withColumn("quality_score", score("text"))


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", id_fold(folds=4) == 2)
    scored = score_quality(docs, table(spark, data_dir, "labels"), "not held_out")
    return scored.select("doc_id", "held_out", F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))
