"""Tables, words and hashes shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import run_dir

#: Lower-cases A-Z and turns every ASCII character that is neither a letter nor a digit into a space.
_LETTERS_AND_DIGITS = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())
#: Words whose hashes a Python worker remembers; the memo starts again when it is full.
MEMO_WORDS = 250_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df`, written once to the shared folder and read back: later steps don't repeat its work,
    and the loss of an executor doesn't lose it."""
    path = run_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex[:8]}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Fold of a document, from the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode().lower().split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z in lower case, as UTF-8."""
    return text.encode().translate(_LETTERS_AND_DIGITS).split() if text else []


class WordHashes(dict):
    """Memo from a word to its 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: Iterable[bytes], n: int) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, n)


def added_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several (keys, counts), ascending, and the sums of their counts."""
    if len(parts) == 1:
        return parts[0]
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
