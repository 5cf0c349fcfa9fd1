"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct word shingles. Its sketch is the smallest hash in each of
64 bins of one permutation; an empty bin takes the value of a bin chosen by a hash that is the same
for all documents (optimal densification). Bands of the sketch name buckets. Instead of all pairs, a
bucket proposes a star: its members against the most central one, which shares the largest buckets.
What a star leaves apart is tried again without the members that cannot be similar enough, given the
shingles that nothing else in question has: blocks of a bucket are compared by matrix products, and only
the links that hold its groups together leave a task. No pair that could be a link is left untested.
Links are confirmed on the full shingle sets. Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.corpus import WordHashes, mixed, spaced_words, stored, table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
BINS, BAND_ROWS = 64, 4
#: Shingles of a block of a large bucket, and cells of a matrix of sets and shingles.
BLOCK_SHINGLES, MATRIX_CELLS = 100_000, 1 << 23

_RNG = np.random.default_rng(20)
_MULTIPLIERS = _RNG.integers(0, 1 << 63, BINS, np.uint64) * np.uint64(2) + np.uint64(1)
#: For each bin, the order in which an empty one asks the others for a value.
_PROBES = np.array([_RNG.permutation(BINS) for _ in range(BINS)])


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, no words are none."""
    words = spaced_words(text)
    if not words:
        return np.empty(0, np.uint64)
    h = hashes.of(words, len(words))
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += h[i:i + n] * _MULTIPLIERS[i]
    return np.unique(mixed(total))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of each bin, with empty bins filled from others."""
    bins = (shingles >> np.uint64(58)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]] = shingles[first]
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    probes = _PROBES[empty]
    values[empty] = values[probes[np.arange(len(empty)), filled[probes].argmax(axis=1)]]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    bands = (values * _MULTIPLIERS).reshape(-1, BAND_ROWS).sum(axis=1, dtype=np.uint64)
    return mixed(bands + np.arange(len(bands), dtype=np.uint64)).view(np.int64)


def _set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()

    def row(text: str | None) -> tuple[int, bytes | None, np.ndarray | None]:
        shingles = shingle_set(text, hashes)
        return (len(shingles), _set_key(shingles), band_keys(sketch(shingles))) if len(shingles) else (0, None, None)

    for batch in batches:
        # Only one set of shingles is held at a time.
        rows = pd.DataFrame(map(row, batch["text"]), columns=["n_shingles", "node", "bands"])
        yield pd.concat([batch[["doc_id", "text_hash"]].reset_index(drop=True), rows], axis=1)


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        rows = [(node, s.view(np.int64)) for node, text in zip(batch["node"], batch["text"])
                if _set_key(s := shingle_set(text, hashes)) == node]
        yield pd.DataFrame(rows, columns=["node", "shingles"])


def components(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of `links` (a, b). Each pass maps a node to its smallest neighbour
    and keeps the links between different images, so the graph shrinks until none is left."""
    roots = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root")),
                      "steps")
        if roots is None:
            roots = step
        else:
            on = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(on, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        links = stored(links.join(step.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
                       .join(step.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
                       .filter("ra != rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                       .distinct(), "links")
        if links.isEmpty():
            return stored(roots, "roots")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    common = F.size(F.array_intersect("sa", "sb")).cast("long")
    union = F.size("sa") + F.size("sb") - common
    return (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
            .filter(100 * common >= percent * union).select("a", "b"))


def _groups(nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame | None:
    """(node, root) of the nodes that have links."""
    members = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    if members.isEmpty():
        return None
    wanted = members.select("node").distinct().join(nodes.select("node", "doc_id"), "node")
    texts = wanted.join(docs.select(F.col("doc_id").alias("text_id"), "text"), F.expr("doc_id <=> text_id"))
    sets = stored(texts.select("node", "text").mapInPandas(_full_sets, "node binary, shingles array<long>")
                  .dropDuplicates(["node"]), "sets")

    n, size = F.col("n_shingles"), F.struct("node", "n_shingles")
    central = members.groupBy("node").agg(F.sum("size").alias("central"))
    hubs = members.join(central, "node").groupBy("bucket").agg(F.max_by(size, F.struct("central", "node")).alias("hub"))
    hub_n = F.col("hub.n_shingles")
    stars = (members.join(hubs, "bucket").filter(F.col("node") != F.col("hub.node"))
             .filter(100 * F.least(n, hub_n) >= percent * F.greatest(n, hub_n))
             .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct())
    links = stored(_confirmed(stars, sets, percent), "confirmed")
    roots = components(links)
    apart = members.filter("size > 2").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = _still_possible(_still_possible(apart.withColumn("own", F.lit(0)), sets, percent), sets, percent)
    more = stored(_links_within(apart, sets, percent), "confirmed")
    return roots if more.isEmpty() else components(links.unionByName(more))


def _still_possible(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The members (bucket, node, root, n_shingles) of buckets with several roots that can still have a
    link, with `own`: their shingles that no other of these nodes has."""
    several = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    members = stored(members.drop("own").join(several.select("bucket"), "bucket", "left_semi"), "apart")
    shingles = members.select("node").distinct().join(sets, "node").select("node", F.explode("shingles").alias("shingle"))
    alone = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).filter("n = 1")
    members = members.join(alone.groupBy("node").agg(F.count("*").alias("own")), "node", "left").fillna(0, ["own"])
    return members.filter(100 * (F.col("n_shingles") - F.col("own")) >= percent * F.col("n_shingles"))


def _spanning_links(percent: int):
    """Links between some shingle sets, as few as hold the same groups together."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, sizes = rows["node"].to_numpy(), np.array([len(s) for s in rows["shingles"]])
        _, shingle, n = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True, return_counts=True)
        shared = n[shingle] > 1
        row, column = np.repeat(np.arange(len(rows)), sizes)[shared], (np.cumsum(n > 1) - 1)[shingle[shared]]
        common, width = np.zeros((len(rows), len(rows)), np.float32), max(1, MATRIX_CELLS // len(rows))
        for start in range(0, int((n > 1).sum()), width):
            here = (column >= start) & (column < start + width)
            held = np.zeros((len(rows), width), np.float32)
            held[row[here], column[here] - start] = 1
            common += held @ held.T
        linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
        links, new = [], np.ones(len(rows), bool)
        for first in range(len(rows)):
            reached = [first] if new[first] else []
            new[first] = False
            while reached:
                at = reached.pop()
                found = np.flatnonzero(linked[at] & new)
                new[found] = False
                reached += found.tolist()
                links += [(min(nodes[at], nodes[i]), max(nodes[at], nodes[i])) for i in found]
        return pd.DataFrame(links, columns=["a", "b"])
    return compare


def _links_within(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all members of a bucket that links join. A large bucket is cut into blocks, and every
    pair of blocks is compared in a group of its own, so that no task holds more than two blocks."""
    members = stored(members.select("bucket", "node", "n_shingles"), "possible")
    # A member counts for at least so many shingles that few members fill a block.
    blocks = members.groupBy("bucket").agg(
        F.expr(f"sum(n_shingles + {BLOCK_SHINGLES // 1000}) div {BLOCK_SHINGLES} + 1").alias("blocks"), F.count("*").alias("n"))
    dealt = (members.join(blocks.filter("n > 1"), "bucket")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("bucket", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return dealt.join(sets, "node").groupBy("bucket", "low", "high").applyInPandas(
        _spanning_links(percent), "a binary, b binary").distinct()


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` (smallest doc_id that links lead to), `kept`
    (doc_id = component_id), `group_key`, which names the component, and `text_hash` (xxhash64). Texts are
    linked if they share at least `percent` of all their shingles.

    Null and empty texts and texts of white space have no shingles and are linked with nothing:
    their component is their own doc_id and their group_key is null. Rows that repeat a doc_id are
    documents of their own. A null doc_id is passed over when the smallest is taken; where a
    component has no other, component_id is null and kept is false. Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        _sketches, "doc_id long, text_hash long, n_shingles long, node binary, bands array<long>"), "sketches")
    nodes = stored(rows.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "nodes")
    roots = _groups(nodes, docs, percent)
    named = nodes.select("node", "doc_id")
    named = named.withColumn("root", F.col("node")) if roots is None else (
        named.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_node = named.select("node", "root").join(smallest, "root")
    return rows.drop("bands").join(of_node, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.when(F.col("node").isNull(), F.col("doc_id").isNotNull())
                   .otherwise(F.col("doc_id") == F.col("component_id")), F.lit(False)).alias("kept"),
        F.lower(F.hex("root")).alias("group_key"), "text_hash")


def without_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """`docs` with one document of each group: that of the smallest doc_id, of equal ones any.
    Documents without words have no duplicates and stay."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    chosen = near_duplicates(docs, percent).filter("group_key is not null").groupBy("group_key").agg(first.alias("of")).select(
        F.col("of.doc_id").alias("_id"), F.col("of.text_hash").alias("_hash"))
    rows = docs.withColumn("_text_hash", F.xxhash64("text"))
    words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = (rows.filter(words).join(chosen, F.expr("doc_id <=> _id and _text_hash = _hash"), "left_semi")
            .dropDuplicates(["doc_id", "_text_hash"]))
    return kept.unionByName(rows.filter(~words)).drop("_text_hash")


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table."""
    return near_duplicates(table(spark, data_dir, "documents"))
