"""Mixing sources to target weights, in fixed-length blocks of words.

The documents of a source form one sequence of words, cut into blocks. Each source has a target, from
which follow the blocks that the mix takes of it; a multinomial draw spreads them over output shards.
A slot of a shard finds its block through a pseudorandom permutation of the source's block numbers, one
for each pass over the source, and a join by block number brings the words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from churnlens.llm.corpus import mixed, spaced_words, stored, table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words, and most passes over one source.
MIX_SHARE, MAX_PASSES = 1.5, 2
BLOCK_WORDS = 128
#: Blocks of one output shard.
SHARD_BLOCKS = 1 << 16
#: Documents that are laid end to end by one task.
RUN_DOCUMENTS = 10_000
SEED = 23

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@F.pandas_udf(LongType())
def _count_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: len(spaced_words(text))).astype("int64")


def source_targets(sizes: DataFrame) -> DataFrame:
    """`sizes` (source, source_size and other columns) with `source_index` and `target`.

    Targets share the mix by weight. One that exceeds its bound gets the bound, and the excess goes
    to the others by weight: in order of bound per weight, the sources up to the common level are full.
    """
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    named = sizes.withColumn("source_index", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    named = named.withColumn("weight", F.get(weights, F.col("source_index") % len(WEIGHTS)).cast("double"))
    named = named.withColumn("bound", (MAX_PASSES * F.col("source_size")).cast("double"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("bound") / F.col("weight"), "source_index").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * MIX_SHARE - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = named.withColumn("level", left / weight_left)
    levels = levels.withColumn("full", F.col("bound") / F.col("weight") <= F.col("level"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.when(F.col("full"), F.col("bound")).otherwise(level * F.col("weight"))).drop(
        "weight", "bound", "level", "full")


def permuted(i: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 for each key: a Feistel network over the next power of
    four, repeated while the result is n or more."""
    half = np.array([(int(x).bit_length() + 1) // 2 or 1 for x in n], np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, left = i.astype(np.uint64), np.arange(len(i))
    while len(left):
        high, low = out[left] >> half[left], out[left] & mask[left]
        for turn in range(4):
            high, low = low, high ^ (mixed(low + key[left] + np.uint64(turn << 60)) & mask[left])
        out[left] = (high << half[left]) | low
        left = left[out[left] >= n[left].astype(np.uint64)]
    return out.astype(np.int64)


def _draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The slots that each output shard takes of each source: a multinomial draw of the source's total."""
    for batch in batches:
        for row in batch.itertuples():
            rng = np.random.default_rng([SEED, row.source_index])
            counts = rng.multinomial(row.taken_blocks, np.full(row.shards, 1 / row.shards))
            yield pd.DataFrame({"source_index": row.source_index, "blocks": row.blocks, "out_shard": range(row.shards),
                                "first": np.cumsum(counts) - counts, "slots": counts})


def _pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        turn = batch["slot"].to_numpy() // batch["blocks"].to_numpy()
        key = mixed(batch["source_index"].to_numpy().astype(np.uint64) * np.uint64(1 << 20)
                    + turn.astype(np.uint64) + np.uint64(SEED))
        block = permuted((batch["slot"] % batch["blocks"]).to_numpy(), batch["blocks"].to_numpy(), key)
        yield pd.DataFrame({"source_index": batch["source_index"], "block": block, "turn": turn,
                            "out_shard": batch["out_shard"]})


def mix_sources(docs: DataFrame) -> DataFrame:
    """`docs` with a struct column `mix`: `size` (words), `source_size`, `target`, `taken` (words in the
    mix, repeats counted) and `pieces` (`turn`, `start`, `words`, `out_shard`), which place the taken
    words: a document's words lie in one piece for each block and pass.

    Nulls are one source, after all others. Null and empty texts have size 0 and are never taken.
    Repeated rows are documents of their own. The result depends on the rows alone, not on their order
    or the cluster. A column that is called `mix` already is replaced.
    """
    columns = [c for c in docs.columns if c != "mix"]
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"),
                              F.col("source").alias("source"), _count_words("text").alias("size"),
                              F.xxhash64("doc_id", "text").alias("key"), F.monotonically_increasing_id().alias("row")),
                  "counted")
    sources = stored(source_targets(rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents"))), "sources")

    # Each source is laid out in runs of documents that start with a new block.
    placed = _with_source(rows.select("source", "size", "key", "row"), sources)
    run = F.pmod("key", F.ceil(F.col("documents") / RUN_DOCUMENTS))
    before = Window.partitionBy("source_index", "run").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(placed.filter("size > 0").withColumn("run", run).select(
        "row", "source_index", "run", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")), "placed")
    earlier = Window.partitionBy("source_index").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("source_index", "run").agg(F.ceil(F.sum("size") / BLOCK_WORDS).alias("run_blocks"))
    runs = stored(runs.withColumn("first_block", F.coalesce(F.sum("run_blocks").over(earlier), F.lit(0))), "runs")

    taken = runs.groupBy("source_index").agg(F.sum("run_blocks").alias("blocks")).join(sources, "source_index")
    taken = taken.withColumn("taken_blocks", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
    shards = (F.floor(F.sum("taken_blocks").over(Window.partitionBy()) / SHARD_BLOCKS) + 1).alias("shards")
    draws = taken.select("source_index", "blocks", "taken_blocks", shards).mapInPandas(
        _draw, "source_index long, blocks long, out_shard long, first long, slots long")
    slots = draws.filter("slots > 0").repartition("source_index", "out_shard").select(
        "source_index", "blocks", "out_shard", F.explode(F.expr("sequence(first, first + slots - 1)")).alias("slot"))
    picked = slots.mapInPandas(_pick, "source_index long, block long, turn long, out_shard long")

    first, last = F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(start + size - 1) div {BLOCK_WORDS}")
    pieces = placed.join(runs, ["source_index", "run"]).select(
        "row", "source_index", "size", "start", "first_block", F.explode(F.sequence(first, last)).alias("at"))
    begin = F.greatest(F.col("at") * BLOCK_WORDS - F.col("start"), F.lit(0))
    end = F.least((F.col("at") + 1) * BLOCK_WORDS - F.col("start"), "size")
    pieces = pieces.select("row", "source_index", (F.col("first_block") + F.col("at")).alias("block"),
                           begin.alias("start"), (end - begin).alias("words"))
    # Both sides grow with the corpus, which Spark can't tell from the small table of draws.
    mix = pieces.join(picked.hint("merge"), ["source_index", "block"]).groupBy("row").agg(
        F.sum("words").alias("taken"),
        F.array_sort(F.collect_list(F.struct("turn", "start", "words", "out_shard"))).alias("pieces"))
    return _with_source(rows, sources).join(mix, "row", "left").select("doc.*", F.struct(
        "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("pieces", F.array()).alias("pieces")).alias("mix"))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    named = sources.withColumnRenamed("source", "name")
    return rows.join(named, F.expr("source <=> name")).drop("name")


@F.pandas_udf(ArrayType(StringType()))
def _taken_texts(texts: pd.Series, sizes: pd.Series, pieces: pd.Series) -> pd.Series:
    out = []
    for text, size, taken in zip(texts, sizes, pieces):
        turns: dict[int, list[tuple[int, int]]] = {}
        for piece in taken:
            spans = turns.setdefault(piece["turn"], [])
            start, end = piece["start"], piece["start"] + piece["words"]
            if spans and spans[-1][1] == start:
                start = spans.pop()[0]
            spans.append((start, end))
        if any(spans != [(0, size)] for spans in turns.values()):
            words = [m.span() for m in _WORD.finditer(text)]
        out.append([text if spans == [(0, size)] else "\n".join(text[words[a][0]:words[b - 1][1]] for a, b in spans)
                    for spans in turns.values()])
    return pd.Series(out)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of `docs`: a row for each pass that takes words of a
    document, with its whole text or else the taken parts, and `n_chars`, if there, to match."""
    texts = F.explode(_taken_texts("text", "mix.size", "mix.pieces"))
    mixed_docs = mix_sources(docs).withColumn("text", texts).drop("mix")
    return mixed_docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed_docs


def documents_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources takes of every document."""
    mix = mix_sources(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")
