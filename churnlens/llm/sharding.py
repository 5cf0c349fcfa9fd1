"""Random shards of equal row counts by a two-pass external shuffle.

The first pass scatters rows over buckets that fit into memory, by a seeded hash. The second shuffles
each bucket (`shuffle` is a Fisher-Yates shuffle) and writes it. Buckets in a row form one long random
order, which is cut into shards whose sizes differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.corpus import stored, table

SHARDS = 16
SEED = 17
#: Text bytes of one bucket, which a task holds in memory.
BUCKET_BYTES = 16 << 20


def text_size() -> Column:
    """UTF-8 bytes of the text (null: none) and one more."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES,
                    seed: int = SEED) -> DataFrame:
    """All rows of `docs` with `shard` (from 0) and `slot` (from 0 without gaps in each shard).

    Every row counts, also repeated ones and those with nulls; where a row goes depends on its place
    in the input, not on its values, so equal rows spread. Columns called shard or slot are replaced.
    An empty table stays empty.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    total = docs.agg(F.sum(text_size())).first()[0] or 0
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(total // bucket_bytes + 1))
    buckets = (docs.select(bucket.alias("bucket"), F.struct(*columns).alias("row"))
               .groupBy("bucket").agg(F.collect_list("row").alias("rows")))
    written = stored(buckets.select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row")), "shuffled")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written.groupBy("bucket").agg(F.count("*").alias("n"))
    offsets = stored(sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
                                  F.sum("n").over(Window.partitionBy()).alias("total")), "offsets")
    return (written.join(offsets, "bucket").withColumn("at", F.col("offset") + F.col("place"))
            .withColumn("shard", F.expr(f"cast(at * {shards} div total as int)"))
            .withColumn("slot", F.expr(f"at - (shard * total + {shards - 1}) div {shards}"))
            .select("row.*", "shard", "slot"))


def documents_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every row of `documents`, with the size and checksum of its text."""
    placed = shuffled_shards(table(spark, data_dir, "documents"))
    return placed.select("doc_id", text_size().alias("size"),
                         F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
