"""From raw documents to shuffled training shards, stage by stage.

Each stage takes what the one before it kept, and is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.corpus import stored, table
from churnlens.llm.decontamination import CONTAMINATED, find_benchmark_passages, without_passages
from churnlens.llm.languages import UNKNOWN, identify_languages, language_profiles
from churnlens.llm.mixing import mixed_documents
from churnlens.llm.near_duplicates import without_near_duplicates
from churnlens.llm.sharding import shuffled_shards


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told, learned from those with a `lang`; texts without letters go."""
    found = identify_languages(docs, language_profiles(docs))
    return found.filter(F.col("language.lang_pred") != UNKNOWN).drop("language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which share four fifths of their shingles or more."""
    return without_near_duplicates(docs, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty lies in a passage of the benchmark, without these passages."""
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark")).filter(f"not ({CONTAMINATED})")
    length = F.when(F.col("benchmark_hits.n_hit") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return without_passages(found).withColumn("n_chars", length).drop("benchmark_hits")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in their target proportions; a document that is taken twice has two rows."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in random order, with their shard and their slot in it."""
    return shuffled_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
