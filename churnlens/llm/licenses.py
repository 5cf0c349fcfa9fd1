"""License phrases and notices in documents, by diagonal voting.

All rolling word pairs of a document are joined to the word pairs of the templates. A match votes for
the diagonal (document position minus template position) on which the template would start there.
Neighbouring diagonals are merged, which bridges inserted and lost words, and a span counts once enough
of the template's pairs lie on it. Phrases allow no merging and need all their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.corpus import table

#: Phrases to find word for word, with their labels.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
#: Opening sentences of common license notices, with their labels.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Pairs of these words are too common to vote.
COMMON_WORDS = ["a", "and", "any", "are", "as", "by", "in", "is", "it", "of", "or", "that", "the", "this", "to",
                "under", "with", "without", "you", "2", "0", "4"]
#: Diagonals at most so far apart are one span.
MAX_SHIFT = 3
#: Share of a notice's voting pairs that its span must hold.
MIN_SHARE = 0.75


def plain_word_array(text: str) -> Column:
    """Runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z in lower case.

    `lower` turns two non-ASCII letters into ASCII ones; they are replaced first.
    """
    kept = F.replace(F.coalesce(text, F.lit("")), F.lit("\u0130"), F.lit("\u0131"))
    kept = F.replace(kept, F.lit("\u212A"), F.lit("\u0138"))
    return F.array_remove(F.split(F.lower(kept), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _pairs(df: DataFrame, *keys: str) -> DataFrame:
    """A row for each word of `words`: `at`, `pair` (hash of the word and the next) and the two words.
    The last word, and a text without words, have the pair 0."""
    pairs = df.select(*keys, F.posexplode_outer(F.arrays_zip(
        F.col("words").alias("a"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("b"))))
    return pairs.select(*keys, F.col("pos").alias("at"), "col.a", "col.b",
                        F.when(F.col("col.b").isNull(), F.lit(0).cast("long"))
                        .otherwise(F.xxhash64("col.a", "col.b")).alias("pair"))


def _template_pairs(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(i < len(PHRASES)).alias("phrase"),
                     F.lit(text).alias("text")) for i, (label, text) in enumerate(PHRASES + NOTICES)]
    words = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", plain_word_array("text"))
    pairs = _pairs(words, "template", "label", "phrase").filter("pair != 0").filter(
        F.col("phrase") | ~(F.col("a").isin(COMMON_WORDS) & F.col("b").isin(COMMON_WORDS)))
    pairs = pairs.withColumn("pairs", F.count("*").over(Window.partitionBy("template")))
    # The row for pair 0 keeps one row of every document.
    end = spark.range(1).selectExpr("-1 template", "'' label", "false phrase", "0 start", "0L pair", "0L pairs")
    return pairs.select("template", "label", "phrase", F.col("at").alias("start"), "pair", "pairs").unionByName(end)


def find_licenses(docs: DataFrame) -> DataFrame:
    """A row for each row of `docs`: `doc_id`, `n_words`, `spans` (`label`, `phrase`, `first` word, `last`
    word, `share` of the template's pairs) in order of their place.

    Null, empty and wordless texts have no words and no spans. Repeated rows stay apart. Other columns
    are ignored.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", plain_word_array("text").alias("words"))
    votes = _pairs(words, "row", "doc_id").join(F.broadcast(_template_pairs(docs.sparkSession)), "pair")
    diagonals = votes.withColumn("diagonal", F.when(F.col("template") < 0, 0).otherwise(F.col("at") - F.col("start")))
    diagonals = diagonals.groupBy("row", "doc_id", "template", "label", "phrase", "pairs", "diagonal").agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("phrase"), 0).otherwise(MAX_SHIFT)
    spans = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
    spans = spans.withColumn("span", F.sum("apart").over(order)).groupBy(
        "row", "doc_id", "template", "label", "phrase", "pairs", "span").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    share = F.least(F.col("votes") / F.greatest("pairs", F.lit(1)), F.lit(1.0))
    verified = (F.col("template") >= 0) & (share >= F.when(F.col("phrase"), 1.0).otherwise(MIN_SHARE))
    found = F.when(verified, F.struct("first", "last", "label", "phrase", share.alias("share")))
    return spans.groupBy("row", "doc_id").agg(
        F.coalesce(F.max(F.when(F.col("template") < 0, F.col("last") + 1)), F.lit(0)).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(found)).alias("spans")).drop("row")


def documents_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = find_licenses(table(spark, data_dir, "documents")).withColumn("base", F.expr("filter(spans, s -> s.phrase)"))
    labels = "array_join(array_sort(array_distinct(transform({}, s -> s.label))), ',')"
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.expr("cast(array_min(transform(base, s -> s.first)) as long)").alias("first_word"),
        F.expr("cast(array_max(transform(base, s -> s.first)) as long)").alias("last_word"),
        F.expr(labels.format("base")).alias("base_labels"), F.expr(labels.format("spans")).alias("labels"),
        F.expr("coalesce(array_max(transform(spans, s -> s.share)), 0D)").alias("score"))
