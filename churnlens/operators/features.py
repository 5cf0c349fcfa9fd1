"""Training splits and feature preparation.

Random assignment uses ``uniform_hash`` (md5 of seed, tag and key), so it
does not depend on partitioning. An exact quota split finds the hash at which
the test part of a label ends, so its rows stay where they are. Folds rank rows
by the hash within each label with ``ordered_cumulative``, which spreads the
ranking over value ranges instead of one task per label.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import segment_of, uniform_hash
from churnlens.operators.ordering import ordered_cumulative
from churnlens.schema import (BINARY_COLUMNS, CATEGORICAL_COLUMNS, DRIVER_NUMERIC, NUMERIC_FEATURES,
                              ONE_HOT_COLUMNS, SCALED_COLUMNS, SEED, Rules, Signal)


#: Ranges of the hash in which a split counts rows, to find where the test part ends.
SPLIT_RANGES = 4096


def test_quotas(counts: dict[int, int], test_frac: float = 0.3) -> dict[int, int]:
    """Exact test rows per label: ceil(frac * n) in total, floor(frac * n_label)
    each, the rest to the labels with the largest fractional remainder."""
    n = sum(counts.values())
    total = math.ceil(round(test_frac * n, 9))
    base = {k: math.floor(round(test_frac * v, 9)) for k, v in counts.items()}
    rem = sorted(counts, key=lambda k: (-(test_frac * counts[k] - base[k]), k))
    extra = total - sum(base.values())
    for k in rem[:max(0, extra)]:
        base[k] += 1
    return base


def _ranked(df: DataFrame, label: str, key: str, tag: str, seed: int) -> DataFrame:
    u = df.withColumn("_u", uniform_hash(seed, tag, key))
    return ordered_cumulative(u, "_u", by=[label], tiebreak=[key], pos_col="_rank").drop("_u")


def stratified_split(df: DataFrame, label: str = "label", key: str = "customerID",
                     test_frac: float = 0.3, seed: int = SEED) -> DataFrame:
    """Add ``part`` ('train'/'test') with exact, class-balanced test quotas.

    The rows of a label with the smallest hashes form its test part; equal hashes go by the key. ``df`` is read
    twice to find where the parts end and once for the result.
    """
    draw = uniform_hash(seed, "split", key)
    place = F.coalesce(F.floor(draw * SPLIT_RANGES), F.lit(-1))  # rows without a key come first
    counts = df.groupBy(label, place.alias("range")).count().orderBy("range").collect()
    sizes: dict[int, int] = {}
    for r in counts:
        sizes[r[label]] = sizes.get(r[label], 0) + r["count"]
    quotas = {k: q for k, q in test_quotas(sizes, test_frac).items() if k is not None and q > 0}
    # The range of each label in which its test part ends, and how many of its rows still belong to the part.
    ends, left = {}, dict(quotas)
    for r in counts:
        k = r[label]
        if left.get(k, 0) > 0:
            ends[k] = (r["range"], left[k])
            left[k] -= r["count"]
    if not ends:
        return df.withColumn("part", F.lit("train"))
    within = reduce(Column.__or__, [(F.col(label) == k) & (place == at) for k, (at, _) in ends.items()])
    last = F.coalesce(*[F.when(F.col(label) == k, F.lit(n)) for k, (_, n) in ends.items()])
    order = Window.partitionBy(label).orderBy("draw", "key")
    edges = df.filter(within).select(label, draw.alias("draw"), F.col(key).alias("key")).withColumn(
        "n", F.row_number().over(order) - last).filter(F.col("n").isin(0, 1)).collect()
    edge = {(r[label], r["n"]): (r["draw"], r["key"]) for r in edges}
    if any(edge[k, 0] == edge.get((k, 1)) for k in ends):  # a part ends among rows that share a key
        quota = F.coalesce(*[F.when(F.col(label) == k, F.lit(q)) for k, q in quotas.items()], F.lit(0))
        ranked = _ranked(df, label, key, "split", seed)
        return ranked.withColumn("part", F.when(F.col("_rank") < quota, "test").otherwise("train")).drop("_rank")

    def inside(k) -> Column:
        most, name = edge[k, 0]
        first = F.col(key).isNull()
        return first if name is None else first | (draw < most) | ((draw == most) & (F.col(key) <= name))

    test = reduce(Column.__or__, [(F.col(label) == k) & inside(k) for k in ends])
    return df.withColumn("part", F.when(test, "test").otherwise("train"))


def stratified_folds(df: DataFrame, k: int = 5, label: str = "label", key: str = "customerID",
                     seed: int = SEED, tag: str = "fold") -> DataFrame:
    """Add ``fold`` 0..k-1; per label the fold sizes differ by at most one."""
    ranked = _ranked(df, label, key, tag, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


@dataclass
class FeatureEncoding:
    """Encoding fitted on the training rows and applied unchanged elsewhere.

    Yes/No columns become 1/0; every other categorical gets one 0/1 column per
    value seen in training (unseen or null values give all zeros); segment
    dummies follow the boundaries; numerics stay raw. ``scale`` holds the
    training mean and population deviation of the scaled numerics.
    """
    boundaries: list[float]
    vocabulary: dict[str, list[str]]
    scale: dict[str, tuple[float, float]] = field(default_factory=dict)

    @property
    def base_features(self) -> list[str]:
        dummies = [f"{c}_{v}" for c in ONE_HOT_COLUMNS for v in self.vocabulary.get(c, [])]
        return list(NUMERIC_FEATURES) + list(BINARY_COLUMNS) + dummies

    @property
    def segment_features(self) -> list[str]:
        return [f"segment_{k}" for k in range(len(self.boundaries) + 1)]

    @property
    def full_features(self) -> list[str]:
        return self.base_features + self.segment_features

    def columns(self, scaled: bool = False) -> dict[str, Column]:
        seg = segment_of("tenure", self.boundaries)
        out: dict[str, Column] = {}
        for c in NUMERIC_FEATURES:
            x = F.col(c).cast("double")
            if scaled and c in self.scale:
                mean, sd = self.scale[c]
                x = (x - F.lit(mean)) / F.lit(sd if sd else 1.0)
            out[c] = x
        for c in BINARY_COLUMNS:
            out[c] = F.when(F.col(c) == "Yes", F.lit(1.0)).otherwise(F.lit(0.0))
        for c in ONE_HOT_COLUMNS:
            for v in self.vocabulary.get(c, []):
                out[f"{c}_{v}"] = F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0))
        for k in range(len(self.boundaries) + 1):
            out[f"segment_{k}"] = F.coalesce((seg == k).cast("double"), F.lit(0.0))
        return out

    def transform(self, df: DataFrame, scaled: bool = False, keep: Sequence[str] = ()) -> DataFrame:
        """Wide features: ``keep`` columns plus one column per feature."""
        cols = self.columns(scaled)
        return df.select(*keep, *[cols[f].alias(f) for f in self.full_features])

    def transform_long(self, df: DataFrame, key: str = "customerID") -> DataFrame:
        """One row per (key, feature): value and whether it is a base feature."""
        cols = self.columns()
        base = set(self.base_features)
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), cols[f].alias("value"),
                                   F.lit(f in base).alias("in_base")) for f in self.full_features])
        return df.select(key, F.explode(pairs).alias("_f")).select(key, "_f.feature", "_f.value", "_f.in_base")

    def to_json(self) -> str:
        return json.dumps({"boundaries": self.boundaries, "vocabulary": self.vocabulary,
                           "scale": {k: list(v) for k, v in self.scale.items()}})

    def save(self, spark, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "encoding string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark, path: str) -> FeatureEncoding:
        return cls.from_json(spark.read.text(path).first()[0])

    @classmethod
    def from_json(cls, text: str) -> FeatureEncoding:
        doc = json.loads(text)
        return cls(doc["boundaries"], doc["vocabulary"], {k: tuple(v) for k, v in doc["scale"].items()})


def fit_encoding(train: DataFrame, boundaries: Sequence[float]) -> FeatureEncoding:
    """Learn the dummy vocabulary and the scaler from the training rows only.

    The vocabulary is the distinct values per column (a small, bounded
    table); the scaler is one aggregate pass.
    """
    vals = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in ONE_HOT_COLUMNS])).alias("_kv"))
    vocab_rows = vals.select("_kv.c", "_kv.v").filter(F.col("v").isNotNull()).distinct().collect()
    vocab: dict[str, list[str]] = {c: [] for c in ONE_HOT_COLUMNS}
    for r in vocab_rows:
        vocab[r["c"]].append(r["v"])
    for c in vocab:
        vocab[c].sort()
    return FeatureEncoding(list(boundaries), vocab, scaler(train))


def scaler(train: DataFrame, cols: Sequence[str] = SCALED_COLUMNS) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation (0 counts as 1) of each column."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        sd = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"] or 0.0, sd if sd else 1.0)
    return out


def standardize(df: DataFrame, scale: dict[str, tuple[float, float]], key: str = "customerID") -> DataFrame:
    return df.select(key, *[((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(f"{c}_z")
                            for c, (m, s) in scale.items()])


def ordinal_encode(df: DataFrame, group: str, columns: Sequence[str] = CATEGORICAL_COLUMNS,
                   key: str = "customerID") -> DataFrame:
    """Code of each value = 0-based position among the sorted distinct non-null
    values of its column within its group (code-point order); null stays null."""
    long = df.select(key, group, F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_kv")).select(key, group, "_kv.attribute", "_kv.value")
    distinct = long.filter(F.col("value").isNotNull()).select(group, "attribute", "value").distinct()
    w = Window.partitionBy(group, "attribute").orderBy("value")
    codes = distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    return long.join(codes, [group, "attribute", "value"], "left").select(key, group, "attribute", "value", "code")


def extract_risk_values(df: DataFrame, rules: Rules, numeric: Sequence[str] = DRIVER_NUMERIC) -> list[Signal]:
    """Ordered risk signals from the segment drivers.

    For each segment and categorical driver, the non-null value with the
    highest churn rate in that segment (ties to the alphabetically first
    value). An attribute's value comes from the last segment naming it; its
    priority from its first appearance (by segment, then driver order).
    """
    order: list[tuple[int, int, str]] = []
    for seg in sorted(rules.drivers):
        for i, a in enumerate(rules.drivers[seg]):
            if a not in numeric:
                order.append((seg, i, a))
    if not order:
        return []
    attrs = sorted({a for _, _, a in order})
    seg = df.withColumn("segment", segment_of("tenure", rules.boundaries))
    long = seg.select("segment", "label", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attrs
    ])).alias("_kv")).select("segment", "label", "_kv.attribute", "_kv.value")
    wanted = df.sparkSession.createDataFrame([(s, a) for s, _, a in order], "segment int, attribute string")
    rates = (long.filter(F.col("value").isNotNull())
             .join(F.broadcast(wanted), ["segment", "attribute"], "left_semi")
             .groupBy("segment", "attribute", "value").agg(F.avg(F.col("label").cast("double")).alias("rate")))
    best = rates.groupBy("segment", "attribute").agg(
        F.min(F.struct((-F.col("rate")).alias("r"), F.col("value").alias("v"))).alias("_b"))
    picked = {(r["segment"], r["attribute"]): r["_b"]["v"] for r in best.collect()}
    value: dict[str, str] = {}
    first: list[str] = []
    for s, _, a in order:
        if (s, a) in picked:
            value[a] = picked[(s, a)]
            if a not in first:
                first.append(a)
    return [Signal(a, value[a]) for a in first]
