"""Boosted-tree models stored as node tables: scoring and attribution.

A model is a set of trees, each a table of nodes (``tree_id``, ``node_id``;
split nodes carry ``feature``, ``threshold``, ``left_child``,
``right_child``, ``missing_left`` and ``gain``; leaves carry
``leaf_value``). A row goes left when its feature is below the threshold and
follows ``missing_left`` when the feature is missing; the margin is the sum of
the reached leaves and the probability its logistic.

Scoring compiles the trees into one Catalyst expression (a CASE per tree),
so it runs inside whole-stage codegen with no Python on the executors and
each row is scored on its own, in batch or streaming. The node table is
small and bounded (trees x nodes); its size is checked before it is read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import segment_of
from churnlens.schema import BINARY_COLUMNS, NUMERIC_FEATURES

MAX_MODEL_NODES = 200_000
NODE_COLUMNS = ["tree_id", "node_id", "feature", "threshold", "left_child", "right_child",
                "missing_left", "gain", "cover", "leaf_value"]


@dataclass(frozen=True)
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    missing_left: bool | None
    gain: float | None
    cover: float | None
    leaf_value: float | None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass(frozen=True)
class TreeModel:
    model_id: int
    trees: dict[int, dict[int, Node]]

    @property
    def features(self) -> list[str]:
        return sorted({n.feature for t in self.trees.values() for n in t.values() if n.feature})


def model_ids(nodes: DataFrame) -> list[int]:
    return sorted(r["model_id"] for r in nodes.select("model_id").distinct().collect())


def load_model(nodes: DataFrame, model_id: int, max_nodes: int = MAX_MODEL_NODES) -> TreeModel:
    """Read one model's node table into a small in-memory structure."""
    return load_models(nodes.filter(F.col("model_id") == model_id), max_nodes).get(model_id, TreeModel(model_id, {}))


def load_models(nodes: DataFrame, max_nodes: int = MAX_MODEL_NODES) -> dict[int, TreeModel]:
    """Every model of a node table, by id."""
    rows = nodes.dropDuplicates(["model_id", "tree_id", "node_id"]).select("model_id", *NODE_COLUMNS)
    n = rows.count()
    if n > max_nodes:
        raise ValueError(f"{n} nodes of tree models, above the limit of {max_nodes}")
    models: dict[int, dict[int, dict[int, Node]]] = {}
    for r in rows.collect():
        models.setdefault(r["model_id"], {}).setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            r["node_id"], r["feature"], r["threshold"], r["left_child"], r["right_child"],
            r["missing_left"], r["gain"], r["cover"], r["leaf_value"])
    return {m: TreeModel(m, {t: normalized_tree(tree) for t, tree in trees.items()}) for m, trees in models.items()}


def normalized_tree(tree: Mapping[int, Node]) -> dict[int, Node]:
    """A tree every walker can follow without special cases.

    A split without a threshold sends every row the way of ``missing_left``
    (right when unset), so it is replaced by that child; a missing child ends
    the path, which becomes a leaf worth 0; a leaf without a value is worth
    0; an unset ``missing_left`` means right. Node 0 stays the root.
    """
    spare = [max(tree) + 1 if tree else 1]

    def zero_leaf(cover=0.0) -> int:
        nid = spare[0]
        spare[0] += 1
        out[nid] = Node(nid, None, None, None, None, None, None, cover, 0.0)
        return nid

    def resolve(nid, depth=0) -> int:
        if nid is None or nid not in tree or depth > 128:
            return zero_leaf()
        n = tree[nid]
        if n.feature is not None and n.threshold is None:
            return resolve(n.left if n.missing_left else n.right, depth + 1)
        return nid

    out: dict[int, Node] = {}
    for nid, n in tree.items():
        if n.feature is None:
            out[nid] = Node(nid, None, None, None, None, None, None, n.cover, n.leaf_value or 0.0)
        elif n.threshold is not None:
            out[nid] = Node(nid, n.feature, n.threshold, resolve(n.left),
                            resolve(n.right), bool(n.missing_left), n.gain, n.cover, None)
    root = resolve(0) if 0 in tree else zero_leaf()
    if root != 0:
        r = out[root]
        out[0] = Node(0, r.feature, r.threshold, r.left, r.right, r.missing_left, r.gain, r.cover, r.leaf_value)
    return out


def _double(v: float) -> str:
    """A SQL double literal (a plain decimal literal would be read as DECIMAL)."""
    text = repr(float(v))
    return text if ("e" in text or "n" in text) else f"{text}D"


def _tree_sql(tree: Mapping[int, Node], node_id: int, cols: Mapping[str, str], depth: int = 0) -> str:
    node = tree[node_id]
    if node.is_leaf:
        return _double(node.leaf_value or 0.0)
    if depth > 64:
        raise ValueError("tree deeper than 64 levels")
    x = cols[node.feature]
    miss = "true" if node.missing_left else "false"
    left = _tree_sql(tree, node.left, cols, depth + 1)
    right = _tree_sql(tree, node.right, cols, depth + 1)
    return f"CASE WHEN coalesce({x} < {_double(node.threshold)}, {miss}) THEN {left} ELSE {right} END"


def margin_sql(model: TreeModel, cols: Mapping[str, str], n_trees: int | None = None) -> str:
    """SQL text of the margin: the sum of reached leaf values over the trees
    (the first ``n_trees`` if given). ``cols`` maps features to column names."""
    ids = sorted(model.trees)[:n_trees] if n_trees else sorted(model.trees)
    if not ids:
        return "0.0D"
    return " + ".join(f"({_tree_sql(model.trees[t], 0, cols)})" for t in ids)


def _num(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def feature_columns(features: Sequence[str], boundaries: Sequence[float],
                    missing_binary_as_zero: bool = False) -> dict[str, Column]:
    """Column expression of every named feature over cleaned account rows.

    Numerics pass through (NaN counts as missing); the Yes/No columns are 1/0
    and otherwise missing (or 0 with ``missing_binary_as_zero``); a dummy
    ``column_value`` is 1 when the column equals the value, else 0;
    ``segment_k`` is 1 when the tenure falls in segment k.
    """
    seg = segment_of("tenure", boundaries)
    out: dict[str, Column] = {}
    for f in features:
        if f in NUMERIC_FEATURES:
            out[f] = _num(f)
        elif f in BINARY_COLUMNS:
            other = F.lit(0.0) if missing_binary_as_zero else F.lit(None).cast("double")
            out[f] = F.when(F.col(f) == "Yes", F.lit(1.0)).when(F.col(f) == "No", F.lit(0.0)).otherwise(other)
        elif f.startswith("segment_"):
            k = int(f.split("_", 1)[1])
            out[f] = F.coalesce((seg == k).cast("double"), F.lit(0.0))
        elif "_" in f:
            col, value = f.split("_", 1)
            out[f] = F.coalesce((F.col(col) == F.lit(value)).cast("double"), F.lit(0.0))
        else:
            out[f] = _num(f)
    return out


def with_features(df: DataFrame, features: Sequence[str], boundaries: Sequence[float],
                  missing_binary_as_zero: bool = False, prefix: str = "_x") -> tuple[DataFrame, dict[str, str]]:
    """Add one temporary column per feature; returns the frame and the name map."""
    exprs = feature_columns(features, boundaries, missing_binary_as_zero)
    names = {f: f"{prefix}{i}" for i, f in enumerate(features)}
    return df.withColumns({names[f]: exprs[f] for f in features}), names


def score_with_model(accounts: DataFrame, model: TreeModel, boundaries: Sequence[float],
                     prob_col: str = "churn_prob", missing_binary_as_zero: bool = False,
                     n_trees: int | None = None) -> DataFrame:
    """Add the model's churn probability; each row is scored independently."""
    feats, names = with_features(accounts, model.features, boundaries, missing_binary_as_zero)
    margin = F.expr(margin_sql(model, names, n_trees))
    return feats.withColumn(prob_col, 1.0 / (1.0 + F.exp(-margin))).drop(*names.values())


def gain_importance(nodes: DataFrame, top: int | None = 15) -> DataFrame:
    """Mean gain per split of each feature, scaled to sum to one per model; the top n ranked, or all."""
    splits = (nodes.dropDuplicates(["model_id", "tree_id", "node_id"])
              .filter(F.col("feature").isNotNull() & F.col("gain").isNotNull()))
    mean = splits.groupBy("model_id", "feature").agg(F.avg("gain").alias("_m"))
    total = F.sum("_m").over(Window.partitionBy("model_id"))
    imp = mean.withColumn("importance", F.col("_m") / total)
    w = Window.partitionBy("model_id").orderBy(F.desc("importance"), "feature")
    ranked = imp.select("model_id", F.row_number().over(w).alias("rank"), "feature", "importance")
    return ranked if top is None else ranked.filter(F.col("rank") <= top)


def root_split_counts(nodes: DataFrame, group_prefix: str = "segment_") -> DataFrame:
    """Trees per root feature, per model, plus one row totalling the ``segment_*`` roots."""
    roots = (nodes.dropDuplicates(["model_id", "tree_id", "node_id"])
             .filter((F.col("node_id") == 0) & F.col("feature").isNotNull()))
    per = roots.groupBy("model_id", "feature").agg(F.count(F.lit(1)).alias("n_trees"))
    seg = roots.groupBy("model_id").agg(
        F.count_if(F.col("feature").startswith(group_prefix)).alias("n_trees")).select(
        "model_id", F.lit(group_prefix + "*").alias("feature"), "n_trees")
    return per.unionByName(seg)


def _tree_arrays(tree: Mapping[int, Node], fidx: Mapping[str, int]):
    size = max(tree) + 1
    feat = np.full(size, -1, dtype=np.int64)
    thr = np.zeros(size)
    left = np.zeros(size, dtype=np.int64)
    right = np.zeros(size, dtype=np.int64)
    miss = np.zeros(size, dtype=bool)
    leaf = np.zeros(size)
    for nid, n in tree.items():
        if n.is_leaf:
            leaf[nid] = n.leaf_value or 0.0
        else:
            feat[nid], thr[nid], left[nid], right[nid] = fidx[n.feature], n.threshold, n.left, n.right
            miss[nid] = bool(n.missing_left)
    return feat, thr, left, right, miss, leaf


def tree_margins(X: np.ndarray, model: TreeModel, features: Sequence[str], cuts: Sequence[int]) -> np.ndarray:
    """(rows x len(cuts)) margins of the first ``cuts[j]`` trees; NaN is missing."""
    fidx = {f: i for i, f in enumerate(features)}
    out = np.zeros((len(X), len(cuts)))
    total = np.zeros(len(X))
    ids = sorted(model.trees)
    rows = np.arange(len(X))
    for t_i, tid in enumerate(ids, start=1):
        feat, thr, left, right, miss, leaf = _tree_arrays(model.trees[tid], fidx)
        node = np.zeros(len(X), dtype=np.int64)
        active = feat[node] >= 0
        while active.any():
            idx = rows[active]
            nd = node[idx]
            x = X[idx, feat[nd]]
            go = np.where(np.isnan(x), miss[nd], x < thr[nd])
            node[idx] = np.where(go, left[nd], right[nd])
            active = feat[node] >= 0
        total += leaf[node]
        for j, c in enumerate(cuts):
            if t_i == c:
                out[:, j] = total
    for j, c in enumerate(cuts):
        if c > len(ids):
            out[:, j] = total
    return out


def margins_by_tree_count(accounts: DataFrame, model: TreeModel, boundaries: Sequence[float],
                          cuts: Sequence[int], keep: Sequence[str] = ("customerID", "label"),
                          missing_binary_as_zero: bool = False) -> DataFrame:
    """(keep..., n_trees, churn_prob) for each tree count in ``cuts``.

    Each task walks its Arrow batches through the model's trees with numpy;
    the model (a bounded node table) travels with the task, so plans stay
    small however many and however deep the trees are.
    """
    import pandas as pd
    features = model.features
    feats, names = with_features(accounts, features, boundaries, missing_binary_as_zero)
    cols = [names[f] for f in features]
    data = feats.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    schema = ", ".join([f"{k} {t}" for k, t in data.select(*keep).dtypes] + ["n_trees int", "churn_prob double"])

    def run(batches):
        for pdf in batches:
            X = pdf[cols].to_numpy(dtype=float, na_value=np.nan)
            m = tree_margins(X, model, features, cuts)
            for j, c in enumerate(cuts):
                out = pdf[list(keep)].copy()
                out["n_trees"] = int(c)
                out["churn_prob"] = 1.0 / (1.0 + np.exp(-m[:, j]))
                yield out

    return data.mapInPandas(run, schema)
