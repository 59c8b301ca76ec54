"""Exact tree-path (path-dependent) Shapley attributions of a boosted tree ensemble.

For one leaf with value ``v`` whose root path tests the distinct features
``D`` (``d`` of them), write ``z_j`` for the product of the training-cover
fractions of the path's splits on feature ``j`` and ``o_j(x)`` for 1 when row
``x`` follows every split on ``j`` the path's way, else 0.  Under the
path-dependent expectation the leaf adds, to feature ``i`` of ``D``,

    v * (o_i - z_i) * sum_k  k! (d-1-k)! / d!  *  [t^k] prod_{j in D, j != i} (z_j + o_j t)

and ``v * prod_j z_j`` to the base value (the cover-weighted mean of the
leaves).  Summing over leaves and trees (times the tree weights) gives the
Shapley values of the ensemble, which with the base value add up to the
prediction (Lundberg, Erion and Lee, "Consistent individualized feature
attribution for tree ensembles", 2018).

The tree table is read from the model's saved node data.  Its size is bounded
by the model (trees times nodes), not by the data, and is checked before it
is collected and broadcast.  Rows are processed where they live, with
``mapInPandas``, which looks up what a leaf adds for each way through its path;
:func:`mean_abs_attributions` has each task emit one partial
sum per feature, so only ``features x tasks`` rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cap on the elements of one (rows x leaves x path) block inside a task.
BLOCK_ELEMENTS = 2_000_000
# Largest table of attributions by followed nodes that a task keeps for a leaf group.
TABLE_ELEMENTS = 8_000_000


@dataclass
class LeafGroup:
    """All leaves whose paths test ``d`` distinct features."""

    d: int
    value: np.ndarray  # (L,) leaf value times tree weight
    feats: np.ndarray  # (L, d) feature index per slot
    z: np.ndarray  # (L, d) cover fraction per slot
    node_feat: np.ndarray  # (L, P) feature tested at each path node
    node_thr: np.ndarray  # (L, P) threshold of that node
    node_left: np.ndarray  # (L, P) True when the path goes left (x <= threshold)
    node_slot: np.ndarray  # (L, P) slot of the node's feature; -1 pads shorter paths

    @property
    def has_table(self) -> bool:
        """Whether the paths are short enough to look attributions up."""
        return (self.d * len(self.value)) << self.node_feat.shape[1] <= TABLE_ELEMENTS

    @cached_property
    def table(self) -> np.ndarray:
        """(L, d, 2^P) attributions; bit k of the last index is set when a row follows the path's node k."""
        width = self.node_feat.shape[1]
        follows = (np.arange(1 << width)[:, None] >> np.arange(width) & 1).astype(bool)
        return np.ascontiguousarray(_slot_attributions(follows[:, None], self).transpose(1, 2, 0))


@dataclass
class EnsemblePaths:
    n_features: int
    base_value: float
    groups: list[LeafGroup]


def _tree_leaves(nodes: dict[int, dict]) -> list[tuple[float, list[tuple[int, float, bool, float]]]]:
    """(leaf value, [(feature, threshold, goes_left, cover fraction), ...]) for every leaf of one tree."""
    children = {c for n in nodes.values() for c in (n["leftChild"], n["rightChild"]) if c >= 0}
    root = next(i for i in nodes if i not in children)
    out = []
    stack = [(root, [])]
    while stack:
        nid, path = stack.pop()
        node = nodes[nid]
        if node["leftChild"] < 0:
            out.append((node["prediction"], path))
            continue
        split = node["split"]
        if split["numCategories"] != -1:
            raise ValueError("categorical splits are not supported; encode categories as 0/1 features")
        thr = split["leftCategoriesOrThreshold"][0]
        cover = node["impurityStats"][0]
        for child, left in ((node["leftChild"], True), (node["rightChild"], False)):
            frac = nodes[child]["impurityStats"][0] / cover
            stack.append((child, path + [(split["featureIndex"], thr, left, frac)]))
    return out


def build_paths(trees: list[dict[int, dict]], weights: list[float], n_features: int) -> EnsemblePaths:
    """Group every root-to-leaf path of the ensemble by its number of distinct features."""
    by_d: dict[int, list] = {}
    base = 0.0
    for nodes, w in zip(trees, weights):
        for value, path in _tree_leaves(nodes):
            slots: dict[int, int] = {}
            z: list[float] = []
            for f, _, _, frac in path:
                if f not in slots:
                    slots[f] = len(z)
                    z.append(1.0)
                z[slots[f]] *= frac
            base += w * value * float(np.prod(z))
            if slots:
                by_d.setdefault(len(z), []).append((w * value, list(slots), z, path, slots))
    groups = []
    for d, leaves in sorted(by_d.items()):
        width = max(len(p) for _, _, _, p, _ in leaves)
        n = len(leaves)
        g = LeafGroup(
            d=d,
            value=np.array([v for v, *_ in leaves]),
            feats=np.array([f for _, f, *_ in leaves], dtype=np.int64),
            z=np.array([z for _, _, z, _, _ in leaves]),
            node_feat=np.zeros((n, width), dtype=np.int64),
            node_thr=np.zeros((n, width)),
            node_left=np.ones((n, width), dtype=bool),
            node_slot=np.full((n, width), -1, dtype=np.int64),
        )
        for i, (_, _, _, path, slots) in enumerate(leaves):
            for k, (f, thr, left, _) in enumerate(path):
                g.node_feat[i, k], g.node_thr[i, k], g.node_left[i, k], g.node_slot[i, k] = f, thr, left, slots[f]
        groups.append(g)
    return EnsemblePaths(n_features, base, groups)


def _slot_attributions(follows: np.ndarray, g: LeafGroup) -> np.ndarray:
    """(n, L, d) attributions of each leaf's slots, from whether a row follows each node of the path (n, L, P)."""
    d = g.d
    follows = follows | (g.node_slot < 0)[None]
    o = np.stack([np.all(follows | (g.node_slot != s)[None], axis=2) for s in range(d)], axis=2).astype(float)
    z = np.broadcast_to(g.z[None], o.shape)
    # Coefficients of prod_j (z_j + o_j t), lowest power first: (n, L, d+1).
    poly = np.zeros(o.shape[:2] + (d + 1,))
    poly[..., 0] = 1.0
    for j in range(d):
        shifted = np.concatenate([np.zeros(o.shape[:2] + (1,)), poly[..., :-1]], axis=2)
        poly = poly * z[..., j:j + 1] + shifted * o[..., j:j + 1]
    weights = np.array([factorial(k) * factorial(d - 1 - k) / factorial(d) for k in range(d)])
    contrib = np.empty(o.shape)
    for i in range(d):
        oi, zi = o[..., i], z[..., i]
        # Divide out (z_i + o_i t): top-down when o_i = 1 (no division), by z_i when o_i = 0.
        q = np.zeros(o.shape[:2] + (d,))
        q[..., d - 1] = poly[..., d]
        for k in range(d - 1, 0, -1):
            q[..., k - 1] = poly[..., k] - zi * q[..., k]
        q = np.where(oi[..., None] > 0, q, poly[..., :d] / zi[..., None])
        contrib[..., i] = g.value[None] * (oi - zi) * (q @ weights)
    return contrib


def _add_from_table(x: np.ndarray, g: LeafGroup, out: np.ndarray) -> None:
    """Add the attributions of one leaf group for the rows ``x`` to ``out`` (features, rows), looked up in its table."""
    tests, used = np.unique(np.stack([g.node_feat.ravel(), g.node_thr.ravel()]), axis=1, return_inverse=True)
    goes_left = x.T[tests[0].astype(np.int64)] <= tests[1][:, None]
    used = used.reshape(g.node_feat.shape)
    step = max(1, BLOCK_ELEMENTS // len(x))
    for lo in range(0, len(used), step):
        nodes, left = used[lo:lo + step], g.node_left[lo:lo + step]
        ways = np.zeros((len(nodes), len(x)), dtype=np.int32)
        for k in range(nodes.shape[1]):
            ways += (goes_left[nodes[:, k]] == left[:, k, None]) * np.int32(1 << k)
        for leaf, way in enumerate(ways.astype(np.intp), lo):
            for slot, feature in enumerate(g.feats[leaf]):
                out[feature] += g.table[leaf, slot].take(way)


def shap_values(x: np.ndarray, paths: EnsemblePaths) -> np.ndarray:
    """Attributions (rows, features) of the rows ``x``; each row plus the base value sums to the prediction."""
    out = np.zeros((paths.n_features, x.shape[0]))
    for g in paths.groups:
        if g.has_table:
            _add_from_table(x, g, out)
            continue
        step = max(1, BLOCK_ELEMENTS // max(1, g.node_feat.size))
        for lo in range(0, x.shape[0], step):
            rows = x[lo:lo + step]
            found = _slot_attributions((rows[:, g.node_feat] <= g.node_thr[None]) == g.node_left[None], g)
            np.add.at(out.T, (np.arange(lo, lo + len(rows))[:, None, None], g.feats[None]), found)
    return out.T


def ensemble_paths(spark: SparkSession, model: GBTRegressionModel, model_path: str) -> EnsemblePaths:
    """Save ``model`` to ``model_path`` and build its leaf paths from the stored node table."""
    model.write().save(model_path)
    data = spark.read.parquet(f"{model_path}/data")
    n_nodes = data.count()
    trees: dict[int, dict[int, dict]] = {}
    for r in data.select("treeID", "nodeData.*").collect():
        trees.setdefault(r["treeID"], {})[r["id"]] = r.asDict(recursive=True)
    ordered = [trees[t] for t in sorted(trees)]
    return build_paths(ordered, list(model.treeWeights), model.numFeatures)


def _features_array(df: DataFrame, features: str) -> DataFrame:
    return df.select(vector_to_array(F.col(features)).alias("__x"))


def mean_abs_attributions(df: DataFrame, features: str, names: list[str], paths: EnsemblePaths) -> DataFrame:
    """Per feature: mean over all rows of |attribution|, rank (desc, ties by name) and the base value."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(paths)
    p = len(names)

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(p)
        rows = 0
        ens = shared.value
        for batch in batches:
            if len(batch) == 0:
                continue
            x = np.stack(batch["__x"].to_numpy())
            total += np.abs(shap_values(x, ens)).sum(axis=0)
            rows += len(batch)
        yield pd.DataFrame({"idx": np.arange(p, dtype=np.int32), "sum_abs": total,
                            "rows": np.full(p, rows, dtype=np.int64)})

    sums = _features_array(df, features).mapInPandas(
        partial_sums, "idx int, sum_abs double, rows bigint").groupBy("idx").agg(
        F.sum("sum_abs").alias("sum_abs"), F.sum("rows").alias("rows"))
    named = spark.createDataFrame(list(enumerate(names)), "idx int, feature string")
    means = sums.join(F.broadcast(named), "idx").select(
        "feature", F.when(F.col("rows") > 0, F.col("sum_abs") / F.col("rows")).alias("mean_abs"))
    order = F.row_number().over(Window.orderBy(F.desc("mean_abs"), F.asc("feature")))
    return means.select("feature", "mean_abs", order.cast("int").alias("rank"),
                        F.lit(float(paths.base_value)).alias("base_value"))


def row_attributions(df: DataFrame, features: str, paths: EnsemblePaths, keep: list[str]) -> DataFrame:
    """Per row: the ``keep`` columns, the attribution array and their sum plus the base value."""
    shared = df.sparkSession.sparkContext.broadcast(paths)
    schema = T.StructType([*[df.schema[c] for c in keep],
                           T.StructField("attributions", T.ArrayType(T.DoubleType())),
                           T.StructField("explained", T.DoubleType())])

    def per_row(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ens = shared.value
        for batch in batches:
            if len(batch) == 0:
                continue
            phi = shap_values(np.stack(batch["__x"].to_numpy()), ens)
            out = batch[keep].copy()
            out["attributions"] = list(phi)
            out["explained"] = phi.sum(axis=1) + ens.base_value
            yield out

    return df.select(*keep, vector_to_array(F.col(features)).alias("__x")).mapInPandas(per_row, schema)
