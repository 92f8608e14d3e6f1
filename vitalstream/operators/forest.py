"""Tree-ensemble scoring from node rows.

A forest is stored as one row per node (tree_id, node_id, children, split
feature and threshold, class counts).  A record goes left when its feature
value is <= the split threshold, until it reaches a leaf; the tree's vote is
the leaf's class-1 share of ``impurity_stats`` and the forest's probability is
the mean vote over the trees.

The node table is a model, not data: its size is bounded by the number of
trees and their depth, and it is checked before it is collected and broadcast
to the executors once.  Scoring is a vectorised walk over Arrow batches inside
the task that holds the rows, so it needs no shuffle and no join, and it runs
unchanged in batch and streaming plans.
"""

from typing import Iterator, Tuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.session import ship_package

NODE_COLUMNS = ["tree_id", "node_id", "prediction", "impurity", "impurity_stats", "raw_count",
                "gain", "left_child", "right_child", "split"]


def _pack(nodes: pd.DataFrame) -> dict:
    """Flat arrays of a forest, with child links as global row indexes."""
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    gidx = pd.Series(np.arange(len(nodes)), index=pd.MultiIndex.from_arrays([nodes.tree_id, nodes.node_id]))

    def link(child: pd.Series) -> np.ndarray:
        keys = pd.MultiIndex.from_arrays([nodes.tree_id, child])
        found = gidx.reindex(keys).to_numpy()
        leaf = child.to_numpy() < 0
        if np.isnan(found[~leaf]).any():
            raise ValueError("forest has a child id with no node row")
        own = np.arange(len(nodes))
        return np.where(leaf, own, np.nan_to_num(found, nan=0)).astype(np.int64)

    left, right = link(nodes.left_child), link(nodes.right_child)
    stats = nodes.impurity_stats
    total = stats.map(lambda s: float(np.sum(s)) if s is not None else 0.0).to_numpy()
    pos = stats.map(lambda s: float(s[1]) if s is not None and len(s) > 1 else 0.0).to_numpy()
    with np.errstate(invalid="ignore", divide="ignore"):
        share = np.where(total > 0, pos / total, 0.0)
    is_leaf = nodes.left_child.to_numpy() < 0
    feat = np.where(is_leaf, 0, nodes.feature_index.fillna(0).to_numpy()).astype(np.int64)
    thr = np.where(is_leaf, 0.0, nodes.threshold.fillna(0.0).to_numpy()).astype(np.float64)

    trees = nodes.tree_id.to_numpy()
    tree_ids, first = np.unique(trees, return_index=True)
    roots = []
    for t, start in zip(tree_ids, first):
        root = gidx.get((t, 0))
        if root is None:
            raise ValueError(f"tree {t} has no root node 0")
        roots.append(int(root))

    # Depth in edges of each tree's deepest leaf, found level by level from the roots.
    tree_pos = np.searchsorted(tree_ids, trees)
    tree_depth = np.zeros(len(tree_ids), dtype=np.int64)
    depth, frontier = 0, np.array(roots, dtype=np.int64)
    while True:
        frontier = frontier[~is_leaf[frontier]]
        if frontier.size == 0:
            break
        frontier = np.concatenate([left[frontier], right[frontier]])
        depth += 1
        tree_depth[tree_pos[frontier]] = depth
        if depth > 64:
            raise ValueError("forest has a cycle or a tree deeper than 64")
    return {
        "feat": feat, "thr": thr, "left": left, "right": right, "share": share,
        "node_id": nodes.node_id.to_numpy().astype(np.int32), "roots": np.array(roots, dtype=np.int64),
        "tree_ids": tree_ids.astype(np.int32), "depth": depth, "tree_depth": tree_depth,
        "n_features": int(feat.max()) + 1 if len(feat) else 0,
    }


def _leaf_by_tree(X: np.ndarray, forest: dict) -> Iterator[np.ndarray]:
    """Leaf row index that each row of ``X`` reaches, one tree after another.

    A tree and one array of positions fit in a core's cache; the positions of
    all trees at once would not."""
    n = X.shape[0]
    values = np.ascontiguousarray(X.T).ravel()  # feature by feature
    rows = np.arange(n)
    start, thr = forest["feat"] * n, forest["thr"]
    children = np.column_stack([forest["right"], forest["left"]]).ravel()
    for root, depth in zip(forest["roots"], forest["tree_depth"]):
        node = np.full(n, root)
        for _ in range(depth):
            go_left = values.take(start.take(node) + rows) <= thr.take(node)
            node = children.take(2 * node + go_left)
        yield node


def walk(X: np.ndarray, forest: dict) -> np.ndarray:
    """Leaf row index reached in every tree: an (n_rows, n_trees) array."""
    return np.column_stack(list(_leaf_by_tree(X, forest)))


def probabilities(X: np.ndarray, forest: dict) -> np.ndarray:
    """Mean class-1 leaf share over the trees for each row of ``X``.

    Votes are added one tree at a time in tree order, so a row's score does
    not depend on the batch it is in and equal rows get equal scores."""
    total = np.zeros(X.shape[0])
    if X.shape[0] == 0:
        return total
    for leaf in _leaf_by_tree(X, forest):
        total += forest["share"].take(leaf)
    return total / forest["roots"].size


def _matrix(batch) -> np.ndarray:
    """Feature matrix of one Arrow batch (a single column arrives as a bare Series)."""
    cols = (batch,) if isinstance(batch, pd.Series) else batch
    return np.column_stack([s.to_numpy(dtype=np.float64, na_value=np.nan) for s in cols])


class NodeForest:
    """A forest read from node rows, ready to score DataFrames.

    Every executor holds the whole forest, so one of more than ``most_nodes``
    nodes is refused; 1,000 trees of depth 10 fit well within the default.
    """

    def __init__(self, spark: SparkSession, nodes: DataFrame, most_nodes: int = 4_000_000):
        n = nodes.count()
        if n > most_nodes:
            raise ValueError(f"forest has {n} nodes, more than the {most_nodes} allowed")
        if n == 0:
            raise ValueError("forest has no nodes")
        pdf = nodes.select(
            "tree_id", "node_id", "left_child", "right_child", "impurity_stats",
            F.col("split.feature_index").alias("feature_index"),
            F.try_element_at("split.left_categories_or_threshold", F.lit(1)).alias("threshold"),
        ).dropDuplicates(["tree_id", "node_id"]).toPandas()
        self.packed = _pack(pdf)
        self.n_trees = int(self.packed["roots"].size)
        self.depth = int(self.packed["depth"])
        ship_package(spark)
        self._bc = spark.sparkContext.broadcast(self.packed)

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> "NodeForest":
        return cls(spark, spark.read.parquet(path))

    def _check_width(self, cols) -> None:
        if len(cols) < self.packed["n_features"]:
            raise ValueError(f"forest splits on {self.packed['n_features']} features, got {len(cols)} columns")

    def probability(self, *cols: "Column | str") -> Column:
        """Class-1 probability of each row, from its feature columns in feature order."""
        self._check_width(cols)
        bc = self._bc

        @F.pandas_udf("double")
        def forest_probability(batches: Iterator[Tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            forest = bc.value
            for batch in batches:
                yield pd.Series(probabilities(_matrix(batch), forest))

        return forest_probability(*[F.col(c).cast("double") if isinstance(c, str) else c.cast("double") for c in cols])

    def leaves(self, *cols: "Column | str") -> Column:
        """Array of the leaf node ids reached, one per tree in tree_id order."""
        self._check_width(cols)
        bc = self._bc

        @F.pandas_udf("array<int>")
        def forest_leaves(batches: Iterator[Tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            forest = bc.value
            for batch in batches:
                X = _matrix(batch)
                ids = forest["node_id"][walk(X, forest)] if X.shape[0] else np.zeros((0, 0), np.int32)
                yield pd.Series(list(ids))

        return forest_leaves(*[F.col(c).cast("double") if isinstance(c, str) else c.cast("double") for c in cols])

    def tree_ids(self) -> list[int]:
        return [int(t) for t in self.packed["tree_ids"]]

    def tree_depths(self) -> list[tuple[int, int]]:
        """(tree_id, edges on the longest root-to-leaf path) per tree."""
        return [(int(t), int(d)) for t, d in zip(self.packed["tree_ids"], self.packed["tree_depth"])]

    def score(self, df: DataFrame, feature_cols: list[str], probability_col: str = "probability",
              prediction_col: str | None = "prediction", threshold: float = 0.5) -> DataFrame:
        """Add the class-1 probability and, optionally, the class (1 when the
        probability is strictly above ``threshold``)."""
        out = df.withColumn(probability_col, self.probability(*feature_cols))
        if prediction_col:
            out = out.withColumn(prediction_col, (F.col(probability_col) > threshold).cast("int"))
        return out


def feature_importance(nodes: DataFrame) -> DataFrame:
    """Mean decrease in impurity per feature index from node rows.

    Per tree, each internal node adds gain x rows reaching it to its split
    feature; each tree's totals are scaled to sum to 1, summed over the trees
    and scaled again.  Columns: feature_index, importance.
    """
    internal = nodes.dropDuplicates(["tree_id", "node_id"]).where(F.col("left_child") >= 0)
    per = internal.groupBy("tree_id", F.col("split.feature_index").alias("feature_index")) \
        .agg(F.sum(F.col("gain") * F.col("raw_count")).alias("g"))
    # One row per (tree, feature) of a bounded model, so these windows are small.
    tree_total = F.sum("g").over(Window.partitionBy("tree_id"))
    scaled = per.withColumn("g", F.when(tree_total > 0, F.col("g") / tree_total).otherwise(F.lit(0.0)))
    summed = scaled.groupBy("feature_index").agg(F.sum("g").alias("g"))
    total = F.sum("g").over(Window.partitionBy())
    return summed.select("feature_index",
                         F.when(total > 0, F.col("g") / total).otherwise(F.lit(0.0)).alias("importance"))
