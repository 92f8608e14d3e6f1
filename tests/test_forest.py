"""Scoring from node rows against a direct tree walk, and against Spark ML."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from vitalstream.operators.forest import NodeForest, probabilities

NODE_SCHEMA = ("tree_id int, node_id int, prediction double, impurity double, impurity_stats array<double>, "
               "raw_count bigint, gain double, left_child int, right_child int, "
               "split struct<feature_index:int,left_categories_or_threshold:array<double>,num_categories:int>")


def _node(t, i, stats, left=-1, right=-1, feat=-1, thr=None):
    split = (feat, [thr] if thr is not None else [], -1)
    return (t, i, 0.0, 0.0, stats, int(sum(stats)), -1.0 if left < 0 else 0.1, left, right, split)


def toy_nodes():
    """Two trees over two features; tree 1 has depth 2."""
    return [
        _node(0, 0, [6.0, 4.0], 1, 2, 0, 0.5),
        _node(0, 1, [5.0, 1.0]),
        _node(0, 2, [1.0, 3.0]),
        _node(1, 0, [4.0, 6.0], 1, 4, 1, 10.0),
        _node(1, 1, [3.0, 2.0], 2, 3, 0, 2.0),
        _node(1, 2, [3.0, 0.0]),
        _node(1, 3, [0.0, 2.0]),
        _node(1, 4, [1.0, 4.0]),
    ]


def brute(x, nodes):
    by = {(n[0], n[1]): n for n in nodes}
    votes = []
    for t in sorted({n[0] for n in nodes}):
        n = by[(t, 0)]
        while n[7] >= 0:
            n = by[(t, n[7])] if x[n[9][0]] <= n[9][1][0] else by[(t, n[8])]
        votes.append(n[4][1] / sum(n[4]))
    return sum(votes) / len(votes)


def test_walk_matches_direct_traversal(spark):
    nodes = toy_nodes()
    forest = NodeForest(spark, spark.createDataFrame(nodes, NODE_SCHEMA))
    rng = np.random.default_rng(7)
    X = np.column_stack([rng.choice([0.0, 0.5, 1.0, 2.0, 3.0], 200), rng.choice([5.0, 10.0, 11.0], 200)])
    got = probabilities(X, forest.packed)
    want = np.array([brute(x, nodes) for x in X])
    assert np.allclose(got, want, rtol=0, atol=1e-15)
    assert forest.depth == 2 and forest.tree_depths() == [(0, 1), (1, 2)]


def test_scoring_holds_positions_of_one_tree_at_a_time(spark):
    trees, rows = 200, 5_000
    nodes = [(t, *n[1:]) for t in range(trees) for n in toy_nodes() if n[0] == 1]
    forest = NodeForest(spark, spark.createDataFrame(nodes, NODE_SCHEMA))
    X = np.random.default_rng(5).uniform(0, 12, (rows, 2))
    X[::7, 0] = np.nan
    tracemalloc.start()
    got = probabilities(X, forest.packed)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < trees * rows * 8 / 4
    assert np.allclose(got, [brute(x, toy_nodes()[3:]) for x in X], rtol=0, atol=1e-12)


def test_scores_in_spark_equal_and_partition_free(spark):
    nodes = toy_nodes()
    forest = NodeForest(spark, spark.createDataFrame(nodes, NODE_SCHEMA))
    rows = [(i, float(i % 4), float(5 + 3 * (i % 3))) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    one = forest.score(df.repartition(1), ["a", "b"]).orderBy("id").collect()
    many = forest.score(df.repartition(7, "id"), ["a", "b"]).orderBy("id").collect()
    assert [r.probability for r in one] == [r.probability for r in many]
    for r in one:
        assert r.probability == pytest.approx(brute((r.a, r.b), nodes), abs=1e-15)
        assert r.prediction == int(r.probability > 0.5)
    leaves = df.select("id", forest.leaves("a", "b").alias("l")).orderBy("id").first()
    assert len(leaves.l) == 2


def test_exact_half_is_class_zero(spark):
    nodes = [_node(0, 0, [1.0, 1.0])]
    forest = NodeForest(spark, spark.createDataFrame(nodes, NODE_SCHEMA))
    r = forest.score(spark.createDataFrame([(1.0,)], "a double"), ["a"]).first()
    assert r.probability == 0.5 and r.prediction == 0


def test_oversized_or_broken_forest_rejected(spark):
    bad = [_node(0, 0, [1.0, 1.0], 1, 5, 0, 0.5), _node(0, 1, [1.0, 0.0])]
    with pytest.raises(ValueError):
        NodeForest(spark, spark.createDataFrame(bad, NODE_SCHEMA))
