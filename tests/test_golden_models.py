"""Tree, scaling, cluster-metric, image and classifier golden cases on small rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkmine.operators import labeled, tree


def _rows(spark, feats, labels):
    return spark.createDataFrame([(i, [float(x) for x in f], int(y)) for i, (f, y) in enumerate(zip(feats, labels))], "row_id long, features array<double>, label int")


def test_balanced_impurity(spark):
    df = _rows(spark, [[0]] * 12, [0] * 6 + [1] * 6)
    r = tree.label_impurity(df).collect()[0]
    assert r["entropy"] == pytest.approx(1.0) and r["gini"] == pytest.approx(0.5)


def test_one_feature_gain(spark):
    df = _rows(spark, [[x] for x in range(1, 11)], [int(x > 5) for x in range(1, 11)])
    g = {r["criterion"]: r["gain"] for r in tree.information_gain(df, 0, 5.0).collect()}
    assert g["gini"] == pytest.approx(0.5) and g["entropy"] == pytest.approx(1.0)


def test_best_split_tie_goes_to_lowest_feature(spark):
    feats = [[x, 0] for x in range(1, 6)] + [[x, 1] for x in range(6, 11)]
    df = _rows(spark, feats, [0] * 5 + [1] * 5).withColumn("_node", F.lit(0).cast("bigint"))
    r = tree.best_splits(df, [0, 1]).collect()[0]
    assert (r["feature"], r["threshold"]) == (0, 5.0)


def test_xor_needs_depth_two(spark):
    df = _rows(spark, [[0, 0], [0, 1], [1, 0], [1, 1]], [0, 1, 1, 0])
    model = tree.fit_tree(df, max_depth=2)
    root = model.by_id()[0]
    assert (root["feature"], root["threshold"], root["gain"]) == (0, 0.0, 0.0)
    pred = [r["prediction"] for r in model.predict(df).orderBy("row_id").collect()]
    assert pred == [0, 1, 1, 0]


def test_identical_rows_make_one_leaf_with_first_label(spark):
    model = tree.fit_tree(_rows(spark, [[1, 1], [1, 1]], [1, 0]))
    assert len(model.nodes) == 1 and model.nodes[0]["prediction"] == 1


def test_cut_tree_equals_shallow_tree(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (300, 3))
    y = ((x[:, 0] > 2) ^ (x[:, 1] > 3)).astype(int)
    df = _rows(spark, x.tolist(), y.tolist())
    deep, shallow = tree.fit_tree(df, max_depth=6), tree.fit_tree(df, max_depth=2)
    a = [r["prediction"] for r in deep.cut(2).predict(df).orderBy("row_id").collect()]
    b = [r["prediction"] for r in shallow.predict(df).orderBy("row_id").collect()]
    assert a == b


def test_missing_values_go_right(spark):
    df = _rows(spark, [[1], [2], [3], [4]], [0, 0, 1, 1])
    model = tree.fit_tree(df)
    probe = spark.createDataFrame([(1, [float("nan")]), (2, None), (3, [])], "row_id long, features array<double>")
    assert {r["prediction"] for r in model.predict(probe).collect()} == {1}


def test_unknown_criterion_raises(spark):
    with pytest.raises(ValueError):
        tree.fit_tree(_rows(spark, [[1], [2]], [0, 1]), criterion="gain")


def test_scalers(spark):
    df = _rows(spark, [[1, 7], [2, 7], [3, 7]], [0, 0, 0])
    std = [r["scaled"] for r in labeled.standard_scale(df).orderBy("row_id").collect()]
    assert np.allclose(std, [[-1.224745, 0], [0, 0], [1.224745, 0]], atol=1e-6)
    mm = [r["scaled"] for r in labeled.minmax_scale(df).orderBy("row_id").collect()]
    assert np.allclose(mm, [[0, 0], [0.5, 0], [1, 0]])


def test_exact_sample_size_does_not_depend_on_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "row_id")
    a = sorted(r[0] for r in labeled.sample_exact(df.repartition(1), 0.05).collect())
    b = sorted(r[0] for r in labeled.sample_exact(df.repartition(7), 0.05).collect())
    assert a == b and len(a) == 50
    split = labeled.train_test_split(df, 0.2)
    assert split.where("is_test").count() == 200


def test_deep_trees_equal_an_exhaustive_search(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(300, 3)), 1)
    y = rng.integers(0, 3, 300)
    rows = _rows(spark, x.tolist(), y.tolist())

    def gini(labels):
        return 1 - sum((np.bincount(labels) / len(labels)) ** 2)

    expected, waiting = [], [(np.arange(300), 0)]
    while waiting:
        at, depth = waiting.pop(0)
        best = None
        for f in range(3):
            for t in np.unique(x[at, f])[:-1] if depth < 9 and len(set(y[at])) > 1 else []:
                left = x[at, f] <= t
                gain = gini(y[at]) - left.mean() * gini(y[at][left]) - (~left).mean() * gini(y[at][~left])
                best = min(best or (1,), (-round(gain, 12), f, t))
        expected.append((len(at), depth, *(best[1:] if best else (None, None))))
        if best:
            left = x[at, best[1]] <= best[2]
            waiting += [(at[left], depth + 1), (at[~left], depth + 1)]
    model = tree.fit_tree(rows, max_depth=9)
    # Without merging small partitions, the values of each feature lie in several.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    assert tree.fit_tree(rows, max_depth=4).nodes == model.cut(4).nodes
    spark.conf.set(setting, "true")
    assert [(n["rows"], n["depth"], n["feature"], n["threshold"]) for n in model.nodes] == expected
    assert len(model.nodes) > 100

    def walk(values):
        node = model.nodes[0]
        while node["left_id"] is not None:
            value = values[node["feature"]] if node["feature"] < len(values) else None
            node = model.nodes[node["left_id"] if value is not None and value <= node["threshold"] else node["right_id"]]
        return node["prediction"]

    odd = [[None, 0.1, 0.2], [float("nan"), 0.0, 0.0], [0.3], []]
    asked = spark.createDataFrame([(i, v) for i, v in enumerate([*x.tolist(), *odd])], "row_id long, features array<double>")
    found = {r.row_id: r.prediction for r in model.predict(asked).collect()}
    assert found == {i: walk(v) for i, v in enumerate([*x.tolist(), *odd])}
