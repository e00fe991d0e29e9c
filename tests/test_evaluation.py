"""Tree evaluation, tree rules and the prediction report against hand-worked values and rules applied in SQL."""

from __future__ import annotations

import duckdb
import pytest

from sparkmine.operators import evaluation, tree
from sparkmine.plans import trees

PAIRS = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1)]


def test_report_by_hand(spark):
    pred = spark.createDataFrame(PAIRS, "label int, prediction int")
    found = {r["row"]: tuple(r)[1:] for r in evaluation.classification_report(pred).collect()}
    wanted = {
        "0": (2 / 3, 2 / 3, 2 / 3, 3),
        "1": (1 / 3, 1 / 2, 2 / 5, 2),
        "2": (0, 0, 0, 1),
        "accuracy": (1 / 2, 1 / 2, 1 / 2, 6),
        "macro avg": (1 / 3, 7 / 18, 16 / 45, 6),
        "weighted avg": (4 / 9, 1 / 2, 7 / 15, 6),
    }
    assert set(found) == set(wanted)
    for row, values in wanted.items():
        assert found[row] == pytest.approx(values)


def test_confusion_matrix_and_accuracy_by_hand(spark):
    pred = spark.createDataFrame(PAIRS, "label int, prediction int")
    counts = {(r["label"], r["prediction"]): r["count"] for r in evaluation.confusion_matrix(pred).collect()}
    assert counts == {(a, b): PAIRS.count((a, b)) for a in range(3) for b in range(3)}
    assert tuple(evaluation.accuracy(pred).first()) == (6, 3, 0.5)
    assert tuple(evaluation.accuracy(pred.limit(0)).first()) == (0, 0, None)


def test_rules_of_a_small_tree(spark):
    rows = [(1, [0.5, 0.5], 0), (2, [0.5, 1.5], 1), (3, [1.5, 0.5], 1), (4, [1.5, 1.5], 0)]
    model = tree.fit_tree(spark.createDataFrame(rows, "row_id long, features array<double>, label int"), max_depth=2)
    found = {r["rule"]: (r["depth"], r["rows"], r["is_leaf"]) for r in tree.describe(model, spark).collect()}
    low, high = "x[0] <= 0.5", "x[0] > 0.5"
    leaves = [f"{side} AND x[1] {sign} 0.5" for side in (low, high) for sign in ("<=", ">")]
    assert found == {"": (0, 4, False), low: (1, 2, False), high: (1, 2, False)} | {rule: (2, 1, True) for rule in leaves}


def test_described_rules_give_the_confusion_matrix(spark, sf0001):
    """The printed rules, applied to the rows in SQL, reach the same rows and the same predictions as the fitted tree."""
    nodes = trees.tree_describe(spark, sf0001).collect()
    valid = f"""(SELECT label, features AS x FROM read_parquet('{sf0001}/labeled_rows.parquet')
                 WHERE len(features) = 6 AND len(list_filter(features, lambda v: v IS NULL OR isnan(v))) = 0)"""
    counts: dict[tuple[int, int], int] = {}
    for node in nodes:
        rule = node["rule"] or "true"
        for i in reversed(range(6)):  # SQL lists start at 1
            rule = rule.replace(f"x[{i}]", f"x[{i + 1}]")
        labels = duckdb.sql(f"SELECT label, count(*) FROM {valid} WHERE {rule} GROUP BY label").fetchall()
        assert sum(n for _, n in labels) == node["rows"]
        if node["is_leaf"]:
            assert dict(labels)[node["prediction"]] == max(n for _, n in labels)
            for label, n in labels:
                counts[label, node["prediction"]] = counts.get((label, node["prediction"]), 0) + n
    found = {(r["label"], r["prediction"]): r["count"] for r in trees.confusion_matrix(spark, sf0001).collect()}
    assert {pair: n for pair, n in found.items() if n} == counts
