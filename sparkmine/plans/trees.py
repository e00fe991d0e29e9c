"""Decision-tree, sampling, scaling and cluster-metric jobs over ``labeled_rows``."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import cluster_metrics as cm
from sparkmine.operators import evaluation as ev
from sparkmine.operators import labeled as lab
from sparkmine.operators import tree
from sparkmine.session import new_output_dir
from sparkmine.sources.tables import read_table

SEED = 42


def load_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labeled_rows")


def load_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab.valid_rows(load_labeled(spark, tables_dir))


def scaled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows standard-scaled, as points clustered by their label."""
    valid = load_valid(spark, tables_dir)
    return lab.standard_scale(valid).select(F.col("row_id").alias("id"), F.col("scaled").alias("vector"), F.col("label").alias("cluster"))


def sample_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab.sample_exact(load_labeled(spark, tables_dir), 0.01, SEED)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab.train_test_split(load_labeled(spark, tables_dir), 0.2, SEED).select("row_id", "is_test")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab.standard_scale(load_valid(spark, tables_dir)).select("row_id", "scaled")


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab.minmax_scale(load_valid(spark, tables_dir)).select("row_id", "scaled")


def silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cm.silhouette(scaled_points(spark, tables_dir))


def silhouette_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cm.silhouette_sampled(scaled_points(spark, tables_dir), 10_000, SEED)


def calinski_harabasz(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cm.calinski_harabasz(scaled_points(spark, tables_dir))


def davies_bouldin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cm.davies_bouldin(scaled_points(spark, tables_dir))


def cluster_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cm.cluster_balance(load_valid(spark, tables_dir), cluster="label")


def label_impurity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.label_impurity(load_labeled(spark, tables_dir))


def information_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.information_gain(load_valid(spark, tables_dir), 0, 15.0)


def best_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = load_valid(spark, tables_dir).withColumn("_node", F.lit(0).cast("bigint"))
    labels = sorted(r[0] for r in valid.select("label").distinct().collect())
    return tree.best_splits(valid, labels).select("feature", "threshold", "gain")


def majority_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.majority_label(load_valid(spark, tables_dir))


def _tree(spark: SparkSession, tables_dir: str, depth: int) -> tree.TreeModel:
    return tree.fit_tree(load_valid(spark, tables_dir), max_depth=depth)


def tree_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The depth-10 tree on all valid rows, saved as a node table in the shared folder."""
    model = _tree(spark, tables_dir, 10)
    path = new_output_dir(spark, "tree_fit")
    model.save(spark, path)
    return spark.read.parquet(path)


def tree_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _tree(spark, tables_dir, 3)
    return model.predict(load_labeled(spark, tables_dir)).select("row_id", "prediction")


def tree_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.describe(_tree(spark, tables_dir, 3), spark)


def _depth3_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = load_valid(spark, tables_dir)
    return tree.fit_tree(valid, max_depth=3).predict(valid)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.accuracy(_depth3_predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(_depth3_predictions(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classification_report(_depth3_predictions(spark, tables_dir))


def tree_train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject invalid vectors, split 80/20, grow the depth-10 tree on the training part, score the test part.

    The fitted tree is saved as a node table in the shared folder.
    """
    rows = load_labeled(spark, tables_dir).withColumn("_valid", lab.is_valid())
    n_rejected = rows.where(~F.col("_valid")).count()
    valid = rows.where(F.col("_valid")).drop("_valid")
    split = lab.train_test_split(valid, 0.2, SEED).checkpoint()
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    model = tree.fit_tree(train, max_depth=10)
    model.save(spark, new_output_dir(spark, "tree_train_evaluate"))
    acc = ev.accuracy(model.predict(test)).collect()[0]
    n_train = model.by_id()[0]["rows"]
    return spark.createDataFrame(
        [(n_rejected, n_train, acc["n"], acc["accuracy"])], "n_rejected long, n_train long, n_test long, accuracy double"
    )


def depth_sweep(train: DataFrame, test: DataFrame, max_depth: int = 10, min_samples_split: int = 10) -> list[tuple]:
    """Per depth: own-tree and library-tree test accuracy and fit-plus-predict seconds.

    The own tree is grown once to ``max_depth``; its depth-d answer is the full tree
    cut at d, and its time is the fit time of levels 0..d plus prediction.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.functions import array_to_vector

    model = tree.fit_tree(train, max_depth=max_depth, min_samples_split=min_samples_split)
    train_v = train.select(array_to_vector("features").alias("fv"), F.col("label").cast("double").alias("y")).cache()
    test_v = test.select(array_to_vector("features").alias("fv"), F.col("label").cast("double").alias("y")).cache()
    out = []
    for d in range(1, max_depth + 1):
        cut = model.cut(d)
        t0 = time.perf_counter()
        own = ev.accuracy(cut.predict(test)).collect()[0]["accuracy"]
        own_s = sum(model.level_seconds[: d + 1]) + time.perf_counter() - t0
        t0 = time.perf_counter()
        lib = DecisionTreeClassifier(featuresCol="fv", labelCol="y", maxDepth=d).fit(train_v)
        scored = lib.transform(test_v)
        lib_acc = scored.agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).collect()[0][0]
        lib_s = time.perf_counter() - t0
        out.append((d, float(own), float(own_s), float(lib_acc), float(lib_s)))
    train_v.unpersist()
    test_v.unpersist()
    return out


def tree_depth_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = load_valid(spark, tables_dir)
    split = lab.train_test_split(valid, 0.2, SEED).checkpoint()
    rows = depth_sweep(split.where(~F.col("is_test")), split.where(F.col("is_test")))
    return spark.createDataFrame(rows, "depth int, own_accuracy double, own_seconds double, library_accuracy double, library_seconds double")
