"""Classifier evaluation: accuracy, confusion matrix and per-class report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n rows, correct predictions and their share."""
    hit = F.col(label) == F.col(prediction)
    return pred.agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("correct")).select(
        "n", "correct", F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy")
    )


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """True-by-predicted counts over the sorted union of classes, zeros included."""
    counts = pred.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count")
    )
    classes = pred.select(F.col(label).alias("c")).unionByName(pred.select(F.col(prediction).alias("c"))).distinct()
    lists = classes.agg(F.sort_array(F.collect_list("c")).alias("_cs"))
    grid = lists.select(F.explode("_cs").alias("label"), "_cs").select("label", F.explode("_cs").alias("prediction"))
    return grid.join(counts, on=["label", "prediction"], how="left").select(
        "label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages; 0/0 is 0."""
    cm = confusion_matrix(pred, label, prediction).cache()
    tp = cm.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"), F.col("count").alias("tp"))
    support = cm.groupBy(F.col("label").alias("c")).agg(F.sum("count").alias("support"))
    predicted = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("count").alias("predicted"))
    per = tp.join(support, "c").join(predicted, "c")
    zero = F.lit(0.0)
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), zero)
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), zero)
    per = per.select(F.col("c").cast("string").alias("row"), p.alias("precision"), r.alias("recall"), "support", "tp")
    per = per.withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero)
    )
    total = per.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n")), zero)
    extra = total.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("row"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("n").alias("support")),
                F.struct(
                    F.lit("macro avg").alias("row"),
                    F.col("mp").alias("precision"),
                    F.col("mr").alias("recall"),
                    F.col("mf").alias("f1"),
                    F.col("n").alias("support"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("row"),
                    F.coalesce(F.try_divide(F.col("wp"), F.col("n")), zero).alias("precision"),
                    F.coalesce(F.try_divide(F.col("wr"), F.col("n")), zero).alias("recall"),
                    F.coalesce(F.try_divide(F.col("wf"), F.col("n")), zero).alias("f1"),
                    F.col("n").alias("support"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    return per.select("row", "precision", "recall", "f1", F.col("support").cast("bigint")).unionByName(
        extra.select("row", "precision", "recall", "f1", F.col("support").cast("bigint"))
    )
