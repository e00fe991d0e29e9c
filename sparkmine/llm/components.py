"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import new_output_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is the smallest id reachable.

    Each pass hangs every node's larger neighbours, then its smaller ones, on the smallest
    neighbour, until every node hangs on its component's smallest id and nothing changes.
    Passes are written to the shared folder, so lineage stays short. Links between equal
    or null ids are ignored.
    """
    spark, folder = links.sparkSession, new_output_dir(links.sparkSession, "components")
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null and a > b")
    step, state = 0, None
    while True:
        ordered.distinct().write.parquet(f"{folder}/{step}")
        stored = spark.read.parquet(f"{folder}/{step}")
        now = tuple(stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            components = stored.select(F.col("a").alias("id"), F.col("b").alias("component"))
            roots = stored.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return components.union(roots)
        step, state = step + 1, now
        both = stored.union(stored.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        ordered = smaller.where("a > b")
