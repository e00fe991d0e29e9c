"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected at random onto a few dimensions and ordered along a Hilbert curve,
several times with other projections and shifts. Neighbours tend to lie close on at least
one curve. Spark range-partitions every ordering into blocks; a query is compared with all
vectors of the blocks around its own, and the best of all orderings are ranked together.

The window is a share of the ordering, not a fixed number of rows: vectors without any
cluster structure need that for their recall, so the work grows with queries times rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.hilbert import hilbert_keys
from sparkmine.session import new_output_dir

PLANES = 4
_BITS = 12


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Null and all-zero vectors, vectors with a null or non-finite component, and vectors
    of another length than most have take no part.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    found = vectors.select("vec_id", vector.alias("vector")).where(finite & F.exists(vector, lambda x: x != 0))
    usual = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("vector") == (usual["n"] if usual else 0))


def curve_positions(vectors: np.ndarray, curve: int, seed: int = 11) -> np.ndarray:
    """Hilbert keys of the vectors' directions under the projection and shift of one curve."""
    rng = np.random.default_rng([seed, curve])
    planes = min(PLANES, vectors.shape[1])
    axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], planes)))[0]
    # Projections of unit vectors have a spread of about 1/sqrt(length); four times that fills the grid.
    flat = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ axes * np.sqrt(vectors.shape[1]) / 8 + 0.5
    shifted = flat * 0.9 + rng.random(planes) * 0.1
    return hilbert_keys(np.clip(shifted * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64), _BITS)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows of largest inner product for each query, itself left out; ties go to smaller ids."""
    found = []
    for start in range(0, len(queries), 256):
        scores = queries[start : start + 256] @ rows.T
        scores[query_ids[start : start + 256, None] == row_ids[None, :]] = -np.inf
        kth = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
        for i, (line, least) in enumerate(zip(scores, kth, strict=True), start):
            near = np.flatnonzero((line >= least - 1e-9) & (line > -np.inf))
            # Summed row by row, so that equal vectors get equal scores.
            exact = (rows[near] * queries[i]).sum(axis=1)
            order = np.lexsort((row_ids[near], -exact))[:k]
            found.append((np.full(len(order), query_ids[i]), row_ids[near][order], exact[order]))
    parts = [np.concatenate(x) for x in zip(*found, strict=True)] or [[], [], []]
    return pd.DataFrame({"query_id": parts[0], "vec_id": parts[1], "score": parts[2]})


def search_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, curves: int = 12, window: float = 0.06, block_rows: int = 4096
) -> DataFrame:
    """For each query row of ``vectors`` (vec_id, embedding), its ``k`` nearest other rows found.

    Returns query_id, rank (from 1), vec_id and score (inner product in double precision).
    On each curve a query sees at least the share ``window`` of all rows before and after
    it. A task compares about ``block_rows`` rows with the queries of neighbouring blocks
    and never holds more. Repeated rows of one id count once; an empty table has no result.
    """
    spark = vectors.sparkSession
    folder = new_output_dir(spark, "curve_search")
    usable_vectors(vectors).dropDuplicates(["vec_id"]).withColumn("is_query", is_query).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    blocks = curves * max(8, -(-rows.count() // block_rows))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            values = column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))
            for curve in range(curves if len(column) else 0):
                keys = pa.array(curve_positions(values, curve))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), curve, np.int32)), keys, *batch.columns], ["curve", "key", *batch.schema.names])

    schema = "curve int, key bigint, vec_id bigint, vector array<double>, is_query boolean"
    placed = rows.mapInArrow(order, schema).repartitionByRange(blocks, "curve", "key", "vec_id")
    placed.withColumn("block", F.spark_partition_id()).drop("key").write.parquet(f"{folder}/blocks")
    placed = spark.read.parquet(f"{folder}/blocks")
    last = placed.agg(F.max("block")).first()[0] or 0
    reach = max(1, int(np.ceil((last + 1) / curves * window)))
    # Queries of this many neighbouring blocks meet a block together, about as many as it has rows.
    span = 16
    seen = placed.where("is_query").select("vec_id", "vector", F.floor(F.col("block") / span).alias("home"), F.col("block").alias("own"))
    seen = seen.select("vec_id", "vector", "home", F.explode(F.sequence(F.greatest(F.lit(0), F.col("own") - reach), F.least(F.lit(last), F.col("own") + reach))).alias("block"))
    homes = F.sequence(F.floor(F.greatest(F.lit(0), F.col("block") - reach) / span), F.floor((F.col("block") + reach) / span))
    near = placed.select("block", "vec_id", "vector", F.explode(homes).alias("home"))

    def compare(key, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(np.stack(queries["vector"]), queries["vec_id"].to_numpy(), np.stack(rows["vector"]), rows["vec_id"].to_numpy(), k)

    keys = ["block", "home"]
    pairs = seen.groupBy(*keys).cogroup(near.groupBy(*keys)).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
