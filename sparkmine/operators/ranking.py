"""Per-group top-k with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per group of ``by`` under ``order``; all rows when ``n`` is None.

    ``row_number() <= n`` lets Spark limit each group before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= n)
    return ranked
