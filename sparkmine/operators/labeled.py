"""Labelled feature vectors: validity, exact-size sampling, splits and feature scaling.

A labelled row is (row_id, features array<double>, label). Per-feature statistics
are computed by position and come back to the driver as one value per feature,
then enter the plan as literal arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid(n_features: int = 6, col: str = "features") -> Column:
    """Exactly ``n_features`` values, none null or NaN."""
    c = F.col(col)
    return c.isNotNull() & (F.size(c) == n_features) & ~F.exists(c, lambda x: x.isNull() | F.isnan(x))


def valid_rows(df: DataFrame, n_features: int = 6) -> DataFrame:
    return df.where(is_valid(n_features))


def sample_key(seed: int, id_col: str = "row_id") -> Column:
    """Seeded pseudo-random order key: md5 of ``seed:id``, the same for any partitioning."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def lowest_by_key(df: DataFrame, m: int, seed: int, id_col: str = "row_id", flag: str = "_picked") -> DataFrame:
    """Flag exactly the ``m`` rows of lowest seeded key, without a global sort in one task.

    Rows are counted per 16-bit key prefix (at most 65,536 counts reach the driver);
    prefixes wholly below the cutoff are taken, and only the prefix holding the cutoff
    is ranked.
    """
    keyed = df.withColumn("_key", sample_key(seed, id_col)).withColumn("_prefix", F.substring("_key", 1, 4))
    if m <= 0:
        return keyed.withColumn(flag, F.lit(False)).drop("_key", "_prefix")
    counts = sorted(keyed.groupBy("_prefix").count().collect())
    taken, cut_prefix, need = 0, None, 0
    for prefix, n in counts:
        if taken + n >= m:
            cut_prefix, need = prefix, m - taken
            break
        taken += n
    if cut_prefix is None:
        return keyed.withColumn(flag, F.lit(True)).drop("_key", "_prefix")
    border = (
        keyed.where(F.col("_prefix") == cut_prefix)
        .select(id_col, "_key")
        .orderBy("_key", id_col)
        .limit(need)
        .select(id_col, F.lit(True).alias("_border"))
    )
    out = keyed.join(border, on=id_col, how="left")
    picked = (F.col("_prefix") < F.lit(cut_prefix)) | F.col("_border").isNotNull()
    return out.withColumn(flag, picked).drop("_key", "_prefix", "_border")


def sample_exact(df: DataFrame, fraction: float, seed: int = 42, id_col: str = "row_id") -> DataFrame:
    """Exactly floor(fraction * n) distinct rows, chosen by seed."""
    import math

    m = int(math.floor(fraction * df.count()))
    return lowest_by_key(df, m, seed, id_col).where(F.col("_picked")).drop("_picked")


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, id_col: str = "row_id") -> DataFrame:
    """All rows with ``is_test`` true for exactly ceil(test_size * n), unstratified."""
    import math

    m = int(math.ceil(test_size * df.count() - 1e-9))
    return lowest_by_key(df, m, seed, id_col, flag="is_test")


def feature_stats(df: DataFrame, col: str = "features") -> list[dict]:
    """Per-position count, mean, population deviation, min and max (one dict per feature)."""
    ex = df.select(F.posexplode(col).alias("pos", "x"))
    rows = ex.groupBy("pos").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max")
    )
    return [r.asDict() for r in sorted(rows.collect(), key=lambda r: r["pos"])]


def standard_scale(df: DataFrame, col: str = "features", out: str = "scaled", stats: list[dict] | None = None) -> DataFrame:
    """(x - mean) / population deviation per position; 0 where the deviation is 0."""
    stats = stats or feature_stats(df, col)
    mean = F.array(*[F.lit(float(s["mean"])) for s in stats])
    std = F.array(*[F.lit(float(s["std"] or 0.0)) for s in stats])
    scaled = F.transform(
        col, lambda x, i: F.when(std[i] == 0, F.lit(0.0)).otherwise((x - mean[i]) / std[i])
    )
    return df.withColumn(out, scaled)


def minmax_scale(df: DataFrame, col: str = "features", out: str = "scaled", stats: list[dict] | None = None) -> DataFrame:
    """(x - min) / (max - min) per position; 0 where max = min."""
    stats = stats or feature_stats(df, col)
    lo = F.array(*[F.lit(float(s["min"])) for s in stats])
    hi = F.array(*[F.lit(float(s["max"])) for s in stats])
    scaled = F.transform(col, lambda x, i: F.when(hi[i] == lo[i], F.lit(0.0)).otherwise((x - lo[i]) / (hi[i] - lo[i])))
    return df.withColumn(out, scaled)


# Reference SQL (DuckDB) over the raw labeled_rows table.
VALID_ROWS_CTE = """v AS (
  SELECT * FROM labeled_rows
  WHERE len(features) = 6 AND NOT list_bool_or([x IS NULL OR isnan(x) FOR x IN features])
)"""

STANDARD_SCALE_SQL = f"""WITH {VALID_ROWS_CTE},
e AS (SELECT row_id, unnest(features) AS x, unnest(range(6)) AS pos FROM v),
s AS (SELECT pos, avg(x) AS m, stddev_pop(x) AS sd FROM e GROUP BY pos)
SELECT row_id, list(CASE WHEN s.sd = 0 THEN 0.0 ELSE (e.x - s.m) / s.sd END ORDER BY e.pos) AS scaled
FROM e JOIN s USING (pos) GROUP BY row_id"""

MINMAX_SCALE_SQL = f"""WITH {VALID_ROWS_CTE},
e AS (SELECT row_id, unnest(features) AS x, unnest(range(6)) AS pos FROM v),
s AS (SELECT pos, min(x) AS lo, max(x) AS hi FROM e GROUP BY pos)
SELECT row_id, list(CASE WHEN s.hi = s.lo THEN 0.0 ELSE (e.x - s.lo) / (s.hi - s.lo) END ORDER BY e.pos) AS scaled
FROM e JOIN s USING (pos) GROUP BY row_id"""

SAMPLE_EXACT_SQL = """SELECT row_id, features, label FROM (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS r,
         count(*) OVER () AS n
  FROM labeled_rows) WHERE r <= floor(0.01 * n)"""

TRAIN_TEST_SPLIT_SQL = """SELECT row_id, r <= ceil(0.2 * n - 1e-9) AS is_test FROM (
  SELECT row_id, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS r,
         count(*) OVER () AS n
  FROM labeled_rows)"""
