"""Artist catalog: cached artist records to typed rows.

Popularity arrives as text and becomes a number (0 when it is missing or not a
number). Genre and related-artist lists become sorted sets of exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.columns import numeric_text, string_set

# Declared schema of a cached artist record.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("popularity", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("related_artists", T.ArrayType(T.StringType())),
        T.StructField("top_tracks", T.ArrayType(T.StringType())),
        T.StructField("followers", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


def artist_genres(catalog_raw: DataFrame) -> DataFrame:
    """(artist, popularity, genres) with typed popularity and genre sets."""
    return catalog_raw.select(
        "artist",
        numeric_text("popularity").alias("popularity"),
        string_set("genres").alias("genres"),
    )


def typed_catalog(catalog_raw: DataFrame) -> DataFrame:
    """One typed row per cached artist record."""
    return catalog_raw.select(
        "artist",
        numeric_text("popularity").alias("popularity"),
        string_set("genres").alias("genres"),
        string_set("related_artists").alias("related_artists"),
        F.coalesce(F.col("top_tracks"), F.array().cast("array<string>")).alias("top_tracks"),
    )


# Typed catalog genres as a DuckDB common table expression, for the reference SQL of the jobs.
ARTIST_GENRES_CTE = """cat AS (
  SELECT artist,
         CASE WHEN try_cast(trim(popularity) AS DOUBLE) IS NULL OR isnan(try_cast(trim(popularity) AS DOUBLE))
              THEN 0.0 ELSE try_cast(trim(popularity) AS DOUBLE) END AS popularity,
         coalesce(list_sort(list_distinct(genres)), []::VARCHAR[]) AS genres
  FROM artist_catalog
)"""
