"""Merging artist refreshes into the typed catalog.

Refreshes of an artist apply in (fetched_at, update_id) order; copies of a refresh
(same update_id) count once. A refresh with ``is_deleted`` removes the artist, and a
later refresh re-inserts it as a new artist (popularity 0, no genres). Otherwise a
refresh sets popularity and genres where they are not null (an empty list clears
genres) and sets fetched_at.

The fold reduces to aggregates per artist, so a much-refreshed artist is combined
map-side like any other group: the last delete splits the refreshes, and each field
takes its last non-null value after that point, falling back to the base row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.columns import string_set


def merge_refreshes(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` to ``catalog`` (artist, popularity, genres, fetched_at); one row per surviving artist."""
    ups = updates.dropDuplicates(["update_id"]).select(
        "artist",
        F.struct(F.col("fetched_at").cast("timestamp_ntz").alias("at"), F.col("update_id").alias("id")).alias("_at"),
        "popularity",
        "genres",
        "is_deleted",
    )
    last_delete = ups.where(F.col("is_deleted")).groupBy("artist").agg(F.max("_at").alias("_del"))
    tagged = ups.join(last_delete, on="artist", how="left")
    live = tagged.where(F.col("_del").isNull() | (F.col("_at") > F.col("_del")))
    agg = tagged.groupBy("artist").agg(
        F.max("_at").alias("_last_at"),
        F.max("_del").alias("_del"),
    )
    fields = live.where(~F.col("is_deleted")).groupBy("artist").agg(
        F.max_by("popularity", F.when(F.col("popularity").isNotNull(), F.col("_at"))).alias("_pop"),
        F.max_by("genres", F.when(F.col("genres").isNotNull(), F.col("_at"))).alias("_genres"),
        F.max("_at").alias("_live_at"),
    )
    summary = agg.join(fields, on="artist", how="left")
    base = catalog.select(
        "artist",
        F.col("popularity").alias("_bpop"),
        F.col("genres").alias("_bgenres"),
        F.col("fetched_at").cast("timestamp_ntz").alias("_bat"),
    )
    merged = base.join(summary, on="artist", how="full_outer")
    removed = F.col("_del").isNotNull() & (F.col("_del") == F.col("_last_at"))
    reinserted = F.col("_del").isNotNull() | F.col("_bat").isNull()
    base_pop = F.when(reinserted, F.lit(0.0)).otherwise(F.col("_bpop"))
    base_genres = F.when(reinserted, F.array().cast("array<string>")).otherwise(F.col("_bgenres"))
    return merged.where(~F.coalesce(removed, F.lit(False))).select(
        "artist",
        F.coalesce(F.col("_pop"), base_pop).cast("double").alias("popularity"),
        string_set(F.coalesce(F.col("_genres"), base_genres)).alias("genres"),
        F.coalesce(F.col("_live_at.at"), F.col("_bat")).alias("fetched_at"),
    )
