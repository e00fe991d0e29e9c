"""Per-listener artist profiles, catalog enrichment and catalog coverage.

``plays`` is the clean play table (listener_id, ts, artist, track, ms_played,
track_uri); ``catalog`` is the raw catalog (artist, popularity text, genres, ...).
Every per-listener operator takes ``by``, the listener key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.columns import MS_PER_HOUR, month_label, safe_ratio
from sparkmine.sources.catalog import ARTIST_GENRES_CTE, artist_genres
from sparkmine.sources.history import CLEAN_PLAYS_CTE

BY = ("listener_id",)


def history_summary(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Play count, distinct artists and first and last play time per listener."""
    return plays.groupBy(*by).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("artist").alias("artists"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def artist_profile(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Plays, total time, distinct tracks and first and last listen per listener and artist."""
    return plays.groupBy(*by, "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("ms_played").alias("total_ms"),
        F.count_distinct("track").alias("unique_tracks"),
        F.min("ts").alias("first_listen"),
        F.max("ts").alias("last_listen"),
    )


def enrich_artists(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join of profiles to the catalog by exact name, with 0 popularity and no genres on a miss.

    The catalog side is one row per artist, so the join never multiplies profiles.
    Spark broadcasts it when its measured size is under the broadcast threshold and
    shuffles both sides otherwise.
    """
    typed = artist_genres(catalog)
    return profiles.join(typed, on="artist", how="left").select(
        *[c for c in profiles.columns],
        F.coalesce(F.col("popularity"), F.lit(0.0)).alias("popularity"),
        F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"),
    )


def artist_hour_profile(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Hours played per listener, artist and hour of day; a play counts wholly in its hour."""
    return plays.groupBy(*by, "artist", F.hour("ts").alias("hour")).agg(
        (F.sum("ms_played") / F.lit(MS_PER_HOUR)).alias("hours")
    )


def artist_reach(plays: DataFrame) -> DataFrame:
    """Across all listeners: distinct listeners, plays and hours per artist."""
    per_listener = plays.groupBy("artist", "listener_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ms_played").alias("ms")
    )
    return per_listener.groupBy("artist").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.sum("n").alias("plays"),
        (F.sum("ms") / F.lit(MS_PER_HOUR)).alias("hours"),
    )


def repeat_histogram(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Number of artists per play count, per listener."""
    counts = plays.groupBy(*by, "artist").agg(F.count(F.lit(1)).alias("play_count"))
    return counts.groupBy(*by, "play_count").agg(F.count(F.lit(1)).alias("artists"))


def discovery_sources(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The one discovery bucket, ``new_discovery``, counting distinct artists per listener."""
    return plays.groupBy(*by).agg(F.count_distinct("artist").alias("n")).select(
        *by, F.lit("new_discovery").alias("bucket"), "n"
    )


def catalog_coverage(plays: DataFrame, catalog: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Plays, plays of catalog artists, their share and distinct missing artists per listener.

    Plays are reduced to (listener, artist) counts before the catalog join.
    """
    counts = plays.groupBy(*by, "artist").agg(F.count(F.lit(1)).alias("n"))
    names = catalog.select("artist", F.lit(True).alias("_in_catalog")).dropDuplicates(["artist"])
    joined = counts.join(names, on="artist", how="left")
    covered = F.col("_in_catalog").isNotNull()
    return joined.groupBy(*by).agg(
        F.sum("n").alias("plays"),
        F.coalesce(F.sum(F.when(covered, F.col("n"))), F.lit(0)).cast("bigint").alias("covered_plays"),
        F.count_if(~covered).alias("missing_artists"),
    ).select(*by, "plays", "covered_plays", safe_ratio(F.col("covered_plays"), F.col("plays")).alias("share"), "missing_artists")


def name_key(col: str):
    """Matching key that ignores surrounding spaces and letter case.

    Each character is folded by itself, so that all forms of sigma and s agree. Letters
    whose other case is several characters keep their own, and so does the dotless i.
    """

    def fold(char):
        upper = F.when((F.length(F.upper(char)) == 1) & (char != "\u0131"), F.upper(char)).otherwise(char)
        return F.when(F.length(F.lower(upper)) == 1, F.lower(upper)).otherwise(upper)

    return F.array_join(F.transform(F.regexp_extract_all(F.trim(F.col(col)), F.lit("(?s)."), F.lit(0)), fold), "")


def artist_name_mismatches(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played names absent from the catalog that match a catalog name but for case and surrounding spaces."""
    played = plays.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
    names = catalog.select("artist").where(F.col("artist").isNotNull()).distinct()
    missing = played.join(names, on="artist", how="left_anti")
    keyed = names.groupBy(name_key("artist").alias("_key")).agg(F.min("artist").alias("catalog_name"))
    return missing.join(keyed, missing["artist"].isNotNull() & (name_key("artist") == keyed["_key"]), "inner").select(
        F.col("artist").alias("played_name"), "catalog_name", "plays"
    )


def approx_distinct_artists(plays: DataFrame, by: Sequence[str] = BY, lg_k: int = 14) -> DataFrame:
    """Estimated distinct artist names per group and month from a mergeable HLL sketch.

    Small groups stay in the sketch's list and set modes, which keep 26-bit
    coupons and are exact in practice; groups past a few thousand artists switch
    to the fixed 2^lg_k-register form (about 8 KB and 0.8% relative standard error
    at lg_k = 14). A dense sketch would lose whole artists to register collisions
    in small groups, where one lost artist is already several percent.
    """
    return plays.groupBy(*by, month_label("ts").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("artist", lg_k)).alias("artists")
    )


def top_artists(enriched: DataFrame, by: Sequence[str] = BY, n: int = 50) -> DataFrame:
    """Each listener's ``n`` most played artists, ties by name."""
    from sparkmine.operators.ranking import top_n

    ranked = top_n(enriched, by, [F.col("plays").desc(), F.col("artist").asc()], n)
    return ranked.select(
        *by,
        "rank",
        "artist",
        "plays",
        (F.col("total_ms") / F.lit(MS_PER_HOUR)).alias("hours"),
        "unique_tracks",
        "genres",
        "popularity",
    )


# Reference SQL (DuckDB) for the jobs above, over the raw tables.

PROFILE_CTE = """prof AS (
  SELECT listener_id, artist, count(*) AS plays, CAST(sum(ms_played) AS BIGINT) AS total_ms,
         count(DISTINCT track) AS unique_tracks, min(ts) AS first_listen, max(ts) AS last_listen
  FROM plays GROUP BY listener_id, artist
)"""

ENRICHED_CTE = """enr AS (
  SELECT p.listener_id, p.artist, p.plays, p.total_ms, p.unique_tracks,
         coalesce(c.popularity, 0.0) AS popularity, coalesce(c.genres, []::VARCHAR[]) AS genres
  FROM prof p LEFT JOIN cat c ON p.artist = c.artist
)"""

HISTORY_SUMMARY_SQL = f"""WITH {CLEAN_PLAYS_CTE}
SELECT listener_id, count(*) AS plays, count(DISTINCT artist) AS artists, min(ts) AS first_ts, max(ts) AS last_ts
FROM plays GROUP BY listener_id"""

ARTIST_PROFILE_SQL = f"""WITH {CLEAN_PLAYS_CTE}, {PROFILE_CTE}
SELECT * FROM prof"""

ENRICH_ARTISTS_SQL = f"""WITH {CLEAN_PLAYS_CTE}, {ARTIST_GENRES_CTE}, {PROFILE_CTE}, {ENRICHED_CTE}
SELECT * FROM enr"""

ARTIST_HOUR_PROFILE_SQL = f"""WITH {CLEAN_PLAYS_CTE}
SELECT listener_id, artist, CAST(hour(ts) AS INTEGER) AS hour, sum(ms_played) / 3600000.0 AS hours
FROM plays GROUP BY listener_id, artist, hour(ts)"""

ARTIST_REACH_SQL = f"""WITH {CLEAN_PLAYS_CTE}
SELECT artist, count(DISTINCT listener_id) AS listeners, count(*) AS plays, sum(ms_played) / 3600000.0 AS hours
FROM plays GROUP BY artist"""

REPEAT_HISTOGRAM_SQL = f"""WITH {CLEAN_PLAYS_CTE}
SELECT listener_id, play_count, count(*) AS artists
FROM (SELECT listener_id, artist, count(*) AS play_count FROM plays GROUP BY listener_id, artist)
GROUP BY listener_id, play_count"""

DISCOVERY_SOURCES_SQL = f"""WITH {CLEAN_PLAYS_CTE}
SELECT listener_id, 'new_discovery' AS bucket, count(DISTINCT artist) AS n FROM plays GROUP BY listener_id"""

CATALOG_COVERAGE_SQL = f"""WITH {CLEAN_PLAYS_CTE}
SELECT p.listener_id, count(*) AS plays,
       count(*) FILTER (WHERE c.artist IS NOT NULL) AS covered_plays,
       (count(*) FILTER (WHERE c.artist IS NOT NULL)) / count(*) AS share,
       count(DISTINCT p.artist) FILTER (WHERE c.artist IS NULL) AS missing_artists
FROM plays p LEFT JOIN (SELECT DISTINCT artist FROM artist_catalog) c ON p.artist = c.artist
GROUP BY p.listener_id"""

ARTIST_NAME_MISMATCHES_SQL = f"""WITH {CLEAN_PLAYS_CTE},
played AS (SELECT artist, count(*) AS plays FROM plays GROUP BY artist),
missing AS (SELECT * FROM played WHERE artist NOT IN (SELECT artist FROM artist_catalog WHERE artist IS NOT NULL))
SELECT m.artist AS played_name, min(c.artist) AS catalog_name, m.plays
FROM missing m JOIN artist_catalog c ON lower(trim(m.artist)) = lower(trim(c.artist))
GROUP BY m.artist, m.plays"""

TOP_ARTISTS_SQL = f"""WITH {CLEAN_PLAYS_CTE}, {ARTIST_GENRES_CTE}, {PROFILE_CTE}, {ENRICHED_CTE}
SELECT listener_id, rank, artist, plays, hours, unique_tracks, genres, popularity FROM (
  SELECT *, total_ms / 3600000.0 AS hours,
         row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, artist) AS rank
  FROM enr) WHERE rank <= 50"""
