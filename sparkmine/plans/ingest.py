"""Ingest jobs: the clean play table, the quarantine table and the typed, merged catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.catalog_merge import merge_refreshes
from sparkmine.operators.quarantine import quarantine, quarantine_counts
from sparkmine.session import new_output_dir
from sparkmine.sources.catalog import CATALOG_SCHEMA, typed_catalog
from sparkmine.sources.history import EXPORT_SCHEMA, clean_plays, read_exports
from sparkmine.sources.versioned import read_latest, write_snapshot

PLAY_TABLE_COLUMNS = ["listener_id", "ts", "artist", "track", "ms_played", "source_file"]


class NoRecordsError(ValueError):
    """Raised when an ingest run finds no export record at all."""


def ingest_history(spark: SparkSession, source: str, out_dir: str, fmt: str = "json") -> tuple[DataFrame, DataFrame]:
    """Write the clean play table from export files; return (play table, unreadable files).

    Nothing is written when no record is found. Rows are clustered by listener and
    time within each file, so that listener and time filters prune row groups.
    """
    raw, unreadable = read_exports(spark, source, fmt)
    if raw.isEmpty():
        raise NoRecordsError(f"no export records under {source}")
    plays = clean_plays(raw).select(*PLAY_TABLE_COLUMNS)
    plays.sortWithinPartitions("listener_id", "ts").write.mode("errorifexists").parquet(f"{out_dir}/plays")
    unreadable.write.mode("errorifexists").parquet(f"{out_dir}/unreadable_files")
    return spark.read.parquet(f"{out_dir}/plays"), spark.read.parquet(f"{out_dir}/unreadable_files")


def history_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean play table of the landed ``play_history`` records, written to the shared folder."""
    out = new_output_dir(spark, "history_ingest")
    plays, _ = ingest_history(spark, f"{tables_dir.rstrip('/')}/play_history.parquet", out, fmt="parquet")
    return plays


def play_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected play records with their reason; they and their number per listener are written to the shared folder."""
    raw = spark.read.schema(EXPORT_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/play_history.parquet")
    out = new_output_dir(spark, "play_quarantine")
    quarantine(raw).write.parquet(f"{out}/rejects")
    rejects = spark.read.parquet(f"{out}/rejects")
    quarantine_counts(rejects).write.parquet(f"{out}/counts")
    return rejects


def catalog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog rows, read with the declared schema and written to the shared folder."""
    raw = spark.read.schema(CATALOG_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/artist_catalog.parquet")
    out = new_output_dir(spark, "catalog_ingest")
    typed_catalog(raw).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def upsert_catalog(spark: SparkSession, table_dir: str, updates: DataFrame) -> str:
    """Merge refreshes into the catalog table at ``table_dir`` as its next snapshot."""
    current = read_latest(spark, table_dir)
    return write_snapshot(merge_refreshes(current, updates), table_dir)


def catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog after merging ``artist_updates``; the merge runs twice to show it is idempotent."""
    raw = spark.read.schema(CATALOG_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/artist_catalog.parquet")
    table_dir = new_output_dir(spark, "catalog")
    base = typed_catalog(raw).join(raw.select("artist", "fetched_at"), on="artist", how="left")
    write_snapshot(base.select("artist", "popularity", "genres", F.col("fetched_at").cast("timestamp_ntz")), table_dir)
    updates = spark.read.parquet(f"{tables_dir.rstrip('/')}/artist_updates.parquet")
    upsert_catalog(spark, table_dir, updates)
    upsert_catalog(spark, table_dir, updates)
    return read_latest(spark, table_dir)


# Reference SQL (DuckDB) over the raw tables.
HISTORY_INGEST_SQL = """SELECT listener_id, strptime(ts, '%Y-%m-%dT%H:%M:%SZ') AS ts,
       master_metadata_album_artist_name AS artist, master_metadata_track_name AS track, ms_played, source_file
FROM play_history
WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL"""

CATALOG_INGEST_SQL = """SELECT artist,
       CASE WHEN try_cast(trim(popularity) AS DOUBLE) IS NULL OR isnan(try_cast(trim(popularity) AS DOUBLE))
            THEN 0.0 ELSE try_cast(trim(popularity) AS DOUBLE) END AS popularity,
       coalesce(list_sort(list_distinct(genres)), []::VARCHAR[]) AS genres,
       coalesce(list_sort(list_distinct(related_artists)), []::VARCHAR[]) AS related_artists,
       coalesce(top_tracks, []::VARCHAR[]) AS top_tracks
FROM artist_catalog"""

PLAY_QUARANTINE_SQL = """SELECT listener_id, source_file, ts, 'missing_track_or_artist' AS reason FROM play_history
WHERE master_metadata_track_name IS NULL OR master_metadata_album_artist_name IS NULL
UNION ALL
SELECT listener_id, source_file, ts, 'repeat' AS reason FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id, source_file, ts, ms_played, platform, conn_country,
      master_metadata_track_name, master_metadata_album_artist_name, master_metadata_album_album_name, track_uri,
      reason_start, reason_end, shuffle, skipped, offline) AS copy FROM play_history
  WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
) WHERE copy > 1"""
