"""The whole listening analysis as one job that writes a table for each part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import discovery, genres, profiles, recommend, related, sequences, temporal
from sparkmine.operators import sessions as sess
from sparkmine.operators.cluster_search import TooFewPoints
from sparkmine.plans import clusters, listening
from sparkmine.session import new_output_dir


def _write_clusters(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    """Write artist clusters by behaviour and by genre and the listener segments; return the tables written."""
    jobs = {
        "artist_clusters": (clusters.search_artist_clusters, ["metrics", "assignments"]),
        "genre_clusters": (clusters.genre_clustering, ["scores", "members", "profiles"]),
        "listener_segments": (clusters.listener_segments, ["members", "segments"]),
    }
    written = []
    for name, (job, tables) in jobs.items():
        try:
            job(spark, tables_dir, f"{out_dir}/{name}")
        except TooFewPoints:
            continue
        written += [f"{name}/{table}" for table in tables]
    return written


def write_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the whole listening analysis for every listener and write each report table.

    Clean plays and enriched profiles are shared by many tables, so they are
    written once under ``out_dir`` and every report table reads them back. Returns
    one row per table with its row count and folder. Clusters are left out where there are
    too few different artists or listeners to form them.
    """
    plays = listening.load_plays(spark, tables_dir)
    catalog = listening.load_catalog(spark, tables_dir)
    plays.write.mode("errorifexists").parquet(f"{out_dir}/_plays")
    plays = spark.read.parquet(f"{out_dir}/_plays")
    enriched = profiles.enrich_artists(profiles.artist_profile(plays), catalog)
    enriched.write.mode("errorifexists").parquet(f"{out_dir}/_enriched")
    enriched = spark.read.parquet(f"{out_dir}/_enriched")
    session_table = sess.sessions(plays)
    session_table.write.mode("errorifexists").parquet(f"{out_dir}/sessions")
    session_table = spark.read.parquet(f"{out_dir}/sessions")
    flow = genres.genre_flow(plays, catalog)
    flow.write.mode("errorifexists").parquet(f"{out_dir}/genre_flow")
    flow = spark.read.parquet(f"{out_dir}/genre_flow")
    exploration = discovery.genre_exploration(plays, catalog)
    tables = {
        "history_summary": profiles.history_summary(plays),
        "top_artists": profiles.top_artists(enriched),
        "hourly_distribution": temporal.hourly_distribution(plays),
        "weekday_distribution": temporal.weekday_distribution(plays),
        "quarterly_distribution": temporal.quarterly_distribution(plays),
        "monthly_evolution": temporal.monthly_evolution(plays),
        "monthly_favorites": temporal.monthly_favorites(plays),
        "session_summary": sess.session_summary(session_table),
        "session_histogram": sess.session_histogram(session_table),
        "listening_streaks": sequences.listening_streaks(plays),
        "repeat_histogram": profiles.repeat_histogram(plays),
        "artist_paths": sequences.artist_paths(plays),
        "genre_expertise": genres.genre_expertise(enriched),
        "genre_pairs": genres.genre_pairs(enriched),
        "genre_flow_matrix": genres.genre_flow_matrix(flow),
        "discovery_rate": discovery.discovery_rate(plays),
        "genre_exploration": exploration,
        "discovery_sources": profiles.discovery_sources(plays),
        "recommendations": recommend.recommend(recommend.score_candidates(enriched)),
        "new_artists": related.new_artists(plays, catalog),
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    written = ["sessions", "genre_flow", *tables, *_write_clusters(spark, tables_dir, out_dir)]
    counts = [(name, spark.read.parquet(f"{out_dir}/{name}").count(), f"{out_dir}/{name}") for name in written]
    return spark.createDataFrame(counts, "table string, rows bigint, path string").orderBy(F.col("table"))


def listening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole listening report, written under the shared folder."""
    return write_report(spark, tables_dir, new_output_dir(spark, "listening_report"))
