"""Listening-analytics jobs over ``play_history`` and ``artist_catalog``.

Every job serves all listeners at once: operators group by ``listener_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators import discovery, genres, profiles, recommend, related, sequences, temporal
from sparkmine.operators import sessions as sess
from sparkmine.session import new_output_dir
from sparkmine.sources.history import clean_plays
from sparkmine.sources.tables import read_table

BACKTEST_CUT = dt.datetime(2024, 7, 1)


def load_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean plays of the ``play_history`` table."""
    return clean_plays(read_table(spark, tables_dir, "play_history"))


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``artist_catalog`` table."""
    return read_table(spark, tables_dir, "artist_catalog")


def load_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist profiles joined to the catalog."""
    plays = load_plays(spark, tables_dir)
    return profiles.enrich_artists(profiles.artist_profile(plays), load_catalog(spark, tables_dir))


def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.history_summary(load_plays(spark, tables_dir))


def artist_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.artist_profile(load_plays(spark, tables_dir))


def enrich_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_enriched(spark, tables_dir).drop("first_listen", "last_listen")


def artist_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.artist_hour_profile(load_plays(spark, tables_dir))


def artist_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.artist_reach(load_plays(spark, tables_dir))


def repeat_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.repeat_histogram(load_plays(spark, tables_dir))


def discovery_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.discovery_sources(load_plays(spark, tables_dir))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.catalog_coverage(load_plays(spark, tables_dir), load_catalog(spark, tables_dir))


def artist_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.artist_name_mismatches(load_plays(spark, tables_dir), load_catalog(spark, tables_dir))


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.top_artists(load_enriched(spark, tables_dir))


def hourly_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.hourly_distribution(load_plays(spark, tables_dir))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.peak_hours(temporal.hourly_distribution(load_plays(spark, tables_dir)))


def weekday_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.weekday_distribution(load_plays(spark, tables_dir))


def quarterly_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.quarterly_distribution(load_plays(spark, tables_dir))


def monthly_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.monthly_evolution(load_plays(spark, tables_dir))


def monthly_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.monthly_favorites(load_plays(spark, tables_dir))


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sess.sessions(load_plays(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sess.session_summary(sess.sessions(load_plays(spark, tables_dir)))


def session_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sess.session_histogram(sess.sessions(load_plays(spark, tables_dir)))


def session_artist_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sess.session_artist_mix(load_plays(spark, tables_dir))

def approx_session_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sess.approx_session_quantiles(sess.sessions(load_plays(spark, tables_dir)))


def artist_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.artist_gaps(load_plays(spark, tables_dir))


def listening_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.listening_streaks(load_plays(spark, tables_dir))


def artist_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.artist_paths(load_plays(spark, tables_dir))


def top_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.top_paths(sequences.artist_paths(load_plays(spark, tables_dir)))


def genre_expertise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_expertise(load_enriched(spark, tables_dir))


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.top_genres(genres.genre_expertise(load_enriched(spark, tables_dir)))


def genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_pairs(load_enriched(spark, tables_dir))


def top_genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.top_genre_pairs(genres.genre_pairs(load_enriched(spark, tables_dir)))


def genre_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_flow(load_plays(spark, tables_dir), load_catalog(spark, tables_dir))


def top_genre_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.top_genre_flows(genre_flow(spark, tables_dir))


def genre_flow_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre transitions of every listener by the local hour of the later play."""
    plays = temporal.with_local_hour(load_plays(spark, tables_dir), read_table(spark, tables_dir, "listener_clocks"))
    flow = genres.genre_flow(plays, load_catalog(spark, tables_dir), at=["hour"])
    return flow.select("listener_id", "hour", "from_genre", "to_genre", "n")


def genre_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_flow_matrix(genre_flow(spark, tables_dir))


def discovery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discovery.discovery_rate(load_plays(spark, tables_dir))


def genre_exploration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discovery.genre_exploration(load_plays(spark, tables_dir), load_catalog(spark, tables_dir))


def latest_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays = load_plays(spark, tables_dir)
    exploration = discovery.genre_exploration(plays, load_catalog(spark, tables_dir))
    return discovery.latest_months(exploration, temporal.monthly_favorites(plays))


def genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.genre_affinity(load_enriched(spark, tables_dir))


def score_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.score_candidates(load_enriched(spark, tables_dir))


def recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ranked mainstream and hidden-gem recommendations for every listener to the shared folder; return that table."""
    folder = new_output_dir(spark, "recommendations")
    recommend.recommend(recommend.score_candidates(load_enriched(spark, tables_dir))).write.parquet(folder)
    return spark.read.parquet(folder)


def new_artist_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unplayed artists that each listener's favourites lead to, to the shared folder; return that table."""
    folder = new_output_dir(spark, "new_artists")
    related.new_artists(load_plays(spark, tables_dir), load_catalog(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def recommendation_backtest(spark: SparkSession, tables_dir: str, cut: dt.datetime = BACKTEST_CUT) -> DataFrame:
    """How well recommendations from the plays before ``cut`` foretell later ones."""
    return recommend.backtest(load_plays(spark, tables_dir), load_catalog(spark, tables_dir), cut)


def listener_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listener: plays, artists, hours, sessions, longest streak and top artist."""
    from pyspark.sql import functions as F

    from sparkmine.functions.columns import MS_PER_HOUR

    plays = load_plays(spark, tables_dir)
    base = plays.groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("artist").alias("artists"),
        (F.sum("ms_played") / F.lit(MS_PER_HOUR)).alias("hours"),
    )
    n_sessions = sess.sessions(plays).groupBy("listener_id").agg(F.count(F.lit(1)).alias("sessions"))
    streak = sequences.listening_streaks(plays).groupBy("listener_id").agg(F.max("days").alias("longest_streak"))
    counts = plays.groupBy("listener_id", "artist").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("listener_id").agg(F.min_by("artist", F.struct(-F.col("n"), F.col("artist"))).alias("top_artist"))
    out = base.join(n_sessions, "listener_id", "left").join(streak, "listener_id", "left").join(top, "listener_id", "left")
    return out.select(
        "listener_id",
        "plays",
        "artists",
        "hours",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("longest_streak"), F.lit(0)).cast("int").alias("longest_streak"),
        "top_artist",
    )


def approx_distinct_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_distinct_artists(load_plays(spark, tables_dir))


# Reference SQL (DuckDB) for ``listener_overview`` over the raw tables.
def _overview_sql() -> str:
    from sparkmine.operators.sessions import SESSIONS_CTE
    from sparkmine.sources.history import CLEAN_PLAYS_CTE

    return f"""WITH {CLEAN_PLAYS_CTE}, {SESSIONS_CTE},
d AS (SELECT DISTINCT listener_id, CAST(ts AS DATE) AS day FROM plays),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY listener_id ORDER BY day) AS INTEGER) AS grp FROM d),
st AS (SELECT listener_id, max(n) AS longest FROM (SELECT listener_id, grp, count(*) AS n FROM g GROUP BY 1, 2 HAVING count(*) >= 3)
       GROUP BY 1),
ss AS (SELECT listener_id, count(*) AS n FROM sess GROUP BY 1),
ta AS (SELECT listener_id, artist FROM (SELECT listener_id, artist, row_number() OVER (PARTITION BY listener_id
        ORDER BY count(*) DESC, artist) AS r FROM plays GROUP BY 1, 2) WHERE r = 1),
b AS (SELECT listener_id, count(*) AS plays, count(DISTINCT artist) AS artists, sum(ms_played) / 3600000.0 AS hours
      FROM plays GROUP BY 1)
SELECT b.listener_id, b.plays, b.artists, b.hours, CAST(coalesce(ss.n, 0) AS BIGINT) AS sessions,
       CAST(coalesce(st.longest, 0) AS INTEGER) AS longest_streak, ta.artist AS top_artist
FROM b LEFT JOIN ss USING (listener_id) LEFT JOIN st USING (listener_id) LEFT JOIN ta USING (listener_id)"""


LISTENER_OVERVIEW_SQL = _overview_sql()
