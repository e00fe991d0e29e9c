"""Finding new artists and testing recommendations on plays made up for the tests."""

from __future__ import annotations

import datetime as dt
from sparkmine.sources.catalog import CATALOG_SCHEMA, artist_genres


def plays_of(spark, rows):
    """Plays from (listener, artist, month of 2024, times)."""
    plays = [(i, dt.datetime(2024, month, 1 + n), artist, f"song {n}", 1000, None) for i, artist, month, times in rows for n in range(times)]
    return spark.createDataFrame(plays, "listener_id long, ts timestamp_ntz, artist string, track string, ms_played long, track_uri string")


def catalog_of(spark, rows):
    """A catalog from (artist, popularity, genres, related artists)."""
    return spark.createDataFrame([(a, p, g, r, None, None, None) for a, p, g, r in rows], CATALOG_SCHEMA)


def test_popularity_must_be_a_number(spark):
    texts = ["57", " 57.0 ", "5.7e1", "57d", "57f", "0x1F", "NaN", "Infinity", "", "n/a", None, "-.5"]
    found = artist_genres(catalog_of(spark, [(str(i), t, None, None) for i, t in enumerate(texts)])).collect()
    assert [r.popularity for r in sorted(found, key=lambda r: int(r.artist))] == [57, 57, 57, 0, 0, 0, 0, 0, 0, 0, 0, -0.5]
