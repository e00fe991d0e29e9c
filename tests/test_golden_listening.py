"""Hand-worked listening history: every expected value is worked out by hand.

The plays and catalog below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from sparkmine.operators import  profiles
from sparkmine.sources.catalog import CATALOG_SCHEMA
from sparkmine.sources.history import EXPORT_SCHEMA, clean_plays

PLAYS = [
    ("2024-01-01T10:00:00Z", "A", "a1", 180000),
    ("2024-01-01T10:30:00Z", "B", "b1", 120000),
    ("2024-01-01T11:00:01Z", "A", "a2", 60000),
    ("2024-01-02T09:00:00Z", "C", "c1", 0),
    ("2024-01-03T09:00:00Z", "A", "a1", 240000),
    ("2024-01-03T09:05:00Z", None, None, 900000),
    ("2024-03-10T20:00:00Z", "D", "d1", 60000),
]


def _raw(spark, rows):
    data = []
    for i, (ts, artist, track, ms) in enumerate(rows):
        rec = {f.name: None for f in EXPORT_SCHEMA.fields}
        rec.update(
            listener_id=1, source_file="Streaming_History_Audio_2024_0.json", ts=ts, ms_played=ms,
            master_metadata_track_name=track, master_metadata_album_artist_name=artist,
            track_uri=None if track is None else f"track:{i:022d}", platform="web", reason_end="trackdone",
            shuffle=False, offline=False,
        )
        data.append(tuple(rec[f.name] for f in EXPORT_SCHEMA.fields))
    return spark.createDataFrame(data, EXPORT_SCHEMA)


@pytest.fixture(scope="module")
def plays(spark):
    return clean_plays(_raw(spark, PLAYS)).cache()


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        ("A", "80", ["pop", "rock"], ["B"], ["a1"], 1, dt.datetime(2024, 1, 1)),
        ("B", "30", ["jazz", "rock"], [], [], 1, dt.datetime(2024, 1, 1)),
        ("D", "10", ["folk"], [], [], 1, dt.datetime(2024, 1, 1)),
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


@pytest.fixture(scope="module")
def enriched(plays, catalog):
    return profiles.enrich_artists(profiles.artist_profile(plays), catalog).cache()


def test_summary(plays):
    r = profiles.history_summary(plays).collect()[0]
    assert (r["plays"], r["artists"]) == (6, 4)


def _path_plays(spark, artists):
    rows = [(f"2024-05-01T10:{i:02d}:00Z", a, f"t{i}", 60000) for i, a in enumerate(artists)]
    return clean_plays(_raw(spark, rows))
