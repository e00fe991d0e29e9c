"""Export files are loaded whole or reported; all plays and files are made up for these tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sparkmine.operators.profiles import artist_name_mismatches
from sparkmine.plans.ingest import NoRecordsError, ingest_history
from sparkmine.sources.history import ARTIST, EXPORT_SCHEMA, TRACK


def _records(name: str, count: int) -> list[dict]:
    return [
        {"listener_id": i % 7, "source_file": name, "ts": f"2024-01-01T00:{i // 60 % 60:02d}:{i % 60:02d}Z", "ms_played": i, TRACK: f"song {i}", ARTIST: f"band {i * 7919 % 1000}"}
        for i in range(count)
    ]


def test_json_exports_load_and_a_cut_off_file_is_reported(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.json").write_text(json.dumps(_records("a.json", 40)))
    (inbox / "b.json").write_text(json.dumps(_records("b.json", 40))[:-900])
    (inbox / "c.json").write_text("[]")
    plays, unreadable = ingest_history(spark, str(inbox), str(tmp_path / "out"))
    assert {(r[0], r[1]) for r in plays.groupBy("source_file").count().collect()} == {("a.json", 40)}
    assert {r[0].rsplit("/", 1)[1] for r in unreadable.collect()} == {"b.json", "c.json"}


def test_a_parquet_file_with_damaged_data_is_skipped_whole(spark, tmp_path):
    inbox = tmp_path / "inbox"
    for name in ("good", "damaged"):
        rows = spark.createDataFrame(_records(name, 5000), EXPORT_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(str(inbox))
    damaged = next(f for f in inbox.glob("*.parquet") if spark.read.parquet(str(f)).first()["source_file"] == "damaged")
    data = bytearray(damaged.read_bytes())
    middle = len(data) // 2
    data[middle : middle + 4000] = b"\xff" * 4000
    damaged.write_bytes(data)
    next(inbox.glob(f".{damaged.name}.crc")).write_bytes(b"")
    plays, unreadable = ingest_history(spark, str(inbox), str(tmp_path / "out"), fmt="parquet")
    assert {(r[0], r[1]) for r in plays.groupBy("source_file").count().collect()} == {("good", 5000)}
    assert [r[0].rsplit("/", 1)[1] for r in unreadable.collect()] == [damaged.name]


def test_nothing_is_written_without_records(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.json").write_text("[]")
    with pytest.raises(NoRecordsError):
        ingest_history(spark, str(inbox), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_names_match_in_every_letter_case(spark):
    catalog = spark.createDataFrame([("ΟΔΟΣ",), ("Swans",), ("Straße",), ("\U0001f600",)], "artist string")
    played = ["οδος", "οδοσ", " ſwans ", "STRASSE", "straße", "Swans", "\U0001f601", None]
    plays = spark.createDataFrame([(name,) for name in played], "artist string").withColumn("ts", F.lit(0))
    found = {(r["played_name"], r["catalog_name"]) for r in artist_name_mismatches(plays, catalog).collect()}
    assert found == {("οδος", "ΟΔΟΣ"), ("οδοσ", "ΟΔΟΣ"), (" ſwans ", "Swans"), ("straße", "Straße")}
