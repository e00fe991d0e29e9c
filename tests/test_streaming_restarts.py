"""Streaming jobs on exports made up for the tests: stops in the first write, late plays, empty files."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkmine.sources.history import EXPORT_SCHEMA
from sparkmine.streaming import daily, incremental, sessions
from sparkmine.streaming.common import run_available


def export(spark, inbox, times, listener=1):
    """Add an export file with a one-minute play at each of the times."""
    names = EXPORT_SCHEMA.names
    known = {"listener_id": listener, "ms_played": 60_000, "master_metadata_track_name": "t", "master_metadata_album_artist_name": "a", "track_uri": "u"}
    rows = [tuple((known | {"ts": at})[n] if n in known | {"ts": at} else None for n in names) for at in times]
    spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


JOBS = {
    "plays": (incremental.start_incremental_load, incremental.read_play_table, ["batch=0"]),
    "daily": (daily.start_daily_listening, daily.read_daily_listening, ["batch=0"]),
    "sessions": (sessions.start_session_updates, sessions.read_sessions, ["plays/batch=0", "sessions/batch=0", "replaced/batch=0"]),
}


@pytest.mark.parametrize("job", JOBS)
def test_restart_after_a_stop_in_the_first_write(spark, tmp_path, job):
    start, read, folders = JOBS[job]
    inbox, table = str(tmp_path / "inbox"), tmp_path / "table"
    for folder in folders:
        # What a writer leaves that was stopped before it finished a file.
        (table / folder / "_temporary" / "0").mkdir(parents=True)
    assert read(spark, str(table)).count() == 0
    export(spark, inbox, ["2024-01-01T10:00:00Z", "2024-01-02T10:00:00Z"])
    run_available(start(spark, inbox, str(table), str(tmp_path / "checkpoint")))
    assert read(spark, str(table)).count() == 2
    export(spark, inbox, [])
    export(spark, inbox, ["2024-01-03T10:00:00Z"])
    run_available(start(spark, inbox, str(table), str(tmp_path / "checkpoint")))
    assert read(spark, str(table)).count() == 3


def test_late_plays_reopen_only_their_neighbours(spark, tmp_path):
    inbox, table, checkpoint = str(tmp_path / "inbox"), str(tmp_path / "table"), str(tmp_path / "checkpoint")
    export(spark, inbox, [f"2024-01-0{day}T{at}Z" for day in range(1, 8) for at in ("10:00:00", "11:00:00")])
    run_available(sessions.start_session_updates(spark, inbox, table, checkpoint))
    assert sessions.read_sessions(spark, table).count() == 14
    # The first joins two sessions, the last follows one across midnight's distance and stays alone.
    export(spark, inbox, ["2024-01-01T10:30:00Z", "2024-01-07T11:30:00Z", "2024-01-07T23:59:00Z"])
    run_available(sessions.start_session_updates(spark, inbox, table, checkpoint))
    replaced = {(r.session_start.day, r.session_start.hour) for r in spark.read.parquet(f"{table}/replaced").collect()}
    assert replaced == {(1, 10), (1, 11), (7, 11)}
    found = {r.session_start: (r.session_end, r.plays) for r in sessions.read_sessions(spark, table).collect()}
    assert len(found) == 14
    assert found[dt.datetime(2024, 1, 1, 10)] == (dt.datetime(2024, 1, 1, 11), 3)
    assert found[dt.datetime(2024, 1, 7, 11)] == (dt.datetime(2024, 1, 7, 11, 30), 2)
    assert found[dt.datetime(2024, 1, 4, 10)] == (dt.datetime(2024, 1, 4, 10), 1)


def test_small_files_share_a_micro_batch(spark, tmp_path):
    inbox, table = str(tmp_path / "inbox"), tmp_path / "table"
    for day in range(1, 5):
        export(spark, inbox, [f"2024-01-0{day}T10:00:00Z"])
    run_available(incremental.start_incremental_load(spark, inbox, str(table), str(tmp_path / "checkpoint")))
    assert [folder.name for folder in table.glob("batch=*")] == ["batch=0"]
    assert incremental.read_play_table(spark, str(table)).count() == 4
