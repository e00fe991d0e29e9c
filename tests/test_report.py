"""The listening report writes every table it lists, clusters included."""

from __future__ import annotations

from sparkmine.operators.quarantine import quarantine_counts
from sparkmine.plans import ingest, listening, report


def test_report_tables(spark, sf0001, tmp_path):
    rows = {r.table: r for r in report.write_report(spark, sf0001, str(tmp_path / "report")).collect()}
    assert {"sessions", "new_artists", "artist_clusters/assignments", "genre_clusters/members", "listener_segments/segments"} <= set(rows)
    for r in rows.values():
        assert spark.read.parquet(r.path).count() == r.rows
    assert rows["recommendations"].rows == listening.recommendations(spark, sf0001).count()
    assert rows["history_summary"].rows == listening.history_summary(spark, sf0001).count()
    assert rows["listener_segments/segments"].rows == 5


def test_report_of_few_plays_has_no_clusters(spark, sf0001, tmp_path):
    plays = spark.read.parquet(f"{sf0001}/play_history.parquet").where("listener_id = 7").limit(3)
    plays.write.parquet(str(tmp_path / "tables" / "play_history.parquet"))
    spark.read.parquet(f"{sf0001}/artist_catalog.parquet").write.parquet(str(tmp_path / "tables" / "artist_catalog.parquet"))
    tables = {r.table for r in report.write_report(spark, str(tmp_path / "tables"), str(tmp_path / "report")).collect()}
    assert "top_artists" in tables and not any("/" in t for t in tables)


def test_rejects_are_counted_per_listener(spark, sf0001):
    rejects = ingest.play_quarantine(spark, sf0001)
    stored = spark.read.parquet(rejects.inputFiles()[0].rsplit("/", 2)[0] + "/counts")
    assert stored.count() > 0 and stored.exceptAll(quarantine_counts(rejects)).count() == 0
