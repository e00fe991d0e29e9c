"""Listening sessions kept current as export files arrive, late offline plays included.

A late play can extend, merge or split sessions, but only those within 30 minutes
of it. Each micro-batch therefore (1) stores its plays, (2) finds the stored sessions
within 30 minutes of them, (3) recomputes sessions from the new plays and the plays of
those sessions only, and (4) records the new sessions, and those they replace. The
session table's value is every recorded session that no later batch replaced; sessions
without play time are recorded too, so later plays can join them, but not shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmine.operators.sessions import SESSION_GAP_SECONDS, sessions
from sparkmine.sources.history import clean_plays
from sparkmine.streaming.common import batch_dir, exists, read_exports_stream
from sparkmine.streaming.incremental import PLAY_TABLE_SCHEMA

SESSION_COLUMNS = ["listener_id", "session_start", "session_end", "plays", "minutes"]
PLAY_COLUMNS = ["listener_id", "ts", "artist", "track", "ms_played", "track_uri"]
# Declared, because a stop during the first write leaves a folder without a file to infer them from.
_SCHEMAS = {
    "plays": PLAY_TABLE_SCHEMA,
    "sessions": "listener_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, plays bigint, minutes double, batch bigint",
    "replaced": "listener_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, batch bigint",
}


def _recorded(spark: SparkSession, table_dir: str, part: str, before_batch: int | None = None) -> DataFrame:
    path = f"{table_dir}/{part}"
    rows = spark.read.schema(_SCHEMAS[part]).parquet(path) if exists(spark, path) else spark.createDataFrame([], _SCHEMAS[part])
    return rows if before_batch is None else rows.where(F.col("batch") < before_batch)


def _current_sessions(spark: SparkSession, table_dir: str, before_batch: int | None = None) -> DataFrame:
    found = _recorded(spark, table_dir, "sessions", before_batch)
    replaced = _recorded(spark, table_dir, "replaced", before_batch)
    same = [found[c] == replaced[c] for c in ("listener_id", "session_start")]
    return found.join(replaced, [*same, found["batch"] < replaced["batch"]], "left_anti")


def read_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current sessions: listener, start, end, plays and minutes."""
    return _current_sessions(spark, table_dir).where(F.col("minutes") > 0).select(*SESSION_COLUMNS)


def _by_day(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """One row for each day an interval touches, so that only intervals of one day meet."""
    return intervals.withColumn("day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))


def _update(table_dir: str, gap_seconds: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = clean_plays(batch).select(*PLAY_COLUMNS).withColumn("day", F.to_date("ts"))
        # Rebalancing by day writes about one file per day, and adaptive execution still splits an oversized day.
        new.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(batch_dir(f"{table_dir}/plays", batch_id))
        plays = _recorded(spark, table_dir, "plays").where(F.col("batch") <= batch_id)
        new = plays.where(F.col("batch") == batch_id)

        gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
        groups = sessions(new.select(*PLAY_COLUMNS), gap_seconds=gap_seconds, keep_empty=True)
        groups = groups.select("listener_id", F.col("session_start").alias("first"), F.col("session_end").alias("last")).checkpoint()
        reach = _by_day(groups.select("listener_id", (F.col("first") - gap).alias("lo"), (F.col("last") + gap).alias("hi")), "lo", "hi")
        old = _by_day(_current_sessions(spark, table_dir, before_batch=batch_id), "session_start", "session_end")
        near = old.join(reach, ["listener_id", "day"]).where((F.col("session_end") >= F.col("lo")) & (F.col("session_start") <= F.col("hi")))
        near = near.select("listener_id", "session_start", "session_end").distinct().checkpoint()

        reopened = _by_day(groups.union(near), "first", "last").checkpoint()
        days = [r.day for r in reopened.select("day").distinct().collect()]
        inside = plays.where(F.col("day").isin(days)).join(
            reopened.select(F.col("listener_id").alias("_listener"), F.col("day").alias("_day"), "first", "last"),
            (F.col("listener_id") == F.col("_listener")) & (F.col("day") == F.col("_day")) & F.col("ts").between(F.col("first"), F.col("last")),
            "left_semi",
        )
        found = sessions(inside.select(*PLAY_COLUMNS), gap_seconds=gap_seconds, keep_empty=True)
        found.write.mode("overwrite").parquet(batch_dir(f"{table_dir}/sessions", batch_id))
        near.write.mode("overwrite").parquet(batch_dir(f"{table_dir}/replaced", batch_id))

    return write


def start_session_updates(
    spark: SparkSession,
    inbox: str,
    table_dir: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    stream = read_exports_stream(spark, inbox, fmt, files_per_batch)
    writer = stream.writeStream.foreachBatch(_update(table_dir, gap_seconds)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
