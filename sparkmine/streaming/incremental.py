"""Incremental load of the play table: each clean play record once, late or replayed.

Records are keyed by (listener_id, ts, artist, track, ms_played, track_uri). A
micro-batch drops repeats within itself and then anti-joins the stored table,
reading only the days the batch touches (the table is partitioned by day), so the
stored table is the deduplication state and no key state lives in memory. Late
rows are never dropped, whatever their age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmine.sources.history import clean_plays
from sparkmine.streaming.common import batch_dir, exists, read_exports_stream

KEY = ["listener_id", "ts", "artist", "track", "ms_played", "track_uri"]
# Declared, because a stop during the first write leaves a folder without a file to infer it from.
PLAY_TABLE_SCHEMA = "listener_id bigint, ts timestamp_ntz, artist string, track string, ms_played bigint, track_uri string, day date, batch bigint"


def read_play_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded play table (one row per distinct record)."""
    return spark.read.schema(PLAY_TABLE_SCHEMA).parquet(table_dir).select(*KEY)


def _append_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = clean_plays(batch).select(*KEY).dropDuplicates(KEY).withColumn("day", F.to_date("ts")).cache()
        loaded = new
        days = [r[0] for r in new.select("day").distinct().collect()]
        if exists(spark, table_dir) and days:
            stored = spark.read.schema(PLAY_TABLE_SCHEMA).parquet(table_dir).where((F.col("batch") != batch_id) & F.col("day").isin(days))
            cond = [new[c].eqNullSafe(stored[c]) for c in KEY]
            new = new.join(stored, cond, "left_anti")
        if days:  # a folder without any row could not be read back
            # Rebalancing by day writes about one file per day, and adaptive execution still splits an oversized day.
            new.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(batch_dir(table_dir, batch_id))
        loaded.unpersist()

    return write


def start_incremental_load(
    spark: SparkSession, inbox: str, table_dir: str, checkpoint: str, fmt: str = "parquet", files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start appending newly arrived export files of ``inbox`` to the play table at ``table_dir``."""
    stream = read_exports_stream(spark, inbox, fmt, files_per_batch)
    writer = stream.writeStream.foreachBatch(_append_batch(table_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
