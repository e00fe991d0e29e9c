"""Running daily play counts and minutes per listener as export files arrive.

Counts and minutes add up, so a micro-batch needs no state: it writes its own
partial sums per (listener, day), and the table's value is the sum over batches.
A late play simply adds to its earlier day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmine.functions.columns import MS_PER_MINUTE
from sparkmine.sources.history import clean_plays
from sparkmine.streaming.common import batch_dir, read_exports_stream


def _write_partials(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        plays = clean_plays(batch)
        partial = plays.groupBy("listener_id", F.to_date("ts").alias("day")).agg(
            F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms")
        )
        partial.write.mode("overwrite").parquet(batch_dir(table_dir, batch_id))

    return write


def start_daily_listening(
    spark: SparkSession, inbox: str, table_dir: str, checkpoint: str, fmt: str = "parquet", files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    stream = read_exports_stream(spark, inbox, fmt, files_per_batch)
    writer = stream.writeStream.foreachBatch(_write_partials(table_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_listening(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current daily totals: plays and minutes per listener and day."""
    parts = spark.read.schema("listener_id bigint, day date, plays bigint, ms bigint").parquet(table_dir)
    return parts.groupBy("listener_id", "day").agg(
        F.sum("plays").alias("plays"), (F.sum("ms") / F.lit(MS_PER_MINUTE)).alias("minutes")
    )
