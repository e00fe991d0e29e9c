"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkmine.sources.history import EXPORT_SCHEMA
from sparkmine.sources.versioned import _fs

BATCH_BYTES = 1 << 30


def read_exports_stream(spark: SparkSession, inbox: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Export files of ``inbox`` as a stream, oldest first.

    A micro-batch takes ``files_per_batch`` files or, by default, as many as have arrived, up
    to ``BATCH_BYTES``: each has a fixed cost, and a large export comes in many files.
    """
    most = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(EXPORT_SCHEMA).option(*most).option("latestFirst", False)
    if fmt == "json":
        return reader.option("multiLine", True).json(inbox)
    return reader.format(fmt).load(inbox)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_dir(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch={batch_id}"
