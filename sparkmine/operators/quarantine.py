"""Setting aside play records unfit for analysis.

A record without a track or artist name is rejected as ``missing_track_or_artist``.
Among identical records with both names, every copy after the first is rejected
as ``repeat``. Kept records plus rejects are all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.sources.history import is_clean

REJECT_COLUMNS = ["listener_id", "source_file", "ts", "reason"]


def quarantine(raw: DataFrame, chunk: int = 100_000) -> DataFrame:
    """One row per rejected record: listener_id, source_file, ts (text as given), reason.

    Copies are counted with a grouped count, which combines map-side however many
    copies one record has. It holds two hashes of a record instead of all its columns,
    which take several times the room. The extra copies are then written back out in chunks of
    at most ``chunk`` rows spread over tasks, so a record copied a million times is
    not expanded by one task.
    """
    missing = raw.where(~is_clean()).select(
        "listener_id", "source_file", "ts", F.lit("missing_track_or_artist").alias("reason")
    )
    # Hashes pass over nulls, so which columns are null is hashed too.
    record = [*[F.col(f"`{c}`") for c in raw.columns], *[F.col(f"`{c}`").isNull() for c in raw.columns]]
    same = ["listener_id", "source_file", "ts", F.xxhash64(*record).alias("_hash"), F.xxhash64(F.lit(1), *record).alias("_second")]
    counted = raw.where(is_clean()).groupBy(*same).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    extra = F.col("_copies") - 1
    chunks = counted.select(
        "listener_id",
        "source_file",
        "ts",
        extra.alias("_extra"),
        F.explode(F.sequence(F.lit(0), F.floor((extra - 1) / F.lit(chunk)).cast("bigint"))).alias("_chunk"),
    ).repartition("listener_id", "source_file", "ts", "_chunk")
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_extra") - F.col("_chunk") * F.lit(chunk))
    repeats = chunks.select(
        "listener_id", "source_file", "ts", F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_i")
    ).select("listener_id", "source_file", "ts", F.lit("repeat").alias("reason"))
    return missing.unionByName(repeats)


def quarantine_counts(rejects: DataFrame) -> DataFrame:
    """Rejected records per listener and reason."""
    return rejects.groupBy("listener_id", "reason").agg(F.count(F.lit(1)).alias("n"))
