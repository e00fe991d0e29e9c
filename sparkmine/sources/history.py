"""Play history: raw export records to the clean play table.

Export records carry a listener id, the export file they came in, the play time as
UTC text and the track and artist names. A clean play has both names; zero-length
plays and repeated records are kept, exactly as exported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.columns import parse_export_ts
from sparkmine.session import new_output_dir

TRACK = "master_metadata_track_name"
ARTIST = "master_metadata_album_artist_name"

# Declared schema of one export record; fields beyond these are ignored.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("ms_played", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("conn_country", T.StringType()),
        T.StructField(TRACK, T.StringType()),
        T.StructField(ARTIST, T.StringType()),
        T.StructField("master_metadata_album_album_name", T.StringType()),
        T.StructField("track_uri", T.StringType()),
        T.StructField("reason_start", T.StringType()),
        T.StructField("reason_end", T.StringType()),
        T.StructField("shuffle", T.BooleanType()),
        T.StructField("skipped", T.BooleanType()),
        T.StructField("offline", T.BooleanType()),
    ]
)

PLAY_COLUMNS = ["listener_id", "ts", "artist", "track", "ms_played", "track_uri", "source_file"]


def is_clean() -> Column:
    """True for records with both a track and an artist name."""
    return F.col(TRACK).isNotNull() & F.col(ARTIST).isNotNull()


def clean_plays(raw: DataFrame) -> DataFrame:
    """Clean plays of raw export records.

    The null test runs on the raw columns so that it reaches the Parquet scan, and
    only the columns the listening jobs use are read.
    """
    return raw.where(is_clean()).select(
        F.col("listener_id").cast("bigint").alias("listener_id"),
        parse_export_ts("ts").alias("ts"),
        F.col(ARTIST).alias("artist"),
        F.col(TRACK).alias("track"),
        F.col("ms_played").cast("bigint").alias("ms_played"),
        F.col("track_uri"),
        F.col("source_file"),
    )


# Clean plays as a DuckDB common table expression, for the reference SQL of the jobs.
CLEAN_PLAYS_CTE = """plays AS (
  SELECT listener_id,
         strptime(ts, '%Y-%m-%dT%H:%M:%SZ') AS ts,
         master_metadata_album_artist_name AS artist,
         master_metadata_track_name AS track,
         ms_played,
         track_uri
  FROM play_history
  WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
)"""


def read_exports(spark: SparkSession, path: str, fmt: str = "json") -> tuple[DataFrame, DataFrame]:
    """Read export records with the declared schema; return (records, unreadable files).

    A file is taken whole or not at all: one with a record that does not parse, one that
    breaks off, one that yields fewer rows than its Parquet footers state and one without
    any record are listed by path as unreadable, and none of their rows are returned. Files
    of zero bytes hold nothing to lose and are passed over. The
    records are written once to the shared folder and judged there, so the rows that were
    checked are the rows returned.
    """
    reader = spark.read.option("ignoreCorruptFiles", "true")
    file = F.col("_metadata.file_path").alias("file")
    if fmt == "json":
        schema = T.StructType([*EXPORT_SCHEMA.fields, T.StructField("_corrupt_record", T.StringType())])
        found = reader.schema(schema).option("multiLine", True).json(path)
    else:
        found = reader.schema(EXPORT_SCHEMA).parquet(path).withColumn("_corrupt_record", F.lit(None).cast("string"))
    folder = new_output_dir(spark, "exports")
    found.select("*", file).write.parquet(folder)
    staged = spark.read.parquet(folder)
    whole = staged.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.count("_corrupt_record").alias("corrupt")).where("corrupt = 0")
    if fmt != "json":
        # Counting without columns reads footers only, so damaged data still counts here.
        stated = reader.schema(EXPORT_SCHEMA).parquet(path).groupBy(file).agg(F.count(F.lit(1)).alias("rows"))
        whole = whole.join(stated, ["file", "rows"], "left_semi")
    listed = spark.read.format("binaryFile").load(path).select(file)
    return staged.join(whole, "file", "left_semi").select(*EXPORT_SCHEMA.names), listed.join(whole, "file", "left_anti")
