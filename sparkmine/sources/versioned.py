"""Tables kept as numbered snapshot folders, so that a rewrite never destroys the table it reads.

A table folder holds ``v=000001``, ``v=000002``, ...; a snapshot counts once its
``_SUCCESS`` marker exists. Writing a new snapshot is atomic from a reader's view:
readers take the highest complete snapshot. The file system is reached through
Hadoop's API, so the folder can live on any cluster file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def snapshots(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the complete snapshots of a table, ascending."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[2:]))
    return sorted(found)


def latest_path(spark: SparkSession, table_dir: str) -> str | None:
    found = snapshots(spark, table_dir)
    return f"{table_dir.rstrip('/')}/v={found[-1]:06d}" if found else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    path = latest_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot in {table_dir}")
    return spark.read.parquet(path)


def write_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next snapshot and return its folder."""
    spark = df.sparkSession
    found = snapshots(spark, table_dir)
    path = f"{table_dir.rstrip('/')}/v={(found[-1] + 1 if found else 1):06d}"
    df.write.mode("errorifexists").parquet(path)
    return path
