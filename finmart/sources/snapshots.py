"""Folders of numbered snapshots: every write adds one, and readers take the newest whole one.

Nothing stored is replaced or removed, so a failed write leaves the snapshot
before it in force and running queries keep their files. When old snapshots
may go is up to whoever owns the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "snapshot-"


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of a folder's entries; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def _numbered(spark: SparkSession, folder: str) -> list[str]:
    return [n for n in names_in(spark, folder) if n.startswith(PREFIX)]


def newest_snapshot(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest snapshot whose write has ended."""
    for name in reversed(_numbered(spark, folder)):
        files = names_in(spark, f"{folder}/{name}")
        if files and "_temporary" not in files:
            return f"{folder}/{name}"
    return None


def add_snapshot(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Store `df` as the folder's next snapshot and read it back."""
    spark = df.sparkSession
    last = _numbered(spark, folder)
    path = f"{folder}/{PREFIX}{int(last[-1].removeprefix(PREFIX)) + 1 if last else 0:06d}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
