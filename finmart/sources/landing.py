"""The landing area as it sits on a filesystem or object store.

`scan_folder` lists a landing root into the same shape as a `landing_files`
table (path, length, modification_time), and `read_landed_files` reads the
rows of landed Parquet objects with their object path. Spark writes a landed
dataset as a folder of part files; both fold those back into one object named
like the folder.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.landing import landed_object_name
from .ingest import SOURCE_FILE, SourceSpec, read_source
from .store import union_widened


def _path_part(uri: str) -> str:
    """The path of a URI or plain path, without scheme and authority."""
    parsed = urlparse(uri)
    return parsed.path if parsed.scheme else uri


def _relative(path_col, base: str):
    """The object key of a file URI under the landing base: scheme, authority and base removed."""
    no_scheme = F.regexp_replace(path_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    prefix = _path_part(base).rstrip("/") + "/"
    return F.regexp_replace(no_scheme, "^\\Q" + prefix + "\\E", "")


def scan_folder(spark: SparkSession, base: str) -> DataFrame:
    """Objects under `base` as (path, length, modification_time), paths relative to `base`.

    Lists through the binary-file source with only metadata columns selected,
    so file contents are never read. Part files of a Spark-written dataset are
    folded into one object: lengths summed, newest modification time kept.
    Files whose name starts with '_' or '.' are not listed by Spark.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", "length", "modificationTime")
    )
    objects = files.select(
        _relative(landed_object_name(F.col("path")), base).alias("path"),
        F.col("length"),
        F.col("modificationTime").alias("modification_time"),
    )
    return objects.groupBy("path").agg(
        F.sum("length").cast("bigint").alias("length"), F.max("modification_time").alias("modification_time")
    )


def read_landed_files(spark: SparkSession, base: str, paths: list[str], source: str) -> DataFrame:
    """Rows of a source's landed objects (keys under `base`), each with `source_file`, its key.

    A Parquet object is read with its own columns and types, a CSV object with those
    declared for the source; columns that an object lacks and others have come back NULL.
    """
    root = base.rstrip("/")
    name = _relative(landed_object_name(F.col("_metadata.file_path")), base).alias(SOURCE_FILE)
    parts = [read_source(spark, SourceSpec(source, f"{root}/{p}", p.rsplit(".", 1)[-1])).select("*", name) for p in paths]
    return reduce(union_widened, parts)
