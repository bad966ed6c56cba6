"""A lasting store: tables made of parts, moved from one state to the next together.

A part is a Parquet folder, written once and never changed. A state names the
parts of every table, and the newest state is what readers see. Parts count only
when a state names them, so one small write brings new rows, their load record
and any number of other tables into force at once. A job that stops before it
leaves the old state as it was, and running queries keep their parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .snapshots import add_snapshot, newest_snapshot

STATE_SCHEMA = "table_name string, position int, part string"


def current_state(spark: SparkSession, store: str) -> dict[str, list[str]]:
    """The parts of each table in the newest state; none before the first."""
    path = newest_snapshot(spark, f"{store}/state")
    tables: dict[str, list[str]] = {}
    for row in spark.read.schema(STATE_SCHEMA).parquet(path).orderBy("table_name", "position").collect() if path else []:
        tables.setdefault(row["table_name"], []).append(row["part"])
    return tables


def commit(spark: SparkSession, store: str, tables: Mapping[str, Sequence[str]]) -> None:
    """Bring a new state into force, in which these tables have these parts and all others are as before."""
    state = {**current_state(spark, store), **tables}
    rows = [(name, i, part) for name, parts in state.items() for i, part in enumerate(parts)]
    add_snapshot(spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1), f"{store}/state")


def write_part(df: DataFrame, store: str, table: str, *partition_by: str) -> str:
    """Write rows for a table. They aren't part of it before a state names the folder returned."""
    path = f"{store}/{table}/part-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return path


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type in which two parts' values of one column fit: the wider one, or text."""
    if a == b:
        return a
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        whole = isinstance(a, T.IntegralType) and isinstance(b, T.IntegralType)
        return T.LongType() if whole else T.DoubleType()
    dates = (T.DateType, T.TimestampType)
    return T.TimestampType() if isinstance(a, dates) and isinstance(b, dates) else T.StringType()


def union_widened(a: DataFrame, b: DataFrame) -> DataFrame:
    """All rows of both, with the columns of either: NULL where a row's table lacks one."""
    types = {f.name: f.dataType for f in a.schema}
    wider = {f.name: common_type(types[f.name], f.dataType) for f in b.schema if f.name in types}
    cast = lambda df: df.select(*[F.col(f"`{f.name}`").cast(wider.get(f.name, f.dataType)).alias(f.name) for f in df.schema])
    return cast(a).unionByName(cast(b), allowMissingColumns=True)


def read_parts(spark: SparkSession, parts: Sequence[str], base_path: str | None = None) -> DataFrame:
    """The rows of all parts, with one scan for those that have the same columns."""
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    alike: dict[str, list[str]] = {}
    for part in parts:
        alike.setdefault(spark.read.parquet(part).schema.json(), []).append(part)
    return reduce(union_widened, [reader.parquet(*some) for some in alike.values()])
