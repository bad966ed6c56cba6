"""Reading the source tables of a data folder.

A data folder holds one Parquet dataset per table, named `{table}.parquet`.
Known columns are cast to their declared types, so a history written with
drifted types (a code read as double, an amount read as int) still meets
the expressions that use it; casts to the type already stored are removed by
the optimizer and leave the scan's pushed filters intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import REGISTER_SCHEMA, RATIO_SCHEMA

RATIOS_RAW = "ratios_inpi_raw"
REGISTER_RAW = "stock_entreprises_raw"
RATIOS_LANDED = "ratios_inpi_landed"
REGISTER_LANDED = "stock_entreprises_landed"
LANDING_FILES = "landing_files"

RATIOS_SOURCE = "ratios_inpi"
REGISTER_SOURCE = "stock_entreprises"
SOURCE_SCHEMAS = {RATIOS_SOURCE: RATIO_SCHEMA, REGISTER_SOURCE: REGISTER_SCHEMA}
HISTORY_TABLES = {RATIOS_SOURCE: RATIOS_RAW, REGISTER_SOURCE: REGISTER_RAW}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns named in `schema` to their declared types; keep all others."""
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for field in df.schema.fields:
        target = declared.get(field.name)
        if target is not None and field.dataType != target:
            cols.append(F.col(field.name).cast(target).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table of the data folder, with known columns cast to their declared types."""
    df = spark.read.parquet(table_path(data_dir, name))
    if name in (RATIOS_RAW, RATIOS_LANDED):
        return conform(df, RATIO_SCHEMA)
    if name in (REGISTER_RAW, REGISTER_LANDED):
        return conform(df, REGISTER_SCHEMA)
    return df


def ratios_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATIOS_RAW)


def register_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTER_RAW)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_FILES)
