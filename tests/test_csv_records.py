"""CSV files with line breaks inside values, read in many small splits."""

import csv
import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from finmart.session import new_work_dir
from finmart.sources import ingest

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("note", T.StringType()), T.StructField("day", T.DateType())])


def write_csv(path, rows, header=("id", "name", "note", "day"), end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=end).writerows([header, *rows])


def values(df):
    return Counter((r["id"], r["name"] or "", r["note"] or "", str(r["day"] or "")) for r in df.collect())


def test_conversion_reads_records_of_several_lines(spark, tmp_path):
    rows = [(i, 'a "b"\nc', "", "2026-01-02") for i in range(50)]
    write_csv(tmp_path / "a.csv", rows)
    out = ingest.convert_to_parquet(spark, str(tmp_path / "a.csv"), SCHEMA, f"{new_work_dir(spark, 'test-csv')}/out")
    assert values(out) == Counter(rows)
