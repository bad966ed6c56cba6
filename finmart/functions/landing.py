"""Expressions over landing-area object names.

A landed file is named `{root}/{yyyy}-{MM}/{source}__{yyyy-MM-dd}_{HH-mm-ss}.{ext}`;
the date and clock time name the batch (the extraction run) it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .classify import as_col
from .timeutil import parse_utc

# Landing-name rule: a prefix ending in '/', a yyyy-MM folder, a non-empty source,
# '__', the batch date and clock time, and a parquet or csv extension at the very end.
LANDING_NAME_PATTERN = (
    r"^.*?/([0-9]{4})-([0-9]{2})/(.+?)__([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2}-[0-9]{2}-[0-9]{2})\.(parquet|csv)$"
)

BATCH_TIME_FORMAT = "yyyy-MM-dd HH-mm-ss"


def _group(path: Column, idx: int, pattern: str = LANDING_NAME_PATTERN) -> Column:
    return F.regexp_extract(path, pattern, idx)


def batch_timestamp(date_text: Column, time_text: Column) -> Column:
    """UTC timestamp of a batch date and HH-mm-ss time; NULL when not a real calendar time."""
    return parse_utc(F.concat_ws(" ", date_text, time_text), BATCH_TIME_FORMAT)


def parsed_name_columns(path: str | Column = "path") -> dict[str, Column]:
    """source, year, month, date, time, batch_id and batch_ts of a landing path.

    Values are NULL when the path does not follow the rule or names an
    impossible calendar time.
    """
    p = as_col(path)
    matches = p.rlike(LANDING_NAME_PATTERN)
    date_text = _group(p, 4)
    time_text = _group(p, 5)
    ts = F.when(matches, batch_timestamp(date_text, time_text))
    ok = ts.isNotNull()
    return {
        "source": F.when(ok, _group(p, 3)),
        "year": F.when(ok, _group(p, 1)),
        "month": F.when(ok, _group(p, 2)),
        "date": F.when(ok, date_text),
        "time": F.when(ok, time_text),
        "batch_id": F.when(ok, F.concat_ws("_", date_text, time_text)),
        "batch_ts": ts,
    }


def is_folder_entry(path: str | Column = "path") -> Column:
    return as_col(path).endswith("/")


def landed_object_name(file_path: str | Column) -> Column:
    """The landed object a data file belongs to: Spark writes a landed dataset as
    a folder of part files, which folds back into the folder's name."""
    return F.regexp_replace(as_col(file_path), r"/part-[^/]*$", "")


def landing_file_name(root: str, source: str, run_ts_text: tuple[str, str, str]) -> str:
    """`root/yyyy-MM/source__yyyy-MM-dd_HH-mm-ss.parquet` for a run time given as
    (yyyy-MM, yyyy-MM-dd, HH-mm-ss) texts."""
    month, day, clock = run_ts_text
    return f"{root.rstrip('/')}/{month}/{source}__{day}_{clock}.parquet"
