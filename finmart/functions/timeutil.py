"""UTC time handling that does not depend on the session time zone.

Batch times in landed names and stamps are UTC. Text is parsed with an
explicit +00:00 offset, and dates and texts of an instant are taken in UTC,
so results are the same whatever `spark.sql.session.timeZone` a session uses.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def parse_utc(text: Column, pattern: str, lenient: bool = True) -> Column:
    """Timestamp of `text` read with `pattern` as a UTC time; NULL when it is not a real time."""
    with_offset = F.concat(text, F.lit(" +00:00"))
    if lenient:
        return F.try_to_timestamp(with_offset, F.lit(f"{pattern} XXX"))
    return F.to_timestamp(with_offset, f"{pattern} XXX")


def as_utc_wall_time(ts: Column, spark: SparkSession) -> Column:
    """Shift an instant so that rendering it in the session zone shows its UTC wall time."""
    return F.to_utc_timestamp(ts, spark.conf.get("spark.sql.session.timeZone"))


def utc_date(ts: Column, spark: SparkSession) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(as_utc_wall_time(ts, spark))


def utc_format(ts: Column, fmt: str, spark: SparkSession) -> Column:
    """An instant formatted as UTC wall time."""
    return F.date_format(as_utc_wall_time(ts, spark), fmt)
