"""Landing-name parsing against a plain-Python statement of the naming rule, on generated paths."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from finmart.operators import landing

RULE = re.compile(
    r"[^\n]*?/([0-9]{4})-([0-9]{2})/(.+?)__([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2}-[0-9]{2}-[0-9]{2})\.(parquet|csv)"
)


def python_parse(path):
    m = RULE.fullmatch(path)
    if not m:
        return None
    year, month, source, date, time, _ = m.groups()
    try:
        dt.datetime.strptime(f"{date} {time}", "%Y-%m-%d %H-%M-%S")
    except ValueError:
        return None
    return (path, source, year, month, date, time, f"{date}_{time}")


paths = st.builds(
    lambda prefix, folder, source, sep, date, time, ext: f"{prefix}{folder}{source}{sep}{date}_{time}{ext}",
    st.sampled_from(["raw_data/", "", "a/b/", "raw_data/2025-12/x/"]),
    st.sampled_from(["2025-12/", "2025-1/", "20x5-12/", "2026-01/", ""]),
    st.sampled_from(["ratios_inpi", "stock_entreprises", "a__b", "", "test_source"]),
    st.sampled_from(["__", "_", "___"]),
    st.sampled_from(["2025-12-01", "2025-02-30", "2025-13-01", "2024-02-29", "2025-1-01"]),
    st.sampled_from(["14-30-15", "24-00-00", "02:00:00", "00-00-00", "23-59-60"]),
    st.sampled_from([".parquet", ".csv", ".txt", ".PARQUET", ".parquet.tmp", ".csv/"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(paths, min_size=1, max_size=40, unique=True))
def test_parser_matches_the_rule(spark, batch):
    listing = spark.createDataFrame([(p, dt.datetime(2026, 1, 1), 1) for p in batch], "path string, modification_time timestamp, length bigint")
    got = {
        (r["path"], r["source"], r["year"], r["month"], r["date"], r["time"], r["batch_id"])
        for r in landing.parse_landing_paths(listing).collect()
    }
    want = {p for p in map(python_parse, (b for b in batch if not b.endswith("/"))) if p is not None}
    assert got == want


def python_recent(batch, n=20):
    texts = set()
    for p in batch:
        if "__" in p:
            text = p.split("__")[1].split(".")[0]
            if text.count("_") == 1:
                texts.add(text)
    top = sorted(texts, reverse=True)[:n]
    return [(t, t.split("_")[0], t.split("_")[1].replace("-", ":")) for t in top]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(paths, min_size=1, max_size=40, unique=True))
def test_recent_batches_match_the_loose_rule(spark, batch):
    listing = spark.createDataFrame([(p, dt.datetime(2026, 1, 1), 1) for p in batch], "path string, modification_time timestamp, length bigint")
    got = [tuple(r) for r in landing.recent_batches(listing).collect()]
    assert got == python_recent(batch)
