"""Results that involve times are the same whatever time zone the session uses."""

from collections import Counter

import pytest

from finmart.plans import monitoring, pipeline


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "job",
    [
        monitoring.parse_landing_paths_job,
        monitoring.version_history_job,
        monitoring.late_landed_files_job,
        pipeline.stamp_unstamped_history_job,
        pipeline.load_latest_batch_job,
    ],
)
def test_same_result_in_another_session_zone(spark, sf01, job):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    utc = rows(job(spark, sf01))
    try:
        spark.conf.set(key, "America/New_York")
        other = rows(job(spark, sf01))
    finally:
        spark.conf.set(key, before)
    assert other == utc
