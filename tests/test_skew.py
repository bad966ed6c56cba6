"""A company holding over a third of the history, as exact repeats, changes no cleaned result."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from finmart.plans import cleaned


def test_hot_company_repeats_leave_the_marts_unchanged(spark, sf01):
    folder = tempfile.mkdtemp(prefix="finmart-skew-")
    raw = spark.read.parquet(f"{sf01}/ratios_inpi_raw.parquet")
    hot = raw.groupBy("siren").count().orderBy(F.desc("count"), "siren").first()["siren"]
    hot_rows = raw.where(F.col("siren") == hot)
    inflated = raw
    while inflated.where(F.col("siren") == hot).count() * 3 < inflated.count():
        inflated = inflated.unionByName(hot_rows)
    inflated.write.parquet(f"{folder}/ratios_inpi_raw.parquet")
    spark.read.parquet(f"{sf01}/stock_entreprises_raw.parquet").write.parquet(f"{folder}/stock_entreprises_raw.parquet")
    for job in (cleaned.kpi_mart_job, cleaned.kpi_mart_history_job, cleaned.clean_ratios_history_job):
        want = Counter(tuple(r) for r in job(spark, sf01).collect())
        assert Counter(tuple(r) for r in job(spark, folder).collect()) == want
