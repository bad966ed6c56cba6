"""Physical-plan properties the jobs rely on at scale."""

from finmart.operators import analysis
from finmart.plans import cleaned, context


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_version_filter_and_not_null_checks_reach_the_scan(spark, sf01):
    text = formatted(cleaned.kpi_mart_job(spark, sf01))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 2
    assert all("EqualTo(extraction_timestamp" in line for line in pushed)
    assert "IsNotNull(type_bilan)" in pushed[0] + pushed[1]
    assert "IsNotNull(economieSocialeSolidaireUniteLegale)" in pushed[0] + pushed[1]


def test_register_scan_reads_only_used_columns(spark, sf01):
    text = formatted(cleaned.clean_companies_job(spark, sf01))
    assert "denominationUniteLegale" not in text
    assert "nicSiegeUniteLegale" not in text


def test_no_python_in_the_mart(spark, sf01):
    text = formatted(cleaned.kpi_mart_job(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_top_one_and_top_n_are_limited_before_the_shuffle(spark, sf01):
    assert "WindowGroupLimit" in formatted(cleaned.clean_ratios_job(spark, sf01))
    mart = context.current_mart(spark, sf01)
    assert "WindowGroupLimit" in formatted(analysis.top_growth_by_sector_year(mart))
    assert "WindowGroupLimit" in formatted(analysis.company_latest_kpis(mart))


def test_period_filter_stays_above_the_growth_window(spark, sf01):
    plan = cleaned.kpi_mart_job(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    period = next(i for i, l in enumerate(lines) if "Filter" in l and "date_cloture_exercice" in l and ">=" in l)
    lag = next(i for i, l in enumerate(lines) if "Window" in l and "lag(" in l)
    assert period < lag


def test_mart_join_reuses_the_company_partitioning_when_not_broadcast(spark, sf01):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        text = formatted(cleaned.kpi_mart_job(spark, sf01))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    tree = text.split("\n\n")[0]
    assert "SortMergeJoin" in tree
    # Three shuffles in all: two for the filings (key, then company) and one for the register.
    assert tree.count("Exchange") == 3
