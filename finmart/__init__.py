"""finmart: company-financials ELT and KPI mart on Spark.

Loads landed snapshots of financial ratios and of the company register into
versioned history tables, cleans and de-duplicates them, labels companies by
legal form, sector and size, and builds a KPI mart of margins, solvency,
liquidity, working capital, risk scores and period-over-period growth.
"""

__version__ = "0.1.0"
