"""Alerts on landed filings whose risk score exceeds that of the company's last known filing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.cleaning import complete_ratios
from ..operators.kpis import RISK_KPIS, kpi_expressions
from ..schemas import CLOSING_DATE, SIREN
from ..sources.ingest import SOURCE_FILE

SCORE, SIGNAL = "score_risque_simple", "signal_risque"
ALERT_SCHEMA = f"{SOURCE_FILE} string, {SIREN} string, {CLOSING_DATE} date, {SCORE} bigint, {SIGNAL} string, previous_date date, previous_score bigint"


def with_risk(filings: DataFrame) -> DataFrame:
    scores = kpi_expressions()
    return filings.select("*", *[scores[name].alias(name) for name in RISK_KPIS if name in (SCORE, SIGNAL)])


def risk_alerts(landed: DataFrame, known: DataFrame) -> DataFrame:
    """Different alerts of the complete landed rows.

    `known` holds each company's known filings: siren, closing date and score. Both
    sides are put in one line for each company, ordered by date, in which the last
    known filing before a landed one is looked up, so no pairs are formed.
    """
    arrived = with_risk(complete_ratios(landed)).select(SOURCE_FILE, SIREN, CLOSING_DATE, SCORE, SIGNAL)
    known = known.join(arrived.select(SIREN).distinct(), SIREN, "left_semi").select(SIREN, CLOSING_DATE, F.struct(CLOSING_DATE, SCORE).alias("filing"))
    line = arrived.unionByName(known, allowMissingColumns=True)
    earlier = Window.partitionBy(SIREN).orderBy(F.datediff(CLOSING_DATE, F.lit("1970-01-01"))).rangeBetween(Window.unboundedPreceding, -1)
    compared = line.withColumn("previous", F.last("filing", ignorenulls=True).over(earlier)).where(F.col("filing").isNull())
    risen = compared.where(F.col(f"previous.{SCORE}") < F.col(SCORE))
    return risen.select(SOURCE_FILE, SIREN, CLOSING_DATE, SCORE, SIGNAL, F.col(f"previous.{CLOSING_DATE}").alias("previous_date"), F.col(f"previous.{SCORE}").alias("previous_score")).distinct()


def alert_stream(landed: DataFrame, known: DataFrame, alerts_path: str, checkpoint: str) -> StreamingQuery:
    """Append the alerts of newly landed rows to a lasting table, equal ones only once.

    Each micro-batch has a folder of its own. One that is tried again after a stop
    writes its folder anew, compared with the alerts of earlier ones only.
    """
    spark = landed.sparkSession

    def append(batch: DataFrame, epoch: int) -> None:
        found = risk_alerts(batch, known)
        if epoch:
            earlier = spark.read.schema(f"{ALERT_SCHEMA}, epoch bigint").parquet(alerts_path).where(F.col("epoch") < epoch)
            found = found.exceptAll(earlier.drop("epoch").distinct())
        found.write.mode("overwrite").parquet(f"{alerts_path}/epoch={epoch}")

    return landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).trigger(availableNow=True).start()
