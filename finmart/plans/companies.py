"""Jobs about companies over time: imports and repairs of the register, credit files, and a test of the risk score."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions.codes import company_label_columns
from ..operators.cleaning import complete_companies, latest_per_key, valid_companies
from ..operators.mart import kpi_mart, kpi_marts
from ..operators.versions import at_version, resolve_version
from ..schemas import CLOSING_DATE, FILING_KEY, REGISTER_COLUMNS, REGISTER_SCHEMA, REGISTER_USED, SIREN, STAMP_TS
from ..session import new_work_dir
from ..sources.ingest import SOURCE_FILE, batch_time_literal, convert_to_parquet
from ..sources.pending import load_files, loaded_files
from ..sources.store import current_state, read_parts
from ..sources.tables import HISTORY_TABLES, RATIOS_SOURCE, REGISTER_SOURCE, ratios_raw, register_raw
from .lasting import given_histories
from .pipeline import histories, replace_histories

#: How an export's file name ends: with the batch that it belongs to.
EXPORT_NAME = re.compile(r"__(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})\.csv$")

# --- imports ------------------------------------------------------------------------------------


def import_register_csv(spark: SparkSession, csv_path: str, data_dir: str, store: str | None = None) -> DataFrame:
    """Add the rows of a register export to the stored register history; the rows added.

    The export is one CSV file named as landed files are, and its name's time stamps
    the rows that have none. An export that the store has already taken in adds nothing.
    """
    store = store or new_work_dir(spark, "register-import")
    name = csv_path.rstrip("/").rsplit("/", 1)[-1]
    named = EXPORT_NAME.search(name)
    if named is None:
        raise ValueError(f"{name!r} names no batch time")
    file = spark.createDataFrame([(REGISTER_SOURCE, named[1], name)], "source string, batch_id string, path string")
    new = file.join(loaded_files(spark, store), "path", "left_anti").select("source", "batch_id", "path", batch_time_literal(named[1]).alias("batch_ts"))
    if new.isEmpty():
        return spark.createDataFrame([], REGISTER_SCHEMA)
    rows = convert_to_parquet(spark, csv_path, REGISTER_SCHEMA, f"{new_work_dir(spark, 'convert')}/register")
    load_files(store, new, {REGISTER_SOURCE: rows.withColumn(SOURCE_FILE, F.lit(name))}, given_histories(data_dir))
    return read_parts(spark, current_state(spark, store)[HISTORY_TABLES[REGISTER_SOURCE]][-1:]).select(*REGISTER_COLUMNS)


# --- repairs ------------------------------------------------------------------------------------


def padded_siren(siren: str = SIREN) -> Column:
    """A company identifier of one to eight digits with the leading zeros that it lost; any other value as it is."""
    return F.when(F.col(siren).rlike(r"\A[0-9]{1,8}\z"), F.lpad(siren, 9, "0")).otherwise(F.col(siren))


def repair_company_ids_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Give company identifiers their leading zeros back in both stored histories; the mart's filings and whether each was missing before."""
    store = store or new_work_dir(spark, "repair")
    before = histories(spark, data_dir, store)
    version = resolve_version(before[0])
    replace_histories(spark, store, {s: df.withColumn(SIREN, padded_siren()) for s, df in zip((RATIOS_SOURCE, REGISTER_SOURCE), before, strict=True)})
    known = kpi_mart(*before, version).select(*FILING_KEY, F.lit(False).alias("recovered"))
    mart = kpi_mart(*histories(spark, data_dir, store), version)
    columns = [*FILING_KEY, "chiffre_d_affaires", "chiffre_d_affaires_n1", "taux_croissance_ca"]
    return mart.select(*columns).join(known, FILING_KEY, "left").select(*columns, F.coalesce("recovered", F.lit(True)).alias("recovered"))


# --- credit files -------------------------------------------------------------------------------

DOSSIER_LABELS = ["nomUniteLegale", "secteur_activite", "categorie_entreprise", "etat_administratif"]
DOSSIER_FILING = [CLOSING_DATE, "chiffre_d_affaires", "resultat_net", "taux_croissance_ca", "score_risque_simple", "signal_risque"]


def company_dossiers(mart: DataFrame, register: DataFrame) -> DataFrame:
    """One record per company of the mart: its name, labels and all its filings by closing date.

    `register` holds the register rows of the mart's version. A list has at most one
    filing for each closing date of the reporting period, so it stays small.
    """
    names = latest_per_key(valid_companies(register), [SIREN], [c for c in REGISTER_USED if c not in (SIREN, STAMP_TS)])
    filings = F.array_sort(F.collect_list(F.struct(*DOSSIER_FILING)), lambda a, b: F.datediff(a[CLOSING_DATE], b[CLOSING_DATE]))
    companies = mart.groupBy(SIREN).agg(*[F.first(c).alias(c) for c in DOSSIER_LABELS], filings.alias("filings"))
    return companies.join(names.select(SIREN, "denominationUniteLegale"), SIREN).select(SIREN, "denominationUniteLegale", *DOSSIER_LABELS, "filings")


def company_dossiers_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Export each company of the current mart with all its filings as one line of JSON; the records read back."""
    ratios, register = ratios_raw(spark, data_dir), register_raw(spark, data_dir)
    version = resolve_version(ratios)
    records = company_dossiers(kpi_mart(ratios, register, version), at_version(register, version))
    path = f"{new_work_dir(spark, 'dossiers') if store is None else store}/company_dossiers"
    records.write.json(path)
    return spark.read.schema(records.schema).json(path)


# --- does the risk score foretell failure? ------------------------------------------------------


def risk_score_backtest(ratios: DataFrame, register: DataFrame) -> DataFrame:
    """Per version and risk score, the active companies of that version's mart and how many have ceased since.

    A score uses only what its version held. Whether a company has ceased is what its
    newest valid register record says, if that is newer than the version.
    """
    latest = F.max_by(F.struct("score_risque_simple", "etat_administratif"), CLOSING_DATE)
    scored = kpi_marts(ratios, register).groupBy(SIREN, F.col(STAMP_TS).alias("version")).agg(latest.alias("then"))
    active = scored.where(F.col("then.etat_administratif") == rules.ADMIN_STATUS["A"])
    records = latest_per_key(complete_companies(register.where(F.col(STAMP_TS).isNotNull())), [SIREN])
    ceased = F.coalesce(company_label_columns()["etat_administratif"] == rules.CEASED, F.lit(False))
    outcome = records.select(SIREN, STAMP_TS, ceased.cast("bigint").alias("ceased"))
    known = active.join(outcome, SIREN).where(F.col(STAMP_TS) > F.col("version"))
    counts = known.groupBy("version", "then.score_risque_simple").agg(F.count("*").alias("companies"), F.sum("ceased").alias("ceased"))
    return counts.select("*", (F.col("ceased") / F.col("companies")).alias("ceased_share"))


def risk_score_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many active companies at each risk score ceased later, for every version."""
    return risk_score_backtest(ratios_raw(spark, data_dir), register_raw(spark, data_dir))
