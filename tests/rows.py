"""Small hand-built inputs: complete ratio and register rows with chosen overrides."""

from __future__ import annotations

import datetime as dt

from finmart.schemas import REGISTER_SCHEMA, RATIO_SCHEMA

STAMP = dt.datetime(2025, 12, 1, 14, 30, 15)


def ratio_row(**overrides) -> dict:
    row = {
        "siren": "000000001",
        "date_cloture_exercice": dt.date(2020, 12, 31),
        "chiffre_d_affaires": 1000,
        "marge_brute": 400,
        "ebe": 100,
        "ebit": 80,
        "resultat_net": 50,
        "taux_d_endettement": 50.0,
        "ratio_de_liquidite": 2.0,
        "ratio_de_vetuste": 30.0,
        "autonomie_financiere": 40.0,
        "poids_bfr_exploitation_sur_ca": 10.0,
        "couverture_des_interets": 5.0,
        "caf_sur_ca": 5.0,
        "capacite_de_remboursement": 2.0,
        "marge_ebe": 10.0,
        "resultat_courant_avant_impots_sur_ca": 5.0,
        "poids_bfr_exploitation_sur_ca_jours": 20.0,
        "rotation_des_stocks_jours": 30.0,
        "credit_clients_jours": 45.0,
        "credit_fournisseurs_jours": 60.0,
        "type_bilan": "C",
        "confidentiality": "Public",
        "extraction_timestamp": STAMP,
        "extraction_date": STAMP.date(),
    }
    row.update(overrides)
    return row


def register_row(**overrides) -> dict:
    row = {
        "siren": "000000001",
        "nomUniteLegale": "DUPONT",
        "prenom1UniteLegale": None,
        "denominationUniteLegale": "EXEMPLE SA",
        "categorieEntreprise": "PME",
        "sexeUniteLegale": "M",
        "etatAdministratifUniteLegale": "A",
        "categorieJuridiqueUniteLegale": 5710,
        "activitePrincipaleUniteLegale": "41.20A",
        "nomenclatureActivitePrincipaleUniteLegale": "NAFRev2",
        "economieSocialeSolidaireUniteLegale": "N",
        "trancheEffectifsUniteLegale": "11",
        "nicSiegeUniteLegale": "00011",
        "dateCreationUniteLegale": dt.date(2001, 1, 1),
        "extraction_timestamp": STAMP,
        "extraction_date": STAMP.date(),
    }
    row.update(overrides)
    return row


def ratios_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in RATIO_SCHEMA.fieldNames()) for r in rows], RATIO_SCHEMA)


def register_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in REGISTER_SCHEMA.fieldNames()) for r in rows], REGISTER_SCHEMA)
