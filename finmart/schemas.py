"""Column lists and declared types of the two source histories and their outputs.

Column names are French because they are the column names of the published
ratio and register exports; function names elsewhere are English.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stamp columns every history table carries.
STAMP_TS = "extraction_timestamp"
STAMP_DATE = "extraction_date"
# Storage-only columns of the history tables written by this library: a row's batch and the landed file that brought it.
BATCH_ID = "batch_id"
LANDED_FILE = "landed_file"

SIREN = "siren"
CLOSING_DATE = "date_cloture_exercice"
FILING_KEY = [SIREN, CLOSING_DATE]

# Amounts in euros (bigint).
RATIO_AMOUNTS = ["chiffre_d_affaires", "marge_brute", "ebe", "ebit", "resultat_net"]

# Double measures: ten percents or ratios, then four day counts.
RATIO_MEASURES = [
    "taux_d_endettement",
    "ratio_de_liquidite",
    "ratio_de_vetuste",
    "autonomie_financiere",
    "poids_bfr_exploitation_sur_ca",
    "couverture_des_interets",
    "caf_sur_ca",
    "capacite_de_remboursement",
    "marge_ebe",
    "resultat_courant_avant_impots_sur_ca",
    "poids_bfr_exploitation_sur_ca_jours",
    "rotation_des_stocks_jours",
    "credit_clients_jours",
    "credit_fournisseurs_jours",
]

# Ratio history columns in table order, with their declared types.
RATIO_SCHEMA = T.StructType(
    [T.StructField(SIREN, T.StringType()), T.StructField(CLOSING_DATE, T.DateType())]
    + [T.StructField(c, T.LongType()) for c in RATIO_AMOUNTS]
    + [T.StructField(c, T.DoubleType()) for c in RATIO_MEASURES]
    + [
        T.StructField("type_bilan", T.StringType()),
        T.StructField("confidentiality", T.StringType()),
        T.StructField(STAMP_TS, T.TimestampType()),
        T.StructField(STAMP_DATE, T.DateType()),
    ]
)
RATIO_COLUMNS = RATIO_SCHEMA.fieldNames()

# The 22 values a filing needs to be usable, in table order.
RATIO_REQUIRED = [SIREN, CLOSING_DATE] + RATIO_AMOUNTS + RATIO_MEASURES + ["type_bilan"]

# Register history columns in table order, with their declared types.
REGISTER_SCHEMA = T.StructType(
    [
        T.StructField(SIREN, T.StringType()),
        T.StructField("nomUniteLegale", T.StringType()),
        T.StructField("prenom1UniteLegale", T.StringType()),
        T.StructField("denominationUniteLegale", T.StringType()),
        T.StructField("categorieEntreprise", T.StringType()),
        T.StructField("sexeUniteLegale", T.StringType()),
        T.StructField("etatAdministratifUniteLegale", T.StringType()),
        T.StructField("categorieJuridiqueUniteLegale", T.LongType()),
        T.StructField("activitePrincipaleUniteLegale", T.StringType()),
        T.StructField("nomenclatureActivitePrincipaleUniteLegale", T.StringType()),
        T.StructField("economieSocialeSolidaireUniteLegale", T.StringType()),
        T.StructField("trancheEffectifsUniteLegale", T.StringType()),
        T.StructField("nicSiegeUniteLegale", T.StringType()),
        T.StructField("dateCreationUniteLegale", T.DateType()),
        T.StructField(STAMP_TS, T.TimestampType()),
        T.StructField(STAMP_DATE, T.DateType()),
    ]
)
REGISTER_COLUMNS = REGISTER_SCHEMA.fieldNames()

# Register columns that name a person or company.
NAME_COLUMNS = ["nomUniteLegale", "prenom1UniteLegale", "denominationUniteLegale", "sexeUniteLegale"]

# Register values a company record needs, in the order they are reported.
REGISTER_REQUIRED = [
    SIREN,
    "trancheEffectifsUniteLegale",
    "categorieEntreprise",
    "etatAdministratifUniteLegale",
    "categorieJuridiqueUniteLegale",
    "activitePrincipaleUniteLegale",
    "nomenclatureActivitePrincipaleUniteLegale",
    "economieSocialeSolidaireUniteLegale",
]

# Register columns that cleaning reads; the rest of the record is not used.
REGISTER_USED = [
    SIREN,
    "nomUniteLegale",
    "categorieEntreprise",
    "sexeUniteLegale",
    "etatAdministratifUniteLegale",
    "categorieJuridiqueUniteLegale",
    "activitePrincipaleUniteLegale",
    "nomenclatureActivitePrincipaleUniteLegale",
    "economieSocialeSolidaireUniteLegale",
    "trancheEffectifsUniteLegale",
    STAMP_TS,
    STAMP_DATE,
]

# Labelled company attributes, in output order.
COMPANY_ATTRIBUTES = [
    "nomUniteLegale",
    "categorieJuridique",
    "sexeUniteLegale",
    "secteur_activite",
    "categorie_effectif",
    "categorie_entreprise",
    "ess_recodee",
    "etat_administratif",
]
COMPANY_COLUMNS = [SIREN] + COMPANY_ATTRIBUTES + [STAMP_TS, STAMP_DATE]

# KPI columns added to each clean filing, in mart order.
KPI_COLUMNS = [
    "marge_brute_sur_ca",
    "resultat_net_sur_ca",
    "classe_marge_ebe",
    "zone_solvabilite",
    "alerte_endettement_flag",
    "alerte_autonomie_flag",
    "alerte_solvabilite",
    "zone_liquidite",
    "alerte_liquidite_flag",
    "classe_caf_sur_ca",
    "zone_capacite_remboursement",
    "cycle_conversion_tresorerie_jours",
    "zone_bfr_jours",
    "alerte_bfr",
    "classe_bfr_jours",
    "zone_rotation_stocks",
    "zone_credit_clients",
    "zone_credit_fournisseurs",
    "alerte_resultat_net_negatif",
    "alerte_remboursement_flag",
    "nb_alertes_dures",
    "score_risque_simple",
    "classe_risque_globale",
    "signal_risque",
]
GROWTH_COLUMNS = [
    "chiffre_d_affaires_n1",
    "resultat_net_n1",
    "taux_croissance_ca",
    "taux_croissance_resultat_net",
]

# The 61 mart columns: the clean filing, its KPIs and growth, then company labels.
MART_COLUMNS = RATIO_COLUMNS + KPI_COLUMNS + GROWTH_COLUMNS + COMPANY_ATTRIBUTES

ALERT_FLAGS = [
    "alerte_endettement_flag",
    "alerte_autonomie_flag",
    "alerte_solvabilite",
    "alerte_liquidite_flag",
    "alerte_bfr",
    "alerte_resultat_net_negatif",
    "alerte_remboursement_flag",
]
