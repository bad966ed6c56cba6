"""Business rules as data: classification bands, alert thresholds and code labels.

Every band list is read top to bottom and the first matching bound wins.
Labels are exact output strings: range labels use the en dash U+2013, while
the minus signs in the working-capital day classes are ASCII hyphens.
"""

from __future__ import annotations

# Reporting period of the KPI mart (closing dates, inclusive).
PERIOD_START = "2000-01-01"
PERIOD_END = "2025-12-31"

# --- classification bands: (operator, bound, label) --------------------------

# Gross operating margin class (marge_ebe, percent); NULL falls to the last class.
MARGIN_EBE_BANDS = [("<", 0, "<0%"), ("<", 5, "0–5%"), ("<", 10, "5–10%"), ("<", 15, "10–15%"), ("<", 20, "15–20%")]
MARGIN_EBE_TOP = ">20%"

# Liquidity zone (ratio_de_liquidite).
LIQUIDITY_BANDS = [("<", 1, "RISQUE"), ("<", 1.5, "VIGILANCE")]
LIQUIDITY_TOP = "CONFORTABLE"

# Self-financing capacity on revenue class (caf_sur_ca, percent).
CAF_BANDS = [("<", 2, "<2%"), ("<", 4, "2–4%"), ("<", 6, "4–6%"), ("<", 8, "6–8%")]
CAF_TOP = ">8%"

# Repayment capacity zone (capacite_de_remboursement, years).
REPAYMENT_BANDS = [("<=", 3, "CONFORTABLE"), ("<=", 5, "VIGILANCE")]
REPAYMENT_TOP = "RISQUE"

# Working-capital weight zone (poids_bfr_exploitation_sur_ca_jours, days).
BFR_ZONE_BANDS = [("<", 0, "BFR NÉGATIF (RESSOURCE)"), ("<=", 30, "MODÉRÉ"), ("<=", 60, "ÉLEVÉ")]
BFR_ZONE_TOP = "TRÈS ÉLEVÉ"

# Working-capital day class; NULL falls to the last class.
BFR_CLASS_BANDS = [("<", -10, "<-10 j"), ("<", 0, "-10–0 j"), ("<", 20, "0–20 j"), ("<", 40, "20–40 j")]
BFR_CLASS_TOP = ">40 j"

# Stock rotation zone (days).
STOCK_ROTATION_BANDS = [("<=", 30, "RAPIDE"), ("<=", 60, "NORMAL")]
STOCK_ROTATION_TOP = "LENT"

# Customer and supplier credit zones (days).
CREDIT_DAYS_BANDS = [("<=", 30, "COURT"), ("<=", 60, "NORMAL")]
CREDIT_DAYS_TOP = "LONG"

# Global risk class from the simple risk score.
RISK_CLASS_BANDS = [("<", 25, "FAIBLE"), ("<", 60, "MOYEN")]
RISK_CLASS_TOP = "ÉLEVÉ"
RISK_CLASSES = ["NON CLASSE", "FAIBLE", "MOYEN", "ÉLEVÉ"]
HIGHEST_RISK_CLASS = "ÉLEVÉ"

# Risk signal from the simple risk score; NULL falls to the last signal.
RISK_SIGNAL_BANDS = [(">", 70, "Critique"), (">", 40, "Vigilance")]
RISK_SIGNAL_TOP = "OK"

UNCLASSIFIED = "NON CLASSE"

# --- solvency -----------------------------------------------------------------
# Zones use debt <= 80 with equity >= 25 (healthy) and debt <= 150 with equity >= 15
# (watch); the alert flags use debt > 80 and equity < 20.
SOLVENCY_HEALTHY_MAX_DEBT = 80
SOLVENCY_HEALTHY_MIN_EQUITY = 25
SOLVENCY_WATCH_MAX_DEBT = 150
SOLVENCY_WATCH_MIN_EQUITY = 15
SOLVENCY_ZONES = ("SAIN", "VIGILANCE", "RISQUE ÉLEVÉ")
DEBT_ALERT_ABOVE = 80
EQUITY_ALERT_BELOW = 20

LIQUIDITY_ALERT_BELOW = 1
REPAYMENT_ALERT_ABOVE = 5
BFR_ALERT_ABOVE = 60

# Hard alerts counted by the risk score: (column, operator, bound).
HARD_ALERTS = [
    ("taux_d_endettement", ">", 150),
    ("autonomie_financiere", "<", 15),
    ("ratio_de_liquidite", "<", 1),
    ("capacite_de_remboursement", ">", 5),
    ("poids_bfr_exploitation_sur_ca_jours", ">", 60),
]
POINTS_PER_ALERT = 20
MAX_RISK_SCORE = 100

# --- register code labels ------------------------------------------------------

# Legal-form family by first digit of the legal-form code.
LEGAL_FORM_FAMILIES = {
    "0": "Organisme de placement collectif en valeurs mobilières sans personnalité morale",
    "1": "Entrepreneur individuel",
    "2": "Groupement de droit privé non doté de la personnalité morale",
    "3": "Personne morale de droit étranger",
    "4": "Personne morale de droit public soumise au droit commercial",
    "5": "Société commerciale",
    "6": "Autre personne morale immatriculée au RCS",
    "7": "Personne morale et organisme soumis au droit administratif",
    "8": "Organisme privé spécialisé",
    "9": "Groupement de droit privé",
}

# Macro sector by two-digit activity division, as inclusive division ranges.
SECTOR_DIVISION_RANGES = [
    ("Secteur primaire_Ressources naturelles", [(1, 3), (5, 9)]),
    ("Industrie, énergie & environnement", [(10, 33), (35, 39)]),
    ("Bâtiment & infrastructures", [(41, 43)]),
    ("Commerce, transport & tourisme", [(45, 47), (49, 53), (55, 56)]),
    ("Économie de la connaissance, finance & immobilier", [(58, 66), (68, 75)]),
    ("Services publics, sociaux & à la population", [(77, 82), (84, 88), (90, 96)]),
    ("Économie domestique & extraterritoriale", [(97, 99)]),
]
UNMATCHED_SECTOR = "Non classé"
PLACEHOLDER_ACTIVITY_PREFIX = "00"


def sector_by_division() -> dict[str, str]:
    """Two-character division code -> macro sector, expanded from the ranges."""
    return {
        f"{d:02d}": label
        for label, ranges in SECTOR_DIVISION_RANGES
        for lo, hi in ranges
        for d in range(lo, hi + 1)
    }


# Headcount band code -> label; any other code is "Non renseigné".
HEADCOUNT_BANDS = [
    (["00"], "Sans salarié"),
    (["01", "02", "03"], "1 à 9 salariés"),
    (["11", "12"], "10 à 49 salariés"),
    (["21", "22"], "50 à 199 salariés"),
    (["31", "32"], "200 à 499 salariés"),
    (["41", "42"], "500 à 1999 salariés"),
    (["51", "52", "53"], "2000 salariés et plus"),
]
HEADCOUNT_UNKNOWN = "Non renseigné"

# Size category, social-economy flag and administrative status; other values pass unchanged.
SIZE_CATEGORIES = {
    "PME": "Petites et Moyennes Entreprises",
    "ETI": "Entreprises de Taille Intermédiaire",
    "GE": "Grandes Entreprises",
}
SOCIAL_ECONOMY = {"N": "NON", "O": "OUI"}
ADMIN_STATUS = {"A": "ACTIF", "C": "CESSÉ"}
CEASED = "CESSÉ"

# Recognised raw code lists of the register.
RECOGNISED_CODES = {
    "categorieEntreprise": list(SIZE_CATEGORIES),
    "economieSocialeSolidaireUniteLegale": list(SOCIAL_ECONOMY),
    "etatAdministratifUniteLegale": list(ADMIN_STATUS),
    "trancheEffectifsUniteLegale": [code for codes, _ in HEADCOUNT_BANDS for code in codes],
}

# Version status labels of the monitoring view.
NEWEST_VERSION_STATUS = "Plus récent"
OLDER_VERSION_STATUS = "Disponible"

# What the register shows in place of a value that its company had withheld.
WITHHELD = "[ND]"
