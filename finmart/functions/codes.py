"""Label expressions for register codes: legal form, macro sector and recodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules
from .classify import as_col, lookup, recode


def code_text(c: str | Column) -> Column:
    """Legal-form code as integer text: 5710, never 5710.0, whatever the numeric type."""
    c = as_col(c)
    return c.cast("long").cast("string")


def legal_form_label(code: str | Column) -> Column:
    """Family label of the first character of the code; the whole code as text otherwise."""
    text = code_text(code)
    return lookup(F.substring(text, 1, 1), rules.LEGAL_FORM_FAMILIES, text)


def activity_prefix(activity: str | Column) -> Column:
    return F.substring(as_col(activity), 1, 2)


def sector_label(activity: str | Column) -> Column:
    """Macro sector of the first two characters of the activity code, whatever the nomenclature."""
    return lookup(activity_prefix(activity), rules.sector_by_division(), rules.UNMATCHED_SECTOR)


def is_placeholder_activity(activity: str | Column) -> Column:
    return activity_prefix(activity) == F.lit(rules.PLACEHOLDER_ACTIVITY_PREFIX)


def headcount_label(band: str | Column) -> Column:
    mapping = {code: label for codes, label in rules.HEADCOUNT_BANDS for code in codes}
    return lookup(band, mapping, rules.HEADCOUNT_UNKNOWN)


def size_label(c: str | Column) -> Column:
    return recode(c, rules.SIZE_CATEGORIES)


def social_economy_label(c: str | Column) -> Column:
    return recode(c, rules.SOCIAL_ECONOMY)


def admin_status_label(c: str | Column) -> Column:
    return recode(c, rules.ADMIN_STATUS)


def company_label_columns() -> dict[str, Column]:
    """Output label -> expression over the raw register columns."""
    return {
        "categorieJuridique": legal_form_label("categorieJuridiqueUniteLegale"),
        "secteur_activite": sector_label("activitePrincipaleUniteLegale"),
        "categorie_effectif": headcount_label("trancheEffectifsUniteLegale"),
        "categorie_entreprise": size_label("categorieEntreprise"),
        "ess_recodee": social_economy_label("economieSocialeSolidaireUniteLegale"),
        "etat_administratif": admin_status_label("etatAdministratifUniteLegale"),
    }
