"""Register code labels: legal form, sector, headcount and recodes."""

import pytest

from finmart.operators.cleaning import clean_companies
from finmart.rules import sector_by_division

from .rows import register_row, register_df


def labelled(spark, **overrides):
    rows = clean_companies(register_df(spark, [register_row(**overrides)]), None).collect()
    return rows[0] if rows else None


@pytest.mark.parametrize("code,label", [(5710, "Société commerciale"), (1000, "Entrepreneur individuel"), (-1, "-1")])
def test_legal_form(spark, code, label):
    assert labelled(spark, categorieJuridiqueUniteLegale=code)["categorieJuridique"] == label


@pytest.mark.parametrize(
    "activity,label",
    [
        ("41.20A", "Bâtiment & infrastructures"),
        ("04.00Z", "Non classé"),
        ("01.11Z", "Secteur primaire_Ressources naturelles"),
        ("99.00Z", "Économie domestique & extraterritoriale"),
        ("A1.00", "Non classé"),
    ],
)
def test_sector(spark, activity, label):
    assert labelled(spark, activitePrincipaleUniteLegale=activity)["secteur_activite"] == label


def test_placeholder_activity_is_dropped(spark):
    assert labelled(spark, activitePrincipaleUniteLegale="00.00Z") is None


def test_sector_lookup_covers_88_divisions_with_the_documented_gaps():
    table = sector_by_division()
    assert len(table) == 88
    for gap in ["04", "34", "40", "44", "48", "54", "57", "67", "76", "83", "89", "00"]:
        assert gap not in table


@pytest.mark.parametrize(
    "column,value,output,label",
    [
        ("trancheEffectifsUniteLegale", "NN", "categorie_effectif", "Non renseigné"),
        ("trancheEffectifsUniteLegale", "00", "categorie_effectif", "Sans salarié"),
        ("trancheEffectifsUniteLegale", "53", "categorie_effectif", "2000 salariés et plus"),
        ("categorieEntreprise", "ETI", "categorie_entreprise", "Entreprises de Taille Intermédiaire"),
        ("categorieEntreprise", "X", "categorie_entreprise", "X"),
        ("economieSocialeSolidaireUniteLegale", "O", "ess_recodee", "OUI"),
        ("etatAdministratifUniteLegale", "C", "etat_administratif", "CESSÉ"),
        ("etatAdministratifUniteLegale", "a", "etat_administratif", "a"),
    ],
)
def test_recodes(spark, column, value, output, label):
    assert labelled(spark, **{column: value})[output] == label


def test_company_without_required_code_is_dropped(spark):
    assert labelled(spark, economieSocialeSolidaireUniteLegale=None) is None
    assert labelled(spark, nomUniteLegale=None, sexeUniteLegale=None) is not None
