"""The worked pricing example, end to end from made-up feed lines to bands."""

import datetime as dt

import pytest

from bonusgrid import schemas
from bonusgrid.plans import config as C
from bonusgrid.plans.calculate import Calculation
from bonusgrid.plans.market import derived_market
from bonusgrid.sources.tables import Tables

AS_OF = dt.date(2026, 11, 3)
HEADER = (
    "Verbrauchsstufe in kWh;Postleitzahl;Ort;Anzahl Haushalte;Platz;Anbietername;Tarifname;"
    "Gesamtkosten (netto) in EUR pro Jahr;Grundpreis (netto) in EUR pro Jahr;Verbrauchspreis (netto) in EUR pro Jahr;"
    "Neukundenbonus in EUR (netto);Sofortbonus in EUR (netto);Arbeitspreis HT in ct/kWh (netto);Exportdatum"
)
# Made-up market offers: (consumption, rank, provider, yearly price).
OFFERS = [
    (2000, 1, "A", 480), (2000, 2, "B", 502), (2000, 3, "C", 531), (2000, 4, "D", 572), (3000, 2, "B", 600),
    (3000, 3, "OWN", 700), (4000, 2, "B", 1002), (4000, 2, "C", 990), (5000, 5, "D", 1342), (7000, 2, "B", 1900),
]


def money(x: float) -> str:
    return f"{x:.2f}".replace(".", ",")


def example_tables(spark) -> Tables:
    lines = [(1, i + 1, f"{c};01067;Dresden;100;{r};{p};Tarif X;{money(price)};0,00;0,00;;;25,0;03.11.2026")
             for i, (c, r, p, price) in enumerate(OFFERS)]
    valid = (dt.date(2026, 1, 1), dt.date(2026, 12, 31))
    frames = {
        "feed_files": spark.createDataFrame(
            [(1, 11, "Strom_Privat.zip", "Strom_Privat_20261103_r0001.csv", dt.datetime(2026, 11, 3, 6, 0), HEADER)],
            schemas.FEED_FILES),
        "feed_lines": spark.createDataFrame(lines, schemas.FEED_LINES),
        "area_places": spark.createDataFrame([("01067", "Dresden", "C0", "A")], schemas.AREA_PLACES),
        "area_collections": spark.createDataFrame([("C0", "Strom", *valid)], schemas.AREA_COLLECTIONS),
        "tariffs": spark.createDataFrame(
            [("P1", "Prod", "Strom", "C0", "AGB", 100.0, 40.0, 0.25, 0.03125, 1000, 9999, *valid)], schemas.TARIFFS),
        "calculations": spark.createDataFrame(
            [(1, 9, "Strom_Privat.zip", False, "Prod", "KMI", "KMP", "S")], schemas.CALCULATIONS),
        "market_rules": spark.createDataFrame(
            [(1, 0, 6000, "A", 5.0, 0.25, 200.0, 62.0, 0.125, 20.0, 100.0, 4, 2, 1.0)], schemas.MARKET_RULES),
        "cost_internal": spark.createDataFrame([("KMI", 10.0, 10.0, *valid)], schemas.COST_INTERNAL),
        "cost_provision": spark.createDataFrame([("KMP", 0, 4000, 20.0, 10.0, *valid)], schemas.COST_PROVISION),
    }
    return Tables(spark, "", frames)


@pytest.mark.parametrize("rule, first_nc", [("coded", 50.0), ("commented", 10.0)])
def test_worked_example(spark, rule, first_nc):
    t = example_tables(spark)
    runs = C.runs_for(t, [AS_OF])
    calc = Calculation(t, derived_market(t), runs, own_provider="OWN", margin_rule=rule)
    bands = sorted((r.consumption_from, r.consumption_until, r.nc, r.ib) for r in calc.bands.collect())
    assert bands == [(2000, 3999, first_nc, 20.0), (4000, 4999, 60.0, 40.0), (5000, 9999, 0.0, 10.0)]
    assert calc.failures.count() == 0


def test_split_adds_up_on_real_data(spark, small):
    from bonusgrid.sources.tables import load_tables

    t = load_tables(spark, small)
    calc = Calculation(t, derived_market(t), C.runs_for(t, [AS_OF]))
    rows = calc.candidates.collect()
    for r in rows:
        assert r.nc is not None and r.ib is not None
        assert r.nc + r.ib >= r.bonus_needed - 1e-9
        if r.nc_cap is not None:
            assert r.nc <= r.nc_cap + 1e-9


def test_missing_snapshot_is_a_failure(spark):
    t = example_tables(spark)
    runs = C.runs_for(t, [dt.date(2026, 11, 10)])
    calc = Calculation(t, derived_market(t), runs, own_provider="OWN")
    assert [r.reason for r in calc.failures.collect()] == ["no_snapshot"]
    assert calc.results.count() == 0
