"""Insights against plain Python over the same snapshots, prices and results."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from bonusgrid import schemas
from bonusgrid.jobs import new_store, run_ingest
from bonusgrid.plans import config as C
from bonusgrid.plans import insights
from bonusgrid.plans.calculate import Calculation, Market
from bonusgrid.sources.tables import load_tables
from tests.conftest import rows_of, spark_rows

AS_OF = dt.date(2026, 11, 3)


@pytest.fixture(scope="module")
def calc(spark, medium):
    tables, store = load_tables(spark, medium), new_store(spark)
    run_ingest(tables, store)
    return Calculation(tables, store.market(), C.runs_for(tables, [AS_OF]))


def test_each_bonus_finds_its_offer(calc):
    explained = insights.bonus_explain(calc)
    results = calc.results.drop("date_calculated")
    assert results.count() and spark_rows(explained.select(*results.columns)) == spark_rows(results)
    best = {}
    for r in calc.candidates.collect():
        key = (r.bonuscalculation1_id, r.pid, r.zip, r.city, r.consumption_from)
        best[key] = min(best.get(key, r["rank"]), r["rank"])
    offers = {(r.bonuscalculation1_id, r.zip, r.city, r.consumption, r["rank"]): (r.provider, r.tariffName, r.priceSumNet)
              for r in calc.offers.collect()}
    for r in explained.collect():
        place = (r.zip, r.city, r.consumption_from)
        assert (r.source == "best_rank") == (best[(r.bonuscalculation1_id, r.pid, *place)] == r["rank"])
        assert offers[(r.bonuscalculation1_id, *place, r["rank"])] == (r.provider, r.tariffName, r.priceSumNet)


def test_positions_match_python(calc):
    prices, households, own = defaultdict(list), {}, {}
    dates = {r.bonuscalculation1_id: (r.feed, r.snapshot_date) for r in calc.runs_with_snapshot.collect()}
    for r in calc.offers.collect():
        prices[r.bonuscalculation1_id, r.zip, r.city, r.consumption].append(r.priceSumNet)
    for r in calc.market.snapshots.collect():
        key = (r.feed, r.snapshot_date, r.zip, r.city)
        households[key] = max(households.get(key, 0), r.households or 0)
    for r in calc.own_price.where("own_price IS NOT NULL").collect():
        key = (r.bonuscalculation1_id, r.pid, r.zip, r.city, r.consumption)
        own[key] = min(own.get(key, r.own_price), r.own_price)
    bands = defaultdict(list)
    for r in calc.bands.collect():
        bands[r.bonuscalculation1_id, r.pid, r.zip, r.city].append(r)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for (run, pid, zip_, city, level), price in own.items():
        bonus = next((b.nc + b.ib for b in bands[run, pid, zip_, city]
                      if b.consumption_from <= level <= b.consumption_until), 0)
        for side, amount in enumerate((price, price - bonus)):
            position = 1 + sum(p is not None and p < amount for p in prices[run, zip_, city, level])
            found = expected[run, pid, level, position]
            found[side] += 1
            found[2 + side] += households[(*dates[run], zip_, city)]
    reach = insights.market_reach(calc)
    assert expected and spark_rows(reach) == rows_of((*k, *v) for k, v in expected.items())


def test_scenarios_equal_calculations_with_other_caps(calc):
    got = {(r.factor, r.bonuscalculation1_id): tuple(r)[2:] for r in insights.cap_scenarios(
        calc.tables, calc.market, calc.runs, [0.5, 1.0]).collect()}
    runs = {r.bonuscalculation1_id for r in calc.good_runs.collect()}
    assert set(got) == {(f, r) for f in (0.5, 1.0) for r in runs}
    for factor in (0.5, 1.0):
        rules = calc.tables.market_rules
        rules = rules.withColumns({c: rules[c] * factor for c in insights.CAPS})
        bands = defaultdict(list)
        for r in Calculation(calc.tables.with_table("market_rules", rules), calc.market, calc.runs).results.collect():
            bands[r.bonuscalculation1_id].append(r)
        for run in runs:
            sums = [r.nc + r.ib for r in bands[run]]
            count, places, mean, largest = got[factor, run]
            assert (count, places) == (len(sums), len({(r.zip, r.city) for r in bands[run]}))
            assert largest == max(sums, default=None)
            assert mean == (pytest.approx(sum(sums) / len(sums)) if sums else None)


def test_scenarios_price_offers_once(calc, monkeypatch):
    priced = []
    monkeypatch.setattr(insights, "Calculation", lambda *args: priced.append(args[2]) or Calculation(*args))
    insights.cap_scenarios(calc.tables, calc.market, calc.runs, [0.5, 1.0, 1.5])
    assert [runs.count() for runs in priced] == [calc.runs.count()]


def test_price_periods(spark):
    day = lambda d: dt.date(2026, 11, d)
    # Made-up offers of one place: A's price returns after a change, B is missing on the third.
    prices = [("A", 1, 10.0), ("A", 2, 10.0), ("A", 2, 12.0), ("A", 3, 11.0), ("A", 5, 10.0),
              ("B", 1, None), ("B", 2, None), ("B", 5, None), (None, 5, 7.0)]
    rows = [{"feed": "F", "snapshot_date": day(d), "provider": p, "tariffName": "T", "consumption": 1, "priceSumNet": price}
            for p, d, price in prices]
    snapshots = spark.createDataFrame(
        [tuple(r.get(c) for c in schemas.SNAPSHOT_COLUMNS) for r in rows], schemas.SNAPSHOT)
    history = insights.offer_history(Market(snapshots, snapshots.select("feed", "snapshot_date").distinct()))
    got = history.select("provider", "valid_from", "valid_until", "snapshots", "price", "previous_price")
    assert spark_rows(got) == rows_of([
        ("A", day(1), day(2), 2, 10.0, None), ("A", day(3), day(3), 1, 11.0, 10.0), ("A", day(5), day(5), 1, 10.0, 11.0),
        ("B", day(1), day(2), 2, None, None), ("B", day(5), day(5), 1, None, None), (None, day(5), day(5), 1, 7.0, None)])


def test_price_history_moves_and_sorts_offers_once(calc):
    plan = insights.offer_history(calc.market)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(feed#\d+, provider#", plan)) == 1
    assert len(re.findall(r"Sort \[feed#\d+ ASC NULLS FIRST, provider#", plan)) == 1
