"""Market monitoring queries against plain Python over the same snapshots."""

import math

import pytest

from bonusgrid import commands
from bonusgrid.jobs import new_store, run_ingest
from bonusgrid.plans import market as M
from bonusgrid.plans.ingest import Ingest
from bonusgrid.sources.tables import load_tables
from tests.conftest import spark_rows

def snapshot_rows(spark, folder):
    return [r.asDict() for r in Ingest(load_tables(spark, folder)).snapshots.collect()]

def test_quantiles_within_tolerance(spark, medium):
    rows = snapshot_rows(spark, medium)
    groups = {}
    for r in rows:
        groups.setdefault((r["feed"], r["snapshot_date"], r["consumption"]), []).append(r["priceSumNet"])
    got = M.market_price_quantiles(Ingest(load_tables(spark, medium)).snapshots).collect()
    assert len(got) == len(groups)
    for g in got:
        prices = sorted(p for p in groups[(g.feed, g.snapshot_date, g.consumption)] if p is not None)
        assert g.offers == len(prices)
        for q, value in ((0.25, g.p25), (0.5, g.p50), (0.75, g.p75)):
            if not prices:
                assert value is None
                continue
            target = math.ceil(q * len(prices))
            tolerance = math.ceil(0.01 * len(prices))
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance

def test_distinct_places_within_five_percent(spark, medium):
    rows = snapshot_rows(spark, medium)
    exact = {}
    for r in rows:
        e = exact.setdefault((r["feed"], r["snapshot_date"]), [0, set(), set()])
        e[0] += 1
        e[1].add((r["zip"], r["city"]))
        if r["provider"] is not None:
            e[2].add(r["provider"])
    for g in commands.distinct_places_approx(spark, medium).collect():
        n, places, providers = exact[(g.feed, g.snapshot_date)]
        assert g.rows == n
        assert abs(g.places - len(places)) <= 0.05 * len(places) and g.places <= n
        assert abs(g.providers - len(providers)) <= 0.05 * max(len(providers), 1) and g.providers <= n

def test_price_changes_match_python(spark, medium):
    rows = [r for r in snapshot_rows(spark, medium) if r["feed"] == "Strom_Privat"]
    dates = sorted({r["snapshot_date"] for r in rows})
    def best(date):
        out = {}
        for r in rows:
            if r["snapshot_date"] != date:
                continue
            k = (r["consumption"], r["zip"], r["city"])
            cand = (r["rank"], r["priceSumNet"] if r["priceSumNet"] is not None else -math.inf)
            out[k] = min(out.get(k, cand), cand)
        return {k: (None if v[1] == -math.inf else v[1]) for k, v in out.items()}
    old, new = best(dates[0]), best(dates[-1])
    expected = sorted(
        ((k, old.get(k), new.get(k)) for k in set(old) | set(new)), key=repr)
    got = sorted((((r.consumption, r.zip, r.city), r.old_best, r.new_best)
                  for r in commands.market_price_changes(spark, medium).collect()), key=repr)
    assert got == expected

def test_provider_positions_match_python(spark, medium):
    rows = snapshot_rows(spark, medium)
    exact = {}
    for r in rows:
        e = exact.setdefault((r["feed"], r["snapshot_date"], r["provider"]), [0, 0, set()])
        e[0] += 1
        e[1] += r["rank"] == 1
        e[2].add((r["zip"], r["city"]))
    got = {(g.feed, g.snapshot_date, g.provider): (g.positions, g.firsts, g.places)
           for g in commands.provider_positions(spark, medium).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in exact.items()}


@pytest.fixture(scope="module")
def store(spark, small):
    kept = new_store(spark)
    run_ingest(load_tables(spark, small), kept)
    return kept.root

@pytest.mark.parametrize("command", [
    commands.competitor_best_offer, commands.provider_positions, commands.market_price_quantiles,
    commands.distinct_places_approx, commands.market_price_changes, commands.place_repairs, commands.snapshot_select])
def test_stored_snapshots_give_the_same_without_feed_lines(spark, small, store, command):
    stored = command(spark, small, store=store)
    assert not [path for path in stored.inputFiles() if "feed_lines" in path or "staged" in path]
    rows = spark_rows(stored)
    assert rows and rows == spark_rows(command(spark, small))
