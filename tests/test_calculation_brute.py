"""The calculation against a row-by-row Python version of the same rules.

The Python version reads the configuration tables directly and the market
snapshot the ingest produced, loops over rows, and follows the rules as
written: the Spark plan must give the same bands for every calculation.
"""

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

from bonusgrid import commands
from bonusgrid.plans.ingest import Ingest
from bonusgrid.sources.tables import load_tables

AS_OF = dt.date(2026, 11, 3)
OWN = commands.DEFAULT_OWN_PROVIDER


def clean(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def read(folder, name):
    return [{k: clean(v) for k, v in r.items()} for r in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()]


def add(*xs):
    return None if any(x is None for x in xs) else sum(xs)


def sub(a, b):
    return None if a is None or b is None else a - b


def mul(a, b):
    return None if a is None or b is None else a * b


def lo(*xs):
    xs = [x for x in xs if x is not None]
    return min(xs) if xs else None


def hi(*xs):
    xs = [x for x in xs if x is not None]
    return max(xs) if xs else None


def up(x, s):
    return None if x is None or not s else math.ceil(x / s) * s


def down(x, s):
    return None if x is None or not s else math.floor(x / s) * s


def le(a, b):
    return a is not None and b is not None and a <= b


def valid(row, start, end):
    return row[start] is not None and row[end] is not None and row[start] <= AS_OF <= row[end]


def nulls_first(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def brute_bands(folder, calc, snapshot, margin_rule="coded"):
    commodity = "Strom" if calc["marketdata_ending"].startswith("Strom") else "Gas"
    offers = [r for r in snapshot if r["provider"] != OWN]
    # A collection listed twice multiplies its places, as a join does.
    coll_rows = [c for c in read(folder, "area_collections")
                 if c["type"] == commodity and valid(c, "available_bonus_from", "available_bonus_until")]
    areas = [a for a in read(folder, "area_places") for c in coll_rows if c["area_collection"] == a["area_collection"]]
    in_areas = [dict(o, area_collection=a["area_collection"], area_type=a["area_type"])
                for o in offers for a in areas if o["zip"] == a["zip"] and o["city"] == a["city"]]
    cols = ["consumption_from", "consumption_until", "area_type", "abssteps", "max_bonus_sum_percentage",
            "max_bonus_sum_abs", "max_bonus_nc_abs", "max_bonus_nc_percentage", "min_bonus_ib_abs", "max_bonus_ib_abs",
            "lowest_rank", "highest_rank", "maxamortisation"]
    rules = {tuple(r[c] for c in cols) for r in read(folder, "market_rules")
             if r["bonuscalculation1_id"] == calc["bonuscalculation1_id"]}
    rules = [dict(zip(cols, r)) for r in rules]
    typed = any(r["area_type"] is not None for r in rules)
    order = ["consumption_from", "area_type", "abssteps", "max_bonus_sum_percentage", "max_bonus_sum_abs",
             "max_bonus_nc_abs", "max_bonus_nc_percentage", "min_bonus_ib_abs", "max_bonus_ib_abs", "lowest_rank",
             "highest_rank", "maxamortisation"]
    tariffs = [t for t in read(folder, "tariffs") if t["tariff_name"] == calc["product_ext_name"]
               and t["type"] == commodity and valid(t, "available_bonus_from", "available_bonus_until")]
    costs = [c for c in read(folder, "cost_internal") if c["costmodelinternal_name"] == calc["costmodelinternal_name"]
             and valid(c, "costmodelinternal_bonus_validfrom", "costmodelinternal_bonus_validuntil")]
    if not costs:
        return None
    def cost_order(c):
        oneoff, pa = c["costmodelinternal_oneoff"], c["costmodelinternal_pa"]
        return (-c["costmodelinternal_bonus_validfrom"].toordinal(), oneoff is None, oneoff or 0, pa is None, pa or 0)

    costs.sort(key=cost_order)
    cost = costs[0]
    provisions = [p for p in read(folder, "cost_provision")
                  if p["costmodelprovision_name"] == calc["costmodelprovision_name"]
                  and valid(p, "costmodelprovision_bonus_validfrom", "costmodelprovision_bonus_validuntil")]
    cands = []
    for o in in_areas:
        x = o["consumption"]
        fit = [r for r in rules if r["consumption_until"] >= x and (not typed or r["area_type"] == o["area_type"])]
        rule = None
        if fit:
            end = min(r["consumption_until"] for r in fit)
            rule = sorted([r for r in fit if r["consumption_until"] == end],
                          key=lambda r: nulls_first([r[c] for c in order]))[0]
        bands = [p for p in provisions if p["consumption_until"] >= x]
        prov = None
        if bands:
            end = min(p["consumption_until"] for p in bands)
            prov = sorted([p for p in bands if p["consumption_until"] == end],
                          key=lambda p: nulls_first([p["costmodelprovision_oneoff"], p["costmodelprovision_pa"]]))[0]
        for t in tariffs:
            if t["area_collection"] != o["area_collection"] or not (le(t["consumption_from"], x) and le(x, t["consumption_until"])):
                continue
            g = (lambda k: rule[k] if rule else None)
            step = g("abssteps")
            own = add(t["basicrate"], mul(x, t["kwhrate"]))
            total = down(lo(mul(own, g("max_bonus_sum_percentage")), g("max_bonus_sum_abs")), step)
            nc_cap = lo(down(mul(own, g("max_bonus_nc_percentage")), step), g("max_bonus_nc_abs"))
            total = lo(add(nc_cap, g("max_bonus_ib_abs")), total)
            if not le(sub(own, total), o["priceSumNet"]) or not le(g("highest_rank"), o["rank"]):
                continue
            inner = sub(sub(mul(g("maxamortisation"), sub(sub(add(t["basicrate_margin"], mul(x, t["kwhrate_margin"])),
                                                                  cost["costmodelinternal_pa"]),
                                                              prov["costmodelprovision_pa"] if prov else None)),
                            cost["costmodelinternal_oneoff"]), prov["costmodelprovision_oneoff"] if prov else None)
            margin = down(hi(inner, 0.0), step)
            need = up(hi(sub(own, o["priceSumNet"]), 0.0), step)
            ib0 = up(g("min_bonus_ib_abs"), step)
            nc = lo(hi(up(sub(need, ib0), step), 0.0), nc_cap)
            ib = up(sub(need, nc), step)
            if not le(need, add(nc, ib)):
                continue
            cands.append(dict(pid=t["pid"], zip=o["zip"], city=o["city"], rank=o["rank"], cfrom=x,
                              cuntil=t["consumption_until"], own=own, price=o["priceSumNet"], total=total,
                              ibmax=g("max_bonus_ib_abs"), ibmin=g("min_bonus_ib_abs"), lowest=g("lowest_rank"),
                              margin=margin, step=step, nc_cap=nc_cap, need=need, nc=nc, ib=ib))
    groups = {}
    for c in cands:
        groups.setdefault((c["pid"], c["zip"], c["city"], c["cfrom"]), []).append(c)
    winners = []
    for rows in groups.values():
        best = min(r["rank"] for r in rows)
        keep = []
        for r in rows:
            margin_ok = le(r["need"], r["margin"]) if margin_rule == "commented" else le(r["margin"], r["need"])
            if r["rank"] == best or (le(r["rank"], r["lowest"]) and margin_ok):
                t = tuple(sorted(r.items()))
                if t not in {tuple(sorted(k.items())) for k in keep}:
                    keep.append(r)
        low = min(r["need"] for r in keep)
        keep = [r for r in keep if r["need"] == low]
        rank = min(r["rank"] for r in keep)
        for r in keep:
            if r["rank"] == rank:
                winners.append(dict(r, nc=lo(r["nc_cap"], sub(r["need"], r["ib"]))))
    out = []
    by_place = {}
    for w in winners:
        by_place.setdefault((w["pid"], w["zip"], w["city"]), []).append(w)
    for rows in by_place.values():
        rows.sort(key=lambda r: (r["cfrom"], r["cuntil"], r["nc"] if r["nc"] is not None else -1e300,
                                 r["ib"] if r["ib"] is not None else -1e300))
        for i, r in enumerate(rows):
            until = rows[i + 1]["cfrom"] - 1 if i + 1 < len(rows) else r["cuntil"]
            out.append((r["pid"], r["zip"], r["city"], r["cfrom"], until, r["nc"], r["ib"]))
    return out


def rounded(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder_name, margin_rule", [("sf0.01", "coded"), ("odd", "coded"), ("sf0.01", "commented")])
def test_bands_match_row_by_row_version(spark, data_dir, folder_name, margin_rule):
    folder = os.path.join(data_dir, folder_name)
    snaps = Ingest(load_tables(spark, folder)).snapshots.collect()
    for calc in read(folder, "calculations"):
        feed = calc["marketdata_ending"][:-4] if calc["marketdata_ending"].endswith(".zip") else calc["marketdata_ending"]
        dates = {r["snapshot_date"] for r in snaps if r["feed"] == feed}
        chosen = AS_OF if AS_OF in dates else (AS_OF - dt.timedelta(days=1) if AS_OF - dt.timedelta(days=1) in dates else None)
        if chosen is None:
            continue
        snapshot = [r.asDict() for r in snaps if r["feed"] == feed and r["snapshot_date"] == chosen]
        expected = brute_bands(folder, calc, snapshot, margin_rule)
        if expected is None:
            continue
        run = commands.single_run(load_tables(spark, folder), calc["bonuscalculation1_id"], AS_OF, OWN, margin_rule)
        got = run.bands.drop("as_of", "bonuscalculation1_id").collect()
        assert rounded(map(tuple, got)) == rounded(expected), calc["bonuscalculation1_id"]
