"""Which snapshot a day's calculations read, against the stored snapshots."""

import datetime as dt

from bonusgrid import commands
from bonusgrid.plans.ingest import Ingest
from bonusgrid.sources.tables import load_tables


def test_newest_snapshot_of_the_day_or_the_day_before(spark, small):
    tables, day = load_tables(spark, small), commands.DEFAULT_AS_OF
    stored = {tuple(r) for r in Ingest(tables).snapshot_rows().select("feed", "snapshot_date").collect()}
    expected = {}
    for feed in {r.marketdata_ending for r in tables.calculations.collect()}:
        name = (feed or "").removesuffix(".zip")
        found = [d for d in (day, day - dt.timedelta(days=1)) if (name, d) in stored]
        if found:
            expected[name] = found[0]
    chosen = {r.feed: r.snapshot_date for r in commands.snapshot_select(spark, small).collect()}
    assert {f: d for f, d in chosen.items() if d is not None} == expected

    ready = commands.calculation_preflight(spark, small).collect()
    feeds = {r.bonuscalculation1_id: (r.marketdata_ending or "").removesuffix(".zip") for r in tables.calculations.collect()}
    assert ready and all(r.snapshot_date == expected.get(feeds[r.bonuscalculation1_id]) for r in ready)
