"""Lost and differently spelled places against plain Python over the same lines and snapshots."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from bonusgrid import commands
from bonusgrid.plans import places
from bonusgrid.plans.ingest import Ingest
from bonusgrid.sources.tables import load_tables
from tests.conftest import rows_of, spark_rows


def meant(code, city):
    code, city = (re.sub("[ \t\u00a0]+", " ", x).strip(" ") for x in (code, city))
    return code.zfill(5) if re.fullmatch("[0-9]{1,4}", code) else code, city.lower()


def test_spellings_of_a_place(spark):
    # Made-up spellings; the last four differ in more than blanks, case and leading zeros.
    spelled = [("01234", "Bad Au"), ("1234", "bad  au"), (" 1234\t", "BAD\u00a0AU "), ("01234\u00a0", "Bad\u00a0Au"),
               ("01234", "Bad Aü"), ("12340", "Bad Au"), ("1234\n", "Bad Au"), ("012 34", "Bad Au"), (None, "Bad Au"), ("", "")]
    df = places.with_place_meant(spark.createDataFrame(spelled, "zip string, city string"))
    for r in df.collect():
        assert (r.meant_zip, r.meant_city) == (meant(r.zip, r.city) if r.zip is not None else (None, "bad au"))


def test_repairs_match_python(spark, medium):
    t = load_tables(spark, medium)
    types = defaultdict(set)
    for r in t.area_collections.collect():
        types[r.area_collection].add(r.type)
    served = {(kind, r.zip, r.city) for r in t.area_places.collect() for kind in types[r.area_collection]
              if r.zip is not None and r.city is not None}
    offers, snapshots = Counter(), defaultdict(set)
    for r in Ingest(t).snapshots.where("zip IS NOT NULL AND city IS NOT NULL").collect():
        offers[r.feed, r.zip, r.city] += 1
        snapshots[r.feed, r.zip, r.city].add(r.snapshot_date)
    expected = [(feed, code, city, *place, n, len(snapshots[feed, code, city]))
                for (feed, code, city), n in offers.items() for kind, *place in served
                if kind == ("Strom" if "Strom" in feed else "Gas") and (kind, code, city) not in served
                and meant(code, city) == meant(*place)]
    assert expected and spark_rows(commands.place_repairs(spark, medium)) == rows_of(expected)


def test_losses_match_python(spark, medium):
    t = load_tables(spark, medium)
    # Made up for the test: readable files of the last day end early, so some losses have no rejected file.
    members = Ingest(t).accepted_members.collect()
    last = [r.file_id for r in members if r.snapshot_date == max(m.snapshot_date for m in members)]
    t = t.with_table("feed_lines", t.feed_lines.where(~F.col("file_id").isin(last) | (F.col("line_no") < 8)))
    ingest = Ingest(t)
    levels = defaultdict(Counter)
    for r in ingest.snapshots.collect():
        levels[r.feed, r.snapshot_date][r.consumption, r.zip, r.city] += 1
    members = {r.file_id: (r.feed, r.snapshot_date) for r in ingest.current_members.collect()}
    rejected = {r.file_id for r in ingest.rejects.collect()}
    held = defaultdict(set)
    for r in ingest.line_fields.collect():
        if r.file_id in rejected and r.zip is not None and r.city is not None:
            held[(*members[r.file_id], r.consumption, *meant(r.zip, r.city))].add(r.file_id)
    expected = []
    for feed, date in {(r.archive.removesuffix(".zip"), r.snapshot_date) for r in ingest.deliveries.collect()}:
        earlier = [d for f, d in levels if f == feed and d < date]
        if not earlier:
            continue
        present = {(c, *meant(code, city)) for c, code, city in levels.get((feed, date), ())
                   if code is not None and city is not None}
        for (level, code, city), n in levels[feed, max(earlier)].items():
            if code is not None and city is not None and (level, *meant(code, city)) not in present:
                files = held[(feed, date, level, *meant(code, city))]
                expected.append((feed, date, max(earlier), level, code, city, n, min(files, default=None)))
    assert {r[-1] is None for r in expected} == {True, False}
    assert spark_rows(places.snapshot_losses(Ingest(t))) == rows_of(expected)
