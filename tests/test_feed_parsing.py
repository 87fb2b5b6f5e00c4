"""Feed parsing against a plain-Python reading of the same lines."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bonusgrid.sources.feed import DECIMAL_FIELDS, WHOLE_FIELDS, classified_lines, split_line
from bonusgrid.sources.tables import load_tables
from bonusgrid.plans.ingest import Ingest

MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "#N/A", "#N/A N/A", "#NA", "<NA>",
           "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


def toggle_split(line: str) -> list[str]:
    """Split on ';' outside double quotes, quote state toggling at each '"'."""
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == ";" and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def test_split_matches_toggle_rule(spark):
    # Made-up lines with quoting edge cases.
    lines = ['a;b;c', '"x;y";z', 'a;"say ""hi"";ok";b', ';;', '', 'a;"unterminated;b;c', 'q"x;y"z;w', '"";"";x']
    df = spark.createDataFrame([(s,) for s in lines], "t string")
    got = [list(r[0]) for r in df.select(split_line(F.col("t"))).collect()]
    assert got == [toggle_split(s) for s in lines]


def unquote(f: str) -> str:
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def test_line_fields_match_python_parse(spark, small):
    t = load_tables(spark, small)
    got = {(r.file_id, r.line_no): r for r in Ingest(t).line_fields.collect()}
    files = pq.read_table(os.path.join(small, "feed_files.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(small, "feed_lines.parquet")).to_pylist()
    positions = {}
    for f in files:
        if "/" in f["member"] or not f["member"].endswith(".csv"):
            continue
        head = f["header"].split(";")
        basis = "brutto" if "Gesamtkosten (brutto) in EUR pro Jahr" in head else "netto"
        rate = f"Arbeitspreis HT in ct/kWh ({basis})" if "Strom_" in f["member"] else f"Arbeitspreis in ct/kWh ({basis})"
        names = ["Verbrauchsstufe in kWh", "Postleitzahl", "Ort", "Anzahl Haushalte", "Platz", "Anbietername",
                 "Tarifname", f"Gesamtkosten ({basis}) in EUR pro Jahr", f"Grundpreis ({basis}) in EUR pro Jahr",
                 f"Verbrauchspreis ({basis}) in EUR pro Jahr", f"Neukundenbonus in EUR ({basis})",
                 f"Sofortbonus in EUR ({basis})", rate, "Exportdatum"]
        if all(n in head for n in names):
            positions[f["file_id"]] = ([head.index(n) for n in names], len(head))
    expected = {}
    for line in lines:
        if line["file_id"] not in positions or line["text"] == "":
            continue
        pos, width = positions[line["file_id"]]
        fields = toggle_split(line["text"])
        if len(fields) != width:
            continue
        toks = [unquote(fields[p]) for p in pos]
        toks = [None if t in MISSING else t for t in toks]
        try:
            ints = [int(toks[i]) for i in (0, 3, 4)]
            nums = []
            for i in range(7, 13):
                if toks[i] is None:
                    nums.append(None)
                else:
                    assert all(c.isdigit() or c in ",+-" for c in toks[i]) and toks[i].count(",") <= 1
                    nums.append(float(toks[i].replace(",", ".")))
        except (TypeError, ValueError, AssertionError):
            continue
        expected[(line["file_id"], line["line_no"])] = (ints, nums, toks[1], toks[2], toks[5], toks[6], toks[13])
    assert set(got) == set(expected)
    for key, (ints, nums, zip_, city, provider, tariff, date) in expected.items():
        r = got[key]
        assert [r.consumption, r.households, r.rank] == ints
        assert [r.priceSumNet, r.basicRate, r.kwhSum, r.NCbonus, r.Ibonus, r.kwhRate] == nums
        assert (r.zip, r.city, r.provider, r.tariffName, r.date) == (zip_, city, provider, tariff, date)


def test_each_number_is_matched_once(spark, small):
    setting = "spark.sql.debug.maxToStringFields"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, 1000)
    ingest = Ingest(load_tables(spark, small))
    lines = classified_lines(ingest.tables.feed_lines, ingest.binding)
    plan = lines.where("reason IS NULL")._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.set(setting, usual)
    assert plan.count("RLIKE") == len(WHOLE_FIELDS + DECIMAL_FIELDS)


def test_snapshot_keys_unique_and_rejects_excluded(spark, small):
    ing = Ingest(load_tables(spark, small))
    snaps = ing.snapshots
    dup = snaps.groupBy("feed", "snapshot_date", "consumption", "zip", "city", "rank").count().where("count > 1")
    assert dup.count() == 0
    rejected = ing.rejects.select("file_id").distinct()
    kept = ing.accepted_lines.join(rejected, "file_id", "left_semi")
    assert kept.count() == 0
