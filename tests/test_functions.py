import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from bonusgrid.functions import feeds, rounding, text


def one(spark, expr, schema="x double, s double"):
    return spark.createDataFrame([(1.0, 1.0)], schema).select(expr.alias("v")).collect()[0]["v"]


def test_step_rounding_in_double_order(spark):
    df = spark.createDataFrame(
        [(0.3, 0.1), (12.0, 5.0), (12.0, 0.0), (12.0, None), (None, 5.0), (-7.0, 5.0), (0.7, 0.1)], "x double, s double")
    got = df.select(rounding.round_up(F.col("x"), F.col("s")).alias("u"),
                    rounding.round_down(F.col("x"), F.col("s")).alias("d")).collect()
    import math

    pairs = [(0.3, 0.1), (12.0, 5.0), (12.0, 0.0), (12.0, None), (None, 5.0), (-7.0, 5.0), (0.7, 0.1)]
    expected = [
        (None, None) if x is None or not s else (math.ceil(x / s) * s, math.floor(x / s) * s) for x, s in pairs
    ]
    assert [(r.u, r.d) for r in got] == expected


def test_row_min_max_skip_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (3.0, 2.0)], "a double, b double")
    got = df.select(rounding.row_min(F.col("a"), F.col("b")).alias("lo"),
                    rounding.row_max(F.col("a"), F.col("b")).alias("hi")).collect()
    assert [(r.lo, r.hi) for r in got] == [(1.0, 1.0), (None, None), (2.0, 3.0)]


def test_feed_tags(spark):
    names = ["Strom_Privat.zip", "Strom_Gewerbe.zip", "Strom_Heiz.zip", "Gas_Privat.zip", "Gas_Sonder.zip",
             "strom_privat.zip"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(feeds.feed_type(F.col("n")), feeds.target_group(F.col("n")), feeds.prices_net(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [
        ("Strom", "Privat", False), ("Strom", "Gewerbe", True), ("Strom", "Heiz", False), ("Gas", "Privat", False),
        ("Gas", None, None), ("Gas", None, None),
    ]


def test_business_date_uses_berlin_clock(spark):
    stamps = [dt.datetime(2026, 11, 2, 22, 59), dt.datetime(2026, 11, 2, 23, 30), dt.datetime(2026, 7, 1, 22, 30)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
    got = [r[0] for r in df.select(feeds.business_date(F.col("t"))).collect()]
    assert got == [dt.date(2026, 11, 2), dt.date(2026, 11, 3), dt.date(2026, 7, 2)]


def test_export_date_normalisation(spark):
    raw = ["02.11.2026", "2.1.2026", "31.11.2026", "02.11.26", " 02.11.2026", "1.2.2019", None, "NA"]
    df = spark.createDataFrame([(r,) for r in raw], "r string")
    got = [r[0] for r in df.select(feeds.normalize_export_date(F.col("r"))).collect()]
    assert got == ["20261102", "20260102", None, None, None, "20190201", None, None]


def test_decimal_comma_is_shortest_and_positional(spark):
    values = [60.0, 0.2531, 1e7, 1e-7, 2e23, 0.1 + 0.2, -3.5, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(text.decimal_comma(F.col("x"))).collect()]
    assert got == ["60,0", "0,2531", "10000000,0", "0,0000001", "200000000000000000000000,0",
                   "0,30000000000000004", "-3,5", None]


def test_decimal_comma_of_any_double(spark):
    draw = np.random.default_rng(1)
    bits = draw.integers(0, 1 << 63, 4000, np.int64).view(np.float64)
    values = [*bits[np.isfinite(bits) & (np.abs(bits) > 1e-300)].tolist(), *np.round(draw.normal(0, 500, 2000), 4).tolist(),
              *(draw.normal(0, 1, 2000) * 10.0 ** draw.integers(-9, 20, 2000)).tolist(), 0.0, 0.001, 9999999.999, 123456789012345680.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(text.decimal_comma(F.col("x"))).collect()]
    for value, shown in zip(values, got):
        # Of several texts with the fewest digits any may be chosen.
        assert float(shown.replace(",", ".")) == value
        assert len(shown) == len(np.format_float_positional(value, unique=True, trim="0"))
    plan = df.select(text.decimal_comma(F.col("x")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_outside_cp1252(spark):
    # Made-up cell values for the test.
    cells = ["Öko €-Spar", "plain", "Grün\u0081", "Łódź", "emoji \U0001F600", "Ÿ‰"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(text.outside_cp1252(F.col("c"))).collect()]
    expected = []
    for c in cells:
        try:
            c.encode("cp1252")
            expected.append(False)
        except UnicodeEncodeError:
            expected.append(True)
    assert got == expected


def test_csv_field_quoting(spark):
    cells = ["a;b", 'say "hi"', "plain ", None, "line\nbreak"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(text.csv_field(F.col("c"))).collect()]
    assert got == ['"a;b"', '"say ""hi"""', "plain ", "", '"line\nbreak"']
