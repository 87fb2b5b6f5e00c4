import random


from bonusgrid.operators import asof_forward, close_bands, keep_first, unique_place


def brute_asof(left, right):
    out = []
    for lid, by, x in left:
        cands = [r for r in right if r[0] == by and r[1] is not None and r[1] >= x]
        if not cands:
            out.append((lid, None))
            continue
        end = min(c[1] for c in cands)
        first = sorted([c for c in cands if c[1] == end], key=lambda c: (c[2] is not None, c[2]))[0]
        out.append((lid, first[2]))
    return sorted(out, key=repr)


def test_asof_forward_matches_brute_force(spark):
    rng = random.Random(7)
    left = [(i, rng.choice(["A", "B", None]), rng.randrange(0, 120)) for i in range(300)]
    right = [(rng.choice(["A", "B", None]), rng.choice([10, 20, 50, 50, 100, None]), rng.choice([1.0, 2.0, None]))
             for _ in range(25)]
    ldf = spark.createDataFrame(left, "lid int, by string, x int")
    rdf = spark.createDataFrame(right, "by string, end int, payload double")
    got = asof_forward(ldf, rdf, left_on="x", right_on="end", by=[("by", "by")], right_order=["payload"],
                       keep=["payload"]).select("lid", "payload").collect()
    assert sorted(((r.lid, r.payload) for r in got), key=repr) == brute_asof(left, right)
    assert len(got) == len(left)


def test_asof_forward_without_keys(spark):
    ldf = spark.createDataFrame([(1, 5), (2, 25), (3, 200)], "lid int, x int")
    rdf = spark.createDataFrame([(10, "a"), (30, "b"), (30, "c")], "end int, v string")
    got = asof_forward(ldf, rdf, left_on="x", right_on="end", right_order=["v"], keep=["v"]).collect()
    assert sorted((r.lid, r.v) for r in got) == [(1, "a"), (2, "b"), (3, None)]


def test_keep_first_by_order_with_null_keys_and_copies(spark):
    rows = [(k, k2, order, row, f"v{row}") for row, (k, k2, order) in enumerate(
        [(1, "a", 5), (1, "a", 2), (1, "a", 2), (None, "a", 9), (None, "a", 1), (2, None, 3), (3, "b", (1 << 49) + 1), (3, "b", 1 << 49)])]
    df = spark.createDataFrame(rows, "k long, k2 string, order long, row long, v string")
    got = keep_first(df, ["k", "k2"], unique_place(df.order, df.row))
    first = {}
    for r in sorted(rows, key=lambda r: r[2:4]):
        first.setdefault(r[:2], r)
    assert got.columns == df.columns and sorted(map(tuple, got.collect()), key=repr) == sorted(first.values(), key=repr)


def test_close_bands_bridges_and_ties(spark):
    df = spark.createDataFrame(
        [("p", 1000, 9999, 1.0), ("p", 3000, 9999, 2.0), ("p", 3000, 9999, 3.0), ("q", 500, 800, 0.0)],
        "pid string, start long, stop long, nc double")
    got = close_bands(df, ["pid"], "start", "stop", tie_order=["nc"]).orderBy("pid", "start", "nc").collect()
    assert [(r.pid, r.start, r.stop) for r in got] == [
        ("p", 1000, 2999), ("p", 3000, 2999), ("p", 3000, 9999), ("q", 500, 800)]
