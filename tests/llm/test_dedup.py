import hashlib
import re
from collections import defaultdict

import duckdb

from bonusgrid.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, sorted_runs
from bonusgrid.llm.line_dedup import deduplicate_lines


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_of_odd_rows(documents, odd_rows):
    rows = exact_duplicates(documents(odd_rows)).collect()
    held = defaultdict(list)
    for doc_id, text in odd_rows:
        held[digest(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""))].append(doc_id)
    assert len(rows) == len(odd_rows)
    for r in rows:
        ids = held[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min((i for i in ids if i is not None), default=None), len(ids))
        assert r.doc_id in ids
    kept = [r for r in rows if r.kept]
    assert len(kept) == len(held) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_duplicates(documents([])).count() == 0


def test_exact_duplicates_match_sql(spark, small):
    source = f"{small}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{source}')")
    expected = con.execute(EXACT_DUPLICATES_SQL).fetchall()
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    found = exact_duplicates(spark.read.parquet(source)).select(*columns).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_copies_are_neighbours_and_large_groups_are_spread(documents):
    # Made-up texts: a third of all rows hold one text, forty more have a copy each.
    rows = [(i, "a text that fills ranges" if i % 3 == 0 else f"text {i % 40}") for i in range(300, 0, -1)]
    rows += [(1000 + i, f"pair {i % 200}") for i in range(400)]
    runs = sorted_runs(documents(rows)).where("place = 1").collect()
    large = [r for r in runs if r.spread]
    assert len({r.text_sha256 for r in runs if not r.spread}) == len(runs) - len(large)
    assert {r.text_sha256 for r in large} <= {digest("a text that fills ranges")}
    hot = documents([(i, "one text") for i in range(500)] + [(500 + i, f"other {i}") for i in range(500)])
    assert sum(r.spread for r in sorted_runs(hot).where("place = 1").collect()) == 2
    found = exact_duplicates(hot).where("group_size > 1").collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(0, 500)} and [r.doc_id for r in found if r.kept] == [0]


def drop_lines(rows, min_length, min_documents):
    """The same by plain loops."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(key(x)) < min_length
                or len(holders[key(x)]) < min_documents or min(holders[key(x)]) == doc_id]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_repeated_lines(documents, odd_rows):
    # Made-up lines that recur with other case and white space, within and across documents.
    rows = odd_rows + [
        (20, "A shared footer line\nown text of twenty\nA shared footer line"), (21, "a SHARED footer line \nshort\n"),
        (22, "\ta shared footer line\r\nshort\nÉtait une fois"), (23, "était une fois\nÉtait une fois\nshort"),
        (22, "another version of 22\na shared footer line"), (None, "a shared footer line"), (24, "a shared footer line")]
    for limits in ((10, 2), (10, 4), (1, 2)):
        found = deduplicate_lines(documents(rows), *limits).select("document.doc_id", "text", "n_lines", "n_dropped")
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(drop_lines(rows, *limits), key=repr)
    assert deduplicate_lines(documents([])).count() == 0


def test_native_plans(documents, odd_rows):
    for df in (deduplicate_lines(documents(odd_rows)), sorted_runs(documents(odd_rows)), exact_duplicates(documents(odd_rows))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_texts_move_once_by_range(documents, odd_rows):
    plan = sorted_runs(documents(odd_rows))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and len(re.findall("(?<!Broadcast)Exchange (?!hashpartitioning.hash)", plan)) == 1
    assert re.search(r"Window.*\n.*Sort.*\n.*Project.*\n.*Exchange rangepartitioning", plan)
