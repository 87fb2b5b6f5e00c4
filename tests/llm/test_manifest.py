from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bonusgrid.llm.manifest import verified_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, at, fanout):
    """The root above ``nodes`` and the siblings met from position ``at`` on, by the definition."""
    beside = []
    while len(nodes) > 1:
        first = at // fanout * fanout
        beside += [n for k, n in enumerate(nodes[first: first + fanout], first) if k != at]
        nodes, at = [digest(*nodes[k: k + fanout]) for k in range(0, len(nodes), fanout)], at // fanout
    return nodes[0], beside


def by_definition(rows, fanout):
    """Rows are (doc_id, lang, text, size); every third doc_id arrived with another size."""
    changed = lambda r: (*r[:3], r[3] + 1 if r[3] is not None and r[0] is not None and r[0] % 3 == 0 else r[3])
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    trees = {lang: sorted((r for r in rows if r[1] == lang), key=order) for lang in {r[1] for r in rows}}
    langs = sorted(trees, key=lambda v: (v is not None, (v or "").encode()))
    subroots = [climb([leaf(r) for r in trees[v]], 0, fanout)[0] for v in langs]
    for n, lang in enumerate(langs):
        leaves = [leaf(r) for r in trees[lang]]
        for k, r in enumerate(trees[lang]):
            root, upper = climb(subroots, n, fanout)
            received = leaves[:k] + [leaf(changed(r))] + leaves[k + 1:]
            folded = climb(subroots[:n] + [climb(received, 0, fanout)[0]] + subroots[n + 1:], 0, fanout)[0]
            yield (r[0], leaves[k], subroots[n], root, digest(*climb(leaves, k, fanout)[1], *upper), folded, folded == root)


@pytest.mark.parametrize("fanout,block_levels", [(2, 12), (2, 2), (3, 1)])
def test_proofs_follow_the_definition(spark, fanout, block_levels):
    # Made-up rows: a large group, single ones, nulls in every column and repeated rows.
    rows = [(k, "en", f"text {k}", k) for k in range(53)] + [(60 + k, v, "é\n", None) for k, v in enumerate(["de", "fr", None, "", "zz", "é"])]
    rows += [(70, None, None, 5), (None, "en", None, None), (None, "en", "x", 2), (3, "en", "text 3", 3), (3, "en", "other", 3)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, size long, position int")
    size = F.when(F.col("doc_id") % 3 == 0, F.col("size") + 1).otherwise(F.col("size"))
    found = verified_rows(table, ["doc_id", "lang", "text", "size"], "lang", "doc_id", {"size": size}, fanout, block_levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(by_definition(rows, fanout), key=repr)


def test_one_row_and_no_rows(spark):
    table = spark.createDataFrame([(1, "en")], "doc_id long, lang string")
    row = verified_rows(table, ["doc_id", "lang"], "lang", "doc_id").first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((1, "en")) and row.verified
    assert verified_rows(table.limit(0), ["doc_id", "lang"], "lang", "doc_id").count() == 0
