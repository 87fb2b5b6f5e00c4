import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from bonusgrid.llm.components import component_roots
from bonusgrid.llm.simhash import (bucket_links, covering_masks, fingerprint_links, keep_one_per_group,
                                   near_duplicates, simhash)


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, linked):
    """Smallest reachable value by plain search."""
    names = {}
    for value in sorted(values):
        if value in names:
            continue
        queue = [value]
        names[value] = value
        while queue:
            near = [v for v in values if v not in names and linked(queue[-1], v)]
            queue.pop()
            names.update(dict.fromkeys(near, value))
            queue += near
    return names


def near(a, b):
    return ((a ^ b) & (2**64 - 1)).bit_count() <= 3


def test_whole_texts_are_hashed(odd_rows):
    for _, text in odd_rows:
        assert simhash((text or "").encode(), 3) == plain_simhash(text)


def test_every_pair_within_the_radius_shares_a_mask():
    draw = random.Random(1)
    for radius in (1, 2, 3):
        masks = covering_masks(radius)
        for _ in range(3000):
            flips = sum(1 << b for b in draw.sample(range(64), radius))
            assert any(not flips & mask for mask in masks)


@pytest.fixture(scope="module")
def clustered():
    """Distinct fingerprints in chains of small steps, around a few centres and alone."""
    draw = random.Random(5)
    values = set()
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(25):
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                value ^= 1 << bit
            values.add(value - 2**64 if value >> 63 else value)
    return sorted(values)


@pytest.mark.parametrize("limit", [1 << 15, 2])
def test_links_connect_what_is_near(spark, clustered, limit):
    """Also where buckets are too large to gather (limit 2)."""
    links = fingerprint_links(spark.createDataFrame([(v,) for v in clustered], "simhash long"), 3, limit)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    expected, found = groups(clustered, near), defaultdict(set)
    for value in clustered:
        found[roots.get(value, value)].add(value)
    assert sorted(map(min, found.values())) == sorted(set(expected.values()))
    assert all(len({expected[v] for v in members}) == 1 for members in found.values())


def test_bucket_links_are_a_forest():
    values = np.array([0, 1, 3, 7, 3 << 40, (3 << 40) + 1, 0b111111 << 50], np.int64)
    links = list(bucket_links(values, 1))
    assert sorted(links) == [(1, 0), (3, 0), (7, 0), ((3 << 40) + 1, 3 << 40)]


def test_components_of_chain_star_and_nothing(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    edges = spark.createDataFrame(chain + star + [(5, 5), (None, 3), (7, 6)], "a long, b long")
    roots = {r.node: r.root for r in component_roots(edges).collect()}
    assert len(roots) == 400 and len({roots[i] for i in range(1, 201)}) == 1
    assert len({roots[i] for i in range(1000, 1200)}) == 1 and len(set(roots.values())) == 2
    assert component_roots(edges.where("a < 0")).count() == 0


def test_odd_documents(documents, odd_rows):
    rows = near_duplicates(documents(odd_rows)).collect()
    prints = [(i, plain_simhash(t)) for i, t in odd_rows]
    names = groups({p for _, p in prints}, near)
    smallest = {n: min((i for i, p in prints if names[p] == n and i is not None), default=None) for n in names.values()}
    assert sorted(((r.doc_id, r.simhash % 2**64, r.component_id) for r in rows), key=repr) == sorted(
        ((i, p, smallest[names[p]]) for i, p in prints), key=repr)


def test_one_stays(documents, odd_rows):
    kept = keep_one_per_group(documents(odd_rows))
    assert kept.columns == documents([]).columns
    ids = [r.doc_id for r in kept.collect()]
    assert 8 in ids and 9 not in ids and 10 not in ids and 1 in ids and 2 not in ids
    assert keep_one_per_group(documents([])).count() == 0
