from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm import graph, lattice, simhash


def smallest_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def fingerprint_by_hand(text, width: int) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(docs, clashing):
    found = {r.doc_id: r for r in simhash.simhash_groups(clashing).collect()}
    rows = docs.collect()
    prints = {r.doc_id: fingerprint_by_hand(r.text, 3) for r in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in found.items()} == smallest_reachable(prints, links)


def test_one_of_each_group_stays_whole(docs, no_docs):
    kept = simhash.one_of_each_group(docs.union(docs)).collect()
    ids = [r.doc_id for r in kept]
    assert len(ids) == len(set(ids)) and 60 in ids and not set(range(61, 90)) & set(ids)
    assert set(kept) <= set(docs.collect())
    assert simhash.one_of_each_group(no_docs).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 63), max_size=40), st.integers(0, 3))
def test_bk_tree_finds_what_is_near(bits, radius):
    values = {1 << a ^ 1 << b for a, b in zip(bits, bits[1:])} | {0}
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    assert set(tree.near(0, radius)) == {v for v in values if v.bit_count() <= radius}


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 100)] + [(5000, 5000)]
    found = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert len(roots) == 301 and len({roots[i] for i in range(201)}) == 1 and len({roots[1000 + i] for i in range(100)}) == 1
    assert roots[0] != roots[1000]


def test_decoded_points_are_the_nearest():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 8)) * 2
    found = lattice.decode_e8(x)
    assert (found.sum(axis=1) % 2 == 0).all() and (np.ptp(found % 1, axis=1) == 0).all()
    steps = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array([0.5 - (n >> i & 1) for i in range(8)]) for n in range(256) if n.bit_count() % 2 == 0]
    for step in steps + halves:
        assert (((x - found) ** 2).sum(1) <= ((x - found - step) ** 2).sum(1) + 1e-9).all()


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    near = [b + rng.normal(size=16) * 0.12 for b in base for _ in range(8)] + [base[0] + rng.normal(size=16) * 0.05 for _ in range(100)]
    rows = [(i, [float(np.float32(v)) for v in x]) for i, x in enumerate(near)]
    rows += [(900 + i, [float(np.float32(3 * v)) for v in near[0]]) for i in range(5)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, x) for i, x in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    unit = np.array([x for _, x in rows[:-7]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    ids = [i for i, _ in rows]
    expected = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked))])
    found = {r.vec_id: r for r in lattice.near_vectors(df).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert [found[i].n_links for i in ids] == [*(linked.sum(1) - 1), *[0] * 7]
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert lattice.near_vectors(df.limit(0)).count() == 0


def pairs_of_cosine(cosine: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    a, b = draw.normal(size=(2, n, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    return a, cosine * a + np.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1)[:, None]


def share_that_meets(a: np.ndarray, b: np.ndarray, fine: lattice.Fineness, tables: int) -> np.ndarray:
    """For each pair, in how many of the first tables it shares a cell."""
    met = np.zeros(len(a), dtype=int)
    for number in range(tables):
        ones, others = lattice.cells(a, number, fine), lattice.cells(b, number, fine)
        met += np.any([(x == y).all(axis=1) for x in ones for y in others], axis=0)
    return met


def test_larger_tables_compare_a_smaller_share_and_find_as_much():
    near, random_pairs, shares = pairs_of_cosine(0.9, 1500), pairs_of_cosine(0.0, 60_000), []
    for fine in lattice.FINENESS.values():
        assert (share_that_meets(*near, fine, fine.tables) > 0).mean() >= 0.94
        shares.append(share_that_meets(*random_pairs, fine, 3).mean() / 3 * fine.tables)
    assert shares[0] < 0.015 and all(b < a / 2 for a, b in zip(shares, shares[1:3])) and shares[3] < 1e-3


def test_planted_links_are_found_at_every_fineness(spark, monkeypatch):
    a, b = pairs_of_cosine(0.93, 300)
    rows = [(i, x.tolist()) for i, x in enumerate(np.concatenate([a, b]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4).cache()
    for fine in lattice.FINENESS.values():
        monkeypatch.setattr(lattice, "FINENESS", {float("inf"): fine})
        found = {r.vec_id: (r.n_links, r.component_id) for r in lattice.near_vectors(df).collect()}
        assert all(found[i] in ((1, i), (0, i)) for i in range(300))
        assert sum(found[300 + i] == (1, i) for i in range(300)) >= 285


def test_one_large_key_spreads_over_tasks(spark):
    df = spark.createDataFrame([(i, [1.0], 1, "k") for i in range(400)], "vec_id long, vector array<float>, copies int, key string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = lattice.in_blocks(df, "key", block=20).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 80  # of 210 lists


def test_large_keys_are_compared_in_blocks(spark):
    df = spark.createDataFrame([(i, [1.0], 1, "k") for i in range(50)], "vec_id long, vector array<float>, copies int, key string")
    lists = [[(m.vec_id, m.left) for m in r.members] for r in lattice.in_blocks(df, "key", block=10).select("members").collect()]
    met = {frozenset((a, b)) for x in lists for (a, s), (b, t) in combinations(x, 2) if s != t or all(left for _, left in x)}
    assert len(met) == 50 * 49 // 2 and max(map(len, lists)) < 50


@pytest.mark.parametrize("bits", [0, 1, 3])
def test_links_at_other_distances(spark, bits):
    values = [0, 1, 3, 7, 15, 1 << 62, -1]
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits).collect()
    near = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= bits]
    assert smallest_reachable(values, [(r.a, r.b) for r in found]) == smallest_reachable(values, near)
