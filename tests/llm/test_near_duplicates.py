"""Near-duplicate searches against comparisons of all pairs."""

import numpy as np
import pytest

from shelfline.llm import embedding_dedup, links, simhash_dedup


def groups(n, linked):
    """Smallest member of each row's group, by repeated passes over all links."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            m = min(low[i], low[j])
            changed |= low[i] != m or low[j] != m
            low[i] = low[j] = m
    return low


def test_connected_finds_the_smallest_member_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    got = {r.id: r.component for r in links.connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{k: 10 for k in range(11, 41)}, **{k: 100 for k in range(101, 140)}}
    assert links.connected(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance", [1, 3])
def test_tables_meet_all_codes_within_the_distance(distance):
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 2**63, 500, dtype=np.uint64) & np.uint64(0x00FFFFFFFFFFFFFF)
    masks = simhash_dedup.plan_tables(sample, 10**6, distance)
    for _ in range(2000):
        flips = sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
        assert any(flips & m == 0 for m in masks)


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(300)]
    texts = []
    for k in range(60):  # near copies made up for the test: one word of a long text changed
        base = list(rng.choice(words, 150))
        texts.append(" ".join(base))
        for _ in range(k % 4):
            base[int(rng.integers(150))] = "other"
            texts.append(" ".join(base))
    texts += [None, "", "  \n", "One", "one", "a b", "A  B", "é É", texts[0].upper()]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, code string, component_id int")
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    codes = [simhash_dedup.fingerprint(t) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    assert [got[k].component_id for k in range(len(texts))] == groups(len(texts), linked)
    assert [int(got[k].fingerprint, 16) for k in range(len(texts))] == codes
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_large_buckets_are_cut_into_blocks_without_losing_links(spark):
    codes = [(k, 1 << (k % 40), 1) for k in range(300)]
    rows = spark.createDataFrame(codes, "id long, code long, weight int")

    def prepare(frame):
        code = frame["code"].to_numpy()
        return lambda _, i, j: code[i] == code[j]

    out = links.bucket_links(rows, [0xFF << 56, 0xFF << 48], prepare, block_rows=20).collect()
    n = {}
    for r in out:
        n[r.a] = n.get(r.a, 0) + (r.n or 0)
    assert n == {k: sum(c == codes[k][1] for _, c, _ in codes) - 1 for k in range(300)}
    assert groups(300, [(r.a, r.b) for r in out if r.b is not None]) == [k % 40 for k in range(300)]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(80, 24))
    x = np.vstack([base, base[:60] + rng.normal(size=(60, 24)) * 0.15, base[:30], base[:10] * 3])
    label = np.r_[np.arange(80) % 3, np.arange(60) % 3, np.arange(30) % 3, np.arange(10) % 3]
    rows = [(k, [float(v) for v in x[k]], int(label[k])) for k in range(len(x))]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 24, 1), (n + 2, rows[0][1], None), (n + 3, [float("nan")] * 24, 1),
             (n + 4, [None, 1.0], 1), (n + 5, [], 0), (n + 6, [1.0, 2.0], 0), (n + 7, [float("inf"), 1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(frame).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (u @ u.T >= 0.93) & (label[:, None] == label[None])
    linked = [(i, j) for i in range(n) for j in range(i) if close[i, j]]
    found = sum(got[k].n_links for k in range(n))
    assert found <= 2 * len(linked) and found >= 0.95 * 2 * len(linked)
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(n, n + 8))
    wanted = groups(n, linked)
    assert np.mean([got[k].component_id == wanted[k] for k in range(n)]) > 0.95
    assert embedding_dedup.near_duplicates(frame.limit(0)).count() == 0


def test_simhash_tables_suit_the_number_of_rows():
    codes = np.random.default_rng(5).integers(0, 1 << 64, 4096, np.uint64)
    few, many = (simhash_dedup.plan_tables(codes, rows) for rows in (50_000, 10 ** 9))
    assert len(few) == 4 and len(many) > 4
    rng = np.random.default_rng(6)
    for masks in (few, many):  # codes three bits apart agree in some table
        for _ in range(300):
            flipped = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(not flipped & mask for mask in masks)
