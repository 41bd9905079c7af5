"""Near-duplicate operators against comparisons of all pairs."""

import numpy as np
import pandas as pd
import pytest
import xxhash

from enrichloop.llm import components, simhash, tiles, vectors


def groups(links, n):
    """Smallest node reachable from each, by repeated passes over the links."""
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(0)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(150, 150)]
    links += [tuple(map(int, rng.integers(200, 260, 2))) for _ in range(40)]
    want = groups(links, 260)
    got = components.connected_components(spark.createDataFrame([*links, (None, 3), (100, 101)], "a long, b long")).toPandas()
    assert set(got.node) == {x for a, b in links if a != b for x in (a, b)}
    assert got.groupby("root").node.agg(frozenset).nunique() == len({want[n] for n in got.node})
    assert all(len({want[n] for n in part}) == 1 for _, part in got.groupby("root").node)


def test_components_of_nothing(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split(" ")
    words = [w for part in words for w in part.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0c", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


TEXTS = [None, "", " \n\t", "one", "One", "a b", "A b c d", "É é x y", "w " * 9000, "the same words again " * 5, "the same words again " * 6]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def near_texts(seed=1):
    rng = np.random.default_rng(seed)
    for _ in range(25):
        words = [f"w{i}" for i in rng.integers(0, 4000, 300)]
        for _ in range(6):
            yield " ".join(words)
            words[int(rng.integers(300))] = "changed"


def test_documents_group_as_in_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)  # several blocks in one tile
    texts = [*TEXTS, *near_texts(), *["copy of a copy"] * 40]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    prints = [simhash.fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    got = simhash.near_duplicates(rows).toPandas().sort_values("doc_id")
    assert got.component_id.tolist() == groups(links, len(texts))
    assert got.fingerprint.tolist() == [f"{p:016x}" for p in prints]
    kept = simhash.drop_near_duplicates(rows.union(rows)).toPandas()
    assert sorted(kept.doc_id) == sorted(set(got.component_id)) and list(kept) == ["doc_id", "text", "fp"]


def test_no_documents_no_groups(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0


def test_half_space_holds_one_of_each_opposite_pair():
    steps = [tuple(s) for s in tiles.half_space(4, 2, 2)]
    assert len(steps) == 21 and not {tuple(-x for x in s) for s in steps if any(s)} & set(steps)


def test_vectors_group_as_in_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 64))
    x = np.vstack([centres, *[centres[:30] + rng.standard_normal((30, 64)) * s for s in (0.02, 0.08, 0.14, 0.2, 0.3)], centres[:5] * 3, centres[:9]])
    x = np.vstack([x, centres[0] + rng.standard_normal((80, 64)) * 0.05])
    labels = [int(i % 2) for i in range(len(x))]
    rows = [(i, v.tolist(), l, "x") for i, (v, l) in enumerate(zip(x, labels))]
    n = len(rows)
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [1.0] * 63]
    rows += [(n + i, v, 0, "x") for i, v in enumerate(odd)] + [(n + len(odd) + i, x[0].tolist(), None, "x") for i in range(2)]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string"))
    got = got.toPandas().sort_values("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(len(x), dtype=bool)
    assert len(got) == len(rows) and (got.n_links[:n].to_numpy() <= close.sum(1)).all()
    assert got.n_links.sum() >= 0.99 * close.sum() > 1000
    assert got.n_links[n:].sum() == 0 and got.kept[n:].all()
    want = pd.Series(groups(np.argwhere(close).tolist(), n))
    assert (got.component_id[:n].to_numpy() == want.to_numpy()).mean() > 0.98
    assert (got.kept == (got.component_id == got.vec_id)).all()


def test_calibrated_count_keeps_pairs_at_the_bound():
    rng = np.random.default_rng(3)
    hits = (np.abs(rng.standard_normal((200_000, 16))) <= 2.5).sum(1)
    assert (hits < vectors.calibrated_count(16, 2.5, 1e-3)).mean() <= 1.5e-3
