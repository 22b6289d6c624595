"""Near duplicates of texts and vectors, and components, against brute-force versions."""

from __future__ import annotations

import random

import numpy as np

from ratehouse.llm.components import connected_components
from ratehouse.llm.near_texts import near_duplicate_classes
from ratehouse.llm.near_vectors import _cells, _fewest_rows, near_vector_links


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = _components({n for a, b in links for n in (a, b)}, links)
    assert dict(map(tuple, rows)) == expected and len(rows) == len(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _sets(texts):
    out = []
    for text in texts:
        words = (text or "").lower().split()
        out.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return out


def test_texts_equal_brute_force(spark, documents):
    """Made-up documents: edited copies of some texts, exact copies, a shared passage, and odd ones."""
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(60)]
    texts = [None, "", " ", "a", "A", "a b", "f g h i j", "F g h i j", "a b c d e f"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([20, 90, 400]))]
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, len(base) // 40])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(90)] + passage + [word() for _ in range(40)]) for _ in range(60)]
    sets = _sets(texts)
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    rows = near_duplicate_classes(documents(texts).repartition(5)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == _components(range(len(texts)), links)
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert near_duplicate_classes(documents([])).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = np.repeat(centres, 60, axis=0) + rng.normal(scale=0.05, size=(2400, 16))
    vectors[50:90] = vectors[50]
    labels = rng.integers(0, 2, 2400)
    rows = [(i, [float(np.float32(x)) for x in v], int(n)) for i, (v, n) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(9000 + i, v, 1) for i, v in enumerate(odd)] + [(9100, rows[50][1], None)]
    got = near_vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    unit = np.array([r[1] for r in rows[:2400]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    roots = _components([r[0] for r in rows], zip(*map(np.ndarray.tolist, np.nonzero(linked))))
    assert {r["vec_id"]: r["n_links"] for r in got} == {r[0]: int(linked[i].sum()) if i < 2400 else 0 for i, r in enumerate(rows)}
    assert {r["vec_id"]: r["component_id"] for r in got} == roots


def test_vectors_without_clusters_are_not_copied_to_many_cells():
    """Rows dealt out for each vector: with every drawn pivot there would be far more."""
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    spread, drawn = unit(rng.normal(size=(500, 64))), unit(rng.normal(size=(500, 64)))
    assert len(_cells(spread, _fewest_rows(drawn, 120_000, 0.2), 0.2)[0]) < 2 * len(spread)
    assert len(_cells(spread, drawn, 0.2)[0]) > 20 * len(spread)
    clustered = unit(np.repeat(rng.normal(size=(50, 64)), 10, axis=0) + rng.normal(scale=0.01, size=(500, 64)))
    assert len(_fewest_rows(clustered, 1_000_000, 0.2)) > 16
