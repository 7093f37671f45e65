"""Linked embeddings against a comparison of all vectors with each other."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm import vector_dedup
from salesmart.llm.vector_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    units = {}
    for i, vector, label in rows:
        values = np.array([np.nan if v is None else v for v in vector or []], np.float32).astype(float)
        if label is not None and len(values) and np.isfinite(values).all() and values.any():
            units.setdefault((label, len(values)), []).append((i, values / np.linalg.norm(values)))
    found = {i: (0, i) for i, *_ in rows}
    for own in units.values():
        ids, vectors = np.array([i for i, _ in own]), np.stack([v for _, v in own])
        near = vectors @ vectors.T >= 0.93
        root = ids.copy()
        while True:
            low = np.where(near, root, ids.max()).min(axis=1)
            if (low == root).all():
                break
            root = low
        found.update(zip(ids.tolist(), zip((near.sum(axis=1) - 1).tolist(), root.tolist(), strict=True), strict=True))
    return found


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Made up: lone vectors, pairs, chains, copies, and a dense group with a third of all vectors."""
    rng = np.random.default_rng(4)

    def near(vector: np.ndarray, noise: float) -> np.ndarray:
        other = rng.normal(size=len(vector))
        return vector / np.linalg.norm(vector) + noise * other / np.linalg.norm(other)

    found = [rng.normal(size=16) for _ in range(600)]
    found += [near(v, 0.38) for v in found[:200]]
    found += [near(found[-1], 0.15) for _ in range(60)]
    for _ in range(40):
        found.append(near(found[-1], 0.3))
    found += [found[7] * 3, found[7], found[7], found[8]]
    found += [near(found[300], 0.12) for _ in range(500)]
    rows = [(int(i), v.tolist(), int(i) % 2 if n < 700 else 1) for n, (i, v) in enumerate(zip(rng.permutation(len(found)), found, strict=True))]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0], [1e30] * 16, [1e-30] * 16]
    return rows + [(5000 + i, v, 0) for i, v in enumerate(odd)] + [(6000, found[7].tolist(), None), (6001, None, None)]


@pytest.mark.parametrize(("shard", "part"), [(2000, 4000), (150, 100)])
def test_links_and_groups(spark, monkeypatch, vectors, shard, part):
    """Also with shards and parts far smaller than the dense group."""
    monkeypatch.setattr(vector_dedup, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vector_dedup, "PART_VECTORS", part)
    true = expected(vectors)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(spark.createDataFrame(vectors, SCHEMA).repartition(3)).collect()}
    assert found.keys() == true.keys()
    assert all(found[i][0] <= true[i][0] for i in true)  # no link below the limit, none counted twice
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in true.values())
    assert np.mean([found[i] == true[i] for i in true]) > 0.95


def test_repeated_ids_and_no_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [0.0, 1.0], 1), (2, None, 1)]
    found = sorted(map(tuple, similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == [(1, 0, 1), (1, 1, 1), (2, 0, 2), (2, 1, 1)]
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
