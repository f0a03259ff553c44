import math

import numpy as np

from strata.llm import queries, vector_search
from tests.llm.conftest import EMBEDDINGS, components

ODD = [(900, None, 0), (901, [], 0), (902, [0.0] * 8, 0), (903, [1.0, float("nan")] + [0.0] * 6, 0), (904, [1.0, None] + [0.0] * 6, 0), (905, [float("inf")] + [0.0] * 7, 0)]


def _vectors(seed, n=300, copies=60):
    """Random vectors, then exact, scaled and near copies of a few of them."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, 8)).astype(np.float32)
    picks = base[rng.integers(0, 5, copies)]
    more = [picks[i] * (1 + i % 2) + (i % 3 == 0) * rng.normal(scale=0.1, size=8) for i in range(copies)]
    return [(i, [float(np.float32(x)) for x in v], 0) for i, v in enumerate([*base, *more])]


def test_nearest_embeddings_match_brute_force(spark, tables, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    rows = _vectors(1)
    found = queries.nearest_embeddings(spark, tables(embeddings=(rows + ODD, EMBEDDINGS))).collect()
    steps = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows} | {901: [], 902: [0] * 8}
    want = set()
    for q in (i for i in steps if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(steps[q], v)), i) for i, v in steps.items() if i != q)
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:20])}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found} == want and len(found) == len(want)


def test_few_or_no_vectors(spark, tables):
    folder = tables(embeddings=([(0, [1.0, 2.0], 0), (1, [1.0], 0)], EMBEDDINGS))
    assert [(r.query_id, r.vec_id, r.score) for r in queries.nearest_embeddings(spark, folder).collect()] == [(0, 1, 4096)]


def test_no_vectors(spark, tables):
    folder = tables(embeddings=([], EMBEDDINGS))
    assert queries.nearest_embeddings(spark, folder).count() == 0
    assert queries.near_duplicate_embeddings(spark, folder).count() == 0


def test_near_duplicate_embeddings_match_brute_force(spark, tables, monkeypatch):
    from strata.llm import embedding_dedup

    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 50)
    rows = _vectors(2)
    found = queries.near_duplicate_embeddings(spark, tables(embeddings=(rows + ODD + rows[:3], EMBEDDINGS))).collect()
    x = np.array([v for _, v, _ in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    root = components([i for i, *_ in rows + ODD], zip(*np.nonzero(near)))
    want = {(i, int(near[i].sum()) - 1 if i < 900 else 0, root[i], root[i] == i) for i, *_ in rows + ODD}
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert max(r.n_links for r in found) > 5
