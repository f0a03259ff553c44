import hashlib
import math
from collections import Counter

import numpy as np

from strata.llm import queries, vector_codes
from tests.llm.conftest import EMBEDDINGS


def _rows(n, seed):
    """Vectors in clusters, some of them equal, with labels of which one is common."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, 32))
    vectors = (centres[rng.integers(0, 9, n)] + rng.normal(scale=0.2, size=(n, 32))).astype(np.float32)
    vectors[3::7] = vectors[3]
    return [(int(i), [float(x) for x in v], [1, 1, 1, None, 2][i % 5]) for i, v in zip(rng.permutation(n) * 3, vectors)]


def _codes(rows, entries=64):
    """Codes by comparing every part with every entry, in whole numbers."""
    rows = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows)
    width = len(rows[0][1]) // 16
    cut = lambda v: [v[at : at + width] for at in range(0, len(v), width)]
    books = [[list(cut(v)[p]) for _, v, _ in rows[:entries]] for p in range(16)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(2):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in rows:
                groups.setdefault(nearest(cut(v)[p], book)[1], []).append(cut(v)[p])
            for k, own in groups.items():
                book[k] = [sum(x) // len(own) for x in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = {i: [nearest(part, book) for part, book in zip(cut(v), books)] for i, v, _ in rows}
    errors, by_label = {i: sum(d for d, _ in f) for i, f in found.items()}, Counter()
    for i, _, label in rows:
        by_label[label] += errors[i]
    return {(i, "".join(f"{k:02x}" for _, k in found[i]), errors[i], by_label[label], digest) for i, _, label in rows}


def test_codes_match_brute_force(spark, tables):
    rows = _rows(300, 1)
    odd = [(9001, None, 1), (9002, [1.0, float("nan")] + [0.0] * 30, 1), (9003, [None] + [0.0] * 31, None), (9004, [float("-inf")] + [0.0] * 31, 2)]
    found = queries.embedding_codes(spark, tables(embeddings=(rows + odd, EMBEDDINGS))).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == _codes(rows)


def test_fewer_vectors_than_entries(spark, tables):
    rows = _rows(5, 2)
    found = queries.embedding_codes(spark, tables(embeddings=(rows, EMBEDDINGS))).collect()
    assert {tuple(r) for r in found} == _codes(rows)


def test_no_vectors_and_vast_components(spark, tables, tmp_path):
    assert queries.embedding_codes(spark, tables(embeddings=([(1, None, 1)], EMBEDDINGS))).count() == 0
    rows = [(i, [3e38 * (-1) ** i, 1.0, float(i)], 0) for i in range(70)] + [(70, [], 0)]
    codes, books = vector_codes.encode_vectors(spark.createDataFrame(rows, "id long, vector array<float>, label int"))
    assert codes.count() == 71 and books.shape == (16, 64, 1)


def test_bounds_spare_comparisons():
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * rng.normal(size=(2000, 4, 4)))
    history = [np.floor(256 * rng.normal(size=(4, 16, 4)))]
    bounds = vector_codes.Bounds.unknown(2000, 4)
    assert bounds.update(vectors, history)[1] == 8000
    away = np.floor(rng.normal(scale=60, size=history[0].shape))
    for moved in (away, away * 0, away / 60):  # out, then back: the bounds of the first round hold again
        history.append(np.floor(history[0] + moved))
        distances, compared = bounds.update(vectors, history)
        every = ((vectors[:, :, None] - history[-1]) ** 2).sum(axis=3)
        assert (bounds.own == every.argmin(axis=2)).all() and (distances == every.min(axis=2)).all()
        assert compared < 8000
    assert compared < 1500
