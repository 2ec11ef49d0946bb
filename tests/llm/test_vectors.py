"""Links between embeddings equal those from comparing all pairs."""

import math

import numpy as np

from reelcart.llm import vectors
from reelcart.llm.tables import read_texts


def expected(rows, cosine=0.9):
    good = {i: np.array(v, dtype=np.float64) for i, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    size = max(map(len, good.values()), default=0)
    unit = np.array([np.pad(v, (0, size - len(v))) / np.linalg.norm(v) for v in good.values()]).reshape(len(good), size)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    ids = np.array(list(good))
    least = ids.copy()
    while True:
        lower = np.minimum(least, np.where(near, least, ids.max(initial=0)).min(axis=1, initial=ids.max(initial=0)))
        if (lower == least).all():
            break
        least = lower
    out = {i: (0, i) for i, _ in rows}
    return out | {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), least)}


def result(frame):
    rows = frame.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


def test_tables(spark, tables):
    rows = [(r.vec_id, r.embedding) for r in read_texts(spark, tables, "embeddings").collect()]
    assert result(vectors.similar_vectors_job(spark, tables)) == expected(rows)


def test_blocks_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    monkeypatch.setattr(vectors, "CROWD", 20)
    draw = np.random.default_rng(2)
    centre = draw.standard_normal(12)
    rows = [centre + 0.1 * draw.standard_normal(12) for _ in range(90)] + [draw.standard_normal(12) for _ in range(60)]
    rows = [r.tolist() for r in rows] + [centre.tolist()] * 5 + [None, [], [0.0] * 12, [None, 1.0], [math.nan, 1.0], [math.inf], [1.0], [2.0, 0.0]]
    rows = list(enumerate(rows))
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id int, embedding array<double>, id string")
    assert result(vectors.similar_vectors(frame)) == expected(rows)
    assert vectors.similar_vectors(frame.limit(0)).count() == 0


def test_recall_at_the_threshold():
    width, tables = vectors.table_shape(100_000, 0.9)
    draw = np.random.default_rng(5)
    a = draw.standard_normal((4000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = draw.standard_normal((4000, 32))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + math.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = (vectors.cell_keys(a, width, tables) == vectors.cell_keys(b, width, tables)).any(axis=1)
    assert met.mean() > 0.97
