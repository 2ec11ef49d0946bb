"""The quality classifier does well on labels it has not seen and defines a score for every text."""

import numpy as np
import pyarrow as pa

from reelcart.llm import quality
from reelcart.llm.tables import read_texts


def test_held_out_accuracy(spark, tables):
    rows = {r.doc_id: r for r in quality.quality_job(spark, tables).collect()}
    assert len(rows) == read_texts(spark, tables, "documents").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows.values())
    labels = [(r.quality, rows[r.doc_id].predicted) for r in read_texts(spark, tables, "labels").collect()
              if r.quality is not None and r.doc_id in rows and rows[r.doc_id].held_out]
    assert len(labels) > 50
    assert np.mean([a == b for a, b in labels]) > 0.95


def test_trees_learn_an_interaction():
    draw = np.random.default_rng(1)
    x = draw.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(int)
    model = quality.BoostedTrees(x[:3000], y[:3000])
    assert np.mean((model.predict(x[3000:]) > 0.5) == y[3000:]) > 0.97


def test_odd_rows(spark):
    texts = [None, "", "\n\n", "word", "é" * 100_000, "a b\n" * 40_000]
    rows = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id int, quality int")
    model = quality.fit_quality(rows, labels)
    scored = quality.quality_scores(rows, model).collect()
    assert len(scored) == 6 and all(0 <= r.score <= 1 and r.row.score == 0.5 for r in scored)
    assert scored[0].score == scored[1].score
    empty = quality.fit_quality(rows, labels.limit(0))
    assert {r.score for r in quality.quality_scores(rows, empty).collect()} == {0.5}
    assert quality.quality_scores(rows.limit(0), empty).count() == 0
    assert np.isfinite(quality.statistics(pa.array(texts))).all()
