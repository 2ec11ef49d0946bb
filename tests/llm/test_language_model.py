"""Texts like the target score lower than others, and counts are those of plain counting."""

from collections import Counter
import math
import random

import numpy as np
import pytest

from reelcart.llm import language_model
from reelcart.llm.tables import read_texts


def test_labelled_documents(spark, tables):
    rows = {r.doc_id: r for r in language_model.target_likeness_job(spark, tables).collect()}
    assert len(rows) == read_texts(spark, tables, "documents").count()
    labels = [r for r in read_texts(spark, tables, "labels").collect() if r.doc_id in rows and r.quality is not None]
    good, poor = ([rows[r.doc_id].score for r in labels if r.quality == q] for q in (1, 0))
    assert np.mean([g < p for g in good for p in poor]) > 0.8


def test_score_is_likeness_and_not_membership(spark, tables):
    """With half of the good documents as target, the other half score like them, and both better than poor ones."""
    documents, labels = (read_texts(spark, tables, t) for t in ("documents", "labels"))
    labels = documents.dropna(subset="text").join(labels, "doc_id").select("doc_id", "quality").collect()
    good = [r.doc_id for r in labels if r.quality == 1]
    target = set(random.Random(2).sample(good, len(good) // 2))
    ids = spark.createDataFrame([(i,) for i in target], "doc_id long")
    score = {r.doc_id: r.score for r in language_model.score_members(documents, ids).collect()}
    inside, outside = ([score[i] for i in good if (i in target) == side] for side in (True, False))
    poor = [score[r.doc_id] for r in labels if r.quality == 0]
    below = lambda some, others: np.mean([a < b for a in some for b in others])
    assert 0.4 < below(inside, outside) < 0.6
    assert below(outside, poor) > 0.8


def test_losses_without_the_text_itself(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abcd", k=draw.randint(0, 12))) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)]
    frame = lambda some: spark.createDataFrame(some, "doc_id int, text string")
    got = {r.doc_id: r for r in language_model.score_members(frame(rows), frame(rows[:5])).collect()}
    for i in (0, 3, 7):
        left = [r for r in rows if r[0] != i]
        alone = language_model.score_texts(frame([rows[i]]), language_model.fit_models(frame([r for r in left if r[0] < 5]), frame(left))).first()
        assert got[i].target_loss == pytest.approx(alone.target_loss) and got[i].score == pytest.approx(alone.score)


def test_losses_of_small_texts(spark):
    draw = random.Random(1)
    text = lambda words: " ".join(draw.choices(words, k=draw.randint(1, 20)))
    good, other = [text("abcd") for _ in range(30)], [text("cdEf") for _ in range(50)]
    frame = lambda texts: spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, score int")
    texts = [*good, *other, None, "", "new words a b", "A a"]
    models = language_model.fit_models(frame(good), frame(texts))
    rows = language_model.score_texts(frame(texts), models).orderBy("doc_id").collect()

    known = {w for t in texts for w in (t or "").lower().split()}

    def loss(collection, words):
        split = [(t or "").lower().split() for t in collection]
        single, pairs = Counter(w for t in split for w in t), Counter(p for t in split for p in zip(t, t[1:]))
        n_good = len(" ".join(good).split())
        scale = n_good / sum(single.values())
        chance = lambda w: (single[w] * scale + 0.5) / (n_good + 0.5 * (len(known) + 1))
        losses = [-math.log(chance(w) if not i else (pairs[words[i - 1], w] * scale + 1000 * chance(w)) / (single[words[i - 1]] * scale + 1000))
                  for i, w in enumerate(words)]
        return sum(losses) / max(len(words), 1)

    for row, text in zip(rows, texts):
        words = (text or "").lower().split()
        assert row.n_words == len(words)
        assert row.target_loss == pytest.approx(loss(good, words))
        assert row.background_loss == pytest.approx(loss(texts, words))
        assert row.score == pytest.approx(row.target_loss - row.background_loss)
    assert language_model.score_texts(frame(texts).limit(0), models).count() == 0
    empty = language_model.fit_models(frame([None]), frame([None]))
    assert language_model.score_texts(frame(["a b"]), empty).first().score == 0


def test_rare_words_count_in_a_large_corpus(spark):
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    filler, n = ["x y " * 10_000] * 120, 120 * 20_000
    models = language_model.fit_models(frame(["rare pair"]), frame([*filler, "rare pair", "pair rare"]))
    row = language_model.score_texts(frame(["rare pair"]), models).first()
    n_words, scale = 4, 2 / (n + 4)  # the four words are x, y, rare and pair

    def loss(first, second, together):
        chance = lambda count: (count + 0.5) / (2 + 0.5 * (n_words + 1))
        return -(math.log(chance(first)) + math.log((together + 1000 * chance(second)) / (first + 1000))) / 2

    assert row.target_loss == pytest.approx(loss(1, 1, 1))
    assert row.background_loss == pytest.approx(loss(2 * scale, 2 * scale, scale))
