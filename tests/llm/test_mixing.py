"""Sources are mixed to their targets by whole copies of documents."""

from collections import defaultdict

import pytest

from reelcart.llm import mixing
from reelcart.llm.tables import read_texts


def expected_targets(sizes):
    """Share by weight and share the excess again until no source is above three times its size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        share = {s: (total - sum(full.values())) * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= over


def check(rows, texts):
    sizes, taken, largest = defaultdict(int), defaultdict(int), 0
    by_id = {r.doc_id: r for r in rows}
    assert len(by_id) == len(rows) == len(texts)
    for doc_id, source, text in texts:
        size = len((text or "").encode().split())
        assert by_id[doc_id].size == size and by_id[doc_id].copies <= 3
        sizes[source] += size
        taken[source] += size * by_id[doc_id].copies
        largest = max(largest, size)
    want = expected_targets(sizes)
    for doc_id, source, _ in texts:
        assert by_id[doc_id].source_size == sizes[source]
        assert by_id[doc_id].target == pytest.approx(want[source])
    for source in sizes:
        assert abs(taken[source] - want[source]) <= largest + 1


def test_tables(spark, tables):
    documents = read_texts(spark, tables, "documents")
    rows = mixing.mix_sources(documents).collect()
    check(rows, [tuple(r) for r in documents.select("doc_id", "source", "text").collect()])
    assert sorted(rows) == sorted(mixing.mix_sources(documents.repartition(7)).collect())


def test_full_sources_and_odd_rows(spark):
    texts = [(i, "big", "w " * 50) for i in range(60)]
    texts += [(100, "a", "one two"), (101, "tiny", "x\ty\n"), (102, None, "p q r"), (103, "none", None), (104, "none", "  ")]
    rows = spark.createDataFrame([(*t, 1) for t in texts], "doc_id int, source string, text string, copies int")
    check(mixing.mix_sources(rows).collect(), texts)
    assert mixing.mix_sources(rows.limit(0)).count() == 0
    assert {r.copies for r in mixing.mix_sources(rows.where("text is null")).collect()} == {0}
