"""Near-duplicate groups equal those from comparing every pair of sets."""

import random

import pytest

from reelcart.llm.components import connected_components
from reelcart.llm.minhash import near_duplicates
from reelcart.llm.tables import read_texts


def shingles(text, size):
    words = [w.decode("latin1").translate({c: c + 32 for c in range(65, 91)}) for w in (text or "").encode().split()]
    return {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(ids, linked):
    """Smallest id reachable from each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def expected(texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    by_shingle, linked = {}, set()
    for i, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in by_shingle[x] if j > i}:
            common = len(s & sets[j])
            if 100 * common >= percent * (len(s) + len(sets[j]) - common):
                linked.add((i, j))
    return {i: (len(s), g) for (i, s), g in zip(sets.items(), groups(texts, linked).values())}


def result(frame):
    rows = frame.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize("size", [2, 5])
def test_tables(spark, tables, size):
    documents = read_texts(spark, tables, "documents")
    texts = {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
    assert result(near_duplicates(documents, size)) == expected(texts, size, 80)


def test_chains_and_odd_rows(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "two"}
    for i in range(100, 140):  # each step changes a little more, so that only neighbours are similar
        texts[i] = " ".join(words)
        for _ in range(4):
            words[draw.randrange(len(words))] = f"x{draw.random()}"
    rows = spark.createDataFrame([(i, t, 0, 0) for i, t in texts.items()], "doc_id int, text string, id int, band int")
    assert result(near_duplicates(rows, 2)) == expected(texts, 2, 80)
    assert near_duplicates(rows.limit(0), 2).count() == 0


def test_components(spark):
    draw = random.Random(6)
    linked = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [
        (draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(70)]
    want = groups({i for pair in linked for i in pair}, linked)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(linked, "a int, b int")).collect()}
    assert got == {i: g for i, g in want.items() if i in got}
    assert {i for a, b in linked if a != b for i in (a, b)} == set(got)
