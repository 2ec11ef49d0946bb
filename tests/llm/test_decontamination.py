"""Benchmark passages are found as by comparing every window of words."""

import hashlib
import random
import re

import numpy as np

from reelcart.llm import decontamination
from reelcart.llm.tables import read_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(texts, items, window=10):
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i: i + size]), set()).add(str(item_id))
    out = {}
    for doc_id, text in texts:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i: i + size])):
                    hit |= set(range(i, i + size))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    return out


def test_tables(spark, tables):
    rows = decontamination.benchmark_hits_job(spark, tables).collect()
    texts = [tuple(r) for r in read_texts(spark, tables, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_texts(spark, tables, "benchmark").collect()]
    assert {r[0]: tuple(r[1:]) for r in rows} == expected(texts, items)


def test_small_alphabet_several_passes_and_removal(spark):
    draw = random.Random(8)
    text = lambda low, high: " ".join(draw.choices("abc", k=draw.randint(low, high)))
    items = [(i % 37, text(0, 12)) for i in range(40)] + [(99, None), (98, "!"), (97, "Zoo, zoo")]
    items = [(i, t) for i, t in items if t is None or len(t) > 8 or t in ("!", "Zoo, zoo")]
    texts = [(i, text(0, 60)) for i in range(120)] + [(500, None), (501, ""), (502, "é zoo-ZOO é"), (503, "zoo zo")]
    documents = spark.createDataFrame([(i, t, 7, "x") for i, t in texts], "doc_id int, text string, row int, items string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    want = expected(texts, items, 6)
    for limit in (20, 10**6):
        found = decontamination.find_items(documents, benchmark, 6, max_words=limit).select(
            "row.doc_id", "n_words", decontamination.words_hit(), "items").collect()
        assert {r[0]: (r[1], r[2], len(r[3])) for r in found} == {k: v[:3] for k, v in want.items()}
    clean = {r.doc_id: r for r in decontamination.decontaminate(documents, benchmark, 6).collect()}
    assert set(clean) == {i for i, (n, hit, *_) in want.items() if hit <= n / 2}
    assert clean[502 if 502 in clean else 503].items == "x" and clean[500].text is None
    assert all(clean[i].text == t for i, t in texts if not want[i][1])
    assert decontamination.decontaminate(documents.limit(0), benchmark).count() == 0
    assert decontamination.decontaminate(documents, benchmark.limit(0)).count() == len(texts)


def test_removed_bytes():
    assert decontamination.remove_ranges("aébc", [1, 3]) == "abc"
    assert decontamination.remove_ranges("aébc", [2, 4]) == "ac"
    assert decontamination.remove_ranges(None, []) is None
    automaton = decontamination.ItemAutomaton({})
    assert automaton.match(np.arange(5, dtype=np.uint64), np.zeros(5, bool)) == set()
