"""Find and remove benchmark passages in training documents with a suffix automaton."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.llm.tables import read_texts, stored
from reelcart.llm.text import ALPHANUMERIC, find_words, text_slices, word_hashes

#: Consecutive words of an item that count as contamination.
WINDOW = 10
#: Words of items in one automaton (about 1 KB each). Larger benchmarks are matched in several passes.
AUTOMATON_WORDS = 200_000
#: A document is dropped whole if more than this share of its words comes from items.
MAX_COVERAGE = 0.5


class ItemAutomaton:
    """Generalised suffix automaton over the words of items.

    Each state stands for word sequences that end at the same places in the
    items. Reading a document word by word, the automaton keeps the longest
    suffix read that occurs in some item.
    """

    def __init__(self, items: dict[object, np.ndarray], window: int = WINDOW):
        self.window = window
        words = [w for w in items.values() if len(w)]
        self.vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        self.shortest = min((min(len(w), window) for w in words), default=window)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = {name: np.searchsorted(self.vocabulary, w).tolist() for name, w in items.items() if len(w)}
        for codes in coded.values():
            state = 0
            for code in codes:
                state = self._extend(state, code)
        #: Items by the state of a whole window, and short items by their state, with their length.
        self.found: dict[int, list[tuple[int, object]]] = {}
        for name, codes in coded.items():
            size = min(len(codes), window)
            states = {self._suffix(state, size) for state, matched in self.walk(codes) if matched >= size}
            for state in states:
                self.found.setdefault(state, []).append((size, name))
        #: The nearest state on the way to ever shorter suffixes, itself included, that completes an item's window.
        self.nearest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.found else self.nearest[self.link[state]]

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, code: int) -> int:
        """The state for just the suffixes of ``state`` followed by ``code``."""
        target = self.next[state][code]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:  # an earlier item begins alike
            return self._split(last, code)
        state, new = last, self._new(self.length[last] + 1, 0, {})
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, code)
        return new

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of what ``state`` has matched."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def walk(self, codes: Iterable[int]) -> Iterator[tuple[int, int]]:
        """The state and the longest matching length after each word."""
        state = matched = 0
        for code in codes:
            while code not in self.next[state] and state:
                state = self.link[state]
                matched = self.length[state]
            if code in self.next[state]:
                state = self.next[state][code]
                matched += 1
            yield state, matched

    def match(self, words: np.ndarray, hit: np.ndarray) -> set:
        """Mark in ``hit`` the words inside any window of an item; return the items found.

        Only stretches of words that all occur in items, and that are as long
        as the shortest window, are read.
        """
        codes = np.searchsorted(self.vocabulary, words)
        known = np.zeros(len(words) + 2, dtype=bool)
        inside = codes < len(self.vocabulary)
        known[1:-1][inside] = self.vocabulary[codes[inside]] == words[inside]
        edges = np.flatnonzero(known[1:] != known[:-1])
        items = set()
        for low, high in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.shortest].tolist():
            for at, (state, matched) in enumerate(self.walk(codes[low:high].tolist()), low + 1):
                state = self.nearest[state]
                while state:
                    for size, name in self.found[state]:
                        if size <= matched:
                            hit[at - size: at] = True
                            items.add(name)
                    state = self.nearest[self.link[state]]
        return items


def item_blocks(benchmark: DataFrame, window: int = WINDOW, max_words: int = AUTOMATON_WORDS) -> Iterator[ItemAutomaton]:
    """Automata over the rows of ``item_id, text``, none of more than about ``max_words`` words."""
    block, size = {}, 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        for _, data, offsets in text_slices(pa.array([row.text], pa.string())):
            words = word_hashes(data, find_words(data, offsets, ALPHANUMERIC))
            if size and size + len(words) > max_words:
                yield ItemAutomaton(block, window)
                block, size = {}, 0
            block[(row.item_id, len(block))] = words  # repeated ids stay apart
            size += len(words)
    yield ItemAutomaton(block, window)


def _mark(automaton):
    """Add to ``words`` (ranges of words hit) and ``items`` what one automaton finds in ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            sizes, ranges, bytes_hit, items = [], [], [], []
            earlier = zip(batch.column("words").to_pylist(), batch.column("items").to_pylist())
            for _, data, offsets in text_slices(batch.column(column)):
                words = find_words(data, offsets, ALPHANUMERIC)
                hashes = word_hashes(data, words)
                for text, (low, high) in enumerate(zip(words.first, words.first[1:])):
                    known_ranges, known_items = next(earlier)
                    hit = np.zeros(high - low + 2, dtype=bool)
                    for a, b in zip(known_ranges[::2], known_ranges[1::2]):
                        hit[a + 1: b + 1] = True
                    found = automaton.value.match(hashes[low:high], hit[1:-1])
                    edges = np.flatnonzero(hit[1:] != hit[:-1])
                    sizes.append(high - low)
                    ranges.append(edges)
                    places = np.empty(len(edges), np.int64)
                    places[::2] = words.start[low + edges[::2]] - offsets[text]
                    places[1::2] = words.end[low + edges[1::2] - 1] - offsets[text]
                    bytes_hit.append(places)
                    items.append(sorted(set(known_items) | {str(name) for name, _ in found}))
            done = {"n_words": pa.array(sizes, pa.int64()), "words": pa.array(ranges, pa.list_(pa.int64())),
                    "bytes": pa.array(bytes_hit, pa.list_(pa.int64())), "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([done.get(n, batch.column(i)) for i, n in enumerate(batch.schema.names)], batch.schema.names)
    return run


def find_items(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Every row as ``row`` (its columns without text), ``text``, and what it shares with the benchmark.

    Adds ``n_words``, ``words`` and ``bytes`` (from, to, from, to, ... of the
    stretches covered by windows of items, in words and in UTF-8 bytes) and
    ``items`` (the sorted ids, as text, of the items with such windows). Words
    are runs of letters and digits, A-Z in lower case. A window is ``window``
    consecutive words of an item, or a shorter item as a whole. NULL texts and
    items have no words.

    The automaton is sent to all executors; its size is bounded by
    ``max_words``, and a larger benchmark takes one pass per block of items.
    """
    spark = documents.sparkSession
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    marked = documents.select(
        F.struct(*others).alias("row"), "text", F.lit(0).cast("bigint").alias("n_words"),
        *(F.array().cast("array<bigint>").alias(c) for c in ("words", "bytes")), F.array().cast("array<string>").alias("items"))
    schema, passes = marked.schema, 0
    for automaton in item_blocks(benchmark, window, max_words):
        if passes:
            marked = stored(marked, "marked")
        marked = marked.mapInArrow(_mark(spark.sparkContext.broadcast(automaton)), schema)
        passes += 1
    return marked


def remove_ranges(text: str | None, ranges: list[int]) -> str | None:
    """The text without the given ranges of UTF-8 bytes; a character cut in half goes as a whole."""
    if not ranges:
        return text
    data = text.encode()
    edges = [0, *ranges, len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode(errors="ignore")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [remove_ranges(t, r) for t, r in zip(batch.column("text").to_pylist(), batch.column("bytes").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def without_ranges(marked: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``row, text, bytes`` with those bytes cut out, under their own columns again."""
    schema = marked.select("row", "text").schema
    cut = marked.select("row", "text", "bytes").mapInArrow(_cut, schema)
    return cut.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns))


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Documents without benchmark passages; those that consist mostly of them are dropped.

    Keeps the columns of ``documents``. Texts that share no window with an item stay as they are.
    """
    found = find_items(documents, benchmark, window)
    return without_ranges(found.where(words_hit() <= max_coverage * F.col("n_words")), documents.columns)


def words_hit():
    """Number of words inside the ranges of ``words``."""
    return F.aggregate("words", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).cast("bigint").alias("sign")),
                       lambda t, x: F.struct((t["n"] + t["sign"] * x).alias("n"), (-t["sign"]).alias("sign")), lambda t: t["n"])


def benchmark_hits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words that also stand in benchmark items, and a digest of these items' ids."""
    documents = read_texts(spark, base_dir, "documents").select("doc_id", "text")
    found = find_items(documents, read_texts(spark, base_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", words_hit().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (words_hit() > 0).alias("contaminated"))
