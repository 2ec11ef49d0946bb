"""Text quality from document statistics, learned by histogram gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.llm.tables import read_texts
from reelcart.llm.text import find_words, prefix_hashes, shingle_hashes, span_hashes, text_slices, word_hashes

#: Labelled documents that the trees are fitted on at most.
TRAINING_ROWS = 20_000
#: Documents with a lower score count as poor.
ACCEPTED = 0.7

_NOT_NEWLINE = np.arange(256) != 10
_BYTE_GROUPS = {
    "lower": [(97, 122)], "upper": [(65, 90)], "digit": [(48, 57)], "space": [(32, 32)], "newline": [(10, 10)],
    "stop": [(33, 33), (46, 46), (63, 63)], "comma": [(44, 44)], "quote": [(34, 34), (39, 39)],
    "symbol": [(35, 38), (42, 43), (60, 62), (64, 64), (91, 96), (123, 126)], "dash": [(45, 45), (47, 47), (58, 59), (40, 41)],
    "control": [(0, 8), (11, 31), (127, 127)], "other": [(128, 255)],
}
_GROUPS = np.zeros((256, len(_BYTE_GROUPS)))
for _column, _ranges in enumerate(_BYTE_GROUPS.values()):
    for _low, _high in _ranges:
        _GROUPS[_low: _high + 1, _column] = 1


def _repetition(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the share of distinct values and the share of the most frequent value."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    total = np.maximum(np.bincount(text, minlength=n_texts), 1)
    most = np.zeros(n_texts)
    np.maximum.at(most, text[first], np.diff(np.append(first, len(text))))
    return np.bincount(text[first], minlength=n_texts) / total, most / total


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: sizes, shares of kinds of characters, word lengths and repetition."""
    out = []
    for _, data, offsets in text_slices(column):
        n, sizes = len(offsets) - 1, np.diff(offsets)
        text = np.repeat(np.arange(n) * 256, sizes)
        histogram = np.bincount(text + data, minlength=n * 256).reshape(n, 256)
        share = histogram / np.maximum(sizes, 1)[:, None]
        entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)
        words, lines = find_words(data, offsets), find_words(data, offsets, _NOT_NEWLINE)
        word_text = np.repeat(np.arange(n), np.diff(words.first))
        line_text = np.repeat(np.arange(n), np.diff(lines.first))
        n_words, n_lines = np.diff(words.first), np.diff(lines.first)
        lengths = words.end - words.start
        hashes = word_hashes(data, words)
        mean = np.bincount(word_text, lengths, n) / np.maximum(n_words, 1)
        spread = np.bincount(word_text, lengths ** 2.0, n) / np.maximum(n_words, 1) - mean ** 2
        capital = np.bincount(word_text, (data[words.start] >= 65) & (data[words.start] <= 90), n) / np.maximum(n_words, 1)
        short = np.bincount(word_text, lengths <= 3, n) / np.maximum(n_words, 1)
        out.append(np.column_stack([
            np.log1p(sizes), np.log1p(n_words), np.log1p(n_lines), n_words / np.maximum(n_lines, 1), entropy, share @ _GROUPS,
            mean, np.sqrt(np.maximum(spread, 0)), capital, short, *_repetition(hashes, word_text, n),
            *_repetition(*shingle_hashes(hashes, words.first, 3), n),
            *_repetition(span_hashes(prefix_hashes(data), lines.start, lines.end), line_text, n),
        ]))
    return np.concatenate(out) if out else np.zeros((0, 0))


class BoostedTrees:
    """Gradient-boosted trees of one depth for a yes-or-no label, fitted on histograms of binned features.

    All trees are kept in three arrays (feature and threshold of each inner
    node, value of each leaf), so that a batch walks down all of them with a
    few numpy operations per level.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1,
                 bins: int = 64, smoothing: float = 5.0):
        inner = (1 << depth) - 1
        self.depth = depth
        self.feature = np.zeros((trees, inner), dtype=np.int64)
        self.threshold = np.full((trees, inner), np.inf)
        self.leaf = np.zeros((trees, inner + 1))
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        if not len(y):
            return
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
        slots = binned + np.arange(x.shape[1]) * bins
        score = np.full(len(y), self.base)
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), dtype=np.int64)
            for level in range(depth):
                first, width = (1 << level) - 1, 1 << level
                place = ((node - first)[:, None] * (x.shape[1] * bins) + slots).ravel()
                shape = (width, x.shape[1], bins)
                sums = [np.bincount(place, np.repeat(v, x.shape[1]), np.prod(shape)).reshape(shape).cumsum(axis=2)
                        for v in (slope, curve)]
                gain = lambda s, c: s * s / (c + smoothing)
                total = [v[:, :, -1:] for v in sums]
                gains = gain(*sums) + gain(total[0] - sums[0], total[1] - sums[1]) - gain(*total)
                best = gains.reshape(width, -1).argmax(axis=1)
                for at, choice in enumerate(best):
                    feature, cut = divmod(int(choice), bins)
                    if gains[at, feature, cut] > 1e-6 and cut < len(edges[feature]):
                        self.feature[tree, first + at] = feature
                        self.threshold[tree, first + at] = edges[feature][cut]
                node = 2 * node + 1 + (x[np.arange(len(y)), self.feature[tree, node]] > self.threshold[tree, node])
            node -= inner
            slopes, curves = (np.bincount(node, v, inner + 1) for v in (slope, curve))
            self.leaf[tree] = rate * slopes / (curves + smoothing)
            score += self.leaf[tree][node]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        trees, rows = np.arange(len(self.leaf)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.base - self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit trees on up to ``max_rows`` labelled documents outside the held-out quarter.

    ``labels`` has ``doc_id, quality`` (0 or 1; NULL is left out). The rows are
    taken in the order of a hash of their id; this bounded sample is what is
    joined by broadcast and what the Spark driver receives.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("id"), "quality")
    sample = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = statistics(batch.column(1)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(x), pa.list_(pa.float64()))], ["quality", "x"])

    texts = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("id"))
    rows = texts.select(F.col("quality").cast("int"), "text").mapInArrow(measure, "quality int, x array<double>").toArrow()
    x = np.array(rows.column("x").to_pylist(), dtype=np.float64)
    order = np.lexsort([*x.T, rows.column("quality").to_numpy()]) if len(x) else []
    return BoostedTrees(x[order], rows.column("quality").to_numpy()[order])


def quality_scores(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Every row as ``row`` (its columns without text), ``text``, and the whole text's ``score`` from 0 to 1.

    NULL scores as the empty text.
    """
    trees = documents.sparkSession.sparkContext.broadcast(model)
    others = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text")).alias("row"), "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = trees.value.predict(statistics(batch.column(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], ["row", "text", "score"])

    return others.mapInArrow(score, others.withColumn("score", F.lit(0.0)).schema)


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document, learned from the labels outside the held-out quarter."""
    documents = read_texts(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_quality(documents, read_texts(spark, base_dir, "labels"))
    return quality_scores(documents, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
