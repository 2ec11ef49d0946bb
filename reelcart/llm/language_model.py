"""Cross-entropy difference: how much more a text is like a target collection than like the whole corpus.

Every word and every pair of words counts, however rare, so the counts grow
with the corpus and are never gathered in one place:

1. Neighbouring texts form chunks, which list each of their words and pairs once.
2. The lists are exchanged by ranges of keys, and the counts of equal keys are
   added up. No key occurs twice in a chunk, so frequent ones make no large group.
3. Each chunk gets back the sums for its own list and scores its texts.

The two models match: counts of the background are scaled to the size of the
target, so that neither knows rare words better just because it has read more.
A text that belongs to a collection is scored without its own words and pairs
in it. Otherwise its rare ones would always make it look like the target.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.llm.tables import read_texts, stored
from reelcart.llm.text import find_words, mix, text_slices, word_hashes

#: A word's chance behind another word starts from its chance anywhere, as if that had been seen this many times.
PRIOR = 1000
#: Words of a chunk, about.
CHUNK = 1_000_000
#: Words whose keys one range takes, about, and the ranges that there are at least.
RANGE, LEAST_RANGES = 4_000_000, 32

_U64 = np.uint64


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers from 0; their bytes of equal weight are put side by side."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return np.array([len(numbers), width], "<i8").tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: pa.Scalar) -> np.ndarray:
    """The numbers given to ``pack``."""
    data = packed.as_buffer()
    n, width = np.frombuffer(data, "<i8", 2).tolist()
    out = np.zeros((n, 8), np.uint8)
    if n:
        out[:, :width] = np.frombuffer(pa.decompress(data.slice(16), n * width, "zstd"), np.uint8).reshape(width, n).T
    return out.view("<u8").ravel()


class Listed(NamedTuple):
    """The sorted keys of a chunk, and where those of its running words and pairs are among them.

    Keys are hashes, even for words and odd for pairs. ``second`` has the
    places of the words that end a pair.
    """

    keys: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    second: np.ndarray


def list_keys(vocabulary: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> Listed:
    """List the words and pairs of texts of ``sizes`` words; ``codes`` are places in the vocabulary."""
    inside = np.ones(len(codes) + 1, dtype=bool)
    inside[np.cumsum(sizes) - sizes] = False
    second = np.flatnonzero(inside[:-1])
    pairs = mix(mix(vocabulary)[codes[second - 1]] + vocabulary[codes[second]]) | _U64(1)
    keys, at = np.unique(np.concatenate([vocabulary & ~_U64(1), pairs]), return_inverse=True)
    return Listed(keys, at[: len(vocabulary)][codes], at[len(vocabulary):], second)


def _chunks(texts: DataFrame) -> DataFrame:
    """Gather the words of neighbouring rows of ``doc_id, text``: a vocabulary, and each word's place in it."""
    key = texts.schema["doc_id"].dataType.simpleString()

    def chunk(number: int, waiting: list[tuple]) -> pa.RecordBatch:
        ids, hashes, sizes = zip(*waiting)
        ids, hashes = pa.concat_arrays(ids), np.concatenate(hashes)
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        packed = [pack(x) for x in (vocabulary, codes, np.concatenate(sizes))]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([len(hashes)]), pa.ListArray.from_arrays([0, len(ids)], ids), *(pa.array([x], pa.binary()) for x in packed)],
            ["chunk", "n", "ids", "vocabulary", "codes", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                waiting.append((batch.column(0).slice(row, len(offsets) - 1), word_hashes(data, words), np.diff(words.first)))
                size += len(words.start)
                if size >= CHUNK:
                    yield chunk(number, waiting)
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield chunk(number, waiting)

    return stored(texts.select("doc_id", "text").mapInArrow(
        run, f"chunk bigint, n bigint, ids array<{key}>, vocabulary binary, codes binary, sizes binary"), "chunks")


def _lists(ranges: int):
    """One row per chunk and range: the keys, and how often each counts in either collection."""
    bounds = np.array([(r << 64) // ranges for r in range(1, ranges)], dtype=_U64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (*parts, target, background) in enumerate(zip(*batch.columns[1:])):
                vocabulary, codes, sizes = map(unpack, parts)
                sizes = sizes.astype(np.int64)
                wanted = np.zeros(len(sizes))
                wanted[target.as_py()] = 1
                keys, words, pairs, second = list_keys(vocabulary, codes.astype(np.int64), sizes)
                counts = []
                for weight in (wanted, np.full(len(sizes), background.as_py())):
                    each = np.repeat(weight, sizes)
                    counts.append((np.bincount(words, each, len(keys)) + np.bincount(pairs, each[second], len(keys))).astype(np.int64))
                edges = [0, *np.searchsorted(keys, bounds), len(keys)]
                rows = [(r, a, b) for r, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r for r, _, _ in rows], pa.int32()), batch.column(0).take(pa.array([i] * len(rows), pa.int64())),
                     *(pa.array([pack(x[a:b]) for _, a, b in rows], pa.binary()) for x in (keys, *counts))],
                    ["range", "chunk", "keys", "target", "background"])
    return run


def _add_up(group: tuple, rows: pa.Table) -> pa.Table:
    """Add up the counts of a range. Each chunk gets those of its keys; one more row has the sums over all words."""
    lists = [unpack(x) for x in rows["keys"]]
    ends = np.cumsum([len(x) for x in lists])
    keys, at = np.unique(np.concatenate(lists), return_inverse=True)
    counts = [np.bincount(at, np.concatenate([unpack(x) for x in rows[c]]), len(keys)).astype(np.int64) for c in ("target", "background")]
    words = keys & _U64(1) == 0
    out = [{"known": int(np.count_nonzero((counts[0] + counts[1])[words])), "n_target": int(counts[0][words].sum()), "n_background": int(counts[1][words].sum())}]
    for chunk, end, keys in zip(rows["chunk"].to_pylist(), ends, lists):
        if chunk is not None:
            target, background = (pack(c[at[end - len(keys): end]]) for c in counts)
            out.append({"chunk": chunk, "range": group[0].as_py(), "target": target, "background": background})
    return pa.Table.from_pylist(out, pa.schema([
        ("chunk", pa.int64()), ("range", pa.int32()), ("target", pa.binary()), ("background", pa.binary()),
        ("known", pa.int64()), ("n_target", pa.int64()), ("n_background", pa.int64())]))


def own_counts(keys: np.ndarray, texts: np.ndarray, n_keys: int) -> np.ndarray:
    """How often the key at each place occurs in the text at that place."""
    _, at, counts = np.unique(texts * n_keys + keys, return_inverse=True, return_counts=True)
    return counts[at]


def _scores(known: int, totals: list[int]):
    """Score the texts of a chunk, given the counts of its keys in all texts."""

    def run(chunk: pa.Table, counted: pa.Table) -> pa.Table:
        vocabulary, codes, sizes = (unpack(chunk[c][0]).astype(t) for c, t in (("vocabulary", _U64), ("codes", np.int64), ("sizes", np.int64)))
        keys, words, pairs, second = list_keys(vocabulary, codes, sizes)
        counted = counted.sort_by("range")
        first = np.append(0, np.cumsum(sizes))
        texts = np.repeat(np.arange(len(sizes)), sizes)
        own_words, own_pairs = own_counts(words, texts, len(keys)), own_counts(pairs, texts[second], len(keys))
        in_target = np.zeros(len(sizes), np.int64)
        in_target[chunk["target"][0].as_py()] = 1
        members = in_target, np.full(len(sizes), chunk["background"][0].as_py())
        left = [total - (member * sizes)[texts] for total, member in zip(totals, members)]
        losses = []
        for column, member, scale in zip(("target", "background"), members, (1, left[0] / np.maximum(left[1], 1))):
            counts = np.concatenate([np.zeros(0), *(unpack(x) for x in counted[column])])
            single = (counts[words] - own_words * member[texts]) * scale
            chance = (single + 0.5) / (left[0] + 0.5 * (known + 1))
            pair = (counts[pairs] - own_pairs * member[texts[second]]) * np.broadcast_to(scale, len(texts))[second]
            chance[second] = (pair + PRIOR * chance[second]) / (single[second - 1] + PRIOR)
            sums = np.append(0, np.cumsum(-np.log(chance)))
            losses.append((sums[first[1:]] - sums[first[:-1]]) / np.maximum(sizes, 1))
        return pa.table([chunk["ids"].combine_chunks().flatten(), *map(pa.array, (sizes, *losses, losses[0] - losses[1]))],
                        ["doc_id", "n_words", "target_loss", "background_loss", "score"])
    return run


def _score(chunks: DataFrame, counted: DataFrame) -> DataFrame:
    """Score the texts of ``chunks``, which ``counted`` has too, by the words of all ``counted``.

    ``target`` has the places of a chunk's texts that belong to the target, and
    ``background`` is 1 if all its texts belong to the background.
    """
    ranges = max(LEAST_RANGES, (counted.agg(F.sum("n")).first()[0] or 0) // RANGE)
    lists = counted.select("chunk", "vocabulary", "codes", "sizes", "target", "background").mapInArrow(
        _lists(ranges), "range int, chunk bigint, keys binary, target binary, background binary")
    sums = stored(lists.groupBy("range").applyInArrow(
        _add_up, "chunk bigint, range int, target binary, background binary, known bigint, n_target bigint, n_background bigint"), "counts")
    known, *totals = (x or 0 for x in sums.agg(*(F.sum(c) for c in ("known", "n_target", "n_background"))).first())
    key = chunks.schema["ids"].dataType.elementType.simpleString()
    found = sums.where("chunk IS NOT NULL").select("chunk", "range", "target", "background")
    return chunks.select("chunk", "ids", "vocabulary", "codes", "sizes", "target", "background").groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        _scores(known, totals), f"doc_id {key}, n_words bigint, target_loss double, background_loss double, score double")


def _belonging(chunks: DataFrame, target: Column, background: int) -> DataFrame:
    return chunks.withColumns({"target": target, "background": F.lit(background)})


def _no_places() -> Column:
    return F.array().cast("array<int>")


def fit_models(target: DataFrame, background: DataFrame) -> DataFrame:
    """The words of every text of both collections, stored in chunks for ``score_texts``."""
    everything = F.sequence(F.lit(0), F.size("ids") - 1)
    return _belonging(_chunks(target), everything, 0).drop("ids").unionByName(_belonging(_chunks(background), _no_places(), 1).drop("ids"))


def score_texts(documents: DataFrame, models: DataFrame) -> DataFrame:
    """Score every row of ``doc_id, text``, none of which should be among the texts of ``models``.

    Returns ``doc_id, n_words, target_loss, background_loss, score``. Losses are
    means per word; ``score`` is the target's less the background's, so lower
    means more like the target. Empty and NULL texts have losses and score 0.
    Repeated rows are scored each, other columns are ignored, and an empty
    table gives an empty result.
    """
    chunks = _belonging(_chunks(documents), _no_places(), 0)
    return _score(chunks, chunks.drop("ids").unionByName(models.withColumn("chunk", F.lit(None).cast("bigint"))))


def score_members(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score documents against themselves: the target are those whose id is in ``target_ids``, the background are all.

    Each is scored as if it belonged to neither, so members of the target and
    others like them score alike. The columns are those of ``score_texts``.
    """
    chunks = _chunks(documents)
    # Only ids are joined, so no text has to move.
    places = chunks.select("chunk", F.posexplode("ids").alias("place", "doc_id")).join(target_ids.select("doc_id"), "doc_id", "left_semi")
    places = stored(places.groupBy("chunk").agg(F.collect_list("place").alias("places")), "places")
    chunks = _belonging(chunks.join(places, "chunk", "left"), F.coalesce("places", _no_places()), 1)
    return _score(chunks, chunks)


def target_likeness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each document is like those labelled as good, compared with the whole corpus."""
    return score_members(read_texts(spark, base_dir, "documents"), read_texts(spark, base_dir, "labels").where("quality = 1"))
