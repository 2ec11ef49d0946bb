"""Remove long passages that occur more than once, by merging sorted runs of text suffixes.

Only the first ``LENGTH`` bytes of a suffix matter here, and almost all
suffixes can be settled without sorting them:

1. The mark of a suffix is the smallest hash of any ``MARK`` bytes in its
   head. Equal heads have equal marks, so a mark that occurs once settles all
   suffixes that it marks.
2. The others are cut into cells of ``CELL`` neighbouring suffixes, aligned to
   the mark. The bytes that all heads of a cell share tell cells that cannot
   be repeated; the bytes that they cover together tell those that are.
3. What remains lies near the edges of repeated passages. Each task sorts
   these suffixes into a run. Equal heads inside a run are settled there, and
   one of them stands for all. The runs are exchanged front-coded by range, and
   a loser tree merges them, so that equal heads of different runs meet.

Suffixes are compared by a 64-bit hash of their head instead of its 400 bytes,
which makes the exchange fifty times smaller.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.llm.tables import read_texts, stored
from reelcart.llm.text import mix, prefix_hashes, span_hashes, text_slices

#: Bytes that a passage must share with another place.
LENGTH = 400
#: Bytes of the short strings whose smallest hash marks a suffix.
MARK = 64
#: Neighbouring suffixes that are settled together.
CELL = 32
#: Suffixes that one task merges, about.
RANGE = 400_000
#: Suffixes of one run at most.
RUN = 2_000_000

_U64 = np.uint64


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values, from the minima up to and from block edges."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1: len(values)])


def marked_stretches(data: np.ndarray, offsets: np.ndarray, length: int, mark: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring suffixes with the same marking place.

    Returns for each stretch the text, the marking place, the first and last
    suffix (all counted from the start of the text) and the mark.
    """
    if len(data) < length:
        return (*np.zeros((4, 0), np.int64), np.zeros(0, _U64))
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - mark + 1)
    hashes = span_hashes(prefix, at, at + mark)
    low_bits = _U64((1 << len(data).bit_length()) - 1)
    place = (sliding_minimum((hashes & ~low_bits) | at.astype(_U64), length - mark + 1) & low_bits).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[: len(place)] == text[length - 1:]
    edge = np.append(True, place[1:] != place[:-1])
    first = np.flatnonzero(whole & (edge | np.append(True, ~whole[:-1])))
    last = np.flatnonzero(whole & np.append(edge[1:] | ~whole[1:], True))
    owner = text[first]
    start = offsets[owner]
    return owner, place[first] - start, first - start, last - start, hashes[place[first]]


def cells_of(prefix: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray, length: int, cell: int):
    """Cut stretches into cells; returns each cell's stretch, first and last suffix, core and hull hash."""
    low, high = (place - last) // cell, (place - first) // cell
    n = high - low + 1
    stretch = np.repeat(np.arange(len(n)), n)
    index = np.arange(len(stretch)) - np.repeat(np.cumsum(n) - n, n) + low[stretch]
    end = place[stretch] - index * cell
    a, b = np.maximum(first[stretch], end - cell + 1), np.minimum(last[stretch], end)
    core = span_hashes(prefix, end, end - cell + 1 + length)
    hull = span_hashes(prefix, a, b + length)
    return stretch, a, b, mix(core + index.astype(_U64)), mix(hull + (b - a).astype(_U64))


def front_code(keys: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted 64-bit keys without the leading bytes that each shares with the one before, and how many these are."""
    raw = keys.astype(">u8").view(np.uint8).reshape(-1, 8)
    shared = np.zeros(len(keys), dtype=np.uint8)
    shared[1:] = (raw[1:] == raw[:-1]).cumprod(axis=1).sum(axis=1)
    return shared.tobytes(), raw[np.arange(8) >= shared[:, None]].tobytes()


def read_run(shared: bytes, rest: bytes) -> Iterator[tuple[int, int]]:
    """The keys of a front-coded run, each with the number of leading bytes it shares with the one before."""
    at = key = 0
    for known in shared:
        size = 8 - known
        key = (key >> 8 * size << 8 * size) | int.from_bytes(rest[at: at + size])
        at += size
        yield key, known


def merge_runs(runs: list[Iterator[tuple[int, int]]]) -> Iterator[tuple[int, bool]]:
    """Merge sorted runs by a loser tree: yields the run of each key in order, and whether it equals the key before.

    Every waiting key is kept with the number of leading bytes it shares with
    the last key that passed its match. The key that shares more is the smaller
    one, and only keys that share equally many are compared.
    """
    end = (1 << 64, -1)
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(run, end) for run in runs] + [end] * (size - len(runs))
    keys, shares = [k for k, _ in heads], [0 if k < 1 << 64 else -1 for k, _ in heads]

    def play(one: int, other: int) -> tuple[int, int]:
        """Winner and loser; the loser's count is then that of bytes shared with the winner."""
        if shares[one] != shares[other]:
            return (one, other) if shares[one] > shares[other] else (other, one)
        if keys[one] > keys[other]:
            one, other = other, one
        if shares[other] >= 0:
            shares[other] = 8 - ((keys[one] ^ keys[other]).bit_length() + 7) // 8
        return one, other

    losers, level = [0] * size, list(range(size))
    while len(level) > 1:
        results = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[len(results): 2 * len(results)] = [loser for _, loser in results]
        level = [winner for winner, _ in results]
    winner = level[0]
    while shares[winner] >= 0:
        yield winner, shares[winner] == 8
        keys[winner], shares[winner] = next(runs[winner], end)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _stretches(length: int, mark: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                owner, *places, marks = marked_stretches(data, offsets, length, mark)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + row)), *map(pa.array, places), pa.array(marks.view(np.int64))],
                    ["id", "place", "first", "last", "mark"])
    return run


def _by_text(batches: Iterator[pa.RecordBatch]):
    """The id, the prefix hashes and the columns of ``parts`` of each row of ``id, text, parts``."""
    for batch in batches:
        parts = batch.column(2)
        for i, text in enumerate(batch.column(1)):
            fields = parts[i].values
            yield batch.column(0).slice(i, 1), prefix_hashes(np.frombuffer(text.as_buffer(), np.uint8)), [
                fields.field(c).to_numpy() for c in range(fields.type.num_fields)]


def _cells(length: int, cell: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, prefix, (place, first, last) in _by_text(batches):
            _, a, b, core, hull = cells_of(prefix, place, first, last, length, cell)
            yield pa.RecordBatch.from_arrays(
                [name.take(pa.array(np.zeros(len(a), np.int64))), pa.array(a), pa.array(b), pa.array(core.view(np.int64)), pa.array(hull.view(np.int64))],
                ["id", "first", "last", "core", "hull"])
    return run


def _suffix_runs(length: int, ranges: int):
    """Sort the suffixes of a partition; one row per range holds its keys, front-coded, and where they come from.

    Each key is listed once, however many suffixes have it. A row with a
    negative range holds the suffixes whose key occurs more than once here.
    """

    def sorted_run(ids, starts, keys):
        ids, starts, keys = pa.concat_arrays(ids), np.concatenate(starts), np.concatenate(keys)
        order = np.argsort(keys)
        keys = keys[order]
        same = keys[1:] == keys[:-1]
        again = pa.array(order[np.append(False, same) | np.append(same, False)])
        if len(again):
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1 - TaskContext.get().partitionId()], pa.int32()), *[pa.array([b""], pa.binary())] * 2,
                 pa.ListArray.from_arrays([0, len(again)], ids.take(again)),
                 pa.ListArray.from_arrays([0, len(again)], pa.array(starts).take(again))],
                ["range", "shared", "rest", "ids", "starts"])
        first = np.append(True, ~same)
        order, keys = order[first], keys[first]
        bounds = np.searchsorted(keys, np.array([(r << 64) // ranges for r in range(1, ranges)], dtype=_U64))
        for r, (low, high) in enumerate(zip([0, *bounds], [*bounds, len(keys)])):
            if high > low:
                part = pa.array(order[low:high])
                shared, rest = front_code(keys[low:high])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r], pa.int32()), pa.array([shared], pa.binary()), pa.array([rest], pa.binary()),
                     pa.ListArray.from_arrays([0, len(part)], ids.take(part)),
                     pa.ListArray.from_arrays([0, len(part)], pa.array(starts).take(part))],
                    ["range", "shared", "rest", "ids", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, keys, size = [], [], [], 0
        for name, prefix, (first, last) in _by_text(batches):
            n = last - first + 1
            at = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
            ids.append(name.take(pa.array(np.zeros(len(at), np.int64))))
            starts.append(at)
            keys.append(span_hashes(prefix, at, at + length))
            size += len(at)
            if size >= RUN:
                yield from sorted_run(ids, starts, keys)
                ids, starts, keys, size = [], [], [], 0
        if size:
            yield from sorted_run(ids, starts, keys)
    return run


def _repeated(length: int):
    """Merge the runs of one range; returns the suffixes whose key occurs in several, or those already known."""

    def merge(group: tuple, rows: pa.Table) -> pa.Table:
        if group[0].as_py() < 0:
            start = rows["starts"].combine_chunks().flatten()
            return pa.table({"id": rows["ids"].combine_chunks().flatten(), "first": start, "last": start})
        runs = [read_run(s.as_py(), r.as_py()) for s, r in zip(rows["shared"], rows["rest"])]
        sizes = np.array([len(s.as_py()) for s in rows["shared"]])
        taken = (np.cumsum(sizes) - sizes).tolist()
        twice = np.zeros(sizes.sum(), dtype=bool)
        before = 0
        for run, same in merge_runs(runs):
            if same:
                twice[before] = twice[taken[run]] = True
            before = taken[run]
            taken[run] += 1
        at = pa.array(np.flatnonzero(twice))
        start = rows["starts"].combine_chunks().flatten().take(at).to_numpy()
        return pa.table({"id": rows["ids"].combine_chunks().flatten().take(at), "first": start, "last": start})
    return merge


def find_repeats(documents: DataFrame, length: int = LENGTH, mark: int = MARK, cell: int = CELL) -> DataFrame:
    """Every row as ``row`` (its columns without text), ``text``, and ``bytes``, the repeated stretches.

    ``bytes`` (from, to, from, to, ...) covers each byte that lies in any
    ``length`` bytes of UTF-8 that also start at another place, in the same
    text or another. NULL and short texts have none, and an empty table gives
    an empty result. Takes ``doc_id, text`` and any other columns; ``doc_id``
    must be unique, so copies of a text count as repeats only under other ids.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    stretches = stored(texts.mapInArrow(
        _stretches(length, mark), f"id {key}, place bigint, first bigint, last bigint, mark bigint"), "stretches")
    # Written out, so that adaptive execution can split the join where one mark holds many stretches.
    shared = stored(stretches.groupBy("mark").count().where("count > 1").select("mark"), "marks")
    open_stretches = stretches.join(shared, "mark").groupBy("id").agg(F.collect_list(F.struct("place", "first", "last")).alias("parts"))
    suspects = stored(texts.join(open_stretches, "id"), "suspects")
    cells = stored(suspects.mapInArrow(
        _cells(length, cell), f"id {key}, first bigint, last bigint, core bigint, hull bigint"), "cells")

    hulls = stored(cells.groupBy("core", "hull").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("one")), "hulls")
    settled = cells.join(hulls.where("n > 1").select("core", "hull"), ["core", "hull"]).select("id", "first", "last")
    unclear = hulls.groupBy("core").count().where("count > 1").select("core")
    edges = stored(hulls.join(unclear, "core").select("one.*"), "edges")
    ranges = max(1, -(-(edges.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] or 0) // RANGE))
    parts = edges.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("parts"))
    runs = suspects.select("id", "text").join(parts, "id").mapInArrow(
        _suffix_runs(length, ranges), f"range int, shared binary, rest binary, ids array<{key}>, starts array<bigint>")
    merged = runs.groupBy("range").applyInArrow(_repeated(length), f"id {key}, first bigint, last bigint")

    found = settled.unionByName(merged).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("parts"))
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*others).alias("row"), "text").join(found, F.col("row.doc_id") == F.col("id"), "left")
    schema = rows.select("row", "text", F.array().cast("array<bigint>").alias("bytes")).schema
    return rows.select("row", "text", "parts").mapInArrow(_joined(length), schema)


def _joined(length: int):
    """Join overlapping and touching stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for parts in batch.column(2):
                if not parts.is_valid:
                    out.append([])
                    continue
                first = parts.values.field(0).to_numpy()
                end = np.maximum.accumulate(parts.values.field(1).to_numpy() + length)
                gap = np.flatnonzero(first[1:] > end[:-1])
                out.append(np.column_stack([first[np.append(0, gap + 1)], end[np.append(gap, len(end) - 1)]]).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.list_(pa.int64()))], ["row", "text", "bytes"])
    return run


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, digests = [], [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2).to_pylist()):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            edges = [0, *ranges, len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            sizes.append(len(data))
            removed.append(len(data) - len(kept))
            spans.append(len(ranges) // 2)
            digests.append(hashlib.sha256(kept).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the bytes inside passages of 400 bytes that occur elsewhere too, and a digest of the rest."""
    documents = read_texts(spark, base_dir, "documents").select("doc_id", "text")
    key = documents.schema["doc_id"].dataType.simpleString()
    return find_repeats(documents).select("row.doc_id", "text", "bytes").mapInArrow(
        _digest, f"doc_id {key}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
