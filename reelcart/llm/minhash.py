"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.llm.components import connected_components
from reelcart.llm.tables import read_texts, stored
from reelcart.llm.text import find_words, mix, shingle_hashes, text_slices, word_hashes

#: Minima per document; two documents share one with the probability of their similarity.
HASHES = 128
#: Minima per band. At a similarity of 0.8, all 25 bands differ for one pair in 20,000.
BAND_ROWS = 5
BANDS = HASHES // BAND_ROWS
#: Low bits kept of each minimum.
BITS = 2
#: Estimates may be this far below the threshold before a pair is given up (four standard deviations).
MARGIN = 0.17
#: Documents on either side of one block of comparisons.
BLOCK = 512
#: Members of a band that one task looks at before blocks are formed, about.
PART = 500

_U64 = np.uint64
_FACTORS = np.random.default_rng(10).integers(1, 1 << 62, HASHES, dtype=_U64) * _U64(2) + _U64(1)
_TERMS = np.random.default_rng(11).integers(0, 1 << 63, HASHES, dtype=_U64)
_WORDS = HASHES * BITS // 64
_SIGNATURE = [f"s{i}" for i in range(_WORDS)]


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text, sorted: the first row, the hashes and where each row's begin."""
    for row, data, offsets in text_slices(column):
        words = find_words(data, offsets)
        hashes, text = shingle_hashes(word_hashes(data, words), words.first, size)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield row, hashes[new], np.searchsorted(text[new], np.arange(len(offsets) - 1))


def minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The minima of each set under every hash function; sets must not be empty."""
    out = np.empty((len(starts), HASHES), dtype=_U64)
    for i in range(HASHES):
        out[:, i] = np.minimum.reduceat(hashes * _FACTORS[i] + _TERMS[i], starts)
    return out


def pack_low_bits(values: np.ndarray) -> np.ndarray:
    """The low bits of all minima, side by side in a few 64-bit integers."""
    fields = (values >> _U64(8)) & _U64((1 << BITS) - 1)
    shifts = np.arange(0, 64, BITS, dtype=_U64)
    return np.bitwise_or.reduce(fields.reshape(len(values), _WORDS, 64 // BITS) << shifts, axis=2)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band, equal for documents whose minima agree in the whole band."""
    keys = np.empty((len(values), BANDS), dtype=_U64)
    for band in range(BANDS):
        key = np.full(len(values), band + 1, dtype=_U64)
        for i in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
            key = mix(key * _FACTORS[0] + values[:, i])
        keys[:, band] = key
    return keys


def _sketch(size: int):
    """Map ``id, text`` to set size, two sums that tell sets apart, signature and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, starts in shingle_sets(batch.column(1), size):
                n = np.diff(np.append(starts, len(hashes)))
                full = np.flatnonzero(n)
                sums = np.zeros((2, len(n)), dtype=_U64)
                signature = np.zeros((len(n), _WORDS), dtype=_U64)
                lengths, keys = np.where(n > 0, BANDS, 0), np.zeros((0, BANDS), dtype=_U64)
                if len(full):
                    sums[0, full] = np.add.reduceat(hashes, starts[full])
                    sums[1, full] = np.add.reduceat(mix(hashes ^ _TERMS[0]), starts[full])
                    values = minima(hashes, starts[full])
                    signature[full], keys = pack_low_bits(values), band_keys(values)
                bands = pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(lengths)).astype(np.int32), keys.reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)), pa.array(n.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums),
                     *(pa.array(np.ascontiguousarray(signature[:, i]).view(np.int64)) for i in range(_WORDS)), bands],
                    ["id", "n_shingles", "sum0", "sum1", *_SIGNATURE, "bands"])
    return run


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(a) + len(b) - common)


def _similar(size: int, percent: int):
    """Keep the pairs ``a, b, text_a, text_b`` whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column):
            for _, hashes, starts in shingle_sets(column, size):
                yield from np.split(hashes, starts[1:])

        for batch in batches:
            keep = []
            for a, b in zip(sets(batch.column(2)), sets(batch.column(3))):
                keep.append(similar(a, b, percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _links_between(size: int, percent: int):
    """Compare the members apart from a band's main component with others, if their components differ."""

    def compare(group: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        apart = rows["apart"].to_numpy()
        a, b = np.flatnonzero(apart), np.flatnonzero(~apart)
        component = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
        n = rows["n_shingles"].to_numpy()
        bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        agree = np.full((len(a), len(b)), HASHES, dtype=np.int64)
        for name in _SIGNATURE:
            bits = rows[name].to_numpy().view(_U64)
            bits = bits[a, None] ^ bits[b]
            agree -= np.bitwise_count((bits | bits >> _U64(1)) & _U64(0x5555555555555555))
        chance = 1 / (1 << BITS)
        likely = (agree / HASHES - chance) / (1 - chance) >= percent / 100 - MARGIN
        likely &= component[a, None] != component[b]
        likely &= 100 * np.minimum(n[a, None], n[b]) >= percent * np.maximum(n[a, None], n[b])
        for keys in bands.T:
            if keys[0] == group[0].as_py():
                break
            likely &= keys[a, None] != keys[b]  # these met in an earlier band
        i, j = np.nonzero(likely)
        best = np.argsort(-agree[i, j], kind="stable")
        sets = [s for _, h, starts in shingle_sets(rows["text"].combine_chunks(), size) for s in np.split(h, starts[1:])] if len(i) else []
        joined, links = list(range(len(rows))), []

        def top(x: int) -> int:
            while joined[x] != x:
                joined[x] = x = joined[joined[x]]
            return x

        for x, y in zip(a[i[best]].tolist(), b[j[best]].tolist()):
            one, other = top(component[x]), top(component[y])
            if one != other and similar(sets[x], sets[y], percent):
                joined[one] = other
                links.append((x, y))
        x, y = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": rows["id"].take(pa.array(x)), "b": rows["id"].take(pa.array(y))})
    return compare


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity from the low bits that agree, less those that agree by chance."""
    differ = []
    for name in _SIGNATURE:
        bits = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differ.append(F.bit_count(either))
    chance = 1 / (1 << BITS)
    return (1 - reduce(lambda x, y: x + y, differ) / HASHES - chance) / (1 - chance)


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a similarity of at least ``percent``.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id,
    n_shingles, component_id, kept``; ``component_id`` is the smallest doc_id
    reachable over links. Texts with fewer words than a shingle have one
    shingle; empty and NULL texts have none and link with nothing.

    1. Documents with equal sets form one class, which goes on as one row.
    2. Classes that agree in a band are candidates. Each is first compared
       with the first class of its band, not with all, so a large group costs
       one comparison per member and band at most.
    3. Where a band still holds several components, the members outside the
       first one's component are compared with all members of the band, in
       blocks of bounded size. Pairs that the estimate leaves possible are
       checked inside the task and only links that join components are
       written, so none between components is lost and no pairs are listed.

    Every link is confirmed on the full sets of the two texts. Repeated texts
    are equal sets; ``doc_id`` must be unique; an empty table gives an empty
    result.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    signature = ", ".join(f"{s} bigint" for s in _SIGNATURE)
    sketches = stored(texts.mapInArrow(
        _sketch(shingle_words), f"id {key}, n_shingles bigint, sum0 bigint, sum1 bigint, {signature}, bands array<bigint>"), "sketches")

    same = ["n_shingles", "sum0", "sum1"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(
        F.min("id").alias("first"), *(F.any_value(s).alias(s) for s in [*_SIGNATURE, "bands"]))
    classes = stored(classes, "classes")
    banded = classes.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    # Written out, so that adaptive execution can split the join where one band holds many classes.
    members = stored(banded.join(stored(shared, "heads"), "band"), "bands")

    suspects = stored(texts.join(members.select("id").distinct(), "id", "left_semi"), "suspects")

    def confirmed(pairs: DataFrame) -> DataFrame:
        one = suspects.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        other = suspects.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        full = pairs.select("a", "b").distinct().join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
        return stored(full.mapInArrow(_similar(shingle_words, percent), f"a {key}, b {key}"), "links")

    possible = percent / 100 - MARGIN
    signed = classes.select(F.col("first").alias("of"), F.struct(*_SIGNATURE).alias("signature"))

    def sign(frame: DataFrame, id_column: str, name: str) -> DataFrame:
        return frame.join(signed.withColumnRenamed("signature", name), F.col(id_column) == F.col("of")).drop("of")

    heads = members.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    heads = sign(sign(heads, "a", "p"), "b", "q").where(estimated_similarity("p", "q") >= possible)
    links = confirmed(heads)

    # The members of a large band are dealt out in parts, and each part gets a copy of what belongs to the whole band.
    parts = F.ceil(F.col("n") / PART).cast("int")
    copies = F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
    at = members.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    at = stored(at.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")), "placed")
    main = at.where("id = head").select("band", F.col("component").alias("main"), copies)
    apart = F.col("component") != F.col("main")
    mixed = at.join(main, ["band", "part"]).withColumn("apart", apart)
    blocks = mixed.groupBy("band").agg(
        F.ceil(F.count_if("apart") / BLOCK).cast("int").alias("rows"), F.ceil(F.count("*") / BLOCK).cast("int").alias("columns"),
        F.max("n").alias("n")).where("rows > 0")
    mixed = mixed.drop("n").join(blocks.select("band", "rows", "columns", copies), ["band", "part"])
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = mixed.where("apart").select("id", "component", "band", F.lit(True).alias("apart"), place("rows").alias("row"), every("columns").alias("column"))
    sides = sides.unionByName(mixed.select(
        "id", "component", "band", F.lit(False).alias("apart"), place("columns").alias("column"), every("rows").alias("row")))
    full = suspects.join(classes.select(F.col("first").alias("id"), "n_shingles", *_SIGNATURE, "bands"), "id")
    links = links.unionByName(stored(sides.join(full, "id").groupBy("band", "row", "column").applyInArrow(
        _links_between(shingle_words, percent), f"a {key}, b {key}"), "links"))

    found = connected_components(links)
    places = classes.select(*same, "first").join(found.withColumnRenamed("id", "first"), "first", "left")
    places = places.select(*same, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.select("id", *same).join(places, same, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their distinct word pairs."""
    return near_duplicates(read_texts(spark, base_dir, "documents"), shingle_words=2)
