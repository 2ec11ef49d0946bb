"""Near-duplicate embeddings by Euclidean p-stable hashing with exact cosine checks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.llm.components import connected_components
from reelcart.llm.tables import read_texts, stored
from reelcart.llm.text import mix

#: Width of a cell on each projection of the unit sphere.
CELL = 2.5
#: Share of the pairs exactly at the threshold that must meet in some table; closer pairs meet more often.
RECALL = 0.99
#: Vectors without relation that may share a cell on average.
CROWD = 1000
#: Rows of one block; larger buckets are compared block by block.
BLOCK = 1024


def collision(distance: float, cell: float = CELL) -> float:
    """Probability that two vectors at this distance fall into one cell of a random projection."""
    ratio = cell / distance
    inside = math.erf(ratio / math.sqrt(2))
    return inside - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2))


def table_shape(n: int, cosine: float) -> tuple[int, int]:
    """Projections per table and number of tables for ``n`` vectors, by the usual rule.

    More vectors need finer cells to keep unrelated ones apart, and finer
    cells need more tables to keep the recall.
    """
    width = max(1, math.ceil(math.log(max(n / CROWD, 1)) / -math.log(collision(math.sqrt(2)))))
    meet = collision(math.sqrt(2 - 2 * cosine)) ** width
    return width, max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - meet)))


@lru_cache(maxsize=4)
def projections(size: int, width: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Random axes, and the random offset of the cells on each."""
    draw = np.random.default_rng([3, size])
    return draw.standard_normal((size, width * tables)), draw.random(width * tables) * CELL


def cell_keys(unit: np.ndarray, width: int, tables: int) -> np.ndarray:
    """The bucket of each vector in each table."""
    axes, shift = projections(unit.shape[1], width, tables)
    cells = np.floor((unit @ axes + shift) / CELL).astype(np.int64).view(np.uint64).reshape(len(unit), tables, width)
    keys = np.tile(np.arange(tables, dtype=np.uint64), (len(unit), 1))
    for i in range(width):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, i])
    return keys.view(np.int64)


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of length one in double precision; shorter ones must have been filled up."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def links_in_block(unit: np.ndarray, weights: np.ndarray, block: np.ndarray, earlier: np.ndarray, cosine: float):
    """Members with links, the weight of their partners, and the first member that each can reach.

    Of two blocks, only pairs between them count. Pairs that share a bucket of
    an ``earlier`` table were found there and are left out.
    """
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    if (block != block[0]).any():
        near &= block[:, None] != block[None, :]
    for keys in earlier.T:
        if not near.any():
            break
        near &= keys[:, None] != keys[None, :]
    at = np.flatnonzero(near.any(axis=1))
    near, least, changed = near[np.ix_(at, at)], np.arange(len(at)), len(at) > 0
    while changed:
        lower = np.minimum(least, np.where(near, least, len(at)).min(axis=1))
        changed = (lower != least).any()
        least = lower
    return at, near @ weights[at], at[least]


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group them by reachability.

    Takes ``vec_id, embedding`` (other columns are ignored) and returns
    ``vec_id, n_links, component_id, kept``. A vector that is NULL, empty or
    zero, or holds NULL or non-finite numbers, links with nothing. Shorter
    vectors count as filled up with zeros.

    Equal vectors go on as one row with a weight. Normalised vectors are
    hashed into buckets of several tables, and the members of a bucket are
    compared exactly, in blocks of bounded size and without writing out the
    pairs. Large buckets take one task for each two blocks. Pairs right at the
    threshold are missed with a probability of 1 %, closer ones less often.
    """
    good = F.expr("embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))"
                  " AND exists(embedding, x -> x <> 0)")
    given = vectors.select("vec_id", F.when(good, F.col("embedding")).alias("v"))
    size = given.agg(F.max(F.size("v"))).first()[0] or 1
    zero = F.array_repeat(F.lit(0).cast(given.schema["v"].dataType.elementType), F.greatest(F.lit(size) - F.size("v"), F.lit(0)))
    given = given.withColumn("v", F.when(F.size("v") < size, F.concat("v", zero)).otherwise(F.col("v")))
    classes = stored(given.where("v IS NOT NULL").groupBy("v").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight")), "vectors")
    width, tables = table_shape(classes.count(), cosine)
    key = given.schema["vec_id"].dataType.simpleString()

    def hash_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = pa.array(list(cell_keys(unit_rows(batch.column(1)), width, tables)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), keys], ["id", "keys"])

    def compare(group: tuple, rows: pa.Table) -> pa.Table:
        unit, ids = unit_rows(rows["v"]), rows["id"]
        keys = cell_keys(unit, width, tables)[:, : group[0].as_py()]
        at, links, least = links_in_block(unit, rows["weight"].to_numpy(), rows["block"].to_numpy(), keys, cosine)
        return pa.table({"a": ids.take(pa.array(at)), "b": ids.take(pa.array(least)), "links": pa.array(links, pa.int64())})

    cells = classes.select("id", "v").mapInArrow(hash_cells, f"id {key}, keys array<bigint>").select(
        "id", F.posexplode("keys").alias("table", "bucket"))
    crowded = cells.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
    placed = cells.join(crowded.where("n > 1").drop("n"), ["table", "bucket"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "table", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = stored(paired.join(classes, "id").groupBy("table", "bucket", "low", "high").applyInArrow(
        compare, f"a {key}, b {key}, links bigint"), "links")

    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    placed = classes.join(links, "id", "left").join(connected_components(found), "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return given.join(placed, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def similar_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups among all embeddings with a cosine of at least 0.9."""
    return similar_vectors(read_texts(spark, base_dir, "embeddings"))
