"""Relational building blocks shared by the domain queries.

The operators are written so that a hot key (one user, movie or product
holding a large share of the rows) never lands whole in one task: counts of
distinct things aggregate in two steps, the second one combining map-side
before its shuffle, and top-per-group picks use aggregation rather than a
window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of a projection (a shuffle on all its columns)."""
    return df.select(*cols).distinct()


def count_distinct_by(
    df: DataFrame, group_cols: Sequence[str], distinct_cols: Sequence[str], name: str
) -> DataFrame:
    """Exact number of distinct ``distinct_cols`` tuples per group.

    Step one removes repeats with a shuffle on the full tuple, which spreads
    evenly; step two counts per group with a map-side partial count, so a
    group holding a third of all rows only sends one row per map task.
    """
    return (
        df.select(*group_cols, *distinct_cols)
        .distinct()
        .groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias(name))
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a per-task top-k and a merge)."""
    return df.orderBy(*order).limit(k)


def order_bounded(df: DataFrame, *order) -> DataFrame:
    """Order a result whose size is bounded (months, hours, a top-k and its rows).

    The rows are shuffled into one partition and sorted there, which skips
    the sampling job of a range-partitioned global sort. A shuffle rather
    than ``coalesce(1)``: the stages that produce the result keep all their
    tasks, only the bounded result meets in one. Only for results whose row
    count cannot grow with the data.
    """
    return df.repartition(1).orderBy(*order)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]], cols: Sequence[str]
) -> DataFrame:
    """One row per group: the first in ``order`` (``(column, ascending)`` pairs).

    Written as ``min(struct(order..., cols...))``: a partial aggregate runs
    before the shuffle, so even a huge group costs one row per map task.
    Descending columns must be numeric (they are negated).
    """
    fields = []
    for i, (name, ascending) in enumerate(order):
        value = F.col(name) if ascending else -F.col(name)
        fields.append(value.alias(f"_o{i}"))
    payload = [F.col(c).alias(c) for c in cols]
    best = F.min(F.struct(*fields, *payload)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Up to ``n`` rows per group by ``order`` (row_number; Spark adds a partial group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def keys_with_all_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    required: Sequence[str],
    ignore_case: bool = False,
) -> DataFrame:
    """Relational division: the ``keys`` whose rows carry every value in ``required``.

    One flag per required value is OR-ed per key (a partial aggregate), so the
    cost does not depend on how many rows a key has.
    """
    value = F.lower(F.col(value_col)) if ignore_case else F.col(value_col)
    wanted = [v.lower() if ignore_case else v for v in required]
    flags = [F.max((value == F.lit(v)).cast("int")).alias(f"_has{i}") for i, v in enumerate(wanted)]
    found = df.where(value.isin(*wanted)).groupBy(*keys).agg(*flags)
    cond = F.lit(True)
    for i in range(len(wanted)):
        cond = cond & (F.col(f"_has{i}") == 1)
    return found.where(cond).select(*keys)


def pair_counts(
    entries: DataFrame, group_keys: Sequence[str], item_col: str, weight_col: str | None = None
) -> DataFrame:
    """Weighted co-occurrence of items within groups: ``(item1, item2, count)``, item1 < item2.

    ``entries`` must already be aggregated to one row per (group, item) with
    an optional multiplicity ``weight_col``; a pair within a group then scores
    ``weight1 * weight2``. Repeated rows are never joined one by one, so the
    join only grows with the distinct items of each group.
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    left = entries.select(*group_keys, F.col(item_col).alias("item1"), w.alias("w1"))
    right = entries.select(*group_keys, F.col(item_col).alias("item2"), w.alias("w2"))
    joined = left.join(right, on=list(group_keys), how="inner").where(F.col("item1") < F.col("item2"))
    return joined.groupBy("item1", "item2").agg(
        F.sum(F.col("w1").cast("bigint") * F.col("w2").cast("bigint")).alias("count")
    )


def mean_of_ints_rounded(sum_col: Column, count_col: Column, scale: int) -> Column:
    """Exact mean of integers rounded half away from zero, as ``double``."""
    exact = sum_col.cast("decimal(20,0)") / count_col.cast("decimal(20,0)")
    return F.round(exact, scale).cast("double")


def exact_decimal_mean(c: Column, scale: int, precision: int) -> Column:
    """Exact mean of a decimal column rounded half away from zero to ``scale`` places.

    The sum is divided once with a wide scale, so there is no double rounding;
    NULL when every value is NULL.
    """
    return F.round(F.sum(c) / F.count(c).cast("decimal(20,0)"), scale).cast(
        f"decimal({precision},{scale})"
    )


def exact_sum_as_double(c: Column, scale: int = 10) -> Column:
    """Sum of money amounts as decimal, returned as double.

    Double addition depends on the order in which partitions meet; summing
    decimals makes the total independent of partitioning and retries. If a
    value or the total does not fit ``decimal(38, scale)``, the group falls
    back to a double sum rather than failing or dropping the value.
    """
    value = c.cast("double")
    as_dec = value.try_cast(f"decimal(38,{scale})")
    total = F.try_sum(as_dec)
    fits = (F.count(as_dec) == F.count(value)) & total.isNotNull()
    return F.when(fits, total.cast("double")).otherwise(F.sum(value))


def exact_mean_as_double(c: Column, scale: int = 10) -> Column:
    """Mean computed as one decimal division of the exact sum (see :func:`exact_sum_as_double`)."""
    value = c.cast("double")
    as_dec = value.try_cast(f"decimal(38,{scale})")
    total = F.try_sum(as_dec)
    fits = (F.count(as_dec) == F.count(value)) & total.isNotNull()
    exact = (total / F.count(value).cast("decimal(20,0)")).cast("double")
    return F.when(fits, exact).otherwise(F.avg(value))


def top_pair_counts(
    entries: DataFrame,
    group_keys: Sequence[str],
    item_col: str,
    weight_col: str,
    k: int,
    seed_items: int = 256,
) -> DataFrame:
    """The ``k`` highest :func:`pair_counts`, computed without pairing every item.

    An item's pair count with any partner is at most ``bound(item)``, the sum
    over its groups of its weight times the group's largest weight. Pairs
    among the ``seed_items`` items with the largest bounds give a threshold
    (the k-th best seed count); only items whose bound reaches it can belong
    to the answer, so only those are paired. The result is exact, ties
    included. ``entries`` is cached while the passes run and the ``k`` rows
    are returned as a small DataFrame.
    """
    spark = entries.sparkSession
    item_type = entries.schema[item_col].dataType
    entries = entries.persist(StorageLevel.MEMORY_AND_DISK)
    bounds = None
    try:
        weight = F.col(weight_col)
        group_max = entries.groupBy(*group_keys).agg(F.max(weight).alias("_gmax"))
        bounds = (
            entries.join(group_max, list(group_keys), "inner")
            .groupBy(item_col)
            .agg(F.sum(weight.cast("bigint") * F.col("_gmax").cast("bigint")).alias("_bound"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        seeds = top_k(bounds, [F.desc("_bound"), F.asc(item_col)], seed_items).select(item_col)
        seed_entries = entries.join(F.broadcast(seeds), item_col, "left_semi")
        seed_best = top_k(pair_counts(seed_entries, group_keys, item_col, weight_col), [F.desc("count")], k)
        counts = [r["count"] for r in seed_best.collect()]
        threshold = counts[-1] if len(counts) == k else 1
        pruned_items = bounds.where(F.col("_bound") < threshold).count()
        if pruned_items:
            survivors = bounds.where(F.col("_bound") >= threshold).select(item_col)
            candidates = entries.join(survivors, item_col, "left_semi")
        else:
            candidates = entries
        pairs = pair_counts(candidates, group_keys, item_col, weight_col)
        best = top_k(pairs, [F.desc("count"), F.asc("item1"), F.asc("item2")], k).collect()
    finally:
        if bounds is not None:
            bounds.unpersist()
        entries.unpersist()
    schema = StructType([
        StructField("item1", item_type), StructField("item2", item_type), StructField("count", LongType()),
    ])
    return spark.createDataFrame([tuple(r) for r in best], schema)
