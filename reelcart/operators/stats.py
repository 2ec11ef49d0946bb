"""Distributed summary statistics, exact order statistics and histograms.

``percentile`` and ``df.summary()`` are not used for exact quartiles: the
first keeps every distinct value of a group in one aggregation buffer, the
second only approximates. Exact quantiles here come from (value, count) pairs
that are range-partitioned by value: the partitions' totals tell which of them
hold the wanted ranks, and only those are ranked, each in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from reelcart.operators.relational import exact_mean_as_double, exact_sum_as_double
from reelcart.session import ensure_checkpoint_dir


def ranged_value_counts(df: DataFrame, col: str) -> DataFrame:
    """``(col, _n, _part)``: each distinct non-NULL value, its number of rows and its value range.

    Ranges are partitions in ascending order. The checkpoint fixes what each
    one holds, also when an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.repartitionByRange(col).withColumn("_part", F.spark_partition_id()).checkpoint()


def values_at_ranks(counts: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, float]:
    """Values at 0-based ``ranks`` in ascending order, from :func:`ranged_value_counts`.

    Repeated values count once per row. Only the selected values reach the
    Spark driver.
    """
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    wanted = F.array(*[F.lit(r).cast("bigint") for r in sorted(set(ranks))])
    within = lambda start, n: F.filter(wanted, lambda r: (r >= start) & (r < start + n))
    start = F.coalesce(F.sum("_total").over(earlier), F.lit(0))
    totals = counts.groupBy("_part").agg(F.sum("_n").alias("_total")).withColumn("_start", start)
    holding = totals.where(F.size(within(F.col("_start"), F.col("_total"))) > 0).select("_part", "_start")
    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy("_part").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = counts.join(holding, "_part").withColumn("_before", F.col("_start") + before)
    found = ranked.select(F.explode(within(F.col("_before"), F.col("_n"))).alias("rank"), F.col(col).alias("value"))
    return {r["rank"]: r["value"] for r in found.collect()}


def _interpolated(values: dict[int, float], probs: Sequence[float], n: int) -> list[float | None]:
    out = []
    for q in probs:
        pos = q * (n - 1)
        lo_v, hi_v = values[math.floor(pos)], values[math.ceil(pos)]
        out.append(lo_v + (hi_v - lo_v) * (pos - math.floor(pos)))
    return out


def _wanted_ranks(probs: Sequence[float], n: int) -> list[int]:
    ranks = set()
    for q in probs:
        pos = q * (n - 1)
        ranks.update({math.floor(pos), math.ceil(pos)})
    return sorted(ranks)


def _moments(c: Column, extra=()) -> list:
    return [
        F.count(c).alias("count"),
        exact_mean_as_double(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
        *extra,
    ]


def summary_statistics(
    df: DataFrame, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75), exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """One row: count, mean, std, min, quartiles (p25, p50, p75 by default), max of ``col``.

    The mean is an exact decimal sum divided once; ``std`` is the sample
    deviation (NULL for one value). In the exact mode everything comes from
    stored (value, count) pairs: one aggregation for count, mean and
    extremes, one for the deviation (decimal sum, so independent of
    partitioning) and exact quartiles by :func:`values_at_ranks`. With
    ``exact=False`` one pass gives quartiles within ``1/accuracy`` of the rank.
    """
    c = F.col(col)
    names = [f"p{int(round(q * 100))}" for q in probs]
    if not exact:
        approx = F.approx_percentile(c, list(probs), accuracy).alias("_q")
        base = df.agg(*_moments(c, [approx]))
        quant_cols = [F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)]
        return base.select(
            F.col("count").cast("bigint").alias("count"), "mean", "std", "min", *quant_cols, "max"
        )
    counts = ranged_value_counts(df.select(c.cast("double").alias(col)), col)
    v, n = F.col(col), F.col("_n")
    # Exact weighted sum: decimal(13,0) * decimal(24,10) fits decimal(38,10).
    weighted = n.try_cast("decimal(13,0)") * v.try_cast("decimal(24,10)")
    total = F.try_sum(weighted)
    fits = (F.count(weighted) == F.count(v)) & total.isNotNull()
    rows = F.sum(n)
    mean = F.when(fits, (total / rows.cast("decimal(20,0)")).cast("double")).otherwise(
        F.sum(v * n) / rows
    )
    m = counts.agg(
        rows.alias("count"), mean.alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
    ).first()
    count = m["count"] or 0
    std = None
    if count > 1:
        # Squared deviations weighted by their counts, summed as decimals,
        # so the deviation does not depend on partitioning.
        squares = (v - F.lit(m["mean"])) * (v - F.lit(m["mean"])) * n
        total_sq = counts.agg(exact_sum_as_double(squares).alias("ss")).first()["ss"]
        std = math.sqrt(total_sq / (count - 1))
    if count:
        qs = _interpolated(values_at_ranks(counts, col, _wanted_ranks(probs, count)), probs, count)
    else:
        qs = [None for _ in probs]
    m = {"count": count, "mean": m["mean"], "min": m["min"], "max": m["max"]}
    row = (m["count"], m["mean"], std, m["min"], *qs, m["max"])
    fields = ["count bigint", "mean double", "std double", "min double",
              *[f"{nm} double" for nm in names], "max double"]
    return df.sparkSession.createDataFrame([row], ", ".join(fields))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum of ``col``.

    Bins include their lower edge; the last also includes the maximum. A
    constant column is widened by 0.5 on each side. Empty bins are kept with a
    count of 0; with no values there are no rows.

    Values are first reduced to (value, count) pairs; the bounds (a scalar
    subquery) and the binning both read those pairs, so the input is scanned
    once. Empty bins come from a union with the bin domain, not a join.
    """
    c = F.col(col)
    spark: SparkSession = df.sparkSession
    counts = df.where(c.isNotNull()).groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    # The bounds refer to the counts, which keeps the value-count aggregate in
    # the subquery; its exchange is then shared with the binning below.
    present = F.when(F.col("_n") > 0, F.col("_v"))
    bounds = counts.select(F.struct(F.min(present).alias("lo"), F.max(present).alias("hi"))).scalar()
    lo0, hi0 = bounds.getField("lo"), bounds.getField("hi")
    lo = F.when(lo0 == hi0, lo0 - F.lit(0.5)).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + F.lit(0.5)).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))
    bin_of = F.least(F.floor((F.col("_v") - lo) / width).cast("int") + F.lit(1), F.lit(bins))
    filled = counts.select(bin_of.alias("bin"), "_n")
    domain = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), F.lit(0).cast("bigint").alias("_n"))
    b = F.col("bin")
    per_bin = filled.unionByName(domain).groupBy("bin").agg(F.sum("_n").alias("count"))
    return per_bin.where(lo0.isNotNull()).select(
        b,
        (lo + (b - F.lit(1)).cast("double") * width).alias("lo"),
        (lo + b.cast("double") * width).alias("hi"),
        F.col("count").cast("bigint").alias("count"),
    )


def reindex_to_domain(df: DataFrame, key: str, domain: Sequence) -> DataFrame:
    """One row for each key of ``domain``, in its order, with ``df``'s values or NULL where absent."""
    places = StructType([StructField("_place", IntegerType()), df.schema[key]])
    places = df.sparkSession.createDataFrame(list(enumerate(domain)), places)
    return places.join(df, key, "left").orderBy("_place").drop("_place")
