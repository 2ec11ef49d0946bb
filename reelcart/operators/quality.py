"""Data-quality audits for constraints that an export did not enforce.

Each audit is a small aggregate report, so it can run over whole tables:
duplicate keys (primary and unique constraints), orphan references
(foreign keys) and NULL counts (NOT NULL columns).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(
    df: DataFrame, keys: Sequence[str | Column], count_name: str = "count", min_count: int = 2
) -> DataFrame:
    """Key values that occur at least ``min_count`` times, with their number of rows."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= min_count)
    )


def orphan_count(
    child: DataFrame, parent: DataFrame, child_keys: Sequence[str], parent_keys: Sequence[str]
) -> DataFrame:
    """One row, ``orphans``: child rows whose key matches no parent key exactly.

    Keys with a NULL part are never orphans. Child keys are counted before the
    anti join, so a hot key enters the join as one row with its count.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in child_keys])
    child_counts = (
        child.where(not_null)
        .groupBy(*child_keys)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    parent_keys_df = parent.select(
        *[F.col(p).alias(c) for c, p in zip(child_keys, parent_keys)]
    ).distinct()
    missing = child_counts.join(parent_keys_df, list(child_keys), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"))


def null_counts(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """``(table_name, column_name, nulls)`` for each column, from one pass over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], list(cols), "column_name", "nulls").select(
        F.lit(table_name).alias("table_name"),
        F.col("column_name"),
        F.col("nulls").cast("bigint").alias("nulls"),
    )
