"""Record cleaning: sparse-row removal, constant and statistic fills, ordered ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcart.session import ensure_checkpoint_dir


def null_count(cols: Sequence[str]) -> Column:
    """Number of NULLs among ``cols`` in each row."""
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def drop_sparse_rows(df: DataFrame, cols: Sequence[str], max_nulls: int) -> DataFrame:
    """Keep rows with at most ``max_nulls`` NULLs among ``cols`` (NaN is not NULL)."""
    return df.where(null_count(cols) <= max_nulls)


def drop_rows_with_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def fill_with_statistics(
    df: DataFrame,
    constants: dict[str, object],
    mean_rounded: Sequence[str] = (),
    minimum: Sequence[str] = (),
) -> DataFrame:
    """Fill NULLs: constants, the rounded mean, or the minimum of the column.

    Statistics are computed over ``df`` as given (before any filling) and
    attached as scalar subqueries, so the table is never joined to them. A
    column whose values are all NULL stays NULL. Types are kept.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in constants:
            filled = F.coalesce(c, F.lit(constants[field.name]).cast(field.dataType))
        elif field.name in mean_rounded:
            total = df.select(F.sum(c).cast("decimal(28,0)")).scalar()
            n = df.select(F.count(c).cast("decimal(20,0)")).scalar()
            mean = F.round(total / n, 0)
            filled = F.coalesce(c, mean.cast(field.dataType))
        elif field.name in minimum:
            filled = F.coalesce(c, df.select(F.min(c)).scalar())
        else:
            filled = c
        out.append(filled.alias(field.name))
    return df.select(*out)


def with_ordered_id(df: DataFrame, order_col: str, id_col: str = "id") -> DataFrame:
    """Add a unique ``bigint`` id that increases with ``order_col`` (gaps allowed).

    The rows are range-partitioned and sorted by the key, then numbered with
    ``monotonically_increasing_id``: ids grow with the partition index and the
    position inside it, so no single task ever numbers the whole table.
    """
    ordered = df.orderBy(F.col(order_col).asc())
    return ordered.select(F.monotonically_increasing_id().alias(id_col), *df.columns)


def with_dense_id(df: DataFrame, order_col: str, id_col: str = "id") -> DataFrame:
    """Add ids 0, 1, 2, ... in the order of ``order_col`` (unique keys give a unique order).

    The rows are sorted and written once as a reliable checkpoint, which fixes
    what each partition holds. Rows per partition (one small row per
    partition) give each partition its first id; a row's id is that offset
    plus its position inside the partition. No task ever numbers more than
    its own partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(F.col(order_col).asc()).checkpoint(eager=True)
    part = F.spark_partition_id()
    sizes = sorted(
        (r["_p"], r["_n"]) for r in ordered.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, start = {}, 0
    for p, n in sizes:
        offsets[p] = start
        start += n
    first_id = F.element_at(
        F.create_map(*[x for p, off in offsets.items() for x in (F.lit(p), F.lit(off).cast("bigint"))]), part
    ) if offsets else F.lit(0).cast("bigint")
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    return ordered.select((first_id + position).alias(id_col), *df.columns)
