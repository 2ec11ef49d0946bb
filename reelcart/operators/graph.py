"""Distances in a graph whose links are shared groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcart.session import work_dir


def steps_from(members: DataFrame, group_cols: Sequence[str], item_col: str, start: DataFrame) -> DataFrame:
    """Fewest links from the items in ``start`` to each item, where items of one group are linked.

    ``members`` has one row or more per group and item. A breadth-first search:
    each level is stored as a table and leads to the next one. An item's
    neighbours are at most one level away, so only the last two levels are
    compared with the new one, however many there are. A group is never turned
    into pairs of its items.

    Returns ``item_col, steps`` for every item; ``steps`` is NULL when no chain
    of links leads there. Spark sends small levels to all tasks and shuffles
    large ones. There are as many jobs as levels.
    """
    spark = members.sparkSession
    members = members.select(*group_cols, item_col).distinct()
    folder = work_dir(spark, "search-levels")
    members.write.parquet(f"{folder}/members")
    members = spark.read.schema(members.schema).parquet(f"{folder}/members")

    def store(items: DataFrame, steps: int) -> DataFrame:
        path = f"{folder}/levels/steps={steps}"
        items.select(item_col).distinct().write.parquet(path)
        return spark.read.schema(members.select(item_col).schema).parquet(path)

    steps, before, level = 0, None, store(start, 0)
    while not level.isEmpty():
        groups = members.join(level, item_col, "left_semi").select(*group_cols).distinct()
        found = members.join(groups, list(group_cols), "left_semi").select(item_col).distinct()
        known = level if before is None else level.unionByName(before)
        steps += 1
        before, level = level, store(found.join(known, item_col, "left_anti"), steps)
    levels = spark.read.schema(f"{item_col} {members.schema[item_col].dataType.simpleString()}, steps int").parquet(f"{folder}/levels")
    return members.select(item_col).distinct().join(levels, item_col, "left").select(item_col, F.col("steps"))
