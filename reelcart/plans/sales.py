"""Frequent product sets, and quantiles of line amounts from stored monthly summaries."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.plans.retail import LOAD_CLEAN_SQL, load_clean, statistics_lines
from reelcart.session import work_dir
from reelcart.sources.tables import read_table

#: Size of a quantile summary; ranks are then off by about 0.3 % of the lines, and a month takes some 30 KB.
SKETCH_SIZE = 1024


def product_itemsets(sales: DataFrame, min_size: int = 3, min_orders: int = 2) -> DataFrame:
    """Sets of at least ``min_size`` products that at least ``min_orders`` orders hold whole.

    Found by FP-growth: orders are dealt out by their rarer products, and each
    task grows the sets that end with its products from a compressed tree of
    shared beginnings.
    """
    baskets = sales.where("product IS NOT NULL").groupBy("order_id").agg(F.collect_set("product").alias("items"))
    orders = baskets.count()
    if not orders:
        return baskets.select(F.col("items").alias("products"), F.lit(0).cast("bigint").alias("num_orders"))
    # The library rounds up the smallest share of orders; half an order less keeps that exact.
    model = FPGrowth(minSupport=(min_orders - 0.5) / orders, minConfidence=1.0).fit(baskets)
    found = model.freqItemsets.where(F.size("items") >= min_size)
    return found.select(F.array_sort("items").alias("products"), F.col("freq").alias("num_orders"))


PRODUCT_ITEMSETS_SQL = f"""
WITH RECURSIVE b AS (SELECT DISTINCT order_id, product FROM ({LOAD_CLEAN_SQL})),
s AS (SELECT order_id, [product] AS products FROM b
      UNION ALL SELECT s.order_id, list_append(products, product)
      FROM s JOIN b ON s.order_id IS NOT DISTINCT FROM b.order_id AND product > products[-1])
SELECT products, count(*) AS num_orders FROM s WHERE len(products) >= 3 GROUP BY products HAVING count(*) >= 2
"""


def store_amount_sketches(lines: DataFrame, path: str) -> None:
    """Write one row per calendar month: number of lines, extremes and a quantile summary of their amounts."""
    lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count("amount").alias("count"), F.min("amount").alias("min"), F.max("amount").alias("max"),
        F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("sketch")).write.parquet(path)


def amount_quantiles(sketches: DataFrame) -> DataFrame:
    """Approximate quartiles of each month, each year and all lines, from the stored summaries alone."""
    period = F.when(F.grouping("year") == 1, "all").when(F.grouping("month") == 1, F.format_string("%04d", "year")).otherwise(
        F.format_string("%04d-%02d", "year", "month"))
    merged = sketches.rollup("year", "month").agg(
        period.alias("period"), F.sum("count").alias("count"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")).where("count > 0")
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("period", "count", "min", quantile(0.25).alias("p25"), quantile(0.5).alias("p50"), quantile(0.75).alias("p75"), "max")


def product_itemsets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three or more products that at least two orders hold together. Reads ``order_lines``."""
    return product_itemsets(load_clean(read_table(spark, base_dir, "order_lines")))


def amount_quantile_sketches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores a quantile summary of line amounts per month and answers all periods from them. Reads ``order_lines``."""
    path = work_dir(spark, "amount-sketches")
    store_amount_sketches(statistics_lines(read_table(spark, base_dir, "order_lines")), path)
    return amount_quantiles(spark.read.parquet(path))
