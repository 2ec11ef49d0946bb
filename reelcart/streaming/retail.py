"""Streamed retail ingest and running monthly revenue.

Monthly order-line files land in a folder. Each new file is cleaned exactly
as the batch load does and appended to the year/month partitioned dataset
through the file sink, whose commit log makes every batch land once even
across restarts. Dropped lines are counted per batch as observed metrics.
Revenue per order year and month is kept as streaming state, so a line that
arrives in a later month's file still counts in its own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from reelcart import schemas
from reelcart.operators.relational import exact_sum_as_double
from reelcart.plans.retail import LOAD_CLEAN_SQL, load_clean, load_keep_condition, read_sales
from reelcart.session import work_dir
from reelcart.streaming.sinks import (
    BatchCounts,
    compact_upsert_log,
    file_stream,
    latest_values,
    prefer_rocksdb_state,
    upsert_log_writer,
)

REVENUE_SCHEMA = StructType([
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("total", DoubleType()),
])


def order_line_stream(spark: SparkSession, source_dir: str, glob: str = "order_lines.parquet*",
                      max_bytes_per_batch: int | None = None, recursive: bool = False) -> DataFrame:
    """Raw order-line files as they arrive, with the declared all-text schema."""
    return file_stream(spark, schemas.ORDER_LINES, source_dir, glob, max_bytes_per_batch, recursive)


def run_retail_ingest(
    spark: SparkSession, source_dir: str, dataset_dir: str, checkpoint_dir: str,
    glob: str = "order_lines.parquet*", max_bytes_per_batch: int | None = None, recursive: bool = False,
    counts_dir: str | None = None,
) -> list[dict]:
    """Append the cleaned lines of every file available now; return the line counts of every batch so far.

    The counts are kept in ``counts_dir``, by default beside the dataset, one row per batch.
    """
    counts = BatchCounts(spark, counts_dir or f"{dataset_dir.rstrip('/')}-batches", "cleaning", ["rows_before", "rows_after"])
    raw = order_line_stream(spark, source_dir, glob, max_bytes_per_batch, recursive)
    counted = raw.observe(
        "cleaning",
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(load_keep_condition()).alias("rows_after"),
    )
    with counts.listening():
        query = (
            load_clean(counted).writeStream.format("parquet")
            .outputMode("append")
            .partitionBy("year", "month")
            .option("path", dataset_dir)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return counts.rows()


def monthly_revenue_updates(raw: DataFrame) -> DataFrame:
    """Running revenue per order year and month over a stream of raw lines."""
    sales = load_clean(raw).where(F.col("year").isNotNull())
    amount = F.col("quantity_ordered") * F.col("price_each")
    return sales.groupBy("year", "month").agg(exact_sum_as_double(amount).alias("total"))


def run_monthly_revenue_stream(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    glob: str = "order_lines.parquet*", max_bytes_per_batch: int | None = None, recursive: bool = False,
) -> None:
    """Process every order-line file available now into the revenue log, then stop."""
    prefer_rocksdb_state(spark)
    updates = monthly_revenue_updates(order_line_stream(spark, source_dir, glob, max_bytes_per_batch, recursive))
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert_log_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_monthly_revenue(spark: SparkSession, output_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Latest revenue per order year and month written by :func:`run_monthly_revenue_stream`."""
    return latest_values(spark, output_dir, ["year", "month"], ["total"], REVENUE_SCHEMA, snapshot_dir)


def compact_monthly_revenue(spark: SparkSession, output_dir: str, snapshot_dir: str,
                            previous_snapshot: str | None = None) -> int | None:
    """Snapshot the current totals so that later reads skip the batches it covers."""
    return compact_upsert_log(spark, output_dir, ["year", "month"], ["total"], REVENUE_SCHEMA,
                              snapshot_dir, previous_snapshot)


def retail_stream_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the order-line files into a new partitioned dataset. Reads ``order_lines`` files."""
    folder = work_dir(spark, "retail-stream")
    run_retail_ingest(spark, base_dir, f"{folder}/sales", f"{folder}/checkpoint")
    return read_sales(spark, f"{folder}/sales")


def monthly_revenue_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the order-line files, keeping revenue per order year and month.

    Reads ``order_lines`` files.
    """
    folder = work_dir(spark, "revenue-stream")
    run_monthly_revenue_stream(spark, base_dir, f"{folder}/revenue", f"{folder}/checkpoint")
    return current_monthly_revenue(spark, f"{folder}/revenue")



RETAIL_STREAM_INGEST_SQL = LOAD_CLEAN_SQL

MONTHLY_REVENUE_STREAM_SQL = f"""
SELECT year, month,
  CAST(sum(CAST(quantity_ordered * price_each AS DECIMAL(38,10))) AS DOUBLE) AS total
FROM ({LOAD_CLEAN_SQL}) WHERE year IS NOT NULL GROUP BY year, month
"""
