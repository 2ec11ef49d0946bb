"""Streamed view counts and the view fact table.

Views arrive as Parquet files; the export repeats some rows and delivers
some late. The stream remembers every view key it has seen (state kept per
key, spread over the shuffle partitions), so a repeat counts once however
late it comes, and the checkpoint lets a restarted stream resume exactly
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from reelcart import schemas
from reelcart.session import work_dir
from reelcart.sources.tables import read_table
from reelcart.streaming.sinks import (
    compact_upsert_log,
    ensure_table,
    file_stream,
    in_partitions,
    latest_values,
    merge_insert_new,
    prefer_rocksdb_state,
    read_parquet_or_empty,
    rows_without_match,
    upsert_log_writer,
)

VIEW_COUNTS_SCHEMA = StructType([
    StructField("user_nickname", StringType()),
    StructField("num_views", LongType()),
])


def view_file_stream(spark: SparkSession, source_dir: str, glob: str = "movie_views.parquet*",
                     max_bytes_per_batch: int | None = None, recursive: bool = False) -> DataFrame:
    """Parquet view files as they appear in ``source_dir``, with the declared schema."""
    return file_stream(spark, schemas.MOVIE_VIEWS, source_dir, glob, max_bytes_per_batch, recursive)


def views_per_user_updates(views: DataFrame) -> DataFrame:
    """Running distinct-view count per user over a stream of view rows."""
    return (
        views.dropDuplicates(schemas.VIEW_KEY)
        .groupBy("user_nickname")
        .agg(F.count(F.lit(1)).alias("num_views"))
    )


def run_views_per_user_stream(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    glob: str = "movie_views.parquet*", max_bytes_per_batch: int | None = None, recursive: bool = False,
) -> None:
    """Process every view file available now, then stop; rerun to pick up new files."""
    prefer_rocksdb_state(spark)
    updates = views_per_user_updates(view_file_stream(spark, source_dir, glob, max_bytes_per_batch, recursive))
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert_log_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_views_per_user(spark: SparkSession, output_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Latest count per user written by :func:`run_views_per_user_stream`.

    ``snapshot_dir`` is a folder written by :func:`compact_view_counts`.
    """
    return latest_values(spark, output_dir, ["user_nickname"], ["num_views"], VIEW_COUNTS_SCHEMA, snapshot_dir)


def compact_view_counts(spark: SparkSession, output_dir: str, snapshot_dir: str,
                        previous_snapshot: str | None = None) -> int | None:
    """Snapshot the current counts so that later reads skip the batches it covers."""
    return compact_upsert_log(spark, output_dir, ["user_nickname"], ["num_views"], VIEW_COUNTS_SCHEMA,
                              snapshot_dir, previous_snapshot)


VIEW_FACTS_SCHEMA = StructType(list(schemas.MOVIE_VIEWS.fields) + [
    StructField("export_no", IntegerType()), StructField("view_month", DateType())])


def merge_views(views: DataFrame, target_path: str, export_no: int = 1) -> int:
    """Insert view keys the fact table lacks; repeats and re-runs add nothing.

    ``export_no`` is stored with the keys that this export brings.

    The table is partitioned by view month, so a merge reads back only the
    months that the new views fall in.
    """
    keyed = views.select(*schemas.VIEW_KEY, F.lit(export_no).alias("export_no"), F.trunc("view_date", "month").alias("view_month"))
    return merge_insert_new(keyed, target_path, schemas.VIEW_KEY, partition_col="view_month")


def read_view_facts(spark: SparkSession, target_path: str) -> DataFrame:
    """The view fact table written by :func:`merge_views`."""
    facts = read_parquet_or_empty(spark, target_path, VIEW_FACTS_SCHEMA, ["view_month"])
    return facts.select(*schemas.VIEW_KEY)


def views_per_user_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the view files, counting distinct views per user across batches.

    Reads ``movie_views`` files.
    """
    folder = work_dir(spark, "views-per-user-stream")
    run_views_per_user_stream(spark, base_dir, f"{folder}/counts", f"{folder}/checkpoint")
    return current_views_per_user(spark, f"{folder}/counts")


def views_dedup_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the views into a new month-partitioned fact table, inserting only new keys.

    Reads ``movie_views``.
    """
    target = work_dir(spark, "view-facts")
    merge_views(read_table(spark, base_dir, "movie_views"), target)
    return read_view_facts(spark, target)


def views_dedup_merge_incremental_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the next export of views into the table that holds the first; ``export_no`` tells which brought a key.

    The second export is merged once more, which must insert nothing. Reads
    ``movie_views`` and ``movie_views_update``.
    """
    target = work_dir(spark, "view-facts")
    update = read_table(spark, base_dir, "movie_views_update")
    merge_views(read_table(spark, base_dir, "movie_views"), target)
    merge_views(update, target, 2)
    if repeated := merge_views(update, target, 3):
        raise RuntimeError(f"merging an export again inserted {repeated} views")
    return read_parquet_or_empty(spark, target, VIEW_FACTS_SCHEMA, ["view_month"]).select(*schemas.VIEW_KEY, "export_no")


VIEWS_DEDUP_MERGE_INCREMENTAL_SQL = """
SELECT user_nickname, movie_title, movie_director, view_date, CAST(min(export_no) AS INTEGER) AS export_no
FROM (SELECT *, 1 AS export_no FROM movie_views UNION ALL SELECT *, 2 FROM movie_views_update)
GROUP BY user_nickname, movie_title, movie_director, view_date
"""

VIEWS_PER_USER_STREAM_SQL = """
SELECT user_nickname, count(*) AS num_views
FROM (SELECT DISTINCT user_nickname, movie_title, movie_director, view_date FROM movie_views)
GROUP BY user_nickname
"""

VIEWS_DEDUP_MERGE_SQL = """
SELECT DISTINCT user_nickname, movie_title, movie_director, view_date FROM movie_views
"""


SEEN_VIEWS_SCHEMA = StructType(
    list(schemas.MOVIE_VIEWS.fields)
    + [StructField("batch_id", LongType()), StructField("view_month", DateType())]
)
VIEW_DELTAS_SCHEMA = StructType([
    StructField("user_nickname", StringType()),
    StructField("new_views", LongType()),
    StructField("batch_id", LongType()),
])


def _new_view_keys(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    spark = batch.sparkSession
    keyed = batch.select(*schemas.VIEW_KEY).dropDuplicates(schemas.VIEW_KEY).withColumn(
        "view_month", F.trunc("view_date", "month")
    )
    touched = [r[0] for r in keyed.select("view_month").distinct().collect()]
    seen = spark.read.schema(SEEN_VIEWS_SCHEMA).parquet(seen_path)
    # Keys written by an earlier attempt of this same batch do not count as
    # seen, so a replayed batch finds the same new keys again.
    earlier = seen.where(in_partitions("view_month", touched) & (F.col("batch_id") < batch_id))
    return rows_without_match(keyed, earlier, schemas.VIEW_KEY).withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def run_views_per_user_by_merge(
    spark: SparkSession, source_dir: str, seen_path: str, deltas_path: str, checkpoint_dir: str,
    glob: str = "movie_views.parquet*", max_bytes_per_batch: int | None = None, recursive: bool = False,
) -> None:
    """Distinct views per user from a stream, keeping seen keys in a table, not in state.

    Each micro-batch finds its new view keys against a month-partitioned table
    (reading only the months it touches), appends the number of new views per
    user tagged with the batch id, then appends the new keys to the table.
    The deltas are written first: until the key append commits, any
    recomputation sees the table as it was before the batch. A replayed batch
    recomputes the same keys and deltas; readers keep one delta per batch and
    user. Nothing is held in streaming state.
    """
    ensure_table(spark, seen_path, SEEN_VIEWS_SCHEMA, ["view_month"])

    def process(batch: DataFrame, batch_id: int) -> None:
        new_keys = _new_view_keys(batch, seen_path, batch_id).persist()
        try:
            deltas = new_keys.groupBy("user_nickname").agg(F.count(F.lit(1)).alias("new_views"))
            deltas.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
                deltas_path
            )
            new_keys.write.mode("append").partitionBy("view_month").parquet(seen_path)
        finally:
            new_keys.unpersist()

    query = (
        view_file_stream(spark, source_dir, glob, max_bytes_per_batch, recursive)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def views_per_user_from_deltas(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Current distinct views per user from the deltas of :func:`run_views_per_user_by_merge`."""
    deltas = read_parquet_or_empty(spark, deltas_path, VIEW_DELTAS_SCHEMA)
    per_batch = deltas.groupBy("batch_id", "user_nickname").agg(F.max("new_views").alias("new_views"))
    return per_batch.groupBy("user_nickname").agg(F.sum("new_views").cast("bigint").alias("num_views"))
