"""Streams read tables stored as folders of part files, and keep the counts of every batch."""

import os

import pytest

from reelcart import schemas
from reelcart.plans import retail
from reelcart.sources.tables import read_table
from reelcart.streaming import retail as retail_stream
from reelcart.streaming import views


@pytest.fixture(scope="module")
def folders(spark, sf_small, tmp_path_factory):
    """The streamed tables as folders of five part files, beside a table with a similar name."""
    base = str(tmp_path_factory.mktemp("tables"))
    for name in ("movie_views", "order_lines"):
        read_table(spark, sf_small, name).repartition(5).write.parquet(f"{base}/{name}.parquet")
    spark.read.parquet(f"{sf_small}/movie_views_update.parquet").write.parquet(f"{base}/movie_views_update.parquet")
    return base


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_folder_tables_equal_batch_results(spark, sf_small, folders):
    raw = read_table(spark, sf_small, "order_lines")
    assert rows(retail_stream.retail_stream_ingest_job(spark, folders)) == rows(retail.load_clean(raw))
    keys = read_table(spark, sf_small, "movie_views").distinct()
    assert rows(views.views_per_user_stream_job(spark, folders)) == rows(keys.groupBy("user_nickname").count())
    revenue = retail_stream.monthly_revenue_stream_job(spark, folders).where("year = 2019").select("month", "total")
    assert rows(revenue) == rows(retail.monthly_revenue_job(spark, sf_small))


def test_counts_of_all_batches_stay(spark, sf_small, folders, scratch):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        args = (spark, folders, os.path.join(scratch, "sales"), os.path.join(scratch, "checkpoint"))
        first = retail_stream.run_retail_ingest(*args, max_bytes_per_batch=1)
        again = retail_stream.run_retail_ingest(*args, max_bytes_per_batch=1)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert len(first) == 5 and again == first
    assert sum(r["rows_before"] for r in first) == read_table(spark, sf_small, "order_lines").count()


def test_views_without_a_date_are_merged_once(spark, scratch):
    target = os.path.join(scratch, "facts")
    known = spark.createDataFrame([("u", "m", "d", None)] * 2, schemas.MOVIE_VIEWS)
    assert [views.merge_views(known, target) for _ in range(3)] == [1, 0, 0]
