"""Views matched with the ratings that follow them, while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart import schemas
from reelcart.session import work_dir
from reelcart.streaming.sinks import file_stream, prefer_rocksdb_state

MATCHES_SCHEMA = ("user_nickname string, movie_title string, movie_director string, view_date date, imdb_id string,"
                  " rating_date date, rating decimal(2,1), days_to_rating int")


def views_with_ratings(views: DataFrame, ratings: DataFrame, days: int = 365, delay: str | None = None) -> DataFrame:
    """Each distinct view with every rating that its user gave the movie within ``days`` days.

    Works on streams and on tables. Without ``delay`` a stream remembers all
    rows, so a match is found however late either side comes. With it (such as
    ``30 days``), rows older than the newest ones by more than that may be left
    out, and rows that can no longer be matched are forgotten.
    """
    views = views.select(*schemas.VIEW_KEY, F.col("view_date").cast("timestamp").alias("viewed_at"))
    ratings = ratings.select(
        *[F.col(c).alias(f"rated_{c}") for c in ("user_nickname", "movie_title", "movie_director")],
        "imdb_id", "rating_date", "rating", F.col("rating_date").cast("timestamp").alias("rated_at"))
    if delay:
        views, ratings = views.withWatermark("viewed_at", delay), ratings.withWatermark("rated_at", delay)
    views = views.dropDuplicates([*schemas.VIEW_KEY, "viewed_at"])
    same = [F.col(c) == F.col(f"rated_{c}") for c in ("user_nickname", "movie_title", "movie_director")]
    in_time = F.expr(f"rated_at >= viewed_at AND rated_at <= viewed_at + INTERVAL {days} DAYS")
    return views.join(ratings, [*same, in_time]).select(
        *schemas.VIEW_KEY, "imdb_id", "rating_date", "rating", F.datediff("rating_date", "view_date").alias("days_to_rating"))


def run_views_with_ratings_stream(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, delay: str | None = None,
    views_glob: str = "movie_views.parquet*", ratings_glob: str = "movie_ratings.parquet*", max_bytes_per_batch: int | None = None,
) -> int:
    """Match all files available now, then stop; run it again to go on from there. Returns the number of rows remembered.

    The output folder lists the files of completed batches, so a batch that is
    repeated after a failure adds nothing twice.
    """
    prefer_rocksdb_state(spark)
    views = file_stream(spark, schemas.MOVIE_VIEWS, source_dir, views_glob, max_bytes_per_batch)
    ratings = file_stream(spark, schemas.MOVIE_RATINGS, source_dir, ratings_glob, max_bytes_per_batch)
    query = (
        views_with_ratings(views, ratings, delay=delay)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    progress = query.lastProgress
    return sum(operator["numRowsTotal"] for operator in progress["stateOperators"]) if progress else 0


def read_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """All matches written so far by :func:`run_views_with_ratings_stream`."""
    return spark.read.schema(MATCHES_SCHEMA).parquet(output_dir)


def views_with_ratings_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams views and ratings and matches them; the stream is then started once more, which must add nothing.

    Reads ``movie_views`` and ``movie_ratings`` files.
    """
    folder = work_dir(spark, "views-with-ratings")
    for _ in range(2):
        run_views_with_ratings_stream(spark, base_dir, f"{folder}/matches", f"{folder}/checkpoint")
    return read_matches(spark, f"{folder}/matches")


VIEWS_WITH_RATINGS_STREAM_SQL = """
SELECT v.*, imdb_id, rating_date, rating, CAST(rating_date - view_date AS INTEGER) AS days_to_rating
FROM (SELECT DISTINCT user_nickname, movie_title, movie_director, view_date FROM movie_views) v
JOIN movie_ratings r ON v.user_nickname = r.user_nickname AND v.movie_title = r.movie_title
  AND v.movie_director = r.movie_director AND rating_date BETWEEN view_date AND view_date + 365
"""
