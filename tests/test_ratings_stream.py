"""Views and ratings that arrive in any order, over restarts, match like two complete tables."""

import datetime as dt
import random

from reelcart import schemas
from reelcart.streaming.ratings import read_matches, run_views_with_ratings_stream, views_with_ratings

DAY = dt.date(2024, 1, 1)


def rows_of(spark, views, ratings):
    views = spark.createDataFrame([(u, m, "d", DAY + dt.timedelta(days=n)) for u, m, n in views], schemas.MOVIE_VIEWS)
    ratings = spark.createDataFrame(
        [(f"tt{m}{i}", u, m, "d", None, None, None if n is None else DAY + dt.timedelta(days=n)) for i, (u, m, n) in enumerate(ratings)],
        schemas.MOVIE_RATINGS)
    return views, ratings


def run_waves(spark, folder, waves, delay=None):
    """One start of the stream per wave of new files; returns the rows remembered after each."""
    remembered = []
    for i, (views, ratings) in enumerate(waves):
        views, ratings = rows_of(spark, views, ratings)
        views.write.parquet(f"{folder}/in/movie_views.parquet.{i}")
        ratings.write.parquet(f"{folder}/in/movie_ratings.parquet.{i}")
        remembered.append(run_views_with_ratings_stream(spark, f"{folder}/in", f"{folder}/out", f"{folder}/state", delay))
    return sorted(map(tuple, read_matches(spark, f"{folder}/out").collect()), key=repr), remembered


def complete(spark, folder):
    tables = [spark.read.schema(schema).parquet(f"{folder}/in/{name}.parquet.*")
              for name, schema in (("movie_views", schemas.MOVIE_VIEWS), ("movie_ratings", schemas.MOVIE_RATINGS))]
    return sorted(map(tuple, views_with_ratings(*tables).collect()), key=repr)


def test_late_and_repeated_rows_over_restarts(spark, scratch):
    draw = random.Random(7)
    some = lambda n: [(draw.choice("ab"), draw.choice("xyz"), draw.choice([0, 1, 300, 365, 366, 700])) for _ in range(n)]
    waves = [(some(8), []), ([], [*some(6), ("a", "x", None)]), (some(8), some(6)), ([("a", "x", 0)] * 3, [])]
    found, _ = run_waves(spark, scratch, waves)
    assert found == complete(spark, scratch) and len(found) == len(set(found)) > 10


def test_rows_are_forgotten_with_a_delay(spark, scratch):
    """With a delay, rows inside it match as in complete tables, and those that can match no more are dropped."""
    waves = [([("a", "x", n), ("b", "x", n)], [("a", "x", n + 5)]) for n in (0, 400, 800, 1200, 1600)]
    found, remembered = run_waves(spark, scratch, waves, "10 days")
    assert found == complete(spark, scratch)
    assert len(found) == 5 and remembered[-1] <= max(remembered[:3])
