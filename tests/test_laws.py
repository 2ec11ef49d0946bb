"""Invariants of the jobs, checked on the medium tables."""

import os

from pyspark.sql import functions as F

from reelcart import schemas
from reelcart.plans import audits, catalog, films, retail
from reelcart.streaming import retail as retail_stream


def _read(spark, folder, name):
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(os.path.join(folder, f"{name}.parquet"))


def test_counts_add_up(spark, sf_medium):
    movies = _read(spark, sf_medium, "movies")
    keywords = _read(spark, sf_medium, "movie_keywords")
    assert catalog.movies_per_director(movies).agg(F.sum("num_movies")).first()[0] == movies.count()
    assert catalog.keyword_counts(keywords).agg(F.sum("freq")).first()[0] == keywords.count()


def test_rejected_lines_account_for_every_line(spark, sf_medium):
    raw = _read(spark, sf_medium, "order_lines")
    rejected = retail.rejected_lines(raw)
    not_dated = rejected.where(F.col("reason") != "bad_date").count()
    assert not_dated + retail.typed_clean(raw).count() == raw.count()


def test_exact_genre_cast_is_within_case_insensitive_cast(spark, sf_medium):
    genres, actors = _read(spark, sf_medium, "movie_genres"), _read(spark, sf_medium, "movie_actors")
    exact = catalog.cast_of_all_genres(genres, actors, ignore_case=False)
    loose = catalog.cast_of_all_genres(genres, actors, ignore_case=True)
    assert exact.subtract(loose).count() == 0
    shouted = genres.withColumn("genre_name", F.upper("genre_name"))
    assert sorted(map(tuple, catalog.cast_of_all_genres(shouted, actors).collect())) == sorted(
        map(tuple, loose.collect()))


def test_email_audit_ignores_case(spark, sf_medium):
    users = _read(spark, sf_medium, "users")
    flipped = users.withColumn("email", F.upper("email"))
    assert sorted(map(tuple, audits.unique_emails(users).collect())) == sorted(
        map(tuple, audits.unique_emails(flipped).collect()))


def test_normalized_pairs_ignore_repeated_rows(spark, sf_medium):
    credits, scores = _read(spark, sf_medium, "film_credits"), _read(spark, sf_medium, "film_scores")
    once = films.top_costar_pairs(films.credit_report(credits, scores), normalize=True).collect()
    twice = films.top_costar_pairs(films.credit_report(credits.unionByName(credits), scores), normalize=True).collect()
    assert [tuple(r) for r in once] == [tuple(r) for r in twice]


def test_streamed_revenue_matches_batch_revenue_for_2019(spark, sf_medium):
    streamed = {(r.year, r.month): r.total
                for r in retail_stream.monthly_revenue_stream_job(spark, sf_medium).collect()}
    batch = {r.month: r.total for r in retail.monthly_revenue_job(spark, sf_medium).collect()}
    assert {m: t for (y, m), t in streamed.items() if y == 2019} == batch
