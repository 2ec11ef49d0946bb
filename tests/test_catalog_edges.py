"""Catalog queries on built rows that hit their edge cases."""

import datetime as dt

from reelcart.plans import catalog as C
from reelcart import schemas

D = dt.date


def _df(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_views_count_repeats_once_and_rewatches_again(spark):
    views = _df(spark, schemas.MOVIE_VIEWS, [
        ("u1", "M", "d", D(2021, 1, 1)), ("u1", "M", "d", D(2021, 1, 1)),
        ("u1", "M", "d", D(2021, 1, 2)), ("u2", "Gone", "x", D(2021, 1, 1)),
    ])
    assert [tuple(r) for r in C.views_per_user(views).collect()] == [("u1", 2), ("u2", 1)]
    assert [tuple(r) for r in C.top_viewers(views, k=1).collect()] == [("u1", 2)]


def test_genre_division_case_rules(spark):
    genres = _df(spark, schemas.MOVIE_GENRES, [
        ("A", "d", "Comedy"), ("A", "d", "Drama"),
        ("B", "d", "comedy"), ("B", "d", "DRAMA"),
        ("C", "d", "Comedy"), ("C", "d", " Drama"),
    ])
    actors = _df(spark, schemas.MOVIE_ACTORS, [
        ("A", "d", "x"), ("B", "d", "y"), ("C", "d", "z"), ("D", "d", "w"),
    ])
    loose = {r.movie_title for r in C.cast_of_all_genres(genres, actors, ignore_case=True).collect()}
    exact = {r.movie_title for r in C.cast_of_all_genres(genres, actors, ignore_case=False).collect()}
    assert loose == {"A", "B"} and exact == {"A"}


def test_users_without_contract_boundary(spark):
    as_of = D(2025, 5, 6)
    users = _df(spark, schemas.USERS, [
        ("at180", "p", None, as_of - dt.timedelta(days=180), None, None, None, None, None, None),
        ("at181", "p", None, as_of - dt.timedelta(days=181), None, None, None, None, None, None),
        ("holder", "p", None, D(2015, 1, 1), None, None, None, None, None, None),
    ])
    contracts = _df(spark, schemas.CONTRACTS, [
        ("holder", None, "BSC", None, None, None, None, D(2030, 1, 1), None),
    ])
    got = [r.nickname for r in C.users_without_contract(users, contracts, as_of).collect()]
    assert got == ["at181"]


def test_expiring_contracts_window(spark):
    as_of = D(2025, 5, 6)
    rows = [("u", None, "BSC", None, None, None, None, D(2024, 1, 1), as_of + dt.timedelta(days=d))
            for d in (-1, 0, 30, 31)] + [("v", None, "BSC", None, None, None, None, D(2024, 1, 1), None)]
    contracts = _df(spark, schemas.CONTRACTS, rows)
    got = sorted(r.end_date for r in C.expiring_contracts(contracts, as_of).collect())
    assert got == [as_of, as_of + dt.timedelta(days=30)]


def test_comment_rules(spark):
    ratings = _df(spark, schemas.MOVIE_RATINGS, [
        ("i1", "u1", "M1", "Ann", None, "ok", None),
        ("i2", "u2", "M1", "Ann", None, "", None),
        ("i3", "u3", "M2", "Ann", None, None, None),
        ("i4", "u1", "N1", "Bob", None, " ", None),
        ("i5", "u2", "N1", "Bob", None, "\t", None),
        ("i6", "u3", None, "Bob", None, "x", None),
    ])
    strict = C.most_commented_director(ratings, non_empty_only=True).collect()
    assert [(r.movie_director, r.avg_comments) for r in strict] == [("Bob", 2.0)]
    loose = C.most_commented_director(ratings, non_empty_only=False, k=2).collect()
    assert [(r.movie_director, r.avg_comments) for r in loose] == [("Bob", 2.0), ("Ann", 1.0)]


def test_genres_of_most_viewed_slot_taken_by_genreless_movie(spark):
    views = _df(spark, schemas.MOVIE_VIEWS, [
        ("u1", "Top", "d", D(2021, 1, 1)), ("u2", "Top", "d", D(2021, 1, 1)),
        ("u1", "Second", "d", D(2021, 1, 1)),
    ])
    genres = _df(spark, schemas.MOVIE_GENRES, [("Second", "d", "Drama")])
    assert C.genres_of_most_viewed(views, genres, k=1).count() == 0
    assert [r.genre_name for r in C.genres_of_most_viewed(views, genres, k=2).collect()] == ["Drama"]


def test_avg_rating_rounds_half_away_from_zero(spark):
    from decimal import Decimal

    ratings = _df(spark, schemas.MOVIE_RATINGS, [
        ("i1", "u1", "M", "d", Decimal("7.1"), None, None),
        ("i2", "u2", "M", "d", Decimal("7.2"), None, None),
        ("i3", "u3", "M", "d", Decimal("7.2"), None, None),
        ("i4", "u4", "M", "d", Decimal("7.2"), None, None),
        ("i5", "u1", "Z", "d", None, None, None),
    ])
    got = {r.movie_title: r.avg_rating for r in C.avg_rating_per_movie(ratings).collect()}
    assert got == {"M": Decimal("7.18"), "Z": None}


def test_distinct_viewers_approx_is_exact_for_small_audiences(spark):
    rows = [(f"u{i}", "Small", "d", D(2021, 1, 1 + i % 28)) for i in range(80)] * 2
    rows += [(f"u{i}", "Big", "d", D(2021, 1, 1)) for i in range(5000)]
    views = _df(spark, schemas.MOVIE_VIEWS, rows)
    got = {r.movie_title: r.viewers for r in C.distinct_viewers_approx(views).collect()}
    assert got["Small"] == 80
    assert abs(got["Big"] - 5000) <= 0.05 * 5000
