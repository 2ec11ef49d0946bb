"""Rows that the catalog's constraints refuse, viewers who come back and telling words, on built rows."""

import datetime as dt
from collections import Counter

from reelcart import schemas
from reelcart.plans.audits import enforce_constraints, surplus_copies
from reelcart.plans.recommendations import comment_keywords
from reelcart.plans.viewers import viewer_retention
from reelcart.sources.tables import read_tables

DAY = dt.date(2024, 1, 1)


def catalog(spark, **rows):
    tables = {}
    for name, schema in schemas.CATALOG_TABLES.items():
        full = [tuple(row.get(c) for c in schema.names) for row in rows.get(name, [])]
        tables[name] = spark.createDataFrame(full, schema)
    return tables


def test_a_refused_user_takes_its_rows_along(spark):
    view = {"movie_title": "t", "movie_director": "d", "view_date": DAY}
    # Accounts made up for the test.
    tables = catalog(
        spark,
        users=[{"nickname": "b", "email": "X@x", "registration_date": DAY}, {"nickname": "a", "email": "x@X", "registration_date": DAY},
               {"nickname": "c", "registration_date": DAY}, {"nickname": "é", "email": "", "registration_date": DAY}],
        movies=[{"title": "t", "director": "d"}],
        contracts=[{"user_nickname": "b", "contract_type": "BSC", "start_date": DAY}, {"user_nickname": "A", "contract_type": "BSC"}],
        movie_views=[{"user_nickname": "a", **view}] * 3 + [{"user_nickname": "c", **view}] * 2
        + [{"user_nickname": "é", **view, "movie_title": "T"}],
        movie_ratings=[{"imdb_id": "1", "user_nickname": "a", "movie_title": "gone"},
                       {"imdb_id": "2", "user_nickname": "b", "movie_title": "gone", "movie_director": "d"}],
        movie_genres=[{"movie_title": "t", "movie_director": "D", "genre_name": "Drama"}],
    )
    accepted, refused = enforce_constraints(tables)
    day = str(DAY)
    assert Counter(tuple(r) for r in refused.collect()) == Counter({
        ("users", "b", None, None, None, "duplicate_email"): 1,
        ("users", "c", None, None, None, "missing_email"): 1,
        ("contracts", "b", None, None, f"BSC {day}", "no_user"): 1,
        ("contracts", "A", None, None, "BSC", "no_user"): 1,
        ("movie_views", "a", "t", "d", day, "duplicate_key"): 2,
        ("movie_views", "c", "t", "d", day, "duplicate_key"): 1,
        ("movie_views", "c", "t", "d", day, "no_user"): 1,
        ("movie_views", "é", "T", "d", day, "no_movie"): 1,
        ("movie_ratings", "b", "gone", "d", "2", "no_user"): 1,
        ("movie_genres", None, "t", "D", "Drama", "no_movie"): 1,
    })
    assert enforce_constraints(accepted)[1].isEmpty()


def test_every_row_is_accepted_or_refused_once(spark, sf_small):
    tables = read_tables(spark, sf_small, schemas.CATALOG_TABLES)
    accepted, refused = enforce_constraints(tables)
    per_table = {r.table_name: r["count"] for r in refused.groupBy("table_name").count().collect()}
    for name, df in tables.items():
        assert df.count() == accepted[name].count() + per_table.get(name, 0)
        assert accepted[name].schema == df.schema
    assert enforce_constraints(accepted)[1].isEmpty()


def test_copies_of_a_row_come_in_blocks(spark):
    rows = spark.createDataFrame([("a", 1)] * 24 + [("b", None)] * 2 + [("c", 1)] + [("d", 1)] * 11, "name string, n int")
    assert Counter(r.name for r in surplus_copies(rows, block=10).collect()) == {"a": 23, "b": 1, "d": 10}


def test_viewers_who_pause_and_come_back(spark):
    views = [("a", 1, 31), ("a", 1, 31), ("a", 4, 1), ("b", 1, 1), ("c", 3, 5), (None, 2, 1), ("d", None, None)]
    rows = spark.createDataFrame(
        [(u, m and dt.date(2024, m, d)) for u, m, d in views], "user_nickname string, view_date date")
    got = {(r.cohort.month, r.months_since): (r.viewers, r.retention) for r in viewer_retention(rows).collect()}
    assert got == {(1, 0): (2, 1.0), (1, 1): (0, 0.0), (1, 2): (0, 0.0), (1, 3): (1, 0.5), (3, 0): (1, 1.0), (3, 1): (0, 0.0)}
    assert viewer_retention(rows.limit(0)).count() == 0


def test_telling_words_by_hand(spark):
    # Comments made up for the test.
    comments = [("x", "Great GREAT robots, great!"), ("x", "robots2robots"), ("x", None), ("x", ""), ("y", "great Ñandú"), ("z", "...")]
    rows = spark.createDataFrame([(t, "d", c) for t, c in comments] + [("w", None, "robots")],
                                 "movie_title string, movie_director string, comment string")
    got = [(r.movie_title, r.word, r.num_comments, round(r.score, 6)) for r in comment_keywords(rows).collect()]
    assert sorted(got) == [("x", "robots", 2, 1.386294), ("y", "ñandú", 1, 0.693147)]
    assert [r.word for r in comment_keywords(rows, k=0).collect()] == []
