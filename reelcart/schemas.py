"""Declared schemas of every input table.

Reading with a declared schema avoids an inference pass over the data and
pins the types the queries rely on (``DATE`` columns, ``DECIMAL`` ratings).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D = StringType(), IntegerType(), DateType()

USERS = _struct(
    ("nickname", S), ("password", S), ("email", S), ("registration_date", D),
    ("dni", S), ("first_name", S), ("last_name", S), ("age", I),
    ("mobile_number", S), ("birth_date", D),
)
CONTRACTS = _struct(
    ("user_nickname", S), ("dni", S), ("contract_type", S), ("address", S),
    ("city", S), ("postal_code", S), ("country", S), ("start_date", D), ("end_date", D),
)
MOVIES = _struct(
    ("title", S), ("director", S), ("duration", I), ("color", BooleanType()),
    ("aspect_ratio", S), ("release_year", I), ("age_rating", S), ("country", S),
    ("language", S), ("budget", I), ("gross_income", I), ("imdb_link", S),
    ("imdb_rating", DecimalType(3, 1)),
)
MOVIE_GENRES = _struct(("movie_title", S), ("movie_director", S), ("genre_name", S))
MOVIE_ACTORS = _struct(("movie_title", S), ("movie_director", S), ("actor_name", S))
MOVIE_KEYWORDS = _struct(("movie_title", S), ("movie_director", S), ("keyword_word", S))
MOVIE_VIEWS = _struct(
    ("user_nickname", S), ("movie_title", S), ("movie_director", S), ("view_date", D),
)
MOVIE_RATINGS = _struct(
    ("imdb_id", S), ("user_nickname", S), ("movie_title", S), ("movie_director", S),
    ("rating", DecimalType(2, 1)), ("comment", S), ("rating_date", D),
)
ORDER_LINES = _struct(
    ("order_id", S), ("product", S), ("quantity_ordered", S), ("price_each", S),
    ("order_date", S), ("purchase_address", S), ("source_file", S),
)
FILM_CREDITS = _struct(("actor", S), ("title", S), ("year", S))
FILM_SCORES = _struct(("rating", S), ("title", S), ("year", S))
STAFF_SALES = _struct(
    ("name", S), ("units", I), ("euros", I), ("city", S), ("staff_id", S),
)
EVENTS = _struct(
    ("event_id", LongType()), ("ts", TimestampType()), ("user_id", LongType()), ("event_type", S),
    ("value", DoubleType()), ("props", S),
)

# The eight tables that the catalog reports read.
CATALOG_TABLES = {
    "users": USERS,
    "contracts": CONTRACTS,
    "movies": MOVIES,
    "movie_genres": MOVIE_GENRES,
    "movie_actors": MOVIE_ACTORS,
    "movie_keywords": MOVIE_KEYWORDS,
    "movie_views": MOVIE_VIEWS,
    "movie_ratings": MOVIE_RATINGS,
}

# The tables of the subscription database under its own names and in load order. Users are split
# there into accounts and profiles, and four tables only list the values that others refer to.
SOURCE_TABLES = {
    "users": StructType(USERS.fields[:4]),
    "profiles": StructType([StructField("user_nickname", S), *USERS.fields[4:]]),
    "contract_types": _struct(("code", S), ("description", S)),
    "contracts": CONTRACTS,
    "movies": MOVIES,
    "actors": _struct(("name", S)),
    "movie_actors": MOVIE_ACTORS,
    "genres": _struct(("name", S)),
    "movie_genres": MOVIE_GENRES,
    "keywords": _struct(("word", S)),
    "movie_keywords": MOVIE_KEYWORDS,
    "views": MOVIE_VIEWS,
    "ratings": MOVIE_RATINGS,
}

ALL_TABLES = {
    **CATALOG_TABLES,
    "movie_views_update": MOVIE_VIEWS,
    "order_lines": ORDER_LINES,
    "film_credits": FILM_CREDITS,
    "film_scores": FILM_SCORES,
    "staff_sales": STAFF_SALES,
    "events": EVENTS,
}

# Primary keys of the catalog (the view key is the whole row).
PRIMARY_KEYS = {
    "users": ["nickname"],
    "contracts": ["user_nickname", "contract_type", "start_date"],
    "movies": ["title", "director"],
    "movie_genres": ["movie_title", "movie_director", "genre_name"],
    "movie_actors": ["movie_title", "movie_director", "actor_name"],
    "movie_keywords": ["movie_title", "movie_director", "keyword_word"],
    "movie_views": ["user_nickname", "movie_title", "movie_director", "view_date"],
    "movie_ratings": ["imdb_id", "user_nickname"],
}

VIEW_KEY = PRIMARY_KEYS["movie_views"]
MOVIE_KEY = ["movie_title", "movie_director"]
