"""Movie-subscription catalog queries.

A movie is identified by ``(title, director)`` and referenced elsewhere as
``(movie_title, movie_director)``; joins always use both parts. A *view* is a
distinct ``(user_nickname, movie_title, movie_director, view_date)`` row: the
export repeats some rows, and those repeats never count twice.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
registered under their own names; the test suite compares both.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.operators.graph import steps_from
from reelcart.operators.relational import (
    count_distinct_by,
    distinct_rows,
    exact_decimal_mean,
    keys_with_all_values,
    mean_of_ints_rounded,
    order_bounded,
    top_k,
)
from reelcart.schemas import MOVIE_KEY, VIEW_KEY
from reelcart.sources.tables import read_table

AS_OF = date(2025, 5, 6)
COMEDY_AND_DRAMA = ("Comedy", "Drama")


def _movie_key_of(movies: DataFrame, *extra: str) -> DataFrame:
    """The catalog's movies renamed to the child-table key names."""
    return movies.select(
        F.col("title").alias("movie_title"), F.col("director").alias("movie_director"), *extra
    )


def distinct_views(views: DataFrame) -> DataFrame:
    """One row per view key; the export's exact repeats collapse."""
    return distinct_rows(views, VIEW_KEY)


# --- counts and rankings -------------------------------------------------------------

def movies_per_director(movies: DataFrame) -> DataFrame:
    """Movies per director, most prolific first, ties by director."""
    return (
        movies.groupBy("director")
        .agg(F.count(F.lit(1)).alias("num_movies"))
        .orderBy(F.desc("num_movies"), F.asc("director"))
    )


MOVIES_PER_DIRECTOR_SQL = """
SELECT director, count(*) AS num_movies
FROM movies GROUP BY director ORDER BY num_movies DESC, director
"""


def views_per_user(views: DataFrame) -> DataFrame:
    """Views per user (rewatches on other days count again), most active first."""
    return count_distinct_by(views, ["user_nickname"], VIEW_KEY[1:], "num_views").orderBy(
        F.desc("num_views"), F.asc("user_nickname")
    )


_DISTINCT_VIEWS_SQL = (
    "(SELECT DISTINCT user_nickname, movie_title, movie_director, view_date FROM movie_views)"
)

VIEWS_PER_USER_SQL = f"""
SELECT user_nickname, count(*) AS num_views
FROM {_DISTINCT_VIEWS_SQL} GROUP BY user_nickname
ORDER BY num_views DESC, user_nickname
"""


def top_viewers(views: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` users with the most distinct views, ties by nickname."""
    per_user = count_distinct_by(views, ["user_nickname"], VIEW_KEY[1:], "num_views")
    return top_k(per_user, [F.desc("num_views"), F.asc("user_nickname")], k)


TOP_VIEWERS_SQL = VIEWS_PER_USER_SQL + " LIMIT 5"


def avg_rating_per_movie(ratings: DataFrame) -> DataFrame:
    """Exact mean rating per rated movie, rounded half away from zero to 2 places."""
    return (
        ratings.where(F.col("movie_title").isNotNull() & F.col("movie_director").isNotNull())
        .groupBy(*MOVIE_KEY)
        .agg(exact_decimal_mean(F.col("rating"), 2, 4).alias("avg_rating"))
        .orderBy(F.desc_nulls_last("avg_rating"), "movie_title", "movie_director")
    )


AVG_RATING_PER_MOVIE_SQL = """
WITH g AS (
  SELECT movie_title, movie_director,
         CAST(sum(rating * 10) AS BIGINT) AS s, count(rating) AS n
  FROM movie_ratings
  WHERE movie_title IS NOT NULL AND movie_director IS NOT NULL
  GROUP BY movie_title, movie_director)
SELECT movie_title, movie_director,
       CASE WHEN n > 0 THEN CAST(((20 * s + n) // (2 * n)) / 100 AS DECIMAL(4,2)) END AS avg_rating
FROM g ORDER BY avg_rating DESC NULLS LAST, movie_title, movie_director
"""


def watch_history(views: DataFrame, movies: DataFrame) -> DataFrame:
    """Every view of a catalog movie with its title and director, by user."""
    known = _movie_key_of(movies)
    return (
        distinct_views(views)
        .join(known, MOVIE_KEY, "inner")
        .select(
            "user_nickname",
            F.col("movie_title").alias("title"),
            F.col("movie_director").alias("director"),
        )
        # Trailing keys let the range partitioner split a very active user
        # over several sort tasks; the order by user is unchanged.
        .orderBy("user_nickname", "title", "director")
    )


WATCH_HISTORY_SQL = f"""
SELECT v.user_nickname, m.title, m.director
FROM {_DISTINCT_VIEWS_SQL} v
JOIN movies m ON v.movie_title = m.title AND v.movie_director = m.director
ORDER BY v.user_nickname
"""


def cast_of_all_genres(
    genres: DataFrame, actors: DataFrame, required=COMEDY_AND_DRAMA, ignore_case: bool = True
) -> DataFrame:
    """Cast of the movies that carry every genre in ``required`` (relational division)."""
    qualifying = keys_with_all_values(genres, MOVIE_KEY, "genre_name", required, ignore_case)
    return distinct_rows(
        actors.join(qualifying, MOVIE_KEY, "left_semi"),
        [*MOVIE_KEY, "actor_name"],
    )


CAST_OF_ALL_GENRES_SQL = """
WITH q AS (
  SELECT movie_title, movie_director FROM movie_genres
  GROUP BY movie_title, movie_director
  HAVING bool_or(lower(genre_name) = 'comedy') AND bool_or(lower(genre_name) = 'drama'))
SELECT DISTINCT a.movie_title, a.movie_director, a.actor_name
FROM movie_actors a JOIN q USING (movie_title, movie_director)
"""

CAST_OF_ALL_GENRES_EXACT_SQL = """
WITH q AS (
  SELECT movie_title, movie_director FROM movie_genres
  GROUP BY movie_title, movie_director
  HAVING bool_or(genre_name = 'Comedy') AND bool_or(genre_name = 'Drama'))
SELECT DISTINCT a.movie_title, a.movie_director, a.actor_name
FROM movie_actors a JOIN q USING (movie_title, movie_director)
"""


def users_without_contract(
    users: DataFrame, contracts: DataFrame, as_of: date = AS_OF, days: int = 180
) -> DataFrame:
    """Users registered more than ``days`` days before ``as_of`` who never had a contract."""
    cutoff = as_of - timedelta(days=days)
    holders = contracts.select(F.col("user_nickname").alias("nickname")).distinct()
    return (
        users.where(F.col("registration_date") < F.lit(cutoff))
        .join(holders, "nickname", "left_anti")
        .select("nickname", "registration_date")
    )


USERS_WITHOUT_CONTRACT_SQL = """
SELECT nickname, registration_date FROM users u
WHERE registration_date < DATE '2024-11-07'
  AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.user_nickname = u.nickname)
"""


def _comments_per_movie(ratings: DataFrame, non_empty_only: bool) -> DataFrame:
    rated = ratings.where(F.col("movie_title").isNotNull() & F.col("movie_director").isNotNull())
    if non_empty_only:
        counted = rated.where(F.col("comment").isNotNull() & (F.col("comment") != ""))
        return counted.groupBy("movie_director", "movie_title").agg(
            F.count(F.lit(1)).alias("num_comments")
        )
    return rated.groupBy("movie_director", "movie_title").agg(
        F.count("comment").alias("num_comments")
    )


def most_commented_director(ratings: DataFrame, non_empty_only: bool = True, k: int = 1) -> DataFrame:
    """Director(s) with the highest mean comment count per movie.

    ``non_empty_only``: count only non-NULL, non-empty comments, leave movies
    without any out of the mean and round to 2 places. Otherwise count every
    non-NULL comment (empty ones too), let a movie with none add a 0, and keep
    the mean unrounded.
    """
    per_movie = _comments_per_movie(ratings, non_empty_only)
    per_director = per_movie.groupBy("movie_director").agg(
        F.sum("num_comments").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    if non_empty_only:
        avg = mean_of_ints_rounded(F.col("_s"), F.col("_n"), 2)
    else:
        avg = F.col("_s").cast("double") / F.col("_n").cast("double")
    scored = per_director.select("movie_director", avg.alias("avg_comments"))
    return top_k(scored, [F.desc("avg_comments"), F.asc("movie_director")], k)


MOST_COMMENTED_DIRECTOR_SQL = """
WITH per_movie AS (
  SELECT movie_director, movie_title, count(*) AS c FROM movie_ratings
  WHERE comment IS NOT NULL AND comment <> ''
    AND movie_director IS NOT NULL AND movie_title IS NOT NULL
  GROUP BY movie_director, movie_title),
per_director AS (SELECT movie_director, sum(c) AS s, count(*) AS n FROM per_movie GROUP BY movie_director)
SELECT movie_director, CAST((200 * s + n) // (2 * n) AS DOUBLE) / 100 AS avg_comments
FROM per_director ORDER BY avg_comments DESC, movie_director LIMIT 1
"""

MOST_COMMENTED_DIRECTOR_ALL_SQL = """
WITH per_movie AS (
  SELECT movie_director, movie_title, count(comment) AS c FROM movie_ratings
  WHERE movie_director IS NOT NULL AND movie_title IS NOT NULL
  GROUP BY movie_director, movie_title),
per_director AS (SELECT movie_director, sum(c) AS s, count(*) AS n FROM per_movie GROUP BY movie_director)
SELECT movie_director, CAST(s AS DOUBLE) / n AS avg_comments
FROM per_director ORDER BY avg_comments DESC, movie_director LIMIT 1
"""


def _top_rated(movies: DataFrame, k: int) -> DataFrame:
    rated = movies.where(F.col("imdb_rating").isNotNull()).select("title", "director", "imdb_rating")
    return top_k(rated, [F.desc("imdb_rating"), F.asc("title"), F.asc("director")], k)


def top_rated_with_genres(movies: DataFrame, genres: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-rated movies that have a genre, each with its sorted genre set."""
    genre_rows = genres.select(
        F.col("movie_title").alias("title"), F.col("movie_director").alias("director"), "genre_name"
    )
    candidates = movies.join(genre_rows.select("title", "director"), ["title", "director"], "left_semi")
    best = _top_rated(candidates, k)
    with_genres = (
        genre_rows.join(F.broadcast(best), ["title", "director"], "inner")
        .groupBy("title", "director", "imdb_rating")
        .agg(F.array_sort(F.collect_set("genre_name")).alias("genres"))
    )
    return order_bounded(with_genres, F.desc("imdb_rating"), "title", "director")


TOP_RATED_WITH_GENRES_SQL = """
WITH cand AS (
  SELECT title, director, imdb_rating FROM movies m
  WHERE imdb_rating IS NOT NULL AND EXISTS (
    SELECT 1 FROM movie_genres g WHERE g.movie_title = m.title AND g.movie_director = m.director)
  ORDER BY imdb_rating DESC, title, director LIMIT 5)
SELECT c.title, c.director, c.imdb_rating, list_sort(list(DISTINCT g.genre_name)) AS genres
FROM cand c JOIN movie_genres g ON g.movie_title = c.title AND g.movie_director = c.director
GROUP BY c.title, c.director, c.imdb_rating
ORDER BY c.imdb_rating DESC, c.title, c.director
"""


def top_rated_genre_rows(movies: DataFrame, genres: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-rated movies, then one row per genre (NULL genre when none)."""
    best = _top_rated(movies, k)
    genre_rows = genres.select(
        F.col("movie_title").alias("title"), F.col("movie_director").alias("director"), "genre_name"
    )
    rows = (
        F.broadcast(best)
        .join(genre_rows, ["title", "director"], "left")
        .select("title", "director", "imdb_rating", "genre_name")
    )
    return order_bounded(rows, F.desc("imdb_rating"), "title", "director", "genre_name")


TOP_RATED_GENRE_ROWS_SQL = """
WITH top AS (
  SELECT title, director, imdb_rating FROM movies WHERE imdb_rating IS NOT NULL
  ORDER BY imdb_rating DESC, title, director LIMIT 5)
SELECT t.title, t.director, t.imdb_rating, g.genre_name
FROM top t LEFT JOIN movie_genres g ON g.movie_title = t.title AND g.movie_director = t.director
ORDER BY t.imdb_rating DESC, t.title, t.director, g.genre_name
"""


def multi_genre_directors(movies: DataFrame, genres: DataFrame, min_genres: int = 3) -> DataFrame:
    """Directors whose catalog movies span at least ``min_genres`` distinct genres."""
    attributed = genres.join(_movie_key_of(movies), MOVIE_KEY, "left_semi")
    return (
        count_distinct_by(attributed, ["movie_director"], ["genre_name"], "num_genres")
        .where(F.col("num_genres") >= min_genres)
        .select(F.col("movie_director").alias("director"), "num_genres")
    )


MULTI_GENRE_DIRECTORS_SQL = """
SELECT m.director, count(DISTINCT g.genre_name) AS num_genres
FROM movie_genres g JOIN movies m ON g.movie_title = m.title AND g.movie_director = m.director
GROUP BY m.director HAVING count(DISTINCT g.genre_name) >= 3
"""


def top_actor_per_movie(views: DataFrame, actors: DataFrame) -> DataFrame:
    """Per viewed movie with a cast: the alphabetically first actor and the movie's views.

    Views carry no actor, so every actor of a movie ties on the view count;
    views are counted per movie before the cast is joined.
    """
    per_movie = count_distinct_by(views, MOVIE_KEY, ["user_nickname", "view_date"], "num_views")
    first_actor = actors.groupBy(*MOVIE_KEY).agg(F.min("actor_name").alias("actor_name"))
    return per_movie.join(first_actor, MOVIE_KEY, "inner").select(
        *MOVIE_KEY, "actor_name", "num_views"
    )


TOP_ACTOR_PER_MOVIE_SQL = f"""
WITH v AS (SELECT movie_title, movie_director, count(*) AS num_views
           FROM {_DISTINCT_VIEWS_SQL} GROUP BY movie_title, movie_director),
a AS (SELECT movie_title, movie_director, min(actor_name) AS actor_name
      FROM movie_actors GROUP BY movie_title, movie_director)
SELECT v.movie_title, v.movie_director, a.actor_name, v.num_views
FROM v JOIN a USING (movie_title, movie_director)
"""


def avg_imdb_by_genre(
    movies: DataFrame, genres: DataFrame, scale: int = 2, precision: int = 5
) -> DataFrame:
    """Exact mean catalog rating per genre; a movie counts once in each of its genres.

    The mean is rounded half away from zero to ``scale`` places and typed
    ``decimal(precision, scale)``: (5, 2) for the report, (7, 5) unrounded.
    """
    rated = genres.join(_movie_key_of(movies, "imdb_rating"), MOVIE_KEY, "inner")
    return (
        rated.groupBy("genre_name")
        .agg(exact_decimal_mean(F.col("imdb_rating"), scale, precision).alias("avg_imdb"))
        .orderBy(F.desc_nulls_last("avg_imdb"), "genre_name")
    )


def _avg_imdb_sql(scale: int, precision: int) -> str:
    factor = 10 ** (scale - 1)
    return f"""
WITH x AS (
  SELECT g.genre_name, CAST(sum(m.imdb_rating * 10) AS BIGINT) AS s, count(m.imdb_rating) AS n
  FROM movie_genres g JOIN movies m ON g.movie_title = m.title AND g.movie_director = m.director
  GROUP BY g.genre_name)
SELECT genre_name,
       CASE WHEN n > 0 THEN CAST(((2 * {factor} * s + n) // (2 * n)) / {10 ** scale}
                                  AS DECIMAL({precision},{scale})) END AS avg_imdb
FROM x ORDER BY avg_imdb DESC NULLS LAST, genre_name
"""


AVG_IMDB_BY_GENRE_SQL = _avg_imdb_sql(2, 5)
AVG_IMDB_BY_GENRE_UNROUNDED_SQL = _avg_imdb_sql(5, 7)


def keyword_counts(keywords: DataFrame, k: int | None = None) -> DataFrame:
    """Movies per keyword, most frequent first; the top ``k`` only when given."""
    counts = keywords.groupBy("keyword_word").agg(F.count(F.lit(1)).alias("freq"))
    order = [F.desc("freq"), F.asc("keyword_word")]
    return top_k(counts, order, k) if k else counts.orderBy(*order)


KEYWORD_COUNTS_SQL = """
SELECT keyword_word, count(*) AS freq FROM movie_keywords
GROUP BY keyword_word ORDER BY freq DESC, keyword_word
"""
TOP_KEYWORDS_SQL = KEYWORD_COUNTS_SQL + " LIMIT 10"


def expiring_contracts(contracts: DataFrame, as_of: date = AS_OF, days: int = 30) -> DataFrame:
    """Contracts ending from ``as_of`` to ``as_of + days``, both included."""
    end = F.col("end_date")
    return contracts.where(
        (end >= F.lit(as_of)) & (end <= F.lit(as_of + timedelta(days=days)))
    ).select("user_nickname", "end_date")


EXPIRING_CONTRACTS_SQL = """
SELECT user_nickname, end_date FROM contracts
WHERE end_date BETWEEN DATE '2025-05-06' AND DATE '2025-06-05'
"""


def multi_genre_movies(genres: DataFrame, min_genres: int = 2) -> DataFrame:
    """Movies with at least ``min_genres`` distinct genres, with the sorted set."""
    return (
        genres.groupBy(*MOVIE_KEY)
        .agg(F.array_sort(F.collect_set("genre_name")).alias("genres"))
        .where(F.size("genres") >= min_genres)
    )


MULTI_GENRE_MOVIES_SQL = """
SELECT movie_title, movie_director, list_sort(list(DISTINCT genre_name)) AS genres
FROM movie_genres GROUP BY movie_title, movie_director
HAVING count(DISTINCT genre_name) >= 2
"""


def genres_of_most_viewed(views: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """Genres of the ``k`` most viewed movies, chosen before genres are attached."""
    per_movie = count_distinct_by(views, MOVIE_KEY, ["user_nickname", "view_date"], "num_views")
    top = top_k(per_movie, [F.desc("num_views"), F.asc("movie_title"), F.asc("movie_director")], k)
    rows = genres.join(F.broadcast(top), MOVIE_KEY, "inner").select(*MOVIE_KEY, "genre_name", "num_views")
    return order_bounded(rows, F.desc("num_views"), *MOVIE_KEY, "genre_name")


GENRES_OF_MOST_VIEWED_SQL = f"""
WITH v AS (SELECT movie_title, movie_director, count(*) AS num_views
           FROM {_DISTINCT_VIEWS_SQL} GROUP BY movie_title, movie_director
           ORDER BY num_views DESC, movie_title, movie_director LIMIT 10)
SELECT v.movie_title, v.movie_director, g.genre_name, v.num_views
FROM v JOIN movie_genres g USING (movie_title, movie_director)
"""


def multilingual_viewers(views: DataFrame, movies: DataFrame, min_languages: int = 3) -> DataFrame:
    """Users who watched catalog movies in at least ``min_languages`` languages."""
    languages = _movie_key_of(movies.where(F.col("language").isNotNull()), "language")
    watched = views.select("user_nickname", *MOVIE_KEY).join(languages, MOVIE_KEY, "inner")
    return count_distinct_by(watched, ["user_nickname"], ["language"], "num_languages").where(
        F.col("num_languages") >= min_languages
    )


MULTILINGUAL_VIEWERS_SQL = """
SELECT v.user_nickname, count(DISTINCT m.language) AS num_languages
FROM movie_views v JOIN movies m ON v.movie_title = m.title AND v.movie_director = m.director
WHERE m.language IS NOT NULL
GROUP BY v.user_nickname HAVING count(DISTINCT m.language) >= 3
"""


def distinct_viewers_approx(views: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct viewers per movie from mergeable HyperLogLog sketches.

    Only a fixed-size sketch per movie and map task crosses the shuffle, so a
    movie watched by millions costs no more than a small one. Small audiences
    stay in the sketch's exact list mode.
    """
    return views.groupBy(*MOVIE_KEY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_nickname", lg_config_k)).alias("viewers")
    )


# --- jobs over a table folder ------------------------------------------------------------

def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def movies_per_director_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies per director, most prolific first. Reads ``movies``."""
    return movies_per_director(_t(spark, base_dir, "movies"))


def views_per_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct views per user, most active first. Reads ``movie_views``."""
    return views_per_user(_t(spark, base_dir, "movie_views"))


def avg_rating_per_movie_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean user rating per rated movie, 2 places, highest first. Reads ``movie_ratings``."""
    return avg_rating_per_movie(_t(spark, base_dir, "movie_ratings"))


def watch_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct view of a catalog movie with its title and director, by user.

    Reads ``movie_views`` and ``movies``.
    """
    return watch_history(_t(spark, base_dir, "movie_views"), _t(spark, base_dir, "movies"))


def cast_of_all_genres_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cast of movies that are both comedy and drama, genre case ignored.

    Reads ``movie_genres`` and ``movie_actors``.
    """
    return cast_of_all_genres(
        _t(spark, base_dir, "movie_genres"), _t(spark, base_dir, "movie_actors"), ignore_case=True
    )


def cast_of_all_genres_exact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cast of movies tagged exactly Comedy and Drama.

    Reads ``movie_genres`` and ``movie_actors``.
    """
    return cast_of_all_genres(
        _t(spark, base_dir, "movie_genres"), _t(spark, base_dir, "movie_actors"), ignore_case=False
    )


def users_without_contract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users registered over 180 days before 2025-05-06 who never had a contract.

    Reads ``users`` and ``contracts``.
    """
    return users_without_contract(_t(spark, base_dir, "users"), _t(spark, base_dir, "contracts"))


def most_commented_director_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Director with most non-empty comments per commented movie, 2 places.

    Reads ``movie_ratings``.
    """
    return most_commented_director(_t(spark, base_dir, "movie_ratings"), non_empty_only=True)


def most_commented_director_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Director with most comments per rated movie, empty ones and zeros included, unrounded.

    Reads ``movie_ratings``.
    """
    return most_commented_director(_t(spark, base_dir, "movie_ratings"), non_empty_only=False)


def top_rated_with_genres_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best-rated movies that have a genre, with their genre sets.

    Reads ``movies`` and ``movie_genres``.
    """
    return top_rated_with_genres(_t(spark, base_dir, "movies"), _t(spark, base_dir, "movie_genres"))


def top_rated_genre_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best-rated movies, one row per genre (NULL when none).

    Reads ``movies`` and ``movie_genres``.
    """
    return top_rated_genre_rows(_t(spark, base_dir, "movies"), _t(spark, base_dir, "movie_genres"))


def multi_genre_directors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directors whose catalog movies span at least three genres.

    Reads ``movies`` and ``movie_genres``.
    """
    return multi_genre_directors(_t(spark, base_dir, "movies"), _t(spark, base_dir, "movie_genres"))


def top_actor_per_movie_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewed movie with a cast: first actor by name and the movie's views.

    Reads ``movie_views`` and ``movie_actors``.
    """
    return top_actor_per_movie(_t(spark, base_dir, "movie_views"), _t(spark, base_dir, "movie_actors"))


def top_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five users with the most distinct views. Reads ``movie_views``."""
    return top_viewers(_t(spark, base_dir, "movie_views"))


def avg_imdb_by_genre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean catalog rating per genre, 2 places, highest first.

    Reads ``movies`` and ``movie_genres``.
    """
    return avg_imdb_by_genre(_t(spark, base_dir, "movies"), _t(spark, base_dir, "movie_genres"), 2, 5)


def avg_imdb_by_genre_unrounded_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean catalog rating per genre at 5 places. Reads ``movies`` and ``movie_genres``."""
    return avg_imdb_by_genre(_t(spark, base_dir, "movies"), _t(spark, base_dir, "movie_genres"), 5, 7)


def top_keywords_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten keywords attached to the most movies. Reads ``movie_keywords``."""
    return keyword_counts(_t(spark, base_dir, "movie_keywords"), k=10)


def keyword_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies per keyword for every keyword, most frequent first. Reads ``movie_keywords``."""
    return keyword_counts(_t(spark, base_dir, "movie_keywords"))


def expiring_contracts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts ending from 2025-05-06 to 30 days later. Reads ``contracts``."""
    return expiring_contracts(_t(spark, base_dir, "contracts"))


def multi_genre_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies with more than one genre and their genre sets. Reads ``movie_genres``."""
    return multi_genre_movies(_t(spark, base_dir, "movie_genres"))


def genres_of_most_viewed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genres of the ten most viewed movies, chosen before genres are attached.

    Reads ``movie_views`` and ``movie_genres``.
    """
    return genres_of_most_viewed(_t(spark, base_dir, "movie_views"), _t(spark, base_dir, "movie_genres"))


def multilingual_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who watched catalog movies in at least three languages.

    Reads ``movie_views`` and ``movies``.
    """
    return multilingual_viewers(_t(spark, base_dir, "movie_views"), _t(spark, base_dir, "movies"))


def distinct_viewers_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct viewers per movie from HyperLogLog sketches. Reads ``movie_views``."""
    return distinct_viewers_approx(_t(spark, base_dir, "movie_views"))


def subscriber_churn(contracts: DataFrame, as_of: str = "2025-05-06") -> DataFrame:
    """Per calendar month up to ``as_of``: users with a valid contract, and who joined or left since the month before.

    Each contract becomes one row per month it touches; a user's repeated
    months collapse before the month before is looked up.
    """
    last = F.trunc(F.lit(as_of).cast("date"), "month")
    first = F.trunc("start_date", "month")
    end = F.least(F.trunc(F.coalesce("end_date", last), "month"), last)
    valid = contracts.where((F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))) & (first <= last))
    every = lambda a, b: F.explode(F.sequence(a, b, F.expr("INTERVAL 1 MONTH"))).alias("month")
    months = valid.select("user_nickname", every(first, end)).distinct()
    # One row where a user is subscribed, and one for the month after: together they tell who stays, joins or leaves.
    marks = months.select("user_nickname", "month", F.lit(1).alias("now"), F.lit(0).alias("before")).unionByName(
        months.select("user_nickname", F.add_months("month", 1).alias("month"), F.lit(0).alias("now"), F.lit(1).alias("before")))
    users = marks.groupBy("user_nickname", "month").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    counts = users.groupBy("month").agg(
        F.sum("now").alias("subscribers"), F.count_if(F.col("now") > F.col("before")).alias("joined"), F.count_if(F.col("now") < F.col("before")).alias("lost"))
    calendar = valid.agg(F.min(first).alias("first")).where("first IS NOT NULL").select(every(F.col("first"), last))
    return calendar.join(counts, "month", "left").select(
        "month", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("subscribers", "joined", "lost")))


def subscriber_churn_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly subscribers, and who joined and left. Reads ``contracts``."""
    return subscriber_churn(read_table(spark, base_dir, "contracts"))


SUBSCRIBER_CHURN_SQL = """
WITH c AS (SELECT user_nickname, start_date AS s, least(coalesce(end_date, DATE '2025-05-31'), DATE '2025-05-31') AS e
           FROM contracts WHERE end_date IS NULL OR end_date >= start_date),
m AS (SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(s)) FROM c), TIMESTAMP '2025-05-01', INTERVAL 1 MONTH)) AS DATE) AS month),
a AS (SELECT DISTINCT month, user_nickname FROM m JOIN c ON s <= last_day(month) AND e >= month),
b AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, user_nickname FROM a)
SELECT month, (SELECT count(*) FROM a WHERE a.month = m.month) AS subscribers,
  (SELECT count(*) FROM a WHERE a.month = m.month AND (month, user_nickname) NOT IN (SELECT (month, user_nickname) FROM b)) AS joined,
  (SELECT count(*) FROM b WHERE b.month = m.month AND (month, user_nickname) NOT IN (SELECT (month, user_nickname) FROM a)) AS lost
FROM m
"""


def actor_separation(actors: DataFrame) -> DataFrame:
    """For every actor, the fewest shared-movie steps to the one with the most movies (ties: the smaller name)."""
    busiest = top_k(count_distinct_by(actors, ["actor_name"], MOVIE_KEY, "num_movies"), [F.desc("num_movies"), F.asc("actor_name")], 1)
    return steps_from(actors, MOVIE_KEY, "actor_name", busiest)


def actor_separation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps from each actor to the busiest one. Reads ``movie_actors``."""
    return actor_separation(_t(spark, base_dir, "movie_actors"))


ACTOR_SEPARATION_SQL = """
WITH RECURSIVE a AS (SELECT DISTINCT movie_title, movie_director, actor_name FROM movie_actors),
links AS (SELECT DISTINCT x.actor_name AS one, y.actor_name AS other
          FROM a x JOIN a y ON x.movie_title = y.movie_title AND x.movie_director = y.movie_director),
chains(actor_name, steps) AS (
  SELECT * FROM (SELECT actor_name, 0 FROM a GROUP BY actor_name ORDER BY count(*) DESC, actor_name LIMIT 1)
  UNION
  SELECT other, steps + 1 FROM chains JOIN links ON one = actor_name WHERE steps < (SELECT count(DISTINCT actor_name) FROM a))
SELECT n.actor_name, CAST(min(steps) AS INTEGER) AS steps
FROM (SELECT DISTINCT actor_name FROM a) n LEFT JOIN chains c ON n.actor_name = c.actor_name GROUP BY n.actor_name
"""
