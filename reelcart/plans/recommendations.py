"""Movies for each viewer, learned from what viewers with similar taste watched, and keywords from what they write."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcart.operators.cleaning import with_dense_id
from reelcart.operators.relational import top_n_per_group
from reelcart.schemas import MOVIE_KEY
from reelcart.session import ensure_checkpoint_dir, work_dir
from reelcart.sources.tables import read_table

#: Movies whose scores are computed for a viewer at once; these are sent to all tasks.
SHELF = 1000
#: Length of the vectors that describe viewers and movies.
RANK = 12

log = logging.getLogger(__name__)


def _kept(frame: DataFrame, name: str) -> DataFrame:
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def watched_movies(views: DataFrame, movies: DataFrame) -> DataFrame:
    """On how many days each viewer watched each movie of the catalog."""
    catalog = movies.select(F.col("title").alias("movie_title"), F.col("director").alias("movie_director")).distinct()
    days = views.select("user_nickname", *MOVIE_KEY, "view_date").distinct().groupBy("user_nickname", *MOVIE_KEY)
    return days.agg(F.count(F.lit(1)).alias("days")).join(catalog, MOVIE_KEY, "left_semi")


def ranked_movies(watched: DataFrame, movies: DataFrame) -> DataFrame:
    """The catalog with numbers from 0, those with the most viewers first."""
    viewers = watched.groupBy(*MOVIE_KEY).agg(F.count(F.lit(1)).alias("viewers"))
    catalog = movies.select(F.col("title").alias("movie_title"), F.col("director").alias("movie_director")).distinct()
    catalog = catalog.join(viewers, MOVIE_KEY, "left").withColumn("unpopularity", -F.coalesce("viewers", F.lit(0)))
    place = F.struct("unpopularity", *MOVIE_KEY)
    return with_dense_id(catalog.withColumn("place", place), "place", "movie").drop("place")


def best_unseen(tastes: DataFrame, movies: DataFrame, seen: DataFrame, k: int = 10, shelf: int = SHELF) -> DataFrame:
    """The ``k`` unseen movies that suit each viewer best: ``user, movie, score``.

    ``tastes`` (``user, taste``) and ``movies`` (``movie, traits``, numbered from
    0, popular ones first) hold vectors whose product is the score; ``seen``
    holds distinct ``user, movie``. Movies are looked at shelf by shelf. Only
    viewers who have seen nearly a whole shelf, and so still lack movies, go on
    to the next, until all have ``k`` or have been through the catalog.
    """
    spark = tastes.sparkSession
    left, first, found = tastes.withColumn("missing", F.lit(k)), 0, []
    while not left.isEmpty():
        rows = movies.where(F.col("movie").between(first, first + shelf - 1)).orderBy("movie").select("movie", "traits").collect()
        if not rows:
            break
        on_shelf = spark.sparkContext.broadcast(([r.movie for r in rows], [r.traits for r in rows]))

        def choose(batches: Iterator) -> Iterator:
            import numpy as np
            import pyarrow as pa

            numbers, traits = (np.array(x) for x in on_shelf.value)
            for batch in batches:
                users, tastes, missing, seen = (c.to_pylist() for c in batch.columns)
                scores = np.array(tastes, dtype=float).reshape(len(users), -1) @ traits.T.astype(float)
                out = []
                for user, row, n, known in zip(users, scores, missing, seen):
                    row[np.array(known or [], dtype=int) - numbers[0]] = -np.inf
                    n = min(n, len(row) - len(known or []))
                    best = np.argsort(-row, kind="stable")[:n]
                    out += zip([user] * n, numbers[best].tolist(), row[best].tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))],
                    ["user", "movie", "score"])

        known = seen.where(F.col("movie").between(first, first + shelf - 1)).groupBy("user").agg(F.collect_list("movie").alias("seen"))
        chosen = _kept(left.join(known, "user", "left").select("user", "taste", "missing", "seen").mapInArrow(
            choose, "user bigint, movie bigint, score double"), "chosen-movies")
        found.append(chosen)
        got = chosen.groupBy("user").agg(F.count(F.lit(1)).alias("got"))
        left = left.join(got, "user", "left").withColumn("missing", (F.col("missing") - F.coalesce("got", F.lit(0))).cast("int"))
        left = _kept(left.where("missing > 0").drop("got"), "viewers-left")
        first += shelf
    everything = spark.createDataFrame([], "user bigint, movie bigint, score double")
    for chosen in found:
        everything = everything.unionByName(chosen)
    return everything


class Watched(NamedTuple):
    """Numbered viewers and movies, and who watched what on how many days."""

    viewers: DataFrame
    catalog: DataFrame
    seen: DataFrame


def numbered(views: DataFrame, movies: DataFrame) -> Watched:
    """Number the viewers and the catalog, popular movies first, and store both with the views between them."""
    watched = _kept(watched_movies(views, movies), "watched-movies")
    catalog = _kept(ranked_movies(watched, movies), "ranked-movies")
    viewers = _kept(with_dense_id(watched.select("user_nickname").distinct(), "user_nickname", "user"), "viewers")
    seen = watched.join(viewers, "user_nickname").join(catalog, MOVIE_KEY).select("user", "movie", "days")
    return Watched(viewers, catalog, _kept(seen, "seen-movies"))


def _named(best: DataFrame, watched: Watched) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "movie"))
    return best.withColumn("rank", rank).join(watched.viewers, "user").join(watched.catalog, "movie").select(
        "user_nickname", "rank", *MOVIE_KEY, "score")


def most_popular(watched: Watched, k: int = 10) -> DataFrame:
    """For every viewer the unseen movies with the most viewers."""
    tastes = watched.viewers.select("user", F.array(F.lit(1.0)).alias("taste"))
    traits = watched.catalog.select("movie", F.array(-F.col("unpopularity").cast("double")).alias("traits"))
    return _named(best_unseen(tastes, traits, watched.seen, k), watched)


def movie_recommendations(watched: Watched, k: int = 10) -> DataFrame:
    """``k`` unseen movies of the catalog for every viewer, best first, or all unseen ones if there are fewer.

    Tastes and traits are learned by factorising who watched what, with days
    watched as confidence. Movies that nobody watched score 0.
    """
    if watched.seen.isEmpty():
        return most_popular(watched, k)
    ensure_checkpoint_dir(watched.seen.sparkSession)
    model = ALS(userCol="user", itemCol="movie", ratingCol="days", implicitPrefs=True, rank=RANK, maxIter=8, regParam=0.1,
                alpha=4.0, seed=1, checkpointInterval=4).fit(watched.seen)
    tastes = model.userFactors.select(F.col("id").cast("bigint").alias("user"), F.col("features").alias("taste"))
    known = model.itemFactors.select(F.col("id").cast("bigint").alias("movie"), F.col("features").alias("traits"))
    nothing = F.array_repeat(F.lit(0.0).cast("float"), RANK)
    traits = watched.catalog.join(known, "movie", "left").select("movie", F.coalesce("traits", nothing).alias("traits"))
    return _named(best_unseen(_kept(tastes, "tastes"), _kept(traits, "traits"), watched.seen, k), watched)


def hits(recommended: DataFrame, next_views: DataFrame) -> int:
    """How many of the recommended movies their viewers watched in the next export."""
    return recommended.join(next_views, ["user_nickname", *MOVIE_KEY], "left_semi").count()


def comment_keywords(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` words per movie that its comments use often and those of other movies rarely.

    A word weighs the number of the movie's comments with it, times the
    logarithm of how few movies have it. Words are runs of letters of any
    script in lower case. Words that every movie has are never chosen; ratings
    without a comment, a title or a director are left out. The counts are
    stored, so that the comments are read once.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment", F.lit(r"(\p{L}+)")), F.lower))
    uses = ratings.where("movie_title IS NOT NULL AND movie_director IS NOT NULL").select(
        *MOVIE_KEY, F.explode(words).alias("word")).groupBy(*MOVIE_KEY, "word").agg(F.count(F.lit(1)).alias("num_comments"))
    uses = _kept(uses, "comment-words")
    all_movies = uses.select(*MOVIE_KEY).distinct().agg(F.count(F.lit(1))).scalar()
    spread = uses.groupBy("word").agg(F.count(F.lit(1)).alias("num_movies")).select(
        "word", F.ln(all_movies / F.col("num_movies")).alias("rarity")).where("rarity > 0")
    scored = uses.join(spread, "word").select(*MOVIE_KEY, "word", "num_comments", (F.col("num_comments") * F.col("rarity")).alias("score"))
    return top_n_per_group(scored, MOVIE_KEY, [F.desc("score"), F.asc("word")], k)


COMMENT_KEYWORDS_SQL = r"""
WITH w AS (SELECT movie_title, movie_director, unnest(list_distinct(list_transform(
               regexp_extract_all(comment, '\p{L}+'), lambda x: lower(x)))) AS word
           FROM movie_ratings WHERE movie_title IS NOT NULL AND movie_director IS NOT NULL),
u AS (SELECT movie_title, movie_director, word, count(*) AS num_comments FROM w GROUP BY ALL),
m AS (SELECT word, count(*) AS num_movies FROM u GROUP BY word),
n AS (SELECT count(*) AS all_movies FROM (SELECT DISTINCT movie_title, movie_director FROM u))
SELECT movie_title, movie_director, word, num_comments, num_comments * ln(all_movies / num_movies) AS score
FROM u JOIN m USING (word), n WHERE num_movies < all_movies
QUALIFY row_number() OVER (PARTITION BY movie_title, movie_director ORDER BY score DESC, word) <= 5
"""


def movie_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten unseen movies for every viewer; the hits in the next export are logged beside those of the most popular movies.

    Reads ``movie_views``, ``movies`` and ``movie_views_update``.
    """
    views, movies, update = (read_table(spark, base_dir, t) for t in ("movie_views", "movies", "movie_views_update"))
    watched = numbered(views, movies)
    recommended = _kept(movie_recommendations(watched), "recommendations")
    log.info("hits in the next export: %d, of the most popular movies: %d",
             hits(recommended, update), hits(most_popular(watched), update))
    return recommended


def comment_keywords_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five telling words per movie from its viewers' comments. Reads ``movie_ratings``."""
    return comment_keywords(read_table(spark, base_dir, "movie_ratings"))
