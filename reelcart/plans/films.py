"""Film-credit reports: best film per year and frequent co-star pairs.

Credits and scores are text exports joined on the exact ``(title, year)``
texts. The joined rows feed several reports, so the job keeps them cached
while the reports run and releases them afterwards.
"""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.functions import parsing as P
from reelcart.operators.relational import first_per_group, top_pair_counts
from reelcart.sources.tables import read_table

FILM = ["title", "year"]


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Cache ``df`` for the reports run inside the block, then release it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def credit_report(credits: DataFrame, scores: DataFrame) -> DataFrame:
    """Credits paired with every score of the same title and year texts, typed.

    Year must be integer text and rating plain decimal text; pairs without
    either, or with a NULL or empty actor, are dropped. Repeats stay.
    """
    return typed_report(joined_credits(credits, scores))


def joined_credits(credits: DataFrame, scores: DataFrame) -> DataFrame:
    """Every credit with every score of the same title and year texts."""
    return credits.join(scores, FILM, "inner")


def typed_report(joined: DataFrame) -> DataFrame:
    """Joined rows with usable year, rating and actor."""
    typed = joined.select(
        "title",
        P.int_or_null("year").alias("year"),
        "actor",
        P.decimal_text_to_double("rating").alias("rating"),
    )
    return typed.where(
        F.col("year").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("actor").isNotNull()
        & (F.col("actor") != "")
    )


def best_film_per_year(report: DataFrame) -> DataFrame:
    """The highest-rated credit row of each year; ties by smaller title, then actor."""
    return first_per_group(
        report, ["year"], [("rating", False), ("title", True), ("actor", True)],
        ["title", "rating", "actor"],
    ).select("year", "title", "rating", "actor")


def best_film_cast(report: DataFrame) -> DataFrame:
    """The best film of each year with its chosen row's actor text split on commas."""
    best = best_film_per_year(report)
    return best.select("year", "title", "rating", F.split("actor", ",", -1).alias("actors"))


def best_film_full_cast(report: DataFrame) -> DataFrame:
    """The best film of each year with every distinct actor text credited on it."""
    best = best_film_per_year(report).select("year", "title", "rating")
    cast = report.select("title", "year", "actor").join(best.select(*FILM), FILM, "left_semi")
    actors = cast.groupBy(*FILM).agg(F.array_sort(F.collect_set("actor")).alias("actors"))
    return best.join(actors, FILM, "inner").select("year", "title", "rating", "actors")


def _entries(report: DataFrame, normalize: bool, sep: str | None = ",") -> DataFrame:
    if sep is None:
        tokens = report.select(*FILM, F.col("actor").alias("token"))
    else:
        pattern = re.escape(sep)
        tokens = report.select(*FILM, F.explode(F.split("actor", pattern, -1)).alias("token"))
    if normalize:
        trimmed = F.regexp_replace("token", r"^\s+|\s+$", "")
        return (
            tokens.select(*FILM, trimmed.alias("token"))
            .where(F.col("token") != "")
            .distinct()
            .withColumn("weight", F.lit(1).cast("bigint"))
        )
    return tokens.groupBy(*FILM, "token").agg(F.count(F.lit(1)).alias("weight"))


def top_costar_pairs(
    report: DataFrame, k: int = 3, normalize: bool = False, sep: str | None = ","
) -> DataFrame:
    """The ``k`` actor pairs that share the most film credits.

    Default: tokens as written, and every pair of entries scores, so repeated
    rows multiply (entries are counted per film and token first, and a pair
    scores the product of the two counts). ``normalize``: trimmed, non-empty,
    distinct tokens per film, so a pair scores once per shared film. ``sep``
    is the text that separates names in one credit (``None``: no splitting).
    Only actors that can still reach the top ``k`` are paired.
    """
    entries = _entries(report, normalize, sep)
    best = top_pair_counts(entries, FILM, "token", "weight", k)
    return best.select(F.col("item1").alias("actor1"), F.col("item2").alias("actor2"), "count")


def film_reports(credits: DataFrame, scores: DataFrame) -> dict[str, list]:
    """Run the film reports over one cached join and return their rows and its row count."""
    with persisted(joined_credits(credits, scores)) as joined:
        report = typed_report(joined)
        return {
            "joined": joined.count(),
            "best_film_per_year": best_film_per_year(report).collect(),
            "best_film_cast": best_film_cast(report).collect(),
            "top_costar_pairs": top_costar_pairs(report).collect(),
        }


def film_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All film reports over one kept join, as one table with a few rows a year.

    Reads ``film_credits`` and ``film_scores``.
    """
    found = film_reports(read_table(spark, base_dir, "film_credits"), read_table(spark, base_dir, "film_scores"))
    cast = {r.year: r.actors for r in found["best_film_cast"]}
    rows = [("joined", None, None, None, None, None, None, found["joined"])]
    rows += [("best_film", r.year, r.title, r.rating, r.actor, None, cast[r.year], None) for r in found["best_film_per_year"]]
    rows += [("costars", None, None, None, r.actor1, r.actor2, None, r["count"]) for r in found["top_costar_pairs"]]
    return spark.createDataFrame(rows, "report string, year int, title string, rating double, actor string,"
                                       " costar string, actors array<string>, count bigint")


def _report(spark, base_dir) -> DataFrame:
    return credit_report(read_table(spark, base_dir, "film_credits"), read_table(spark, base_dir, "film_scores"))


def film_credit_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credits paired with scores of the same title and year, typed.

    Reads ``film_credits`` and ``film_scores``.
    """
    return _report(spark, base_dir)


def best_film_per_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest-rated credit row of each year. Reads ``film_credits`` and ``film_scores``."""
    return best_film_per_year(_report(spark, base_dir))


def best_film_cast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best film of each year with its row's actor text split on commas.

    Reads ``film_credits`` and ``film_scores``.
    """
    return best_film_cast(_report(spark, base_dir))


def best_film_full_cast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best film of each year with every actor credited on it.

    Reads ``film_credits`` and ``film_scores``.
    """
    return best_film_full_cast(_report(spark, base_dir))


def top_costar_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three actor pairs sharing the most credit rows.

    Reads ``film_credits`` and ``film_scores``.
    """
    return top_costar_pairs(_report(spark, base_dir))


def top_costar_pairs_normalized_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three actor pairs sharing the most films, names trimmed and deduplicated.

    Reads ``film_credits`` and ``film_scores``.
    """
    return top_costar_pairs(_report(spark, base_dir), normalize=True)


_INT_RE = "'[+-]?[0-9]+'"
_DEC_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

FILM_CREDIT_REPORT_SQL = f"""
SELECT * FROM (
  SELECT c.title,
    CASE WHEN regexp_full_match(c.year, {_INT_RE}) THEN TRY_CAST(c.year AS INTEGER) END AS year,
    c.actor,
    CASE WHEN regexp_full_match(s.rating, {_DEC_RE}) THEN TRY_CAST(s.rating AS DOUBLE) END AS rating
  FROM film_credits c JOIN film_scores s ON c.title = s.title AND c.year = s.year)
WHERE year IS NOT NULL AND rating IS NOT NULL AND actor IS NOT NULL AND actor <> ''
"""

_REPORT = f"({FILM_CREDIT_REPORT_SQL})"

BEST_FILM_PER_YEAR_SQL = f"""
SELECT year, title, rating, actor FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY rating DESC, title, actor) AS rn FROM {_REPORT})
WHERE rn = 1
"""

BEST_FILM_CAST_SQL = f"""
SELECT year, title, rating, string_split(actor, ',') AS actors FROM ({BEST_FILM_PER_YEAR_SQL})
"""

BEST_FILM_FULL_CAST_SQL = f"""
SELECT b.year, b.title, b.rating, list_sort(list(DISTINCT r.actor)) AS actors
FROM ({BEST_FILM_PER_YEAR_SQL}) b JOIN {_REPORT} r ON r.title = b.title AND r.year = b.year
GROUP BY b.year, b.title, b.rating
"""

TOP_COSTAR_PAIRS_SQL = f"""
WITH e AS (SELECT title, year, unnest(string_split(actor, ',')) AS token FROM {_REPORT}),
c AS (SELECT title, year, token, count(*) AS w FROM e GROUP BY title, year, token)
SELECT a.token AS actor1, b.token AS actor2, CAST(sum(a.w * b.w) AS BIGINT) AS count
FROM c a JOIN c b ON a.title = b.title AND a.year = b.year AND a.token < b.token
GROUP BY a.token, b.token ORDER BY count DESC, actor1, actor2 LIMIT 3
"""

TOP_COSTAR_PAIRS_NORMALIZED_SQL = rf"""
WITH e AS (SELECT DISTINCT title, year, regexp_replace(token, '^\s+|\s+$', '', 'g') AS token
           FROM (SELECT title, year, unnest(string_split(actor, ',')) AS token FROM {_REPORT})),
c AS (SELECT * FROM e WHERE token <> '')
SELECT a.token AS actor1, b.token AS actor2, count(*) AS count
FROM c a JOIN c b ON a.title = b.title AND a.year = b.year AND a.token < b.token
GROUP BY a.token, b.token ORDER BY count DESC, actor1, actor2 LIMIT 3
"""
