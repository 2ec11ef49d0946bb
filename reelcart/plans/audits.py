"""Catalog snapshot load and constraint audits.

The subscription database declares primary, unique, NOT NULL and foreign-key
constraints that its export did not enforce. The audits report, over whole
tables, where the exported rows break them; the enforced load keeps the other
rows and sets those aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart import schemas
from reelcart.operators.quality import duplicate_keys, null_counts, orphan_count
from reelcart.sources.tables import read_table, read_tables, register_views

# Foreign keys of the catalog: (child table, key name, child columns, parent table, parent columns).
FOREIGN_KEYS = [
    ("contracts", "users", ["user_nickname"], "users", ["nickname"]),
    ("movie_views", "users", ["user_nickname"], "users", ["nickname"]),
    ("movie_ratings", "users", ["user_nickname"], "users", ["nickname"]),
    ("movie_genres", "movie", ["movie_title", "movie_director"], "movies", ["title", "director"]),
    ("movie_actors", "movie", ["movie_title", "movie_director"], "movies", ["title", "director"]),
    ("movie_keywords", "movie", ["movie_title", "movie_director"], "movies", ["title", "director"]),
    ("movie_views", "movie", ["movie_title", "movie_director"], "movies", ["title", "director"]),
    ("movie_ratings", "movie", ["movie_title", "movie_director"], "movies", ["title", "director"]),
]

# Columns that tell a refused row from others of the same user or movie, per table.
REFUSED_DETAILS = {
    "users": [],
    "contracts": ["contract_type", "start_date"],
    "movie_genres": ["genre_name"],
    "movie_actors": ["actor_name"],
    "movie_keywords": ["keyword_word"],
    "movie_views": ["view_date"],
    "movie_ratings": ["imdb_id"],
}

# Columns the catalog schema declares NOT NULL, per table.
REQUIRED_COLUMNS = {
    "users": ["nickname", "password", "email", "registration_date"],
    "contracts": ["user_nickname", "contract_type", "start_date"],
    "movies": ["title", "director"],
    "movie_genres": ["movie_title", "movie_director", "genre_name"],
    "movie_actors": ["movie_title", "movie_director", "actor_name"],
    "movie_keywords": ["movie_title", "movie_director", "keyword_word"],
    "movie_views": ["user_nickname", "movie_title", "movie_director", "view_date"],
    "movie_ratings": ["imdb_id", "user_nickname"],
}


def load_catalog(spark: SparkSession, base_dir: str, register: bool = True) -> dict[str, DataFrame]:
    """The eight catalog tables with declared schemas, registered for SQL by name."""
    tables = read_tables(spark, base_dir, schemas.CATALOG_TABLES)
    if register:
        register_views(tables)
    return tables


def snapshot_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows read per table, repeats included."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("num_rows")).select(
            F.lit(name).alias("table_name"), "num_rows"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def unique_emails(users: DataFrame) -> DataFrame:
    """Emails, compared without case, that more than one account uses."""
    return duplicate_keys(
        users.where(F.col("email").isNotNull()).select(F.lower("email").alias("email_key")),
        ["email_key"],
        "num_users",
    )


def unique_view_keys(views: DataFrame) -> DataFrame:
    """View primary keys that occur more than once."""
    return duplicate_keys(views, schemas.VIEW_KEY, "num_rows")


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows per foreign key (zero counts listed)."""
    rows = [
        orphan_count(tables[child], tables[parent], child_cols, parent_cols).select(
            F.lit(child).alias("child_table"), F.lit(fk).alias("fk"), "orphans"
        )
        for child, fk, child_cols, parent, parent_cols in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, rows)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per required column, one pass per table."""
    parts = [null_counts(tables[t], t, cols) for t, cols in REQUIRED_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


def checked_users(users: DataFrame) -> DataFrame:
    """Users with ``reason``: NULL for accepted ones, else why the unique, required email refuses them.

    Of users whose emails differ at most in case, the first to register stays.
    """
    age = F.struct("registration_date", "nickname")
    first = users.where("email IS NOT NULL").groupBy(F.lower("email").alias("_email")).agg(F.min(age).alias("_first"))
    reason = F.when(F.col("email").isNull(), "missing_email").when(age > F.col("_first"), "duplicate_email")
    return users.join(first, F.lower("email") == F.col("_email"), "left").select(*users.columns, reason.alias("reason"))


def check_reference(
    child: DataFrame, parent: DataFrame, child_cols: list[str], parent_cols: list[str], reason: str
) -> DataFrame:
    """Set ``reason`` on rows that have none yet and whose key, if it has no NULL part, is not in ``parent``."""
    keys = parent.select(*[F.col(p).alias(f"_{c}") for c, p in zip(child_cols, parent_cols)]).distinct().withColumn("_found", F.lit(True))
    match = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{c}") for c in child_cols])
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols])
    missing = F.when(complete & F.col("_found").isNull(), reason)
    return child.join(keys, match, "left").withColumn("reason", F.coalesce("reason", missing)).select(*child.columns)


def surplus_copies(df: DataFrame, block: int = 10_000) -> DataFrame:
    """All but one of each set of equal rows.

    Only counts are shuffled. The copies of a row repeated very often are
    written out in blocks, which are dealt to different tasks.
    """
    repeated = duplicate_keys(df, df.columns, "_n")
    blocks = repeated.withColumn("_from", F.explode(F.sequence(F.lit(1), F.col("_n") - 1, F.lit(block)))).repartition(*df.columns, "_from")
    size = F.least(F.lit(block), F.col("_n") - F.col("_from"))
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).select(*df.columns)


def enforce_constraints(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows of each catalog table that keep its emails, keys and references, and the refused ones with their reason.

    References to refused users are refused too. Of equal views one stays.
    Checking the accepted rows again refuses nothing.
    """
    checked = {name: df.withColumn("reason", F.lit(None).cast("string")) for name, df in tables.items()}
    checked["users"] = checked_users(tables["users"])
    checked["movie_views"] = checked["movie_views"].distinct()
    accepted_users = checked["users"].where("reason IS NULL")
    for child, _, child_cols, parent, parent_cols in FOREIGN_KEYS:
        rows = accepted_users if parent == "users" else tables[parent]
        reason = "no_user" if parent == "users" else "no_movie"
        checked[child] = check_reference(checked[child], rows, child_cols, parent_cols, reason)
    accepted = {name: df.where("reason IS NULL").drop("reason") for name, df in checked.items()}

    refused = {name: df.where("reason IS NOT NULL") for name, df in checked.items() if name != "movies"}
    refused["movie_views"] = refused["movie_views"].unionByName(
        surplus_copies(tables["movie_views"]).withColumn("reason", F.lit("duplicate_key")))
    refused["users"] = refused["users"].withColumnRenamed("nickname", "user_nickname")
    return accepted, reduce(DataFrame.unionByName, [_refused_rows(name, df) for name, df in refused.items()])


def _refused_rows(name: str, refused: DataFrame) -> DataFrame:
    owner = [
        F.col(c) if c in refused.columns else F.lit(None).cast("string").alias(c)
        for c in ("user_nickname", "movie_title", "movie_director")
    ]
    parts = REFUSED_DETAILS[name]
    detail = F.concat_ws(" ", *parts) if parts else F.lit(None).cast("string")
    return refused.select(F.lit(name).alias("table_name"), *owner, detail.alias("detail"), "reason")


def catalog_snapshot_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads and registers the eight catalog tables; rows read per table."""
    return snapshot_counts(load_catalog(spark, base_dir))


def audit_unique_emails_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails shared by several accounts, case ignored. Reads ``users``."""
    return unique_emails(read_table(spark, base_dir, "users"))


def audit_unique_view_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """View keys that occur more than once. Reads ``movie_views``."""
    return unique_view_keys(read_table(spark, base_dir, "movie_views"))


def audit_orphan_references_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan child rows per foreign key of the catalog. Reads the eight catalog tables."""
    return orphan_references(load_catalog(spark, base_dir, register=False))


def audit_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per column the catalog declares NOT NULL. Reads the eight catalog tables."""
    return not_null_violations(load_catalog(spark, base_dir, register=False))


def catalog_rejected_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that break the catalog's emails, keys or references; the others are registered for SQL under their table's name.

    Reads the eight catalog tables.
    """
    accepted, refused = enforce_constraints(load_catalog(spark, base_dir, register=False))
    register_views(accepted)
    return refused


CATALOG_SNAPSHOT_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS num_rows FROM {t}" for t in schemas.CATALOG_TABLES
)

AUDIT_UNIQUE_EMAILS_SQL = """
SELECT lower(email) AS email_key, count(*) AS num_users FROM users
WHERE email IS NOT NULL GROUP BY lower(email) HAVING count(*) >= 2
"""

AUDIT_UNIQUE_VIEW_KEYS_SQL = """
SELECT user_nickname, movie_title, movie_director, view_date, count(*) AS num_rows
FROM movie_views GROUP BY user_nickname, movie_title, movie_director, view_date HAVING count(*) >= 2
"""


def _orphan_sql(child, fk, child_cols, parent, parent_cols) -> str:
    not_null = " AND ".join(f"c.{c} IS NOT NULL" for c in child_cols)
    match = " AND ".join(f"p.{pc} = c.{cc}" for cc, pc in zip(child_cols, parent_cols))
    return (
        f"SELECT '{child}' AS child_table, '{fk}' AS fk, count(*) AS orphans FROM {child} c "
        f"WHERE {not_null} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})"
    )


AUDIT_ORPHAN_REFERENCES_SQL = " UNION ALL ".join(_orphan_sql(*fk) for fk in FOREIGN_KEYS)

AUDIT_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items()
    for c in cols
)

_NO_USER = "r.user_nickname IS NOT NULL AND r.user_nickname NOT IN (SELECT nickname FROM accepted)"
_NO_MOVIE = """r.movie_title IS NOT NULL AND r.movie_director IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.title = r.movie_title AND m.director = r.movie_director)"""

CATALOG_REJECTED_ROWS_SQL = f"""
WITH u AS (
    SELECT nickname, CASE WHEN email IS NULL THEN 'missing_email' WHEN row_number() OVER (
        PARTITION BY lower(email) ORDER BY registration_date, nickname) > 1 THEN 'duplicate_email' END AS reason FROM users),
accepted AS (SELECT nickname FROM u WHERE reason IS NULL),
v AS (SELECT *, row_number() OVER (PARTITION BY user_nickname, movie_title, movie_director, view_date) AS copy FROM movie_views),
r AS (
    SELECT 'contracts' AS table_name, user_nickname, NULL AS movie_title, NULL AS movie_director,
           contract_type || ' ' || start_date AS detail, 1 AS copy FROM contracts
    UNION ALL SELECT 'movie_genres', NULL, movie_title, movie_director, genre_name, 1 FROM movie_genres
    UNION ALL SELECT 'movie_actors', NULL, movie_title, movie_director, actor_name, 1 FROM movie_actors
    UNION ALL SELECT 'movie_keywords', NULL, movie_title, movie_director, keyword_word, 1 FROM movie_keywords
    UNION ALL SELECT 'movie_views', user_nickname, movie_title, movie_director, CAST(view_date AS VARCHAR), copy FROM v
    UNION ALL SELECT 'movie_ratings', user_nickname, movie_title, movie_director, imdb_id, 1 FROM movie_ratings)
SELECT 'users' AS table_name, nickname AS user_nickname, NULL AS movie_title, NULL AS movie_director, NULL AS detail, reason
FROM u WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
    SELECT table_name, user_nickname, movie_title, movie_director, detail,
           CASE WHEN copy > 1 THEN 'duplicate_key' WHEN {_NO_USER} THEN 'no_user' WHEN {_NO_MOVIE} THEN 'no_movie' END AS reason FROM r)
WHERE reason IS NOT NULL
"""
