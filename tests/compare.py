"""Helpers to compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "users", "contracts", "movies", "movie_genres", "movie_actors", "movie_keywords",
    "movie_views", "movie_views_update", "movie_ratings", "order_lines", "film_credits", "film_scores", "staff_sales", "events",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, base_dir: str, sql: str, ordered_by: list[str] | None = None):
    cols, expected = duckdb_rows(base_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(expected), (len(got_rows), len(expected))
    assert normalized(got_rows) == normalized(expected)
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        got_keys = [tuple(_norm(r[i]) for i in idx) for r in got_rows]
        exp_keys = [tuple(_norm(r[i]) for i in idx) for r in expected]
        assert got_keys == exp_keys
    return got_rows
