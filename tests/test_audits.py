"""Constraint audits on built rows."""

import datetime as dt

from pyspark.sql import functions as F

from reelcart import schemas
from reelcart.operators.quality import duplicate_keys, null_counts, orphan_count
from reelcart.plans import audits


def test_orphan_count_ignores_null_parts_and_counts_repeats(spark):
    parent = spark.createDataFrame([("A", "d")], "title string, director string")
    child = spark.createDataFrame(
        [("A", "d"), ("B", "d"), ("B", "d"), (None, "d"), ("A", None)], "t string, d string"
    )
    assert orphan_count(child, parent, ["t", "d"], ["title", "director"]).first().orphans == 2


def test_unique_emails_ignore_case(spark):
    users = spark.createDataFrame(
        [("a", "p", "X@Mail.test", dt.date(2020, 1, 1), None, None, None, None, None, None),
         ("b", "p", "x@mail.test", dt.date(2020, 1, 1), None, None, None, None, None, None),
         ("c", "p", None, dt.date(2020, 1, 1), None, None, None, None, None, None),
         ("d", "p", None, dt.date(2020, 1, 1), None, None, None, None, None, None)],
        schemas.USERS,
    )
    assert [tuple(r) for r in audits.unique_emails(users).collect()] == [("x@mail.test", 2)]


def test_null_counts_include_zero_rows(spark):
    df = spark.createDataFrame([(None, "a"), ("", None), (None, None)], "x string, y string")
    got = {r.column_name: r.nulls for r in null_counts(df, "t", ["x", "y"]).collect()}
    assert got == {"x": 2, "y": 2}
    none = null_counts(df.where(F.lit(False)), "t", ["x"]).first()
    assert none.nulls == 0


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    assert [tuple(r) for r in duplicate_keys(df, ["k", "v"], "n").collect()] == [(1, "a", 2)]


def test_snapshot_counts_do_not_depend_on_parallel_readers(spark, sf_small):
    tables = audits.load_catalog(spark, sf_small)
    counts = {r.table_name: r.num_rows for r in audits.snapshot_counts(tables).collect()}
    spread = {name: df.repartition(5) for name, df in tables.items()}
    again = {r.table_name: r.num_rows for r in audits.snapshot_counts(spread).collect()}
    assert counts == again and set(counts) == set(schemas.CATALOG_TABLES)
    assert spark.sql("SELECT count(*) AS n FROM movies").first().n == counts["movies"]
