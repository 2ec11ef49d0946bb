"""Python scalar functions, vectorised through Arrow, callable from the
DataFrame API and, once registered, from SQL."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

REVERSE_TEXT_SQL_NAME = "reverse_text"


def _make_reverse_text():
    # Built inside a function so that the body travels with the task and the
    # Python workers do not need this package installed.
    def reverse_each(values):
        # Python strings are sequences of code points, so slicing reverses
        # code points: a character outside the Basic Multilingual Plane stays whole.
        return values.map(lambda s: s[::-1] if isinstance(s, str) else None)

    return F.pandas_udf(reverse_each, StringType())


reverse_text = _make_reverse_text()


def register_reverse_text(spark: SparkSession, name: str = REVERSE_TEXT_SQL_NAME) -> str:
    """Register :data:`reverse_text` for SQL under ``name`` and return the name."""
    spark.udf.register(name, reverse_text)
    return name


def reversed_column(c: str | Column) -> Column:
    """Text with its Unicode code points in reverse order; NULL stays NULL."""
    return reverse_text(F.col(c) if isinstance(c, str) else c)
