"""Parallel JDBC reads of the subscription database.

A plain ``spark.read.jdbc(url, table)`` pulls a whole table through one
connection in one task. These readers split a table into key ranges so that
each range is fetched by its own task:

* numeric or date keys use Spark's ``partitionColumn`` / ``lowerBound`` /
  ``upperBound`` / ``numPartitions`` options;
* text keys (nicknames, titles) use explicit range predicates built from
  split points, one predicate per task, covering every row exactly once
  (the first range also takes NULL keys).

The declared schema is enforced with ``customSchema`` so that the database
driver's type mapping cannot change column types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelcart import schemas


def _custom_schema(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def _quote(value: str) -> str:
    return "'" + str(value).replace("'", "''") + "'"


def key_range_predicates(column: str, split_points: Sequence[str]) -> list[str]:
    """WHERE clauses that partition a text key into ``len(split_points) + 1`` ranges.

    Ranges are ``< p1``, ``>= p1 AND < p2``, ..., ``>= pn``; NULL keys go to the
    first range so that no row is lost.
    """
    points = sorted(set(split_points))
    if not points:
        return ["1=1"]
    preds = [f"({column} < {_quote(points[0])} OR {column} IS NULL)"]
    for lo, hi in zip(points, points[1:]):
        preds.append(f"({column} >= {_quote(lo)} AND {column} < {_quote(hi)})")
    preds.append(f"{column} >= {_quote(points[-1])}")
    return preds


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    schema: StructType | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    text_split_points: Sequence[str] | None = None,
    text_key: str | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read one table, in parallel when a partitioning is given."""
    schema = schema or schemas.ALL_TABLES.get(table)
    props = {**properties, "fetchsize": str(fetch_size)}
    if schema is not None:
        props["customSchema"] = _custom_schema(schema)
    if text_split_points is not None:
        key = text_key or schemas.PRIMARY_KEYS[table][0]
        predicates = key_range_predicates(key, text_split_points)
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    elif partition_column is not None:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 8,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_jdbc_catalog(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    split_points: dict[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Read the subscription database into the tables that the catalog reports take.

    Accounts and profiles become one table ``users``, ``views`` and ``ratings``
    become ``movie_views`` and ``movie_ratings``; the four lists of values keep
    their names. ``split_points`` goes by the database's own table names; those
    tables are read by ranges of their first column.
    """
    split_points = split_points or {}
    found = {
        name: read_jdbc_table(
            spark, url, name, properties, schema, text_split_points=split_points.get(name), text_key=schema.names[0]
        )
        for name, schema in schemas.SOURCE_TABLES.items()
    }
    profiles = found.pop("profiles").withColumnRenamed("user_nickname", "nickname")
    found["users"] = found["users"].join(profiles, "nickname", "left").select(*schemas.USERS.names)
    found["movie_views"], found["movie_ratings"] = found.pop("views"), found.pop("ratings")
    return found
