"""JDBC readers build key-range reads and enforce the declared schema.

No database runs in the tests: ``DataFrameReader.jdbc`` is replaced by a
stand-in that records its arguments and returns rows of the right shape.
"""

import datetime as dt

import pytest
from pyspark.sql.readwriter import DataFrameReader

from reelcart import schemas
from reelcart.sources import jdbc


@pytest.fixture
def recorded(spark, monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None,
                  numPartitions=None, predicates=None, properties=None):
        calls.append(dict(url=url, table=table, column=column, lowerBound=lowerBound,
                          upperBound=upperBound, numPartitions=numPartitions,
                          predicates=predicates, properties=properties))
        schema = schemas.SOURCE_TABLES[table]
        # Made-up rows standing in for the database: every column as text.
        row = tuple("2020-01-02" if f.dataType.typeName() == "date" else "1" for f in schema.fields)
        return spark.createDataFrame([row], ", ".join(f"{f.name} string" for f in schema.fields))

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    return calls


def test_text_key_reads_use_one_predicate_per_range(spark, recorded):
    df = jdbc.read_jdbc_table(spark, "jdbc:test://db", "users", {"user": "u"},
                              schemas.SOURCE_TABLES["users"], text_split_points=["m", "f", "t"])
    call = recorded[-1]
    assert call["predicates"] == jdbc.key_range_predicates("nickname", ["f", "m", "t"])
    assert "customSchema" in call["properties"] and call["properties"]["fetchsize"] == "10000"
    assert df.schema == schemas.SOURCE_TABLES["users"]
    assert df.first().registration_date == dt.date(2020, 1, 2)


def test_numeric_key_reads_use_bounds(spark, recorded):
    jdbc.read_jdbc_table(spark, "jdbc:test://db", "movies", {}, partition_column="release_year",
                         lower_bound=1900, upper_bound=2030, num_partitions=16)
    call = recorded[-1]
    assert (call["column"], call["lowerBound"], call["upperBound"], call["numPartitions"]) == (
        "release_year", 1900, 2030, 16)


def test_catalog_reads_every_table_of_the_database(spark, recorded):
    tables = jdbc.read_jdbc_catalog(spark, "jdbc:test://db", {}, split_points={"views": ["m"]})
    by_table = {c["table"]: c for c in recorded}
    assert sorted(by_table) == [
        "actors", "contract_types", "contracts", "genres", "keywords", "movie_actors", "movie_genres",
        "movie_keywords", "movies", "profiles", "ratings", "users", "views"]
    assert by_table["views"]["predicates"] == jdbc.key_range_predicates("user_nickname", ["m"])
    assert by_table["movies"]["predicates"] is None
    assert all(tables[t].schema == schema for t, schema in schemas.CATALOG_TABLES.items())
    assert tables["users"].first().dni == "1"
