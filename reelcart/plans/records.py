"""Staff and people records: sparse-row cleaning, derived columns, ids and a
Python function exposed to SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.functions.udfs import register_reverse_text, reversed_column
from reelcart.operators.cleaning import drop_sparse_rows, fill_with_statistics, with_ordered_id
from reelcart.sources.tables import read_table

STAFF_COLUMNS = ["name", "units", "euros", "city", "staff_id"]
# Fixed fills for staff records: the default employee name, city and id.
STAFF_DEFAULTS = {"name": "Empleado", "city": "C.V.", "staff_id": "XYZ"}
RETIREMENT_AGE = 67
REFERENCE_YEAR = 2025


def clean_staff_sales(staff: DataFrame, max_nulls: int = 3) -> DataFrame:
    """Drop mostly empty records, then fill: constants, mean units, minimum euros.

    The statistics are taken over the kept rows before any filling.
    """
    kept = drop_sparse_rows(staff, STAFF_COLUMNS, max_nulls)
    return fill_with_statistics(
        kept, STAFF_DEFAULTS, mean_rounded=["units"], minimum=["euros"]
    ).select(*STAFF_COLUMNS)


STAFF_SALES_CLEANING_SQL = """
WITH kept AS (
  SELECT * FROM staff_sales
  WHERE CAST(name IS NULL AS INTEGER) + CAST(units IS NULL AS INTEGER) + CAST(euros IS NULL AS INTEGER)
      + CAST(city IS NULL AS INTEGER) + CAST(staff_id IS NULL AS INTEGER) <= 3),
st AS (SELECT sum(units) AS s, count(units) AS n, min(euros) AS me FROM kept)
SELECT coalesce(name, 'Empleado') AS name,
  coalesce(units, CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS INTEGER) END) AS units,
  coalesce(euros, me) AS euros, coalesce(city, 'C.V.') AS city, coalesce(staff_id, 'XYZ') AS staff_id
FROM kept, st
"""


def enrich_people(
    users: DataFrame, retirement_age: int = RETIREMENT_AGE, current_year: int = REFERENCE_YEAR
) -> DataFrame:
    """Named people with birth year and years to retirement (may be negative)."""
    age = F.col("age")
    return users.where(F.col("first_name").isNotNull()).select(
        "nickname",
        F.col("first_name").alias("name"),
        age.alias("age"),
        (F.lit(current_year) - age).alias("birth_year"),
        (F.lit(retirement_age) - age).alias("years_to_retirement"),
    )


def people_with_id(users: DataFrame) -> DataFrame:
    """:func:`enrich_people` with an id that is unique and grows with the nickname."""
    return with_ordered_id(enrich_people(users), "nickname", "id")


def reverse_names(users: DataFrame) -> DataFrame:
    """Each user's first name reversed by the Python function, through the DataFrame API."""
    return users.select("nickname", "first_name", reversed_column("first_name").alias("reversed_name"))


def reverse_names_sql(users: DataFrame) -> DataFrame:
    """The same rows through SQL: the function is registered by name over a named view."""
    spark = users.sparkSession
    fn = register_reverse_text(spark)
    view = f"people_{uuid.uuid4().hex[:8]}"
    users.select("nickname", "first_name").createOrReplaceTempView(view)
    return spark.sql(f"SELECT nickname, first_name, {fn}(first_name) AS reversed_name FROM {view}")


def staff_sales_cleaning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff records without mostly-empty rows, gaps filled. Reads ``staff_sales``."""
    return clean_staff_sales(read_table(spark, base_dir, "staff_sales"))


def people_enrichment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named people with birth year, years to retirement and an ordered id. Reads ``users``."""
    return people_with_id(read_table(spark, base_dir, "users")).select(
        "id", "nickname", "name", "age", "birth_year", "years_to_retirement"
    )


def name_reverse_udf_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First names reversed by the Python function, called from SQL. Reads ``users``."""
    return reverse_names_sql(read_table(spark, base_dir, "users"))
