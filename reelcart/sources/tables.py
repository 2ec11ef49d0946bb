"""Parquet tables stored as ``<base_dir>/<name>.parquet``, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcart import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference pass)."""
    schema = schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    """Several tables by name, each with its declared schema."""
    return {name: read_table(spark, base_dir, name) for name in names}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Make each table queryable by its own name from ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

