"""Delimited and JSON file sources, and the partitioned Parquet dataset.

The file readers always take a declared schema: inference costs a full extra
pass over the input and silently changes types when a dirty value appears.
Fields that do not parse are read as NULL (``PERMISSIVE`` mode).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column names of the raw retail CSV header, in file order.
RETAIL_CSV_HEADER = [
    "Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address",
]


def snake_case(name: str) -> str:
    """``Quantity Ordered`` -> ``quantity_ordered``."""
    return "_".join(name.strip().lower().split())


def normalize_column_names(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns in one projection: explicit ``mapping`` first, else snake case."""
    mapping = mapping or {}
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, snake_case(c))) for c in df.columns])


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    header: bool = True,
    sep: str = ",",
    glob: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read one or many CSV files (a folder, a glob or a list) with a declared schema."""
    reader = (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", recursive)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], sep: str = ",") -> DataFrame:
    """CSV with a header and inferred column types, for exploring an unknown export.

    Inference costs one extra pass over the files, and a dirty value can
    change a column's type; production jobs use :func:`read_csv` with a
    declared schema instead.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .csv(paths if isinstance(paths, str) else list(paths))
    )


def stack_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping repeats; a missing column is NULL."""
    stacked = tables[0]
    for df in tables[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    return stacked


def read_tsv(spark: SparkSession, paths, names: Sequence[str]) -> DataFrame:
    """Headerless tab-separated text, every field read as text and named by position."""
    schema = StructType.fromJson(
        {"type": "struct", "fields": [
            {"name": n, "type": "string", "nullable": True, "metadata": {}} for n in names
        ]}
    )
    return read_csv(spark, paths, schema, header=False, sep="\t")


def read_retail_csv(spark: SparkSession, paths, glob: str | None = "*.csv") -> DataFrame:
    """Monthly retail CSV exports as raw text lines plus the name of their file.

    Every field stays text so that no line is lost to a parse error; cleaning
    decides what each field means. ``source_file`` comes from the file metadata.
    """
    text_schema = StructType.fromJson(
        {"type": "struct", "fields": [
            {"name": n, "type": "string", "nullable": True, "metadata": {}}
            for n in RETAIL_CSV_HEADER
        ]}
    )
    raw = read_csv(spark, paths, text_schema, header=True, glob=glob)
    raw = normalize_column_names(raw, {"Purchase Address": "purchase_address"})
    return raw.withColumn("source_file", F.col("_metadata.file_name"))


def read_order_exports(spark: SparkSession, root: str) -> DataFrame:
    """The shop's CSV exports below ``root``, in one folder ``source_file=<name>`` per monthly file, with damaged records.

    A record with six fields gives the columns of ``order_lines``, each text as
    written: quoted commas, quotes and line breaks, outer spaces, and an empty
    text (in quotes) apart from NULL. Any other record has NULL in the six
    fields and its whole text in ``damaged``. The first line of each file is its
    header. Since a quoted text may hold line breaks, a file is read by one
    task; large months should be exported as several files.
    """
    fields = [snake_case(name) for name in RETAIL_CSV_HEADER]
    schema = ", ".join(f"{name} string" for name in [*fields, "damaged", "source_file"])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", uuid.uuid4().hex)  # what an unquoted empty field becomes before it is NULL; no text is equal to it
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxCharsPerColumn", -1)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "damaged")
        .csv(root)
    )
    return raw.select("source_file", *[F.when(F.col("damaged").isNull(), F.col(f)).alias(f) for f in fields], "damaged")


def read_json_records(
    spark: SparkSession, paths, schema: StructType | None = None, multiline: bool = False
) -> DataFrame:
    """JSON records, one object per line, or a JSON array file with ``multiline``."""
    reader = spark.read.option("multiLine", multiline).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def read_staff_csv(spark: SparkSession, paths) -> DataFrame:
    """Staff sales CSV with the header ``Nombre,Ventas,Euros,Ciudad,Identificador``."""
    header_schema = StructType.fromJson(
        {"type": "struct", "fields": [
            {"name": n, "type": t, "nullable": True, "metadata": {}}
            for n, t in [("Nombre", "string"), ("Ventas", "integer"), ("Euros", "integer"),
                         ("Ciudad", "string"), ("Identificador", "string")]
        ]}
    )
    raw = read_csv(spark, paths, header_schema)
    return raw.select(
        F.col("Nombre").alias("name"), F.col("Ventas").alias("units"),
        F.col("Euros").alias("euros"), F.col("Ciudad").alias("city"),
        F.col("Identificador").alias("staff_id"),
    )


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write Parquet partitioned by ``by`` into a new folder.

    Existing data is never deleted: the write fails if ``path`` already holds
    a dataset. To replace a dataset, write the new version to a new folder
    and point readers at it.

    ``rebalance`` lets adaptive execution split large partitions across tasks,
    so one big month is written by several tasks instead of one, while small
    months still end up in few files.
    """
    df.hint("rebalance", *by).write.mode("errorifexists").partitionBy(*by).parquet(path)


def replace_dataset(df: DataFrame, root: str, by: Sequence[str]) -> str:
    """Make ``df`` the content of the dataset at ``root`` and return the folder that holds it.

    Each version gets a folder of its own, and a small table names the latest.
    Readers see the old version until the new one is complete, and nothing of
    it afterwards; old folders are left to the retention policy of the store.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    path = f"{root}/version-{uuid.uuid4().hex}"
    write_partitioned(df, path, by)
    latest = spark.createDataFrame([(time.time_ns(), path)], "written_at bigint, path string")
    latest.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return path


def current_dataset(spark: SparkSession, root: str) -> str:
    """The folder of the latest version written by :func:`replace_dataset`."""
    versions = spark.read.schema("written_at bigint, path string").parquet(f"{root.rstrip('/')}/versions")
    return versions.agg(F.max_by("path", "written_at")).first()[0]


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned dataset with its declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def inline_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A small table from literal rows (used for lookup domains and examples)."""
    return spark.createDataFrame(rows, schema)


__all__ = [
    "normalize_column_names", "read_csv", "read_csv_inferred", "stack_tables", "read_tsv", "read_retail_csv", "read_order_exports", "read_json_records",
    "read_staff_csv", "write_partitioned", "replace_dataset", "current_dataset", "read_partitioned", "inline_rows",
]
