"""The tables of texts, stored as ``<base_dir>/<name>.parquet``, and tables written on the way."""

from __future__ import annotations

import os
import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelcart.session import work_dir


@lru_cache(maxsize=1)
def package_archive() -> str:
    """This package as a zip file, written once per Python process."""
    package = Path(__file__).resolve().parent.parent
    path = os.path.join(tempfile.mkdtemp(prefix="reelcart-"), "reelcart.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for file in sorted(package.rglob("*.py")):
            archive.write(file, file.relative_to(package.parent))
    return path


_shipped: set[str] = set()


def read_texts(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of texts. The first read also sends this package to the executors, whose Python code needs it."""
    if spark.sparkContext.applicationId not in _shipped and Path(__file__).exists():
        spark.sparkContext.addPyFile(package_archive())
        _shipped.add(spark.sparkContext.applicationId)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder of the session's shared work folder and read it back.

    Later steps then start from the files, also after executors were lost.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
