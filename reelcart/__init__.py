"""reelcart: Spark-native batch and streaming analytics for a movie-subscription
catalog, retail order lines, film credits and staff records.

Every operator is a lazy ``DataFrame -> DataFrame`` function built on Spark's
DataFrame and SQL APIs; the ``*_job(spark, base_dir)`` functions wire the
operators to Parquet tables stored under one folder.
"""

__version__ = "0.1.0"
