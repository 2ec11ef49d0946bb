"""Readers and writers: Parquet table folders, JDBC, CSV/TSV/JSON files and
the year/month partitioned retail dataset."""
