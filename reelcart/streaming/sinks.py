"""Idempotent batch sinks for Structured Streaming and incremental merges."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import LongType, StructField, StructType

from reelcart.operators.observed import observed_counts

BATCH_COLUMN = "batch_id"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
#: Seconds without any news of a stream after which its missing counts are an error.
PATIENCE = 60
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (seen keys, running totals) in RocksDB on disk
    instead of executor memory, unless the session already chose a provider."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, schema: StructType, source_dir: str, glob: str,
                max_bytes_per_batch: int | None = None, recursive: bool = False) -> DataFrame:
    """Parquet files as they appear at ``<source_dir>/<glob>``, each match a file or a folder of part files.

    With ``recursive``, the folder is searched at any depth for files named
    like ``glob``. A batch takes all files there are, or about
    ``max_bytes_per_batch`` bytes of them.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    if recursive:
        return reader.option("recursiveFileLookup", True).option("pathGlobFilter", glob).parquet(source_dir)
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob}")


class BatchCounts(StreamingQueryListener):
    """Stores what a stream observes under ``name``, one row per batch, as batches end."""

    def __init__(self, spark: SparkSession, path: str, name: str, columns: Sequence[str]):
        self.spark, self.path, self.name, self.columns = spark, path, name, list(columns)
        self.schema = StructType([StructField(c, LongType()) for c in (BATCH_COLUMN, *columns)])
        self.ended = threading.Event()
        self.begun = self.done = 0
        self.error: Exception | None = None

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.begun += 1
        try:
            self._store(event)
        except Exception as error:
            self.error = self.error or error
            raise
        finally:
            self.done += 1

    def _store(self, event) -> None:
        counts = event.progress.observedMetrics.get(self.name)
        if counts is not None and event.progress.numInputRows:
            row = (event.progress.batchId, *(counts[c] for c in self.columns))
            self.spark.createDataFrame([row], self.schema).coalesce(1).write.mode("append").parquet(self.path)

    def onQueryTerminated(self, event) -> None:
        self.ended.set()

    @contextmanager
    def listening(self) -> Iterator[None]:
        """Store the counts of the one query run inside the block, all of them before it ends.

        Raises an error if some could not be stored, or if the end of the query is never reported.
        """
        self.spark.streams.addListener(self)
        try:
            yield
            done = self.done
            while not self.ended.wait(PATIENCE):
                if self.begun == self.done == done:
                    raise TimeoutError(f"No news of the stream for {PATIENCE} s; line counts may be missing in {self.path}")
                done = self.done
            if self.error:
                raise RuntimeError(f"Line counts are missing in {self.path}") from self.error
        finally:
            self.spark.streams.removeListener(self)

    def rows(self) -> list[dict]:
        """The counts of every batch, those of earlier runs included."""
        stored = read_parquet_or_empty(self.spark, self.path, self.schema)
        return [r.asDict() for r in stored.dropDuplicates([BATCH_COLUMN]).orderBy(BATCH_COLUMN).toLocalIterator()]


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Create an empty Parquet table at ``path`` unless something is already there.

    ``ignore`` mode leaves an existing table untouched, so this is safe on
    every start of a job.
    """
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType,
                          partition_by: Sequence[str] = ()) -> DataFrame:
    """The Parquet table at ``path``, created empty first when it does not exist yet."""
    ensure_table(spark, path, schema, partition_by)
    return spark.read.schema(schema).parquet(path)


def upsert_log_writer(path: str):
    """``foreachBatch`` function that stores each batch's changed rows under
    ``<path>/batch_id=<n>``.

    The current value of a key is its row from the highest batch. A batch that
    is replayed after a restart recomputes the same rows from the same state
    and offsets, so an appended repeat carries identical values and the
    current value does not change; nothing is ever deleted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def latest_values(
    spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema: StructType,
    snapshot_path: str | None = None,
) -> DataFrame:
    """Current row per key from an upsert log (the row of the latest batch).

    ``max_by`` aggregates partially before the shuffle, so a key updated in
    every batch still costs one row per map task. With ``snapshot_path`` (see
    :func:`compact_upsert_log`) only the batches after the snapshot are read;
    the batch folders it covers are skipped by partition pruning.
    """
    log_schema = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
    log = read_parquet_or_empty(spark, path, log_schema, [BATCH_COLUMN])
    if snapshot_path is not None:
        snapshot = spark.read.schema(log_schema).parquet(snapshot_path)
        covered = snapshot.agg(F.max(BATCH_COLUMN)).first()[0]
        if covered is not None:
            log = log.where(F.col(BATCH_COLUMN) > F.lit(covered))
        log = log.unionByName(snapshot)
    latest = [F.max_by(v, BATCH_COLUMN).alias(v) for v in values]
    return log.groupBy(*keys).agg(*latest).select(*[f.name for f in schema.fields])


def compact_upsert_log(
    spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema: StructType,
    snapshot_path: str, previous_snapshot: str | None = None,
) -> int | None:
    """Write the current row of every key to a new snapshot folder.

    Each row carries the last batch id the snapshot covers, so readers that
    pass ``snapshot_path`` to :func:`latest_values` only read newer batches.
    Nothing is deleted; older snapshots and batch folders stay where they
    are. Returns the covered batch id (None for an empty log).
    """
    log_schema = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
    log = read_parquet_or_empty(spark, path, log_schema, [BATCH_COLUMN])
    covered = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if previous_snapshot is not None:
        before = spark.read.schema(log_schema).parquet(previous_snapshot).agg(F.max(BATCH_COLUMN)).first()[0]
        covered = before if covered is None else max(covered, before)
    current = latest_values(spark, path, keys, values, schema, previous_snapshot)
    tagged = current.withColumn(BATCH_COLUMN, F.lit(covered).cast("bigint"))
    tagged.write.mode("errorifexists").parquet(snapshot_path)
    return covered


def in_partitions(column: str, values: Sequence) -> Column:
    """Whether ``column`` has one of ``values``, which may include NULL."""
    inside = F.col(column).isin([v for v in values if v is not None])
    return inside | F.col(column).isNull() if None in values else inside


def rows_without_match(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key is not in ``existing``. A key with a NULL, such as a view without a date, equals itself."""
    old = existing.select(*(F.col(k).alias(f"_old_{k}") for k in keys))
    return rows.join(old, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys], "left_anti")


def merge_insert_new(
    source: DataFrame, target_path: str, keys: Sequence[str], partition_col: str | None = None
) -> int:
    """Insert into the Parquet table at ``target_path`` the rows whose key it lacks.

    Repeated keys in ``source`` collapse to one row; keys already present are
    left alone, so running the same merge again inserts nothing. Returns the
    number of inserted rows.

    With ``partition_col`` (a column of ``source`` derived from the key, such
    as the month of a date) the table is partitioned by it and only the
    partitions that the new rows touch are read for the comparison; the set
    of touched partition values is small and bounded by the time span.
    """
    spark = source.sparkSession
    candidates = source.dropDuplicates(list(keys))
    partitions = [partition_col] if partition_col else []
    existing = read_parquet_or_empty(spark, target_path, source.schema, partitions).select(*keys, *partitions)
    if partition_col:
        touched = [r[0] for r in source.select(partition_col).distinct().collect()]
        existing = existing.where(in_partitions(partition_col, touched))
    new_rows = rows_without_match(candidates, existing, keys)
    if partition_col:
        # Rebalance on the partition column: few files per month, and adaptive
        # execution still splits a month that is too big for one writer.
        new_rows = new_rows.hint("rebalance", partition_col)
    observation = Observation("merge")
    new_rows = new_rows.observe(observation, F.count(F.lit(1)).alias("inserted"))
    writer = new_rows.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(target_path)
    return observed_counts(observation, ["inserted"])["inserted"]
