"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcart.llm.tables import read_texts
from reelcart.session import ensure_checkpoint_dir

#: Expected copies are added up as whole numbers of this fraction of a copy, so sums do not depend on their order.
UNITS = 1 << 20
#: No source is repeated more often than this.
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words wanted from each source, given ``source, source_size, weight`` (one row a source).

    The sources share the total size by weight. A source whose share is above
    ``max_repeats`` times its size stops there, and the others share the rest.
    Filling the sources in the order of ``source_size / weight`` finds that
    balance without iterating: the first ``k`` are full, and every other gets
    the same amount per unit of weight. The windows run over one row per
    source, not over documents.
    """
    fullness = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullness.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    cap = max_repeats * F.col("source_size")
    per_weight = (F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    filled = sizes.withColumn("_level", per_weight).withColumn("_full", F.col("_level") * F.col("weight") >= cap)
    level = F.min(F.when(~F.col("_full"), F.struct(F.col("source_size") / F.col("weight"), "_level"))).over(whole)["_level"]
    return filled.withColumn("_even", level).select(
        "source", "source_size",
        F.when(F.col("_full"), cap).otherwise(F.col("_even") * F.col("weight")).cast("double").alias("target"),
    )


def systematic_copies(documents: DataFrame, group: str, order: list[str], expected: str, seed: int = 0) -> DataFrame:
    """Add ``copies``: how often each row is emitted so that groups meet the sum of ``expected``.

    Within each group the expected copies are added up in the given order,
    one random offset per group is added, and a row is emitted once for each
    whole number that its step crosses. So a row is emitted its expected
    number of times, rounded up or down, and a group's count is never off by
    one or more.

    Rows are range-partitioned by group and order and written to the
    checkpoint folder, which fixes what each partition holds. Partition totals
    (a few rows per partition) give each partition its start, so a large group
    is summed by many tasks.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    step = F.round(F.col(expected) * UNITS).cast("bigint")
    dealt = (
        documents.withColumn("_step", step)
        .repartitionByRange(F.col(group), *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    start = F.sum("_total").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offset = F.pmod(F.xxhash64(F.col(group), F.lit(seed)), F.lit(UNITS))
    starts = dealt.groupBy(group, "_part").agg(F.sum("_step").alias("_total")).select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"), (F.coalesce(start, F.lit(0)) + offset).alias("_start"))
    inside = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("_start") + F.sum("_step").over(inside)
    crossed = F.floor(reached / UNITS) - F.floor((reached - F.col("_step")) / UNITS)
    return (
        dealt.join(starts, (F.col("_part") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
        .withColumn("copies", crossed.cast("int"))
        .select(*documents.columns, "copies")
    )


def mix_sources(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Copies of each document that bring every source to its target share of all words.

    Takes ``doc_id, source, text`` (other columns are ignored) and returns
    ``doc_id, source, size, source_size, target, copies``. Sources in code
    point order, NULL last, weigh 1, 2, 3 and again 1, 2, 3. Sampling runs in
    the order of size, so a source's words are off its target by no more than
    about its largest document. An empty or NULL text has size 0; an empty table gives an
    empty result; repeated rows are rows like any other.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes.withColumn("weight", (rank - 1) % 3 + 1)).withColumnRenamed("source", "_source")
    expected = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MAX_REPEATS))))
    rated = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "_expected", F.coalesce(expected, F.lit(0.0)))
    return systematic_copies(rated, "source", ["size", "doc_id"], "_expected", seed).drop("_expected")


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    mixed = mix_sources(read_texts(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
