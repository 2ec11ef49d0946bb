"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, base_dir)`` and works on all documents that
the one before kept. Its result is written to the session's shared work folder
and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.llm.decontamination import decontaminate, without_ranges
from reelcart.llm.minhash import near_duplicates
from reelcart.llm.mixing import mix_sources
from reelcart.llm.quality import ACCEPTED, fit_quality, quality_scores
from reelcart.llm.repeats import find_repeats
from reelcart.llm.tables import read_texts, stored

#: Passages of this many bytes, about fifty short words, are removed where they occur more than once.
REPEATED_BYTES = 250


def _measured(docs: DataFrame) -> DataFrame:
    """The documents that still have text, or never had any, with their present length."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return docs.where("text IS NULL OR n_chars = 0 OR trim(text) <> ''").withColumn("n_chars", length)


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality_scores(docs, fit_quality(docs, read_texts(spark, base_dir, "labels")))
    return scored.where(F.col("score") >= ACCEPTED).select(
        *(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def remove_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut out long passages that several places share."""
    return _measured(without_ranges(find_repeats(docs, REPEATED_BYTES), docs.columns))


def remove_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut out benchmark passages, and drop documents that mostly consist of them."""
    return _measured(decontaminate(docs, read_texts(spark, base_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Emit each document as often as its source's target asks for, numbered by ``copy``."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")


STAGES = [
    ("quality classifier", keep_good),
    ("MinHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", remove_repeats),
    ("benchmark decontamination", remove_benchmark),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_texts(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-").lower())
    return docs
