"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id, component`` for every linked id, where ``component`` is its smallest reachable id.

    ``links`` has the columns ``a, b``. In each round every id joins the
    neighbour that comes first in a random order (or stays), and links are
    redrawn between the ids that were joined. This shrinks long chains as well
    as stars by a constant factor, so rounds grow with the logarithm of the
    longest chain. Both tables of a round are written out, which keeps plans
    short and lets a lost executor's work start from the files.
    """
    moves, turn = [], 0
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    while not links.isEmpty():
        rank = lambda name: F.struct(F.xxhash64(name, F.lit(turn)).alias("rank"), F.col(name).alias("id"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        first = first.select(F.col("a").alias("id"), F.least(F.col("first"), rank("a"))["id"].alias("to"))
        moves.append(stored(first, "moves"))
        moved = links.join(moves[-1], F.col("a") == F.col("id")).select(F.col("to").alias("a"), "b").distinct()
        moved = moved.join(moves[-1], F.col("b") == F.col("id")).select("a", F.col("to").alias("b"))
        links = stored(moved.where("a <> b").distinct(), "links")
        turn += 1
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component"))
    ends = moves.pop()
    while moves:
        later = ends.select(F.col("id").alias("at"), F.col("to").alias("end"))
        ends = moves.pop().join(later, F.col("to") == F.col("at"), "left").select("id", F.coalesce("end", "to").alias("to"))
    smallest = ends.groupBy("to").agg(F.min("id").alias("component"))
    return ends.join(smallest, "to").select("id", "component")
