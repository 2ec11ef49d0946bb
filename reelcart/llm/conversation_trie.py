"""Which conversations begin alike: a trie of shared first turns, built from fingerprints.

A conversation may have been branched off another one: it then repeats that
one's first turns and goes on by itself. The fingerprint of a run of turns is
``(length, sum of turn hash i * BASE ** i)``, and two runs are joined by
adding the second sum, shifted by the length of the first. So a branched
conversation's fingerprints follow from those of its parts; no text is put
together, moved or compared. Turns are referred to by the hash under which
they are stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcart.llm.tables import read_texts, stored

#: Fingerprints are numbers modulo this prime.
PRIME = (1 << 127) - 1
#: Turns of one conversation, and ids of one node, that are handled together; more are dealt to several tasks.
BLOCK = 1000
NODE = ["depth", "mark"]
NO_ENDS = hashlib.sha256(b"").hexdigest()

Total = tuple[int, int]


def _base(seed: int) -> int:
    return int.from_bytes(hashlib.sha256(f"turns {seed}".encode()).digest()[:15], "big") | 1


def joined(first: Total, second: Total, base: int) -> Total:
    """The fingerprint of two runs of turns, one behind the other."""
    return first[0] + second[0], (first[1] + pow(base, first[0], PRIME) * second[1]) % PRIME


def _packed(values: list[int]) -> pa.Array:
    return pa.array([v.to_bytes(16, "big") for v in values], pa.binary())


def _number(mark: bytes) -> int:
    return int.from_bytes(mark, "big")


def sorted_turns(conversations: DataFrame, base: int) -> DataFrame:
    """All turns in order, dealt evenly to tasks, with running fingerprints per conversation inside a task.

    A conversation can span several tasks, whose numbers rise with its turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.substring(role, 1, 64).alias("role"), F.substring(text, 1, 64).alias("start"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("reference"),
        F.char_length(text).cast("bigint").alias("n_chars"), F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", "turn", "role", "start", "reference", "row"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, conv, place, mark, power = TaskContext.get().partitionId(), None, 0, 0, 1
        for batch in batches:
            places, before, after = [], [], []
            for conv_id, reference in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if conv_id != conv:
                    conv, place, mark, power = conv_id, 0, 0, 1
                before.append(mark)
                mark = (mark + power * _number(reference[:15])) % PRIME
                power = power * base % PRIME
                place += 1
                places.append(place)
                after.append(mark)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task] * len(places), pa.int32()), pa.array(places, pa.int64()), _packed(before), _packed(after)],
                ["conv_id", "reference", "n_chars", "task", "place", "before", "after"])

    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "reference", "n_chars")
    return ordered.mapInArrow(
        number, "conv_id bigint, reference binary, n_chars bigint, task int, place bigint, before binary, after binary")


def carry_over(turns: DataFrame, base: int) -> DataFrame:
    """Go on counting where a conversation continues in another task (one row a task goes through the driver)."""
    last = F.struct("conv_id", "place", "after")
    edges = turns.groupBy("task").agg(F.min("conv_id").alias("first"), F.max(last).alias("last")).orderBy("task").collect()
    carried: dict[int, tuple[int, Total]] = {}
    for left, right in zip(edges, edges[1:]):
        if left.last.conv_id == right.first:
            total = left.last.place, _number(left.last.after)
            if left.first == right.first and left.task in carried:
                total = joined(carried[left.task][1], total, base)
            carried[right.task] = right.first, total

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            convs, tasks, places, before, after = (batch.column(c).to_pylist() for c in ("conv_id", "task", "place", "before", "after"))
            for i, (conv, task) in enumerate(zip(convs, tasks)):
                if task in carried and carried[task][0] == conv:
                    so_far = carried[task][1]
                    before[i] = joined(so_far, (places[i] - 1, _number(before[i])), base)[1].to_bytes(16, "big")
                    places[i], mark = joined(so_far, (places[i], _number(after[i])), base)
                    after[i] = mark.to_bytes(16, "big")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(places, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                names=batch.schema.names)

    return turns.mapInArrow(shift, turns.schema) if carried else turns


def rebuilt_paths(turns: DataFrame, origin: Column, head: Column, longest_head: int, base: int) -> DataFrame:
    """Every first part of every rebuilt conversation: its length and fingerprint, and those without its last turn."""
    early = F.when(F.col("place") <= longest_head, F.struct("place", "before", "after", "reference", "n_chars"))
    own = stored(turns.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"), F.array_sort(F.collect_list(early)).alias("early"),
        F.collect_set("task").alias("tasks")), "conversation-heads")
    origins = own.select(F.col("conv_id").alias("origin"), F.col("early").alias("inherited"))
    spliced = own.withColumns({"origin": origin, "head": head.cast("bigint")}).join(origins, "origin", "left").withColumn(
        "inherited", F.coalesce(F.slice("inherited", F.lit(1), F.col("head").cast("int")), F.array().cast(own.schema["early"].dataType)))
    kept = F.size("inherited").cast("bigint")
    nothing = F.lit(b"\0" * 16)
    spliced = stored(spliced.select(
        "conv_id", "tasks", "inherited", "head", kept.alias("kept"),
        (kept + F.greatest(F.lit(0), F.col("n_turns") - F.col("head"))).alias("length"),
        F.coalesce(F.try_element_at("inherited", F.lit(-1))["after"], nothing).alias("inherited_mark"),
        F.coalesce(F.try_element_at(F.slice("early", F.lit(1), F.col("head").cast("int")), F.lit(-1))["after"], nothing)
        .alias("replaced_mark")), "spliced-conversations")

    columns = ["conv_id", "depth", "above", "mark", "reference", "n_chars", "length"]
    root = spliced.select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("binary").alias("above"), nothing.alias("mark"),
        F.lit(None).cast("binary").alias("reference"), F.lit(0).cast("bigint").alias("n_chars"), "length")
    heads = spliced.select("conv_id", "length", F.inline("inherited")).withColumnsRenamed(
        {"place": "depth", "before": "above", "after": "mark"}).select(columns)
    # Joined by task as well, so that a huge conversation stays dealt to the tasks that sorted it.
    tails = turns.join(spliced.withColumn("task", F.explode("tasks")), ["conv_id", "task"]).where("place > head").select(
        "conv_id", (F.col("place") - F.col("head") + F.col("kept")).alias("depth"), F.col("before").alias("above"),
        F.col("after").alias("mark"), "reference", "n_chars", "length", "head", "kept", "inherited_mark", "replaced_mark")
    shifts = {n: pow(base, n, PRIME) for n in range(-longest_head, longest_head + 1)}

    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above, mark, head, kept, inherited, replaced = (batch.column(i).to_pylist() for i in (2, 3, 7, 8, 9, 10))
            marks = [[(_number(q) + shifts[k - h] * (_number(m) - _number(r))) % PRIME
                      for m, h, k, q, r in zip(side, head, kept, inherited, replaced)] for side in (above, mark)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(_packed, marks), *batch.columns[4:7]], columns)

    return root.unionByName(heads).unionByName(tails.mapInArrow(splice, root.schema))


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct first part, after checking that all its members have the same turns.

    They have if their last turns and the parts before those are the same, which is checked at every depth.
    """
    nodes = stored(paths.groupBy(*NODE).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("n_chars").alias("n_chars"),
        F.count_if(F.col("depth") == F.col("length")).alias("n_ends"), F.min("above").alias("above"),
        (F.min("reference").eqNullSafe(F.max("reference")) & F.min("above").eqNullSafe(F.max("above"))).alias("equal")), "trie-nodes")
    if not nodes.where("NOT equal").isEmpty():
        raise RuntimeError("different turns have one fingerprint; build the trie with another seed")
    return nodes


def subtree_totals(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Number of childless nodes and saved characters in the subtree of each node.

    Each node belongs to its smallest member, so every conversation has its own
    stretch at the end of its path. A subtree consists of the stretches of all
    its members, without what its smallest member has above it.
    """
    block = (F.col("depth") / BLOCK).cast("bigint").alias("block")
    weight = (F.col("n_convs") - 1) * F.col("n_chars")
    own = nodes.select(*NODE, "conv_id", block, weight.alias("weight"), (F.col("n_ends") == F.col("n_convs")).cast("bigint").alias("leaf"))
    of_conv = Window.partitionBy("conv_id")
    blocks = own.groupBy("conv_id", "block").agg(F.sum("weight").alias("weight"), F.sum("leaf").alias("leaf")).select(
        "conv_id", "block", (F.sum("weight").over(of_conv.orderBy("block")) - F.col("weight")).alias("earlier"),
        F.sum("weight").over(of_conv).alias("saved"), F.sum("leaf").over(of_conv).alias("leaves"),
        F.max("block").over(of_conv).alias("last"))
    above = F.sum("weight").over(Window.partitionBy("conv_id", "block").orderBy("depth")) - F.col("weight") + F.col("earlier")
    outside = own.join(blocks.select("conv_id", "block", "earlier"), ["conv_id", "block"]).select(
        *NODE, (-above).alias("saved"), F.lit(0).cast("bigint").alias("leaves"))
    stretches = blocks.where("block = last").select(
        "conv_id", "saved", "leaves", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")).alias("block"))
    inside = paths.select("conv_id", *NODE, block).join(stretches, ["conv_id", "block"]).select(*NODE, "saved", "leaves")
    return inside.unionByName(outside).groupBy(*NODE).agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))


def end_hashes(paths: DataFrame) -> DataFrame:
    """SHA-256 over the ids of the conversations that end at a node, in order and with commas between them.

    Ids are put together in blocks; the hash then reads a node's blocks one after the other.
    """
    block = F.floor(F.col("conv_id") / BLOCK).alias("block")
    ids = paths.where("depth = length").groupBy(*NODE, block).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for depth, mark, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (depth, mark) == node:
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (depth, mark), hashlib.sha256()
                running.update(ids.encode())
            yield _hashes(done)
        if node:
            yield _hashes([(*node, running.hexdigest())])

    return ids.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInArrow(
        digest, "depth bigint, mark binary, ends_sha256 string")


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.string()))], ["depth", "mark", "ends_sha256"])


def prefix_trie(conversations: DataFrame, origin: Column, head: Column, longest_head: int, seed: int = 0) -> DataFrame:
    """The trie of all conversations of ``conv_id, turn, role, text``, each rebuilt from the one it was branched off.

    ``origin`` and ``head`` are expressions over ``conv_id``: a conversation
    consists of the first ``head`` turns (0 to ``longest_head``) of ``origin``, or
    as many as that has, and of its own turns behind its first ``head``.

    A node is a distinct run of first turns (role and text); the root has none.
    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (conversations that begin with these turns), ``n_children``,
    ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (characters
    that need not be read again if every node is read once, at or below it)
    and ``ends_sha256`` (over the ids of those that end there).

    Turns are sorted with NULL first; equal turn numbers are told apart by role
    and text, and repeated rows are turns of their own. A NULL role or text is
    empty, rows without a ``conv_id`` are left out, other columns are ignored,
    and an empty table has no nodes.
    """
    base = _base(seed)
    turns = stored(carry_over(stored(sorted_turns(conversations, base), "sorted-turns"), base), "numbered-turns")
    paths = stored(rebuilt_paths(turns, origin, head, longest_head, base), "conversation-paths")
    nodes = trie_nodes(paths)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("mark").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("mark")).agg(
        F.count(F.lit(1)).alias("n_children"))
    found = nodes.join(parents, ["depth", "above"], "left").join(subtree_totals(nodes, paths), NODE)
    found = found.join(children, NODE, "left").join(end_hashes(paths), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def shared_beginnings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of all conversations, each hundred of which branch off their first one after up to five turns."""
    conv_id = F.col("conv_id")
    return prefix_trie(read_texts(spark, base_dir, "conversations"), origin=conv_id - conv_id % 100,
                       head=F.crc32(conv_id.cast("string")) % 6, longest_head=5)
