"""The prefix tree of chat conversations: which openings they share, and what sharing saves.

Identical conversations are first merged into weighted sequences. Sequences that open no longer one
are the leaves; all nodes are the openings of the sequences, with weights added up. An opening is
known by its depth and 128 bits of hash, built turn by turn with exclusive or, so texts are read once
and never shuffled, and a conversation's turns can be worked on in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.llm.frequent_keys import join_groups
from surgeline.llm.rows import stored

#: The columns that identify a node, and what they are for its parent.
NODE = ["depth", "h1", "h2"]
PARENT = ["depth - 1 as depth", "h1 ^ t1 as h1", "h2 ^ t2 as h2"]
_BLOCK = 4096


def _running(rows: DataFrame, block: Column, order: Sequence[Column], **totals: tuple) -> DataFrame:
    """Adds running totals over each conversation, from its first row in ``order`` to the current one.

    ``totals`` maps a new column to an aggregate function, its input, and the operator that puts two
    results together. ``block`` grows with ``order``. Blocks are worked on apart, and what comes before each
    is added afterwards, so that a very long conversation is spread over tasks.
    """
    rows = rows.withColumn("_block", block)
    inside = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "_block").agg(*[f(of).alias(name) for name, (f, of, _) in totals.items()])
    earlier = blocks.select("conv_id", "_block", *[f(name).over(before).alias(f"_{name}") for name, (f, _, _) in totals.items()])
    earlier = earlier.where(" or ".join(f"_{name} is not null" for name in totals))
    rows = rows.withColumns({name: f(of).over(inside) for name, (f, of, _) in totals.items()})
    joined = rows.join(earlier, ["conv_id", "_block"], "left")
    added = {name: add(F.col(name), F.coalesce(f"_{name}", F.lit(0))) for name, (_, _, add) in totals.items()}
    return joined.withColumns(added).drop("_block", *[f"_{name}" for name in totals])


def _openings(turns: DataFrame) -> DataFrame:
    """Every opening of every conversation: ``conv_id``, the node, ``chars`` of its last text, and that turn's part of the hash."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.xxhash64(role, text).alias("s1"), F.xxhash64(F.lit(1), role, text).alias("s2"),
        F.char_length(text).cast("long").alias("chars"),
    )
    placed = _running(
        said.withColumn("one", F.lit(1).cast("long")), F.floor(F.col("turn") / _BLOCK), [F.col("turn"), F.col("s1"), F.col("s2")],
        depth=(F.sum, "one", Column.__add__),
    )
    parts = placed.select("conv_id", "depth", "chars", F.xxhash64("depth", "s1", "s2").alias("t1"), F.xxhash64("s2", "depth", "s1").alias("t2"))
    return _running(
        parts, F.floor(F.col("depth") / _BLOCK), [F.col("depth")],
        h1=(F.bit_xor, "t1", Column.bitwiseXOR), h2=(F.bit_xor, "t2", Column.bitwiseXOR),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    done = []
    for node, blocks in groupby(rows, itemgetter(*NODE)):
        digest, comma = hashlib.sha256(), ""
        for block in blocks:
            digest.update(f"{comma}{block['ids']}".encode())
            comma = ","
        done.append(dict(zip(NODE, node), ends_sha256=digest.hexdigest()))
        if len(done) == _BLOCK:
            yield pa.RecordBatch.from_pylist(done)
            done = []
    if done:
        yield pa.RecordBatch.from_pylist(done)


def _end_digests(whole: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node: ascending, in decimal, with commas between.

    Ids are written out in blocks; the digest then takes one row for each block.
    """
    blocks = whole.groupBy(*NODE, F.floor(F.col("conv_id") / _BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )
    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(
        _digests, "depth long, h1 long, h2 long, ends_sha256 string"
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (``conv_id``: whole number, ``turn``, ``role``, ``text``).

    A node is an opening of ``depth`` turns, equal in role and text, that one or more conversations share; the
    root has none. Turns are ordered by ``turn``, null first; rows that share a turn by a hash of role and
    text. Null roles and texts count as empty. Rows without ``conv_id`` belong to no conversation and are
    left out. ``conversations`` (``conv_id``) adds conversations without turns, which end at the root.

    Returns ``conv_id`` (the smallest conversation that opens so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the node's subtree), ``saved_tokens`` (characters that sharing
    saves in the subtree: each node's last text once for all conversations instead of once for each) and
    ``ends_sha256`` (of the ids of the conversations that end here). Without conversations there are no nodes.
    """
    openings = stored(_openings(turns), "openings")
    ends = openings.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        none = [F.lit(0).cast("long").alias(c) for c in NODE]
        ends = ends.unionByName(ids.join(ends, "conv_id", "left_anti").select("conv_id", *none))
    whole = stored(ends, "conversation_ends")

    merged = whole.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    sequences = merged.withColumnRenamed("depth", "length")
    paths = openings.join(sequences.select("conv_id", "weight", "length"), "conv_id")
    root = sequences.select(
        "conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "chars", "t1", "t2", "h1", "h2")], "weight", "length"
    )
    paths = paths.unionByName(root)
    continued = paths.where("depth < length").select(*NODE).distinct()
    leaves = merged.join(continued, NODE, "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    paths = stored(paths.join(leaves, "conv_id", "left"), "paths")

    nodes = stored(
        paths.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("first_leaf"),
            *[F.max(c).alias(c) for c in ("chars", "t1", "t2")],
        ),
        "nodes",
    )
    # Each node's own saving is booked on one leaf below it. Added up along a leaf's path from the end, and
    # then over the leaves below a node, every node of a subtree counts once.
    own = nodes.select(F.col("first_leaf").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("own"))
    booked = paths.where("leaf").select("conv_id", *NODE).join(own, ["conv_id", "depth"], "left").fillna(0, "own")
    saved = _running(booked, F.floor(-F.col("depth") / _BLOCK), [F.desc("depth")], below=(F.sum, "own", Column.__add__))
    saved = saved.groupBy(*NODE).agg(F.sum("below").alias("saved_tokens"))

    children = nodes.where("depth > 0").selectExpr(*PARENT, "struct(depth, h1, h2) as child")
    parents = stored(children.groupBy(*NODE).agg(F.count("*").alias("n_children")).join(nodes, NODE).select(
        *NODE, "n_children", F.col("conv_id").alias("parent_conv_id")), "parents")
    parent_of = join_groups(children, parents, NODE, size="n_children").select("child.*", "parent_conv_id")
    found = (
        nodes.join(saved, NODE)
        .join(parents.select(*NODE, "n_children"), NODE, "left")
        .join(parent_of, NODE, "left")
        .join(_end_digests(whole), NODE, "left")
    )
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
