"""The tree of shared beginnings of conversations, and what storing each beginning once would save.

A node is a distinct sequence of first turns; the root is the empty one.
Identical conversations are collapsed into one weighted sequence before their
beginnings are spread out, so a conversation with very many copies costs one path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.positions import with_positions, with_running_sums
from skylag.session import write_and_reread

_SUMS = ("sum0", "sum1", "sum2", "sum3")


def first_steps(conversations: DataFrame) -> DataFrame:
    """The textless step at depth 0 with which every ``conv_id`` of ``conversations`` begins."""
    return conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(0).cast("long").alias("depth"),
        F.lit("").alias("content"),
        F.lit(0).cast("long").alias("chars"),
    ).distinct()


def turn_steps(turns: DataFrame) -> DataFrame:
    """Each turn as a step: ``conv_id``, ``depth`` (its place, from 1), ``content`` (a digest of role and text) and ``chars``.

    Turns follow each other by ``turn``, NULL first; turns of equal number by
    role and then by a hash of their text, so reruns agree.  A NULL role or text is empty;
    turns without a ``conv_id`` belong to no conversation and are left out.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").isNotNull().alias("numbered"),
        "turn",
        role.alias("role"),
        F.sha2(F.concat(F.sha2(text.cast("binary"), 256), role).cast("binary"), 256).alias("content"),
        F.length(text).cast("long").alias("chars"),
    )
    placed = with_positions(rows, "conv_id", ["numbered", "turn", "role", "content"], "place")
    return placed.select("conv_id", (F.col("place") + 1).alias("depth"), "content", "chars")


def _node(depth: Column, *sums: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", depth, *sums).cast("binary")))


def with_nodes(steps: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``chars``, ``node`` and ``parent`` of every step.

    A node's name is a digest of its turns: the running sum of 128-bit hashes of place
    and content.  So it is found for all depths at once, for conversations of any length.
    """
    halves = [F.xxhash64(F.lit(i), "depth", "content") for i in range(2)]
    parts = [part for h in halves for part in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    rows = steps.withColumns(dict(zip(_SUMS, parts))).withColumn("own", F.array(*_SUMS)).drop("content")
    rows = with_running_sums(rows, "conv_id", "depth", _SUMS)
    before = [F.col(c) - F.col("own")[i] for i, c in enumerate(_SUMS)]
    parent = F.when(F.col("depth") > 0, _node(F.col("depth") - 1, *before))
    return rows.select("conv_id", "depth", "chars", _node(F.col("depth"), *_SUMS).alias("node"), parent.alias("parent"))


def prefix_nodes(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the end list: for every conversation the node it ends at.

    ``steps`` holds those of :func:`first_steps` and :func:`turn_steps`.  Nodes
    have ``node`` (a name), ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes below or at it) and ``saved_tokens``: over all nodes below or
    at it, the characters of the last text for every member but one.  The end list has ``node`` and
    ``conv_id``.  Repeated conversations count each; an empty table has no nodes.
    """
    paths, _ = write_and_reread(with_nodes(steps), "prefixes")
    ends = paths.groupBy("conv_id").agg(F.max("depth").alias("length"), F.max_by("node", "depth").alias("node"))
    ends, _ = write_and_reread(ends, "ends")
    # Whole-sequence collapse: one weighted path for all identical conversations.
    sequences = ends.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.first("length").alias("length")
    )
    paths = paths.join(sequences.select("conv_id", "weight", "length"), "conv_id")
    inner = paths.filter("depth < length").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    paths, _ = write_and_reread(paths.join(leaves, "conv_id", "left"), "sequences")
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("parent").alias("parent"),
        F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
    )
    nodes, _ = write_and_reread(nodes, "nodes")
    # A sequence that is the smallest member of a node is so in all nodes further down
    # its path.  Counting every node's text once there leaves what sharing it saves.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"))
    owner = F.when(F.col("depth") >= F.col("owned_from"), 1).otherwise(0)
    saved = paths.join(owned, "conv_id", "left").select(
        "conv_id", "node", (F.col("length") - F.col("depth")).alias("from_end"), ((F.col("weight") - owner) * F.col("chars")).alias("saved_tokens")
    )
    saved = with_running_sums(saved, "conv_id", "from_end", ["saved_tokens"]).groupBy("node").agg(F.sum("saved_tokens").alias("saved_tokens"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A parent of very many nodes is one row here, and adaptive execution splits the other side.
    nodes = nodes.join(parents, "parent", "left").join(children, "node", "left").join(saved, "node")
    nodes = nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    names = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select(*names), ends.select("node", "conv_id")


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the SHA-256, in hexadecimal, of its ``conv_id``s in ascending order, joined by commas.

    The digest is defined over the whole list, so its ids pass through one task
    in order; the task holds one batch of them at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            rows = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist())
            for name, run in groupby(rows, key=itemgetter(0)):
                text = ",".join(str(conv_id) for _, conv_id in run).encode()
                if name == node:
                    state.update(b"," + text)
                    continue
                if state is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(text)
            yield _digests(done)
        if state is not None:
            yield _digests([(node, state.hexdigest())])

    rows = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    return rows.mapInArrow(digest, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["node", "ends_sha256"])
