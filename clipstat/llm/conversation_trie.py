"""Prefix trie of conversations: which openings they share, and what storing these once would save.

Every conversation is a path of turn ids.  A node whose container of paths is too large becomes a
trie head: its container bursts into one per next turn.  What is left are containers of limited
size; each is sorted and swept once, which gives its nodes.  Heads are few by construction and get
their totals from the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstat.operators.maintain import stage

#: Bytes of a digest, and of a digest followed by a number of words: one turn, or one step of a path.
DIGEST, STEP = 16, 20

#: The step that every path starts with.
ROOT = bytes(STEP)

#: Ids of equal conversations are joined as text in blocks of 2 ** BLOCK neighbouring numbers.
BLOCK = 12

#: A container holds at most CONTAINER rows, and at most 1 / (SPREAD * partitions) of all steps.
CONTAINER, SPREAD = 1_000_000, 4

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def conversation_turns(rows: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns`` (binary, 20 bytes per turn in order: a digest of
    role and text, then the number of words).

    Null orders come first; turns of equal order are sorted by role, then by digest.  Null roles and texts
    count as empty.  Rows without a conversation id are left out, as they belong to no conversation.  The
    turns of one conversation, not their texts, must fit in memory.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.struct(F.col(order_col).alias("order"), role.alias("role"),
                    F.concat(digest, F.lpad(F.hex(words), 8, "0")).alias("id"))
    return (rows.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("turns")))


def branch(conversations: DataFrame, base: Column, shared: Column) -> DataFrame:
    """The conversations with their first ``shared`` turns replaced by those of the conversation ``base``.

    A shorter base gives all its turns, an absent one none.
    """
    own = conversations.select("conv_id", "turns", base.alias("_base"), (shared * STEP).cast("int").alias("_size"))
    starts = conversations.select(F.col("conv_id").alias("_base"), F.col("turns").alias("_start"))
    joined = own.join(starts.join(own.select("_base").distinct(), "_base", "left_semi"), "_base", "left")
    return joined.select("conv_id", F.concat(
        F.expr("substring(coalesce(_start, X''), 1, _size)"), F.expr("substring(turns, _size + 1)")).alias("turns"))


def path_of(turns: bytes) -> bytes:
    """The root's step, then one per turn; equal steps mean equal turns from the start up to there."""
    digest, out = b"", [ROOT]
    for at in range(0, len(turns), STEP):
        digest = hashlib.md5(digest + turns[at:at + DIGEST]).digest()
        out += digest, turns[at + DIGEST:at + STEP]
    return b"".join(out)


def _equal_paths(conversations: DataFrame) -> DataFrame:
    """One row per path and block of ids: how many conversations have it, and their ids in order as text."""
    @F.pandas_udf("binary")
    def path(turns: pd.Series) -> pd.Series:
        return turns.map(path_of)

    return (conversations.select("conv_id", path("turns").alias("path"), F.shiftright("conv_id", BLOCK).alias("block"))
            .groupBy("path", "block").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
            .select("path", "block", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("least"),
                    F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))


def _heads(paths: DataFrame) -> dict[bytes, tuple[int, bytes]]:
    """Depth and step above of every step whose container is too large.

    Each stands on more than ``limit`` paths, so there are at most (number of all steps) / ``limit``.
    """
    total = int(paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0) // STEP
    pieces = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = max(1, min(CONTAINER, total // (SPREAD * pieces)))
    at = lambda i: F.substring("path", i * STEP + 1, F.lit(STEP))
    steps = F.transform(F.sequence(F.lit(0), F.expr(f"octet_length(path) div {STEP} - 1").cast("int")), lambda i: F.struct(
        i.alias("depth"), at(i).alias("step"), F.when(i > 0, at(i - 1)).alias("above")))
    counted = (paths.select(F.octet_length("path").alias("size"), F.explode(steps).alias("at")).select("size", "at.*")
               .groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"),
                                    F.first("depth").alias("depth"), F.first("above").alias("above")))
    # Where all paths end there is no next turn to burst by.
    large = counted.where((F.col("n") > limit) & (F.col("size") > (F.col("depth") + 1) * STEP))
    return {bytes(r["step"]): (r["depth"], bytes(r["above"] or b"")) for r in large.collect()}


class Node:
    """A node with the totals of what has been read below it."""

    __slots__ = ("words", "n", "least", "children", "leaves", "saved", "ends", "closed")

    def __init__(self, words: int = 0):
        self.words, self.n, self.least, self.children, self.leaves, self.saved = words, 0, None, 0, 0, 0
        self.ends, self.closed = None, []

    def add(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)

    def add_child(self, n: int, least: int, leaves: int, saved: int, children: int = 1) -> None:
        self.add(n, least)
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def close(self) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.words

    def row(self, depth: int, parent: int | None) -> tuple:
        ends = self.ends if isinstance(self.ends, str) else (self.ends or hashlib.sha256()).hexdigest()
        return self.least, depth, parent, self.n, self.children, self.leaves, self.saved, ends


def _sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Nodes of containers from their sorted rows (number of heads above, path, n, least, ids).

    A node's row carries its parent's smallest id, so it is handed on when the parent closes.  The top of a
    container has its own step and the head above it in two more columns instead.
    """
    path, top, stack = b"", 0, []

    def leave() -> Iterator[tuple]:
        node = stack.pop()
        node.close()
        for child in node.closed:
            yield *child.row(top + len(stack) + 1, node.least), None, None
        node.closed = []
        if stack:
            stack[-1].add_child(node.n, node.least, node.leaves, node.saved)
            stack[-1].closed.append(node)
        else:
            yield *node.row(top, None), path[top * STEP:(top + 1) * STEP], path[(top - 1) * STEP:top * STEP] if top else b""

    for heads, now, n, least, ids in rows:
        same = 0
        if heads == top:
            while same < len(stack) and path[(at := (top + same) * STEP):at + STEP] == now[at:at + STEP]:
                same += 1
        while len(stack) > same:
            yield from leave()
        path, top = now, heads
        for at in range((top + same) * STEP, len(now), STEP):
            stack.append(Node(int.from_bytes(now[at + DIGEST:at + STEP], "big")))
        stack[-1].add(n, least)
        if stack[-1].ends:
            stack[-1].ends.update(b",")
        else:
            stack[-1].ends = hashlib.sha256()
        stack[-1].ends.update(ids.encode())
    while stack:
        yield from leave()


def _container_nodes(paths: DataFrame, heads: dict[bytes, tuple[int, bytes]]) -> DataFrame:
    """Nodes of all containers; ``step`` and ``above`` are set for the top of each."""
    @F.pandas_udf("int")
    def heads_above(values: pd.Series) -> pd.Series:
        def count(path: bytes) -> int:
            last = len(path) // STEP - 1  # a path that ends at a head is a container of its own
            return next((i for i in range(last) if path[i * STEP:(i + 1) * STEP] not in heads), last)
        return values.map(count)

    schema = f"{NODE}, step binary, above binary"
    columns = ["heads", "path", "n", "least", "ids"]

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(b[c].to_pylist() for c in columns)) for b in batches)
        found = _sweep(rows)
        types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary()]
        names = [c.split()[0] for c in schema.split(", ")]
        while part := [row for _, row in zip(range(10_000), found)]:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*part), types)], names=names)

    return (paths.withColumn("heads", heads_above("path"))
            .repartition(F.expr(f"substring(path, heads * {STEP} + 1, {STEP})"))
            .sortWithinPartitions("path", "block").select(*columns).mapInArrow(nodes, schema))


def _head_rows(nodes: DataFrame, heads: dict[bytes, tuple[int, bytes]]) -> dict[bytes, tuple]:
    """Node rows of the heads, from the totals of the containers below each and of the paths that end there."""
    tops = nodes.where(F.col("step").isNotNull())
    steps = nodes.sparkSession.createDataFrame([(bytearray(s),) for s in heads], "step binary")
    below = (tops.join(F.broadcast(steps), "step", "left_anti").groupBy("above")
             .agg(F.sum("n_convs"), F.min("conv_id"), F.sum("n_leaves"), F.sum("saved_tokens"), F.count(F.lit(1))))
    found = {step: Node(int.from_bytes(step[DIGEST:], "big")) for step in heads}
    for above, *totals in below.collect():
        found[bytes(above)].add_child(*totals)
    for row in tops.join(F.broadcast(steps), "step", "left_semi").collect():
        node = found[bytes(row["step"])]
        node.add(row["n_convs"], row["conv_id"])
        node.ends = row["ends_sha256"]
    for step in sorted(heads, key=lambda s: -heads[s][0]):
        node, above = found[step], heads[step][1]
        node.close()
        if above:
            found[above].add_child(node.n, node.least, node.leaves, node.saved)
    return {step: found[step].row(depth, found[above].least if above else None) for step, (depth, above) in heads.items()}


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversations`` (``conv_id``, ``turns`` as ``conversation_turns`` gives them).

    A node is a distinct opening of ``depth`` turns; the root has none.  ``conv_id`` is the smallest id of the
    ``n_convs`` conversations that start with it, ``parent_conv_id`` that of the node above (root: null),
    ``saved_tokens`` the words that are stored again for each further conversation in the subtree, and
    ``ends_sha256`` the digest of the ids that end there, in order and joined by commas.  Conversations
    without turns belong to the root alone.  Without conversations there are no nodes.
    """
    spark = conversations.sparkSession
    paths = stage(_equal_paths(conversations), "paths")
    heads = _heads(paths)
    nodes = stage(_container_nodes(paths, heads), "trie_nodes")
    if not heads:
        return nodes.drop("step", "above")
    rows = _head_rows(nodes, heads)
    head_nodes = spark.createDataFrame([(bytearray(step), *row) for step, row in rows.items()], f"head binary, {NODE}")
    inner = nodes.where(F.col("step").isNull())
    tops = (nodes.where(F.col("step").isNotNull())
            .join(F.broadcast(head_nodes.select(F.col("head").alias("step"))), "step", "left_anti")
            .drop("parent_conv_id")
            .join(F.broadcast(head_nodes.select(F.col("head").alias("above"), F.col("conv_id").alias("parent_conv_id"))), "above"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    return inner.select(columns).unionByName(tops.select(columns)).unionByName(head_nodes.select(columns))
