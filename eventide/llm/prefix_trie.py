"""The trie of conversations that begin with the same turns.

A turn's id is a digest of its role and text with its number of characters, in
CODE_BYTES, so a conversation is one binary path and byte order sorts it. Equal
paths are counted first and then treated as one.

The trie is built as a burst trie. Paths lie in containers under the heads of the
trie; a container of more than CONTAINER_PATHS is burst: its head becomes a node
and its paths move to containers by their next turn. What remains, however
frequent a first turn or a conversation is, is small enough to deal out evenly.
Each container is sorted and swept: a stack holds the nodes on the way to the
current path, and a node is complete once a path leaves it. The burst heads, few
against the paths, are then summed up from what lies below them.

A null role or text counts as empty and a null turn number comes first; turns
with one number go by their id. An empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import join_measured, ship_package
from eventide.session import materialize

CODE_BYTES = 20  # a digest of 16 bytes and the number of characters in 4
CONTAINER_PATHS = 1_000
# So many turns are looked ahead in one step, so that a long common beginning takes few.
LEVELS = 8

NODE = (
    "node string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long"
)
# The top node of a container also tells its path; its parent is a burst head.
SWEPT = f"{NODE}, start binary"


class Trie(NamedTuple):
    """``nodes`` of the trie, and for each conversation in ``ends`` the node of its last turn.

    A node has the least id and the number of its conversations, the same id of
    its parent, and of its subtree the leaves and the characters that are saved
    if every shared turn is kept once.
    """

    nodes: DataFrame
    ends: DataFrame


def _turn_code(role: Column, text: Column) -> Column:
    """Hex of a turn's id; the role's length keeps role and text apart."""
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0"))


def _depth(path: str) -> Column:
    return F.floor(F.octet_length(path) / CODE_BYTES).cast("int")


def _first(path: str, turns: Column) -> Column:
    """The beginning of a path with so many turns."""
    return F.substring(path, F.lit(1), turns * CODE_BYTES)


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation, also of those that only ``conversations`` names."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    codes = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", _turn_code(role, text).alias("code"))
    if conversations is not None:
        without = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        codes = codes.unionByName(without.withColumn("code", F.lit("")), allowMissingColumns=True)
    in_order = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "code")))
    return codes.groupBy("conv_id").agg(F.unhex(F.array_join(in_order["code"], "")).alias("path"))


def _burst_heads(distinct: DataFrame) -> DataFrame:
    """(start, conv_id, n) of every beginning that more than CONTAINER_PATHS paths share."""
    found, full, level = None, distinct, 0
    while True:
        reach = F.least(_depth("path"), F.lit(level + LEVELS - 1))
        ahead = full.select("path", "conv_id", "n", F.explode(F.sequence(F.lit(level), reach)).alias("head"))
        sizes = ahead.groupBy(_first("path", F.col("head")).alias("start")).agg(
            F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"), F.count("*").alias("paths")
        )
        heads = materialize(sizes.where(F.col("paths") > CONTAINER_PATHS).drop("paths"), "burst-heads")
        found = heads if found is None else found.unionByName(heads)
        level += LEVELS
        last = heads.where(_depth("start") == level - 1).select("start")
        if last.isEmpty():
            return found
        longer = full.where(_depth("path") >= level).withColumn("start", _first("path", F.lit(level - 1)))
        full = materialize(longer.join(last, "start", "left_semi").drop("start"), "full-containers")


def _in_containers(distinct: DataFrame, heads: DataFrame) -> DataFrame:
    """The paths that go on behind the last burst head on their way, with that one's depth plus 1 as ``head``."""
    deepest = heads.agg(F.max(_depth("start"))).first()[0] or 0
    reach = F.least(_depth("path"), F.lit(deepest))
    ahead = distinct.select("path", F.explode(F.sequence(F.lit(0), reach)).alias("head"))
    ahead = ahead.withColumn("start", _first("path", F.col("head")))
    on_the_way = join_measured(ahead, heads.select("start"), "start", F.octet_length("start") + 16, "inner")
    last = on_the_way.groupBy("path").agg((F.max("head") + 1).alias("head"))
    placed = distinct.join(last, "path", "left").withColumn("head", F.coalesce("head", F.lit(0)))
    return placed.where(F.col("head") <= _depth("path"))


class _Open:
    """A node on the way to the current path, with what is known of its subtree so far."""

    __slots__ = ("children", "conv_id", "digest", "leaves", "n", "saved", "waiting")

    def __init__(self, digest, conv_id: int):
        self.digest = digest  # of the path up to here
        self.conv_id, self.n, self.children, self.leaves, self.saved = conv_id, 0, 0, 0, 0
        self.waiting: list[list] = []  # complete children, which lack only this node's id


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of the containers, which come whole and sorted by path."""
    columns = [field.split()[0] for field in SWEPT.split(", ")]
    stack: list[_Open] = []
    path, head, start = b"", 0, None
    done: list[list] = []

    def leave(depth: int) -> None:
        """Complete the nodes deeper than ``depth``."""
        while stack and head + len(stack) - 1 > depth:
            node, level = stack.pop(), head + len(stack)
            node.leaves += node.children == 0
            if level:
                node.saved += (node.n - 1) * int.from_bytes(path[CODE_BYTES * level - 4 : CODE_BYTES * level], "big")
            for child in node.waiting:
                child[3] = node.conv_id
            done.extend(node.waiting)
            row = [node.digest.hexdigest(), node.conv_id, level, None, node.n, node.children, node.leaves, node.saved, None]
            if stack:
                above = stack[-1]
                above.conv_id = min(above.conv_id, node.conv_id)
                above.n += node.n
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
                above.waiting.append(row)
            else:
                row[-1] = start
                done.append(row)

    def completed() -> pd.DataFrame:
        frame = pd.DataFrame(done, columns=columns).astype({"parent_conv_id": "Int64"})
        done.clear()
        return frame

    for batch in batches:
        for found, found_head, conv_id, n in zip(batch["path"], batch["head"], batch["conv_id"], batch["n"]):
            if stack and found_head == head and found.startswith(start):
                leave(_common_turns(path, found))
            else:
                leave(-1)
                head, start = found_head, found[: CODE_BYTES * found_head]
                stack.append(_Open(hashlib.md5(start), conv_id))
            path = found
            for level in range(head + len(stack), len(path) // CODE_BYTES + 1):
                digest = stack[-1].digest.copy()
                digest.update(path[CODE_BYTES * (level - 1) : CODE_BYTES * level])
                stack.append(_Open(digest, conv_id))
            stack[-1].conv_id = min(stack[-1].conv_id, conv_id)
            stack[-1].n += n
        yield completed()
    leave(-1)
    yield completed()


def _common_turns(a: bytes, b: bytes) -> int:
    """How many turns both paths begin with."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // CODE_BYTES
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax()) // CODE_BYTES


def _with_heads(swept: DataFrame, heads: DataFrame) -> DataFrame:
    """All nodes: those of the containers and the burst heads above them."""
    above = F.col("start").isNotNull() & (F.col("depth") > 0)
    tops = swept.where(above)
    last_chars = F.conv(F.hex(F.substring("start", -4, 4)), 16, 10).cast("long")
    own = F.when(_depth("start") > 0, (F.col("n") - 1) * last_chars).otherwise(0)
    below = tops.select("start", (_depth("start") - 1).alias("upto"), "n_leaves", "saved_tokens").unionByName(
        heads.select("start", _depth("start").alias("upto"), F.lit(0).cast("long").alias("n_leaves"), own.alias("saved_tokens"))
    )
    on_the_way = below.select("*", F.explode(F.sequence(F.lit(0), "upto")).alias("level"))
    sums = on_the_way.groupBy(_first("start", F.col("level")).alias("start")).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    to_parent = _first("start", _depth("start") - 1)
    children = tops.select("start").unionByName(heads.select("start").where(_depth("start") > 0))
    children = children.groupBy(to_parent.alias("start")).agg(F.count("*").alias("n_children"))
    parents = heads.select(F.col("start").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    of_heads = heads.join(sums, "start").join(children, "start").select(
        F.md5("start").alias("node"), "conv_id", _depth("start").cast("long").alias("depth"),
        F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens",
        F.when(_depth("start") > 0, to_parent).alias("above"),
    )
    under_heads = tops.withColumn("above", to_parent).drop("parent_conv_id", "start").unionByName(of_heads)
    names = [field.split()[0] for field in NODE.split(", ")]
    joined = under_heads.join(parents, "above", "left")
    return swept.where(~above).select(names).unionByName(joined.select(names))


def build(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name conversations (``conv_id``) that have no turns;
    they end at the root.
    """
    ship_package(turns.sparkSession)
    whole = materialize(paths(turns, conversations), "paths")
    counted = whole.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    distinct = materialize(counted, "distinct-paths")
    heads = _burst_heads(distinct)
    contained = _in_containers(distinct, heads).withColumn("start", _first("path", F.col("head")))
    dealt = contained.repartition("start").sortWithinPartitions("path").drop("start")
    swept = materialize(dealt.mapInPandas(_sweep, SWEPT), "swept-nodes")
    return Trie(_with_heads(swept, heads), whole.select("conv_id", F.md5("path").alias("node")))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(node, ends_sha256) from (node, conv_id), sorted by both."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for found, ids in batch.groupby("node", sort=False)["conv_id"]:
            said = ",".join(map(str, ids.tolist()))
            if found == node:
                digest.update(b"," + said.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = found, hashlib.sha256(said.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes, each with a digest of the ids of the conversations that end there, in order."""
    trie = build(turns, conversations)
    in_order = trie.ends.repartition("node").sortWithinPartitions("node", "conv_id")
    ends = in_order.mapInPandas(_digests, "node string, ends_sha256 string")
    return trie.nodes.join(ends, "node", "left").drop("node").fillna({"ends_sha256": hashlib.sha256().hexdigest()})
