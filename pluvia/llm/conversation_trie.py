"""A prefix trie of conversations, as one row per node.

Conversations that open with the same turns share the nodes of those turns, so
the table tells how much of a corpus repeats and what a prefix cache would save.

Turns become digests, and conversations are sorted by their digests over
shards of bounded size.  In a shard, an index from (position, turn) to bitsets of
conversations is walked depth first: a node's bitset, intersected with the
postings of the next position, gives its children.  A node's conversations lie
side by side in the sort order, so only the nodes on a shard's first and last
path continue in its neighbours.  Those few are added up afterwards; a turn or
a whole conversation that a large part of the corpus shares is thus split as well.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.llm.tables import written

#: Conversations in one shard, and so bits in a bitset.
SHARD_ROWS = 8192
DIGEST = 16

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: ``node`` and ``parent`` name nodes that continue in another shard; ``ends`` are such a node's ids, as text.
SHARD_NODE = f"shard int, node binary, parent binary, {NODE}, ends string, ends_sha256 string"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the digests of a conversation's turns in order, end to end, and their texts' bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("said"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    said = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return said.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.size").alias("sizes"))


def _in_shards(paths: DataFrame) -> DataFrame:
    """``paths`` with its shard, and for each shard a row with the last path before it and the first after it."""
    rows = written(paths, "paths")
    shards = max(ceil(rows.count() / SHARD_ROWS), 1)
    dealt = written(rows.repartitionByRange(shards, "path", "conv_id").select(F.spark_partition_id().alias("shard"), "*"), "shards")
    order = Window.orderBy("shard")  # one row per shard
    around = dealt.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "shard", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after")
    )
    return dealt.unionByName(around, allowMissingColumns=True)


@dataclass
class _Node:
    members: int
    depth: int
    parent: int
    size: int
    starts_before: bool
    goes_on: bool
    digest: object
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    smallest: int | None = None

    @property
    def open(self) -> bool:
        return self.starts_before or self.goes_on


def _places(bits: int) -> Iterator[int]:
    """The positions of the set bits, ascending."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def walk_shard(ids: list[int], paths: list[bytes], sizes: list[list[int]], before: bytes | None, after: bytes | None) -> list[_Node]:
    """The trie of conversations sorted by path and id, parents first.

    Counts are this shard's part of the whole: what a node shares with the
    shard before it is counted there, and a leaf is counted in its last shard.
    """
    postings: list[dict[bytes, int]] = []
    ends: dict[int, int] = defaultdict(int)
    for i, path in enumerate(paths):
        bit, depth = 1 << i, len(path) // DIGEST
        ends[depth] |= bit
        postings += [{} for _ in range(depth - len(postings))]
        for d in range(depth):
            turn = path[d * DIGEST:(d + 1) * DIGEST]
            postings[d][turn] = postings[d].get(turn, 0) | bit
    root = _Node((1 << len(ids)) - 1, 0, -1, 0, before is not None, after is not None, hashlib.md5())
    nodes, waiting = [root], [0]
    while waiting:
        at = waiting.pop()
        node = nodes[at]
        span = slice(node.depth * DIGEST, (node.depth + 1) * DIGEST)
        ending = node.members & ends.get(node.depth, 0)
        node.ends = [ids[i] for i in _places(ending)]
        node.smallest = min(node.ends, default=None)
        rest = node.members ^ ending
        while rest:
            first = (rest & -rest).bit_length() - 1
            turn = paths[first][span]
            members = rest & postings[node.depth][turn]
            rest ^= members
            starts_before = node.starts_before and before[span] == turn
            goes_on = node.goes_on and after[span] == turn
            digest = None
            if starts_before or goes_on:
                digest = node.digest.copy()
                digest.update(turn)
            waiting.append(len(nodes))
            nodes.append(_Node(members, node.depth + 1, at, sizes[first][node.depth], starts_before, goes_on, digest))
            node.n_children += not starts_before
        if node.members == ending and not node.goes_on:
            node.n_leaves = 1
    for node in reversed(nodes):
        node.saved += node.size * (node.members.bit_count() - (not node.starts_before))
        if node.parent >= 0:
            parent = nodes[node.parent]
            parent.n_leaves += node.n_leaves
            parent.saved += node.saved
            parent.smallest = node.smallest if parent.smallest is None else min(parent.smallest, node.smallest)
    return nodes


def _shard_rows(table: pa.Table) -> pa.Table:
    context = table.filter(pc.is_null(table["conv_id"])).to_pylist()[0]
    table = table.filter(pc.is_valid(table["conv_id"])).sort_by([("path", "ascending"), ("conv_id", "ascending")])
    ids = table["conv_id"].to_pylist()
    nodes = walk_shard(ids, table["path"].to_pylist(), table["sizes"].to_pylist(), context["before"], context["after"])
    columns = defaultdict(list)
    for node in nodes:
        above = nodes[node.parent] if node.parent >= 0 else None
        ends = ",".join(map(str, node.ends))
        row = (
            context["shard"], node.digest.digest() if node.open else None,
            above.digest.digest() if above and above.open else None,
            node.smallest, node.depth, above.smallest if above else None,
            node.members.bit_count(), node.n_children, node.n_leaves, node.saved,
            ends if node.open else None, None if node.open else hashlib.sha256(ends.encode()).hexdigest(),
        )
        for k, value in enumerate(row):
            columns[k].append(value)
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns.values(), SHARD_SCHEMA.types)], schema=SHARD_SCHEMA)


SHARD_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("node", pa.binary()), ("parent", pa.binary())]
    + [(c.split()[0], pa.int64()) for c in NODE.split(", ")]
    + [("ends", pa.string()), ("ends_sha256", pa.string())]
)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its parts, which come one behind the other in the order of their shards."""
    total, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([total | {"ends": None, "ends_sha256": digest.hexdigest()}], SHARD_SCHEMA)

    for batch in batches:
        for part in batch.to_pylist():
            if total and total["node"] == part["node"]:
                total["conv_id"] = min(total["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    total[name] += part[name]
            else:
                if total:
                    yield finished()
                total, digest, filled = part, hashlib.sha256(), False
            if part["ends"]:
                digest.update(("," if filled else "").encode() + part["ends"].encode())
                filled = True
    if total:
        yield finished()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest member and its depth; the root, depth 0, is
    the opening without turns.  ``saved_tokens`` are the bytes of text that need not be
    stored or computed again below a node when openings are shared.  ``ends_sha256``
    is the digest of the ids of the conversations that end there, ascending.

    Turns are ordered by turn (null first); ties by digest, so repeated rows stay,
    side by side.  Null roles and texts count as empty.  Rows without conv_id belong
    to no conversation and are left out.  ``conversations`` (conv_id) adds those
    that have no turns.  Without any conversation there is no node.  Other columns are ignored.
    A conversation's digests, 20 bytes a turn, are held in one task; texts are not.
    """
    shards = _in_shards(conversation_paths(turns, conversations))
    nodes = written(shards.groupBy("shard").applyInArrow(_shard_rows, SHARD_NODE), "trie-parts")
    parts = nodes.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
    joined = written(parts.mapInArrow(_add_up, SHARD_NODE), "trie-borders")
    every = nodes.where("node IS NULL").unionByName(joined)
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv"))
    below = every.where("parent IS NOT NULL").join(parents, "parent").withColumn("parent_conv_id", F.col("parent_conv"))
    columns = [c.split()[0] for c in NODE.split(", ")] + ["ends_sha256"]
    return every.where("parent IS NULL").select(columns).unionByName(below.select(columns))
