"""A Merkle manifest of a dataset: one root digest, and a proof for each document.

The documents of each source are the leaves of a tree in which up to 16
neighbours share a parent; the sources' roots are the leaves of another one.

A tree is built in aligned segments of 4096 leaves, each by one task, whatever
the size of its source.  A segment appends its nodes to a log as they become
complete, which is postorder, so a node's place in the log follows from the
numbers of leaves before it, and siblings are read by address.  The segments'
own roots are the leaves of the next tier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvia.llm.tables import written

FANOUT = 16
#: Levels that one segment adds to a tree, which gives it 4096 leaves.
SEGMENT_LEVELS = 3
#: Bytes of a digest, as hexadecimal text.
WIDTH = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: One segment: its number of leaves and levels, whether the tree ends here, its nodes in postorder, and the last of them.
LOG = "tree string, segment long, leaves long, height int, ends boolean, total long, log string, root string"
PROVED = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def digest(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def row_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) over the values, each with its length in front so that none runs into the next."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def height_of(leaves: int) -> int:
    """Levels above this many leaves."""
    height = 0
    while FANOUT**height < leaves:
        height += 1
    return height


def postorder_place(level: int, i: int, leaves: int, height: int) -> int:
    """Where node ``i`` of a level lies in the log of a tree with ``leaves`` leaves."""
    seen = min((i + 1) * FANOUT**level, leaves)  # leaves written when the node is complete
    last = seen == leaves
    done = sum(-(-seen // FANOUT**k) if last else seen // FANOUT**k for k in range(level + 1))
    return done + sum((seen - 1) // FANOUT**k for k in range(level + 1, height + 1)) - 1


def append_nodes(leaves: list[bytes], height: int) -> list[bytes]:
    """All nodes over ``leaves`` in the order in which they become complete."""
    log: list[bytes] = []
    runs: list[list[bytes]] = [[] for _ in range(height + 1)]

    def add(node: bytes, level: int) -> None:
        log.append(node)
        runs[level].append(node)
        if level < height and len(runs[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(digest(b"".join(run)), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(height):
        if runs[level]:
            close(level)
    return log


def proofs(log: bytes, leaves: int, height: int, above: bytes, shape: bytes) -> Iterator[tuple[bytes, bytes]]:
    """(siblings, shape) of every leaf of a segment, up to the root of all.

    ``above`` and ``shape`` are those of the segment's own root.  Siblings go from
    left to right and level by level; a shape has two bytes a level, the node's place in its run and the run's length.
    """
    paths = [(above, shape)]
    for level in range(height - 1, -1, -1):
        paths = _level_paths(log, leaves, height, level, list(paths))
    return iter(paths)


def _level_paths(log: bytes, leaves: int, height: int, level: int, up: list[tuple[bytes, bytes]]) -> Iterator[tuple[bytes, bytes]]:
    count = -(-leaves // FANOUT**level)
    for start, (above, shape) in zip(range(0, count, FANOUT), up, strict=True):
        places = [WIDTH * postorder_place(level, i, leaves, height) for i in range(start, min(start + FANOUT, count))]
        run = [log[p:p + WIDTH] for p in places]
        for i in range(len(run)):
            yield b"".join(run[:i] + run[i + 1:]) + above, bytes((i, len(run))) + shape


def fold(leaf: bytes, siblings: bytes, shape: bytes) -> bytes:
    """The root that follows from a leaf and its siblings."""
    at = 0
    for i, length in zip(shape[::2], shape[1::2]):
        here, end = at + WIDTH * i, at + WIDTH * (length - 1)
        leaf, at = digest(siblings[at:here] + leaf + siblings[here:end]), end
    return leaf


def _placed(leaves: DataFrame, order: list[str], size: int) -> DataFrame:
    """``leaves`` with their place in their tree, its size and their segment.

    Rows are sorted over all partitions; the sizes of a tree's parts then give
    each part its offset, so a large tree is numbered by many tasks.
    """
    dealt = written(leaves.repartitionByRange("tree", *order).select("*", F.spark_partition_id().alias("part")), "leaves")
    tree = Window.partitionBy("tree")
    parts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(tree).alias("total")
    )
    inner = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    placed = dealt.join(parts, ["tree", "part"]).withColumn("place", F.col("before") + inner - 1)
    return written(placed.drop("part", "before").withColumn("segment", F.floor(F.col("place") / size)), "places")


def build_log(placed: DataFrame, levels: int = SEGMENT_LEVELS) -> list[DataFrame]:
    """The segments of all trees, tier by tier, from leaves (tree, segment, place, total, leaf)."""
    size = FANOUT**levels

    def build(table: pa.Table) -> pa.Table:
        rows = table.sort_by("place")
        tree, segment, total = (rows[c][0].as_py() for c in ("tree", "segment", "total"))
        ends = total <= size
        height = height_of(len(rows)) if ends else levels
        log = append_nodes([leaf.encode() for leaf in rows["leaf"].to_pylist()], height)
        return pa.table({
            "tree": pa.array([tree], pa.string()), "segment": [segment], "leaves": [len(rows)], "height": pa.array([height], pa.int32()),
            "ends": [ends], "total": [total], "log": [b"".join(log).decode()], "root": [log[-1].decode()],
        })

    tiers, leaves = [], placed.select("tree", "segment", "place", "total", "leaf")
    while not tiers or not leaves.isEmpty():
        tiers.append(written(leaves.groupBy("tree", "segment").applyInArrow(build, LOG), "manifest-log"))
        leaves = tiers[-1].where("NOT ends").select(
            "tree", F.floor(F.col("segment") / size).alias("segment"), F.col("segment").alias("place"),
            F.ceil(F.col("total") / size).alias("total"), F.col("root").alias("leaf"),
        )
    return tiers


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """(tree, root) of every tree of a log."""
    return _union([t.where("ends").select("tree", "root") for t in tiers])


OPENED = "tree string, segment long, number long, subroot string, above string, shape binary"


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proof of every leaf of each segment."""
    for batch in batches:
        for row in batch.to_pylist():
            found = proofs(row["log"].encode(), row["leaves"], row["height"], row["above"].encode(), row["shape"])
            siblings, shapes = zip(*found)
            n = len(shapes)
            yield pa.RecordBatch.from_pydict({
                "tree": [row["tree"]] * n, "segment": [row["segment"]] * n, "number": range(n),
                "subroot": pa.array([row["subroot"]] * n, pa.string()),
                "above": [s.decode() for s in siblings], "shape": list(shapes),
            })


def _leaf_proofs(segments: DataFrame, levels: int) -> DataFrame:
    """The proof of every leaf of the segments, with its place in the tree."""
    place = F.col("segment") * FANOUT**levels + F.col("number")
    return segments.mapInArrow(_open, OPENED).select("tree", place.alias("place"), "subroot", "above", "shape")


def _segment_proofs(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest segments with what their own roots need for a proof.

    ``above`` has this for the root of each tree (tree, subroot, above, shape); it is
    handed down from tier to tier.
    """
    opened = None
    for tier in reversed(tiers):
        known = tier.where("ends").join(above, "tree")
        if opened is not None:
            lower = tier.where("NOT ends").join(opened.withColumnRenamed("place", "segment"), ["tree", "segment"])
            known = known.unionByName(lower)
        opened = _leaf_proofs(known, levels)
    return known


def _prove(documents: pa.Table, segments: pa.Table) -> pa.Table:
    segment, documents = segments.to_pylist()[0], documents.sort_by("place")
    found = proofs(segment["log"].encode(), segment["leaves"], segment["height"], segment["above"].encode(), segment["shape"])
    proof, folded = [], []
    for claimed, (siblings, shape) in zip(documents["claimed"].to_pylist(), found, strict=True):
        proof.append(digest(siblings).decode())
        folded.append(fold(claimed.encode(), siblings, shape).decode())
    return pa.table({
        "doc_id": documents["doc_id"], "leaf": documents["leaf"], "subroot": pa.array([segment["subroot"]] * len(proof), pa.string()),
        "proof_sha256": pa.array(proof, pa.string()), "folded_root": pa.array(folded, pa.string()),
    })


def audit_documents(docs: DataFrame, found: Mapping[str, str] | None = None, levels: int = SEGMENT_LEVELS) -> DataFrame:
    """Check a copy of each document against the manifest of ``docs``.

    The manifest covers ``FIELDS``.  ``found`` names, for a field, the column that
    holds its value in the copy; other fields are taken as unchanged.  Per row: its
    leaf, its source's root, the root of all, the digest of its proof, the root that
    follows from the copy and the proof, and whether that is the true root.

    Nulls are values of their own, in any field; documents without a source form
    the first tree.  Rows with one doc_id are ordered by their leaves, and rows repeated
    as a whole are leaves of their own.  An empty table gives no rows.  Other columns are ignored.
    """
    found = dict(found or {})
    leaf = row_digest(*(F.col(c) for c in FIELDS))
    claimed = row_digest(*(F.col(found.get(c, c)) for c in FIELDS))
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # null sorts first
    placed = _placed(docs.select("doc_id", tree.alias("tree"), leaf.alias("leaf"), claimed.alias("claimed")), ["doc_id", "leaf", "claimed"], FANOUT**levels)
    tiers = build_log(placed, levels)

    roots = tree_roots(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("leaf"))
    sources = _placed(roots, ["source"], FANOUT**levels)
    top = build_log(sources, levels)
    root = tree_roots(top).agg(F.first("root")).first()[0]
    start = top[0].sparkSession.createDataFrame([("", "", "", b"")], "tree string, subroot string, above string, shape binary")
    above = _leaf_proofs(_segment_proofs(top, start, levels), levels).join(sources.select("place", "source", "leaf"), "place").select(
        F.col("source").alias("tree"), F.col("leaf").alias("subroot"), "above", "shape"
    )

    keys = ["tree", "segment"]
    proved = placed.groupBy(keys).cogroup(_segment_proofs(tiers, above, levels).groupBy(keys)).applyInArrow(_prove, PROVED)
    return proved.select(
        "doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
