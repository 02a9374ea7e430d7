"""Exact Jaccard join of texts on word shingles, by a token-group matrix.

Texts whose shingle sets are equal are one set.  Each set is represented by its
rarest shingles: two sets as similar as asked must share one of them.  In the list
of every such shingle, all sets are first compared with one leader, which joins
groups of copies without comparing their members.  The matrix then has one row per
shingle and group of linked sets, with what its members could share at most.  Only
groups whose bound qualifies are opened, and their members compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvia.llm.components import connected_components
from pluvia.llm.tables import discard, map_batches, new_name, read_table, written
from pluvia.operators.joins import broadcast_if_small

#: Shingles whose frequency is broadcast at most, to order the others before them.
FREQUENT = 500_000
#: Shingles counted at a time within a task.
COUNT_BLOCK = 1_000_000

PARITY = ("p0", "p1", "p2", "p3")
_BASE = 0x9E3779B97F4A7C15


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Shingler:
    """Sets of word shingles as sorted 64-bit hashes."""

    def __init__(self, width: int):
        self.width = width
        self.power, self.inverse = _powers(1 << 16)

    def shingles(self, text: str | None) -> np.ndarray:
        """Distinct shingles of the words between ASCII white space, A-Z lower-cased.

        A text with fewer words has one shingle of all of them, one without words none.
        """
        data = np.frombuffer((text or "").encode().lower(), np.uint8)
        if len(data) >= len(self.power):
            self.power, self.inverse = _powers(2 * len(data))
        blank = np.ones(len(data) + 2, bool)
        blank[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, np.int64)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.power[:len(data)], out=sums[1:])
        words = _mix((sums[ends] - sums[starts]) * self.inverse[starts])
        width = min(self.width, len(words))
        total = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            total = _mix(total * np.uint64(_BASE) + words[k:len(words) - width + 1 + k])
        return np.unique(total.view(np.int64))


def _set_id(shingles: np.ndarray) -> int | None:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True) if len(shingles) else None


def _parity(shingles: np.ndarray, bits: int = 256) -> np.ndarray:
    """Bits that tell for each value of the last hash bits whether an odd number of shingles has it.

    Two sets differ in at least as many shingles as their bits do.
    """
    return np.packbits(np.bincount(shingles & (bits - 1), minlength=bits) & 1).view(np.int64)


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            yield part, part.column(column).to_pylist()


def text_sets(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, set, n, p0 to p3): the shingle set of each row, its size and parity; set is null where there are no words."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sizes(batches):
        shingler = Shingler(width)
        for part, texts in _texts(batches, 1):
            sets = [shingler.shingles(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(p) for p in np.array([_parity(s) for s in sets]).T)],
                ["id", "set", "n", *PARITY],
            )

    return map_batches(source, sizes, f"id {source.schema[0].dataType.simpleString()}, set long, n long, " + ", ".join(f"{p} long" for p in PARITY))


def frequent_shingles(docs: DataFrame, text_col: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, ascending, and their counts; at most ``FREQUENT``.

    All texts are counted.  Shingles that occur once in a task's block of
    ``COUNT_BLOCK`` are not passed on; this only affects the order in which sets
    are compared, never which of them are linked.
    """
    def count(batches):
        shingler, held, size = Shingler(width), [], 0

        def flush():
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 1
            for at in range(0, int(often.sum()), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[often][at:at + 100_000]) for x in (tokens, counts)], ["token", "count"])

        for _, texts in _texts(batches, 0):
            held += [shingler.shingles(t) for t in texts]
            size += sum(map(len, held[-len(texts):]))
            if size >= COUNT_BLOCK:
                yield from flush()
                held, size = [], 0
        if held:
            yield from flush()

    counts = written(
        map_batches(docs.select(text_col), count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
        .where("count > 8"), "shingle-counts"
    )
    left, least = FREQUENT, 1 << 62
    for power, number in sorted(counts.groupBy(F.floor(F.log2("count"))).count().collect(), reverse=True):
        left -= number
        if left < 0:
            break
        least = 1 << power
    top = counts.where(F.col("count") >= least).toArrow()
    tokens, number = top["token"].to_numpy(), top["count"].to_numpy()
    discard(counts)
    order = np.argsort(tokens)
    return tokens[order], number[order]


def _postings(docs: DataFrame, text_col: str, width: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(token, set, n, place, own): the rarest shingles of each set, enough that similar sets share one.

    ``place`` is the position in the set's order from rare to frequent, ``own``
    how many of its shingles are not frequent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def rare(batches):
        shingler = Shingler(width)
        tokens, counts = shared.value
        for _, texts in _texts(batches, 0):
            columns = [[] for _ in range(5)]
            for text in texts:
                found = shingler.shingles(text)
                if not (n := len(found)):
                    continue
                need = n + (-percent * n // 100) + 1
                at = np.minimum(np.searchsorted(tokens, found), max(len(tokens) - 1, 0))
                often = np.where(tokens[at] == found, counts[at], 0) if len(tokens) else np.zeros(n, np.int64)
                order = np.lexsort((found, often))[:need]
                for column, values in zip(columns, (found[order], np.full(need, _set_id(found)), np.full(need, n), np.arange(need),
                                                    np.full(need, np.count_nonzero(often == 0)))):
                    column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(t)) for c, t in zip(columns, ("i8", "i8", "i4", "i4", "i4"))],
                                                 ["token", "set", "n", "place", "own"])

    return map_batches(docs.select(text_col), rare, "token long, set long, n int, place int, own int")


def _may_link(n: Column, place: Column, other_n: Column, other_place: Column, percent: int) -> Column:
    """Whether two sets that share a token at these places can have the overlap that the similarity asks for."""
    most = F.least(place, other_place) + F.least(n - place, other_n - other_place)
    return most * (100 + percent) >= (n + other_n) * percent


def _linked(docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar, by exact comparison.

    ``docs`` has the columns id and text.  Pairs whose parities differ too much are
    dropped first.  The shingles of the sets left are read again from one text of each, as
    the sets of all texts would be as large as the corpus.
    """
    sizes = sets.groupBy("set").agg(F.first("n").alias("n"), *(F.first(p).alias(p) for p in PARITY))
    a, b = (sizes.select(F.col("set").alias(x), F.struct("n", *PARITY).alias(f"{x}_size")) for x in "ab")
    differ = sum(F.bit_count(F.col(f"a_size.{p}").bitwiseXOR(F.col(f"b_size.{p}"))) for p in PARITY)
    near = differ * (100 + percent) <= (F.col("a_size.n") + F.col("b_size.n")) * (100 - percent)
    close = written(pairs.join(a, "a").join(b, "b").where(near).select("a", "b"), "pairs")
    wanted = close.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    owners = written(sets.join(wanted, "set").groupBy("set").agg(F.min("id").alias("id")), "owners")

    def arrays(batches):
        shingler = Shingler(width)
        for part, texts in _texts(batches, 1):
            found = [shingler.shingles(t) for t in texts]
            wide = [_parity(f, 8192) for f in found]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([_set_id(f) for f in found], pa.int64()), pa.array(wide, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64()))],
                ["set", "own", "wide", "shingles"],
            )

    # a repeated id may stand for several texts; only the one that has the set counts
    known = written(map_batches(docs.join(broadcast_if_small(owners), "id").select("set", "text"), arrays, "set long, own long, wide array<long>, shingles array<long>")
                    .where("set = own").dropDuplicates(["set"]).select("set", F.size("shingles").alias("n"), "wide", "shingles"), "shingles")
    a, b = (known.select(F.col("set").alias(x), F.col("n").alias(f"{x}_n"), F.col("wide").alias(f"{x}_wide")) for x in "ab")
    bits = F.zip_with("a_wide", "b_wide", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(bits, F.lit(0), lambda total, x: total + x)
    # long sets need more bits; only pairs that still qualify get the shingles themselves
    closer = written(close.join(a, "a").join(b, "b").where(
        apart * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)).select("a", "b"), "pairs")
    left = known.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    right = known.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    links = written(closer.join(left, "a").join(right, "b").where(
        both * (100 + percent) >= (F.size("x") + F.size("y")) * percent).select("a", "b"), "links")
    discard(close, owners, known, closer)
    return links


def link_similar(docs: DataFrame, percent: int, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id.

    Two texts link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` / 100.  component_id is the smallest id that
    is reachable over links.  Null texts and texts without words have no shingles and
    no links.  No link between different sets is missed, whatever the sizes of the groups.
    """
    sets = written(text_sets(docs, id_col, text_col, width), "sets")
    frequent = frequent_shingles(docs, text_col, width)
    token = Window.partitionBy("token")
    best = F.min(F.struct("own", "set", "n", "place")).over(token)
    shared = written(
        _postings(docs, text_col, width, percent, frequent)
        .select("*", best.alias("leader"), (F.min("set").over(token) != F.max("set").over(token)).alias("several"))
        .where("several").drop("several").dropDuplicates(["token", "set"]), "postings"
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    to_leader = shared.where("set <> leader.set").where(
        _may_link(F.col("n"), F.col("place"), F.col("leader.n"), F.col("leader.place"), percent)
    ).select(F.col("set").alias("a"), F.col("leader.set").alias("b")).distinct()
    links = _linked(texts, sets, to_leader, percent, width)
    groups = connected_components(links, "a", "b").select(F.col("node").alias("set"), "component")

    parity = sets.groupBy("set").agg(*(F.first(p).alias(p) for p in PARITY))
    member = written(
        shared.join(groups, "set", "left").join(parity, "set")
        .select("token", "set", "n", "place", *PARITY, F.coalesce("component", "set").alias("group")), "members"
    )
    discard(shared)
    matrix = member.groupBy("token", "group", "n").agg(
        F.min("place").alias("first"), F.max("place").alias("last"),
        *(F.bit_or(p).alias(f"any_{p}") for p in PARITY), *(F.bit_and(p).alias(f"all_{p}") for p in PARITY))
    matrix = matrix.withColumn("groups", F.min("group").over(token) != F.max("group").over(token)).where("groups").select(
        "token", F.col("group").alias("other"), F.col("n").alias("other_n"), "first", "last",
        *(f"{x}_{p}" for x in ("any", "all") for p in PARITY))
    # shingles in which a set differs from every member of a group, at least
    apart = sum(F.bit_count(F.col(p).bitwiseAND(F.bitwise_not(f"any_{p}")).bitwiseOR(F.bitwise_not(p).bitwiseAND(F.col(f"all_{p}")))) for p in PARITY)
    bound = F.least("place", "last") + F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("first"))
    opened = member.join(matrix, "token").where(F.col("group") < F.col("other")).where(
        (bound * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent)
        & (apart * (100 + percent) <= (F.col("n") + F.col("other_n")) * (100 - percent))
    ).select("token", "set", "n", "place", *PARITY, "other", "other_n")
    inside = member.select("token", F.col("group").alias("other"), F.col("n").alias("other_n"), F.col("set").alias("b"), F.col("place").alias("other_place"),
                           *(F.col(p).alias(f"other_{p}") for p in PARITY))
    differ = sum(F.bit_count(F.col(p).bitwiseXOR(F.col(f"other_{p}"))) for p in PARITY)
    pairs = opened.join(inside, ["token", "other", "other_n"]).where(
        _may_link(F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place"), percent)
        & (differ * (100 + percent) <= (F.col("n") + F.col("other_n")) * (100 - percent))
    ).select(F.col("set").alias("a"), "b").distinct()
    more = _linked(texts, sets, pairs, percent, width)
    discard(member)

    whole = connected_components(links.union(more), "a", "b").select(F.col("node").alias("set"), "component")
    named = sets.join(whole, "set", "left").withColumn("class", F.coalesce("component", "set"))
    first = named.where("class IS NOT NULL").groupBy("class").agg(F.min("id").alias("component_id"))
    return named.join(first, "class", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_similar(docs: DataFrame, percent: int, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per group of linked texts, the one with the smallest id; columns unchanged.

    Rows whose texts have no words all stay, and so do rows without an id; rows that repeat an id stay or go together.
    """
    links = link_similar(docs, percent, width, id_col, text_col)
    other = new_name(docs, "similar_id")
    dropped = written(links.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(other)).distinct(), "dropped")
    return docs.join(broadcast_if_small(dropped), F.col(id_col) == F.col(other), "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share at least 90 % of their three-word shingles."""
    return link_similar(read_table(spark, folder, "documents"), percent=90, width=3)
