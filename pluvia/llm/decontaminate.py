"""Benchmark passages in documents, found by Wu-Manber search over words.

The search strings are windows of benchmark words.  A shift table over blocks
of words tells how far the search may jump; where it may not jump, the strings
that end in that block are compared directly.  Tables of bounded size are built
in tasks and kept as files that the tasks over documents load one at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.tables import map_batches, new_name, read_table, run_folder
from pluvia.llm.words import words_of

WINDOW = 10
#: Documents that are searched with one table before the next one is loaded.
GATHERED_BYTES = 64 << 20
BLOCK = 3
#: Characters of benchmark text that one search table covers; it takes about 100 times as many bytes of memory.
TABLE_CHARS = 2_000_000
RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class WindowSearch:
    """Multi-string search for windows of words; strings of one length share a shift table."""

    def __init__(self, strings: dict[int, dict[tuple, set]]):
        self.tables = [(size, *self._table(size, found)) for size, found in strings.items()]

    @staticmethod
    def _table(size: int, strings: dict[tuple, set]) -> tuple[int, dict, dict]:
        block = min(BLOCK, size)
        shift: dict[tuple, int] = {}
        ends: dict[tuple, list] = {}
        for string, items in strings.items():
            for end in range(block, size + 1):
                key = string[end - block:end]
                shift[key] = min(shift.get(key, size), size - end)
            ends.setdefault(string[-block:], []).append((string, items))
        return block, shift, ends

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged word ranges that lie inside occurrences, and the items that occur."""
        ranges, items = [], set()
        for size, block, shift, ends in self.tables:
            end, jump, n = size, size - block + 1, len(words)
            while end <= n:
                key = tuple(words[end - block:end])
                step = shift.get(key, jump)
                if not step:
                    here = tuple(words[end - size:end])
                    for string, owners in ends[key]:
                        if string == here:
                            ranges.append((end - size, end))
                            items |= owners
                    step = 1
                end += step
        return _merged(ranges), items


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def search_tables(items: Iterable[tuple[object, str | None]], window: int = WINDOW, table_chars: int = TABLE_CHARS) -> Iterator[WindowSearch]:
    """Search tables that together cover every item; a long item may be spread over several."""
    strings: dict[int, dict[tuple, set]] = {}
    chars = 0
    for item, text in items:
        words = tuple(words_of(text))
        size = min(window, len(words))
        chars += sum(len(w) + 1 for w in words[:size - 1]) if size else 0
        for i in range(len(words) - size + 1 if size else 0):
            strings.setdefault(size, {}).setdefault(words[i:i + size], set()).add(item)
            chars += len(words[i + size - 1]) + 1
            if chars >= table_chars:
                yield WindowSearch(strings)
                strings, chars = {}, 0
    if strings:
        yield WindowSearch(strings)


def write_tables(benchmark: DataFrame, window: int = WINDOW, table_chars: int = TABLE_CHARS) -> list[str]:
    """Build the search tables of ``benchmark`` in tasks, each over a part of the items; returns their files."""
    items, folder = benchmark.select("item_id", "text"), run_folder(benchmark.sparkSession, "search-tables")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for k, table in enumerate(search_tables(rows, window, table_chars)):
            name = f"table-{task.partitionId():05d}-{task.taskAttemptId()}-{k}"
            with store.open_output_stream(f"{root}/{name}", compression=None) as sink:
                pickle.dump(table, sink, pickle.HIGHEST_PROTOCOL)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return [r.path for r in items.coalesce(1 + chars // table_chars).mapInArrow(build, "path string").collect()]


_loaded: dict[str, WindowSearch] = {}


def _table(path: str) -> WindowSearch:
    """The search table of a file; a Python worker keeps only the last one."""
    if path not in _loaded:
        _loaded.clear()
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_stream(name, compression=None) as source:
            _loaded[path] = pickle.loads(source.read())
    return _loaded[path]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text", table_chars: int = TABLE_CHARS
) -> DataFrame:
    """``docs`` with n_words, ranges (hit word ranges, end exclusive) and items (ids that occur, as sorted strings).

    A window is ``window`` consecutive words of an item; a shorter item is one
    window, one without words has none.  Null and empty texts have no words.  Items without an
    id hit words but are not listed.  Each batch of documents is searched table by
    table, so memory stays bounded however large the benchmark is.
    """
    names = [new_name(docs, x) for x in ("n_words", "ranges", "items")]
    schema = docs.select("*", F.lit(0).cast("long").alias(names[0]),
                         F.array().cast("array<struct<start:long,end:long>>").alias(names[1]),
                         F.array().cast("array<string>").alias(names[2])).schema
    at, paths = docs.columns.index(text_col), write_tables(benchmark, window, table_chars)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Larger batches if there are several tables, as each batch loads them all."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if len(paths) < 2 or size >= GATHERED_BYTES:
                yield pa.concat_batches(held)
                held, size = [], 0
        if held:
            yield pa.concat_batches(held)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            texts = batch.column(at)
            ranges, items = [[] for _ in texts], [set() for _ in texts]
            counts = [] if paths else [len(words_of(text.as_py())) for text in texts]
            for path in paths:
                table, counts = _table(path), []
                for i, text in enumerate(texts):
                    words = words_of(text.as_py())
                    hit, found = table.search(words)
                    counts.append(len(words))
                    if hit:
                        ranges[i] = _merged(ranges[i] + hit)
                        items[i] |= found
                del table  # before the next one is loaded
            new = [
                pa.array(counts, pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in r] for r in ranges], RANGES),
                pa.array([sorted({str(x) for x in found if x is not None}) for found in items], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *names])

    return map_batches(docs, scan, schema)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and whose."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
