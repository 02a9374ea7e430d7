"""Secrets in texts, found through a trigram index and confirmed by regular expressions.

Every rule's expression is turned into a Boolean query over trigrams that each
match must contain.  Each Arrow batch of documents is a segment with an inverted
index of the wanted trigrams; posting lists are intersected, and only the
documents that remain are searched with the expression.  Rules without a
mandatory trigram search every document of the segment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters; patterns are ASCII."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
#: Credentials with a fixed form of their own.
FORM_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: Alternatives that a query keeps; a larger one is weakened to its smaller side.
TERMS = 64
#: An OR of ANDs of trigrams; one empty AND is always true.
Query = frozenset
ANY: Query = frozenset([frozenset()])


def _either(a: Query, b: Query) -> Query:
    terms = a | b
    kept = frozenset(t for t in terms if not any(u < t for u in terms))
    return kept if len(kept) <= TERMS else ANY


def _both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > TERMS:
        return min(a, b, key=len) if ANY not in (a, b) else (b if a == ANY else a)
    return _either(frozenset(x | y for x in a for y in b), frozenset())


def _of_strings(strings: set[str]) -> Query:
    query: Query = frozenset()
    for s in strings:
        query = _either(query, frozenset([frozenset(s[i:i + 3] for i in range(len(s) - 2))]))
    return query


def _analyse(items) -> tuple[set[str] | None, Query]:
    """The exact strings that ``items`` match, if few, and what every match must contain."""
    runs, query, exact = {""}, ANY, True
    for code, value in items:
        strings, inner = None, ANY
        if code is op.LITERAL:
            strings = {chr(value).lower()}
        elif code is op.IN and all(c is op.LITERAL for c, _ in value) and len(value) <= 4:
            strings = {chr(v).lower() for _, v in value}
        elif code is op.SUBPATTERN:
            strings, inner = _analyse(value[3])
        elif code is op.BRANCH:
            parts = [_analyse(branch) for branch in value[1]]
            if all(s is not None for s, _ in parts):
                strings = set().union(*(s for s, _ in parts))
            inner = frozenset()
            for s, q in parts:
                inner = _either(inner, q if s is None else _of_strings(s))
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT):
            low, high, body = value
            s, q = _analyse(body)
            if s is not None and high == 1:
                strings = s | ({""} if low == 0 else set())
            elif low:
                inner = q if s is None else _of_strings(s)
        if strings is not None and len(runs) * len(strings) <= TERMS:
            runs = {r + s for r in runs for s in strings}
        else:
            query, runs, exact = _both(_both(query, _of_strings(runs)), inner if strings is None else _of_strings(strings)), {""}, False
    return (runs, ANY) if exact else (None, _both(query, _of_strings(runs)))


def trigram_query(pattern: str) -> Query:
    """Lower-case trigrams that every match of ``pattern`` contains, as an OR of ANDs."""
    strings, query = _analyse(parser.parse(pattern))
    return query if strings is None else _of_strings(strings)


def _code(trigram: str) -> int:
    a, b, c = trigram.encode()
    return a << 16 | b << 8 | c


class SegmentIndex:
    """Posting lists of wanted trigrams over one batch of texts."""

    SLICE = 1 << 22

    def __init__(self, wanted: Sequence[str]):
        self.wanted = list(wanted)
        self.slot = np.zeros(1 << 24, np.uint8 if len(self.wanted) < 256 else np.uint16)
        self.slot[[_code(t) for t in self.wanted]] = np.arange(1, len(self.wanted) + 1)
        self.fold = np.arange(256, dtype=np.uint32)
        self.fold[65:91] += 32

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Rows that hold each trigram; row i is ``data[offsets[i]:offsets[i + 1]]``, letter case ignored."""
        found = [[] for _ in self.wanted]
        for at in range(int(offsets[0]), int(offsets[-1]), self.SLICE):
            low = self.fold[data[at:min(at + self.SLICE + 2, int(offsets[-1]))]]
            hits = self.slot[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
            where = np.flatnonzero(hits)
            row = np.searchsorted(offsets, where + at, "right") - 1
            inside = where + at + 3 <= offsets[row + 1]
            row, hits = row[inside], hits[where[inside]]
            for k in np.unique(hits):
                found[k - 1].append(np.unique(row[hits == k]))
        return {t: np.unique(np.concatenate(f)) if f else np.empty(0, int) for t, f in zip(self.wanted, found)}


def candidates(query: Query, postings: dict[str, np.ndarray], rows: int) -> np.ndarray:
    """Rows that satisfy ``query``."""
    out = np.zeros(rows, bool)
    for term in query:
        left = np.arange(rows)
        for trigram in sorted(term, key=lambda t: len(postings[t])):
            left = np.intersect1d(left, postings[trigram], assume_unique=True)
        out[left] = True
    return np.flatnonzero(out)


def _search(rule: Rule) -> re.Pattern:
    pattern = rule.pattern
    if rule.group == 0 and re.fullmatch(r"\[[^\]]+\]\+", pattern):  # one run: shorter ones need not be visited
        pattern = f"{pattern[:-1]}{{{max(rule.least, 1)},}}"
    return re.compile(pattern.encode(), re.IGNORECASE if rule.any_case else 0)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + FORM_RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``found``, an array of (kind, start, end).

    Matches of a rule are leftmost and do not overlap; those shorter than the
    rule asks for are dropped.  Positions count code points, end exclusive; matches are
    ordered by start, then by the order of the rules.  Null and empty texts have none.
    """
    rules = tuple(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(r.pattern) for r in rules]
        index = SegmentIndex(sorted({t for q in queries for term in q for t in term}))
        searches = [_search(r) for r in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            n = len(texts)
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            postings = index.postings(data, offsets)
            found: dict[int, list] = {}
            for k, (rule, query, search) in enumerate(zip(rules, queries, searches)):
                for i in candidates(query, postings, n).tolist():
                    text = memoryview(data[offsets[i]:offsets[i + 1]])
                    for m in search.finditer(text):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found.setdefault(i, []).append((m.start(), k, m.end()))
            rows = [[] for _ in range(n)]
            for i, spans in found.items():
                # code points up to each byte: bytes that do not continue a character
                points = np.concatenate(([0], np.cumsum((data[offsets[i]:offsets[i + 1]] & 0xC0) != 0x80)))
                rows[i] = [{"kind": rules[k].kind, "start": int(points[a]), "end": int(points[b])} for a, k, b in sorted(spans)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], [id_col, "found"])

    source = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias(text_col))
    return source.mapInArrow(scan, f"`{id_col}` {source.schema[0].dataType.simpleString()}, found array<struct<kind:string,start:long,end:long>>")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and positions of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    base = [r.kind for r in BASE_RULES]
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(span_list(of(*base)), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )
