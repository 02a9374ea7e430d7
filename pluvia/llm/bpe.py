"""Byte-pair encoding of texts and its inverse.

A word's tokens under BPE are the only sequence that covers it in which every
neighbouring pair is compatible, that is, in which no merge would have joined
across the border first.  So the encoder takes the longest token at each place
(found for all places in one Aho-Corasick pass), tries its shorter prefixes when
the pair is not compatible, and steps back when none is left.  No place fails
twice, which keeps the time linear in the length of the word.

Decoding copies slices of one buffer that holds all tokens, found by an offset table.

Made for tokenizer files with word ends: letter case and white space are dropped,
and the last token of a word carries a suffix such as ``</w>``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.tables import new_name, read_table

#: Added to the code of a word's last character, which has tokens of its own.
LAST = 0x10000
#: Words whose ids a task remembers, and documents in one batch of its output.
KNOWN_WORDS = 600_000
BATCH_ROWS = 500
NEVER = 1 << 62


class MergeTables:
    """What one tokenizer file says about tokens: spelling, merges and compatible pairs."""

    def __init__(self, model: dict):
        suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b]) for a, b in merges}
        self.spelling = {i: self._spell(t, suffix) for t, i in vocab.items()}
        self.ids = {s: i for i, s in self.spelling.items()}
        self.matcher = ahocorasick.Automaton()
        for token, spelling in self.spelling.items():
            self.matcher.add_word(spelling, token)
        self.matcher.make_automaton()
        size = max(self.spelling) + 1
        self.lengths = [len(self.spelling.get(i, "")) for i in range(size)]
        self.is_end = [self.spelling.get(i, "")[-1:] >= chr(LAST) for i in range(size)]
        #: The longest token that is a proper prefix of each token.
        self.shorter = [self._prefix(self.spelling.get(i, "")) for i in range(size)]
        self.pairs: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _spell(token: str, suffix: str) -> str:
        stem = token.removesuffix(suffix)
        return mark_last(stem) if stem and stem != token else token

    def _prefix(self, spelling: str) -> int | None:
        return next((self.ids[spelling[:n]] for n in range(len(spelling) - 1, 0, -1) if spelling[:n] in self.ids), None)

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves a border between two tokens that stand side by side."""
        # The pieces next to the border, from single characters to the whole tokens, each with the rank
        # of the merge that takes it up.
        at_left, at_right = self._growth(left, 1), self._growth(right, 0)
        i = j = 0
        while True:
            (a, a_joins), (b, b_joins) = at_left[i], at_right[j]
            across = self.rank.get((a, b), NEVER)
            # of equal merges the leftmost goes first
            if across < a_joins and across <= b_joins and across < NEVER:
                return False
            if a_joins == b_joins == NEVER:
                return True
            if a_joins <= b_joins:
                i += 1
            else:
                j += 1

    def _growth(self, token: int, side: int) -> list[tuple[int, int]]:
        pieces, joins = [], NEVER
        while True:
            pieces.append((token, joins))
            if token not in self.parts:
                return pieces[::-1]
            joins, token = self.rank[self.parts[token]], self.parts[token][side]

    def encode_words(self, words: str) -> list[int]:
        """The token ids of words that stand one behind the other, the last character of each marked."""
        longest: list[int | None] = [None] * (len(words) + 1)
        lengths, shorter, is_end, pairs = self.lengths, self.shorter, self.is_end, self.pairs
        for end, token in self.matcher.iter(words):
            longest[end + 1 - lengths[token]] = token  # later ends are longer matches
        tokens: list[int] = []
        failed: set[int] = set()
        at, token, border_free = 0, longest[0], True
        while at < len(words):
            while token is not None:
                if at + lengths[token] not in failed:
                    if border_free:
                        break
                    pair = tokens[-1], token
                    if pair not in pairs:
                        pairs[pair] = self.compatible(*pair)
                    if pairs[pair]:
                        break
                token = shorter[token]
            if token is not None:
                tokens.append(token)
                at += lengths[token]
                border_free = is_end[token]
                token = longest[at]
            elif tokens:
                failed.add(at)
                last = tokens.pop()
                at -= lengths[last]
                border_free = not tokens or is_end[tokens[-1]]
                token = shorter[last]
            else:
                raise ValueError("a character has no token")
        return tokens


def mark_last(word: str) -> str:
    """``word`` with its last character replaced by the one that stands for a word's end."""
    return word[:-1] + chr(ord(word[-1]) + LAST)


class Encoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers.

    The file's own rules for letter case, Unicode forms and word borders are
    applied by the tokenizers library; merges are done here.  They never reach
    across white space, so the ids of each run between spaces are remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        if not data["model"].get("end_of_word_suffix"):
            raise ValueError("the tokenizer file has no word ends")
        rules = Tokenizer.from_file(path)
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        self.tables = MergeTables(data["model"])
        self.added = {t["content"]: t["id"].to_bytes(4, "little") for t in data["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.lengths = np.array(self.tables.lengths)
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text``; a spelled-out added token gets its own id."""
        if any(token in text for token in self.added):
            parts = self.added_pattern.split(text)
            return b"".join(self.added[p] if i % 2 else self._encode_plain(p) for i, p in enumerate(parts))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        runs = text.encode().lower().split()
        known = self.known
        try:
            return b"".join([known[run] for run in runs])
        except KeyError:
            if len(known) > KNOWN_WORDS:
                known.clear()
            new = [run.decode() for run in {run for run in runs if run not in known}]
            # a run with a rarer kind of white space inside would look like several
            plain = [run for run in new if len(run.split()) == 1]
            for group in [plain, *([run] for run in set(new).difference(plain))]:
                self._learn(group)
            return b"".join([known[run] for run in runs])

    def _learn(self, runs: list[str]) -> None:
        """Encode new runs, all in one pass."""
        text = self.normalizer.normalize_str(" ".join(runs))
        borders = text.split(" ") if len(runs) > 1 else [text]
        ends = list(accumulate(len(run) + 1 for run in borders))
        marked, lengths, at = [], [0] * len(runs), 0
        for word, (start, _) in self.splitter.pre_tokenize_str(text):
            while start >= ends[at]:
                at += 1
            marked.append(mark_last(word))
            lengths[at] += len(word)
        ids = np.array(self.tables.encode_words("".join(marked)), "<u4")
        stops = 4 * np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(lengths), "right")
        data, start = ids.tobytes(), 0
        for run, stop in zip(runs, stops.tolist(), strict=True):
            self.known[run.encode()] = data[start:stop]
            start = stop


class Decoder:
    """Texts from ids, by an offset table into one buffer of all tokens.

    The tokenizer files this is made for name no decoder; their tokens are then
    joined by single spaces, word ends included.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        if data["decoder"]:
            raise ValueError("the tokenizer file names a decoder of its own")
        names = {i: t for t, i in data["model"]["vocab"].items()} | {t["id"]: t["content"] for t in data["added_tokens"]}
        spelled = [(names[i] + " ").encode() if i in names else b"" for i in range(max(names) + 1)]
        self.buffer = np.frombuffer(b"".join(spelled), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(s) for s in spelled])))

    def decode(self, ids: bytes) -> bytes:
        """The text of little-endian unsigned 32-bit ids, in UTF-8."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        starts = self.offsets[tokens]
        lengths = self.offsets[tokens + 1] - starts
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        return self.buffer[places[:-1]].tobytes()  # without the last space


def _with_column(docs: DataFrame, name: str, kind: str, source: str, convert) -> DataFrame:
    """``docs`` and a column of ``kind`` that a task's ``convert()`` makes from ``source``."""
    name, at = new_name(docs, name), docs.columns.index(source)
    wide = docs.select("*", F.lit(None).cast(kind).alias(name))
    target = {"binary": pa.binary(), "string": pa.string()}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = convert()
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                made = pa.array([one(v.as_py()) for v in part.column(at)], pa.binary()).cast(target)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], schema=part.schema)

    return wide.mapInArrow(run, wide.schema)


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text as little-endian unsigned 32-bit integers (binary).

    Null and empty texts have no ids (empty binary).  Repeated rows stay.  The new
    column's name is lengthened if taken.  An empty table stays empty.
    """

    def encoder():
        encode = Encoder(tokenizer_path).encode
        return lambda text: encode(text or "")

    return _with_column(docs, ids_col, "binary", text_col, encoder)


def decode_ids(docs: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that its column of token ids stands for; null ids give an empty text."""

    def decoder():
        decode = Decoder(tokenizer_path).decode
        return lambda ids: decode(ids or b"")

    return _with_column(docs, text_col, "string", ids_col, decoder)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them.

    Uses the word-level BPE of the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, path).select("doc_id", "token_ids")
    return decode_ids(encoded, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
