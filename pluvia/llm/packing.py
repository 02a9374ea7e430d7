"""Token sequences of a fixed length, packed in order by dynamic programming.

Documents are tokenized and laid end to end.  Cuts between sequences are
chosen among document ends, sentence ends and, inside very long sentences, a few
other places, so that padding plus the penalties for cut documents is least.
The cheapest start of each sequence is the minimum of a sliding window, which a
monotone queue gives in constant time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.tables import kept_for_stage, map_batches, read_table, return_memory

LENGTH = 2048
END = 1
#: Cost, in padding tokens, of a cut at a sentence end and elsewhere in a document.
SENTENCE_CUT, OTHER_CUT = 16, 128
#: A sentence may also be cut at every multiple of this many tokens.
STRIDE = 256
#: Tokens that are laid out at a time, documents tokenized at a time, and new words per tokenizer call.
SPAN_TOKENS = 2_000_000
BATCH_ROWS = 250
CALL_WORDS = 10_000
#: Words whose ids are remembered: this many that were met once, and as many that were met again.
CACHED_WORDS = 150_000
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Ids of a text from the ids of its words; a word is tokenized once and remembered.

    Right for tokenizers that ignore letter case and white space and split
    punctuation from letters.  A text that spells out an added token, such as
    ``<|endoftext|>``, is tokenized whole, so that it gets that token's id.
    """

    #: A private-use character that divides the words of one tokenizer call.
    MARK = "\ue000"
    #: Latin letters and the marks behind them: two runs that no rule of such tokenizers changes or splits any further.
    PLAIN = re.compile("([a-zß-öø-ÿ]*)([!-&(-/:-@[-`{-~]*)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.path, self.tokenizer = path, Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        #: The same model without the rules for letter case, Unicode forms and word borders, which take most of the time.
        self.merges = Tokenizer(self.tokenizer.model)
        by_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str("é")[0][0] != "é"
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), *[ByteLevel(add_prefix_space=False, use_regex=False)] * by_bytes])
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.once: dict[str, bytes] = {}
        self.again: dict[str, bytes] = {}
        self.mark = self._encode(self.tokenizer, self.MARK)
        names = {i: t for t, i in self.tokenizer.get_vocab().items()}
        names = [names.get(i, "") for i in range(max(names) + 1)]
        self.word_end = np.array([t.endswith("</w>") for t in names])
        self.sentence_end = np.array([t.removesuffix("</w>")[-1:] in (".", "!", "?") for t in names])

    @cached_property
    def whole(self):
        """The tokenizer that gives spelled-out added tokens their ids; few texts need it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    @staticmethod
    def _encode(tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint16)

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text without special tokens; each different word is looked up once."""
        lower = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(lower)
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = self._ids_of_words(words)
        # the ids of the different words lie in one buffer, from which those of every word are copied
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 2
        word = coded.indices.to_numpy()
        lengths = sizes[word]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], lengths)
        ids = np.frombuffer(b"".join(found), np.uint16)[places]
        result = np.split(ids, ends[split.offsets.to_numpy()[1:-1]])
        spelled = np.any([pc.match_substring(lower, token).to_numpy(zero_copy_only=False) for token in self.added], axis=0)
        for i in np.flatnonzero(spelled).tolist():
            result[i] = np.array(self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint16)
        return result

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """The ids of different words, remembered or new.

        Most words never come back.  When too many are remembered, those met only once go first.
        """
        if len(self.once) > CACHED_WORDS:
            self.once = {}
        if len(self.again) > CACHED_WORDS:
            self.once, self.again = self.again, {}
        found, new = list(map(self.again.get, words)), []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            if words[i] in self.once:
                found[i] = self.again[words[i]] = self.once.pop(words[i])
            else:
                new.append(i)
        for at in range(0, len(new), CALL_WORDS):
            part = new[at:at + CALL_WORDS]
            learned = self._learn([words[i] for i in part])
            self.once.update(learned)
            for i in part:
                found[i] = learned[words[i]]
        return found

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        learned, others = {}, words
        if self.word_end.any():
            runs = {w: plain.groups() for w in words if (plain := self.PLAIN.fullmatch(w.lower()))}
            found = {"": b""}
            if pieces := list({run for pair in runs.values() for run in pair if run}):
                ids = self._encode(self.merges, " ".join(pieces))
                data, stops = ids.tobytes(), (2 * np.flatnonzero(self.word_end[ids]) + 2).tolist()
                found |= {run: data[start:stop] for run, start, stop in zip(pieces, [0, *stops], stops)}
            learned = {word: found[letters] + found[marks] for word, (letters, marks) in runs.items()}
            others = [w for w in words if w not in runs]
        learned.update(self._ids_of_each(others))
        return learned

    def _ids_of_each(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Every word with its ids, from one call for all words that do not hold the mark themselves."""
        plain = [w for w in words if self.MARK not in w]
        if plain:
            ids = self._encode(self.tokenizer, f" {self.MARK} ".join([*plain, ""]))
            ends = np.flatnonzero(np.all([ids[k:len(ids) - len(self.mark) + 1 + k] == m for k, m in enumerate(self.mark)], axis=0))
            data, start = ids.tobytes(), 0
            for word, end in zip(plain, ends.tolist(), strict=True):
                yield word, data[2 * start:2 * end]
                start = end + len(self.mark)
        for word in words:
            if self.MARK in word:
                yield word, self._encode(self.tokenizer, word).tobytes()


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, ascending from 0, and the penalty of each."""
    cost = np.full(len(ids) + 1, -1, np.int16)
    cost[1:][sentence_end[ids]] = SENTENCE_CUT
    cost[doc_ends] = 0
    cost[0] = 0
    places = np.flatnonzero(cost >= 0)
    far = np.repeat(places[:-1], np.maximum(np.diff(places) - 1, 0) // STRIDE)
    if len(far):
        first = np.flatnonzero(np.diff(far, prepend=-1))
        extra = far + STRIDE * (np.arange(len(far)) - np.repeat(first, np.diff(first, append=len(far))) + 1)
        cost[extra] = OTHER_CUT
        places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """Sequence ends, among ``places``, with the least padding plus penalties.

    A sequence is padded to ``length`` unless its own length is a power of two.
    Neighbouring places are at most ``length`` apart.
    """
    n = len(places)
    exact: list[tuple[int, ...]] = [()] * n
    for power in (length >> k for k in range(1, 4)):
        at = np.minimum(np.searchsorted(places, places - power), n - 1)
        for j in np.flatnonzero(places[at] == places - power).tolist():
            exact[j] += (int(at[j]),)
    where, cost = places.tolist(), costs.tolist()
    best, back = [0] * n, [0] * n
    queue = deque([0])  # starts whose best + position rises
    for j in range(1, n):
        here = where[j]
        while where[queue[0]] < here - length:
            queue.popleft()
        i = queue[0]
        total = best[i] + where[i] + length - here
        for k in exact[j]:
            if best[k] < total:
                total, i = best[k], k
        best[j], back[j] = total + cost[j], i
        key = best[j] + here
        while queue and best[queue[-1]] + where[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts, j = [], n - 1
    while j:
        cuts.append(where[j])
        j = back[j]
    return cuts[::-1]


def _pieces(docs: list[np.ndarray], sentence_end: np.ndarray, first: int) -> tuple[dict[str, np.ndarray | list], int]:
    """Columns of the pieces of ``docs`` laid end to end, with the number of each piece's document."""
    ids = np.concatenate(docs)
    ends = np.cumsum([len(d) for d in docs])
    cuts = np.array(best_cuts(*cut_places(ids, ends, sentence_end)))
    stops = np.union1d(ends, cuts)
    starts = np.concatenate(([0], stops[:-1]))
    doc, sequence = np.searchsorted(ends, starts, "right"), np.searchsorted(cuts, starts, "right")
    doc_start, sequence_start = np.concatenate(([0], ends))[doc], np.concatenate(([0], cuts))[sequence]
    return {
        "doc": doc, "start": starts - doc_start, "length": stops - starts,
        "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), stops.tolist())],
        "doc_tokens": (ends - np.concatenate(([0], ends[:-1])))[doc],
        "sequence_id": first + sequence, "offset": starts - sequence_start,
    }, len(cuts)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of ``docs`` in sequences of at most ``LENGTH`` tokens.

    Every document, an empty or null one too, is its ids and then ``END``.  Each
    partition is packed in its own order, without a shuffle; sequence ids are
    unique over all partitions.  An empty table gives no pieces.
    """
    source = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias(text_col))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_for_stage(lambda: WordTokenizer(tokenizer_path))
        done = TaskContext.get().partitionId() << 33
        names, held, tokens = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal done, names, held, tokens
            columns, used = _pieces(held, words.sentence_end, done)
            owner = pa.array(names, id_type).take(pa.array(columns.pop("doc")))
            done, names, held, tokens = done + used, [], [], 0
            return pa.RecordBatch.from_arrays([owner, *(pa.array(c, pa.int64()) for c in columns.values())], [id_col, *columns])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                for name, ids in zip(part.column(0).to_pylist(), words.ids(part.column(1))):
                    names.append(name)
                    held.append(np.append(ids, np.uint16(END)))
                    tokens += len(held[-1])
                if tokens >= SPAN_TOKENS:
                    yield flush()
                    return_memory()
        if held:
            yield flush()

    return map_batches(source, pack, f"`{id_col}` {source.schema[0].dataType.simpleString()}, {PIECES}")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed with the word-level BPE of the folder that TOKENIZER_DIR names."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
