"""Token ids and decoded texts against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from pluvia.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "", " \t\n", "a", "aaaaaaa", "ΣΑΣ ÀÉ İI ǅ", "é ́a x\u0085y z\x1cq", "a<|endoftext|>b <|ENDOFTEXT|>",
    "</w> <|endoftext|><|startoftext|>", "don't we'll I'M '' 's", "12345 5²½", "日本語 😀👍🏽 𝒜", "　wide　",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def random_texts(library):
    chance = random.Random(5)
    words = [t.removesuffix("</w>") for t in library.get_vocab()]
    yield from ("".join(chance.choices(words, k=chance.randint(1, 6))) for _ in range(1500))
    yield from ("".join(chance.choices("aeioutnsrhl", k=chance.randint(1, 60))) for _ in range(1500))
    for _ in range(1500):
        kinds = [(32, 126), (97, 101), (128, 0x2FFF), (0x1F000, 0x1FFFF)]
        yield "".join(chr(chance.randint(*chance.choice(kinds))) for _ in range(chance.randint(1, 40)))


def test_ids_and_decoded_texts_equal_the_library(library):
    encoder, decoder = bpe.Encoder(PATH), bpe.Decoder(PATH)
    for text in [*ODD, *random_texts(library), "ab" * 100_000]:
        want = library.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert memoryview(ids).cast("I").tolist() == want, text[:80]
        assert decoder.decode(ids).decode() == library.decode(want, skip_special_tokens=False)


def test_every_token_is_its_own_encoding(library):
    with open(PATH, encoding="utf-8") as file:
        tables = bpe.MergeTables(json.load(file)["model"])
    assert all(tables.encode_words(s) == [t] for t, s in tables.spelling.items())


def test_rows_nulls_and_clashing_names(spark, library):
    rows = [(1, "one two", b"x", "y"), (1, "one two", b"x", "y"), (2, None, None, None), (3, "", b"", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids binary, decoded string")
    out = bpe.decode_ids(bpe.encode_texts(docs, PATH), PATH, "token_ids_")
    assert out.columns == [*docs.columns, "token_ids_", "decoded_"]
    ids = library.encode("one two", add_special_tokens=False).ids
    want = b"".join(i.to_bytes(4, "little") for i in ids)
    assert sorted(map(tuple, out.select("doc_id", "token_ids_", "decoded_").collect())) == [
        (1, want, library.decode(ids)), (1, want, library.decode(ids)), (2, b"", ""), (3, b"", "")]
    assert bpe.encode_texts(docs.limit(0), PATH).count() == 0
