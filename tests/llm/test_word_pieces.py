"""Word pieces against the tokenizers library, and token spans (texts made up)."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearth.llm import token_spans, word_bpe

FOLDER = os.environ["TOKENIZER_DIR"]
PATH = os.path.join(FOLDER, "word_bpe_49k.json")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")

TEXTS = ["", "  ", "Hello  wörld's <|endoftext|> x", "<|ENDOFTEXT|>a don'T'll've",
         "áb ÉCLAIR 12345 ½ tab\there İstanbul ß ſ \x00 \x1c\x85 👍🏽 e\u0301", "aaaaaaaaaaa aaaa " * 3,
         "ΑΣ ΌΣΟΣ <|startoftext|><|endoftext|>一二三 ²³ ⅷ _x_", "x" * 3000 + "ab" * 2000]


def random_texts():
    rng = random.Random(2)
    letters = "aeinorst'.,!é 0 \n"
    return ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(300)]


def test_same_ids_and_text_as_the_library(spark):
    library = Tokenizer.from_file(PATH)
    texts = TEXTS + random_texts()
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, None)], "id long, text string")
    rows = docs.withColumn("ids", word_bpe.encode(F.col("text"), PATH)).withColumn(
        "back", word_bpe.decode(F.col("ids"), PATH)).withColumn(
        "digests", word_bpe.digests(F.col("ids"), PATH)).collect()
    for r in rows:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want, r.text
        assert r.back == library.decode(want, skip_special_tokens=False)
        assert r.digests.ids == sha256(b"".join(i.to_bytes(4, "little") for i in want)).hexdigest()
        assert r.digests.decoded == sha256(r.back.encode()).hexdigest()


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(word_bpe, "REMEMBERED", 3)
    bpe, texts = word_bpe.WordBpe(PATH), random_texts()
    assert [bpe.encode([t])[0] for t in texts] == word_bpe.WordBpe(PATH).encode(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(word_bpe.encode(F.col("text"), PATH)).collect() == []


@pytest.mark.parametrize("text", [*TEXTS, "a\n\n\nb \n  c", "é\n👍🏽👍🏽\n\n", "\n"])
def test_sections_share_out_all_tokens(text):
    encoder = token_spans.span_encoder(RANKS)
    parts = [p + "\n" for p in text.split("\n")]
    whole = encoder.encoding.encode_ordinary("".join(parts))
    counts = encoder.count(parts)
    assert counts.sum() == len(whole)
    # Plain rule: the section with most characters of the token, the first if equal.
    want, bounds = np.zeros(len(parts), int), np.cumsum([0, *map(len, parts)])
    for start, end in zip(*encoder.spans("".join(parts)), strict=True):
        held = [min(end, b) - max(start, a) for a, b in zip(bounds, bounds[1:], strict=False)]
        want[held.index(max(held))] += 1
    assert counts.tolist() == want.tolist()


def test_lines_with_nulls(spark):
    docs = spark.createDataFrame([("one two\n\nthree",), (None,), ("",)], "text string")
    lines = token_spans.text_lines(F.col("text"))
    rows = docs.select(lines.alias("lines"), token_spans.section_tokens(lines, RANKS).alias("n")).collect()
    assert rows[0].lines == ["one two\n", "\n", "three"] and sum(rows[0].n) > 3
    assert rows[1].n == rows[2].n == [0]


def test_every_code_point_as_in_the_library():
    library, bpe = Tokenizer.from_file(PATH), word_bpe.vocabulary(PATH)
    texts = [f"a{chr(c)}b {chr(c)}" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(texts), 100_000):
        part = texts[start:start + 100_000]
        want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(part, add_special_tokens=False)]
        assert bpe.encode(part) == want


def test_bytes_that_are_no_text(spark):
    # Made up for the test, as a page with a wrong character set would hold them.
    row = spark.range(1).select(F.expr("cast(unhex('61FF6220C3') as string)").alias("text")).select(
        word_bpe.encode(F.col("text"), PATH).alias("ids"),
        token_spans.section_tokens(F.array("text"), RANKS).alias("counts")).first()
    text = "a\ufffdb \ufffd"
    assert row.ids == Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids
    assert row.counts == [len(token_spans.span_encoder(RANKS).encoding.encode(text))]


@pytest.mark.parametrize("space", [" ", "\n", " \n", "\t\u3000  "])
def test_long_white_space_has_the_same_tokens(monkeypatch, space):
    encoder = token_spans.span_encoder(RANKS)
    for text in (f"a{space * 700}b", f"{space * 700}", f"a.{space * 700}\n{space * 40}'s 1{space * 700}"):
        want = encoder.encoding.encode(text)
        monkeypatch.setattr(token_spans, "LONG_SPACE", re.compile(r"\s{50,}"))
        assert encoder.encode(text).tolist() == want
    assert encoder.count(["a" + space * 1_000_000, "b"]).sum() > 1
