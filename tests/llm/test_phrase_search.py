"""Test items in training texts, against a plain search (all texts made up for the tests)."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hearth.llm import phrase_search
from hearth.llm.phrase_search import PhraseIndex, find_items, suffix_order


def plain_words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_search(text, items, width=10):
    words, covered, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        phrases = {tuple(own[i:i + width]) for i in range(max(1, len(own) - width + 1))} - {()}
        for phrase in phrases:
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i:i + len(phrase)]) == phrase:
                    covered.update(range(i, i + len(phrase)))
                    found.add(item)
    return len(words), covered, sorted(str(i) for i in found if i is not None)


def test_suffixes_are_sorted_up_to_the_next_separator():
    rng = random.Random(1)
    for symbols, size in ((2, 40), (3, 300), (40, 500), (1 << 20, 200)):
        text = np.array([rng.randrange(min(symbols, 5)) for _ in range(size)] * 3 + [0])
        ends = [next(j for j in range(i, len(text)) if not text[j]) for i in range(len(text))]
        want = sorted(range(len(text)), key=lambda i: (tuple(text[i:ends[i]]), i))
        assert suffix_order(text, symbols).tolist() == want


def test_index_finds_and_locates_every_phrase():
    rng = random.Random(2)
    text = np.array([rng.randrange(6) for _ in range(3000)] + [1, 2, 3] * 200 + [0])
    index = PhraseIndex(text, 6)
    for length in (1, 2, 5):
        phrase = np.array([[rng.randrange(1, 6) for _ in range(length)] + [0] * 2])
        (first,), (end,) = index.search(phrase, np.array([length]))
        want = [i for i in range(len(text) - length)
                if (text[i:i + length] == phrase[0, :length]).all()]
        assert sorted(index.locate(np.arange(first, end)).tolist()) == want


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "Cé", "d-e", "9", "ü", "the"]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, sentence(25)), (20, sentence(12)), (3, "only The three"), (3, "second row of three"),
             (4, None), (5, " ... "), (6, "nur-ein langes\x00wort"), (None, "no id but words"),
             (7, "only the three")]
    texts = [items[0][1].upper(), "x " + items[1][1] + " y " + items[0][1][3:], None, "", "?!",
             "Only the\nthree only the three", "it has NO ID, but words", sentence(4000),
             "second row of three", "z" * 70000 + " only the three", items[0][1]]
    docs = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], None), (None, texts[1], "x")]
    return (spark.createDataFrame(docs, "doc_id long, text string, spans string").coalesce(2),
            spark.createDataFrame(items, "item_id long, text string"), docs, items)


def test_shards_and_earlier_spans(tables, monkeypatch):
    _, _, rows, items = tables
    monkeypatch.setattr(phrase_search, "SHARD_WORDS", 37)
    monkeypatch.setattr(phrase_search, "ROWS_AT_ONCE", 5)
    texts, spans = pa.array([t for _, t, _ in rows]), pa.nulls(len(rows), pa.list_(pa.struct(
        [("first", pa.int64()), ("last", pa.int64())])))
    merged = [set() for _ in rows]
    for part in (items[:2], items[2:]):
        wanted = phrase_search.item_phrases([(i and str(i), [w.encode() for w in plain_words(t)])
                                             for i, t in part])
        found = phrase_search.search_texts(texts, spans, wanted)
        spans = found.field("spans")
        for covered, (_, text, _) in zip(merged, rows, strict=True):
            covered |= plain_search(text, part)[1]
        got = [{i for s in x for i in range(s["first"], s["last"] + 1)} for x in spans.to_pylist()]
        assert got == merged


@pytest.mark.parametrize("block", [1 << 20, 20])
def test_equal_to_a_plain_search(tables, monkeypatch, block):
    docs, items, rows, item_rows = tables
    monkeypatch.setattr(phrase_search, "ITEM_WORDS", block)
    got = [(r.doc_id, r.n_words, {i for s in r.spans for i in range(s.first, s.last + 1)}, r.items)
           for r in find_items(docs, items).collect()]
    want = [(i, *plain_search(t, item_rows)) for i, t, _ in rows]
    key = lambda r: (str(r[0]), r[1])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_spans_are_merged(spark):
    docs = spark.createDataFrame([(1, "a b c d a b x a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (2, "b c d"), (3, "d a")], "item_id long, text string")
    (row,) = find_items(docs, items).collect()
    assert [tuple(s) for s in row.spans] == [(0, 5), (7, 8)]


def test_without_rows(spark, tables):
    docs, items, rows, _ = tables
    assert find_items(docs.limit(0), items).collect() == []
    assert {tuple(r.items) for r in find_items(docs, items.limit(0)).collect()} == {()}
