"""Finds the passages of test items in training texts with an FM-index.

Every run of ten words of an item is a phrase; an item of fewer words is one phrase.
A shard of the texts is indexed by sorting its suffixes: the words before them, kept
in a wavelet tree, tell how often a word occurs before any row of that order.  A
backward search then finds all rows that begin with a phrase, one word at a time, and
walks back from each row to the next sampled suffix position to learn where it lies.
Words that no phrase holds end a suffix, so they only separate the rest.

Overlapping occurrences merge into the spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.tables import stored, text_bytes, text_terms

PHRASE_WORDS = 10
# Words of one index; a longer text is cut, and the cuts overlap by a phrase.
SHARD_WORDS = 1 << 20
# One suffix position is kept of so many words.
SAMPLE = 16
# Words of test items searched for at a time.
ITEM_WORDS = 1 << 20
# Occurrences located at a time.
ROWS_AT_ONCE = 1 << 20


class Bits:
    """A row of bits that tells how many are set before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 + -len(packed) % 8)).view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def look(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits at these places and how many are set before them."""
        word, shift = self.words[at >> 6], (at & 63).astype(np.uint64)
        below = word & ((np.uint64(1) << shift) - np.uint64(1))
        return ((word >> shift) & np.uint64(1)).astype(bool), self.before[at >> 6] + np.bitwise_count(below)


def suffix_order(text: np.ndarray, symbols: int) -> np.ndarray:
    """The places of ``text`` in the order of what follows them.

    Zeros are separators: nothing after one is compared, and of equal suffixes the
    earlier comes first.  ``text`` ends with a zero and holds less than ``symbols``.
    """
    size, bits = len(text), max(1, (symbols - 1).bit_length())
    known = 62 // bits
    ends = np.flatnonzero(text == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(size)
    key = np.zeros(size, np.int64)
    for ahead in range(known):
        key = key << bits | np.where(left > ahead, np.roll(text, -ahead), 0)
    order = np.argsort(key)
    key = key[order]
    rows, rank = np.arange(size), np.empty(size, np.int64)
    while True:
        new = np.r_[True, key[1:] != key[:-1]]
        first = np.flatnonzero(new)
        rank[order[rows]] = np.repeat(rows[first], np.diff(np.r_[first, len(rows)]))
        # Only places that are equal as far as known are compared further.
        rows = rows[~(new & np.r_[new[1:], True])]
        if not len(rows):
            return order
        at = order[rows]
        further = at.copy()
        compared = left[at] >= known
        further[compared] = rank[at[compared] + known]
        key = rank[at] * size + further
        sort = np.argsort(key)
        order[rows], key = at[sort], key[sort]
        known *= 2


class PhraseIndex:
    """An FM-index of ``text``: numbers below ``symbols``, with zeros as separators
    and one at the end."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text, symbols)
        before = text[order - 1]
        marked = (order % SAMPLE == 0) | (before == 0)
        self.marked, self.places, self.size = Bits(marked), order[marked], len(text)
        self.levels = []
        for level in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (before >> level & 1).astype(bool)
            self.levels.append((level, len(before) - np.count_nonzero(ones), Bits(ones)))
            before = np.concatenate([before[~ones], before[ones]])
        starts = np.cumsum(np.bincount(text, minlength=symbols)) - np.bincount(text, minlength=symbols)
        every = np.arange(symbols)
        self.shift = np.zeros(symbols, np.int64)
        self.shift = starts - self.extend(every, np.zeros(symbols, np.int64))

    def extend(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``rows`` stand once each has its word put in front."""
        for level, zeros, bits in self.levels:
            _, ones = bits.look(rows)
            rows = np.where(words >> level & 1, zeros + ones, rows - ones)
        return rows + self.shift[words]

    def back(self, rows: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that begin one word earlier."""
        words = np.zeros(len(rows), np.int64)
        for _, zeros, bits in self.levels:
            one, ones = bits.look(rows)
            words = words << 1 | one
            rows = np.where(one, zeros + ones, rows - ones)
        return rows + self.shift[words]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows ``[first, end)`` that begin with each phrase, a row of words
        that is filled up with zeros behind."""
        first, end = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for place in reversed(range(phrases.shape[1])):
            todo = np.flatnonzero((place < lengths) & (first < end))
            words = phrases[todo, place]
            first[todo], end[todo] = self.extend(words, first[todo]), self.extend(words, end[todo])
        return first, np.maximum(first, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows begin."""
        places, todo, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(todo):
            found, sampled = self.marked.look(rows)
            places[todo[found]] = self.places[sampled[found]] + steps
            todo, rows = todo[~found], self.back(rows[~found])
            steps += 1
        return places


class Phrases(NamedTuple):
    """Distinct phrases of test items as numbers of ``words``, from 1."""
    words: dict[bytes, int]
    phrases: np.ndarray
    lengths: np.ndarray
    # The items of phrase i are items[item_starts[i]:item_starts[i + 1]], places in item_ids.
    item_starts: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def item_phrases(items: list[tuple[str | None, list[bytes]]]) -> Phrases:
    """The distinct phrases of items, given as ids and words."""
    ids = sorted({i for i, _ in items if i is not None}) + [None]
    place_of, words, found = {i: n for n, i in enumerate(ids)}, {}, {}
    for item, item_words in items:
        numbers = [words.setdefault(w, len(words) + 1) for w in item_words]
        for start in range(max(1, len(numbers) - PHRASE_WORDS + 1) if numbers else 0):
            found.setdefault(tuple(numbers[start:start + PHRASE_WORDS]), set()).add(place_of[item])
    phrases = np.zeros((len(found), PHRASE_WORDS), np.int64)
    for row, phrase in zip(phrases, found, strict=True):
        row[:len(phrase)] = phrase
    return Phrases(words, phrases, np.array([len(p) for p in found], np.int64),
                   np.cumsum([0, *(len(x) for x in found.values())]),
                   np.array([i for x in found.values() for i in sorted(x)], np.int64), ids)


def item_blocks(items: DataFrame, id_column: str, column: str) -> Iterator[Phrases]:
    """The phrases of all items, a bounded number of words at a time."""
    block, size = [], 0
    rows = items.select(F.col(id_column).cast("string"), F.col(column).cast("string").cast("binary"))
    for item, text in rows.toLocalIterator():
        words = list(chain.from_iterable(text_terms(bytes(text or b""))))
        block.append((item, words))
        size += len(words)
        if size >= ITEM_WORDS:
            yield item_phrases(block)
            block, size = [], 0
    yield item_phrases(block)


def occurrences(text: np.ndarray, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases begin in ``text``, which ends with a zero, and which ones."""
    places, phrases = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, len(text) if len(wanted.phrases) else 0, SHARD_WORDS):
        shard = np.append(text[start:start + SHARD_WORDS + PHRASE_WORDS - 1], 0)
        index = PhraseIndex(shard, len(wanted.words) + 1)
        first, end = index.search(wanted.phrases, wanted.lengths)
        ends = np.cumsum(end - first)
        for low in range(0, int(ends[-1]), ROWS_AT_ONCE):
            nth = np.arange(low, min(low + ROWS_AT_ONCE, ends[-1]))
            phrase = np.searchsorted(ends, nth, side="right")
            place = index.locate(end[phrase] - ends[phrase] + nth)
            own = place < SHARD_WORDS
            places.append(place[own] + start)
            phrases.append(phrase[own])
    return np.concatenate(places), np.concatenate(phrases)


def search_texts(texts: pa.Array, earlier: pa.Array, wanted: Phrases) -> pa.StructArray:
    """For each text its words, the spans of words that phrases or ``earlier`` spans
    cover, and the items that these phrases belong to."""
    number = wanted.words.get
    parts, sizes = [], []
    for text in texts.cast(pa.large_binary()):
        size = 0
        for words in text_terms(text_bytes(text)):
            parts.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
            size += len(words)
        # A zero ends each text.
        parts.append(np.zeros(1, np.int32))
        sizes.append(size + 1)
    text = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    if len(wanted.words) < 1 << 15:
        text = text.astype(np.int16)
    bounds = np.cumsum([0, *sizes])
    # Of words that no phrase holds, the first stands for all that follow each other.
    kept = np.flatnonzero((text != 0) | np.r_[True, text[:-1] != 0])
    place, phrase = occurrences(text[kept], wanted)
    place = kept[place]
    doc = np.searchsorted(bounds, place, side="right") - 1

    begins, ends = place, place + wanted.lengths[phrase]
    if earlier.null_count < len(earlier):
        first, last = (x.to_numpy() for x in earlier.flatten().flatten())
        base = np.repeat(bounds[:-1], earlier.value_lengths().fill_null(0).to_numpy())
        begins, ends = np.r_[begins, base + first], np.r_[ends, base + last + 1]
    size = len(text) + 1
    edges = np.bincount(begins, minlength=size) - np.bincount(ends, minlength=size)
    covered = np.cumsum(edges) > 0
    first = np.flatnonzero(covered & ~np.r_[False, covered[:-1]])
    last = np.flatnonzero(covered & ~np.r_[covered[1:], False])
    span_doc = np.searchsorted(bounds, first, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - bounds[span_doc]),
                                        pa.array(last - bounds[span_doc])], ["first", "last"])

    pairs = np.unique(doc * len(wanted.phrases) + phrase)
    doc, phrase = pairs // max(1, len(wanted.phrases)), pairs % max(1, len(wanted.phrases))
    count = wanted.item_starts[phrase + 1] - wanted.item_starts[phrase]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    items = np.unique(np.repeat(doc, count) * len(wanted.item_ids)
                      + wanted.items[np.repeat(wanted.item_starts[phrase], count) + nth])
    # The last place stands for items without an id.
    items = items[items % len(wanted.item_ids) != len(wanted.item_ids) - 1]
    names = pa.array(wanted.item_ids, pa.string()).take(pa.array(items % len(wanted.item_ids)))
    every = np.arange(len(bounds))
    return pa.StructArray.from_arrays([
        pa.array(np.diff(bounds) - 1),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(span_doc, every), pa.int32()), spans),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(items // len(wanted.item_ids), every),
                                          pa.int32()), names)], ["n_words", "spans", "items"])


SPANS = "array<struct<first:bigint,last:bigint>>"


def _search(wanted: Phrases):
    @F.arrow_udf(f"struct<n_words:bigint,spans:{SPANS},items:array<string>>")
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return search_texts(texts, earlier, wanted)

    return search


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", column: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, the ``spans`` of words (first
    and last, from 0) that phrases of ``items`` cover, and the ``items`` with such
    phrases, their ids as sorted texts.

    NULL and empty texts have no words.  Rows of ``items`` that share an id are one
    item; the words of those without an id are found too, but nothing names them.
    Items are searched for in blocks, so there can be any number of them.
    """
    found = docs.select(F.col(id_column).alias("id"), F.col(column).cast("string").alias("text"),
                        F.lit(None).cast(SPANS).alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    blocks = item_blocks(items, item_id, item_text)
    wanted = next(blocks)
    while True:
        found = found.withColumn("found", _search(wanted)("text", "spans"))
        result = found.select(F.col("id").alias(id_column), "found.n_words", "found.spans",
                              F.array_sort(F.array_union("items", "found.items")).alias("items"))
        wanted = next(blocks, None)
        if wanted is None:
            return result
        found = stored(found.select("id", "text", "found.spans", F.array_union(
            "items", "found.items").alias("items")), "found-items")
