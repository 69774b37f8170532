"""Byte-pair encoding of texts into word pieces, and back.

The vocabulary file is that of a public tokenizer whose words end in ``</w>``:
text is composed (NFC) and lower-cased, white space only separates, and every
word is split into letters runs, single numerals and runs of other characters.

A word starts as one part per byte.  Its parts and the ranks of adjacent parts
lie in contiguous arrays; the lowest rank names the pair to merge, a merge
deletes a boundary, and only the ranks next to it are looked up again.  All new
words of a batch lie in the same arrays and take each step together.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from hearth.llm.tables import text_string

# Unicode white space, as the tokenizer's patterns see it.
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# What str.split takes for white space beyond that.
SEPARATOR_CODES = "\x1c\x1d\x1e\x1f"


def as_ranges(characters: list[str]) -> str:
    """Characters in order as ranges of a pattern's class."""
    codes = list(map(ord, characters))
    starts = [c for last, c in zip([-2, *codes], codes) if c != last + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -2]) if after != c + 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends, strict=True))


@lru_cache
def piece_rules() -> tuple[re.Pattern, dict[int, str]]:
    """How a word without white space falls apart, and the lower case of letters that are
    newer than Python's tables.  The tokenizer's library tells what these are."""
    kinds = {"L": [], "N": [], "Cn": []}
    for c in map(chr, range(LETTERS_END)):
        kind = unicodedata.category(c)
        kinds.get(kind if kind == "Cn" else kind[0], []).append(c)
    unnamed, classes = "".join(kinds["Cn"]), []
    for kind in "LN":
        split = Split(Regex(rf"\p{{{kind}}}"), behavior="removed", invert=True)
        newer = [c for c, _ in split.pre_tokenize_str(unnamed)]
        classes.append(as_ranges(sorted(kinds[kind] + newer)))
    letters, numerals = classes
    lower = {ord(a): b for a, b in zip(unnamed, Lowercase().normalize_str(unnamed), strict=True) if a != b}
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numerals}]|[^{letters}{numerals}]+"), lower


def word_pieces(word: str) -> list[str]:
    if word.isalpha():
        return [word]
    pattern, lower = piece_rules()
    return pattern.findall(word if word.isascii() else word.translate(lower))


WORD_END = "</w>"
# No letter or numeral has a code from here on.
LETTERS_END = 0x40000
NO_RANK = np.iinfo(np.int64).max
# Words remembered between batches, and characters of text encoded at a time.
REMEMBERED = 250_000
CHARS_AT_ONCE = 4_000_000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable ones for themselves, the others from U+0100 on in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordBpe:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = np.empty(1 + max((vocabulary | self.special).values()), object)
        for token, number in (vocabulary | self.special).items():
            self.tokens[number] = token
        characters = byte_characters()
        self.first_ids = np.array([vocabulary[characters[b]] for b in range(256)])
        self.last_ids = np.array([vocabulary[characters[b] + WORD_END] for b in range(256)])
        pairs = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges])
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.ranks], pairs[self.ranks, 2]
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, NO_RANK if it does not merge, and what it becomes."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK), self.merged[at]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty pieces, one after another, and their number
        in each piece."""
        counts = np.array([len(p) for p in pieces], np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        parts = self.first_ids[data]
        ends = np.cumsum(counts) - 1
        parts[ends] = self.last_ids[data[ends]]
        piece = np.repeat(np.arange(len(pieces)), counts)
        rank, merged = np.full(len(parts), NO_RANK), np.zeros(len(parts), np.int64)
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        rank[inner], merged[inner] = self._rank(parts[inner], parts[inner + 1])
        done_parts, done_piece = [], []
        while len(parts):
            starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(parts)])
            open_part = np.repeat(lowest != NO_RANK, sizes)
            if not open_part.all():
                done_parts.append(parts[~open_part])
                done_piece.append(piece[~open_part])
                lowest = np.repeat(lowest, sizes)[open_part]
                parts, piece, rank, merged = (x[open_part] for x in (parts, piece, rank, merged))
            else:
                lowest = np.repeat(lowest, sizes)
            at = np.flatnonzero(rank == lowest) if len(parts) else np.empty(0, np.int64)
            if not len(at):
                continue
            # In a run of one repeated part the pairs overlap; every other one merges.
            i = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], i, 0))
            at = at[(i - run) % 2 == 0]
            parts[at] = merged[at]
            stays = np.ones(len(parts), bool)
            stays[at + 1] = False
            at = np.cumsum(stays)[at] - 1
            parts, piece, rank, merged = (x[stays] for x in (parts, piece, rank, merged))
            beside = np.zeros(len(parts) + 1, bool)
            beside[at] = beside[at - 1] = True
            near = np.flatnonzero(beside[:-1])
            rank[near] = NO_RANK
            near = near[near < len(parts) - 1]
            near = near[piece[near] == piece[near + 1]]
            rank[near], merged[near] = self._rank(parts[near], parts[near + 1])
        if not done_parts:
            return np.empty(0, np.int64), counts
        piece = np.concatenate(done_piece)
        return (np.concatenate(done_parts)[np.argsort(piece, kind="stable")],
                np.bincount(piece, minlength=len(pieces)))

    def _learn(self, words: list[str]) -> None:
        """Encode words that are not remembered yet."""
        pieces = list(map(word_pieces, words))
        ids, counts = self.encode_pieces([p.encode() for x in pieces for p in x])
        ends = np.r_[0, np.cumsum(counts)][np.cumsum([len(x) for x in pieces])] * 4
        data, start = ids.astype("<u4").tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self.known[word] = data[start:end]
            start = end

    def _words(self, text: str) -> list[str]:
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        # Lower-casing goes character by character: no special form of a final sigma.
        text = text.replace("Σ", "σ").lower()
        if any(code in text for code in SEPARATOR_CODES):
            return [w for w in SPACES.split(text) if w]
        return text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        split = [[self._words(part) if i % 2 == 0 else part
                  for i, part in enumerate(self.specials.split(text))] for text in texts]
        used = {w for parts in split for words in parts[::2] for w in words}
        new = used - self.known.keys()
        if len(self.known) > REMEMBERED:
            # Words in use now are likely to come again.
            self.known = {w: self.known[w] for w in used - new}
        if new:
            self._learn(list(new))
        known = self.known.__getitem__
        return [b"".join(b"".join(map(known, part)) if i % 2 == 0
                         else self.special[part].to_bytes(4, "little")
                         for i, part in enumerate(parts)) for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens, word ends included, with a space between them."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def vocabulary(path: str) -> WordBpe:
    """The vocabulary of a file, read once in each worker."""
    return WordBpe(path)


def encode(text: Column, path: str) -> Column:
    """The token ids of a text column as ``array<int>``; NULL counts as empty, and
    U+FFFD stands for bytes that are no UTF-8.
    ``path`` is the vocabulary file, which every executor must be able to read."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        bpe, encoded, waiting, chars = vocabulary(path), [], [], 0
        for text in texts:
            waiting.append(text_string(text))
            chars += len(waiting[-1])
            if chars > CHARS_AT_ONCE:
                encoded += bpe.encode(waiting)
                waiting, chars = [], 0
        encoded += bpe.encode(waiting)
        ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
        ids = np.frombuffer(b"".join(encoded), "<i4")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32()))

    return token_ids(F.coalesce(text.cast("string"), F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """The text of a token id column; NULL and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        bpe = vocabulary(path)
        return pa.array([bpe.decode(x) for x in id_arrays(arrays)], pa.string())

    return text(ids)


def id_arrays(arrays: pa.Array) -> Iterator[np.ndarray]:
    return (x.values.to_numpy() if x.is_valid else np.empty(0, np.int32) for x in arrays)


def digests(ids: Column, path: str) -> Column:
    """SHA-256 in hex of token ids as little-endian unsigned 32-bit numbers (``ids``)
    and of the text that they decode to (``decoded``), which takes far more room
    than the digest and so never leaves the task."""

    @F.arrow_udf("struct<ids:string,decoded:string>")
    def both(arrays: pa.Array) -> pa.Array:
        bpe = vocabulary(path)
        found = [(sha256(x.astype("<u4").tobytes()).hexdigest(), sha256(bpe.decode(x).encode()).hexdigest())
                 for x in id_arrays(arrays)]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string())
                                           for i in range(2)], names=["ids", "decoded"])

    return both(ids)
