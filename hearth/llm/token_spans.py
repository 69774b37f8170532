"""Token counts of the parts of a document.

Encoding each field or section by itself counts wrongly, since tokens may reach
across a boundary.  Here the whole document is encoded once, every token gets its
span of characters, and the spans are joined to the spans of the sections.  A
token that touches several sections is counted in the one that holds most of its
characters, and in the first of them if several hold as many.  So the counts of a
document's sections always add up to its own.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.llm.tables import text_string

# White space as the pattern sees it; longer runs than this would exhaust its stack.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class SpanEncoder:
    """A byte-level vocabulary that also tells where tokens lie."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        # The same tokens for a text that the pattern would not part.
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks,
                                       special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.  The last white space of a run goes with what follows."""
        found, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            found += [self.encoding.encode_to_numpy(text[start:run.start()], disallowed_special=()),
                      self.whole.encode_to_numpy(text[run.start():end], disallowed_special=())]
            start = end
        return np.concatenate([*found, self.encoding.encode_to_numpy(
            text[start:], disallowed_special=())])

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token, and the one after its last.  Tokens that
        share a character both span it."""
        ends = np.cumsum(self.sizes[self.encode(text)])
        starts = np.r_[0, ends[:-1]] if len(ends) else ends
        if not text.isascii():
            data = np.frombuffer(text.encode(), np.uint8)
            character = np.cumsum((data & 0xC0) != 0x80) - 1
            starts, ends = character[starts], character[ends - 1] + 1
        return starts, ends

    def count(self, sections: list[str]) -> np.ndarray:
        """Tokens of each section of the document that ``sections`` make up."""
        counts = np.zeros(len(sections), np.int64)
        starts, ends = self.spans("".join(sections))
        bounds = np.cumsum([len(s) for s in sections])
        first = np.searchsorted(bounds, starts, side="right")
        last = np.searchsorted(bounds, ends - 1, side="right")
        inside = first == last
        np.add.at(counts, first[inside], 1)
        for token in np.flatnonzero(~inside):
            touched = np.arange(first[token], last[token] + 1)
            edges = np.minimum(bounds[touched], ends[token])
            held = np.diff(np.r_[starts[token], edges])
            counts[touched[np.argmax(held)]] += 1
        return counts


@lru_cache(maxsize=2)
def span_encoder(path: str) -> SpanEncoder:
    """The vocabulary of a file, read once in each worker."""
    return SpanEncoder(path)


def section_tokens(sections: Column, path: str) -> Column:
    """Token counts (``array<bigint>``) of the sections of a document, given as an
    array of texts that make up the document when put together.

    NULL sections count as empty, and empty ones have no tokens; a NULL or empty
    array gives an empty array.  U+FFFD stands for bytes that are no UTF-8.  ``path`` is a file of token ranks, which every
    executor must be able to read.
    """

    @F.arrow_udf("array<bigint>")
    def counts(arrays: pa.Array) -> pa.Array:
        encoder = span_encoder(path)
        return pa.array([encoder.count([text_string(s) for s in x.values or []]) for x in arrays],
                        pa.list_(pa.int64()))

    return counts(sections)


def text_lines(text: Column) -> Column:
    """A text cut after every line end, so that its parts make it up again."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n)")
