"""Text predicates: substring search with SQL wildcards, blank detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """``c`` with A-Z in lower case and all other characters as they are."""
    return F.translate(c, _UPPER, _LOWER)


def fold_ascii(text: str) -> str:
    return text.translate(str.maketrans(_UPPER, _LOWER))


def like_pattern(text: str) -> str:
    """``%text%`` LIKE pattern: ``%`` and ``_`` in the text stay wildcards, a
    backslash is literal, ASCII letters are folded to lower case."""
    return "%" + fold_ascii(text).replace("\\", "\\\\") + "%"


def contains_like(c: Column, text: str) -> Column:
    """True where ``c`` contains ``text`` as a LIKE pattern, ignoring the case
    of ASCII letters only; NULL text never matches."""
    return ascii_lower(c).like(like_pattern(text))


def contains_like_column(c: Column, pattern_text: Column) -> Column:
    """As :func:`contains_like` with the search text taken from a column."""
    folded = ascii_lower(F.regexp_replace(pattern_text, r"\\", r"\\\\"))
    return F.like(ascii_lower(c), F.concat(F.lit("%"), folded, F.lit("%")))


def is_blank(c: Column) -> Column:
    """NULL, empty, or only white space (any Unicode white space)."""
    return c.isNull() | c.rlike(r"(?U)^\s*$")
