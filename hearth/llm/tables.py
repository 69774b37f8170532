"""Shared pieces of the operators: word rules and tables kept between steps."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearth.session import work_dir

# What separates words: the space and the ASCII control characters tab to carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

# Documents that a Python worker is sent at a time.
TEXTS_AT_ONCE = 2000

# Lower-cases A-Z in UTF-8 bytes and leaves every other character alone.
ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def lower_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased.  ``bytes.split`` separates
    at exactly the characters of ``SPACE``."""
    return text.translate(ASCII_LOWER).split()


# Lower-cases A-Z and makes a space of every ASCII character but letters and digits.
TERMS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32
              for c in range(256))
# Text split at a time, which bounds the memory that a very long one takes.
TERM_BYTES = 1 << 20


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text without ASCII punctuation, A-Z lower-cased, in
    lists of bounded size."""
    text, start = text.translate(TERMS), 0
    while start < len(text):
        end = text.find(b" ", start + TERM_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def text_bytes(text: pa.Scalar) -> bytes:
    """The UTF-8 bytes of a text as it is stored; a NULL text counts as empty."""
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def text_string(text: pa.Scalar) -> str:
    """A stored text; U+FFFD stands for bytes that are no UTF-8, as crawled pages hold."""
    return text_bytes(text).decode("utf-8", "replace")


def text_batches(spark: SparkSession) -> None:
    """Have the session send fewer rows at a time to Python than is usual, since
    whole documents are long; a smaller setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(setting))
    if not 0 < rows <= TEXTS_AT_ONCE:
        spark.conf.set(setting, str(TEXTS_AT_ONCE))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared work area and return
    the written table: its rows are computed once, its lineage ends there, and
    any executor can read it again."""
    path = f"{work_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
